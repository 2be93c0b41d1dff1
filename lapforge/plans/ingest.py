"""Ingest for one driver and season: plan, resume, fetch, archive, flatten,
land and report drift, each step a Spark job over the whole work list.

Progress is kept per URL in the stored responses table: a URL is done once a
response with HTTP 200 and a valid JSON body is stored, so a run that stopped
half way restarts with only the URLs still pending and never appends a done
URL's rows twice. Nothing already landed is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.plans import landing as landing_plan
from lapforge.plans import payloads as payload_plan
from lapforge.plans import planning
from lapforge.session import run_concurrently
from lapforge.sources.fetch import RetryPolicy, Transport, fetch_requests
from lapforge.sources.landing import append_load, not_landed, read_landing
from lapforge.sources.ids import next_ids
from lapforge.streaming.jobs import PAYLOAD_SCHEMA

LANDING_TABLES = tuple(landing_plan.SOURCE_ENTITY)
STANDINGS = ("driverstandings", "constructorstandings")


def pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests whose URL has no stored response with HTTP 200 and valid JSON."""
    done = payload_plan.parsed(responses).where((F.col("http_status") == 200) & F.col("v").isNotNull()).select("url")
    return requests.join(done, "url", "left_anti")


def ingest_driver_season(
    spark: SparkSession,
    root: str,
    drivers: DataFrame,
    races: DataFrame,
    driver_id: str,
    season: int,
    transport: Transport,
    partitions: int = 8,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Run every ingest stage for one driver and season under ``root``.

    Returns one row per stage and entity with the rows it produced.
    """
    responses_path = f"{root}/payloads"
    plan = planning.request_urls(drivers, races, driver_id).where(F.col("season") == F.lit(season))
    plan = plan.select("url", "series", "entity").dropDuplicates(["url"])
    stored = read_landing(spark, responses_path, PAYLOAD_SCHEMA)
    load_id, _ = next_ids(stored)

    def fetch(requests: DataFrame) -> bool:
        """Store the responses before anything reads them twice; False if none was pending."""
        stored = read_landing(spark, responses_path, PAYLOAD_SCHEMA)
        _, first_id = next_ids(stored)
        pending = pending_requests(requests, stored.where(F.col("load_id") < load_id)).join(
            stored.where(F.col("load_id") == load_id).select("url"), "url", "left_anti"
        )
        new = fetch_requests(pending, transport, partitions, policy).join(requests, "url").select(
            (F.lit(first_id) + F.monotonically_increasing_id()).alias("response_id"),
            F.lit(load_id).cast("bigint").alias("load_id"),
            "series", "entity", "url", "http_status", "attempts", "fetched_at", "body",
        )
        if pending.isEmpty():
            return False
        append_load(new, responses_path)
        return True

    fetch(plan)
    # results come in pages; the totals of the stored ones tell which pages are left
    results = read_landing(spark, responses_path, PAYLOAD_SCHEMA).join(plan.where("entity = 'results'").select("url"), "url", "left_semi")
    pages = payload_plan.paginate_offsets(results).where("offset > 0").join(
        results.select(payload_plan.page_base(F.col("url")).alias("base_url"), "series", "entity").distinct(), "base_url"
    )
    fetch(pages.select(F.col("page_url").alias("url"), "series", "entity"))
    responses = read_landing(spark, responses_path, PAYLOAD_SCHEMA)
    stored = responses.where(F.col("load_id") == F.lit(load_id))

    summary = [stored.groupBy("entity").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("fetch").alias("stage"), "entity", "rows")]
    # Each target takes the responses of every load that it does not hold yet, so
    # what a stopped run fetched is landed by the next one. Raw standings are
    # archived first; the landing tables are independent and written together.
    quarantine = f"{root}/quarantine/responses"
    append_load(not_landed(payload_plan.unusable_responses(responses), quarantine), quarantine)
    bad = payload_plan.unusable_responses(stored)
    summary.append(bad.groupBy("entity").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("quarantine").alias("stage"), "entity", "rows"))
    for entity in STANDINGS:
        archive = f"{root}/raw/{entity}"
        raw = landing_plan.usable_responses(not_landed(responses, archive), entity).select(
            "response_id", "series", "url", "fetched_at", "body", "load_id")
        append_load(raw, archive)
    paths = {table: f"{root}/landing/{table}" for table in LANDING_TABLES}
    before = dict(zip(paths, run_concurrently([
        lambda table=table, path=path: read_landing(spark, path, landing_plan.landing_schema(table)).count() for table, path in paths.items()
    ])))
    run_concurrently([
        lambda rows=landing_plan.flatten(not_landed(responses, path), table, landing_plan.STORED_KEEP), path=path: append_load(rows, path)
        for table, path in paths.items()
    ])
    for table, path in paths.items():
        landed = read_landing(spark, path, landing_plan.landing_schema(table))
        summary.append(landed.agg((F.count(F.lit(1)) - before[table]).alias("rows")).select(
            F.lit("land").alias("stage"), F.lit(table).alias("entity"), "rows"))
    # drift of standings against the load before that had any; a load without valid ones says nothing
    reports = []
    for entity in STANDINGS:
        valid = payload_plan.parsed(responses.where(F.col("entity") == entity)).where(F.col("v").isNotNull())
        loads = [r[0] for r in valid.select("load_id").distinct().orderBy(F.desc("load_id")).limit(2).collect()]
        if len(loads) == 2 and loads[0] == load_id:
            drift = payload_plan.payload_drift(spark, responses, entity, loads[1], load_id)
            path = f"{root}/reports/schema_drift_{entity}/load_id={load_id}"
            reports.append(lambda drift=drift, path=path: drift.write.mode("errorifexists").parquet(path))
    run_concurrently(reports)
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out

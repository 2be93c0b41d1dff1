"""Runnable jobs: each takes a SparkSession and the folder holding the landing
tables, reads whole tables from it and returns its result as a DataFrame.

Jobs whose result is a stored table (silver, gold, incremental bronze, history)
write it to a table store rooted in the session's shared folder and return the
stored version, so the returned rows are what later jobs will read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.plans import gold, planning, prediction, race_analysis, race_moments, reports, silver, warehouse, weekends
from lapforge.plans import load_changes as change_plan
from lapforge.plans import landing as landing_plan
from lapforge.plans import payloads as payload_plan
from lapforge.session import STORE_CONF, run_concurrently, run_dir
from lapforge.streaming import jobs as streams
from lapforge.sources import landing as landing_src
from lapforge.sources.landing import append_load, not_landed, read_landing, read_table, table_path
from lapforge.sources import tables as tables_src
from lapforge.sources.season_store import GroupedStore
from lapforge.sources.tables import TableStore
from lapforge.operators.history import replace_by_key


def landing(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A landing table with its ``load_id`` column."""
    return read_table(spark, base, table)


def bronze(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The bronze copy of a landing table: every row of every load, without ``load_id``."""
    return landing(spark, base, table).drop("load_id")


def job_store(spark: SparkSession, label: str) -> TableStore:
    """The lasting store that ``lapforge.store.dir`` names, or else a folder for this run alone."""
    return TableStore(spark, spark.conf.get(STORE_CONF, None) or run_dir(spark, label))


# ---------------------------------------------------------------------------
# silver


def silver_table(spark: SparkSession, base: str, name: str, store: TableStore | None = None) -> DataFrame:
    """Build silver model ``name`` from its bronze table and store it,
    replacing the previous version."""
    store = store or job_store(spark, name)
    df = silver.silver_model(name, bronze(spark, base, silver.SOURCES[name]))
    if name == "dim_circuits":
        # keep the dimension unique across runs: replace stored rows by key
        if store.exists("silver", name):
            df = replace_by_key(store.read("silver", name), df, ["circuit_id"])
    return store.replace(df, "silver", name)


def fct_results(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "fct_results")


def silver_results(spark: SparkSession, base: str) -> DataFrame:
    """Publish strictly typed results if every value can be read; returns the
    refused values. With any of those, the stored table stays as it was."""
    return store_silver_results(job_store(spark, "silver_results"), bronze(spark, base, "results"))


def store_silver_results(store: TableStore, results: DataFrame) -> DataFrame:
    refused = store.replace(silver.refused_results(results), "silver", "silver_results_refused")
    if refused.isEmpty():
        store.write(silver.strict_results(results), "silver", "silver_results")
    return refused


def fct_lap_times(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "fct_lap_times")


def fct_pit_stops(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "fct_pit_stops")


def fct_qualifying(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "fct_qualifying")


def fct_sprint_results(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "fct_sprint_results")


def dim_races(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_races")


def dim_driver_standings(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_driver_standings")


def dim_constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_constructor_standings")


def dim_constructors(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_constructors")


def dim_drivers(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_drivers")


def dim_circuits(spark: SparkSession, base: str) -> DataFrame:
    return silver_table(spark, base, "dim_circuits")


# ---------------------------------------------------------------------------
# gold


def driver_season_race_results(spark: SparkSession, base: str, params=None) -> DataFrame:
    """The flagship report for the parameter rows (default: the tracked
    driver's 2026 season), stored as a gold table."""
    fr = silver.silver_model("fct_results", bronze(spark, base, "results"))
    dr = silver.silver_model("dim_races", bronze(spark, base, "races"))
    p = gold.driver_season_params(spark, params)
    out = gold.driver_season_race_results(fr, dr, p)
    store = job_store(spark, "driver_season_race_results")
    return store.replace(out, "gold", "driver_season_race_results").orderBy("round")


# ---------------------------------------------------------------------------
# reports over the landing tables


def latest_results(spark: SparkSession, base: str) -> DataFrame:
    """Results without repeated and superseded rows, stored as a deduplicated table."""
    out = reports.latest_results(landing(spark, base, "results"))
    return job_store(spark, "latest_results").replace(out, "silver", "results_latest")


def season_points_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.season_points_table(landing(spark, base, "results"))


def constructor_season_points(spark: SparkSession, base: str) -> DataFrame:
    return reports.constructor_season_points(landing(spark, base, "results"))


def driver_career_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.driver_career_summary(landing(spark, base, "results"))


def points_progression(spark: SparkSession, base: str) -> DataFrame:
    return reports.points_progression(landing(spark, base, "results"))


def sprint_points_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.sprint_points_table(landing(spark, base, "sprint"))


def sprint_vs_race_form(spark: SparkSession, base: str) -> DataFrame:
    return reports.sprint_vs_race_form(landing(spark, base, "sprint"), landing(spark, base, "results"))


def constructor_reliability(spark: SparkSession, base: str) -> DataFrame:
    return reports.constructor_reliability(landing(spark, base, "results"))


def grid_vs_finish_by_circuit(spark: SparkSession, base: str) -> DataFrame:
    return reports.grid_vs_finish_by_circuit(landing(spark, base, "results"))


def standings_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reports.standings_reconciliation(landing(spark, base, "driverstandings"), landing(spark, base, "results"))


def teammate_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    return reports.teammate_head_to_head(landing(spark, base, "results"))


def qualifying_conversion(spark: SparkSession, base: str) -> DataFrame:
    return reports.qualifying_conversion(landing(spark, base, "qualifying"), landing(spark, base, "results"))


def driver_race_pace(spark: SparkSession, base: str) -> DataFrame:
    return reports.driver_race_pace(landing(spark, base, "laps"))


def fastest_lap_per_race(spark: SparkSession, base: str) -> DataFrame:
    return reports.fastest_lap_per_race(landing(spark, base, "laps"))


def circuit_lap_records(spark: SparkSession, base: str) -> DataFrame:
    return reports.circuit_lap_records(landing(spark, base, "laps"))


def lap_position_changes(spark: SparkSession, base: str) -> DataFrame:
    return reports.lap_position_changes(landing(spark, base, "laps"))


def stint_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.stint_summary(landing(spark, base, "laps"), landing(spark, base, "pitstops"))


def pit_stop_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.pit_stop_summary(landing(spark, base, "pitstops"))


def constructor_pit_stop_speed(spark: SparkSession, base: str) -> DataFrame:
    return reports.constructor_pit_stop_speed(landing(spark, base, "pitstops"), landing(spark, base, "results"))


def best_qualifying_laps(spark: SparkSession, base: str) -> DataFrame:
    return reports.best_qualifying_laps(landing(spark, base, "qualifying"))


def approx_distinct_drivers(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_drivers(landing(spark, base, "laps"))


def approx_lap_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_lap_time_quantiles(landing(spark, base, "laps"))


# ---------------------------------------------------------------------------
# landing: flatten responses and append them under their load


STANDINGS_ENTITIES = ("driverstandings", "constructorstandings")


def land_table(spark: SparkSession, base: str, table: str, store: TableStore | None = None) -> DataFrame:
    """Flatten the responses of one entity and append the rows to its landing
    table under each response's load. Responses without a usable body are
    written to a quarantine table; standings responses are archived whole
    before flattening and a schema-drift report between the previous and the
    newest load is stored. Returns the landing table as stored."""
    store = store or job_store(spark, f"land_{table}")
    pl = landing(spark, base, "payloads")
    entity = landing_plan.SOURCE_ENTITY[table]
    bad = payload_plan.unusable_responses(pl, entity)
    store.write(bad, "quarantine", f"{table}_responses")
    if entity in STANDINGS_ENTITIES:
        raw = landing_plan.usable_responses(pl, entity).select(
            "response_id", "series", "url", "fetched_at", "body", "load_id"
        )
        archive = f"{store.root}/raw/{entity}"
        append_load(not_landed(raw, archive), archive)
    path = f"{store.root}/landing/{table}"
    append_load(landing_plan.flatten(not_landed(pl, path), table, landing_plan.STORED_KEEP), path)
    if entity in STANDINGS_ENTITIES:
        loads = [r[0] for r in pl.where(F.col("entity") == entity).select("load_id").distinct().orderBy(F.desc("load_id")).limit(2).collect()]
        if len(loads) == 2:
            drift = payload_plan.payload_drift(spark, pl, entity, loads[1], loads[0])
            store.write(drift, "reports", f"schema_drift_{entity}")
    return read_landing(spark, path, landing_plan.landing_schema(table))


def land_seasons(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "seasons")


def land_circuits(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "circuits")


def land_races(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "races")


def land_results(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "results")


def land_laps(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "laps")


def land_pitstops(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "pitstops")


def land_qualifying(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "qualifying")


def land_sprint(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "sprint")


def land_driver_standings(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "driverstandings")


def land_constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "constructorstandings")


def land_drivers(spark: SparkSession, base: str) -> DataFrame:
    return land_table(spark, base, "drivers")


# ---------------------------------------------------------------------------
# responses


def check_payload_contract(spark: SparkSession, base: str) -> DataFrame:
    """Envelope rule violations per response; the failing responses (with
    their broken rules) are stored in a quarantine table apart from landing."""
    pl = landing(spark, base, "payloads")
    v = payload_plan.contract_violations(pl)
    failing = pl.join(
        v.groupBy("response_id").agg(F.sort_array(F.collect_list("rule")).alias("rules")), "response_id", "inner"
    )
    store = job_store(spark, "check_payload_contract")
    store.write(failing, "quarantine", "payloads")
    q = store.read("quarantine", "payloads")
    return q.select("response_id", "entity", F.explode("rules").alias("rule"))


def probe_total(spark: SparkSession, base: str) -> DataFrame:
    return payload_plan.probe_total(landing(spark, base, "payloads"))


def paginate_offsets(spark: SparkSession, base: str) -> DataFrame:
    return payload_plan.paginate_offsets(landing(spark, base, "payloads"))


def resume_pending(spark: SparkSession, base: str) -> DataFrame:
    return payload_plan.resume_pending(landing(spark, base, "payloads"))


def schema_drift(spark: SparkSession, base: str, entity: str = "driverstandings", old_load=None, new_load=None) -> DataFrame:
    """Drift of an endpoint's responses between two loads (default: the
    oldest and the newest load holding that endpoint)."""
    pl = landing(spark, base, "payloads")
    if old_load is None or new_load is None:
        lo, hi = pl.where(F.col("entity") == entity).agg(F.min("load_id"), F.max("load_id")).first()
        old_load = lo if old_load is None else old_load
        new_load = hi if new_load is None else new_load
    return payload_plan.payload_drift(spark, pl, entity, old_load, new_load)


# ---------------------------------------------------------------------------
# planning and lookups


def driver_race_seasons(spark: SparkSession, base: str, driver_id: str = planning.DEFAULT_DRIVER) -> DataFrame:
    return planning.driver_race_seasons(landing(spark, base, "drivers"), landing(spark, base, "races"), driver_id)


def driver_race_rounds(spark: SparkSession, base: str, driver_id: str = planning.DEFAULT_DRIVER) -> DataFrame:
    return planning.driver_race_rounds(landing(spark, base, "drivers"), landing(spark, base, "races"), driver_id)


def request_urls(spark: SparkSession, base: str, driver_id: str = planning.DEFAULT_DRIVER) -> DataFrame:
    return planning.request_urls(landing(spark, base, "drivers"), landing(spark, base, "races"), driver_id)


def distinct_seasons(spark: SparkSession, base: str) -> DataFrame:
    return planning.distinct_seasons(landing(spark, base, "drivers"))


def driver_options(spark: SparkSession, base: str) -> DataFrame:
    return planning.driver_options(landing(spark, base, "drivers"))


def seasons_by_driver_name(
    spark: SparkSession, base: str, given: str = planning.DEFAULT_GIVEN, family: str = planning.DEFAULT_FAMILY
) -> DataFrame:
    return planning.seasons_by_driver_name(landing(spark, base, "drivers"), given, family)


def lap_trace(
    spark: SparkSession,
    base: str,
    series: str | None = None,
    season: str = "2026",
    round_: str = "1",
    driver_id: str = planning.DEFAULT_DRIVER,
) -> DataFrame:
    """The tracked driver's laps of round 1 of 2026; the series defaults to the
    first championship (by name) in which that race has laps of the driver."""
    laps = landing(spark, base, "laps")
    if series is None:
        row = (
            laps.where((F.col("season") == season) & (F.col("round") == round_) & (F.col("driverId") == driver_id))
            .agg(F.min("series"))
            .first()
        )
        series = row[0] if row and row[0] is not None else ""
    return planning.lap_trace(laps, series, season, round_, driver_id)


def read_as_of(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """Results as they stood at load ``version`` (default: the load before the
    newest one)."""
    path = table_path(base, "results")
    if version is None:
        loads = landing(spark, base, "results").select("load_id").distinct().orderBy(F.desc("load_id")).limit(2).collect()
        version = loads[-1][0]
    return landing_src.read_as_of(spark, path, version)


# ---------------------------------------------------------------------------
# bronze, history, tests and the warehouse


def _reader(spark: SparkSession, base: str):
    return lambda t: landing(spark, base, t)


def bronze_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace the bronze copies of eight landing tables; returns bronze results."""
    store = job_store(spark, "bronze_refresh")
    warehouse.bronze_refresh(store, _reader(spark, base))
    return store.read("bronze", "results")


def bronze_circuits_incremental(spark: SparkSession, base: str) -> DataFrame:
    store = job_store(spark, "bronze_circuits_incremental")
    return warehouse.bronze_incremental(store, landing(spark, base, "circuits"), "circuits", warehouse.BRONZE_INCREMENTAL["circuits"])


def bronze_driver_standings_incremental(spark: SparkSession, base: str) -> DataFrame:
    store = job_store(spark, "bronze_driver_standings_incremental")
    return warehouse.bronze_incremental(
        store, landing(spark, base, "driverstandings"), "driverstandings", warehouse.BRONZE_INCREMENTAL["driverstandings"]
    )


def snap_driver(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of each driver's latest identity over all loads."""
    store = job_store(spark, "snap_driver")
    return warehouse.snap_driver(spark, store, landing(spark, base, "drivers"))


def create_table_if_absent(spark: SparkSession, base: str, name: str = "circuits_snapshot") -> DataFrame:
    """Register all circuits rows as view ``name`` and copy them into table
    ``name`` unless that table already exists."""
    store = job_store(spark, "create_table_if_absent")
    return tables_src.create_table_if_absent(store, "bronze", name, landing(spark, base, "circuits"))


def run_quality_tests(spark: SparkSession, base: str) -> DataFrame:
    store = job_store(spark, "run_quality_tests")
    models = {
        n: silver.silver_model(n, bronze(spark, base, silver.SOURCES[n]))
        for n in ("fct_results", "dim_drivers", "dim_constructors", "dim_circuits", "dim_races", "fct_qualifying")
    }
    return warehouse.run_quality_tests(spark, store, landing(spark, base, "results"), models)


def flatten_constructor_standings(spark: SparkSession, base: str) -> DataFrame:
    """Constructor standings of every response as text, exactly as published."""
    return landing_plan.flatten(landing(spark, base, "payloads"), "constructorstandings_text")


def json_records(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report as JSON records, written as a JSON lines file."""
    fr = silver.silver_model("fct_results", bronze(spark, base, "results"))
    dr = silver.silver_model("dim_races", bronze(spark, base, "races"))
    report = gold.driver_season_race_results(fr, dr, gold.driver_season_params(spark))
    records = warehouse.json_records(report)
    path = f"{run_dir(spark, 'json_records')}/driver_season_race_results.jsonl"
    records.write.text(path)
    return spark.read.text(path).select(F.col("value").alias("record"))


def build_layers(spark: SparkSession, base: str, store: TableStore) -> dict[tuple[str, str], DataFrame]:
    """Rebuild every table of the three layers and give each its lasting name.

    Strictly typed results are among them only if all their values can be read.
    """
    warehouse.build_warehouse(spark, store, _reader(spark, base))
    store.write(land_table(spark, base, "seasons", store).drop("load_id"), "bronze", "seasons")
    refused = store_silver_results(store, bronze(spark, base, "results"))
    tables = warehouse.publish_layers(store)
    if not refused.isEmpty():
        tables.pop(("silver", "silver_results"), None)
    return tables


def warehouse_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all layers and list their tables, which SQL can then join by the names given."""
    return warehouse.table_sizes(spark, build_layers(spark, base, job_store(spark, "warehouse_catalog")))


def union_tagged_tables(spark: SparkSession, base: str) -> DataFrame:
    """All stored bronze, silver and gold tables stacked by column name and tagged."""
    return warehouse.union_tagged_tables(build_layers(spark, base, job_store(spark, "union_tagged_tables")))


def results_season_store(spark: SparkSession, base: str) -> DataFrame:
    """Bring the stored results up to date load by load; returns how often each season was written."""
    keys = ["series", "season", "round", "driverId"]
    stored = GroupedStore(job_store(spark, "results_season_store"), "silver", "results_by_season", keys[:2], keys)
    stored.catch_up(landing(spark, base, "results"))
    counts = stored.current().groupBy("series", "season").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(stored.writes(), ["series", "season"])


DEFAULT_SQL = (
    "SELECT series, season, count(*) AS races, sum(try_cast(points AS DOUBLE)) AS points "
    "FROM results WHERE driverId = :driver GROUP BY series, season"
)


def sql_query(spark: SparkSession, base: str, query: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Run a SQL statement with bound values over the landing tables and the
    silver and gold models, registered as views under their names. A model that
    the lasting store holds is read from there. Names with a layer, such as
    ``bronze.bronze_circuits``, are those of ``warehouse_catalog``; the layers are
    built first if the session's catalog does not know them."""
    named = [name for layer, name in warehouse.LASTING_NAMES if f"{layer}.{name}" in query.lower()]
    if named and not spark.catalog.databaseExists("gold"):
        build_layers(spark, base, job_store(spark, "sql_query"))
    for t in BRONZE_TABLES + ("payloads",):
        landing(spark, base, t).createOrReplaceTempView(t)
    root = spark.conf.get(STORE_CONF, None)
    store = TableStore(spark, root) if root else None

    def silver_rows(name: str) -> DataFrame:
        return silver.silver_model(name, bronze(spark, base, silver.SOURCES[name]))

    def report() -> DataFrame:
        return gold.driver_season_race_results(silver_rows("fct_results"), silver_rows("dim_races"), gold.driver_season_params(spark))

    models = {("silver", n): partial(silver_rows, n) for n in silver.SOURCES} | {("gold", "driver_season_race_results"): report}
    for (layer, name), build in models.items():
        if name in query.lower():  # planning all of them would take longer than most statements
            (store.read(layer, name) if store and store.exists(layer, name) else build()).createOrReplaceTempView(name)
    return spark.sql(query, args=args if args is not None else {"driver": planning.DEFAULT_DRIVER})


def build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every bronze, silver and gold table in dependency order."""
    store = job_store(spark, "build_warehouse")
    return warehouse.build_warehouse(spark, store, _reader(spark, base))


BRONZE_TABLES = (
    "circuits", "races", "results", "laps", "pitstops", "qualifying", "sprint",
    "driverstandings", "constructorstandings", "drivers",
)


# ---------------------------------------------------------------------------
# streams (run to completion over what has arrived, then stopped)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_land_results(spark: SparkSession, base: str) -> DataFrame:
    """Land result responses from the payload stream. The stream is run over
    what has arrived, then started again from its checkpoint, as after a
    restart; the second run commits nothing twice."""
    d = run_dir(spark, "stream_land_results")
    landing_path, quarantine_path, ckpt = f"{d}/landing/results", f"{d}/quarantine/results", f"{d}/_checkpoints"
    for _ in range(2):
        src = streams.payload_stream(spark, table_path(base, "payloads"))
        _await(streams.land_results_stream(src, landing_path, quarantine_path, ckpt))
    return streams.read_stream_landing(spark, landing_path)


def stream_standings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current driver standings per key from the payload stream."""
    d = run_dir(spark, "stream_standings_upsert")
    store = TableStore(spark, d)
    for _ in range(2):
        src = streams.payload_stream(spark, table_path(base, "payloads"))
        _await(streams.standings_upsert_stream(src, store, f"{d}/_checkpoints/standings"))
    if not store.exists("silver", "driver_standings_current"):
        return spark.createDataFrame([], "series string, season string, round string, driver_id string, "
                                         "position string, points string, wins string, constructor_id string, "
                                         "response_id bigint")
    return store.read("silver", "driver_standings_current").select(
        "series", "season", "round", "driver_id", "position", "points", "wins", "constructor_id", "response_id"
    )


def stream_fetch_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Hourly fetcher health per endpoint over the payload stream."""
    d = run_dir(spark, "stream_fetch_monitor")
    for _ in range(2):
        src = streams.payload_stream(spark, table_path(base, "payloads"))
        _await(streams.fetch_monitor_stream(src, f"{d}/partials", f"{d}/_checkpoints/monitor"))
    return streams.fetch_monitor_report(spark, f"{d}/partials")


def race_phases(spark: SparkSession, base: str) -> DataFrame:
    return race_analysis.race_phases(landing(spark, base, "laps"), landing(spark, base, "pitstops"))


def race_trace(spark: SparkSession, base: str) -> DataFrame:
    return race_analysis.race_trace(landing(spark, base, "laps"))


def pit_stop_time_loss(spark: SparkSession, base: str) -> DataFrame:
    return race_analysis.pit_stop_time_loss(landing(spark, base, "laps"), landing(spark, base, "pitstops"))


def driver_ratings(spark: SparkSession, base: str) -> DataFrame:
    return race_analysis.driver_ratings(landing(spark, base, "results"))


def calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    tables = {t: landing(spark, base, t) for t in race_analysis.GAP_TABLES}
    return race_analysis.calendar_gaps(landing(spark, base, "races"), landing(spark, base, "payloads"), tables)


def podium_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Train on seasons up to 2024 and score 2025 and 2026; the model is kept
    with its training seasons."""
    d = run_dir(spark, "podium_prediction")
    return prediction.podium_prediction(spark, landing(spark, base, "results"), landing(spark, base, "qualifying"), d)


def undercut_attempts(spark: SparkSession, base: str) -> DataFrame:
    return race_moments.undercut_attempts(landing(spark, base, "laps"), landing(spark, base, "pitstops"))


def race_key_moments(spark: SparkSession, base: str) -> DataFrame:
    return race_moments.race_key_moments(landing(spark, base, "laps"), landing(spark, base, "pitstops"))


def race_weekend_summary(spark: SparkSession, base: str) -> DataFrame:
    """The wide weekend table, stored as a gold table."""
    tables = (landing(spark, base, t) for t in ("results", "qualifying", "sprint", "pitstops", "laps", "driverstandings"))
    return job_store(spark, "race_weekend_summary").replace(weekends.race_weekend_summary(*tables), "gold", "race_weekend_summary")


def qualifying_teammate_gap(spark: SparkSession, base: str) -> DataFrame:
    return weekends.qualifying_teammate_gap(landing(spark, base, "qualifying"))


def load_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each load brought to every landing table; corrected rows are stored beside it."""
    return change_plan.load_changes(job_store(spark, "load_changes"), {t: landing(spark, base, t) for t in change_plan.ENTRY_KEYS})

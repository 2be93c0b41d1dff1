"""Jobs over the raw responses table (``payloads``: one row per HTTP response).

* :func:`check_payload_contract` validates every response against the feed's
  envelope contract and lists each broken rule, so bad responses are
  quarantined instead of silently producing no rows.
* :func:`probe_total` and :func:`paginate_offsets` plan follow-up requests
  from the totals the feed advertises.
* :func:`resume_pending` lists URLs that still need fetching after a stopped
  or half-failed run.
* :func:`payload_drift` reports fields added, removed or retyped between two
  loads of one endpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.functions.casts import INTEGER_PATTERN
from lapforge.functions.documents import whole_json_sql
from lapforge.operators.drift import compare_kinds, field_kinds

ENVELOPE_FIELDS = ("xmlns", "series", "url", "limit", "offset", "total")
PAGE_SIZE = 100


def parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``v``: the body parsed to VARIANT; NULL for a missing body, text
    that is not exactly one JSON document, or an object with a repeated key."""
    return payloads.withColumn("v", F.expr(whole_json_sql("body")))


def is_http_url(u: Column) -> Column:
    """An absolute http or https URL with a host."""
    proto = F.lower(F.try_parse_url(u, F.lit("PROTOCOL")))
    host = F.try_parse_url(u, F.lit("HOST"))
    return F.coalesce(proto.isin("http", "https") & host.isNotNull() & (host != ""), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def contract_violations(payloads: DataFrame) -> DataFrame:
    """One row per (response_id, rule) broken, with the response's entity.

    Rules: ``body_missing``; ``json_invalid`` (not JSON, or a repeated key);
    for valid JSON ``envelope_field:NAME`` (missing or not a string under
    MRData), ``url_invalid`` (MRData.url not an absolute http(s) URL),
    ``table_missing`` (MRData must hold exactly one key ending in 'Table',
    with an object value) and, for the seasons endpoint, ``season_invalid``.
    """
    p = parsed(payloads)
    v = F.col("v")
    mr = F.try_variant_get(v, "$.MRData", "variant")
    rules = [
        F.when(F.col("body").isNull(), F.lit("body_missing")),
        F.when(F.col("body").isNotNull() & v.isNull(), F.lit("json_invalid")),
    ]
    valid = v.isNotNull()
    for name in ENVELOPE_FIELDS:
        fld = F.try_variant_get(mr, f"$.{name}", "variant")
        rules.append(F.when(valid & ~_is_string(fld), F.lit(f"envelope_field:{name}")))
    url = F.try_variant_get(mr, "$.url", "variant")
    rules.append(
        F.when(valid & _is_string(url) & ~is_http_url(F.try_variant_get(url, "$", "string")), F.lit("url_invalid"))
    )
    # MRData's members ending in 'Table': exactly one, and its value an object.
    # The variant object is viewed as a map without re-parsing any text.
    members = F.try_variant_get(mr, "$", "map<string,variant>")
    tables = F.map_filter(members, lambda k, val: k.endswith("Table"))
    table_value = F.element_at(F.map_values(tables), 1)
    one_table = F.coalesce(
        (F.size(tables) == 1) & F.try_variant_get(table_value, "$", "map<string,variant>").isNotNull(),
        F.lit(False),
    )
    rules.append(F.when(valid & ~one_table, F.lit("table_missing")))
    seasons = F.try_variant_get(v, "$.MRData.SeasonTable.Seasons", "array<variant>")
    bad_season = F.exists(
        seasons,
        lambda e: ~(
            _is_string(F.try_variant_get(e, "$.season", "variant"))
            & _is_string(F.try_variant_get(e, "$.url", "variant"))
            & is_http_url(F.try_variant_get(e, "$.url", "string"))
        ),
    )
    rules.append(
        F.when(
            valid & (F.col("entity") == "seasons") & (seasons.isNull() | F.coalesce(bad_season, F.lit(True))),
            F.lit("season_invalid"),
        )
    )
    return (
        p.select("response_id", "entity", F.explode(F.array(*rules)).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def unusable_responses(payloads: DataFrame, entity: str | None = None) -> DataFrame:
    """Responses that give no landing rows: HTTP status other than 200, no
    body, or a body that is not valid JSON. Reported with the reason."""
    p = payloads if entity is None else payloads.where(F.col("entity") == entity)
    p = parsed(p)
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_status:"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("body_missing"))
        .when(F.col("v").isNull(), F.lit("json_invalid"))
    )
    return p.select("response_id", "load_id", "series", "entity", "url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def advertised_total(v: Column) -> Column:
    """MRData.total as an integer when it is a string or number holding one."""
    t = F.try_variant_get(v, "$.MRData.total", "variant")
    kind = F.schema_of_variant(t)
    as_text = F.when(kind == "STRING", F.try_variant_get(t, "$", "string")).when(
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(t, "$", "string")
    )
    return F.when(as_text.rlike(INTEGER_PATTERN), as_text.try_cast("int"))


def probe_total(payloads: DataFrame) -> DataFrame:
    """Per response with a valid JSON body: the advertised total, and the URL
    that fetches everything in one page (limit replaced by the total; NULL
    unless the total is positive)."""
    p = parsed(payloads).where(F.col("v").isNotNull())
    total = advertised_total(F.col("v"))
    full = F.when(
        total > 0,
        F.regexp_replace(F.col("url"), r"([?&]limit=)[^&#]*", F.concat(F.lit("$1"), total.cast("string"))),
    )
    return p.select("response_id", "url", total.alias("total"), full.alias("full_url"))


def page_base(url: Column) -> Column:
    """The URL without its offset query parameter."""
    u = F.regexp_replace(url, r"&offset=[^&#]*", "")
    u = F.regexp_replace(u, r"\?offset=[^&#]*&", "?")
    return F.regexp_replace(u, r"\?offset=[^&#]*", "")


def paginate_offsets(payloads: DataFrame, entity: str = "results", page_size: int = PAGE_SIZE) -> DataFrame:
    """Every page offset needed per page base: 0, page_size, ... below the
    greatest advertised total of the base's valid responses; offset 0 always."""
    p = parsed(payloads.where(F.col("entity") == entity))
    totals = p.groupBy(page_base(F.col("url")).alias("base_url")).agg(
        F.max(F.when(F.col("v").isNotNull(), advertised_total(F.col("v")))).alias("total")
    )
    last = F.greatest(F.coalesce(F.col("total"), F.lit(0)) - 1, F.lit(0))
    offsets = totals.select("base_url", F.explode(F.sequence(F.lit(0), last, F.lit(page_size))).alias("offset"))
    return offsets.select(
        "base_url",
        F.col("offset").cast("int").alias("offset"),
        F.concat(F.col("base_url"), F.lit("&offset="), F.col("offset").cast("string")).alias("page_url"),
    )


def resume_pending(payloads: DataFrame) -> DataFrame:
    """URLs not yet done (no response with HTTP 200 and a valid JSON body),
    with their number of tries and the state of the latest try."""
    p = parsed(payloads)
    done = ((F.col("http_status") == 200) & F.col("v").isNotNull()).cast("int")
    g = p.groupBy("url").agg(
        F.max(done).alias("done"),
        F.count(F.lit(1)).alias("tries"),
        F.max(F.struct("fetched_at", "response_id", "http_status", "series", "entity")).alias("last"),
    )
    return g.where(F.col("done") == 0).select(
        "url", "last.series", "last.entity", "tries", F.col("last.http_status").alias("last_status")
    )


def payload_drift(spark: SparkSession, payloads: DataFrame, entity: str, old_load: int, new_load: int) -> DataFrame:
    """Fields added, removed or retyped in an endpoint's valid responses
    between two loads, at every nesting depth."""
    p = parsed(payloads.where((F.col("entity") == entity) & F.col("load_id").isin(old_load, new_load)))
    p = p.where(F.col("v").isNotNull())
    kinds = field_kinds(spark, p, "v", ["load_id"])
    old = kinds.where(F.col("load_id") == old_load)
    new = kinds.where(F.col("load_id") == new_load)
    return compare_kinds(old, new)

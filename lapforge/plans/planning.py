"""Request planning and lookups over the landing tables.

Ingest runs for one driver: the seasons the driver raced (per championship),
every round of those seasons, and from them the request URL of every
per-season and per-round endpoint. Everything stays a DataFrame, so the work
list is built and filtered on the cluster, never looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.functions.casts import text_int
from lapforge.functions.text import full_name

DEFAULT_DRIVER = "tarvo_quennell"
DEFAULT_GIVEN, DEFAULT_FAMILY = "Tarvo", "Quennell"
FEED_BASE = "https://feed.racing-archive.example/api"

# Per-season endpoints: entity, path after '<series>/<season>/', page limit.
SEASON_ENDPOINTS = (
    ("driverstandings", "driverstandings", 100),
    ("races", "races", 100),
    ("circuits", "circuits", 300),
)
# Per-round endpoints: entity, path after '<series>/<season>/<round>/', limit,
# extra query text. '{driver}' is replaced by the driver id.
ROUND_ENDPOINTS = (
    ("laps", "drivers/{driver}/laps", 300, ""),
    ("pitstops", "drivers/{driver}/pitstops", 300, ""),
    ("driverstandings", "driverstandings", 300, ""),
    ("constructorstandings", "constructorstandings", 300, ""),
    ("qualifying", "qualifying", 300, ""),
    ("sprint", "sprint", 300, ""),
    ("results", "results", 100, "&offset=0"),
)


def _season_int(c: str = "season"):
    """Season as an integer: INT columns pass, text is trimmed and parsed."""
    return text_int(F.col(c).cast("string"))


def driver_race_seasons(drivers: DataFrame, races: DataFrame, driver_id: str = DEFAULT_DRIVER) -> DataFrame:
    """(series, season) pairs where the driver appears in ``drivers`` and
    ``races`` has a race of that series and season."""
    d = (
        drivers.where(F.col("driverId") == F.lit(driver_id))
        .select("series", _season_int().alias("season"))
        .where(F.col("season").isNotNull())
        .distinct()
    )
    r = races.select("series", _season_int().alias("season")).where(F.col("season").isNotNull())
    return d.join(r, ["series", "season"], "left_semi")


def driver_race_rounds(drivers: DataFrame, races: DataFrame, driver_id: str = DEFAULT_DRIVER) -> DataFrame:
    """Every (series, season, round) of ``races`` in the driver's seasons,
    including races the driver missed."""
    seasons = driver_race_seasons(drivers, races, driver_id)
    r = races.select(
        "series", _season_int().alias("season"), text_int(F.col("round").cast("string")).alias("round")
    ).where(F.col("season").isNotNull() & F.col("round").isNotNull())
    return r.join(seasons, ["series", "season"], "left_semi").distinct()


def request_urls(
    drivers: DataFrame, races: DataFrame, driver_id: str = DEFAULT_DRIVER, base: str = FEED_BASE
) -> DataFrame:
    """Request URLs of every per-season and per-round endpoint for a driver.
    One row per distinct URL; ``round`` is NULL for per-season rows."""
    seasons = driver_race_seasons(drivers, races, driver_id)
    rounds = driver_race_rounds(drivers, races, driver_id)
    prefix = F.concat(F.lit(base.rstrip("/") + "/"), F.col("series"), F.lit("/"), F.col("season").cast("string"))

    def endpoints(items) -> Column:
        # one (entity, URL tail) struct per endpoint, exploded onto every key row
        return F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(t).alias("tail")) for e, t in items]))

    per_season = seasons.select(
        "series", "season", endpoints((e, f"/{path}.json?limit={limit}") for e, path, limit in SEASON_ENDPOINTS).alias("ep")
    ).select(
        F.concat(prefix, F.col("ep.tail")).alias("url"),
        "series",
        F.col("ep.entity").alias("entity"),
        "season",
        F.lit(None).cast("int").alias("round"),
    )
    round_tails = (
        (e, "/" + path.replace("{driver}", driver_id) + f".json?limit={limit}{extra}")
        for e, path, limit, extra in ROUND_ENDPOINTS
    )
    per_round = rounds.select("series", "season", "round", endpoints(round_tails).alias("ep")).select(
        F.concat(prefix, F.lit("/"), F.col("round").cast("string"), F.col("ep.tail")).alias("url"),
        "series",
        F.col("ep.entity").alias("entity"),
        "season",
        "round",
    )
    out = per_season.unionByName(per_round)
    return out.dropDuplicates(["url"])


def distinct_seasons(drivers: DataFrame) -> DataFrame:
    """Distinct (series, season) in the drivers table, however often appended."""
    return drivers.select("series", _season_int().alias("season")).where(F.col("season").isNotNull()).distinct()


def driver_options(drivers: DataFrame) -> DataFrame:
    """Distinct (full name, driver id) choices, names exactly as stored."""
    return drivers.select(full_name("givenName", "familyName").alias("full_name"), F.col("driverId").alias("driver_id")).distinct()


def seasons_by_driver_name(drivers: DataFrame, given: str = DEFAULT_GIVEN, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Seasons in which a driver with exactly this given and family name
    appears, ascending. The names are bound values, never pasted into SQL."""
    return (
        drivers.where((F.col("givenName") == F.lit(given)) & (F.col("familyName") == F.lit(family)))
        .select(_season_int().alias("season"))
        .where(F.col("season").isNotNull())
        .distinct()
        .orderBy("season")
    )


def lap_trace(laps: DataFrame, series: str, season: str, round_: str, driver_id: str) -> DataFrame:
    """One driver's laps in one race (stored text compared exactly), in
    numeric lap order, NULL lap numbers last."""
    return (
        laps.where(
            (F.col("series") == F.lit(series))
            & (F.col("season") == F.lit(season))
            & (F.col("round") == F.lit(round_))
            & (F.col("driverId") == F.lit(driver_id))
        )
        .select(
            text_int("lapNumber").alias("lap_number"),
            F.col("position"),
            F.col("lapTime").alias("lap_time"),
            F.col("load_id"),
        )
        .orderBy(F.asc_nulls_last("lap_number"))
    )


# Reference SQL (DuckDB) with the default parameters, over the landing tables.

_TS = "(CASE WHEN regexp_full_match(trim(CAST(season AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(season AS VARCHAR), ' ') AS INTEGER) END)"
_TR = "(CASE WHEN regexp_full_match(trim(CAST(round AS VARCHAR), ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(round AS VARCHAR), ' ') AS INTEGER) END)"

DRIVER_RACE_SEASONS_SQL = f"""
SELECT DISTINCT d.series, d.season
FROM (SELECT series, {_TS} AS season FROM drivers WHERE "driverId" = '{DEFAULT_DRIVER}') d
JOIN (SELECT DISTINCT series, {_TS} AS season FROM races) r ON d.series = r.series AND d.season = r.season
WHERE d.season IS NOT NULL
"""

DRIVER_RACE_ROUNDS_SQL = f"""
WITH s AS ({DRIVER_RACE_SEASONS_SQL})
SELECT DISTINCT r.series, r.season, r.round
FROM (SELECT series, {_TS} AS season, {_TR} AS round FROM races) r
JOIN s ON r.series = s.series AND r.season = s.season
WHERE r.round IS NOT NULL
"""

REQUEST_URLS_SQL = f"""
WITH s AS ({DRIVER_RACE_SEASONS_SQL}), r AS ({DRIVER_RACE_ROUNDS_SQL}),
u AS (
  SELECT '{FEED_BASE}/' || series || '/' || season || '/driverstandings.json?limit=100' AS url, series,
         'driverstandings' AS entity, season, CAST(NULL AS INTEGER) AS round FROM s
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/races.json?limit=100', series, 'races', season, NULL FROM s
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/circuits.json?limit=300', series, 'circuits', season, NULL FROM s
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/drivers/{DEFAULT_DRIVER}/laps.json?limit=300', series, 'laps', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/drivers/{DEFAULT_DRIVER}/pitstops.json?limit=300', series, 'pitstops', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/driverstandings.json?limit=300', series, 'driverstandings', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/constructorstandings.json?limit=300', series, 'constructorstandings', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/qualifying.json?limit=300', series, 'qualifying', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/sprint.json?limit=300', series, 'sprint', season, round FROM r
  UNION ALL SELECT '{FEED_BASE}/' || series || '/' || season || '/' || round || '/results.json?limit=100&offset=0', series, 'results', season, round FROM r
)
SELECT * FROM u
"""

DISTINCT_SEASONS_SQL = f"SELECT DISTINCT series, {_TS} AS season FROM drivers WHERE {_TS} IS NOT NULL"

DRIVER_OPTIONS_SQL = 'SELECT DISTINCT "givenName" || \' \' || "familyName" AS full_name, "driverId" AS driver_id FROM drivers'

SEASONS_BY_DRIVER_NAME_SQL = f"""
SELECT DISTINCT {_TS} AS season FROM drivers
WHERE "givenName" = '{DEFAULT_GIVEN}' AND "familyName" = '{DEFAULT_FAMILY}' AND {_TS} IS NOT NULL
ORDER BY season
"""

LAP_TRACE_SQL = f"""
WITH p AS (SELECT min(series) AS series FROM laps
           WHERE season = '2026' AND round = '1' AND "driverId" = '{DEFAULT_DRIVER}')
SELECT (CASE WHEN regexp_full_match(trim("lapNumber", ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim("lapNumber", ' ') AS INTEGER) END) AS lap_number,
       position, "lapTime" AS lap_time, load_id
FROM laps, p
WHERE laps.series = p.series AND season = '2026' AND round = '1' AND "driverId" = '{DEFAULT_DRIVER}'
ORDER BY lap_number NULLS LAST
"""

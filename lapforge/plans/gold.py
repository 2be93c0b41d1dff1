"""Gold models: reports for end users."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.functions import sqltext
from lapforge.functions.text import status_in_list
from lapforge.plans.silver import SILVER_SQL

DEFAULT_DRIVER = "tarvo_quennell"
DEFAULT_SEASON = 2026

PARAMS_SCHEMA = T.StructType([T.StructField("driver_id", T.StringType()), T.StructField("season_year", T.IntegerType())])


def driver_season_params(spark: SparkSession, rows: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """The parameter relation of (driver_id, season_year) rows the report is
    run for; by default one row for the tracked driver's latest season."""
    rows = list(rows) if rows is not None else [(DEFAULT_DRIVER, DEFAULT_SEASON)]
    return spark.createDataFrame(rows, PARAMS_SCHEMA)


def race_outcome_flags(df: DataFrame, statuses=None) -> DataFrame:
    """Adds places gained (grid - finish, NULL if either is NULL), a podium
    flag (finish <= 3) and a did-not-finish flag (no finish position, or a
    status in the DNF list). Flags are 0/1, never NULL."""
    dnf = status_in_list("status") if statuses is None else status_in_list("status", statuses)
    return (
        df.withColumn("positions_gained", (F.col("grid_position") - F.col("finish_position")).cast("int"))
        .withColumn("is_podium", F.when(F.col("finish_position") <= 3, 1).otherwise(0).cast("int"))
        .withColumn(
            "is_dnf",
            F.when(F.col("finish_position").isNull() | F.coalesce(dnf, F.lit(False)), 1).otherwise(0).cast("int"),
        )
    )


def driver_season_race_results(fct_results: DataFrame, dim_races: DataFrame, params: DataFrame) -> DataFrame:
    """How each requested driver did in every race of a requested season.

    Results are first narrowed to the requested (driver, season) pairs - the
    parameter relation is small, so Spark broadcasts it by its own size limit - and
    only then joined to the race calendar on series, season and round, so the
    large fact table is scanned once and never shuffled whole. Every matching
    combination gives a row (a race or result landed twice multiplies rows);
    NULL keys never match. Ordered by round.
    """
    p = params.select(F.col("driver_id").alias("__p_driver"), F.col("season_year").cast("int").alias("__p_season"))
    res = fct_results.join(
        p, (fct_results["driver_id"] == p["__p_driver"]) & (fct_results["season_year"] == p["__p_season"]), "inner"
    )
    seasons = p.select(F.col("__p_season").alias("__s")).distinct()
    races = dim_races.join(seasons, dim_races["season_year"] == seasons["__s"], "left_semi").select(
        F.col("series").alias("__r_series"),
        F.col("season_year").alias("__r_season"),
        F.col("round").alias("__r_round"),
        "race_name",
        "circuit_id",
        "circuit_name",
    )
    joined = res.select(
        "series", "season_year", "round", "driver_id", "constructor_id", "grid_position", "finish_position",
        "points", "laps_completed", "status",
    ).join(
        races,
        (F.col("series") == F.col("__r_series"))
        & (F.col("season_year") == F.col("__r_season"))
        & (F.col("round") == F.col("__r_round")),
        "inner",
    )
    out = race_outcome_flags(joined).select(
        "season_year", "round", "race_name", "circuit_id", "circuit_name", "driver_id", "constructor_id",
        "grid_position", "finish_position", "points", "laps_completed", "status", "positions_gained",
        "is_podium", "is_dnf", "series",
    )
    return out.orderBy("round")


# Reference SQL (DuckDB) of the flagship report with its default parameters.
DRIVER_SEASON_RACE_RESULTS_SQL = f"""
WITH params AS (SELECT '{DEFAULT_DRIVER}' AS driver_id, {DEFAULT_SEASON} AS season_year),
res AS ({SILVER_SQL['fct_results']}),
races AS ({SILVER_SQL['dim_races']})
SELECT r.season_year, r.round, ra.race_name, ra.circuit_id, ra.circuit_name, r.driver_id, r.constructor_id,
       r.grid_position, r.finish_position, r.points, r.laps_completed, r.status,
       CAST(r.grid_position - r.finish_position AS INTEGER) AS positions_gained,
       CAST(CASE WHEN r.finish_position <= 3 THEN 1 ELSE 0 END AS INTEGER) AS is_podium,
       CAST(CASE WHEN r.finish_position IS NULL
                   OR lower({sqltext.strip('r.status')}) IN ('dnf', 'dsq', 'did not finish', 'disqualified')
                 THEN 1 ELSE 0 END AS INTEGER) AS is_dnf,
       r.series
FROM res r
JOIN races ra ON r.series = ra.series AND r.season_year = ra.season_year AND r.round = ra.round
JOIN params p ON r.season_year = p.season_year AND r.driver_id = p.driver_id
ORDER BY r.round
"""

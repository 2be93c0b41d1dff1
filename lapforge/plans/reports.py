"""Race analytics over the landing tables.

Landing tables are append-only and hold repeats (a stage re-run inside one
load, or a late re-fetch in a later load). Every report therefore first picks
the *counted* row per natural key with the rules below, then aggregates.

* A race is (series, season, round); season and round are read as integers
  from text without surrounding blanks, and rows where they are not integers
  are dropped.
* Results: per (race, driverId) the row of the greatest load_id, then the
  greatest points, then the smallest position text.
* Laps: per (race, driverId, lap number) only rows of the greatest load_id
  count; of those the smallest lap time; laps without a time are dropped.

Picks are grouped ``min`` aggregations over structs rather than windows:
Spark reduces each key on every input partition before the shuffle, so one
driver (or one hot key) with a very large share of rows is never sorted whole
inside a single task. The few windows left are partitioned by a race or a
season, whose size is bounded by the entrants of a race or season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions import sqltext
from lapforge.functions.casts import text_int, text_number
from lapforge.functions.text import DNF_STATUSES, strip_blanks
from lapforge.functions.timing import lap_ms
from lapforge.operators.dedupe import latest_load_rows, newest_smallest

RACE = ["series", "season", "round"]


def with_race(df: DataFrame) -> DataFrame:
    """Replace season and round by their integer values; drop rows where
    either is not an integer."""
    return (
        df.withColumn("season", text_int("season"))
        .withColumn("round", text_int("round"))
        .where(F.col("season").isNotNull() & F.col("round").isNotNull())
    )


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


# ---------------------------------------------------------------------------
# counted rows


def counted_results(results: DataFrame) -> DataFrame:
    """One counted result per (race, driverId), with typed points (0 when not
    numeric), position and grid (NULL when not integers)."""
    r = with_race(results).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        F.col("load_id"),
        F.coalesce(text_number("points"), F.lit(0.0)).alias("points"),
        F.col("position").alias("position_text"),
        text_int("position").alias("position"),
        text_int("grid").alias("grid"),
        F.col("constructorId").alias("constructor_id"),
        F.col("status"),
        F.col("circuitId").alias("circuit_id"),
    )
    best = F.min(
        F.struct(
            (-F.col("load_id")).alias("k1"),
            (-F.col("points")).alias("k2"),
            *[c.alias(f"k3{i}") for i, c in enumerate(_nulls_last(F.col("position_text")))],
            F.col("points"),
            F.col("position"),
            F.col("grid"),
            F.col("constructor_id"),
            F.col("status"),
            F.col("circuit_id"),
        )
    ).alias("b")
    return r.groupBy(*RACE, "driver_id").agg(best).select(
        *RACE, "driver_id", "b.points", "b.position", "b.grid", "b.constructor_id", "b.status", "b.circuit_id"
    )


def counted_laps(laps: DataFrame) -> DataFrame:
    """One timed lap per (race, driverId, lap number): among rows of the
    greatest load_id for the key, the smallest lap time. Laps whose counted
    rows have no time are dropped. A NULL driver or lap number forms its own
    key."""
    r = with_race(laps).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        text_int("lapNumber").alias("lap_number"),
        F.col("load_id"),
        lap_ms("lapTime").alias("ms"),
        strip_blanks("lapTime").alias("lap_time"),
        F.col("circuitId").alias("circuit_id"),
    )
    best = F.min(
        F.struct(
            (-F.col("load_id")).alias("k1"),
            F.col("ms").isNull().alias("k2"),
            F.col("ms"),
            F.col("lap_time"),
            F.col("circuit_id"),
        )
    ).alias("b")
    return (
        r.groupBy(*RACE, "driver_id", "lap_number")
        .agg(best)
        .where(F.col("b.ms").isNotNull())
        .select(*RACE, "driver_id", "lap_number", "b.ms", "b.lap_time", "b.circuit_id")
    )


def counted_lap_times(laps: DataFrame) -> DataFrame:
    """Like :func:`counted_laps` but only the lap time in ms, picked with a
    hash aggregation (no strings carried)."""
    r = with_race(laps).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        text_int("lapNumber").alias("lap_number"),
        F.col("load_id"),
        lap_ms("lapTime").alias("ms"),
    )
    return newest_smallest(r, RACE + ["driver_id", "lap_number"], "load_id", "ms", "ms").where(F.col("ms").isNotNull())


# ---------------------------------------------------------------------------
# results reports


def latest_results(results: DataFrame) -> DataFrame:
    """Per (series, season, round, driverId), compared exactly as stored text,
    the distinct rows of the newest load holding that key."""
    return latest_load_rows(results, ["series", "season", "round", "driverId"]).select(*results.columns)


def season_points_table(results: DataFrame) -> DataFrame:
    """Championship table per series and season recomputed from results."""
    c = counted_results(results)
    t = c.groupBy("series", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("points").alias("points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
    )
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"), F.asc_nulls_last("driver_id"))
    return t.withColumn("rank", F.row_number().over(w)).select(
        "series", "season", "driver_id", "races", "points", "wins", "podiums", "rank"
    )


def constructor_season_points(results: DataFrame) -> DataFrame:
    """Constructor totals per series and season from counted results."""
    c = counted_results(results).where(F.col("constructor_id").isNotNull() & (F.col("constructor_id") != "N/A"))
    t = c.groupBy("series", "season", "constructor_id").agg(
        F.sum("points").alias("points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
    )
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"), F.asc("constructor_id"))
    return t.withColumn("rank", F.row_number().over(w)).select(
        "series", "season", "constructor_id", "points", "wins", "rank"
    )


def driver_career_summary(results: DataFrame, statuses=DNF_STATUSES) -> DataFrame:
    """Career totals per driver over all championships."""
    c = counted_results(results)
    dnf = _retired(statuses)
    return c.groupBy("driver_id").agg(
        F.countDistinct("series").alias("championships"),
        F.countDistinct("series", "season").alias("seasons"),
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count(F.when(dnf, 1)).alias("dnfs"),
    )


def _retired(statuses=DNF_STATUSES) -> Column:
    """A counted result is a retirement when it has no finishing position or
    its status is one of the listed retirement statuses."""
    return F.col("position").isNull() | F.coalesce(F.lower(strip_blanks("status")).isin(list(statuses)), F.lit(False))


def points_progression(results: DataFrame) -> DataFrame:
    """Each driver's points and wins so far after every round they took part
    in, per series and season, from counted results. The running window holds
    one driver's rounds of one season."""
    c = counted_results(results)
    w = Window.partitionBy("series", "season", "driver_id").orderBy("round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return c.select(
        "series",
        "season",
        "round",
        "driver_id",
        "points",
        F.sum("points").over(w).alias("points_so_far"),
        F.count(F.when(F.col("position") == 1, 1)).over(w).alias("wins_so_far"),
    )


def sprint_points_table(sprint: DataFrame) -> DataFrame:
    """Sprint championship table per series and season: the counted sprint
    result per driver and round (same rule as race results), then points,
    wins, podiums and rank."""
    c = counted_results(sprint)
    t = c.groupBy("series", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("sprints"),
        F.sum("points").alias("points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
    )
    w = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc("wins"), F.asc_nulls_last("driver_id"))
    return t.withColumn("rank", F.row_number().over(w)).select(
        "series", "season", "driver_id", "sprints", "points", "wins", "podiums", "rank"
    )


def sprint_vs_race_form(sprint: DataFrame, results: DataFrame) -> DataFrame:
    """Per driver and season: over the weekends where the driver has a
    classified counted result in both the sprint and the race, how many such
    weekends, and the mean finishing position in each."""
    keys = RACE + ["driver_id"]
    sp = counted_results(sprint).where(F.col("position").isNotNull()).select(*keys, F.col("position").alias("sprint_pos"))
    rc = counted_results(results).where(F.col("position").isNotNull()).select(*keys, F.col("position").alias("race_pos"))
    return sp.join(rc, keys).groupBy("series", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("weekends"),
        F.avg("sprint_pos").alias("mean_sprint_position"),
        F.avg("race_pos").alias("mean_race_position"),
    )


def constructor_reliability(results: DataFrame, statuses=DNF_STATUSES) -> DataFrame:
    """Per constructor and season: cars started, cars classified, retirements
    and the retirement rate, from counted results."""
    c = counted_results(results).where(F.col("constructor_id").isNotNull() & (F.col("constructor_id") != "N/A"))
    return (
        c.groupBy("series", "season", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count("position").alias("classified"),
            F.count(F.when(_retired(statuses), 1)).alias("retirements"),
        )
        .withColumn("retirement_rate", F.col("retirements") / F.col("starts"))
    )


def grid_vs_finish_by_circuit(results: DataFrame) -> DataFrame:
    """Per circuit: mean places gained from grid to finish and the share of
    entries that gained places (pit-lane starts, grid 0, excluded)."""
    c = counted_results(results).where(
        F.col("grid").isNotNull() & F.col("position").isNotNull() & (F.col("grid") > 0)
    )
    gained = F.col("grid") - F.col("position")
    return c.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(gained.cast("double")).alias("mean_gained"),
        F.avg(F.when(gained > 0, 1.0).otherwise(0.0)).alias("share_gaining"),
    )


def standings_reconciliation(driverstandings: DataFrame, results: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Published standings whose points differ from the points summed from
    counted results up to and including the standing's round.

    Standings and per-round result points are stacked into one relation and a
    running sum per (series, season, driver) - ordered by round, results
    before the standing of the same round - gives each standing its computed
    total. That is one shuffle by driver-season and no range join.
    """
    s = with_race(driverstandings).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        F.col("load_id"),
        text_number("points").alias("pts"),
    )
    best = F.min(F.struct((-F.col("load_id")).alias("k1"), F.col("pts").isNull().alias("k2"), (-F.col("pts")).alias("k3"), F.col("pts")))
    std = (
        s.groupBy(*RACE, "driver_id")
        .agg(best.alias("b"))
        .select(*RACE, "driver_id", F.col("b.pts").alias("published_points"))
        .where(F.col("published_points").isNotNull())
    )
    res = counted_results(results).groupBy(*RACE, "driver_id").agg(F.sum("points").alias("race_points"))
    stacked = res.select(*RACE, "driver_id", F.col("race_points"), F.lit(0).alias("kind"), F.lit(None).cast("double").alias("published_points")).unionByName(
        std.select(*RACE, "driver_id", F.lit(0.0).alias("race_points"), F.lit(1).alias("kind"), "published_points")
    )
    w = (
        Window.partitionBy("series", "season", "driver_id")
        .orderBy("round", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = stacked.withColumn("computed_points", F.sum("race_points").over(w)).where(F.col("kind") == 1)
    return run.select(
        *RACE,
        "driver_id",
        "published_points",
        "computed_points",
        (F.col("published_points") - F.col("computed_points")).alias("difference"),
    ).where(F.abs(F.col("difference")) > tolerance)


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """For each pair of teammates (same constructor in the same race) in a
    season: races together and how often each finished ahead.

    Teammates are found with an equi-join on (race, constructor); a group is one
    team's entries in one race, which is bounded by the size of the field, and
    the pairs are exactly the rows this report returns.
    """
    c = counted_results(results).where(F.col("constructor_id").isNotNull() & (F.col("constructor_id") != "N/A"))
    a = c.select(*RACE, "constructor_id", F.col("driver_id").alias("driver_a"), F.col("position").alias("pa"))
    b = c.select(*RACE, "constructor_id", F.col("driver_id").alias("driver_b"), F.col("position").alias("pb"))
    pairs = a.join(b, RACE + ["constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    both = F.col("pa").isNotNull() & F.col("pb").isNotNull()
    return pairs.groupBy("series", "season", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count(F.when(both & (F.col("pa") < F.col("pb")), 1)).alias("a_ahead"),
        F.count(F.when(both & (F.col("pb") < F.col("pa")), 1)).alias("b_ahead"),
    )


def counted_qualifying(qualifying: DataFrame) -> DataFrame:
    """One qualifying row per (race, driverId): of the greatest load_id, the
    smallest integer position."""
    q = with_race(qualifying).select(
        *RACE, F.col("driverId").alias("driver_id"), "load_id", text_int("position").alias("position")
    )
    return newest_smallest(q, RACE + ["driver_id"], "load_id", "position", "position").withColumn(
        "position", F.col("position").cast("int")
    )


def qualifying_conversion(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per driver and season: pole positions, wins and wins from pole.

    Per-race pole and win flags are stacked and reduced with two grouped
    aggregations - no outer join."""
    q = counted_qualifying(qualifying).select(
        *RACE, "driver_id", (F.col("position") == 1).cast("int").alias("pole"), F.lit(0).alias("win")
    )
    r = counted_results(results).select(
        *RACE, "driver_id", F.lit(0).alias("pole"), (F.col("position") == 1).cast("int").alias("win")
    )
    per_race = q.unionByName(r).groupBy(*RACE, "driver_id").agg(
        F.max(F.coalesce("pole", F.lit(0))).alias("pole"), F.max(F.coalesce("win", F.lit(0))).alias("win")
    )
    return per_race.groupBy("series", "season", "driver_id").agg(
        F.sum("pole").cast("bigint").alias("poles"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum(F.col("pole") * F.col("win")).cast("bigint").alias("wins_from_pole"),
    )


# ---------------------------------------------------------------------------
# lap reports


def driver_race_pace(laps: DataFrame) -> DataFrame:
    """Per driver and race: timed laps, best, mean and median lap time."""
    c = counted_lap_times(laps)
    return c.groupBy(*RACE, "driver_id").agg(
        F.count(F.lit(1)).alias("laps_timed"),
        F.min("ms").alias("best_lap_ms"),
        F.avg("ms").alias("mean_lap_ms"),
        F.median("ms").cast("double").alias("median_lap_ms"),
    )


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest timed lap of each race; ties to the smallest driver, then lap."""
    c = counted_laps(laps)
    best = F.min(
        F.struct(
            "ms",
            *[x.alias(f"d{i}") for i, x in enumerate(_nulls_last(F.col("driver_id")))],
            *[x.alias(f"l{i}") for i, x in enumerate(_nulls_last(F.col("lap_number")))],
            "driver_id",
            "lap_number",
            "lap_time",
        )
    )
    return c.groupBy(*RACE).agg(best.alias("b")).select(
        *RACE, "b.driver_id", "b.lap_number", F.col("b.ms").alias("lap_ms"), "b.lap_time"
    )


def circuit_lap_records(laps: DataFrame) -> DataFrame:
    """The fastest lap ever timed at each circuit, and who set it when."""
    c = counted_laps(laps)
    best = F.min(
        F.struct(
            "ms",
            "season",
            "round",
            *[x.alias(f"s{i}") for i, x in enumerate(_nulls_last(F.col("series")))],
            *[x.alias(f"d{i}") for i, x in enumerate(_nulls_last(F.col("driver_id")))],
            *[x.alias(f"l{i}") for i, x in enumerate(_nulls_last(F.col("lap_number")))],
            "series",
            "driver_id",
            "lap_number",
        )
    )
    return c.groupBy("circuit_id").agg(best.alias("b")).select(
        "circuit_id", F.col("b.ms").alias("lap_ms"), "b.series", "b.season", "b.round", "b.driver_id", "b.lap_number"
    )


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Per driver and race: places gained and lost on track from lap to lap.

    Counted laps: per (race, driver, lap number) the rows of the greatest load,
    of those the smallest integer position; laps without a position (or
    without a lap number, which cannot be ordered) are skipped.
    """
    r = with_race(laps).select(
        *RACE,
        F.col("driverId").alias("driver_id"),
        text_int("lapNumber").alias("lap_number"),
        "load_id",
        text_int("position").alias("position"),
    )
    c = newest_smallest(r, RACE + ["driver_id", "lap_number"], "load_id", "position", "position").where(
        F.col("position").isNotNull() & F.col("lap_number").isNotNull()
    )
    w = Window.partitionBy(*RACE, "driver_id").orderBy("lap_number")
    d = c.withColumn("prev", F.lag("position").over(w))
    return d.groupBy(*RACE, "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum(F.greatest(F.col("prev") - F.col("position"), F.lit(0))).cast("bigint").alias("places_gained"),
        F.sum(F.greatest(F.col("position") - F.col("prev"), F.lit(0))).cast("bigint").alias("places_lost"),
    ).select(
        *RACE,
        "driver_id",
        "laps",
        F.coalesce("places_gained", F.lit(0).cast("bigint")).alias("places_gained"),
        F.coalesce("places_lost", F.lit(0).cast("bigint")).alias("places_lost"),
    )


def stint_summary(laps: DataFrame, pitstops: DataFrame) -> DataFrame:
    """Split each driver's race into stints between pit stops.

    Timed laps and distinct stop laps are stacked per (race, driver) and a
    running count of stops seen so far (a stop at lap s sorts after lap s)
    numbers each lap's stint: stint = 1 + number of stop laps before it.
    """
    c = counted_lap_times(laps).where(F.col("lap_number").isNotNull())
    stops = (
        with_race(pitstops)
        .select(*RACE, F.col("driverId").alias("driver_id"), text_int("lap").alias("lap_number"))
        .where(F.col("lap_number").isNotNull())
        .distinct()
    )
    stacked = c.select(*RACE, "driver_id", "lap_number", "ms", F.lit(0).alias("is_stop")).unionByName(
        stops.select(*RACE, "driver_id", "lap_number", F.lit(None).cast("bigint").alias("ms"), F.lit(1).alias("is_stop"))
    )
    w = (
        Window.partitionBy(*RACE, "driver_id")
        .orderBy("lap_number", "is_stop")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = stacked.withColumn("stint", (F.sum("is_stop").over(w) + 1).cast("int")).where(F.col("is_stop") == 0)
    return numbered.groupBy(*RACE, "driver_id", "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("ms").alias("mean_lap_ms"),
    )


def counted_stops(pitstops: DataFrame) -> DataFrame:
    """One pit stop per (race, driverId, stop number): of the rows of the
    greatest load_id, the one with the smallest known duration, in seconds."""
    p = (
        with_race(pitstops)
        .select(
            *RACE,
            F.col("driverId").alias("driver_id"),
            text_int("stop").alias("stop"),
            "load_id",
            lap_ms("duration").alias("ms"),
        )
        .where(F.col("stop").isNotNull())
    )
    return newest_smallest(p, RACE + ["driver_id", "stop"], "load_id", "ms", "ms").withColumn(
        "secs", F.col("ms").cast("double") / 1000.0
    )


def pit_stop_summary(pitstops: DataFrame) -> DataFrame:
    """Per driver and race: stops made, total and shortest stationary time,
    over the counted stops."""
    c = counted_stops(pitstops)
    return c.groupBy(*RACE, "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("secs").alias("total_s"),
        F.min("secs").alias("shortest_s"),
    )


def constructor_pit_stop_speed(pitstops: DataFrame, results: DataFrame) -> DataFrame:
    """Per constructor and season: timed pit stops, mean and median
    stationary time. A stop belongs to the constructor of the counted result
    of the same driver and race; stops without a duration, or of a driver
    with no result in that race, are not counted."""
    stops = counted_stops(pitstops).where(F.col("secs").isNotNull())
    teams = counted_results(results).where(
        F.col("constructor_id").isNotNull() & (F.col("constructor_id") != "N/A")
    ).select(*RACE, "driver_id", "constructor_id")
    return stops.join(teams, RACE + ["driver_id"]).groupBy("series", "season", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("secs").alias("mean_s"),
        F.median("secs").alias("median_s"),
    )


def best_qualifying_laps(qualifying: DataFrame) -> DataFrame:
    """Each driver's quickest Q1, Q2 and Q3 lap per season, and the race where
    it was set (ties: earliest round, then smallest time text). All rows count."""
    q = qualifying.select(
        "series",
        text_int("season").alias("season"),
        text_int("round").alias("round"),
        F.col("driverId").alias("driver_id"),
        strip_blanks("raceName").alias("race_name"),
        F.stack(
            F.lit(3),
            F.lit("Q1"), F.col("Q1"),
            F.lit("Q2"), F.col("Q2"),
            F.lit("Q3"), F.col("Q3"),
        ).alias("session", "t"),
    )
    q = q.select("*", lap_ms("t").alias("ms"), strip_blanks("t").alias("best_time")).where(F.col("ms").isNotNull())
    best = F.min(
        F.struct(
            "ms",
            *[x.alias(f"r{i}") for i, x in enumerate(_nulls_last(F.col("round")))],
            "best_time",
            *[x.alias(f"n{i}") for i, x in enumerate(_nulls_last(F.col("race_name")))],
            "round",
            "race_name",
        )
    )
    return q.groupBy("series", "season", "driver_id", "session").agg(best.alias("b")).select(
        "series", "season", "driver_id", "session", F.col("b.ms").alias("best_ms"), "b.best_time", "b.round", "b.race_name"
    )


# ---------------------------------------------------------------------------
# approximate reports


def approx_distinct_drivers(laps: DataFrame) -> DataFrame:
    """Estimated distinct drivers with lap timings per series and season.

    One partially aggregated pass over a HyperLogLog sketch, which is exact for
    small groups. A season whose driver ids are all NULL counts 0.
    """
    drivers = F.hll_sketch_estimate(F.hll_sketch_agg("driverId", 14))
    return laps.groupBy("series", "season").agg(F.coalesce(drivers, F.lit(0)).cast("bigint").alias("drivers_est"))


def approx_lap_time_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit over all
    timed laps (repeats included), with a rank error of at most 1/accuracy."""
    t = laps.select(F.col("circuitId").alias("circuit_id"), lap_ms("lapTime").alias("ms")).where(F.col("ms").isNotNull())
    return t.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ms", [0.5, 0.9], accuracy).alias("q"),
    ).select("circuit_id", "n", F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p90_ms"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written with window functions rather than the
# grouped picks above, over the landing tables registered under their names.

_S = sqltext


def _counted_results_cte(table: str, name: str = "cr") -> str:
    """CTE ``name`` (with helper ``name``0): the counted result row per race
    and driver of ``table``."""
    return f"""
{name}0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id, load_id,
         COALESCE({_S.tnum('points')}, 0.0) AS points, position AS position_text, {_S.tint('position')} AS position,
         {_S.tint('grid')} AS grid, "constructorId" AS constructor_id, status, "circuitId" AS circuit_id
  FROM {table}
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL
),
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series, season, round, driver_id
      ORDER BY load_id DESC, points DESC, position_text ASC NULLS LAST, position ASC NULLS FIRST,
               grid ASC NULLS FIRST, constructor_id ASC NULLS FIRST, status ASC NULLS FIRST,
               circuit_id ASC NULLS FIRST) AS rn
    FROM {name}0) WHERE rn = 1
)"""


_COUNTED_RESULTS_CTE = _counted_results_cte("results")


_COUNTED_LAPS_CTE = f"""
l0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.tint('"lapNumber"')} AS lap_number, load_id, {_S.lap_ms('"lapTime"')} AS ms,
         {_S.strip('"lapTime"')} AS lap_time, "circuitId" AS circuit_id
  FROM laps
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL
),
cl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series, season, round, driver_id, lap_number
      ORDER BY load_id DESC, ms ASC NULLS LAST, lap_time ASC NULLS FIRST, circuit_id ASC NULLS FIRST) AS rn
    FROM l0) WHERE rn = 1 AND ms IS NOT NULL
)"""

LATEST_RESULTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM results),
m AS (SELECT *, max(load_id) OVER (PARTITION BY series, season, round, "driverId") AS newest FROM d)
SELECT * EXCLUDE (newest) FROM m WHERE load_id = newest
"""

SEASON_POINTS_TABLE_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
t AS (
  SELECT series, season, driver_id, count(*) AS races, sum(points) AS points,
         count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums
  FROM cr GROUP BY series, season, driver_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY series, season
                ORDER BY points DESC, wins DESC, driver_id ASC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

CONSTRUCTOR_SEASON_POINTS_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
t AS (
  SELECT series, season, constructor_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins
  FROM cr WHERE constructor_id IS NOT NULL AND constructor_id <> 'N/A'
  GROUP BY series, season, constructor_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY series, season
                ORDER BY points DESC, wins DESC, constructor_id ASC) AS INTEGER) AS rank
FROM t
"""

POINTS_PROGRESSION_SQL = f"""
WITH {_COUNTED_RESULTS_CTE}
SELECT series, season, round, driver_id, points,
       sum(points) OVER w AS points_so_far,
       count(*) FILTER (WHERE position = 1) OVER w AS wins_so_far
FROM cr
WINDOW w AS (PARTITION BY series, season, driver_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SPRINT_POINTS_TABLE_SQL = f"""
WITH {_counted_results_cte("sprint")},
t AS (
  SELECT series, season, driver_id, count(*) AS sprints, sum(points) AS points,
         count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums
  FROM cr GROUP BY series, season, driver_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY series, season
                ORDER BY points DESC, wins DESC, driver_id ASC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

SPRINT_VS_RACE_FORM_SQL = f"""
WITH {_counted_results_cte("sprint", "cs")},
{_COUNTED_RESULTS_CTE}
SELECT cs.series, cs.season, cs.driver_id, count(*) AS weekends,
       avg(cs.position) AS mean_sprint_position, avg(cr.position) AS mean_race_position
FROM cs JOIN cr ON cs.series = cr.series AND cs.season = cr.season AND cs.round = cr.round AND cs.driver_id = cr.driver_id
WHERE cs.position IS NOT NULL AND cr.position IS NOT NULL
GROUP BY cs.series, cs.season, cs.driver_id
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH {_COUNTED_RESULTS_CTE}
SELECT series, season, constructor_id, count(*) AS starts, count(position) AS classified,
       count(*) FILTER (WHERE position IS NULL
             OR lower({_S.strip('status')}) IN ('dnf', 'dsq', 'did not finish', 'disqualified')) AS retirements,
       retirements / starts AS retirement_rate
FROM cr WHERE constructor_id IS NOT NULL AND constructor_id <> 'N/A'
GROUP BY series, season, constructor_id
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {_COUNTED_RESULTS_CTE}
SELECT driver_id, count(DISTINCT series) AS championships, count(DISTINCT (series, season)) AS seasons,
       count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(points) AS points,
       count(*) FILTER (WHERE position IS NULL
             OR lower({_S.strip('status')}) IN ('dnf', 'dsq', 'did not finish', 'disqualified')) AS dnfs
FROM cr GROUP BY driver_id
"""

GRID_VS_FINISH_BY_CIRCUIT_SQL = f"""
WITH {_COUNTED_RESULTS_CTE}
SELECT circuit_id, count(*) AS entries, avg(CAST(grid - position AS DOUBLE)) AS mean_gained,
       avg(CASE WHEN grid - position > 0 THEN 1.0 ELSE 0.0 END) AS share_gaining
FROM cr WHERE grid IS NOT NULL AND position IS NOT NULL AND grid > 0
GROUP BY circuit_id
"""

STANDINGS_RECONCILIATION_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
s0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id, load_id,
         {_S.tnum('points')} AS pts
  FROM driverstandings
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL
),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round, driver_id
                                 ORDER BY load_id DESC, pts DESC NULLS LAST) AS rn
    FROM s0) WHERE rn = 1 AND pts IS NOT NULL
),
j AS (
  SELECT s.series, s.season, s.round, s.driver_id, s.pts AS published_points,
         COALESCE((SELECT sum(points) FROM cr WHERE cr.series = s.series AND cr.season = s.season
                   AND cr.driver_id IS NOT DISTINCT FROM s.driver_id AND cr.round <= s.round), 0.0) AS computed_points
  FROM s
)
SELECT *, published_points - computed_points AS difference
FROM j WHERE abs(published_points - computed_points) > 0.001
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
t AS (SELECT * FROM cr WHERE constructor_id IS NOT NULL AND constructor_id <> 'N/A')
SELECT a.series, a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races_together,
       count(*) FILTER (WHERE a.position IS NOT NULL AND b.position IS NOT NULL AND a.position < b.position) AS a_ahead,
       count(*) FILTER (WHERE a.position IS NOT NULL AND b.position IS NOT NULL AND b.position < a.position) AS b_ahead
FROM t a JOIN t b ON a.series = b.series AND a.season = b.season AND a.round = b.round
  AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.series, a.season, a.constructor_id, a.driver_id, b.driver_id
"""

QUALIFYING_CONVERSION_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
q0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id, load_id,
         {_S.tint('position')} AS position
  FROM qualifying WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL
),
q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driver_id
                                              ORDER BY load_id DESC, position ASC NULLS LAST) AS rn FROM q0)
  WHERE rn = 1
),
per_race AS (
  SELECT COALESCE(q.series, cr.series) AS series, COALESCE(q.season, cr.season) AS season,
         COALESCE(q.round, cr.round) AS round, COALESCE(q.driver_id, cr.driver_id) AS driver_id,
         CASE WHEN q.position = 1 THEN 1 ELSE 0 END AS pole, CASE WHEN cr.position = 1 THEN 1 ELSE 0 END AS win
  FROM q FULL OUTER JOIN cr ON q.series = cr.series AND q.season = cr.season AND q.round = cr.round
    AND q.driver_id IS NOT DISTINCT FROM cr.driver_id
)
SELECT series, season, driver_id, CAST(sum(pole) AS BIGINT) AS poles, CAST(sum(win) AS BIGINT) AS wins,
       CAST(sum(pole * win) AS BIGINT) AS wins_from_pole
FROM per_race GROUP BY series, season, driver_id
"""

DRIVER_RACE_PACE_SQL = f"""
WITH {_COUNTED_LAPS_CTE}
SELECT series, season, round, driver_id, count(*) AS laps_timed, min(ms) AS best_lap_ms,
       avg(ms) AS mean_lap_ms, CAST(quantile_cont(ms, 0.5) AS DOUBLE) AS median_lap_ms
FROM cl GROUP BY series, season, round, driver_id
"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH {_COUNTED_LAPS_CTE}
SELECT series, season, round, driver_id, lap_number, ms AS lap_ms, lap_time FROM (
  SELECT *, row_number() OVER (PARTITION BY series, season, round
                               ORDER BY ms, driver_id ASC NULLS LAST, lap_number ASC NULLS LAST, lap_time) AS r
  FROM cl) WHERE r = 1
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {_COUNTED_LAPS_CTE}
SELECT circuit_id, ms AS lap_ms, series, season, round, driver_id, lap_number FROM (
  SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY ms, season, round, series ASC NULLS LAST,
                               driver_id ASC NULLS LAST, lap_number ASC NULLS LAST) AS r
  FROM cl) WHERE r = 1
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH l0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.tint('"lapNumber"')} AS lap_number, load_id, {_S.tint('position')} AS position
  FROM laps WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL
),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driver_id, lap_number
                                              ORDER BY load_id DESC, position ASC NULLS LAST) AS rn FROM l0)
  WHERE rn = 1 AND position IS NOT NULL AND lap_number IS NOT NULL
),
d AS (
  SELECT *, lag(position) OVER (PARTITION BY series, season, round, driver_id ORDER BY lap_number) AS prev FROM l
)
SELECT series, season, round, driver_id, count(*) AS laps,
       CAST(COALESCE(sum(greatest(prev - position, 0)), 0) AS BIGINT) AS places_gained,
       CAST(COALESCE(sum(greatest(position - prev, 0)), 0) AS BIGINT) AS places_lost
FROM d GROUP BY series, season, round, driver_id
"""

STINT_SUMMARY_SQL = f"""
WITH {_COUNTED_LAPS_CTE},
st AS (
  SELECT DISTINCT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.tint('lap')} AS stop_lap
  FROM pitstops
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL AND {_S.tint('lap')} IS NOT NULL
),
n AS (
  SELECT cl.series, cl.season, cl.round, cl.driver_id, cl.lap_number, cl.ms,
         1 + (SELECT count(*) FROM st WHERE st.series = cl.series AND st.season = cl.season AND st.round = cl.round
              AND st.driver_id IS NOT DISTINCT FROM cl.driver_id AND st.stop_lap < cl.lap_number) AS stint
  FROM cl WHERE cl.lap_number IS NOT NULL
)
SELECT series, season, round, driver_id, CAST(stint AS INTEGER) AS stint, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*) AS laps, avg(ms) AS mean_lap_ms
FROM n GROUP BY series, season, round, driver_id, stint
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH p0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.tint('stop')} AS stop, load_id, {_S.lap_ms('duration')} / 1000.0 AS secs
  FROM pitstops
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL AND {_S.tint('stop')} IS NOT NULL
),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driver_id, stop
                                              ORDER BY load_id DESC, secs ASC NULLS LAST) AS rn FROM p0)
  WHERE rn = 1
)
SELECT series, season, round, driver_id, count(*) AS stops, sum(secs) AS total_s, min(secs) AS shortest_s
FROM p GROUP BY series, season, round, driver_id
"""

CONSTRUCTOR_PIT_STOP_SPEED_SQL = f"""
WITH {_COUNTED_RESULTS_CTE},
p0 AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.tint('stop')} AS stop, load_id, {_S.lap_ms('duration')} / 1000.0 AS secs
  FROM pitstops
  WHERE {_S.tint('season')} IS NOT NULL AND {_S.tint('round')} IS NOT NULL AND {_S.tint('stop')} IS NOT NULL
),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, season, round, driver_id, stop
                                              ORDER BY load_id DESC, secs ASC NULLS LAST) AS rn FROM p0)
  WHERE rn = 1 AND secs IS NOT NULL
)
SELECT p.series, p.season, cr.constructor_id, count(*) AS stops, avg(p.secs) AS mean_s, quantile_cont(p.secs, 0.5) AS median_s
FROM p JOIN cr ON p.series = cr.series AND p.season = cr.season AND p.round = cr.round AND p.driver_id = cr.driver_id
WHERE cr.constructor_id IS NOT NULL AND cr.constructor_id <> 'N/A'
GROUP BY p.series, p.season, cr.constructor_id
"""

BEST_QUALIFYING_LAPS_SQL = f"""
WITH q AS (
  SELECT series, {_S.tint('season')} AS season, {_S.tint('round')} AS round, "driverId" AS driver_id,
         {_S.strip('"raceName"')} AS race_name, s.session, s.t
  FROM qualifying,
       LATERAL (VALUES ('Q1', "Q1"), ('Q2', "Q2"), ('Q3', "Q3")) AS s(session, t)
),
v AS (SELECT *, {_S.lap_ms('t')} AS ms, {_S.strip('t')} AS best_time FROM q)
SELECT series, season, driver_id, session, ms AS best_ms, best_time, round, race_name FROM (
  SELECT *, row_number() OVER (PARTITION BY series, season, driver_id, session
                               ORDER BY ms, round ASC NULLS LAST, best_time, race_name ASC NULLS LAST) AS r
  FROM v WHERE ms IS NOT NULL) WHERE r = 1
"""

"""Silver models: cleaned and typed copies of the bronze tables.

Each model is a :func:`~lapforge.operators.conform.conform` rule list: one
output row per input row of all loads, repeats kept, no filter; ``series`` is
copied last. Text is stripped of spaces and no-break spaces (empty becomes
NULL, 'N/A' survives), numbers are read leniently and ids pass unchanged.
``dim_circuits`` additionally keeps one row per circuit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.operators.conform import conform
from lapforge.operators.dedupe import first_per_key
from lapforge.functions import sqltext
from lapforge.functions.casts import flexible_date, lenient_int, text_decimal

_RACE = [
    ("season_year", "int", "season"),
    ("round", "int", "round"),
    ("race_name", "text", "raceName"),
    ("circuit_id", "id", "circuitId"),
    ("circuit_name", "text", "circuitName"),
]
_SERIES = [("series", "id", "series")]

RULES: dict[str, list[tuple[str, str, str]]] = {
    "fct_results": _RACE
    + [
        ("race_date_raw", "text", "date"),
        ("time_raw", "text", "time"),
        ("driver_id", "id", "driverId"),
        ("driver_name", "text", "driverName"),
        ("constructor_id", "id", "constructorId"),
        ("constructor_name", "text", "constructorName"),
        ("grid_position", "int", "grid"),
        ("finish_position", "int", "position"),
        ("points", "double", "points"),
        ("laps_completed", "int", "laps"),
        ("status", "text", "status"),
        ("result_time_raw", "text", "time"),
        ("fastest_lap_number", "int", "fastestLap"),
        ("fastest_lap_time_raw", "text", "fastestLapTime"),
        ("average_speed_raw", "text", "averageSpeed"),
    ]
    + _SERIES,
    "fct_lap_times": _RACE
    + [
        ("race_date_raw", "text", "raceDate"),
        ("lap_number", "int", "lapNumber"),
        ("driver_id", "id", "driverId"),
        ("position_on_lap", "int", "position"),
        ("lap_time_raw", "text", "lapTime"),
    ]
    + _SERIES,
    "fct_pit_stops": _RACE
    + [
        ("race_date_raw", "text", "date"),
        ("race_time_raw", "text", "time"),
        ("driver_id", "id", "driverId"),
        ("lap_number", "int", "lap"),
        ("stop_number", "int", "stop"),
        ("pit_time_of_day_raw", "text", "pitTime"),
        ("stop_duration_raw", "text", "duration"),
    ]
    + _SERIES,
    "fct_qualifying": _RACE
    + [
        ("race_date_raw", "text", "raceDate"),
        ("driver_id", "id", "driverId"),
        ("driver_code", "text", "code"),
        ("given_name", "text", "givenName"),
        ("family_name", "text", "familyName"),
        ("constructor_name", "text", "constructor"),
        ("constructor_id", "id", "constructorId"),
        ("quali_position", "int", "position"),
        ("q1_time_raw", "text", "Q1"),
        ("q2_time_raw", "text", "Q2"),
        ("q3_time_raw", "text", "Q3"),
    ]
    + _SERIES,
    "fct_sprint_results": _RACE
    + [
        ("race_date_raw", "text", "raceDate"),
        ("race_time_raw", "text", "raceTime"),
        ("driver_id", "id", "driverId"),
        ("driver_code", "text", "code"),
        ("given_name", "text", "givenName"),
        ("family_name", "text", "familyName"),
        ("constructor_name", "text", "constructor"),
        ("constructor_id", "id", "constructorId"),
        ("grid_position", "int", "grid"),
        ("finish_position", "int", "position"),
        ("finish_position_text", "text", "positionText"),
        ("points", "double", "points"),
        ("laps_completed", "int", "laps"),
        ("status", "text", "status"),
        ("sprint_time_raw", "text", "sprintTime"),
        ("sprint_time_ms", "bigint", "sprintTimeMillis"),
        ("fastest_lap_number", "int", "fastestLap"),
        ("fastest_lap_time_raw", "text", "fastestLapTime"),
    ]
    + _SERIES,
    "dim_races": _RACE[:4]
    + [
        ("circuit_name", "text", "circuitName"),
        ("latitude", "double", "lat"),
        ("longitude", "double", "long"),
        ("city", "text", "locality"),
        ("country", "text", "country"),
        ("race_date_raw", "text", "raceDate"),
        ("race_time_raw", "text", "raceTime"),
        ("fp1_date_raw", "text", "fp1Date"),
        ("fp1_time_raw", "text", "fp1Time"),
        ("fp2_date_raw", "text", "fp2Date"),
        ("fp2_time_raw", "text", "fp2Time"),
        ("fp3_date_raw", "text", "fp3Date"),
        ("fp3_time_raw", "text", "fp3Time"),
        ("qualifying_date_raw", "text", "qualifyingDate"),
        ("qualifying_time_raw", "text", "qualifyingTime"),
        ("sprint_date_raw", "text", "sprintDate"),
        ("sprint_time_raw", "text", "sprintTime"),
    ]
    + _SERIES,
    "dim_driver_standings": [
        ("season_year", "int", "season"),
        ("round", "int", "round"),
        ("standing_position", "int", "position"),
        ("standing_position_text", "text", "positionText"),
        ("points", "double", "points"),
        ("wins", "int", "wins"),
        ("driver_id", "id", "driverId"),
        ("driver_name", "text", "driverName"),
        ("driver_nationality", "text", "driverNationality"),
        ("driver_dob", "date", "driverDOB"),
        ("driver_code", "text", "driverCode"),
        ("driver_url", "text", "driverUrl"),
        ("constructor_id", "id", "constructorId"),
        ("constructor_name", "text", "constructorName"),
        ("constructor_nationality", "text", "constructorNationality"),
        ("constructor_url", "text", "constructorUrl"),
    ]
    + _SERIES,
    "dim_constructor_standings": [
        ("season_year", "id", "season"),
        ("round", "id", "round"),
        ("standing_position", "id", "position"),
        ("position_text", "text", "positionText"),
        ("points", "id", "points"),
        ("wins", "id", "wins"),
        ("constructor_id", "id", "constructorId"),
        ("constructor_name", "text", "constructorName"),
        ("constructor_nationality", "text", "constructorNationality"),
    ]
    + _SERIES,
    "dim_constructors": [
        ("constructor_id", "id", "constructorId"),
        ("constructor_name", "text", "constructorName"),
        ("constructor_nationality", "text", "constructorNationality"),
        ("season_year", "id", "season"),
        ("round", "id", "round"),
    ]
    + _SERIES,
    "dim_drivers": [
        ("driver_id", "id", "driverId"),
        ("given_name", "text", "givenName"),
        ("family_name", "text", "familyName"),
        ("date_of_birth", "id", "dateOfBirth"),
        ("nationality", "text", "driverNationality"),
        ("constructor_id", "id", "constructorId"),
        ("constructor_name", "text", "constructorName"),
        ("constructor_nationality", "text", "constructorNationality"),
        ("season_year", "id", "season"),
        ("round", "id", "round"),
        ("standing_position", "id", "position"),
        ("standing_position_text", "text", "positionText"),
        ("points", "id", "points"),
        ("wins", "id", "wins"),
    ]
    + _SERIES,
}

# Which bronze table feeds each silver model.
SOURCES = {
    "fct_results": "results",
    "fct_lap_times": "laps",
    "fct_pit_stops": "pitstops",
    "fct_qualifying": "qualifying",
    "fct_sprint_results": "sprint",
    "dim_races": "races",
    "dim_driver_standings": "driverstandings",
    "dim_constructor_standings": "constructorstandings",
    "dim_constructors": "constructorstandings",
    "dim_drivers": "drivers",
    "dim_circuits": "circuits",
}

CIRCUIT_RULES = [
    ("circuit_id", "id", "circuitId"),
    ("circuit_name", "text", "circuitName"),
    ("url", "text", "url"),
    ("city", "text", "locality"),
    ("country", "text", "country"),
    ("latitude", "double", "latitude"),
    ("longitude", "double", "longitude"),
]


def silver_model(name: str, bronze: DataFrame) -> DataFrame:
    """Apply silver model ``name`` to its bronze table."""
    if name == "dim_circuits":
        return dim_circuits(bronze)
    return conform(bronze, RULES[name])


# How each column of the strictly typed results is read; the others stay text.
STRICT_RESULTS = {"round": lenient_int, "grid": lenient_int, "position": lenient_int, "points": lenient_int, "laps": lenient_int, "date": flexible_date}


def _bare(c: str) -> Column:
    """Text without white space around it."""
    return F.btrim(F.col(c), F.lit(" \t\r\n\u00a0"))


def strict_results(results: DataFrame) -> DataFrame:
    """Results under their own names with typed numbers and dates; an unreadable ``averageSpeed`` is NULL."""
    speed = text_decimal(_bare("averageSpeed"), 18, 3)
    typed = {c: read(_bare(c)) for c, read in STRICT_RESULTS.items()} | {"averageSpeed": speed}
    return results.select(*(typed.get(c, F.col(c)).alias(c) for c in results.columns))


def refused_results(results: DataFrame) -> DataFrame:
    """Values that :func:`strict_results` cannot read, with the number of rows that hold them."""
    refused = [
        F.when(F.col(c).isNotNull() & read(_bare(c)).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, read in STRICT_RESULTS.items()
    ]
    return (
        results.select(F.explode(F.array_compact(F.array(*refused))).alias("refused"))
        .groupBy("refused.column_name", "refused.value")
        .agg(F.count("*").alias("row_count"))
    )


def dim_circuits(circuits: DataFrame) -> DataFrame:
    """One cleaned row per circuit id: the copy that comes first by raw name,
    country and locality (ascending, NULLs last), ties broken by the remaining
    output columns. ``rn`` is kept (always 1) as the dimension's row number.

    The pick is a grouped ``min`` over a struct, so it is partially
    aggregated before the shuffle and a circuit with very many copies does not
    land whole in one task.
    """
    raw_keys = [("__k1", "id", "circuitName"), ("__k2", "id", "country"), ("__k3", "id", "locality")]
    keyed = conform(circuits, CIRCUIT_RULES + raw_keys)
    order = ["__k1", "__k2", "__k3"] + [r[0] for r in CIRCUIT_RULES[1:]]
    return first_per_key(keyed, ["circuit_id"], order).select(
        *[r[0] for r in CIRCUIT_RULES], F.lit(1).cast("bigint").alias("rn")
    )


# Reference SQL (DuckDB) for each silver model over the landing tables,
# written from the same column rules with independently spelled expressions.
SILVER_SQL = {name: sqltext.conform_sql(rules, SOURCES[name]) for name, rules in RULES.items()}

DIM_CIRCUITS_SQL = f"""
WITH c AS (
  SELECT "circuitId" AS circuit_id, {sqltext.c('"circuitName"')} AS circuit_name, {sqltext.c('url')} AS url,
         {sqltext.c('locality')} AS city, {sqltext.c('country')} AS country,
         {sqltext.f('latitude')} AS latitude, {sqltext.f('longitude')} AS longitude,
         "circuitName" AS k1, country AS k2, locality AS k3
  FROM circuits
), r AS (
  SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY k1 ASC NULLS LAST, k2 ASC NULLS LAST,
      k3 ASC NULLS LAST, circuit_name ASC NULLS LAST, url ASC NULLS LAST, city ASC NULLS LAST,
      country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM c
)
SELECT circuit_id, circuit_name, url, city, country, latitude, longitude, CAST(rn AS BIGINT) AS rn
FROM r WHERE rn = 1
"""

REFUSED_RESULTS_SQL = r"""
WITH held AS (
  UNPIVOT (SELECT round, grid, position, points, laps, date FROM results)
  ON round, grid, position, points, laps, date INTO NAME column_name VALUE value
), trimmed AS (SELECT *, trim(value, chr(32) || chr(9) || chr(13) || chr(10) || chr(160)) AS t FROM held)
SELECT column_name, value, count(*) AS row_count FROM trimmed
WHERE CASE column_name
  WHEN 'date' THEN NOT regexp_full_match(t, '\d{4}[-/]\d{2}[-/]\d{2}') OR try_cast(replace(t, '/', '-') AS DATE) IS NULL
  ELSE NOT regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') OR try_cast(round(try_cast(t AS DOUBLE)) AS INT) IS NULL
END
GROUP BY ALL
"""

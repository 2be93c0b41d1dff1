"""Landing tables: the feed's responses flattened into flat text tables.

Each entity of the feed has a shred spec. The flat specs write every value as
text, exactly as in the JSON: an absent key becomes ``'N/A'``, an explicit JSON
null stays NULL and numbers keep their JSON text. Two standings specs produce
typed columns with defaults.

All flatteners run over the ``payloads`` table (one row per HTTP response) and
take ``series`` and ``load_id`` from the response row, so one Spark job
flattens every response of every load in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.functions.documents import whole_json_sql
from lapforge.operators.shred import Field, ShredSpec, shred

NA = "N/A"


def _t(name: str, path: str, raw_number: bool = False) -> Field:
    """A text column of a flat landing table."""
    return Field(name, path, "String", absent=NA, raw_number=raw_number)


def _race(prefix: str) -> list[Field]:
    return [
        _t("season", f"{prefix}.season"),
        _t("round", f"{prefix}.round"),
        _t("raceName", f"{prefix}.raceName"),
        _t("circuitId", f"{prefix}.Circuit.circuitId"),
        _t("circuitName", f"{prefix}.Circuit.circuitName"),
    ]


_DRIVER_NAME_PARTS = [
    Field("__given", "@.Driver.givenName"),
    Field("__family", "@.Driver.familyName"),
]

FLAT_SPECS: dict[str, ShredSpec] = {
    "seasons": ShredSpec("seasons", "MRData.SeasonTable.Seasons[*]", (_t("season", "@.season"), _t("url", "@.url"))),
    "circuits": ShredSpec(
        "circuits",
        "MRData.CircuitTable.Circuits[*]",
        (
            _t("circuitId", "@.circuitId"),
            _t("circuitName", "@.circuitName"),
            _t("url", "@.url"),
            _t("locality", "@.Location.locality"),
            _t("country", "@.Location.country"),
            _t("latitude", "@.Location.lat"),
            _t("longitude", "@.Location.long"),
        ),
    ),
    "races": ShredSpec(
        "races",
        "MRData.RaceTable.Races[*]",
        tuple(_race("@"))
        + (
            _t("lat", "@.Circuit.Location.lat"),
            _t("long", "@.Circuit.Location.long"),
            _t("locality", "@.Circuit.Location.locality"),
            _t("country", "@.Circuit.Location.country"),
            _t("raceDate", "@.date"),
            _t("raceTime", "@.time"),
            _t("fp1Date", "@.FirstPractice.date"),
            _t("fp1Time", "@.FirstPractice.time"),
            _t("fp2Date", "@.SecondPractice.date"),
            _t("fp2Time", "@.SecondPractice.time"),
            _t("fp3Date", "@.ThirdPractice.date"),
            _t("fp3Time", "@.ThirdPractice.time"),
            _t("qualifyingDate", "@.Qualifying.date"),
            _t("qualifyingTime", "@.Qualifying.time"),
            _t("sprintDate", "@.Sprint.date"),
            _t("sprintTime", "@.Sprint.time"),
        ),
    ),
    "results": ShredSpec(
        "results",
        "MRData.RaceTable.Races[*].Results[*]",
        tuple(_race("^1"))
        + (
            _t("date", "^1.date"),
            _t("time", "@.Time.time"),
            _t("driverId", "@.Driver.driverId"),
            *_DRIVER_NAME_PARTS,
            _t("constructorId", "@.Constructor.constructorId"),
            _t("constructorName", "@.Constructor.name"),
            _t("grid", "@.grid"),
            _t("position", "@.position"),
            _t("points", "@.points", raw_number=True),
            _t("laps", "@.laps"),
            _t("status", "@.status"),
            _t("fastestLap", "@.FastestLap.lap"),
            _t("fastestLapTime", "@.FastestLap.Time.time"),
            _t("averageSpeed", "@.FastestLap.AverageSpeed.speed"),
        ),
    ),
    "laps": ShredSpec(
        "laps",
        "MRData.RaceTable.Races[*].Laps[*].Timings[*]",
        tuple(_race("^2"))
        + (
            _t("raceDate", "^2.date"),
            _t("lapNumber", "^1.number"),
            _t("driverId", "@.driverId"),
            _t("position", "@.position"),
            _t("lapTime", "@.time"),
        ),
    ),
    "pitstops": ShredSpec(
        "pitstops",
        "MRData.RaceTable.Races[*].PitStops[*]",
        tuple(_race("^1"))
        + (
            _t("date", "^1.date"),
            _t("time", "^1.time"),
            _t("driverId", "@.driverId"),
            _t("lap", "@.lap"),
            _t("stop", "@.stop"),
            _t("pitTime", "@.time"),
            _t("duration", "@.duration"),
        ),
    ),
    "qualifying": ShredSpec(
        "qualifying",
        "MRData.RaceTable.Races[*].QualifyingResults[*]",
        tuple(_race("^1"))
        + (
            _t("raceDate", "^1.date"),
            _t("driverId", "@.Driver.driverId"),
            _t("code", "@.Driver.code"),
            _t("givenName", "@.Driver.givenName"),
            _t("familyName", "@.Driver.familyName"),
            _t("constructor", "@.Constructor.name"),
            _t("constructorId", "@.Constructor.constructorId"),
            _t("position", "@.position"),
            _t("Q1", "@.Q1"),
            _t("Q2", "@.Q2"),
            _t("Q3", "@.Q3"),
        ),
    ),
    "sprint": ShredSpec(
        "sprint",
        "MRData.RaceTable.Races[*].SprintResults[*]",
        tuple(_race("^1"))
        + (
            _t("raceDate", "^1.date"),
            _t("raceTime", "^1.time"),
            _t("driverId", "@.Driver.driverId"),
            _t("code", "@.Driver.code"),
            _t("givenName", "@.Driver.givenName"),
            _t("familyName", "@.Driver.familyName"),
            _t("constructor", "@.Constructor.name"),
            _t("constructorId", "@.Constructor.constructorId"),
            _t("grid", "@.grid"),
            _t("position", "@.position"),
            _t("positionText", "@.positionText"),
            _t("points", "@.points", raw_number=True),
            _t("laps", "@.laps"),
            _t("status", "@.status"),
            _t("sprintTime", "@.Time.time"),
            _t("sprintTimeMillis", "@.Time.millis", raw_number=True),
            _t("fastestLap", "@.FastestLap.lap"),
            _t("fastestLapTime", "@.FastestLap.Time.time"),
        ),
    ),
    "driverstandings": ShredSpec(
        "driverstandings",
        "MRData.StandingsTable.StandingsLists[*].DriverStandings[*]",
        (
            _t("season", "^1.season"),
            _t("round", "^1.round"),
            _t("position", "@.position", raw_number=True),
            _t("positionText", "@.positionText"),
            _t("points", "@.points", raw_number=True),
            _t("wins", "@.wins", raw_number=True),
            _t("driverId", "@.Driver.driverId"),
            *_DRIVER_NAME_PARTS,
            _t("driverNationality", "@.Driver.nationality"),
            _t("driverDOB", "@.Driver.dateOfBirth"),
            _t("driverCode", "@.Driver.code"),
            _t("driverUrl", "@.Driver.url"),
            _t("constructorId", "@.Constructors[0].constructorId"),
            _t("constructorName", "@.Constructors[0].name"),
            _t("constructorNationality", "@.Constructors[0].nationality"),
            _t("constructorUrl", "@.Constructors[0].url"),
        ),
    ),
    "constructorstandings_text": ShredSpec(
        "constructorstandings_text",
        "MRData.StandingsTable.StandingsLists[*].ConstructorStandings[*]",
        (
            _t("season", "^1.season"),
            _t("round", "^1.round"),
            _t("position", "@.position", raw_number=True),
            _t("positionText", "@.positionText"),
            _t("points", "@.points", raw_number=True),
            _t("wins", "@.wins", raw_number=True),
            _t("constructorId", "@.Constructor.constructorId"),
            _t("constructorName", "@.Constructor.name"),
            _t("constructorNationality", "@.Constructor.nationality"),
            _t("constructorUrl", "@.Constructor.url"),
        ),
    ),
}

# Typed specs: constructor standings, and the drivers table with one row per driver and constructor.
TYPED_SPECS: dict[str, ShredSpec] = {
    "constructorstandings": ShredSpec(
        "constructorstandings",
        "MRData.StandingsTable.StandingsLists[*].ConstructorStandings[*]",
        (
            Field("season", "^1.season", "Int32"),
            Field("round", "^1.round", "Int32"),
            Field("position", "@.position", "Int32"),
            Field("positionText", "@.positionText"),
            Field("points", "@.points", "Float64", default="0"),
            Field("wins", "@.wins", "Int32", default="0"),
            Field("constructorId", "@.Constructor.constructorId"),
            Field("constructorName", "@.Constructor.name"),
            Field("constructorNationality", "@.Constructor.nationality"),
            Field("constructorUrl", "@.Constructor.url"),
            Field("schema_version", "", default="v1"),
        ),
    ),
    "drivers": ShredSpec(
        "drivers",
        "MRData.StandingsTable.StandingsLists[*].DriverStandings[*].Constructors[*]",
        (
            Field("season", "^2.season", "Int32"),
            Field("round", "^2.round", "Int32"),
            Field("position", "^1.position", "Int32"),
            Field("positionText", "^1.positionText"),
            Field("points", "^1.points", "Float64"),
            Field("wins", "^1.wins", "Int32"),
            Field("driverId", "^1.Driver.driverId"),
            Field("givenName", "^1.Driver.givenName"),
            Field("familyName", "^1.Driver.familyName"),
            Field("dateOfBirth", "^1.Driver.dateOfBirth", "Date"),
            Field("driverNationality", "^1.Driver.nationality"),
            Field("constructorId", "@.constructorId"),
            Field("constructorName", "@.name"),
            Field("constructorNationality", "@.nationality"),
        ),
    ),
}

# Which payload entity feeds each landing table.
SOURCE_ENTITY = {
    "seasons": "seasons",
    "circuits": "circuits",
    "races": "races",
    "results": "results",
    "laps": "laps",
    "pitstops": "pitstops",
    "qualifying": "qualifying",
    "sprint": "sprint",
    "driverstandings": "driverstandings",
    "constructorstandings": "constructorstandings",
    "constructorstandings_text": "constructorstandings",
    "drivers": "driverstandings",
}

PAYLOAD_KEEP = ("series", "load_id")
# what a stored landing table keeps besides, to know which responses it holds
STORED_KEEP = (*PAYLOAD_KEEP, "response_id")

# What comes before a JSON number, strings included, and the number itself.
NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def usable_responses(payloads: DataFrame, entity: str | None = None) -> DataFrame:
    """Responses with HTTP 200 (validity of the body is checked by the shred)."""
    p = payloads.where(F.col("http_status") == 200)
    if entity is not None:
        p = p.where(F.col("entity") == entity)
    return p


def flatten(payloads: DataFrame, table: str, keep=PAYLOAD_KEEP) -> DataFrame:
    """Flatten the responses of one entity into rows of landing table ``table``.

    Every response counts, so a URL answered twice yields its rows twice.
    """
    entity = SOURCE_ENTITY[table]
    src = usable_responses(payloads, entity)
    if table in TYPED_SPECS:
        return shred(src, TYPED_SPECS[table], keep=keep)
    spec = FLAT_SPECS[table]
    # valid documents get their numbers quoted, so that parsing keeps each one's text
    quoted = F.regexp_replace("body", F.lit(NUMBER), F.lit('$1"$2"'))
    src = src.withColumn("body", F.when(F.expr(whole_json_sql("body")).isNotNull(), quoted))
    out = shred(src, spec, keep=keep)
    if "__given" in out.columns:
        name = F.concat(F.coalesce("__given", F.lit(NA)), F.lit(" "), F.coalesce("__family", F.lit(NA)))
        cols = []
        for c in out.columns:
            if c == "__given":
                cols.append(name.alias("driverName"))
            elif c != "__family":
                cols.append(F.col(c))
        out = out.select(*cols)
    return out


def landing_schema(table: str) -> T.StructType:
    """Schema of a landing table, ``series`` and ``load_id`` last."""
    if table in TYPED_SPECS:
        base = list(TYPED_SPECS[table].schema.fields)
    else:
        base = []
        for f in FLAT_SPECS[table].fields:
            if f.name == "__given":
                base.append(T.StructField("driverName", T.StringType()))
            elif f.name != "__family":
                base.append(T.StructField(f.name, T.StringType()))
    return T.StructType(base + [T.StructField("series", T.StringType()), T.StructField("load_id", T.LongType())])

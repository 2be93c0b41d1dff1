"""The warehouse: bronze copies, silver models and gold reports, built in
dependency order into a versioned table store, plus the incremental bronze
tables, the driver history, the data tests and the question-context stack.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.functions.text import clean_text
from lapforge.operators import quality
from lapforge.operators.dedupe import first_per_key
from lapforge.operators.history import apply_batches, scd2_advance
from lapforge.plans import gold, silver
from lapforge.session import run_concurrently
from lapforge.sources.tables import TableStore

# Landing tables copied whole into bronze on every run.
BRONZE_REFRESHED = ("results", "races", "laps", "pitstops", "qualifying", "sprint", "constructorstandings", "drivers")
# Landing tables kept current in bronze by keyed replacement.
BRONZE_INCREMENTAL = {
    "circuits": ("circuitId",),
    "driverstandings": ("series", "driverId", "season", "round"),
}
SILVER_ORDER = (
    "dim_circuits",
    "dim_races",
    "dim_drivers",
    "dim_constructors",
    "dim_driver_standings",
    "dim_constructor_standings",
    "fct_results",
    "fct_lap_times",
    "fct_pit_stops",
    "fct_qualifying",
    "fct_sprint_results",
)

Reader = Callable[[str], DataFrame]


def bronze_refresh(store: TableStore, read_landing: Reader, tables=BRONZE_REFRESHED) -> dict[str, int]:
    """Replace each bronze copy with every row of every load of its landing
    table (repeats kept, ``load_id`` dropped). Returns the written versions."""
    copies = [read_landing(t).drop("load_id") for t in tables]
    versions = run_concurrently([lambda t=t, df=df: store.write(df, "bronze", t) for t, df in zip(tables, copies)])
    return dict(zip(tables, versions))


def bronze_incremental(store: TableStore, landing: DataFrame, name: str, keys) -> DataFrame:
    """Bring a keyed bronze table up to date with the loads it has not seen.

    The stored state is read, every newer load is applied as a batch
    (rows whose key a batch holds are replaced by the batch's rows), and the
    result is written as a new version; the version being read is never
    overwritten. With no new load nothing is written, so re-applying changes
    nothing.
    """
    keys = list(keys)
    if store.exists("bronze", name):
        target = store.read("bronze", name)
        applied = target.agg(F.max("load_id")).first()[0]
        pending = landing.where(F.col("load_id") > F.lit(applied)) if applied is not None else landing
    else:
        target = landing.limit(0)
        pending = landing
    if pending.limit(1).count() == 0:
        return store.read("bronze", name) if store.exists("bronze", name) else target
    state = apply_batches(target, pending, keys)
    v = store.write(state, "bronze", name)
    return store.read("bronze", name, v)


# ---------------------------------------------------------------------------
# driver history

SNAP_COLUMNS = (
    "driver_id",
    "given_name",
    "family_name",
    "date_of_birth",
    "nationality",
    "constructor_id",
    "constructor_name",
    "constructor_nationality",
)


def driver_identity(drivers: DataFrame) -> DataFrame:
    """Cleaned identity columns of drivers rows, with season and load."""
    return drivers.select(
        F.col("driverId").alias("driver_id"),
        clean_text("givenName").alias("given_name"),
        clean_text("familyName").alias("family_name"),
        F.col("dateOfBirth").alias("date_of_birth"),
        clean_text("driverNationality").alias("nationality"),
        F.col("constructorId").alias("constructor_id"),
        clean_text("constructorName").alias("constructor_name"),
        clean_text("constructorNationality").alias("constructor_nationality"),
        F.col("season").cast("int").alias("season"),
        F.col("load_id"),
    )


def latest_driver(identity: DataFrame) -> DataFrame:
    """Each driver's current record: the row of the greatest season (NULLs
    last), ties broken by the output columns ascending, NULLs last."""
    return first_per_key(
        identity.withColumn("__neg_season", -F.col("season")),
        ["driver_id"],
        ["__neg_season"] + list(SNAP_COLUMNS[1:]),
        list(SNAP_COLUMNS[1:]),
    )


def driver_history_backfill(drivers: DataFrame) -> DataFrame:
    """The type-2 history obtained by advancing one load at a time over every
    load of ``drivers``, computed in one pass.

    The current record after load v is the best row among loads <= v, so a
    running minimum (per driver, ordered by load) of the record's sort key
    gives each load's current record; a history row opens at every load where
    that record differs from the previous load's (NULL equals NULL) and closes
    at the next such load. The window is partitioned by driver and holds one
    row per load in which the driver appears.
    """
    ident = driver_identity(drivers)
    parts = [F.col("season").isNull(), -F.col("season")]
    for c in SNAP_COLUMNS[1:]:
        parts += [F.col(c).isNull(), F.col(c)]
    key = F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)], *[F.col(c) for c in SNAP_COLUMNS[1:]])
    per_load = ident.groupBy("driver_id", "load_id").agg(F.min(key).alias("best"))
    w = _driver_window()
    running = per_load.withColumn("cur", F.min("best").over(w))
    recs = running.select("driver_id", "load_id", *[F.col(f"cur.{c}").alias(c) for c in SNAP_COLUMNS[1:]])
    lw = _driver_window(running=False)
    same = None
    for c in SNAP_COLUMNS[1:]:
        e = F.col(c).eqNullSafe(F.lag(c).over(lw))
        same = e if same is None else same & e
    first = F.lag("load_id").over(lw).isNull()
    changes = recs.withColumn("__open", first | ~F.coalesce(same, F.lit(False))).where(F.col("__open"))
    cw = _driver_window(running=False)
    hist = changes.withColumn("valid_to", F.lead("load_id").over(cw).cast("bigint")).withColumn(
        "valid_from", F.col("load_id").cast("bigint")
    )
    return hist.select(
        *SNAP_COLUMNS,
        "valid_from",
        "valid_to",
        F.sha2(F.concat_ws("|", F.col("driver_id"), F.col("valid_from").cast("string")), 256).alias("scd_id"),
    )


def _driver_window(running: bool = True):
    """Per driver, in load order; ``running`` frames end at the current row."""
    w = Window.partitionBy("driver_id").orderBy("load_id")
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if running else w


def driver_history_step(history: DataFrame, drivers: DataFrame, load_id: int) -> DataFrame:
    """Advance the stored history by one load: drivers rows with
    ``load_id <= load_id`` define each driver's current record."""
    seen = drivers.where(F.col("load_id") <= F.lit(load_id))
    current = latest_driver(driver_identity(seen))
    return scd2_advance(history, current, "driver_id", SNAP_COLUMNS, F.lit(load_id))


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("constructor_id", T.StringType()),
        T.StructField("constructor_name", T.StringType()),
        T.StructField("constructor_nationality", T.StringType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("scd_id", T.StringType()),
    ]
)


def snap_driver(spark: SparkSession, store: TableStore, drivers: DataFrame) -> DataFrame:
    """Advance the stored driver history over every load it has not seen and
    store the result as a new version. An empty store is backfilled in one
    pass; later loads are applied one step each. Re-running with no new load
    writes nothing and changes nothing."""
    if not store.exists("silver", "snap_driver"):
        hist = driver_history_backfill(drivers)
        v = store.write(hist, "silver", "snap_driver")
        store.write(drivers.agg(F.max("load_id").alias("load_id")), "state", "snap_driver")
        return store.read("silver", "snap_driver", v)
    hist = store.read("silver", "snap_driver")
    # a load without changes leaves no trace in the history, so the last one applied is stored beside it
    applied = store.read("state", "snap_driver").first()[0] if store.exists("state", "snap_driver") else None
    if applied is None:
        seen = hist.agg(F.max("valid_from"), F.max("valid_to")).first()
        applied = max([x for x in seen if x is not None], default=None)
    pending = [
        r[0]
        for r in drivers.select("load_id").distinct().where(
            F.lit(applied).isNull() | (F.col("load_id") > F.lit(applied))
        ).orderBy("load_id").collect()
    ]
    for load in pending:
        hist = driver_history_step(hist, drivers, load)
        v = store.write(hist.select(*[f.name for f in HISTORY_SCHEMA.fields]), "silver", "snap_driver")
        hist = store.read("silver", "snap_driver", v)
        store.write(spark.createDataFrame([(load,)], "load_id bigint"), "state", "snap_driver")
    return hist


# ---------------------------------------------------------------------------
# data tests

TEST_NAMES = (
    "results_season_valid_year",
    "dim_drivers_driver_id_not_null",
    "dim_constructors_constructor_id_not_null",
    "dim_constructors_constructor_id_unique",
    "dim_circuits_circuit_id_not_null",
    "dim_circuits_circuit_id_unique",
    "dim_circuits_circuit_name_not_null",
    "dim_races_key_not_null",
    "dim_races_key_unique",
    "dim_races_circuit_id_to_dim_circuits",
    "fct_results_driver_id_to_dim_drivers",
    "fct_results_constructor_id_to_dim_constructors",
    "fct_qualifying_driver_id_to_dim_drivers",
)


def quality_failures(results_landing: DataFrame, models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The failing rows of each declared data test."""
    m = models
    return {
        "results_season_valid_year": quality.check_valid_year(results_landing, "season"),
        "dim_drivers_driver_id_not_null": quality.check_not_null(m["dim_drivers"], ["driver_id"]),
        "dim_constructors_constructor_id_not_null": quality.check_not_null(m["dim_constructors"], ["constructor_id"]),
        "dim_constructors_constructor_id_unique": quality.check_unique(m["dim_constructors"], ["constructor_id"]),
        "dim_circuits_circuit_id_not_null": quality.check_not_null(m["dim_circuits"], ["circuit_id"]),
        "dim_circuits_circuit_id_unique": quality.check_unique(m["dim_circuits"], ["circuit_id"]),
        "dim_circuits_circuit_name_not_null": quality.check_not_null(m["dim_circuits"], ["circuit_name"]),
        "dim_races_key_not_null": quality.check_not_null(m["dim_races"], ["series", "season_year", "round"]),
        "dim_races_key_unique": quality.check_unique(m["dim_races"], ["series", "season_year", "round"]),
        "dim_races_circuit_id_to_dim_circuits": quality.check_relationships(
            m["dim_races"], "circuit_id", m["dim_circuits"], "circuit_id"
        ),
        "fct_results_driver_id_to_dim_drivers": quality.check_relationships(
            m["fct_results"], "driver_id", m["dim_drivers"], "driver_id"
        ),
        "fct_results_constructor_id_to_dim_constructors": quality.check_relationships(
            m["fct_results"], "constructor_id", m["dim_constructors"], "constructor_id"
        ),
        "fct_qualifying_driver_id_to_dim_drivers": quality.check_relationships(
            m["fct_qualifying"], "driver_id", m["dim_drivers"], "driver_id"
        ),
    }


def run_quality_tests(
    spark: SparkSession, store: TableStore, results_landing: DataFrame, models: dict[str, DataFrame]
) -> DataFrame:
    """Run the thirteen data tests; store each test's failing rows (as JSON
    records, so differently shaped rows share one table) and return one row
    per test with its failure count and status."""
    fails = quality_failures(results_landing, models)
    stacked = None
    for name in TEST_NAMES:
        df = fails[name]
        rows = df.select(F.lit(name).alias("test_name"), F.to_json(F.struct(*df.columns)).alias("row"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    v = store.write(stacked, "tests", "failures")
    stored = store.read("tests", "failures", v)
    counts = stored.groupBy("test_name").agg(F.count(F.lit(1)).alias("failures"))
    names = spark.createDataFrame([(n,) for n in TEST_NAMES], "test_name string")
    return names.join(counts, "test_name", "left").select(
        "test_name",
        F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"),
        F.when(F.coalesce("failures", F.lit(0)) == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


# ---------------------------------------------------------------------------
# whole build


def build_warehouse(spark: SparkSession, store: TableStore, read_landing: Reader, params=None) -> DataFrame:
    """Rebuild bronze, silver and gold from the landing tables in dependency
    order, each table a new version. Returns (layer, table, version) rows."""
    written: list[tuple[str, str, int]] = []
    for t, v in bronze_refresh(store, read_landing).items():
        written.append(("bronze", t, v))
    incremental = [(t, keys, read_landing(t)) for t, keys in BRONZE_INCREMENTAL.items()]
    run_concurrently([lambda t=t, k=k, df=df: bronze_incremental(store, df, t, k) for t, k, df in incremental])
    for t, _, _ in incremental:
        written.append(("bronze", t, store.latest("bronze", t)))
    models = []
    for name in SILVER_ORDER:
        src = silver.SOURCES[name]
        b = store.read("bronze", src) if src in BRONZE_REFRESHED else read_landing(src).drop("load_id")
        models.append((name, silver.silver_model(name, b)))
    versions = run_concurrently([lambda name=name, df=df: store.write(df, "silver", name) for name, df in models])
    written += [("silver", name, v) for (name, _), v in zip(models, versions)]
    snap_driver(spark, store, read_landing("drivers"))
    written.append(("silver", "snap_driver", store.latest("silver", "snap_driver")))
    report = gold.driver_season_race_results(
        store.read("silver", "fct_results"), store.read("silver", "dim_races"), gold.driver_season_params(spark, params)
    )
    written.append(("gold", "driver_season_race_results", store.write(report, "gold", "driver_season_race_results")))
    params_df = gold.driver_season_params(spark, params)
    written.append(("gold", "driver_season_params", store.write(params_df, "gold", "driver_season_params")))
    return spark.createDataFrame(written, "layer string, table string, version int")


# Every table of the three layers by its lasting name, and the name it is stored under.
LASTING_NAMES = {
    **{("bronze", f"bronze_{t}"): t for t in (*BRONZE_REFRESHED, "circuits", "seasons")},
    ("bronze", "bronze_driver_standings"): "driverstandings",
    **{("silver", name): name for name in SILVER_ORDER},
    ("silver", "silver_results"): "silver_results",
    ("gold", "driver_season_race_results"): "driver_season_race_results",
}


def publish_layers(store: TableStore) -> dict[tuple[str, str], DataFrame]:
    """Give every stored table its lasting name in Spark's catalog, and return them by layer and name."""
    stored = {(layer, name): source for (layer, name), source in LASTING_NAMES.items() if store.exists(layer, source)}
    return {(layer, name): store.spark.table(store.publish(layer, source, name)) for (layer, name), source in stored.items()}


def table_sizes(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per table: schema_name, table_name and row_count."""
    counts = run_concurrently([df.count for df in tables.values()])
    rows = [(layer, name, count) for (layer, name), count in zip(tables, counts)]
    return spark.createDataFrame(rows, "schema_name string, table_name string, row_count bigint")


def union_tagged_tables(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Stack differently shaped tables by column name, tagged with schema and
    table name. Columns are cast to text first so that a column typed
    differently in two tables becomes one text column; gaps are NULL."""
    out = None
    for (schema, name), df in tables.items():
        t = df.select(
            F.lit(schema).alias("schema_name"),
            F.lit(name).alias("table_name"),
            *[F.col(c).cast("string").alias(c) for c in df.columns],
        )
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column (NULLs as JSON null), keys
    in column order."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))



# Reference SQL (DuckDB) over the landing tables.

BRONZE_REFRESH_SQL = "SELECT * EXCLUDE (load_id) FROM results"

BRONZE_CIRCUITS_INCREMENTAL_SQL = """
SELECT * EXCLUDE (newest) FROM (
  SELECT *, max(load_id) OVER (PARTITION BY "circuitId") AS newest FROM circuits)
WHERE load_id = newest
"""

BRONZE_DRIVER_STANDINGS_INCREMENTAL_SQL = """
SELECT * EXCLUDE (newest) FROM (
  SELECT *, max(load_id) OVER (PARTITION BY series, "driverId", season, round) AS newest FROM driverstandings)
WHERE load_id = newest OR series IS NULL OR "driverId" IS NULL OR season IS NULL OR round IS NULL
"""

CREATE_TABLE_IF_ABSENT_SQL = "SELECT * FROM circuits"

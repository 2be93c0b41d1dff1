from pyspark.sql import functions as F

from lapforge.operators.history import apply_batches, replace_by_key, scd2_advance
from lapforge.plans import warehouse


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_replace_by_key_keeps_batch_repeats_and_other_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("b", 3), ("c", 4)], "k string, v int")
    once = replace_by_key(target, batch, ["k"])
    assert rows(once, ["k", "v"]) == [("a", 1), ("b", 2), ("b", 3), ("c", 4)]
    assert rows(replace_by_key(once, batch, ["k"]), ["k", "v"]) == rows(once, ["k", "v"])


def test_null_key_parts_never_match(spark):
    target = spark.createDataFrame([("a", None, 1)], "k1 string, k2 string, v int")
    batch = spark.createDataFrame([("a", None, 2)], "k1 string, k2 string, v int")
    assert rows(replace_by_key(target, batch, ["k1", "k2"]), ["v"]) == [(1,), (2,)]


def test_batches_in_one_pass_equal_applying_them_in_order(spark):
    target = spark.createDataFrame([("x", 0, 0)], "k string, v int, load_id bigint")
    batches = spark.createDataFrame(
        [("a", 1, 1), ("b", 1, 1), ("a", 2, 2), ("a", 3, 2), ("c", 1, 3), ("b", 9, 3), (None, 5, 2), ("x", 7, 1)],
        "k string, v int, load_id bigint",
    )
    step = target
    for load in (1, 2, 3):
        step = replace_by_key(step, batches.where(F.col("load_id") == load), ["k"])
    cols = ["k", "v", "load_id"]
    assert rows(apply_batches(target, batches, ["k"]), cols) == rows(step, cols)


def _hist(spark, data):
    return spark.createDataFrame(data, "driver_id string, name string, valid_from bigint, valid_to bigint, scd_id string")


def test_scd2_cases(spark):
    history = _hist(spark, [("same", "A", 1, None, "s1"), ("chg", "B", 1, None, "c1"), ("nul", None, 1, None, "n1"),
                            ("gone", "G", 1, None, "g1")])
    current = spark.createDataFrame([("same", "A"), ("chg", "B2"), ("nul", "N"), ("new", "W")], "driver_id string, name string")
    out = scd2_advance(history, current, "driver_id", ["driver_id", "name"], F.lit(5))
    got = rows(out, ["driver_id", "name", "valid_from", "valid_to"])
    assert got == sorted([
        ("same", "A", 1, None), ("chg", "B", 1, 5), ("chg", "B2", 5, None), ("nul", None, 1, 5), ("nul", "N", 5, None),
        ("gone", "G", 1, None), ("new", "W", 5, None),
    ], key=lambda t: tuple((x is None, x) for x in t))
    again = scd2_advance(out, current, "driver_id", ["driver_id", "name"], F.lit(5))
    assert rows(again, ["driver_id", "name", "valid_from", "valid_to"]) == got


def test_driver_history_backfill_equals_one_load_at_a_time(spark, data_dir):
    drivers = spark.read.parquet(f"{data_dir}/odd/drivers.parquet")
    loads = [r[0] for r in drivers.select("load_id").distinct().orderBy("load_id").collect()]
    hist = spark.createDataFrame([], warehouse.HISTORY_SCHEMA)
    for load in loads:
        # the small history is rebuilt from collected rows each step to keep the test's plans short
        step = warehouse.driver_history_step(hist, drivers, load)
        hist = spark.createDataFrame(step.select(*warehouse.HISTORY_SCHEMA.names).collect(), warehouse.HISTORY_SCHEMA)
    cols = list(warehouse.SNAP_COLUMNS) + ["valid_from", "valid_to"]

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    expected = sorted((tuple(r[c] for c in cols) for r in hist.collect()), key=key)
    got = sorted((tuple(r[c] for c in cols) for r in warehouse.driver_history_backfill(drivers).collect()), key=key)
    assert got == expected


def test_history_intervals_never_overlap(spark, data_dir):
    drivers = spark.read.parquet(f"{data_dir}/odd/drivers.parquet")
    h = warehouse.driver_history_backfill(drivers)
    open_rows = h.where(F.col("valid_to").isNull()).groupBy("driver_id").count().where("count > 1")
    assert open_rows.count() == 0
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    assert h.select("scd_id").distinct().count() == h.count()

"""Entries of a load are compared as whole sets of rows."""

import json
from functools import reduce

from pyspark.sql import DataFrame

from lapforge.plans.landing import landing_schema
from lapforge.plans.load_changes import ENTRY_KEYS, corrected_rows, entry_changes, load_changes
from lapforge.session import bloom_joins
from lapforge.sources.tables import TableStore


def test_corrections_keep_old_and_new_rows(spark, scratch):
    rows = [
        ("a", "Old", 1), ("a", "Old", 1), ("a", "Old", 2), ("a", "New", 4), ("a", "Old", 5),  # a correction, then back again
        ("b", "x", 1), ("b", "y", 1), ("b", "x", 2),  # a row less
        (None, None, 2), (None, None, 5), ("c", "x", 5), ("c", "X", 5), ("d", "x", None),  # a row of no load counts nowhere
    ]
    store = TableStore(spark, scratch)
    circuits = spark.createDataFrame(rows, "circuitId string, circuitName string, load_id bigint")
    found = load_changes(store, {"circuits": circuits})
    assert sorted(map(tuple, found.collect())) == [
        ("circuits", 1, 2, 0, 0), ("circuits", 2, 1, 1, 1), ("circuits", 4, 0, 0, 1), ("circuits", 5, 1, 1, 1),
    ]
    kept = store.read("changes", "corrections").collect()
    assert sorted((r["corrected_by"], r["side"], *json.loads(r["record"]).values()) for r in kept) == [
        (2, "new", "b", "x"), (2, "old", "b", "x"), (2, "old", "b", "y"), (4, "new", "a", "New"), (4, "old", "a", "Old"), (5, "new", "a", "Old"), (5, "old", "a", "New"),
    ]
    assert load_changes(store, {"circuits": circuits.where("false")}).count() == 0


def test_rows_move_once_to_be_compared(spark):
    circuits = spark.createDataFrame([("a", "Old", 1)], "circuitId string, circuitName string, load_id bigint")
    assert entry_changes(circuits, ["circuitId"])._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_only_rows_of_corrected_entries_move_to_be_stored(spark, scratch):
    store, found = TableStore(spark, scratch), []
    for name, keys in ENTRY_KEYS.items():
        table = store.replace(spark.createDataFrame([], landing_schema(name)), "landing", name)
        found.append(corrected_rows(table, keys, store.replace(entry_changes(table, keys), "changes", name)))
    with bloom_joins(spark, broadcasts=False):
        plan = reduce(DataFrame.unionAll, found)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("might_contain") == len(ENTRY_KEYS)


def test_an_entry_corrected_twice_is_stored_with_each_correction(spark, scratch):
    rows = [("1", "1", None, "9", 1), ("1", "1", None, "9", 1), ("1", "1", None, "8", 2), ("1", "1", None, None, 3), ("1", "1", "a", "9", 1), ("1", "2", None, "9", 3)]
    sprint = spark.createDataFrame([("f1", *r) for r in rows], "series string, season string, round string, driverId string, points string, load_id bigint")
    store = TableStore(spark, scratch)
    load_changes(store, {"sprint": sprint})
    kept = [(r["corrected_by"], r["side"], json.loads(r["entry"]), json.loads(r["record"])["points"]) for r in store.read("changes", "corrections").collect()]
    entry = {"series": "f1", "season": "1", "round": "1", "driverId": None}
    assert sorted(kept, key=lambda r: r[:2]) == [(2, "new", entry, "8"), (2, "old", entry, "9"), (3, "new", entry, None), (3, "old", entry, "8")]

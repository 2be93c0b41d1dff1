"""What each ingest run brought to the landing tables: new entries, repeats and corrections.

An entry is the set of distinct rows that one load holds for one key. It is
compared with the entry of the same key in the load before that holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.plans.reports import RACE
from lapforge.session import bloom_joins
from lapforge.sources.tables import TableStore

ENTRY_KEYS = {
    "circuits": ["circuitId"],
    "races": RACE,
    "results": [*RACE, "driverId"],
    "laps": [*RACE, "driverId", "lapNumber"],
    "pitstops": [*RACE, "driverId", "stop"],
    "qualifying": [*RACE, "driverId"],
    "sprint": [*RACE, "driverId"],
    "driverstandings": [*RACE, "driverId"],
    "constructorstandings": [*RACE, "constructorId"],
    "drivers": [*RACE, "driverId", "constructorId"],
}


def _record(columns: list[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def entry_changes(table: DataFrame, keys: list[str]) -> DataFrame:
    """Every entry with ``change`` (new, unchanged or corrected) and the load it was compared with,
    and the same of the entry after it.

    An entry repeats the one before if both have as many rows, and each row was
    last seen in that load. So entries are compared exactly without being gathered.
    The rows move once, to where all rows of their key are; every step stays there.
    They move with 128 bits of SHA-256 for all other columns, which only have to tell
    the few rows of one key apart.
    """
    values = F.substring(F.unhex(F.sha2(_record([c for c in table.columns if c not in (*keys, "load_id")]), 256)), 1, 16)
    rows = table.select(*keys, "load_id", values.alias("values")).repartition(*keys).groupBy(*keys, "values").agg(F.sort_array(F.collect_set("load_id")).alias("loads"))
    seen = rows.select(*keys, "loads", F.posexplode("loads").alias("place", "load_id"))
    seen = seen.withColumn("seen", F.when(F.col("place") > 0, F.get("loads", F.col("place") - 1)))
    entries = seen.groupBy(*keys, "load_id").agg(F.count("*").alias("size"), F.count("seen").alias("known"), F.min("seen").alias("seen"))
    before = Window.partitionBy(*keys).orderBy("load_id")
    entries = entries.withColumn("previous_load", F.lag("load_id").over(before)).withColumn("previous_size", F.lag("size").over(before))
    same = (F.col("size") == F.col("known")) & (F.col("size") == F.col("previous_size")) & (F.col("seen") == F.col("previous_load"))
    change = F.when(F.col("previous_load").isNull(), "new").when(same, "unchanged").otherwise("corrected")
    entries = entries.withColumn("change", change).withColumn("next_load", F.lead("load_id").over(before)).withColumn("next_change", F.lead("change").over(before))
    return entries.select(*keys, "load_id", "previous_load", "change", "next_load", "next_change")


def corrected_rows(table: DataFrame, keys: list[str], changes: DataFrame) -> DataFrame:
    """The old and the new rows of every corrected entry, as JSON records."""
    # a single column names the entry, so one filter drops the rows of all others before they move
    entry = F.struct(*keys, "load_id").alias("entry")
    corrected = changes.where("change = 'corrected' or next_change = 'corrected'").select(
        entry, F.when(F.col("change") == "corrected", F.col("load_id")).alias("new_in"), F.when(F.col("next_change") == "corrected", F.col("next_load")).alias("old_in")
    )
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_in").alias("corrected_by")) for side in ("old", "new"))))
    found = table.select("*", entry).join(corrected, "entry").select(*table.columns, sides).where("corrected_by is not null").distinct()
    return found.select("corrected_by", _record(keys).alias("entry"), "side", _record([c for c in table.columns if c != "load_id"]).alias("record"))


def load_changes(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Entries of each kind per table and load; rows of corrected entries are stored as ``corrections``."""
    counts, corrections = [], []
    for name, table in tables.items():
        keys = ENTRY_KEYS[name]
        changes = store.replace(entry_changes(table, keys), "changes", name)
        kinds = (F.count_if(F.col("change") == kind).alias(f"{kind}_entries") for kind in ("new", "unchanged", "corrected"))
        counts.append(changes.groupBy(F.lit(name).alias("table_name"), "load_id").agg(*kinds))
        corrections.append(corrected_rows(table, keys, changes).select(F.lit(name).alias("table_name"), "*"))
    with bloom_joins(store.spark, broadcasts=False):
        store.write(reduce(DataFrame.union, corrections), "changes", "corrections")
    return reduce(DataFrame.union, counts)


def _counts_sql(table: str, keys: list[str]) -> str:
    names = ", ".join(f'"{k}"' for k in keys)
    return f"""
SELECT '{table}' AS table_name, load_id, count(*) FILTER (before IS NULL) AS new_entries, count(*) FILTER (entry = before) AS unchanged_entries,
       count(*) FILTER (entry != before) AS corrected_entries
FROM (SELECT load_id, entry, lag(entry) OVER (PARTITION BY {names} ORDER BY load_id) AS before FROM (
  SELECT {names}, load_id, list_sort(list(DISTINCT CAST(to_json(r) AS VARCHAR))) AS entry
  FROM (SELECT {names}, load_id, (SELECT t FROM (SELECT {table}.* EXCLUDE (load_id)) t) AS r FROM {table}) GROUP BY {names}, load_id))
GROUP BY load_id"""


# Reference SQL (DuckDB) over the landing tables.
LOAD_CHANGES_SQL = "\nUNION ALL".join(_counts_sql(table, keys) for table, keys in ENTRY_KEYS.items())

"""Stored rows kept current load by load, rewriting only the groups that a load touches.

Rows are stored apart for each group, say a championship season. Loads write the
groups that they touch as a new version of the table, and the files of all other
groups stay as they are. A version has the state of a group after each load that
touches it; the last one in the newest version is current. A version counts once it
is complete, so loads that were stopped are applied anew from the same state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.sources.tables import TableStore

STORED = -(2**62)  # stands for the load of rows that are stored already; all new loads are greater


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


class GroupedStore:
    """Rows of one table by ``groups``; rows of equal ``keys`` (NULL equals NULL) replace each other."""

    def __init__(self, store: TableStore, layer: str, name: str, groups: Sequence[str], keys: Sequence[str]):
        self.store, self.layer, self.name, self.groups, self.keys = store, layer, name, list(groups), list(keys)
        self._folders = [f"in_{c}" for c in groups]

    def _versions(self) -> DataFrame | None:
        """The rows of all complete versions, with ``version``."""
        found = self.store.versions(self.layer, self.name)
        if not found:
            return None
        paths = [self.store.version_dir(self.layer, self.name, v) for v in found]
        return self.store.spark.read.option("basePath", self.store.table_dir(self.layer, self.name)).parquet(*paths).drop(*self._folders)

    def current(self) -> DataFrame | None:
        """The stored rows, or None before the first load."""
        rows = self._versions()
        if rows is None:
            return None
        newest = rows.groupBy(*self.groups).agg(F.max(F.struct("version", "applied_load")).alias("newest")).select(*self.groups, "newest.*")
        return rows.join(newest, _same(rows, newest, [*self.groups, "version", "applied_load"]), "left_semi").drop("version", "applied_load")

    def writes(self) -> DataFrame:
        """Per group the number of loads that touched it and the last of them."""
        rows = self._versions()
        return rows.groupBy(*self.groups).agg(F.countDistinct("applied_load").alias("writes"), F.max("applied_load").alias("last_load_id"))

    def apply(self, rows: DataFrame, load: int) -> None:
        """Replace the stored rows of every key in ``rows`` by its distinct rows there."""
        self._apply(rows.withColumn("applied_load", F.lit(load).cast("bigint")))

    def catch_up(self, rows: DataFrame, load: str = "load_id") -> None:
        """Apply every load of ``rows`` that is newer than the last one applied, in order."""
        stored = self._versions()
        last = stored.agg(F.max("applied_load")).first()[0] if stored is not None else None
        new = rows.where(F.col(load).isNotNull() if last is None else F.col(load) > last)
        if not new.isEmpty():
            self._apply(new.withColumn("applied_load", F.col(load).cast("bigint")))

    def _apply(self, rows: DataFrame) -> None:
        """Write what each ``applied_load`` makes of the groups that it touches, all in one new version.

        A row holds from its own load up to the next one with its key, so the state
        after every load is found at once, without going through the loads in turn.
        """
        batch, now = rows.distinct(), self.current()
        touched = batch.groupBy(*self.groups).agg(F.collect_set("applied_load").alias("loads"))
        if now is not None:
            batch = batch.unionByName(now.withColumn("applied_load", F.lit(STORED).cast("bigint")))
        later = Window.partitionBy(*self.keys).orderBy("applied_load").rangeBetween(1, Window.unboundedFollowing)
        batch = batch.withColumn("replaced_by", F.min("applied_load").over(later))
        holds = F.filter("loads", lambda at: (at >= F.col("applied_load")) & (F.col("replaced_by").isNull() | (at < F.col("replaced_by"))))
        states = batch.join(touched, _same(batch, touched, self.groups)).select(*(batch[c] for c in rows.columns if c != "applied_load"), F.explode(holds).alias("applied_load"))
        for folder, group in zip(self._folders, self.groups):
            states = states.withColumn(folder, F.col(group))
        self.store.write(states.repartition(*self._folders), self.layer, self.name, self._folders)

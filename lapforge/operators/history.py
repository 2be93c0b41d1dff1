"""Keyed replacement and type-2 history.

Both return the *new state* of a table as a DataFrame; the caller stores it as
a new version (see :class:`~lapforge.sources.tables.TableStore`), so the state
being read is never overwritten.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert the whole
    batch (repeats within the batch kept). Keys compare with plain equality,
    so a key with a NULL part never matches and such target rows stay.
    Applying the same batch twice gives the same state."""
    keys = list(keys)
    kept = target.join(batch.select(*keys), _key_match(target, batch.select(*keys), keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def apply_batches(
    target: DataFrame, batches: DataFrame, keys: Sequence[str], batch_col: str = "load_id"
) -> DataFrame:
    """The state after applying every batch of ``batches`` in increasing
    ``batch_col`` order with :func:`replace_by_key`, computed in one pass.

    Applying batches one at a time, a row survives exactly when no later batch
    holds its key. So the final state is: target rows whose key is in no batch,
    plus, per key, the rows of the greatest batch holding it; rows with a NULL
    key part are never replaced and all stay. This is a grouped ``max`` and a
    join - no loop over batches on the driver.
    """
    keys = list(keys)
    full_key = None
    for k in keys:
        c = F.col(k).isNotNull()
        full_key = c if full_key is None else full_key & c
    keyed = batches.where(full_key)
    newest = keyed.groupBy(*keys).agg(F.max(batch_col).alias("__newest"))
    latest = keyed.join(
        newest.withColumnRenamed("__newest", batch_col), keys + [batch_col], "left_semi"
    )
    null_keyed = batches.where(~full_key)
    kept = target.join(newest.select(*keys), _key_match(target, newest.select(*keys), keys), "left_anti")
    cols = target.columns
    return kept.unionByName(latest.select(*cols)).unionByName(null_keyed.select(*cols))


HISTORY_COLUMNS = ("valid_from", "valid_to", "scd_id")


def scd2_advance(
    history: DataFrame,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of: Column,
) -> DataFrame:
    """One step of a type-2 history.

    ``history`` holds all rows written so far (``tracked`` columns plus
    ``valid_from``, ``valid_to``, ``scd_id``); its open rows have ``valid_to``
    NULL. ``current`` has one row per key. A new key opens a row; a key whose
    tracked columns differ from its open row (NULL equals NULL) closes that row
    at ``as_of`` and opens a new one; unchanged keys and keys missing from
    ``current`` keep their open row. Re-running with the same ``current``
    changes nothing.
    """
    tracked = [c for c in tracked if c != key]
    cols = [key] + tracked
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    o = open_rows.select(
        *[F.col(c).alias(f"__o_{c}") for c in cols], "valid_from", "scd_id", F.lit(True).alias("__has_open")
    )
    cur = current.select(*cols, F.lit(True).alias("__has_cur"))
    # keys compare NULL-safely: a missing key is tracked as one entity
    j = cur.join(o, cur[key].eqNullSafe(o[f"__o_{key}"]), "full_outer")
    same = None
    for c in tracked:
        e = F.col(c).eqNullSafe(F.col(f"__o_{c}"))
        same = e if same is None else same & e
    if same is None:
        same = F.lit(True)
    has_cur = F.coalesce(F.col("__has_cur"), F.lit(False))
    has_open = F.coalesce(F.col("__has_open"), F.lit(False))
    changed = has_cur & has_open & ~same
    as_of = as_of.cast("bigint")

    def scd_id(valid_from: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.col(key), valid_from.cast("string")), 256)

    # open rows that stay open (unchanged or not in current) or get closed
    kept_open = j.where(has_open).select(
        *[F.col(f"__o_{c}").alias(c) for c in cols],
        F.col("valid_from"),
        F.when(changed, as_of).otherwise(F.lit(None).cast("bigint")).alias("valid_to"),
        F.col("scd_id"),
    )
    opened = j.where(has_cur & (~has_open | changed)).select(
        *[F.col(c) for c in cols],
        as_of.alias("valid_from"),
        F.lit(None).cast("bigint").alias("valid_to"),
        scd_id(as_of).alias("scd_id"),
    )
    return closed_rows.select(*cols, *HISTORY_COLUMNS).unionByName(kept_open).unionByName(opened)

"""Picking rows per key.

All pickers are grouped aggregations over a struct (``min``/``max`` compare
structs field by field), not windows. Spark computes them with a partial
aggregation on each input partition before the shuffle, so a key with a huge
number of copies is reduced to one candidate per partition instead of being
sorted whole inside one task.

NULL handling in orderings is explicit: each ordering column ``c`` becomes the
pair ``(c IS NULL, c)`` so NULLs sort last in ascending order, and descending
columns are negated where they are numeric.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc_nulls_last(c: str | Column) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that comes first when ordered by ``order``
    ascending with NULLs last. ``columns`` (default: all non-key columns) are
    returned with the keys; they also break remaining ties, ascending, NULLs
    last, so the pick is deterministic. Keys compare NULL-safely (a NULL key
    forms its own group)."""
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    sort_parts: list[Column] = []
    for i, o in enumerate(order):
        a, b = _asc_nulls_last(o)
        sort_parts += [a.alias(f"__o{i}n"), b.alias(f"__o{i}")]
    for i, c in enumerate(columns):
        a, b = _asc_nulls_last(c)
        sort_parts += [a.alias(f"__t{i}n"), b.alias(f"__t{i}")]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*sort_parts)).alias("__best"))
    return picked.select(*keys, *[F.col(f"__best.__t{i}").alias(c) for i, c in enumerate(columns)])


def latest_load_rows(df: DataFrame, keys: Sequence[str], load_col: str = "load_id") -> DataFrame:
    """Rows whose ``load_col`` is the greatest for their key (NULL-safe), with
    identical rows kept once.

    Identical rows are first collapsed (partial aggregation, so repeated copies
    shrink before the shuffle), then each key's greatest load is computed by a
    grouped ``max`` and joined back on key and load.
    """
    keys = list(keys)
    distinct_rows = df.distinct()
    newest = distinct_rows.groupBy(*keys).agg(F.max(load_col).alias("__newest"))
    cond = [distinct_rows[k].eqNullSafe(newest[k]) for k in keys] + [distinct_rows[load_col] == newest["__newest"]]
    return distinct_rows.join(newest, cond, "left_semi")


# Packing "greatest load, then smallest value" into one exact number lets a
# plain hash aggregation (max of a DECIMAL) pick rows, instead of a sort-based
# aggregation over a struct. Every BIGINT value packs exactly; loads must be of
# magnitude below 5 * 10^18 (they are ids handed out one per ingest run).
VALUE_OFFSET = 2**63
VALUE_SPAN = 2**64 + 1
SCORE_TYPE = "decimal(38,0)"


def _dec(n: int) -> Column:
    return F.lit(str(n)).cast(SCORE_TYPE)


def newest_smallest_score(load: Column, value: Column) -> Column:
    """load * SPAN + (SPAN - 1 - (value + OFFSET)); a NULL value ranks below
    every value of the same load. The greatest score is the greatest load,
    then the smallest non-NULL value."""
    span = _dec(VALUE_SPAN)
    v = F.coalesce(value.cast(SCORE_TYPE) + _dec(VALUE_OFFSET), span - 1)
    return load.cast(SCORE_TYPE) * span + (span - 1 - v)


def score_value(score: Column) -> Column:
    """The value packed in a score; NULL when the load had no value."""
    span = _dec(VALUE_SPAN)
    v = span - 1 - F.pmod(score, span)
    return F.when(v < span - 1, (v - _dec(VALUE_OFFSET)).cast("bigint"))


def newest_smallest(df: DataFrame, keys: Sequence[str], load: str, value: str, out: str) -> DataFrame:
    """Per key, the smallest non-NULL ``value`` among rows of the key's
    greatest ``load``, as column ``out`` (NULL when those rows have none).
    ``value`` must be a whole number (any BIGINT). Computed as one hash
    aggregation with partial aggregation before the shuffle."""
    g = df.groupBy(*keys).agg(F.max(newest_smallest_score(F.col(load), F.col(value))).alias("__score"))
    return g.select(*keys, score_value(F.col("__score")).alias(out))

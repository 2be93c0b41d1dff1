"""Data-quality checks. Each check returns the offending rows; no rows means
the check passes."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge.functions.casts import text_int


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = None
    for c in columns:
        e = F.col(c).isNull()
        cond = e if cond is None else cond | e
    return df.where(cond)


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values (with no NULL part) that occur more than once, with their count."""
    cols = list(columns)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_valid_year(df: DataFrame, column: str, low: int = 1900, high: int = 2100) -> DataFrame:
    """Rows whose value is NULL, not an integer, or outside [low, high]."""
    y = text_int(F.col(column).cast("string"))
    return df.where(~F.coalesce(y.between(low, high), F.lit(False)))

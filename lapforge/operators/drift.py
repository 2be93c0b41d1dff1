"""Schema drift between two sets of JSON documents.

Every field of every document is listed as a path from the root - object keys
joined by '.', list elements written '[*]' - with the JSON kind of its value
(string, number, boolean, object, array or null). The walk goes one nesting
level per step with a lateral ``variant_explode``, so all documents are
expanded in parallel; the loop on the driver only runs once per nesting level
and stops when no level is left. Each level is checkpointed into the shared
checkpoint folder: the next level starts from stored rows, the final plan
stays small however deep the documents go, and a lost executor never
recomputes the levels above.

Documents are first reduced by their type signature (``schema_of_variant``):
two documents with the same signature have the same paths with the same
kinds, unless the signature merged differing kinds into ``VARIANT`` (a list
holding a number and a string, say). So the walk reads one document per
group and signature plus every document whose signature contains
``VARIANT`` or ``ARRAY<VOID>`` (an empty list, or one of nulls); for a feed whose documents share a handful of shapes it walks a
handful of documents, however many were loaded. The reduction is a grouped
aggregation, combined on each partition before the shuffle.

Per group (for example a load), a path's type is the sorted, '|'-joined set of
kinds seen, nulls ignored; 'null' when only nulls were seen. Comparing two
groups gives 'added', 'removed' and 'retyped' paths, or one 'no_change' row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.session import shared_dir


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def field_kinds(
    spark: SparkSession,
    docs: DataFrame,
    variant_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """(group columns..., path, type) for every field path in the documents."""
    group_cols = list(group_cols)
    typed = docs.select(
        *group_cols, F.col(variant_col).alias("__v"), F.schema_of_variant(F.col(variant_col)).alias("__sig")
    ).where(F.col("__v").isNotNull())
    lossy = F.col("__sig").contains("VARIANT") | F.col("__sig").contains("ARRAY<VOID>")
    shapes = typed.where(~lossy).groupBy(*group_cols, "__sig").agg(F.any_value("__v").alias("__v"))
    walked = shapes.select(*group_cols, "__v").unionByName(typed.where(lossy).select(*group_cols, "__v"))
    frontier = walked.select(*group_cols, F.lit("").alias("__path"), "__v")
    shared_dir(spark)
    levels: list[DataFrame] = []
    while True:
        kids = frontier.lateralJoin(spark.tvf.variant_explode(F.col("__v").outer())).select(
            *group_cols,
            F.when(F.col("key").isNull(), F.concat(F.col("__path"), F.lit("[*]")))
            .when(F.col("__path") == "", F.col("key"))
            .otherwise(F.concat_ws(".", F.col("__path"), F.col("key")))
            .alias("__path"),
            F.col("value").alias("__v"),
        )
        kids = kids.checkpoint(eager=True)
        if kids.isEmpty():
            break
        levels.append(
            kids.select(*group_cols, F.col("__path").alias("path"), json_kind(F.col("__v")).alias("kind")).distinct()
        )
        frontier = kids.where(F.schema_of_variant("__v").rlike("^(OBJECT|ARRAY)"))
    if not levels:
        return spark.createDataFrame([], "path string, type string").select(
            *[F.lit(None).cast("string").alias(c) for c in group_cols], "path", "type"
        )
    allk = levels[0]
    for lv in levels[1:]:
        allk = allk.unionByName(lv)
    kinds = allk.groupBy(*group_cols, "path").agg(F.collect_set("kind").alias("kinds"))
    non_null = F.array_sort(F.array_remove("kinds", "null"))
    return kinds.select(
        *group_cols,
        "path",
        F.when(F.size(non_null) == 0, F.lit("null")).otherwise(F.array_join(non_null, "|")).alias("type"),
    )


def compare_kinds(old: DataFrame, new: DataFrame) -> DataFrame:
    """Paths whose presence or type differs between ``old`` and ``new``
    (each with columns path, type). One 'no_change' row when nothing differs."""
    o = old.select("path", F.col("type").alias("old_type"))
    n = new.select("path", F.col("type").alias("new_type"))
    j = o.join(n, "path", "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    diffs = j.select("path", change.alias("change"), "old_type", "new_type").where(F.col("change").isNotNull())
    spark = old.sparkSession
    no_change = spark.createDataFrame(
        [(None, "no_change", None, None)], "path string, change string, old_type string, new_type string"
    )
    # the single no_change row appears only when there are no differences
    flag = diffs.select(F.lit(1).alias("__any")).limit(1)
    return diffs.unionByName(no_change.join(flag, how="left_anti"))

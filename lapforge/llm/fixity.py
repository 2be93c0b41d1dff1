"""Fixity audit of archived web records by comparing hash trees of two copies.

Records are hashed one by one, then by ranges of offsets, then by ranges of
ranges up to one root per archive. Only where two hashes differ are the ranges
below compared, so equal archives cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """Lay out pages as WARC response records: archive, offset, record_id, record.

    ``pages`` needs page_id, url and html. Archives hold consecutive ids, in
    order, each record right after the one before. Null url or html is empty.
    """
    url, html = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("url", "html"))
    head = [F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string")]
    record = F.concat(*head, F.lit(">\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))
    rows = pages.select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), F.col("page_id").alias("record_id"), record.alias("record"))
    # offsets come from sizes alone; the records themselves are joined back
    sizes = rows.select("archive", "record_id", F.octet_length("record").alias("size"))
    before = Window.partitionBy("archive").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("record_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "record_id").select("archive", "offset", "record_id", "record")


def _digest(order: str) -> Column:
    """One hash of the hashes below, in order."""
    ordered = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat(x[order].cast("string"), F.lit(":"), x["hash"])), " "), 256)


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    both = left.withColumnRenamed("hash", "left_hash").join(right.withColumnRenamed("hash", "right_hash"), keys, "full")
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit_copies(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 16, fanout: int = 16) -> DataFrame:
    """List the records in which two copies of the same archives differ.

    Each copy has archive, offset and record (text or binary); other columns
    are ignored. Returns archive, offset, state (``changed``, ``missing`` in the
    right copy, ``added`` there), left_hash and right_hash. Repeated rows count,
    rows without archive or offset take no part, and a null record differs from
    an empty one. Equal or empty copies give no rows.
    """

    def hashed(copy: DataFrame, label: str) -> DataFrame:
        own = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
        rows = copy.where("archive is not null and offset is not null").select("archive", F.col("offset").cast("bigint"), own.alias("hash"))
        return saved(rows.groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), " ").alias("hash")), label)

    leaves = [hashed(left, "left-hashes"), hashed(right, "right-hashes")]
    last = max(x.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for x in leaves) // range_bytes
    # levels[0] holds ranges of records, the last one the root of each archive
    levels = [[saved(x.withColumn("node", F.floor(F.col("offset") / range_bytes)).groupBy("archive", "node").agg(_digest("offset").alias("hash")), "range-hashes") for x in leaves]]
    while last > 0:
        last //= fanout
        parent = F.floor(F.col("node") / fanout)
        above = [x.withColumn("parent", parent).groupBy("archive", "parent").agg(_digest("node").alias("hash")).withColumnRenamed("parent", "node") for x in levels[-1]]
        levels.append([saved(x, "range-hashes") for x in above])
    wrong = _differing(*levels.pop(), ["archive", "node"]).select("archive", "node")
    while levels:
        below = [x.withColumn("parent", F.floor(F.col("node") / fanout)).join(wrong.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi").drop("parent") for x in levels.pop()]
        wrong = saved(_differing(*below, ["archive", "node"]).select("archive", "node"), "differing-ranges")
    within = [x.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(wrong, ["archive", "node"], "left_semi").drop("node") for x in leaves]
    state = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "added").otherwise("changed")
    return _differing(*within, ["archive", "offset"]).select("archive", "offset", state.alias("state"), "left_hash", "right_hash")

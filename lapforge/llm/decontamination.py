"""Finding benchmark passages in a corpus with a multi-pattern search.

Patterns are windows of consecutive benchmark words. For every pair of
neighbouring words a shift table says how far the search may jump before a
pattern could end; where it may not jump, the pair names a bucket of patterns
that end there, and comparing the words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.words import alphanumeric_words


class PatternSearch:
    """Shift tables and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)
            self.buckets.setdefault(pattern[-self.block :], {})[pattern] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word and the items of every occurrence, from left to right."""
        end, n, block, jump = self.length, len(words), self.block, self.jump
        shift = self.shift.get
        while end <= n:
            key = tuple(words[end - block : end])
            step = shift(key, jump)
            if step:
                end += step
                continue
            items = self.buckets[key].get(tuple(words[end - self.length : end]))
            if items is not None:
                yield end - self.length, items
            end += 1


def searches(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    """One search per pattern length: ``window``, and each length of a shorter item."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = alphanumeric_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            found = by_length.setdefault(length, {}).setdefault(tuple(words[i : i + length]), set())
            if item is not None:
                found.add(item)
    return [PatternSearch(n, patterns) for n, patterns in sorted(by_length.items())]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 64 << 20) -> DataFrame:
    """Mark the words of each document that lie in a benchmark passage.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns doc_id, n_words, n_hit, n_items, items_sha256 and
    contaminated for every row. A null text has no words. Text of an item without an id hits
    words but names no item. An empty benchmark contaminates nothing.

    The benchmark is sent to the executors in blocks of at most ``block_bytes``
    of text (or one item), and every document is searched for each block; hits
    of several blocks are merged by row, for which the texts are written once
    with a number each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-2 * total // block_bytes))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if blocks > 1:
        texts = saved(texts, "numbered-texts")
        items = saved(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), "benchmark-blocks")

    def hits(block: int) -> DataFrame:
        own = items if blocks == 1 else items.where(F.col("block") == block)
        sent = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in own.toLocalIterator()])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = searches(sent.value, window)
            for batch in batches:
                rows = []
                for row, doc, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                    words = alphanumeric_words(text.as_py())
                    ranges, found = [], set()
                    for search in tables:
                        for start, items in search.occurrences(words):
                            ranges.append((start, start + search.length))
                            found |= items
                    joined: list[list[int]] = []
                    for start, end in sorted(ranges):
                        if joined and start <= joined[-1][1]:
                            joined[-1][1] = max(joined[-1][1], end)
                        else:
                            joined.append([start, end])
                    rows.append((row, doc, len(words), joined, sorted(found)))
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())))],
                    names=["row", "doc_id", "n_words", "ranges", "items"],
                )

        return texts.mapInArrow(search, "row bigint, doc_id bigint, n_words bigint, ranges array<array<bigint>>, items array<string>")

    found = hits(0)
    if blocks > 1:
        for block in range(1, blocks):
            found = found.union(hits(block))
        found = found.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    # each range adds the words after the furthest end so far
    covered = F.aggregate(
        "ranges",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("bigint"), r[1] - F.greatest(a["end"], r[0]))).alias("n"), F.greatest(a["end"], r[1]).alias("end")
        ),
        lambda a: a["n"],
    )
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents for windows of ten benchmark words."""
    return find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

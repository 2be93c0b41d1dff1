"""Compressed token shards that can be searched without unpacking them.

Each shard is one row, in a row group of its own: a wavelet matrix over the
token ids of consecutive documents. The matrix keeps one bit-plane per bit of an
id, highest bit first, and each plane lists the rows with bit 0 before those with
bit 1 for the next one. With running counts of ones, single ids can be read,
counted and found in the shard without decoding the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.tokens import ID, text_encoder
from lapforge.session import run_dir, small_batches

BLOCK = 512  # bits between two running counts
SHARD = (
    "part int, shard int, first_doc bigint, n_tokens bigint, doc_ids binary, lengths binary, "
    "zeros array<bigint>, planes array<binary>, ones array<binary>"
)


class WaveletMatrix:
    """Token ids as bit-planes, with access, count and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.n, self.zeros, self.planes, self.ones = n, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        now = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for shift in reversed(range(bits)):
            one = (now >> shift & 1).astype(bool)
            packed = np.packbits(one)
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype="<u4") if len(packed) else np.zeros(0, "<u4")
            low = now.take(np.flatnonzero(~one))  # places are faster than a mask
            now = np.concatenate([low, now.take(np.flatnonzero(one))])
            zeros.append(len(low))
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        return cls(len(ids), zeros, planes, ones)

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        now = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            one = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n).view(bool)
            now[zeros:] |= now.dtype.type(1 << shift)
            above = np.empty_like(now)
            above[np.flatnonzero(~one)] = now[:zeros]
            above[np.flatnonzero(one)] = now[zeros:]
            now = above
        return now

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        start = i // BLOCK
        part = np.frombuffer(self.planes[level], np.uint8, (i + 7) // 8 - start * BLOCK // 8, start * BLOCK // 8)
        inside = np.unpackbits(part, count=i - start * BLOCK).sum()
        return int(np.frombuffer(self.ones[level], "<u4")[start]) + int(inside)

    def access(self, i: int) -> int:
        """The id at place i."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, i)
            one = self._rank(level, i + 1) - before
            value, i = value << 1 | one, zeros + before if one else i - before
        return value

    def _span(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token between two places."""
        if token >> len(self.zeros):
            return 0
        a, b = self._span(token, start, self.n if end is None else end)
        return b - a

    def select(self, token: int, k: int) -> int:
        """Place of the k-th occurrence of a token, from 0; -1 if there are fewer."""
        if k < 0 or k >= self.count(token):
            return -1
        place = self._span(token, 0, self.n)[0] + k
        for level in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - level) & 1
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.n  # smallest prefix that holds wanted + 1 such bits
            while low < high:
                mid = (low + high) // 2
                ones = self._rank(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > wanted else (mid + 1, high)
            place = low
        return place


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, shard_tokens: int = 1 << 18) -> None:
    """Encode every text and write the shards in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text holds the end id only. A shard closes at ``shard_tokens`` ids and never
    splits a document, so memory in a task is bounded by that and the longest
    document. No rows make an empty store.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(vocabulary), np.array([end_id], ID).tobytes()
        bits = max(1, (max(encoder.vocabulary_size - 1, end_id)).bit_length())
        part, made = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), ID), bits)
            row = {
                "part": part, "shard": made, "first_doc": docs[0], "n_tokens": matrix.n,
                "doc_ids": np.array(docs, "<i8").tobytes(), "lengths": np.array([len(x) // 4 for x in ids], "<i8").tobytes(),
                "zeros": matrix.zeros, "planes": matrix.planes, "ones": matrix.ones,
            }
            return pa.RecordBatch.from_pylist([row], schema=ARROW)

        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                piece = batch.slice(k, 256)
                for doc, data in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"].to_pylist())):
                    docs.append(doc)
                    ids.append(data + end)
                    size += len(ids[-1]) // 4
                    if size >= shard_tokens:
                        yield close()
                        made, size = made + 1, 0
                        docs.clear()
                        ids.clear()
        if docs:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(shards, SHARD).write.option("parquet.block.row.count.limit", 1).option("compression", "zstd").parquet(path)


LIST = pa.list_(pa.binary())
ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_doc", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary())]
    + [("lengths", pa.binary()), ("zeros", pa.list_(pa.int64())), ("planes", LIST), ("ones", LIST)]
)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids_crc32, all read from the shards.

    ``start`` counts the ids of all documents before it. The totals are summed
    per written part first, so no single task sees every shard.
    """
    store = spark.read.schema(SHARD).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch[name][row].as_py() for name in batch.schema.names}
                data = WaveletMatrix(r["n_tokens"], r["zeros"], r["planes"], []).decode().astype(ID).tobytes()
                lengths = np.frombuffer(r["lengths"], "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), r["part"], np.int32)), pa.array(np.full(len(lengths), r["shard"], np.int32)),
                        pa.array(np.frombuffer(r["doc_ids"], "<i8")), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    rows = store.select("part", "shard", "n_tokens", "doc_ids", "lengths", "zeros", "planes")
    rows = rows.mapInArrow(documents, "part int, shard int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    with small_batches(spark, 8):  # rows are whole shards
        rows = saved(rows, "stored-documents")
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("total")).select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = store.select("part", "shard", F.coalesce(inside, F.lit(0)).alias("shard_start")).join(parts, "part")
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tokens of all documents and list what the store holds for each."""
    path = run_dir(spark, "token-store")
    write_token_store(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_store(spark, path)

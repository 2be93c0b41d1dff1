"""Vector best-fit packing of tokenized documents into training sequences.

A piece of a document takes tokens, one document slot and an attention cost
(its length squared) from a sequence. How many pieces there are of each length
is all that the choice of sequences needs, so the plan is made from that table,
whose size is bounded by the sequence length however large the corpus is. The
pieces then find their places in the plan by their rank among those of equal
length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.tokens import ID, text_encoder
from lapforge.session import small_batches


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each limit weighs in the choice.

    ``score`` is ``residual`` (least weighted norm of what stays free) or
    ``dot`` (largest weighted dot product of the piece with what is free).
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    score: str = "residual"


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` pieces of each length, longest first.

    Returns (length, first rank, last rank + 1, first sequence, offset): pieces
    of that length with those ranks go to consecutive sequences at that offset.
    Sequences of equal content are one group with a count, split when only some
    of them take a further piece.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights) / limits**2
    free = np.zeros((0, 3))  # left in each sequence of a group
    first, many = np.zeros(0, np.int64), np.zeros(0, np.int64)
    made, slots = 0, []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, float(length) ** 2])
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        left, rank = counts[length], 0
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                rest = free[fits]
                worth = (rest * need) @ weights if capacity.score == "dot" else -(((rest - need) ** 2) @ weights)
                g = fits[np.argmax(worth)]
                n = min(left, int(many[g]))
                if n < many[g]:  # the others of the group stay as they are
                    free, first, many = np.vstack([free, free[g]]), np.append(first, first[g] + n), np.append(many, many[g] - n)
                    many[g] = n
            else:  # as many copies of the piece as fit go into each new sequence
                per = int(min(limits // need))
                n = max(1, left // per)
                free, first, many = np.vstack([free, limits]), np.append(first, made), np.append(many, n)
                g, made = len(many) - 1, made + n
                for _ in range(per - 1 if left >= per else 0):
                    slots.append((length, rank, rank + n, int(first[g]), int(limits[0] - free[g, 0])))
                    free[g] -= need
                    rank, left = rank + n, left - n
            slots.append((length, rank, rank + n, int(first[g]), int(limits[0] - free[g, 0])))
            free[g] -= need
            rank, left = rank + n, left - n
        keep = free[:, 0] >= 1
        free, first, many = free[keep], first[keep], many[keep]
    return slots


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, most: int, remember: int) -> DataFrame:
    """Encode each text, add the end id, and cut what is longer than ``most`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(vocabulary, remember), np.array([end_id], ID).tobytes()
        for batch in batches:
            rows = []
            for doc, data in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                data += end
                for piece, start in enumerate(range(0, len(data) // 4, most)):
                    ids = data[4 * start : 4 * (start + most)]
                    rows.append((doc, piece, start, len(ids) // 4, zlib.crc32(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: Capacity = Capacity(), remember: int = 1_000_000) -> DataFrame:
    """Place every document in a training sequence.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is the end id alone. Returns a row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset. No rows give no rows. Each Python
    worker keeps the ids of ``remember`` words, at about 200 bytes each.
    """
    spark = docs.sparkSession
    # ranks are dealt within a length and a bucket, so that a very common length is no single task
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    with small_batches(spark):
        pieces = saved(token_pieces(docs, vocabulary, end_id, capacity.tokens, remember).withColumn("bucket", bucket), "pieces")
    cells = saved(pieces.groupBy("length", "bucket").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = sorted(plan_sequences(counts, capacity))
    plan = spark.sparkContext.broadcast(np.array(slots, np.int64).reshape(-1, 5))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("place", place).join(starts, ["length", "bucket"])

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = plan.value
        shift = np.int64(1) << 40  # more than the pieces of one length in a bucketed corpus
        keys = slots[:, 0] * shift + slots[:, 1]
        for batch in batches:
            length, rank = (batch[name].to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length * shift + rank, side="right") - 1] if len(length) else slots[:0]
            kept = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(seat, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Exact top-k search by inner product over impact-ordered posting segments.

Component values are whole numbers, stored as segments of quantised impact:
the part of every component that is a multiple of a high power of four comes
first, the finer parts follow. Scores grow segment by segment. The search stops
once the bound on what is still to come proves that only a few rows can be
among the best, and those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table


def impact_segments(rows: np.ndarray) -> list[np.ndarray]:
    """Arrays that add up to ``rows``, largest impacts first."""
    size, sign = np.abs(rows), np.sign(rows)
    step = 1
    while step * 4 <= size.max(initial=0):
        step *= 4
    segments = []
    while step >= 1:
        part = size // step * step
        segments.append(part * sign)
        size = size - part
        step //= 4
    return segments


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best rows, ties to smaller ids."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # sums stay exact
    scores = np.zeros((len(queries), len(rows)), kind)
    rest = rows.astype(np.float64)
    norms = np.linalg.norm(queries.astype(np.float64), axis=1)
    keep = min(k + 1, len(rows))  # one more, as a query may be among the rows
    segments = impact_segments(rows)
    for number, segment in enumerate(segments):
        scores += queries.astype(kind) @ segment.T.astype(kind)
        rest -= segment
        left = np.linalg.norm(rest, axis=1)  # a query can gain at most its norm times this
        if number == len(segments) - 1 or norms.max(initial=0) * left.max(initial=0) * 8 < np.std(scores):
            break
    for q, own in enumerate(scores):
        slack = norms[q] * left
        least = np.partition(own - slack, len(own) - keep)[len(own) - keep]
        possible = np.flatnonzero(own + slack >= least)
        possible = possible[ids[possible] != query_ids[q]]
        exact = own[possible].astype(np.int64) if not slack.any() else rows[possible] @ queries[q]
        order = np.lexsort((ids[possible], -exact))[:k]
        yield int(query_ids[q]), ids[possible][order], exact[order]


def exact_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, block: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both need vec_id and embedding; other columns are ignored. Components become
    floor(scale * x). A query is never its own result. Null vectors and those with
    a null or non-finite component take no part; shorter vectors count as ending
    in zeros. Returns query_id, rank, vec_id and score, ties to the smaller id.
    Every block of queries meets every block of rows once, in a task of its own.
    """

    def blocks(rows: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        finite = F.forall("numbers", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        whole = rows.select("vec_id", x.alias("numbers")).where(F.col("numbers").isNotNull() & F.coalesce(finite, F.lit(False)))
        whole = whole.select(F.col("vec_id").cast("bigint"), F.transform("numbers", lambda v: F.floor(v * scale)).alias("numbers"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, block):
                    part = batch.slice(start, block)
                    sizes = part["numbers"].value_lengths().to_numpy(zero_copy_only=False)
                    matrix = np.zeros((part.num_rows, max(1, sizes.max())), np.int64)
                    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = part["numbers"].flatten().to_numpy()
                    small = matrix.astype(np.int16) if np.abs(matrix).max() < 2**15 else matrix
                    row = {"ids": part["vec_id"].to_numpy().astype("<i8").tobytes(), "width": matrix.shape[1], "bytes": small.itemsize, "numbers": small.tobytes()}
                    yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("ids", pa.binary()), ("width", pa.int32()), ("bytes", pa.int32()), ("numbers", pa.binary())]))

        return whole.mapInArrow(pack, "ids binary, width int, bytes int, numbers binary")

    asked = saved(blocks(queries).withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    numbers = asked.select("block")
    held = blocks(vectors)
    # each block of rows is sent to every block of queries
    pairs = held.select(*(F.col(c).alias(f"row_{c}") for c in held.columns)).join(F.broadcast(numbers.agg(F.collect_list("block").alias("all"))))
    pairs = pairs.withColumn("block", F.explode("all")).drop("all").join(asked, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(row: dict, mark: str) -> np.ndarray:
            flat = np.frombuffer(row[f"{mark}numbers"], np.int16 if row[f"{mark}bytes"] == 2 else np.int64)
            return flat.reshape(-1, row[f"{mark}width"]).astype(np.int64)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                rows, asked = matrix(row, "row_"), matrix(row, "")
                width = max(rows.shape[1], asked.shape[1])
                rows, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, asked))
                found = list(best_of_block(asked, np.frombuffer(row["ids"], "<i8"), rows, np.frombuffer(row["row_ids"], "<i8"), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([s for _, _, s in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return exact_nearest(vectors, vectors.where("vec_id % 20 = 0"))

"""Approximate nearest neighbours through a graph of near vectors.

The graph is built by NN-descent: a neighbour of a neighbour is likely to be a
neighbour. Each round brings every vector's neighbours together, compares them
with each other, and keeps the best finds, until the lists settle. A query then
walks the graph greedily towards the vectors that are nearest to it. Equal
vectors are one node, so a vector with many copies is no larger than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import Versions, saved, table

BLOCK = 64  # nodes whose neighbours are compared together
FIRST = 1024  # nodes that are all compared with each other to start the graph
HELD = 1 << 28  # bytes of vectors that the queries of one task may need at once


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and the components as bytes, without null, zero and non-finite vectors.

    ``unit`` is the vector at length one in half precision, and ``norm`` its length.
    """
    kind = "<f4" if dict(rows.dtypes)["embedding"] == "array<float>" else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, numbers in zip(batch["vec_id"].to_pylist(), batch["numbers"]):
                vector = np.array([] if numbers.values is None else numbers.values.to_numpy(zero_copy_only=False), kind) + 0  # -0 becomes 0
                if vector.any() and np.isfinite(vector).all():
                    norm = float(np.linalg.norm(vector.astype(np.float64)))
                    rows.append({"vec_id": vec_id, "vector": vector.tobytes(), "unit": (vector / norm).astype("<f2").tobytes(), "norm": norm})
            yield pa.RecordBatch.from_pylist(rows, schema=packed)

    packed = pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("unit", pa.binary()), ("norm", pa.float64())])
    element = "float" if kind == "<f4" else "double"
    chosen = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{element}>").alias("numbers")).where("vec_id is not null")
    return chosen.mapInArrow(pack, "vec_id bigint, vector binary, unit binary, norm double")


def matrix(vectors: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, kind) for v in vectors.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), kind)
    for own, row in zip(out, rows):
        own[: len(row)] = row
    return out


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` (node, vector, near) and the rows behind them, ``members`` (node, vec_id, place)."""

    nodes: DataFrame
    members: DataFrame
    size: int
    kind: str


def rough(vectors: pa.Table) -> np.ndarray:
    """The vectors in single precision, from ``unit`` and ``norm``."""
    return matrix(vectors["unit"], "<f2").astype(np.float32) * vectors["norm"].to_numpy()[:, None].astype(np.float32)


def compare_all(vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best neighbours of each of these nodes among them: a, b and score."""
    ids, x = vectors["node"].to_numpy(), rough(vectors)
    k, score = min(k, len(ids) - 1), x @ x.T
    np.fill_diagonal(score, -np.inf)
    best = np.argpartition(-score, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
    score = np.take_along_axis(score, best, axis=1).ravel().astype(np.float64)
    return pa.table({"a": pa.array(np.repeat(ids, k)), "b": pa.array(ids[best].ravel()), "score": pa.array(score)})


def compare_neighbours(lists: pa.Table, vectors: pa.Table, k: int, few: int = 10) -> pa.Table:
    """Better neighbours found among the neighbours (b) of each node (a): a, b and score.

    ``vectors`` has node, unit, norm and ``least``, the score that a new neighbour must beat.
    """
    order = np.argsort(vectors["node"].to_numpy())
    ids, x, least = vectors["node"].to_numpy()[order], rough(vectors)[order], vectors["least"].to_numpy()[order]
    owner, other, fresh = (lists[c].to_numpy() for c in ("a", "b", "fresh"))
    order = np.lexsort((other, owner))
    owner, other, fresh = np.searchsorted(ids, owner[order]), np.searchsorted(ids, other[order]), fresh[order]
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, x.dtype))]

    def best() -> tuple[np.ndarray, ...]:
        a, b, score = map(np.concatenate, zip(*found))
        _, once = np.unique(a * len(ids) + b, return_index=True)
        once = once[np.lexsort((-score[once], a[once]))]
        a, b, score = a[once], b[once], score[once]
        top = np.arange(len(a)) - np.searchsorted(a, a) < k
        return a[top], b[top], score[top]

    bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else []
    for low, high in zip(bounds, bounds[1:]):
        near, first = np.unique(np.append(other[low:high], owner[low]), return_index=True)
        new = np.append(fresh[low:high], False)[first]
        if not new.any():
            continue
        score = x[near] @ x[near].T
        score[~new[:, None] & ~new] = -np.inf
        np.fill_diagonal(score, -np.inf)
        top = np.argpartition(-score, min(few, len(near) - 1) - 1, axis=1)[:, :few]
        value = np.take_along_axis(score, top, axis=1)
        row, column = np.nonzero(value > least[near][:, None])
        found.append((near[row], near[top[row, column]], value[row, column]))
    a, b, score = best()
    return pa.table({"a": pa.array(ids[a]), "b": pa.array(ids[b]), "score": pa.array(score.astype(np.float64))})


def build_graph(vectors: DataFrame, near: int = 40, most: int = 100, settled: float = 0.02, rounds: int = 20, copies: int = 100) -> NeighbourGraph:
    """Link every distinct vector with about ``near`` others of high inner product.

    ``vectors`` needs vec_id and embedding; other columns are ignored, as are rows
    without an id and vectors that are null, zero or not finite. A node that very
    many others name compares ``most`` of them in a round, new ones first. The
    rounds end when less than the share ``settled`` of all links is new.
    ``copies`` rows of each vector, those with the smallest ids, can be found.
    """
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    rows = saved(usable_vectors(vectors), "usable-vectors")
    distinct = saved(rows.select("vector", "unit", "norm").distinct().withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    # ids count up from 0 within each written part, whose number stands in their high bits
    parts = distinct.groupBy(F.shiftright("id", 33).alias("part")).count()
    base = parts.select("part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    nodes = distinct.withColumn("part", F.shiftright("id", 33)).join(base, "part")
    nodes = saved(nodes.select((F.col("base") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("node"), "vector", "unit", "norm"), "vector-nodes")
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = rows.join(nodes, "vector").select("node", "vec_id").withColumn("place", place).where(F.col("place") <= copies)
    size = nodes.count()
    blocks, firsts = -(-size // BLOCK), -(-size // FIRST)
    versions = Versions(vectors.sparkSession, "neighbour-links")
    # nodes are dealt out twice, so that the first links lead everywhere
    dealt = nodes.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("deal")).withColumn("group", F.pmod(F.xxhash64("node", "deal"), F.lit(max(1, firsts))))
    first = dealt.select("node", "unit", "norm", "deal", "group").groupBy("deal", "group").applyInArrow(lambda g: compare_all(g, near), "a bigint, b bigint, score double")
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))

    def nearest(found: DataFrame) -> DataFrame:
        once = found.repartition("a").groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        return versions.save(once.withColumn("place", best).where(F.col("place") <= near).drop("place"))

    links = nearest(first.withColumn("fresh", F.lit(True)))
    for number in range(rounds if size > 1 else 0):
        both = links.select("a", "b", "fresh").union(links.select("b", "a", "fresh")).withColumn("block", F.pmod(F.xxhash64("a"), F.lit(blocks)))
        order = Window.partitionBy("block", "a").orderBy(F.desc("fresh"), F.xxhash64("b", F.lit(number)))
        lists = both.repartition("block").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")
        lists = saved(lists, "neighbour-lists")
        needed = lists.select(F.col("block").alias("asking"), F.col("b").alias("node")).union(lists.select("block", "a")).distinct()
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("score").alias("least"))
        needed = needed.join(nodes.drop("vector").join(least, "node"), "node")
        better = lists.groupBy("block").cogroup(needed.groupBy("asking")).applyInArrow(
            lambda a, b: compare_neighbours(a, b, near), "a bigint, b bigint, score double"
        )
        links = nearest(links.withColumn("fresh", F.lit(False)).union(better.withColumn("fresh", F.lit(True))))
        if links.where("fresh").count() <= settled * size * near:
            break
    lists = links.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("near"))
    empty = F.array().cast("array<bigint>")
    return NeighbourGraph(saved(nodes.join(lists, "node", "left").select("node", "vector", F.coalesce("near", empty).alias("near")), "neighbour-graph"), members, size, kind)


def search_graph(graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam: int = 120, entries: int = 64) -> DataFrame:
    """The ``k`` rows found nearest to each query by inner product: query_id, rank, vec_id and score.

    ``queries`` has vec_id and embedding; unusable vectors have no result, and a
    query is never its own. A walk starts at the query's own vector if the graph
    holds it, or else at ``entries`` nodes spread over the graph. It keeps the ``beam`` best
    nodes and ends when none of their neighbours is better. Equal scores go to the
    smaller vec_id. ``k`` must be less than the copies of a vector that the graph keeps.
    """
    kind = graph.kind
    asked = usable_vectors(queries).select("vec_id", "vector").distinct()
    found = asked.join(graph.nodes.select("vector", F.array("node").alias("own")), "vector", "left")
    spread = F.transform(F.sequence(F.lit(0), F.lit(min(entries, graph.size) - 1)), lambda i: (i * graph.size / min(entries, graph.size)).cast("bigint"))
    count, width = asked.agg(F.count("*"), F.coalesce(F.max(F.octet_length("vector")), F.lit(0))).first()
    tasks = max(1, -(-1000 * count * width // HELD))
    state = found.select(
        F.pmod(F.xxhash64("vector"), F.lit(tasks)).alias("task"), F.col("vec_id").alias("query_id"), "vector",
        F.array().cast("array<bigint>").alias("nodes"), F.array().cast("array<double>").alias("scores"),
        (F.coalesce("own", spread) if graph.size else F.array().cast("array<bigint>")).alias("wanted"),
    )
    versions = Versions(queries.sparkSession, "graph-walks")
    state = versions.save(state)

    def walk(group: pa.Table, reached: pa.Table) -> pa.Table:
        ids = reached["node"].to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], matrix(reached["vector"], kind)[order].astype(np.float64)
        near = reached["near"].combine_chunks()
        ends, flat = near.offsets.to_numpy(), near.values.to_numpy()
        rows = []
        for row in group.to_pylist():
            nodes, scores = np.array(row["nodes"], np.int64), np.array(row["scores"], np.float64)
            places = np.searchsorted(ids, np.array(row["wanted"], np.int64))
            own = np.frombuffer(row["vector"], kind).astype(np.float64)
            width = min(len(own), x.shape[1]) if len(ids) else 0
            gained = x[places, :width] @ own[:width] if len(places) else np.zeros(0)
            all_nodes, all_scores = np.concatenate([nodes, ids[places]]), np.concatenate([scores, gained])
            best = np.lexsort((all_nodes, -all_scores))[:beam]
            entered = order[places[best[best >= len(nodes)] - len(nodes)]]
            wanted = np.unique(np.concatenate([flat[ends[i] : ends[i + 1]] for i in entered])) if len(entered) else nodes[:0]
            rows.append(row | {"nodes": all_nodes[best], "scores": all_scores[best], "wanted": np.setdiff1d(wanted, all_nodes)})
        return pa.Table.from_pylist(rows, schema=group.schema)

    while True:
        wanted = state.select(F.col("task").alias("asking"), F.explode("wanted").alias("node")).distinct()
        if wanted.isEmpty():
            break
        moving = state.where(F.size("wanted") > 0).groupBy("task").cogroup(wanted.join(graph.nodes, "node").groupBy("asking"))
        state = versions.save(state.where(F.size("wanted") == 0).union(moving.applyInArrow(walk, state.schema)))
    hits = state.select("query_id", F.explode(F.arrays_zip("nodes", "scores")).alias("hit")).select("query_id", F.col("hit.nodes").alias("node"), F.col("hit.scores").alias("score"))
    hits = hits.join(graph.members.where(F.col("place") <= k + 1), "node").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return search_graph(build_graph(vectors), vectors.where("vec_id % 20 = 0"))

"""Ranked keyword search for many items in one pass over the documents.

The search runs in reverse: the index is made of the items' terms, which are
few, and each document streams through it. A term of the document adds to the
score of every item that holds it, and each item keeps a bounded heap of its
best documents. The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.words import alphanumeric_words

CELLS = 1 << 20  # scores of a group of documents that a task holds at once


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index over items: for each term the items that hold it and how often."""

    items: list[int]
    terms: dict[bytes, int]
    postings: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[tuple[int, str]]) -> ItemIndex:
        held: dict[bytes, dict[int, int]] = {}
        for place, (_, text) in enumerate(texts):
            for word in alphanumeric_words(text):
                own = held.setdefault(word, {})
                own[place] = own.get(place, 0) + 1
        postings = [(np.array(list(own)), np.array(list(own.values()), np.int64)) for own in held.values()]
        return cls([item for item, _ in texts], {word: i for i, word in enumerate(held)}, postings)


def term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Per document its number of terms and, for each term of the index in it, how often it occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(index.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch["text"]:
                words = alphanumeric_words(text.as_py())
                found, often = np.unique(np.array([known[w] for w in words if w in known], np.int32), return_counts=True)
                sizes.append(len(words))
                ends.append(ends[-1] + len(found))
                terms.append(found)
                times.append(often)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*x, []]), pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def best_documents(counted: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Each task's best documents for every item: item, doc_id and score."""
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(index.terms), 0, np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the index
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))
    sent = counted.sparkSession.sparkContext.broadcast((index.items, index.postings, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, postings, weights = sent.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        least = np.ones(len(items), np.int64)  # a lower score has no place in the heap
        step = max(1, CELLS // max(1, len(items)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                scores = np.zeros((part.num_rows, len(items)), np.int64)
                norms = np.array([25 + 75 * n * documents // max(1, length) for n in part["n"].to_pylist()], np.int64)
                docs = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                terms, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms[docs]))
                order = np.argsort(terms, kind="stable")
                ends = np.flatnonzero(np.diff(terms[order], append=-1)) + 1
                for low, high in zip([0, *ends], ends):
                    own = order[low:high]
                    holding, often = postings[terms[own[0]]]
                    scores[docs[own][:, None], holding] += gains[own][:, None] * often
                ids = part["doc_id"].to_pylist()
                for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    heap, entry = heaps[item], (int(scores[doc, item]), -ids[doc])
                    if len(heap) < k:
                        heappush(heap, entry)
                    else:
                        heappushpop(heap, entry)
                        least[item] = heap[0][0]
        rows = [(item, -doc, score) for item, heap in zip(items, heaps) for score, doc in heap]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents that score highest for each item's terms.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Terms are runs of letters, digits and characters beyond ASCII, with
    A-Z lower-cased; rare terms weigh more, and long documents count a term less.
    Returns item_id, rank, doc_id and score, equal scores by the smaller doc_id.

    Documents without a doc_id take no part, and rows that repeat a doc_id are
    documents of their own. A null text has no terms. Equal rows of ``items``
    are one item; an item without terms, or that no document matches, has no rows.

    The items' index is sent to the executors in blocks of at most
    ``block_bytes`` of text (or one item); each block takes a pass over the documents.
    """
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    asked = saved(asked.withColumn("item", F.monotonically_increasing_id()), "search-items")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-2 * size // block_bytes))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text")
        index = ItemIndex.of([tuple(r) for r in own.toLocalIterator()])
        best = best_documents(saved(term_counts(texts, index), "term-counts"), index, k)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

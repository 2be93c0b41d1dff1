import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapforge.llm.packing import Capacity, pack_documents, plan_sequences
from lapforge.llm.token_store import WaveletMatrix, read_token_store, write_token_store
from tests.llm.rows import SCHEMA, odd_documents


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(name: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_matrix_answers_like_the_plain_ids():
    ids = np.random.default_rng(0).integers(0, 50, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    for i in (0, 511, 512, 2999):
        assert matrix.access(i) == ids[i]
    for token in (0, 7, 49, 63, 1000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 900) == ((places >= 100) & (places < 900)).sum()
        assert [matrix.select(token, k) for k in (0, len(places) - 1, len(places))] == ([places[0], places[-1], -1] if len(places) else [-1] * 3)


def test_store_gives_back_every_document(spark, scratch):
    rows = odd_documents()
    write_token_store(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/store", vocabulary("byte_bpe_50k.json"), shard_tokens=100)
    found, start = {r["doc_id"]: tuple(r)[1:] for r in read_token_store(spark, f"{scratch}/store").collect()}, 0
    assert len(found) == len(rows)
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = ids_of("byte_bpe_50k.json", text, 0)
        assert found[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_store_keeps_the_shards_of_a_task_in_one_file(spark, scratch):
    docs = spark.createDataFrame([(i, "some words " * 20) for i in range(60)], "doc_id bigint, text string").coalesce(1)
    write_token_store(docs, f"{scratch}/store", vocabulary("byte_bpe_50k.json"), shard_tokens=100)
    store = spark.read.parquet(f"{scratch}/store")
    assert store.count() > 10 and len(store.inputFiles()) <= store.select("part").distinct().count() + 1


def test_empty_store(spark, scratch):
    write_token_store(spark.createDataFrame([], SCHEMA), f"{scratch}/store", vocabulary("byte_bpe_50k.json"))
    assert read_token_store(spark, f"{scratch}/store").count() == 0


@pytest.mark.parametrize("score", ["residual", "dot"])
def test_plan_keeps_every_limit(score):
    counts, capacity = {90: 7, 60: 11, 40: 9, 10: 200, 1: 5}, Capacity(100, 6, 9000, (1.0, 0.5, 0.5), score)
    ranks, bins = {n: set() for n in counts}, {}
    for length, low, high, first, offset in plan_sequences(counts, capacity):
        for k in range(high - low):
            assert low + k not in ranks[length]
            ranks[length].add(low + k)
            bins.setdefault(first + k, []).append((offset, length))
    assert {n: len(r) for n, r in ranks.items()} == counts
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 100 and len(held) <= 6 and sum(n * n for _, n in held) <= 9000


def test_packing_holds_every_piece_once(spark):
    rows = odd_documents()
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary("word_bpe_49k.json")).toPandas()
    pieces = found.set_index(["doc_id", "piece"])
    assert len(pieces) == len(found)
    for doc, text, *_ in rows:
        ids = ids_of("word_bpe_49k.json", text, 1)
        for k in range(0, len(ids), 4096):
            part = ids[k : k + 4096]
            assert tuple(pieces.loc[(doc, k // 4096), ["start", "length", "ids_crc32"]]) == (k, len(part), zlib.crc32(part.tobytes()))
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id")["length"].cumsum() - found["length"] == found["offset"]).all()
    assert found["sequence_id"].nunique() == -(-found["length"].sum() // 4096)
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary("word_bpe_49k.json")).count() == 0


def test_packing_gives_the_same_ids_however_few_words_are_kept(spark):
    docs = spark.createDataFrame([(i, f"some words, number {i}\nand some words again") for i in range(20)], "doc_id bigint, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    few, many = ({(r["doc_id"], r["length"], r["ids_crc32"]) for r in pack_documents(docs, vocabulary, remember=n).collect()} for n in (1, 1000))
    assert few == many and len(few) == 20

"""Operators on documents against plain versions of the same definitions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lapforge.llm.common import saved
from lapforge.llm.decontamination import find_benchmark_text
from lapforge.llm.language import fit_languages, held_out, identify_languages
from lapforge.llm.licenses import find_notices
from tests.llm.rows import SCHEMA, odd_documents


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_by_definition(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group, having = {doc: doc for doc in sets}, {}
    for doc, own in sets.items():
        for shingle in own:
            having.setdefault(shingle, []).append(doc)
    for doc, own in sets.items():
        for other, shared in Counter(o for s in own for o in having[s] if o > doc).items():
            if 100 * shared >= 75 * (len(own) + len(sets[other]) - shared) and group[doc] != group[other]:
                low, high = sorted((group[doc], group[other]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(own), group[doc]) for doc, own in sets.items()}


def test_benchmark_windows(spark):
    items = [(1, " ".join(f"q{i}" for i in range(14))), (2, "Short item, three"), (10, "q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"), (None, "no name here"), (4, None), (5, "?!")]
    texts = ["x " + items[0][1] + " y q13", "SHORT item three short", "q2-q3 q4 q5 q6 q7 q8 q9 q10 q11", "q0 q1 q2", "no name here", None, "", "short item three " * 3]
    docs = spark.createDataFrame([(i, t, None, None, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    expected = {0: (17, 14, "1,10"), 1: (4, 3, "2"), 2: (10, 10, "1,10"), 3: (3, 0, ""), 4: (3, 3, ""), 5: (0, 0, ""), 6: (0, 0, ""), 7: (9, 9, "2")}
    for block_bytes in (1 << 20, 40):  # one block and several
        rows = find_benchmark_text(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items_sha256"]) for r in rows} == {k: (n, h, hashlib.sha256(i.encode()).hexdigest()) for k, (n, h, i) in expected.items()}
        assert all(r["contaminated"] == (r["n_hit"] > 0) for r in rows)
    assert not find_benchmark_text(docs, spark.createDataFrame([], "item_id bigint, text string")).where("contaminated").count()


def test_benchmark_hits_of_rows_with_equal_or_no_ids(spark):
    texts = [(None, "first item here"), (None, "second item there too"), (None, "clean"), (1, "first item here"), (1, "clean text")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "first item here"), (2, "second item there")], "item_id bigint, text string")
    for block_bytes in (1 << 20, 10):  # one block and several
        found = find_benchmark_text(docs, items, block_bytes=block_bytes).select("doc_id", "n_words", "n_hit").collect()
        assert sorted(str(tuple(r)) for r in found) == ["(1, 2, 0)", "(1, 3, 3)", "(None, 1, 0)", "(None, 3, 3)", "(None, 4, 3)"]


def test_languages_of_documents_not_learned_from(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    judged = identify_languages(docs.where(held_out()), model).where("lang is not null and lang_pred != 'und'")
    right, size = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert size > 250 and right > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    none = identify_languages(docs, fit_languages(docs.where("false"))).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}
    one = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert one[0] == one[7] == one[56] == "und" and one[21] == "en"


def test_letters_and_labels_of_any_kind(spark):
    rows = [(i, f"{word} {i} {word}", lang) for i in range(40) for word, lang in (("bom dia", "pt BR"), ("good day", "en GB"), ("god dag", "da"))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert [model.predict(t)[0] for t in ("bom dia", "good day", "²½①", "_ 12", "é")][:4] == ["pt BR", "en GB", "und", "und"]
    assert model.predict("é")[0] != "und"
    assert not identify_languages(spark.createDataFrame([], SCHEMA), model).count()


def test_notices(spark):
    texts = ["Some text. Released under the MIT License.", "released UNDER the mit licence", "All rights reserved. All rights reserved.", None, "", "word " * 5000 + "Licensed under the Apache License, Version 2.0."]
    found = find_notices(spark.createDataFrame([(i, t, None, None, None, 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in found} == {(0, "MIT", 2), (2, "all rights reserved", 0), (5, "Apache-2.0", 5000)}


def test_large_rows_are_stored_a_few_together(spark):
    stored = saved(spark.range(20).coalesce(1), "large-rows", together=4)
    parts = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored.inputFiles()]
    assert [p.row_group(i).num_rows for p in parts for i in range(p.num_row_groups)] == [4] * 5

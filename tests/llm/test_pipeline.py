"""Stages of the corpus pipeline on small tables, made up for the tests."""

import corpus_pipeline
from tests.llm.rows import SCHEMA


def test_texts_without_labels_stay(spark, scratch):
    texts = ["Some words.", None, "", "12 + 3!", "Quelques mots."]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, t, lang, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
        assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {0, 4}


def test_stages_tell_rows_with_equal_or_no_ids_apart(spark, scratch):
    copy, passage = "one two three four five six seven", "the benchmark asks for exactly these ten words in a row"
    rows = [(1, copy), (1, copy), (None, copy), (2, "a text of its own"), (2, copy), (None, "b " + passage), (3, "c " + passage + " d"), (3, "clean words"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en", None, None, 0) for i, t in rows], SCHEMA).repartition(3)
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted(map(str, clean.select("doc_id", "text").collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in rows if passage not in t)
    kept = corpus_pipeline.one_of_each_group(spark, clean, scratch)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, copy), (2, "a text of its own"), (3, "clean words"), (None, "no id")} and kept.count() == 4


def test_all_stages_pack_what_is_clean(spark, scratch):
    passage = "the benchmark asks for exactly these ten words in a row"
    english, french = "good morning to all of you number", "bonjour tout le monde numero"
    rows = [(i, f"{english} {i} {i * 7}", "en") for i in range(30)] + [(100 + i, f"{french} {i} {i * 7}", "fr") for i in range(30)]
    rows += [(200, f"{english} 99 98 97", None), (201, f"{english} 99 98 97", None), (202, f"well {passage}", None), (203, "123 ½", None), (204, None, "en"), (205, "bonjour le monde", None)]
    docs = spark.createDataFrame([(i, t, lang, None, None, 0) for i, t, lang in rows], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    named = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, scratch).collect()}
    assert (named[200], named[205], named[0], named[100]) == ("en", "fr", "en", "fr") and not {203, 204} & named.keys()
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == {i for i, *_ in rows} - {201, 202, 203, 204} and len({r["sequence_id"] for r in packed}) == 1


def test_languages_are_named_in_small_batches(spark, scratch, monkeypatch):
    seen, save = [], corpus_pipeline.saved

    def noted(docs, label):
        seen.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return save(docs, label)

    monkeypatch.setattr(corpus_pipeline, "saved", noted)
    docs = spark.createDataFrame([(i, f"text number {i}", "en", None, None, 0) for i in range(4)], SCHEMA)
    assert corpus_pipeline.known_language(spark, docs, scratch).count() == 4
    assert seen and max(seen) <= 2000

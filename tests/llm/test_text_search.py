"""Keyword search and phrase mining against plain versions of the same definitions."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from lapforge.llm.collocations import PairKeys, PhraseKeys, longer_phrases, merged, mine_collocations, read_filter, shard_pairs, write_filters
from lapforge.llm.lexical_search import rank_documents
from tests.llm.rows import SCHEMA, odd_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_definition(docs, items, k=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, own) for doc, own in counts if own]
    n, length, holding = len(counts), sum(sum(own.values()) for _, own in counts), Counter(w for _, own in counts for w in own)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 25 + 75 * sum(own.values()) * n // length
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w in terms(text) if w in own)
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return out


def test_search_ranks_like_the_formula(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "été", "x1", "delta", "so", "the"]
    texts = [" ".join(rng.choices(words, range(1, 9), k=rng.randrange(1, 30))) for _ in range(200)]
    docs = [(1000 + i, t) for i, t in enumerate(texts + texts[:40] * 3)] + [(r[0], r[1]) for r in odd_documents()]
    items = [(1, "alpha, BETA beta"), (2, "ÉTÉ été x1"), (3, ""), (4, None), (5, "nowhere"), (6, "the so The the"), (None, "w end"), (1, "alpha, BETA beta")]
    rows = spark.createDataFrame([(i, t, None, None, "clash", 0) for i, t in docs + [(None, "alpha")]], SCHEMA).repartition(5)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, score int")
    expected = ranked_by_definition(docs, set(items))
    for block_bytes in (1 << 20, 30):  # one block and several
        found = [tuple(r) for r in rank_documents(rows, asked, block_bytes=block_bytes).collect()]
        assert set(found) == expected and len(found) == len(expected)
    assert not rank_documents(rows.where("false"), asked).count() and not rank_documents(rows, asked.where("false")).count()


def collocations_by_definition(docs, least, top):
    found, size = {}, Counter()
    for lang, text in docs:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            counts.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    rows = set()
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {(p[i : i + n], a) for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        scored = []
        for p, a in often.items():
            if (p, a) not in inner:
                score, _, l, r = min((1000 * a * size[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows |= {(lang, i, p.decode(), -a, l, r, size[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return rows


def test_collocations_are_counted_exactly(spark):
    rng = random.Random(2)
    words = ["New", "york", "city", "é", "of", "the", "a", "\x01b", "10$"]
    texts = [" ".join(rng.choice([w, w, w + rng.choice(",.\n\t")]) for w in rng.choices(words, range(9, 0, -1), k=rng.randrange(60))) for _ in range(400)]
    texts += ["in New York City of lights"] * 300 + [None, "", " \t", ",,;", "word " * 20_000]
    docs = [(rng.choice(["en", "fr", "und", None]), t) for t in texts]
    rows = spark.createDataFrame([(lang, t, "clash", 1) for lang, t in docs], "lang string, text string, phrase string, times int").repartition(4)
    for top in (2000, 7):
        found = [tuple(r) for r in mine_collocations(rows, 12, top).collect()]
        expected = collocations_by_definition(docs, 12, top)
        assert set(found) == expected and len(found) == len(expected)
    assert not mine_collocations(rows.where("false")).count()


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for bits, ranges in ((1, 0), (12, 3), (15, 6), (25, 2), (32, 9)):
        form = PhraseKeys(bits, ranges)
        words = rng.integers(1, 2**bits, (5, 5000), np.uint64)
        words[3:, ::2] = 0
        words[:, 1000:1100] = words[:, :100]
        keys = form.pack(words)
        assert (form.unpack(keys) == words).all()
        keys, times = merged(keys, rng.integers(1, 600, 5000))
        parts = [read_filter(form, row) for row in write_filters(form, keys, times)]
        assert (np.concatenate([k for k, _ in parts], axis=1) == keys).all() and (np.concatenate([t for _, t in parts]) == times).all()
        assert len({tuple(k) for k in keys.T.tolist()}) == len({tuple(w) for w in words.T.tolist()}) == keys.shape[1]


def test_pairs_can_be_unpacked():
    rng = np.random.default_rng(0)
    for bits, ranges in ((1, 0), (1, 4), (9, 3), (17, 7), (31, 12), (32, 0)):
        words, form = rng.integers(1, 2**bits, (2, 3000)).astype(np.uint64), PairKeys(bits, ranges)
        assert (form.unpack(form.pack(words)) == words).all()
        keys, times = merged(form.pack(words), rng.integers(1, 600, 3000))
        parts = [read_filter(form, row) for row in write_filters(form, keys, times)]
        assert (np.concatenate([k for k, _ in parts], axis=1) == keys).all() and (np.concatenate([t for _, t in parts]) == times).all()


def test_longer_phrases_are_counted_only_where_their_pairs_are_frequent():
    ids = np.array([1, 2, 3, 9, 1, 2, 3, 0, 1, 2, 8, 7, 6], np.uint64)
    starts, which, _, times = shard_pairs(ids, PairKeys(4))
    often, form = times[which] >= 2, PhraseKeys(4)
    keys, times = longer_phrases(ids, starts[often], which[often], form)
    assert form.unpack(keys).T.tolist() == [[1, 2, 3, 0, 0]] and times.tolist() == [2]

"""Phrases whose words keep together more than chance would have it, per language.

Texts are coded as numbers of frequent words. Pairs of such words are counted
first, and then the runs of three to five words in which every pair is frequent,
as no other run can be. A run is packed into one whole number, which is permuted
so that it can be undone, and split: the high bits, the quotient, choose a place
in a sorted filter, and the rest is kept there in full beside a small counter. So
the filter loses nothing, and filters of different shards merge in order, range
by range. Each shard learns the numbers of its own words only, never one whole
dictionary, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.words import LOWER

LONGEST = 5  # words in a phrase
SHARD_TOKENS = 1 << 20
BUCKET_WORDS = 1 << 19  # words of shards that one task numbers at once
RANGE_PHRASES = 1 << 21  # places of phrases, at most, that one task merges at once, in about 90 bytes each
# lower-cased text in which every mark that ends a piece is a full stop
PIECES = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else LOWER[b] for b in range(256))
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def squeezed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed. Bytes of the same weight stand together, as those pack best."""
    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, size: int) -> np.ndarray:
    """The numbers that ``squeezed`` was given; ``size`` says how many."""
    flat = np.frombuffer(pa.decompress(data, decompressed_size=4 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view("<u4").ravel()


class Numbers(dict[bytes, int]):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return len(self) - 1


def coded_shards(docs: DataFrame, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Texts of one language as word numbers of their own: shard, lang, words, times, size and tokens.

    Number 0 ends a piece; number i + 1 is ``words[i]``, which occurs ``times[i]``
    times. ``tokens`` holds ``size`` numbers, squeezed. A shard closes at ``shard_tokens`` numbers and never splits a document.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        numbered: dict[str, Numbers] = {}
        coded: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}

        def close(lang: str) -> pa.RecordBatch:
            nonlocal made
            made += 1
            size[lang] = 0
            numbers, tokens = numbered.pop(lang), np.concatenate(coded.pop(lang))
            times = np.bincount(tokens, minlength=len(numbers))[1:]
            row = [[(part << 32) + made], [lang], [list(numbers)[1:]], [times], [len(tokens)], [squeezed(tokens)]]
            kinds = (pa.int64(), pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], names=["shard", "lang", "words", "times", "size", "tokens"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = text.as_py().encode().translate(PIECES).replace(b".", b" . ").split() + [b"."]
                number = numbered.setdefault(lang, Numbers({b".": 0})).__getitem__
                coded.setdefault(lang, []).append(np.fromiter(map(number, words), np.uint32, len(words)))
                size[lang] = size.get(lang, 0) + len(words)
                if size[lang] >= shard_tokens:
                    yield close(lang)
        for lang in list(numbered):
            yield close(lang)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return texts.where("text is not null").mapInArrow(code, "shard bigint, lang string, words array<binary>, times array<bigint>, size bigint, tokens binary")


def numbered_words(shards: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Number the words of each language that occur at least ``least`` times, from 1.

    Returns these words (lang, word, times, id), and for each shard its own ones:
    ``numbers`` has their places in the shard's list of words and their ids.
    """
    total = shards.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_WORDS
    dealt = pa.schema([("bucket", pa.int32()), ("shard", pa.int64()), ("lang", pa.string()), ("places", pa.binary()), ("words", pa.list_(pa.binary())), ("times", pa.list_(pa.int64()))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, times = batch["words"][row].values, batch["times"][row].values
                bucket = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % buckets
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    own = order[bounds[i] : bounds[i + 1]]
                    columns = [[i], [batch["shard"][row].as_py()], [batch["lang"][row].as_py()], [own.astype("<u4").tobytes()], [words.take(pa.array(own))], [times.take(pa.array(own))]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, dealt)], schema=dealt)

    def number(group: pa.Table) -> pa.Table:
        out, bucket = [], group["bucket"][0].as_py()
        for lang in group["lang"].unique():
            rows = group.filter(pc.equal(group["lang"], lang)).combine_chunks()
            coded = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
            which, sizes = coded.indices.to_numpy(), pc.list_value_length(rows["words"]).to_numpy()
            times = np.zeros(len(coded.dictionary), np.int64)
            np.add.at(times, which, pc.list_flatten(rows["times"]).to_numpy())
            often = np.flatnonzero(times >= least)
            ids = np.zeros(len(times), np.int64)
            ids[often] = np.arange(len(often)) * buckets + bucket + 1  # no other bucket has these
            out.append(pa.table({"lang": pa.array([lang.as_py()] * len(often), pa.string()), "word": coded.dictionary.take(pa.array(often)), "times": times[often], "id": ids[often]}))
            known = []
            for places, own in zip(rows["places"].to_pylist(), np.split(ids[which], np.cumsum(sizes)[:-1])):
                known.append((np.frombuffer(places, "<u4")[own > 0].tobytes(), own[own > 0].astype("<u4").tobytes()))
            out.append(pa.table({"shard": rows["shard"], "places": pa.array([k[0] for k in known], pa.binary()), "ids": pa.array([k[1] for k in known], pa.binary())}))
        return pa.concat_tables(out, promote_options="default").select(["lang", "word", "times", "id", "shard", "places", "ids"])

    words = shards.select("shard", "lang", "words", "times").mapInArrow(deal, "bucket int, shard bigint, lang string, places binary, words array<binary>, times array<bigint>")
    numbered = words.groupBy("bucket").applyInArrow(number, "lang string, word binary, times bigint, id bigint, shard bigint, places binary, ids binary")
    numbered = saved(numbered, "word-numbers")
    numbers = numbered.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("places", "ids")).alias("numbers"))
    return numbered.where("shard is null").select("lang", "word", "times", "id"), numbers


@dataclass(frozen=True)
class PhraseKeys:
    """Phrases as whole numbers in ``limbs`` parts of ``width`` bits, and the split of the first part.

    ``bits`` is the size of a word number. The first part's high ``quotient``
    bits are the place in a filter; the highest ``ranges`` of them name the range
    that is merged together.
    """

    bits: int
    ranges: int = 0

    @property
    def limbs(self) -> int:
        return max(2, -(-LONGEST * self.bits // 64))

    @property
    def width(self) -> int:
        return max(-(-LONGEST * self.bits // self.limbs), self.ranges + 1)

    @property
    def quotient(self) -> int:
        most = min(self.width - 1, SHARD_TOKENS.bit_length())
        return max(self.ranges, most - (most - self.width) % 8)  # the rest of the bits are whole bytes if they can be

    def _mixed(self, part: np.ndarray) -> np.ndarray:
        part = part * ODD[0]
        return (part ^ part >> np.uint64(32)) * ODD[1] >> np.uint64(64 - self.width)

    def pack(self, words: np.ndarray) -> np.ndarray:
        """Keys of phrases, given as a row per word with zeros after the last one."""
        keys, mask = np.zeros((self.limbs, words.shape[1]), np.uint64), np.uint64(2**self.width - 1)
        for i, word in enumerate(words.astype(np.uint64)):
            limb, place = divmod(i * self.bits, self.width)
            keys[limb] |= word << np.uint64(place) & mask
            if place + self.bits > self.width:
                keys[limb + 1] |= word >> np.uint64(self.width - place)
        for i in range(1, self.limbs):
            keys[i] ^= self._mixed(keys[i - 1])
        keys[0] ^= self._mixed(keys[-1])
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """The phrases of keys, as ``pack`` takes them."""
        keys = keys.copy()
        keys[0] ^= self._mixed(keys[-1])
        for i in range(self.limbs - 1, 0, -1):
            keys[i] ^= self._mixed(keys[i - 1])
        words, mask = np.zeros((LONGEST, keys.shape[1]), np.uint64), np.uint64(2**self.bits - 1)
        for i in range(LONGEST):
            limb, place = divmod(i * self.bits, self.width)
            words[i] = keys[limb] >> np.uint64(place)
            if place + self.bits > self.width:
                words[i] |= keys[limb + 1] << np.uint64(self.width - place)
            words[i] &= mask
        return words


class PairKeys(PhraseKeys):
    """Pairs of words as whole numbers of one part."""

    @property
    def limbs(self) -> int:
        return 1

    @property
    def width(self) -> int:
        return max(2 * self.bits, self.ranges + 1)

    def _turned(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return keys * np.uint64(factor) & np.uint64(2**self.width - 1)

    def pack(self, words: np.ndarray) -> np.ndarray:
        keys, half = self._turned(words[:1] << np.uint64(self.bits) | words[1:], int(ODD[0])), np.uint64((self.width + 1) // 2)
        return self._turned(keys ^ keys >> half, int(ODD[1]))

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        first, second = (pow(int(odd), -1, 2**self.width) for odd in ODD)
        keys, half = self._turned(keys, second), np.uint64((self.width + 1) // 2)
        keys = self._turned(keys ^ keys >> half, first)
        return np.concatenate([keys >> np.uint64(self.bits), keys & np.uint64(2**self.bits - 1)])


def merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, each once, with the sum of its counts."""
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if keys.shape[1] else order
    return keys[:, first], np.add.reduceat(times[order], first) if len(first) else times


def _narrow(values: np.ndarray, size: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size if size else 0, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def write_filters(form: PhraseKeys, keys: np.ndarray, times: np.ndarray) -> Iterator[dict]:
    """Sorted keys and their counts as one filter per range.

    ``runs`` says how many keys each quotient has, ``remainders`` holds the other
    bits of each key. A count of 255 or more stands in ``large``.
    """
    rest = np.uint64(form.width - form.quotient)
    quotients = (keys[0] >> rest).astype(np.int64)
    span = 1 << form.quotient - form.ranges
    bounds = np.searchsorted(quotients, np.arange((1 << form.ranges) + 1) * span)
    sizes = [-(-int(rest) // 8), *[-(-form.width // 8)] * (form.limbs - 1)]
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[i], bounds[i + 1])
        low = np.concatenate([keys[:1, own] & np.uint64((1 << int(rest)) - 1), keys[1:, own]])
        runs = np.bincount(quotients[own] - i * span, minlength=span)
        yield {
            "range": i, "runs": runs.astype("<u1" if runs.max() < 256 else "<u4").tobytes(),
            "remainders": [_narrow(part, size) for part, size in zip(low, sizes)],
            "times": np.minimum(times[own], 255).astype(np.uint8).tobytes(), "large": times[own][times[own] >= 255].astype("<i8").tobytes(),
        }


def read_filter(form: PhraseKeys, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one filter."""
    rest, span = form.width - form.quotient, 1 << form.quotient - form.ranges
    sizes = [-(-rest // 8), *[-(-form.width // 8)] * (form.limbs - 1)]
    keys = np.stack([_wide(data, size) for data, size in zip(row["remainders"], sizes)])
    runs = np.frombuffer(row["runs"], "<u1" if len(row["runs"]) == span else "<u4")
    quotients = np.repeat(np.arange(span, dtype=np.uint64), runs) + np.uint64(row["range"] * span)
    keys[0] |= quotients << np.uint64(rest)
    times = np.frombuffer(row["times"], np.uint8).astype(np.int64)
    times[times == 255] = np.frombuffer(row["large"], "<i8")
    return keys, times


def shard_pairs(ids: np.ndarray, form: PairKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where pairs of words start, which pair each is, and the sorted keys and counts of all pairs; 0 among ``ids`` parts words."""
    starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    keys, which, times = np.unique(form.pack(np.stack([ids[starts], ids[starts + 1]]))[0], return_inverse=True, return_counts=True)
    return starts, which, keys[None], times


def longer_phrases(ids: np.ndarray, starts: np.ndarray, which: np.ndarray, form: PhraseKeys) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of all runs of three to five words that consist of the pairs at ``starts``."""
    paired = np.zeros(len(ids) + LONGEST, bool)
    paired[starts] = True
    same = which.astype(np.uint64)  # equal where the runs so far are equal
    keys, times = [], []
    for length in range(3, LONGEST + 1):
        stay = paired[starts + length - 2]
        starts, same = starts[stay], same[stay]
        runs = same << np.uint64(form.bits) | ids[starts + length - 1]
        _, first, same, often = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
        same = same.astype(np.uint64)
        words = np.zeros((LONGEST, len(first)), np.uint64)
        for i in range(length):
            words[i] = ids[starts[first] + i]
        keys.append(form.pack(words))
        times.append(often)
    return merged(np.concatenate(keys, axis=1), np.concatenate(times))


def _word_ids(row: dict) -> np.ndarray:
    """The text of a shard as ids of frequent words, with 0 for anything else."""
    tokens = unsqueezed(row["tokens"], row["size"])
    number = np.zeros(row["most"] + 1, np.uint64)
    for own in row["numbers"]:
        number[np.frombuffer(own["places"], "<u4").astype(np.int64) + 1] = np.frombuffer(own["ids"], "<u4")
    return number[tokens]


def _phrases(lang: str, form: PhraseKeys, keys: np.ndarray, times: np.ndarray) -> pa.Table:
    """Keys and their counts as lang, ids and times."""
    words = form.unpack(keys).T
    flat, sizes = words[words > 0].astype(np.int64), (words > 0).sum(axis=1)
    ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))
    return pa.table({"lang": pa.array([lang] * len(sizes), pa.string()), "ids": ids, "times": pa.array(times)})


def _ranges(places: int) -> int:
    """Bits that name a range, so that one task merges few enough places of phrases."""
    return max(0, (int(places) // RANGE_PHRASES).bit_length())


FILTER = "range int, shard bigint, lang string, runs binary, remainders array<binary>, times binary, large binary"
FILTER_ARROW = pa.schema(
    [("range", pa.int32()), ("shard", pa.int64()), ("lang", pa.string()), ("runs", pa.binary())]
    + [("remainders", pa.list_(pa.binary())), ("times", pa.binary()), ("large", pa.binary())]
)


def frequent_phrases(shards: DataFrame, vocabulary: DataFrame, numbers: DataFrame, least: int) -> DataFrame:
    """Phrases of two to five words that occur at least ``least`` times: lang, ids and times."""
    most, total = vocabulary.agg(F.coalesce(F.max("id"), F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    bits = int(most).bit_length()
    pair_form = PairKeys(bits, _ranges(total))
    coded = shards.select("shard", "lang", "size", "tokens", F.size("words").alias("most")).join(numbers, "shard")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                _, _, keys, times = shard_pairs(_word_ids(row), pair_form)
                for found in write_filters(pair_form, keys, times):
                    yield pa.RecordBatch.from_pylist([found | {"shard": row["shard"], "lang": row["lang"]}], schema=FILTER_ARROW)

    def merge_pairs(group: pa.Table) -> pa.Table:
        filters: dict[str, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for row in group.to_pylist():
            filters.setdefault(row["lang"], []).append((row["shard"], *read_filter(pair_form, row)))
        out = []
        for lang, own in filters.items():
            keys, times = merged(np.concatenate([k for _, k, _ in own], axis=1), np.concatenate([t for _, _, t in own]))
            keys, times = keys[:, times >= least], times[times >= least]
            out.append(_phrases(lang, pair_form, keys, times))
            # each shard is told which of its pairs are frequent, a bit for each in their order
            told = [np.packbits(np.isin(k[0], keys[0], assume_unique=True)).tobytes() for _, k, _ in own]
            out.append(pa.table({"shard": [shard for shard, _, _ in own], "range": pa.array([group["range"][0].as_py()] * len(own), pa.int32()), "pairs": [k.shape[1] for _, k, _ in own], "often": told}))
        return pa.concat_tables(out, promote_options="default").select(["lang", "ids", "times", "shard", "range", "pairs", "often"])

    pairs = coded.mapInArrow(count_pairs, FILTER).groupBy("range")
    pairs = saved(pairs.applyInArrow(merge_pairs, "lang string, ids array<bigint>, times bigint, shard bigint, range int, pairs bigint, often binary"), "word-pairs")
    found = pairs.where("shard is null").select("lang", "ids", "times")
    form = PhraseKeys(bits, _ranges((LONGEST - 2) * found.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = _word_ids(row)
                starts, which, _, _ = shard_pairs(ids, pair_form)
                told = sorted(row["told"], key=lambda t: t["range"])
                often = np.concatenate([np.unpackbits(np.frombuffer(t["often"], np.uint8), count=t["pairs"]) for t in told])[which] > 0
                for filled in write_filters(form, *longer_phrases(ids, starts[often], which[often], form)):
                    yield pa.RecordBatch.from_pylist([filled | {"shard": row["shard"], "lang": row["lang"]}], schema=FILTER_ARROW)

    def merge(group: pa.Table) -> pa.Table:
        filters: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for row in group.to_pylist():
            filters.setdefault(row["lang"], []).append(read_filter(form, row))
        out = []
        for lang, own in filters.items():
            keys, times = merged(np.concatenate([k for k, _ in own], axis=1), np.concatenate([t for _, t in own]))
            out.append(_phrases(lang, form, keys[:, times >= least], times[times >= least]))
        return pa.concat_tables(out)

    told = pairs.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("range", "pairs", "often")).alias("told"))
    longer = coded.join(told, "shard").mapInArrow(count, FILTER).groupBy("range").applyInArrow(merge, "lang string, ids array<bigint>, times bigint")
    return found.union(saved(longer, "longer-phrases"))


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``docs`` needs text and lang; other columns are ignored. A null lang is
    ``und``, a null text is empty. Words are parted by blanks and tabs, with A-Z
    lower-cased, and no phrase goes beyond a mark or the end of a line. Only
    phrases that occur ``least`` times count. A phrase is cut where its parts
    attract each other least, and scored by how much more often they meet there than
    by chance. A phrase that occurs only inside a longer one is left out.

    Returns lang, rank, phrase, a (its count), l and r (the counts of both parts),
    n (all words of the language) and score.
    """
    shards = saved(coded_shards(docs), "coded-texts", together=4)
    vocabulary, numbers = numbered_words(shards, least)
    phrases = frequent_phrases(shards, vocabulary, numbers, least)
    sizes = shards.groupBy("lang").agg(F.sum(F.expr("aggregate(times, 0L, (a, b) -> a + b)")).alias("n"))

    # a longer phrase with the same count hides both phrases that are one word shorter, and those hide theirs
    n = F.size("ids")
    inner = phrases.where(n > 2).select("lang", F.explode(F.array(F.slice("ids", F.lit(1), n - 1), F.slice("ids", F.lit(2), n - 1))).alias("ids"), "times")
    shown = phrases.join(inner, ["lang", "ids", "times"], "left_anti")

    parts = phrases.union(vocabulary.select("lang", F.array("id"), "times"))
    cuts = shown.select("lang", "ids", "times", F.explode(F.sequence(F.lit(1), n - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, n - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("ids").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("ids").alias("right"), F.col("times").alias("r")), ["lang", "right"]).join(sizes, "lang")
    exact = {c: f"cast({c} as decimal(19,0))" for c in ("times", "n", "l", "r")}
    score = F.expr(f"({exact['times']} * {exact['n']} * 1000) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "ids", "times", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # only phrases that can be among the first ones are written out in words
    close = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("times")))
    first = saved(scored.withColumn("close", close).where(F.col("close") <= top).drop("close"), "best-phrases")
    words = first.select("lang", "ids", F.posexplode("ids").alias("place", "id")).join(vocabulary.select("lang", "id", "word"), ["lang", "id"])
    spelled = words.groupBy("lang", "ids").agg(F.array_sort(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("words"))
    spelled = first.join(spelled.select("lang", "ids", F.array_join("words.word", " ").alias("phrase")), ["lang", "ids"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("times"), "phrase"))
    return spelled.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return mine_collocations(table(spark, folder, "documents"))

"""Language identification in two steps: the language family, then the language.

Both steps are linear support vector machines on hashed letter trigrams of the
whole text, one for each pair of classes. Machines within a family learn from
that family alone, so they weigh what tells close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import table

# Families of languages by their two-letter codes; a language that is not here is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
BINS = 1 << 13
# lower-cased ASCII letters and all bytes beyond ASCII; anything else parts words
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, a vector of length one."""
    data = np.frombuffer((" " + text.lower() + " ").encode().translate(LETTERS), np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:])[data[1:-1] != 32]
    bins = np.bincount(grams * np.uint32(2654435761) >> np.uint32(19), minlength=BINS)
    return np.sqrt(bins / max(1, len(grams))).astype(np.float32)


def feature_rows(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The filled places of each text's features and their values, with a last place of one for the bias."""
    rows = []
    for text in texts:
        features = np.append(trigram_features(text), np.float32(1))
        filled = np.flatnonzero(features).astype(np.uint16)
        rows.append((filled, features[filled]))
    return rows


def train_machine(x: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, cost: float = 4.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent; the last one is the bias."""
    y = np.where(positive, 1.0, -1.0)
    # the smaller class weighs as much as the larger one
    most = np.where(positive, len(y) / (2 * max(1, positive.sum())), len(y) / (2 * max(1, (~positive).sum()))) * cost
    weights, alpha, norm = np.zeros(BINS + 1, np.float32), np.zeros(len(y)), [float(values @ values) for _, values in x]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            filled, values = x[i]
            new = min(max(alpha[i] - (y[i] * float(values @ weights[filled]) - 1) / norm[i], 0.0), most[i])
            if new != alpha[i]:
                weights[filled] += np.float32((new - alpha[i]) * y[i]) * values
                alpha[i] = new
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Machines by the pair of classes that they tell apart, and each family's languages."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _vote(self, features: np.ndarray, classes: list[str]) -> tuple[str, float]:
        """The class that wins most duels, ties by margin, and how sure its narrowest duel was."""
        wins, margins, least = dict.fromkeys(classes, 0), dict.fromkeys(classes, 0.0), dict.fromkeys(classes, 20.0)
        for a, b in combinations(classes, 2):
            weights = self.machines[a, b]
            margin = float(features @ weights[:-1] + weights[-1])
            for name, own in ((a, margin), (b, -margin)):
                wins[name] += own > 0
                margins[name] += own
                least[name] = min(least[name], own)
        best = max(classes, key=lambda c: (wins[c], margins[c], c))
        return best, float(1 / (1 + np.exp(-3 * least[best])))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        features = trigram_features(text)
        family, sure = self._vote(features, sorted(self.families))
        language, surer = self._vote(features, self.families[family])
        return language, sure * surer


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Train on ``text`` and ``lang``; rows where either is null take no part.

    The sample is bounded: about ``per_language`` distinct texts of each language,
    chosen evenly by a hash of the text. Each machine is trained in a task
    of its own.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {})
    family_of = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    # which classes each language's texts train: its family against others, itself against its relatives
    duels = []
    for a, b in combinations(sorted(families), 2):
        duels += [(a, b, lang, lang in families[a]) for lang in families[a] + families[b]]
    for langs in families.values():
        for a, b in combinations(langs, 2):
            duels += [(a, b, a, True), (a, b, b, False)]
    if not duels:
        return LanguageModel(families, {})
    spark = labelled.sparkSession
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    pairs = {(a, b) for a, b, *_ in duels}
    duels = spark.createDataFrame(duels, "a string, b string, lang string, positive boolean")

    def train(group: pa.Table) -> pa.Table:
        texts, positive = group["text"].to_numpy(), group["positive"].to_numpy().astype(bool)
        order = np.lexsort((texts, positive))  # the same rows in any order give the same machine
        weights = train_machine(feature_rows(texts[order]), positive[order])
        return pa.table({"a": [group["a"][0].as_py()], "b": [group["b"][0].as_py()], "weights": [weights.tobytes()]})

    trained = sample.join(F.broadcast(duels), "lang").groupBy("a", "b").applyInArrow(train, "a string, b string, weights binary").collect()
    machines = {(r["a"], r["b"]): np.frombuffer(r["weights"], np.float32) for r in trained}
    for duel in pairs - machines.keys():
        machines[duel] = np.zeros(BINS + 1, np.float32)
    return LanguageModel(families, machines)


def predicted_language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text column, as a struct.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            found = [sent.value.predict(t.as_py()) for t in part]  # one text at a time, not a batch of them
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], names=["lang_pred", "score"])

    return predict(F.col(text).cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` with lang_pred and score in place of ``text``, which alone decides them."""
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "text")]
    judged = docs.select(*kept, predicted_language(docs.sparkSession, model).alias("predicted"))
    return judged.select(*kept, "predicted.lang_pred", "predicted.score")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from two thirds of the documents and predict that of every document."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)

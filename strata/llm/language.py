"""Language identification in two steps: the family first, then the language within it.

Families are told apart, and then the languages of one family, by one linear support
vector machine per pair.  Features are hashed trigrams of the lower-cased text.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import read_table
from strata.llm.textfeatures import labelled_shares, mean_weights

#: Families of languages by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURES = 8192
#: Shares of trigrams are small numbers; this brings them to the size that training expects.
SCALE = 30.0


@dataclass(frozen=True)
class Duel:
    """A linear machine that is positive for ``first`` and negative for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def train_machine(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float, rounds: int):
    """Weights and bias of a linear machine with squared hinge loss, by dual coordinate descent."""
    weights, bias = np.zeros(FEATURES), 0.0
    alpha = np.zeros(len(rows))
    curve = np.array([values @ values + 1 for _, values in rows]) + 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values + bias) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - slope / curve[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[at] += step * values
                bias += step
                alpha[i] = new
    return weights, bias


class LanguageModel:
    """One machine per pair of families and per pair of languages of a family."""

    def __init__(self, examples: list[tuple[str, np.ndarray, np.ndarray]], cost: float = 10.0, rounds: int = 20):
        named = {code: family for family, codes in FAMILIES.items() for code in codes}
        self.members: dict[str, list[str]] = {}
        for lang in sorted({lang for lang, _, _ in examples}):
            self.members.setdefault(named.get(lang, lang), []).append(lang)
        family = {lang: name for name, langs in self.members.items() for lang in langs}
        rows = [(at, SCALE * shares) for _, at, shares in examples]
        langs = np.array([lang for lang, _, _ in examples])
        families = np.array([family[lang] for lang in langs])

        def duels(labels: np.ndarray, names: list[str]) -> list[Duel]:
            found = []
            for first, second in itertools.combinations(names, 2):
                of = np.flatnonzero((labels == first) | (labels == second))
                signs = np.where(labels[of] == first, 1.0, -1.0)
                found.append(Duel(first, second, *train_machine([rows[i] for i in of], signs, cost, rounds)))
            return found

        self.duels = duels(families, list(self.members))
        self.within = {name: duels(langs, of) for name, of in self.members.items()}

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each text."""
        every = [*self.duels, *itertools.chain(*self.within.values())]
        weights = np.array([d.weights for d in every]).reshape(len(every), FEATURES)
        margins = SCALE * mean_weights(texts, weights) + np.array([d.bias for d in every])
        at = {id(d): k for k, d in enumerate(every)}

        def decide(names: list[str], duels: list[Duel]) -> tuple[np.ndarray, np.ndarray]:
            """The name that wins most duels, then by the larger sum; its least certain win."""
            wins, sums = np.zeros((2, len(texts), len(names)))
            least = np.full((len(texts), len(names)), np.inf)
            for d in duels:
                for name, sign in ((d.first, 1), (d.second, -1)):
                    k, margin = names.index(name), sign * margins[:, at[id(d)]]
                    wins[:, k] += margin > 0
                    sums[:, k] += np.tanh(margin)
                    least[:, k] = np.minimum(least[:, k], margin)
            best = (wins + sums / (2 * len(names) + 1)).argmax(1)
            return best, least[np.arange(len(texts)), best]

        families = list(self.members)
        family, certain = decide(families, self.duels)
        langs = np.empty(len(texts), object)
        for k, name in enumerate(families):
            best, least = decide(self.members[name], self.within[name])
            of = family == k
            langs[of] = np.array(self.members[name], object)[best[of]]
            certain[of] = np.minimum(certain[of], least[of])
        return list(langs), 1 / (1 + np.exp(-4 * np.clip(certain, -50, 50)))


def train_language_model(docs: DataFrame, per_language: int = 1000, seed: int = 0) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of each ``lang`` in ``docs``, chosen by hash of ``doc_id``.

    Rows without text or language are passed over.  Only trigram shares come to the
    driver, a few thousand numbers per text.  Returns None when nothing is labelled.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return None
    size = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**31)) / 2.0**31
    sample = known.where(drawn * size < per_language)

    examples = labelled_shares(known.where(drawn * size < per_language), "lang", FEATURES)
    return LanguageModel(examples) if examples else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from whole texts.

    Texts that are NULL or have no letters are ``und`` with score 0, as is everything
    without a model.  Existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = [F.col(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, readable.alias("_readable"), predicted("text").alias("_found")).select(
        *kept,
        F.when(F.col("_readable"), F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_readable"), F.col("_found.score")).otherwise(0.0).alias("score"),
    )


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of a folder, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

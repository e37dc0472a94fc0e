"""Text quality on a graded scale, by ordinal cumulative-link regression.

One set of weights over hashed trigrams and words scores a text, and ordered thresholds cut
the score into grades: the chance of a grade above ``k`` is ``sigmoid(score - threshold k)``.
Trigrams count by their share of the text; a word counts once, however long the text is, so
that a few abusive words are not lost in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import read_table
from strata.llm.textfeatures import gram_shares, mean_weights, word_set

FEATURES = 8192
SCALE = 30.0
#: What a word counts, beside trigrams whose counts add up to `SCALE`.
WORD_SCALE = 20.0
WORDS = 2**18
#: A word is learned if texts of some grade hold it this many standard deviations more often than chance has it.
TELLING = 6.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(x: np.ndarray, grades: np.ndarray, top: int, penalty: float = 1e-4, steps: int = 300):
    """Weights and ascending thresholds that maximize the likelihood of ``grades`` (0 to ``top``)."""
    weights, first, gaps = np.zeros(x.shape[1]), -1.0, np.zeros(max(0, top - 1))
    moments = [np.zeros(len(weights) + top) for _ in range(2)]
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        above = _sigmoid((x @ weights)[:, None] - cuts)
        ends = np.concatenate([np.ones((len(x), 1)), above, np.zeros((len(x), 1))], axis=1)
        chance = np.maximum(ends[rows, grades] - ends[rows, grades + 1], 1e-12)
        slopes = ends * (1 - ends)
        high, low = slopes[rows, grades] / chance, slopes[rows, grades + 1] / chance
        cut_slope = np.array([(high * (grades == k + 1) - low * (grades == k)).mean() for k in range(top)])
        gap_slope = np.cumsum(cut_slope[::-1])[::-1][1:] * np.exp(gaps)
        slope = np.concatenate([penalty * weights - x.T @ (high - low) / len(x), [cut_slope.sum()], gap_slope])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        change = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, first, gaps = weights - change[: len(weights)], first - change[len(weights)], gaps - change[len(weights) + 1 :]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def _telling_words(texts: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Words, in ascending order, that texts of one grade hold far more often than others do."""
    telling = np.zeros(WORDS, bool)
    held = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=WORDS)
    for grade in np.unique(grades):
        own = [text for text, g in zip(texts, grades) if g == grade]
        share = len(own) / len(texts)
        found = np.bincount(np.concatenate(own), minlength=WORDS)
        telling |= found - held * share > TELLING * np.sqrt(held * share * (1 - share))
    return np.flatnonzero(telling)


def _examples(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and grades of a bounded ``sample(grade, text)`` in a fixed order, and the words learned."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            grams = [list(part) for part in zip(*gram_shares(texts, FEATURES))] or [[], []]
            words = [word_set(text.as_py(), WORDS) for text in texts]
            types = [pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64())]
            columns = [pa.array(part, kind) for part, kind in zip([*grams, words], types)]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), *columns], ["grade", "at", "share", "words"])

    found = sample.select("grade", "text").mapInArrow(
        features, "grade int, at array<long>, share array<double>, words array<long>"
    )
    table = found.toArrow()
    columns = [[value.values.to_numpy() for value in table[name]] for name in ("at", "share", "words")]
    rows = sorted(zip(table["grade"].to_pylist(), *columns), key=lambda r: (r[0], *(part.tobytes() for part in r[1:])))
    grades = np.array([r[0] for r in rows], np.int64)
    known = _telling_words([r[3] for r in rows], grades)
    x = np.zeros((len(rows), FEATURES + len(known)))
    for row, (_, at, share, words) in zip(x, rows):
        row[at] = SCALE * share
        row[FEATURES + np.searchsorted(known, np.intersect1d(words, known, assume_unique=True))] = WORD_SCALE
    return x, grades, known


def grade_documents(
    docs: DataFrame, ratings: DataFrame, per_grade: int = 1000, keep_from: int = 1, seed: int = 0
) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` for every row of ``docs``.

    ``ratings(doc_id, grade)`` holds grades from 0 up; about ``per_grade`` rated texts of each
    are learned from, chosen by hash.  ``tail_probability`` is the chance of grade
    ``keep_from`` or better, and a text is ``kept`` when that is at least a half.  NULL texts
    get grade 0 and are not kept.  Without ratings everything else is kept, ungraded; a grade
    that no rated text has is hardly ever predicted.  Texts may have any length.
    """
    rated = ratings.where("grade is not null and doc_id is not null")
    counts = dict(rated.groupBy("grade").count().collect())
    docs = docs.select("doc_id", "text")
    x = np.zeros((0, 0))
    if counts:
        size = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("grade")]
        drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**31)) / 2.0**31
        # About `per_grade` rows a grade: small enough to send to every task.
        chosen = rated.where(drawn * size < per_grade).select("doc_id", F.col("grade").cast("int"))
        x, grades, known = _examples(docs.where("text is not null").join(F.broadcast(chosen), "doc_id"))
    if not len(x):
        empty = F.lit(None).cast("double")
        return docs.select("doc_id", empty.alias("expected_grade"), empty.alias("tail_probability"), F.col("text").isNotNull().alias("kept"))
    weights, cuts = fit_grades(x, grades, max(1, keep_from, max(counts)))
    by_gram, by_word = weights[:FEATURES], np.zeros(WORDS)
    by_word[known] = WORD_SCALE * weights[FEATURES:]

    @F.arrow_udf("array<double>")
    def above(texts: pa.Array) -> pa.Array:
        words = [by_word[word_set(text.as_py() or "", WORDS)].sum() for text in texts]
        score = SCALE * mean_weights(texts, by_gram[None]) + np.array(words)[:, None]
        return pa.array(list(_sigmoid(score - cuts)), pa.list_(pa.float64()))

    graded = docs.select("doc_id", "text", above("text").alias("above"))
    found = F.col("text").isNotNull()
    tail = F.when(found, F.col("above")[keep_from - 1]).otherwise(0.0)
    expected = F.when(found, F.aggregate("above", F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)
    return graded.select(
        "doc_id", expected.alias("expected_grade"), tail.alias("tail_probability"), (tail >= 0.5).alias("kept")
    )


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents: 0 poor, 1 well written but toxic, 2 good.  Only good ones are kept."""
    labels = read_table(spark, folder, "labels")
    labels = labels.where("quality is not null")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = labels.select("doc_id", grade.alias("grade"))
    return grade_documents(read_table(spark, folder, "documents"), ratings, keep_from=2)

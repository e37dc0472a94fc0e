"""Phrases whose words stand together more often than apart, per language.

Phrases are counted by sorting suffixes: every word starts a suffix that runs on for as many
words as a phrase can have.  Suffixes are dealt to tasks by their leading words, and each task
sorts pointers to them with multikey three-way quicksort.  The partition equal to the pivot at a
word shares that word, so once it is split by the last one its size is the phrase's count, and
a partition smaller than the least count wanted is given up with all that it holds.

Words are counted first, then pairs, then longer phrases.  Suffixes go on only if their
leading and following words were frequent enough one word earlier, as a bit set of fixed size
tells; what it lets through by chance is counted and given up later.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.marks import marked, marks_of
from strata.llm.storage import read_table, stored

NO_LANGUAGE = "und"
# A to Z become a to z; marks and line ends that part pieces become line feeds, tabs blanks.
WORD_BYTES = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\x0b\x0c\r" + b"\t",
    b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ",
)
CHUNK = "tokens binary, words array<struct<id: long, lang: string, word: string, times: long>>"


def _chunks(docs: DataFrame, seed: int, most_bytes: int = 8_000_000) -> DataFrame:
    """Texts as numbers: ``tokens`` point to the ``words`` of the same row, 0 parts pieces.

    A word's ``id`` is a hash of itself and its language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = {}
        parts, held, size = [], 0, 1

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            times = np.bincount(tokens, minlength=size)
            words = [(n, lang, w) for lang, numbers in known.items() for w, n in numbers.items() if n]
            words.sort()
            keys = [xxhash.xxh64_intdigest(f"{lang}\0".encode() + w, seed) for _, lang, w in words]
            entries = pa.StructArray.from_arrays(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array([lang for _, lang, _ in words], pa.string()),
                    pa.array([w.decode() for _, _, w in words], pa.string()),
                    pa.array(times[1:]),
                ],
                ["id", "lang", "word", "times"],
            )
            column = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), entries)
            return pa.RecordBatch.from_arrays([pa.array([tokens.tobytes()], pa.binary()), column], ["tokens", "words"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py() or b""
                numbers = known.setdefault(lang, {b"\n": 0})
                words = [w for w in text.translate(WORD_BYTES).replace(b"\n", b" \n ").split(b" ") if w]
                for word in set(words).difference(numbers):
                    numbers[word] = size
                    size += 1
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                parts.append(np.zeros(1, np.int32))
                held += len(text)
                if held > most_bytes:
                    yield row()
                    known, parts, held, size = {}, [], 0, 1
        if parts:
            yield row()

    slim = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary"))
    return slim.mapInArrow(counted, CHUNK)


def _followed(leading: np.ndarray, last: np.ndarray) -> np.ndarray:
    """An id for every phrase, from the id of all but its last word and that word's."""
    mixed = (leading.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) + last.view(np.uint64) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def frequent_suffixes(words: np.ndarray, times: np.ndarray, least: int, small: int = 2000) -> Iterator[tuple[int, int]]:
    """Suffixes that occur ``least`` times or more: the number of one of them, and the count.

    Row ``d`` of ``words`` holds the word at place ``d`` of each suffix, and ``times`` how often
    each stands for.  Pointers to them are sorted by multikey three-way quicksort; partitions
    of at most ``small`` pointers are finished by a plain sort.
    """
    waiting = [(np.arange(len(times)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if times[pointers].sum() < least:
            continue
        if depth == len(words):
            yield int(pointers[0]), int(times[pointers].sum())
        elif len(pointers) <= small:
            keys = words[depth:, pointers]
            order = np.lexsort(keys[::-1])
            keys, pointers = keys[:, order], pointers[order]
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            sums = np.add.reduceat(times[pointers], starts)
            for i in np.flatnonzero(sums >= least):
                yield int(pointers[starts[i]]), int(sums[i])
        else:
            keys = words[depth, pointers]
            pivot = keys[len(keys) // 2]
            waiting.append((pointers[keys > pivot], depth))
            waiting.append((pointers[keys == pivot], depth + 1))
            waiting.append((pointers[keys < pivot], depth))


def _phrases(chunks: DataFrame, shorter: DataFrame, hot: list[int], length: int, least: int, tasks: int) -> DataFrame:
    """Frequent phrases of ``length`` words: ``w1, w2, ..., times`` and an ``id``.

    ``shorter`` holds the ids of all frequent phrases that are one word shorter.  Suffixes that
    start with one of the ``hot`` words are dealt by all their words, others by the first.
    """
    spark = chunks.sparkSession
    marks = spark.sparkContext.broadcast(marks_of(shorter, "id"))
    common = np.array(sorted(hot), np.int64)
    names = [f"w{i + 1}" for i in range(length)]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, ids in zip(batch.column("tokens"), batch.column("ids")):
                tokens = np.frombuffer(tokens.as_buffer(), np.int32)
                ids = np.append(0, ids.values.to_numpy())
                starts = np.arange(max(0, len(tokens) - length + 1))
                for d in range(length):
                    starts = starts[tokens[starts + d] > 0]
                for first in (0, 1):  # the phrases without the last word and without the first
                    part = ids[tokens[starts + first]]
                    for d in range(first + 1, first + length - 1):
                        part = _followed(part, ids[tokens[starts + d]])
                    starts = starts[marked(marks.value, part)]
                same = tokens[starts].astype(np.int64)
                for d in range(1, length):
                    # Number the leading words anew, so that the next one fits beside them.
                    same = np.unique(same, return_inverse=True)[1] * len(ids) + tokens[starts + d]
                _, one, times = np.unique(same, return_index=True, return_counts=True)
                phrase = [ids[tokens[starts[one] + d]] for d in range(length)]
                route = phrase[0]
                for word in phrase[1:]:
                    route = np.where(np.isin(phrase[0], common), _followed(route, word), route)
                # Rows that tasks exchange stay in small batches.
                table = pa.table([*map(pa.array, phrase), pa.array(times), pa.array(route)], [*names, "times", "route"])
                yield from table.to_batches(max_chunksize=100_000)

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        words = np.array([table[name].to_numpy() for name in names])
        found = list(frequent_suffixes(words, table["times"].to_numpy(), least))
        one, times = np.array(found or [(0, 0)], np.int64)[: len(found)].T
        phrase = words[:, one]
        key = phrase[0]
        for word in phrase[1:]:
            key = _followed(key, word)
        yield pa.RecordBatch.from_arrays([*map(pa.array, phrase), pa.array(times), pa.array(key)], [*names, "times", "id"])

    columns = ", ".join(f"{name} long" for name in names)
    return stored(
        chunks.select("tokens", F.col("words.id").alias("ids"))
        .mapInArrow(suffixes, f"{columns}, times long, route long")
        .repartition(tasks, "route")
        .drop("route")
        .mapInArrow(sorted_out, f"{columns}, times long, id long"),
        f"phrases-{length}",
    )


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, task_words: int = 4_000_000) -> DataFrame:
    """The ``most`` tightest phrases of two or three words per language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: a phrase that occurs ``a`` times is cut
    where its parts, occurring ``l`` and ``r`` times, score it lowest; the score is
    ``1000000 * a * a / (l * r)``, rounded down.  ``n`` counts the language's words.  Phrases do
    not reach across punctuation and line ends, occur ``least`` times or more, and are left out
    if a longer phrase holds half their occurrences.  Equal scores rank by ``a``, then phrase.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A NULL language is
    ``und``, and a NULL text is empty.  Every row counts, repeats too.  A text may have any
    length that fits in a row.  A task sorts about ``task_words`` suffixes.
    """
    for seed in count():  # until no two words share an id
        chunks = stored(_chunks(docs, seed), "word-numbers")
        words = stored(
            chunks.select(F.inline("words")).groupBy("id", "lang", "word").agg(F.sum("times").alias("times")),
            "word-counts",
        )
        if words.groupBy("id").count().where("count > 1").isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    all_words = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    frequent = words.where(F.col("times") >= least)
    # No more than a thousand words can each be a thousandth of the text.
    hot = [r.id for r in words.where(F.col("times") > all_words // 1000).select("id").collect()]
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle, all_words // task_words)
    pairs = _phrases(chunks, frequent, hot, 2, least, tasks)
    triples = _phrases(chunks, pairs, hot, 3, least, tasks)
    return _ranked(frequent, pairs, triples, totals, most)


def _ranked(words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    def word(place: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{place}"), F.col("word").alias(f"t{place}"), F.col("times").alias(f"f{place}"))

    def cut(left: str, right: str, after: int) -> str:
        exact = "cast(times as decimal(15, 0))"
        return (
            f"named_struct('score', (cast(1000000 as decimal(7, 0)) * {exact} * {exact}) div "
            f"(cast({left} as decimal(18, 0)) * cast({right} as decimal(18, 0))), "
            f"'after', {after}, 'l', {left}, 'r', {right})"
        )

    first, last = (
        pairs.select(F.col("w1").alias(a), F.col("w2").alias(b), F.col("times").alias(f))
        for a, b, f in (("w1", "w2", "f12"), ("w2", "w3", "f23"))
    )
    long = triples.join(first, ["w1", "w2"]).join(last, ["w2", "w3"])
    for place in (1, 2, 3):
        long = long.join(word(place), f"w{place}")
    inside = (
        long.where("100 * times >= 50 * f12")
        .select("w1", "w2")
        .union(long.where("100 * times >= 50 * f23").select("w2", "w3"))
        .distinct()
    )
    short = pairs.join(inside, ["w1", "w2"], "left_anti").join(word(1), "w1").join(word(2), "w2")
    scored = short.select(
        "w1", F.concat_ws(" ", "t1", "t2").alias("phrase"), "times", F.expr(cut("f1", "f2", 1)).alias("cut")
    ).unionByName(
        long.select(
            "w1",
            F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"),
            "times",
            F.least(F.expr(cut("f1", "f23", 1)), F.expr(cut("f12", "f3", 2))).alias("cut"),
        )
    )
    named = scored.join(words.select(F.col("id").alias("w1"), "lang"), "w1")
    order = [F.desc("cut.score"), F.desc("times"), "phrase"]
    # Each part of a language gives its best, so that no task ranks all of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(1000))
    best = (
        named.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= most)
    )
    return best.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("times").alias("a"),
        F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"),
        "n",
        F.col("cut.score").alias("score"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 tightest phrases of every language in the documents."""
    return collocations(read_table(spark, folder, "documents"))

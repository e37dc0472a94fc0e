"""Line deduplication within an edit bound of one word, keeping the earliest line.

Two lines are near repeats when one becomes the other by replacing, inserting or
deleting a single word.  A line is removed when an equal or near-repeated line stands
earlier, by document id and then line number, and is not removed itself: a chain of small
edits never takes away a line that resembles nothing that stays.

Near repeats meet through their deletion neighbourhoods: a line is keyed by its own
text and by every text it leaves when one word is deleted, and lines within the bound
share a key.  Only lines that can have a neighbour emit these keys: an edit of one word
leaves the first or the second half of a line as it was, so a line whose halves occur
in no other line is passed over without loss.  All lines that lose the same word position
to reach a key are near repeats of each other, so the earliest one per key is a plain
minimum and no pairs of lines are formed, however many share a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import matching, read_table, stored


def _key(text: Column) -> Column:
    """128 bits of hash from two independent seeds."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every non-blank line: ``place`` (document id, line number), trimmed ``line``, ``key``."""
    numbered = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "raw"))
    return (
        numbered.select(
            F.struct("doc_id", "number").alias("place"),
            F.expr("btrim(raw, ' \\t\\r')").alias("line"),
        )
        .where("line != ''")
        .withColumn("key", _key(F.col("line")))
    )


def _halves(min_words: int) -> Column:
    """Hashes of the first and last half of a line's words; none for short lines.

    Lines within the bound differ by at most one word in length.  Halving both the word
    count and the count less one gives such lines a common cut.
    """
    cuts = [
        f"xxhash64('{side}', {half}, substring_index(line, ' ', {sign}({half})))"
        for half in ("words div 2", "(words - 1) div 2")
        for side, sign in (("first", ""), ("last", "-"))
    ]
    return F.expr(f"if(words >= {min_words}, array_distinct(array({', '.join(cuts)})), array())")


def _without_word(line: str, position: str) -> str:
    """SQL for ``line`` without its word at ``position`` (from 1); position 0 deletes nothing."""
    return (
        f"if({position} = 0, {line}, concat_ws(' ', "
        f"if({position} > 1, substring_index({line}, ' ', {position} - 1), null), "
        f"if({position} < words, substring_index({line}, ' ', {position} - words), null)))"
    )


def _shared(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Values of ``column`` that occur in the rows of more than one ``id``."""
    seen = rows.groupBy(column).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return stored(seen.where("low != high").select(column), name)


def _near_repeats(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Keys of lines that have a near repeat which stands earlier and stays."""
    halves = distinct.select(F.col("key.a").alias("id"), F.explode("halves").alias("half"))
    candidates = stored(
        matching(halves, _shared(halves, "half", "shared-halves"), "half").select("id").distinct(),
        "line-candidates",
    )
    texts = stored(
        matching(lines.withColumn("id", F.col("key.a")), candidates, "id")
        .groupBy("id", "key")
        .agg(F.min("place").alias("first"), F.first("line").alias("line"))
        .withColumn("words", F.expr("size(split(line, ' '))")),
        "candidate-lines",
    )
    neighbourhood = stored(
        texts.select(
            "id",
            F.posexplode(
                F.expr(f"transform(sequence(0, words), i -> xxhash64({_without_word('line', 'i')}))")
            ).alias("position", "variant"),
        ),
        "line-variants",
    )
    undecided = stored(
        matching(neighbourhood, _shared(neighbourhood, "variant", "shared-variants"), "variant")
        .join(texts.select("id", "key", "first"), "id")
        .drop("id"),
        "undecided-lines",
    )
    # The earliest lines stay and take their near repeats with them; then the next ones do.
    removed = []
    while not (later := stored(_earlier(undecided, F.lit(True)).select("key"), "later-lines")).isEmpty():
        marked = undecided.join(later.withColumn("later", F.lit(True)), "key", "left")
        gone = stored(_confirmed(_earlier(marked, F.col("later").isNull()), texts), "near-repeats")
        removed.append(gone)
        undecided = stored(
            marked.where("later").drop("later").join(gone, "key", "left_anti"), "undecided-lines"
        )
    return reduce(DataFrame.unionByName, removed, texts.select("key").limit(0))


def _earlier(met: DataFrame, among: Column) -> DataFrame:
    """Lines with an earlier near repeat that fulfils ``among``: ``key``, the two positions and its key.

    All lines that lose the same word position to reach a variant are near repeats of each
    other, and so is a line that equals the variant with each of them.
    """
    earliest = (
        met.groupBy("variant", "position")
        .agg(F.min(F.when(among, F.struct("first", "key", "position"))).alias("same"))
        .withColumn("whole", F.expr("min(if(position = 0, same, null)) over (partition by variant)"))
        .withColumn("cut", F.expr("min(if(position > 0, same, null)) over (partition by variant)"))
        .select(
            "variant",
            "position",
            F.expr("if(position = 0, cut, least(same, whole))").alias("other"),
        )
    )
    return (
        met.join(earliest, ["variant", "position"])
        .where("other.first < first")
        .groupBy("key")
        .agg(F.min(F.struct("other", "position")).alias("match"))
        .select("key", "match.position", "match.other")
    )


def _confirmed(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Keys of the lines in ``found`` that leave the same words as their near repeat."""
    left = texts.join(found, "key").select(
        "key",
        F.col("other.key").alias("other_key"),
        F.col("other.position").alias("other_position"),
        F.expr(_without_word("line", "position")).alias("rest"),
    )
    right = texts.select(F.col("key").alias("other_key"), F.col("line").alias("other_line"), "words")
    return (
        left.join(right, "other_key")
        .where(F.col("rest") == F.expr(_without_word("other_line", "other_position")))
        .select("key")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``lines_removed``.

    ``docs`` needs ``doc_id`` and ``text``; its other columns pass through, except that an
    existing ``lines_removed`` is replaced.  Lines are compared without surrounding blanks.
    Lines under ``min_words`` words are removed only as exact repeats, since one word is too
    much of them.  Blank lines stay.  A NULL text stays NULL, and a text whose lines all
    repeat becomes empty.  A NULL id counts as the earliest, and rows without an id lose no
    lines.  Rows that share an id count as one document: the same line at the same place
    of each is not a repeat.
    """
    lines = _lines(docs)
    distinct = stored(
        lines.withColumn("words", F.expr("size(split(line, ' '))"))
        .select("key", "place", _halves(min_words).alias("halves"))
        .groupBy("key")
        .agg(
            F.min("place").alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.first("halves").alias("halves"),
        ),
        "distinct-lines",
    )
    # Of a line's occurrences all but the first go, or all if a near repeat is kept instead.
    repeated = stored(
        distinct.where("copies > 1")
        .select("key", F.col("first").alias("kept"))
        .unionByName(_near_repeats(lines, distinct), allowMissingColumns=True)
        .withColumn("id", F.col("key.a")),
        "repeated-lines",
    )
    removed = (
        matching(lines.select("key", "place", F.col("key.a").alias("id")), repeated, "id")
        .join(repeated.drop("id"), "key")
        .where(~F.col("place").eqNullSafe(F.col("kept")))
        .groupBy(F.col("place.doc_id").alias("id"))
        .agg(F.collect_set("place.number").alias("gone"))
    )
    whole = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    cleaned = whole.join(removed, "id", "left").select(
        F.col("row")
        .withField(
            "text",
            F.expr(
                "if(gone is null, row.text, transform(array(split(row.text, '\\n')), parts -> "
                "array_join(transform(array_except(sequence(0, size(parts) - 1), gone), "
                "i -> parts[i]), '\\n'))[0])"
            ),
        )
        .withField("lines_removed", F.coalesce(F.size("gone"), F.lit(0)))
        .alias("row")
    )
    return cleaned.select("row.*")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines: ``(doc_id, text, lines_removed)``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)

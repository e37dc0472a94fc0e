"""Packing tokenized documents into as few sequences as possible.

Documents longer than a sequence are cut into full sequences and a rest.  Sequences are
filled by minimum bin slack: the longest open piece goes first, and subset sums over the
lengths still available, kept as the bits of one integer, show the fullest combination for
the space it leaves.  Only the number of pieces per length matters for this, so the filling
plan is made from a histogram with at most one row per length, and a combination is used
again as long as its lengths last.  Pieces then look up their places by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.exact import LOWER_CASE
from strata.llm.storage import read_table, stored

TOKENIZER_FILE = "word_bpe_49k.json"


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printing characters of Latin-1 stand for themselves, the other bytes are numbered from 256.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins words across white space.

    Words recur, so each is tokenized once and kept.  With ``most_words`` words kept, the next
    ones start a new set, which takes over what it needs of the last; older words are
    forgotten.  If the tokenizer ignores case and parts letters from punctuation, a new word is
    put together from its letters and the stops and commas behind them, and letters of Latin
    alphabets go straight to its vocabulary.  Ids are unsigned 32-bit numbers in the byte
    order of the machine.
    """

    def __init__(self, definition: str, most_words: int = 400_000):
        # Spark runs a task per core; threads of the tokenizer's own would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = Tokenizer(self._tokenizer.model)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._most_words = most_words
        self._byte_letters = _byte_letters()
        one, two = ([*self._tokenize(self._tokenizer, [x])] for x in ("Letters.,", "letters .,"))
        self._parts_words = one == two
        latin = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()] if self._parts_words else []
        spelled, full = (
            self._tokenize(tokenizer, [f"{c}a{c}" for c in letters])
            for tokenizer, letters in ((self._model, map(self._letters, latin)), (self._tokenizer, latin))
        )
        self._plain = {c for c, a, b in zip(latin, spelled, full) if a == b}

    @staticmethod
    def _tokenize(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def _letters(self, word: str) -> str:
        """A word as the vocabulary spells it: in lower case, a character per byte."""
        return word.lower().encode().decode("latin-1").translate(self._byte_letters)

    def _learn(self, words: set[bytes]) -> None:
        joined, latin, others = [], {}, {}
        for word in words:
            stem = word.rstrip(b".,") if self._parts_words else word
            end = word[len(stem) :]
            if end:
                joined.append((word, stem, end))
            for part in (stem, end):
                if part not in self._known:
                    text = part.decode()
                    if text and self._plain.issuperset(text):
                        latin[part] = self._letters(text)
                    else:
                        others[part] = text
        for tokenizer, some in ((self._model, latin), (self._tokenizer, others)):
            self._known.update(zip(some, self._tokenize(tokenizer, [*some.values()])))
        for word, stem, end in joined:
            self._known[word] = self._known[stem] + self._known[end]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text; words that are new to all of them are tokenized together."""
        if self._parts_words:
            texts = [text.translate(LOWER_CASE) for text in texts]
        split = [text.split() for text in texts]
        words = set().union(*split)
        if len(self._known) > self._most_words:
            self._older, self._known = self._known, {}
        new = words.difference(self._known)
        again = new.intersection(self._older)
        self._known.update((word, self._older[word]) for word in again)
        self._learn(new - again)
        for words in split:
            yield b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, kept with its words from task to task."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and cut them into pieces of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document's ids
    end with id 0; a NULL text has only that.  Returns ``doc_id, piece, start, length, ids``
    with ``ids`` as little-endian unsigned 32-bit numbers.  The tokenizer must treat
    white space as nothing but a word boundary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    size = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for ids_of, texts in _some_texts(batch):
                rows = []
                for doc_id, ids in zip(ids_of, encoder.encode(texts)):
                    ids += bytes(4)
                    for piece, at in enumerate(range(0, len(ids), size)):
                        part = ids[at : at + size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays(_columns(rows), names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _some_texts(batch: pa.RecordBatch, most_bytes: int = 2_000_000) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of consecutive rows, about ``most_bytes`` of text or one row at a time."""
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch.column(0), batch.column(1)):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or b"")
        held += len(texts[-1])
        if held > most_bytes:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _columns(rows: list[tuple]) -> list[pa.Array]:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)]


def fullest(space: int, available: dict[int, int]) -> dict[int, int]:
    """The lengths, with how often each, that leave the least of ``space`` empty.

    Bit ``n`` of the sums is set when some of the lengths looked at so far add up to ``n``.
    Longer lengths are looked at first, and a later one is used only if needed.
    """
    mask, sums, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted((n for n in available if n <= space), reverse=True):
        left, times = min(available[length], space // length), 1
        while left:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= (sums << (length * times)) & mask
            left, times = left - times, 2 * times
        if sums >> space:
            break
    chosen: dict[int, int] = {}
    rest = sums.bit_length() - 1
    for before, length, times in reversed(steps):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + times
            rest -= length * times
    return chosen


def filling_plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths that fill sequences, and how many sequences use each."""
    left, plan = dict(histogram), []
    while left:
        longest = max(left)
        others = dict(left)
        others[longest] -= 1
        combination = fullest(capacity - longest, {n: c for n, c in others.items() if c})
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[n] // c for n, c in combination.items())
        plan.append((combination, times))
        for n, c in combination.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, their places in packed sequences.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other columns
    pass through.  Each row is placed once, repeated rows too.  ``group_rows`` is about how
    many pieces of one length a task ranks at a time.
    """
    names = pieces.columns
    groups = max(1, -(-pieces.count() // group_rows))
    salted = pieces.select(
        F.struct(*names).alias("row"),
        F.col("length").alias("size"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("salt"),
    )
    counts = stored(salted.groupBy("size", "salt").agg(F.count(F.lit(1)).alias("members")), "lengths")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("members").alias("n")).collect()}

    # Ranks from `first` on take the places `at`, `at` + length ... of sequences from `sequence` on.
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for combination, times in filling_plan(histogram, capacity):
        at = 0
        for length, each in combination.items():
            slots.append((length, used[length], each, sequence, at))
            used[length] += each * times
            at += each * length
        sequence += times
    slots.sort()
    length_of, first, each, sequence_of, at_of = np.array(slots or [(0,) * 5], np.int64).T
    most = 2**50  # more than the pieces of any one length
    keys = length_of * most + first

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, length * most + rank, side="right") - 1
            turn, place = np.divmod(rank - first[slot], each[slot])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(sequence_of[slot] + turn),
                    pa.array(at_of[slot] + place * length),
                ],
                ["row", "sequence_id", "offset"],
            )

    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "salt", F.coalesce(F.sum("members").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("size", "salt").orderBy("row.doc_id", "row.piece")
    ranked = (
        salted.withColumn("place", F.row_number().over(within))
        .join(starts, ["size", "salt"])
        .select("row", "size", (F.col("start") + F.col("place") - 1).alias("rank"))
    )
    row_type = salted.schema["row"].dataType.simpleString()
    kept = [F.col("row").getField(n).alias(n) for n in names if n not in ("sequence_id", "offset")]
    return ranked.mapInArrow(placed, f"row {row_type}, sequence_id long, offset long").select(
        *kept, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Places of all pieces of ``docs``, with a checksum of each piece's ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(stored(pieces, "token-pieces"), capacity)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())

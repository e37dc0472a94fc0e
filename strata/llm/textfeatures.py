"""Hashed n-gram weights of whole texts, summed over Arrow string buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.neardup import word_hashes

_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Byte classes: letters a to z, all other ASCII bytes as one, and bytes of other scripts.
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def gram_slices(texts: pa.Array, features: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed byte trigrams of lower-cased texts, a bounded slice of all bytes at a time.

    Yields the features of consecutive bytes, the positions in them at which a text
    starts or goes on, and the rows of those texts.  Texts are never cut short: a long one
    goes on in the next slice.  Bytes whose trigram would run into the next text get
    feature ``features``, which is to weigh nothing.
    """
    lowered = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    buffers = lowered.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    for start in range(int(offsets[0]), int(offsets[-1]), 1_000_000):
        end = min(start + 1_000_000, int(offsets[-1]))
        codes = _CLASS[data[start : end + 2]]
        codes = np.concatenate([codes, np.zeros(end + 2 - start - len(codes), np.int64)])
        grams = (codes[:-2] * 155 + codes[1:-1]) * 155 + codes[2:]
        hashed = (grams * 2654435761 >> 16) % features
        for back in (1, 2):
            last = offsets[1:] - back
            last = last[(last >= start) & (last < end) & (last >= offsets[:-1])]
            hashed[last - start] = features
        rows = np.flatnonzero((offsets[:-1] < end) & (offsets[1:] > start) & (offsets[1:] > offsets[:-1]))
        yield hashed, np.maximum(offsets[rows], start) - start, rows


def mean_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For every text and each row of ``weights``, the mean weight of the text's trigrams."""
    features = weights.shape[1]
    padded = np.concatenate([weights, np.zeros((len(weights), 1))], axis=1)
    total, grams = np.zeros((len(texts), len(weights))), np.zeros(len(texts))
    for hashed, starts, rows in gram_slices(texts, features):
        grams[rows] += np.add.reduceat((hashed < features).astype(np.float64), starts)
        for k, row in enumerate(padded):
            total[rows, k] += np.add.reduceat(row[hashed], starts)
    return total / np.maximum(grams, 1)[:, None]


def word_set(text: str, features: int, piece: int = 1_000_000) -> np.ndarray:
    """Hashed distinct words of a text, in lower case and without ASCII punctuation.

    A long text is read in pieces that end between words.
    """
    data = text.lower().encode().translate(_BLANKS)
    found, start = [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        found.append(np.unique((word_hashes(data[start:end]) % np.uint64(features)).astype(np.int64)))
        start = end
    return np.unique(np.concatenate(found))


def gram_shares(texts: pa.Array, features: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text the features that occur and their shares of its trigrams."""
    for at in range(len(texts)):
        counts = np.zeros(features + 1)
        for hashed, _, _ in gram_slices(texts.slice(at, 1), features):
            counts += np.bincount(hashed, minlength=features + 1)
        found = np.flatnonzero(counts[:-1])
        yield found, counts[found] / max(1.0, counts[:-1].sum())


def labelled_shares(sample: DataFrame, label: str, features: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """The string ``label`` and trigram shares of every text of a bounded ``sample``, in a fixed order."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(gram_shares(batch.column("text"), features))
            if found:
                columns = [pa.array([list(x) for x in part]) for part in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["label", "at", "share"])

    rows = sample.select(label, "text").mapInArrow(shares, "label string, at array<long>, share array<double>")
    table = rows.toArrow()
    examples = [
        (name, at.values.to_numpy(), share.values.to_numpy())
        for name, at, share in zip(table["label"].to_pylist(), table["at"], table["share"])
    ]
    return sorted(examples, key=lambda x: (x[0], x[1].tobytes(), x[2].tobytes()))

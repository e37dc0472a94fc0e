"""Licence notices in documents, by a trained classifier that templates confirm.

A logistic regression over hashed words and word pairs scores every stretch of a text for
each licence family and for unknown text; the unknown class is calibrated on paragraphs that
were not learned from.  What looks like a notice is compared with templates: a family counts
where the nearest template is its own and most of it is there.  Case, punctuation and line
breaks within a paragraph do not matter.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.neardup import word_edges, word_hashes
from strata.llm.storage import read_table

#: Paragraphs of standard texts and headers by licence family.
STANDARD_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "MPL": (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    ),
}
#: Names of the families in short notices.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause", "3-clause BSD license"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL v2", "GPL v3", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL v3", "LGPLv3", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL v3", "AGPLv3", "AGPL-3.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
}
#: Headers of programs under one of the GNU licences, whose name they give.
GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details.",
    "You should have received a copy of the {} along with this program. If not, see https://www.gnu.org/licenses/.",
)
#: The parts that Creative Commons licences are put together from.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _parts in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _words = "Creative Commons " + "-".join(CREATIVE_COMMONS[part] for part in _parts.split("-"))
    NAMES[f"CC-{_parts}"] = (f"{_words} 4.0 International License", f"{_words} License", f"CC {_parts} 4.0", f"CC {_parts}")
#: Sentences that put a text under a licence, and others that only speak of one.
NOTICES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {}.",
    "available under the terms of the {}",
    "distributed under the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "all of it is {} licensed",
)
MENTIONS = (
    "we compared the {} with other licenses",
    "the history of the {} began long ago",
    "what does the {} allow and forbid",
    "lawyers often discuss the {} in court",
    "many people have never read the {}",
    "he wrote a book about the {} and its authors",
)
#: Other uses of the same words.
OTHER_USES = (
    "a driving licence is required for this job",
    "the license plate of the car was missing",
    "the restaurant is licensed to serve alcohol until midnight",
    "all rights reserved and no license is granted",
    "permission is hereby granted to leave the room",
    "the software is provided by the school free of charge",
    "the general public is invited to this free event",
    "an apache helicopter landed near the creative commons building",
    "students at MIT released a study under the direction of their teacher",
)


def _templates() -> list[tuple[str, str]]:
    """``(family, text)`` of every template."""
    made = [(family, text) for family, texts in STANDARD_TEXTS.items() for text in texts]
    made += [(family, text.format(NAMES[family][0])) for family in ("GPL", "LGPL", "AGPL") for text in GNU_HEADERS]
    for family, names in NAMES.items():
        made += [(family, text.format(name)) for name in names for text in NOTICES]
        made += [(family, name) for name in names if len(_plain(name).split()) > 1]
    return made


FEATURES = 2**16
#: Words of a stretch that is scored at once.
WIDTH = 12
#: Other words that may stand between two templates of one notice.
GAP = 4
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _plain(text: str) -> bytes:
    """Lower-cased text with blanks for ASCII punctuation, dashes and curly quotes."""
    return re.sub(rb"\xe2\x80[\x90-\x9f]", b" ", text.lower().encode().translate(_BLANKS))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(3) + hashes[1:]


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Features of the words of one passage, then of its pairs of neighbours."""
    return (np.concatenate([hashes, _pairs(hashes)]) % np.uint64(FEATURES)).astype(np.int64)


def _examples(others: list[str], copies: int, rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """Made-up stretches of notices among words of ``others``, and of unknown text, with their classes."""

    def around() -> list[str]:
        words = others[rng.integers(len(others))].split() if others else []
        start = rng.integers(len(words) + 1)
        return words[start : start + rng.integers(0, WIDTH // 2)]

    families = list(NAMES)
    rows, labels = [], []
    for family, text in _templates():
        words = _plain(text).decode().split()
        for copy in range(copies * (1 + 2 * len(words) // WIDTH)):
            start = rng.integers(max(1, len(words) - WIDTH + 1)) if copy % 2 else 0
            part = words[start : start + WIDTH] if copy % 2 else words
            kept = [w for w in part if copy < 2 or len(words) < WIDTH or rng.random() > 0.1]
            rows.append(" ".join(kept if len(words) < 4 or not copy else [*around(), *kept, *around()]))
            labels.append(families.index(family))
    spoken = [text.format(name) for names in NAMES.values() for name in names for text in MENTIONS]
    for text in [*spoken, *OTHER_USES * copies]:
        rows.append(" ".join([*around(), *_plain(text).decode().split(), *around()]))
    rows += others
    return rows, labels + [len(families)] * (len(rows) - len(labels))


def train_paragraphs(others: list[str], copies: int = 3, steps: int = 150, seed: int = 0) -> np.ndarray:
    """Class weights, one row per family and a last one for unknown text, with a bias column.

    Families learn from their templates, whole and in parts, put among words of ``others``;
    the unknown class learns from ``others`` and from sentences that only speak of licences.
    A fifth of all these is not learned from: on it, the scale of the scores and the bias of
    the unknown class are fitted, so that the chances hold for text not seen before.
    """
    rng = np.random.default_rng(seed)
    others = [line for line in (_plain(line).decode() for line in others) if line.split()]
    rows, labels = _examples(others, copies, rng)
    grams = [_grams(word_hashes(row.encode())) for row in rows]
    held = rng.random(len(rows)) < 0.2
    weights = _fit([g for g, h in zip(grams, held) if not h], np.array(labels)[~held], steps)
    unseen = np.array([_scores(weights, g) for g, h in zip(grams, held) if h])
    truth = np.array(labels)[held]

    def loss(scale: float, shift: float) -> float:
        score = scale * unseen
        score[:, -1] += shift
        top = score.max(1)
        return (top + np.log(np.exp(score - top[:, None]).sum(1)) - score[np.arange(len(truth)), truth]).mean()

    tried = [(loss(scale, shift), scale, shift) for scale in 2 ** np.arange(-2, 2.5, 0.5) for shift in np.arange(-3, 3.5, 0.5)]
    _, scale, shift = min(tried)
    weights *= scale
    weights[-1, -1] += shift
    return weights


def _scores(weights: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return weights[:, grams].sum(1) / np.sqrt(len(grams)) + weights[:, -1]


def _chances(weights: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How likely a stretch of words is of each class."""
    score = _scores(weights, _grams(hashes))
    score = np.exp(score - score.max())
    return score / score.sum()


def _fit(grams: list[np.ndarray], labels: np.ndarray, steps: int) -> np.ndarray:
    """Logistic regression with one class per family and one for unknown text."""
    classes = len(NAMES) + 1
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    share = 1 / np.sqrt(np.bincount(owner))[owner, None]
    row_starts = np.searchsorted(owner, np.arange(len(grams)))
    # Only features that occur are learned; `order` brings the grams of each together.
    features, column = np.unique(np.concatenate(grams), return_inverse=True)
    order = np.argsort(column, kind="stable")
    feature_starts = np.searchsorted(column[order], np.arange(len(features)))
    owner_by_feature, share_by_feature = owner[order], share[order]
    learned, bias = np.zeros((len(features), classes)), np.zeros(classes)
    for _ in range(steps):
        score = np.add.reduceat(learned[column] * share, row_starts) + bias
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(grams)), labels] -= 1
        slope = np.add.reduceat(chance[owner_by_feature] * share_by_feature, feature_starts)
        learned -= 40 / len(grams) * slope
        bias -= 4 / len(grams) * chance.sum(0)
    weights = np.zeros((classes, FEATURES + 1))
    weights[:, features], weights[:, -1] = learned.T, bias
    return weights


def _sampled_stretches(docs: DataFrame, sample: int, each: int = 3) -> list[str]:
    """``each`` stretches of words from anywhere in about ``sample`` documents, chosen by hash."""
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2.0**31 * docs.count() < sample
    words = docs.where(drawn).select("doc_id", F.split(F.trim("text"), r"\s+").alias("words"))
    places = F.explode(F.array(*[F.pmod(F.xxhash64("doc_id", F.lit(k)), F.size("words")) + 1 for k in range(each)]))
    parts = words.select("words", places.alias("at")).select(
        F.substring(F.array_join(F.slice("words", F.col("at").cast("int"), WIDTH), " "), 1, 40 * WIDTH).alias("part")
    )
    return sorted(r.part for r in parts.collect())


def find_licenses(docs: DataFrame, certainty: float = 0.5, overlap: float = 0.8, sample: int = 2000) -> DataFrame:
    """Licence notices of ``docs``: ``doc_id, paragraph, family, probability, similarity, text``.

    Every stretch of words within consecutive non-blank lines is scored.  A notice is at least
    ``certainty`` likely of its family, and it holds at least ``overlap`` of the word pairs of a
    template of that family, nearer than those of any other.  ``paragraph`` is the number of its
    first line, from 0, and ``text`` its lines.  Notices of one family that follow each other
    directly are one.  Unknown text is learned from three stretches each of about ``sample``
    documents, chosen by hash, leaving out those that match a template.  NULL and empty texts
    have no notices, texts may have any length, and rows that share an id are reported each.
    """
    docs = docs.where("text is not null").select("doc_id", "text")
    families = list(NAMES)
    templates = [
        (families.index(family), frozenset(_pairs(word_hashes(_plain(text))).tolist())) for family, text in _templates()
    ]
    holders = defaultdict(list)
    for number, (_, pairs) in enumerate(templates):
        for pair in pairs:
            holders[pair].append(number)
    others = _sampled_stretches(docs, sample)
    others = [o for o in others if not _matches(_pairs(word_hashes(_plain(o))).tolist(), templates, holders, overlap)]
    weights = train_paragraphs(others)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids, numbers, lines in _line_blocks(batch):
                for hashes, line_of in _likely_notices(lines, weights, certainty):
                    for family, held, first, last in _matches(_pairs(hashes).tolist(), templates, holders, overlap):
                        around = hashes[max(0, first - GAP) : last + GAP]
                        chance = min(_chances(weights, hashes[first:last])[family], 1 - _chances(weights, around)[-1])
                        if chance >= certainty:
                            top, end = line_of[first], line_of[last - 1]
                            text = "\n".join(lines[top : end + 1])
                            rows.append((ids[top], numbers[top], families[family], float(chance), held, text))
            types = [batch.column("doc_id").type, pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "paragraph", "family", "probability", "similarity", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        scanned, f"doc_id {kind}, paragraph int, family string, probability double, similarity double, text string"
    )


def _line_blocks(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[tuple[list, list[int], list[str]]]:
    """Ids, numbers and texts of lines, in blocks of about ``most`` characters that end at a blank line.

    A blank line is added after every document.
    """
    ids, numbers, lines, held = [], [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        for number, line in enumerate([*text.as_py().split("\n"), ""]):
            ids.append(doc_id)
            numbers.append(number)
            lines.append(line)
            held += len(line)
            if held > most and not line.strip():
                yield ids, numbers, lines
                ids, numbers, lines, held = [], [], [], 0
    yield ids, numbers, lines


def _likely_notices(
    lines: list[str], weights: np.ndarray, certainty: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches that are hardly unknown text, with a few words around: hashes and lines of their words."""
    text = _plain("\n".join(lines))
    hashes = word_hashes(text)
    if len(hashes) < 2:
        return
    data = np.frombuffer(text, np.uint8)
    line_of = np.searchsorted(np.flatnonzero(data == ord("\n")), word_edges(data)[0])
    paragraph = np.concatenate([[0], np.cumsum(np.diff(line_of) > 1)])
    starts = np.arange(len(hashes))
    opened, closed = (np.searchsorted(paragraph, paragraph, side=side) for side in ("left", "right"))
    ends = np.minimum(starts + WIDTH, closed)
    # Sums over any stretch are differences of running sums over words and over pairs.
    by_feature = np.ascontiguousarray(weights[:, :-1].T)
    zero = np.zeros((1, len(weights)))
    words = np.concatenate([zero, np.cumsum(by_feature[(hashes % np.uint64(FEATURES)).astype(np.int64)], 0)])
    pairs = np.concatenate([zero, np.cumsum(by_feature[(_pairs(hashes) % np.uint64(FEATURES)).astype(np.int64)], 0)])
    score = words[ends] - words[starts] + pairs[ends - 1] - pairs[starts]
    score = score / np.sqrt(2 * (ends - starts) - 1)[:, None] + weights[:, -1]
    score -= score[:, -1:]
    likely = np.flatnonzero(1 / np.exp(np.minimum(score, 50)).sum(1) <= 1 - certainty)
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, np.maximum(starts - GAP, opened)[likely], 1)
    np.add.at(inside, np.minimum(ends + GAP, closed)[likely], -1)
    chosen = np.flatnonzero(np.cumsum(inside[:-1]))
    for part in np.split(chosen, np.flatnonzero((np.diff(chosen) > 1) | (np.diff(paragraph[chosen]) > 0)) + 1):
        if len(part) > 1:
            yield hashes[part], line_of[part]


def _matches(
    pairs: list[int], templates: list[tuple[int, frozenset[int]]], holders: dict[int, list[int]], overlap: float
) -> list[tuple[int, float, int, int]]:
    """Families whose templates are nearest to parts of a stretch: number, share held, first and end word.

    A part is at most ``1 / overlap`` times as long as its template.  Where parts of two
    families overlap, the one that holds more of its template stays.
    """
    places = defaultdict(list)
    for at, pair in enumerate(pairs):
        for number in holders.get(pair, ()):
            places[number].append(at)
    found = []
    for number, hits in places.items():
        family, wanted = templates[number]
        if len(hits) < overlap * len(wanted):
            continue
        held, first = Counter(), 0
        for last, at in enumerate(hits):
            held[pairs[at]] += 1
            while held[pairs[hits[first]]] > 1 or at - hits[first] + 1 > len(wanted) / overlap:
                held[pairs[hits[first]]] -= 1
                held += Counter()
                first += 1
            if len(held) >= overlap * len(wanted):
                share = len(held) / len(wanted)
                found.append((share * len(held), share, family, hits[first], at + 2))
    owner, best = np.full(len(pairs) + 1, -1), np.zeros(len(pairs) + 1)
    for _, share, family, first, end in sorted(found, reverse=True):
        if np.isin(owner[first:end], (-1, family)).all():
            owner[first:end] = family
            best[first:end] = np.maximum(best[first:end], share)
    notices = []
    owned = np.flatnonzero(owner >= 0)
    for part in np.split(owned, np.flatnonzero((np.diff(owned) > GAP + 1) | (np.diff(owner[owned]) != 0)) + 1):
        if len(part):
            notices.append((int(owner[part[0]]), float(best[part].max()), int(part[0]), int(part[-1]) + 1))
    return notices


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of a folder."""
    return find_licenses(read_table(spark, folder, "documents"))

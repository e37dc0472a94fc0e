"""Exact copies, ranked search and phrase mining against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import collocations, exact, search

DOCS = "doc_id long, text string, lang string, rank int, score double"


def _docs(spark, rows):
    """Rows of ``(doc_id, text, lang)`` with two more columns that operators also return."""
    return spark.createDataFrame([(*row, 7, 0.5) for row in rows], DOCS)


def _texts(seed, rows, vocabulary, longest):
    made = random.Random(seed)
    words = [f"w{i}" if i % 3 else f"É{i}" for i in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return [
        "".join(w + made.choice("    \t.\n") for w in made.choices(words, weights, k=made.randrange(longest)))
        for _ in range(rows)
    ]


def _plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        groups[hashlib.sha256(folded.encode()).hexdigest()].append(doc_id)
    return Counter(
        (i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids
    )


def test_copies_keep_the_largest_id(spark):
    rows = [(i, text, "en") for i, text in enumerate(_texts(1, 300, 3, 4))]
    rows += [(400, None, None), (401, "", "en"), (402, "ÉCLAIR", "fr"), (403, "Éclair", "fr"), (404, "éclair", "fr")]
    rows += [(405, "long " * 50_000, "en"), (406, "LONG " * 50_000, "en")]
    want = _plain_groups(rows)
    for options in ({}, {"capacity": 1}, {"key_bits": 16, "capacity": 2}):
        assert Counter(map(tuple, exact.exact_duplicates(_docs(spark, rows), **options).collect())) == want


def test_texts_that_share_a_key_are_told_apart(spark):
    # Sixteen bits for 2000 texts: some different texts must meet under one key.
    rows = [(i, f"text {i // 2}", "en") for i in range(4000)]
    keys = Counter(hashlib.sha256(f"text {i}".encode()).digest()[:2] for i in range(2000))
    assert max(keys.values()) > 1
    got = exact.exact_duplicates(_docs(spark, rows), key_bits=16).collect()
    assert len(got) == 4000 and all(r.group_size == 2 and r.keep_id == r.doc_id | 1 for r in got)


def test_copies_of_rows_without_id_and_of_no_rows(spark):
    rows = [(None, "a", "en"), (3, "A", "en"), (None, "b", "en"), (None, "b", "en"), (5, "c", "en"), (5, "c", "en")]
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(_docs(spark, rows)).collect())
    assert got == Counter(
        {(None, 3, 2, False): 1, (3, 3, 2, True): 1, (None, None, 2, True): 2, (5, 5, 2, True): 2}
    )
    assert exact.exact_duplicates(_docs(spark, [])).collect() == []


def test_directory_doubles_for_overfull_buckets():
    counts = [9, 1, 0, 0, 1, 1, 1, 1]
    assert exact.bucket_ranges(counts, 100).tolist() == [0]
    assert exact.bucket_ranges(counts, 10).tolist() == [0, 1]
    assert exact.bucket_ranges(counts, 4).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def _plain_terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))


def _plain_ranks(docs, items, most=10):
    terms = {i: t for i, text, _ in docs if (t := _plain_terms(text))}
    total, length = len(terms), sum(sum(t.values()) for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    out = []
    for item, text in items:
        wanted = _plain_terms(text)
        scores = []
        for i, t in terms.items():
            m = 10 + 90 * sum(t.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                for w in wanted
                if w in t
            )
            if score:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(out)


def test_search_equals_scoring_every_document(spark):
    texts = _texts(2, 400, 300, 60)
    # Many copies of one text tie, and one text is very long.
    docs = [(i, t, "en") for i, t in enumerate(texts + [texts[3]] * 200 + ["w1 w4 " * 30_000, None, "", " .,"])]
    items = [(i, t.lower()) for i, t in enumerate(_texts(3, 30, 300, 25))] + [(50, texts[3]), (51, "unknown"), (52, "")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = _plain_ranks(docs, items)
    for options in ({}, {"share": 50, "block": 7}):
        got = search.ranked_search(_docs(spark, docs), asked, **options)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want


def test_search_with_odd_rows(spark):
    asked = spark.createDataFrame([(1, "alpha"), (1, "beta"), (None, "beta"), (2, None)], "item_id long, text string")
    docs = [(5, "Alpha beta", "en"), (5, "Alpha beta", "en"), (6, "gamma", "en"), (None, "alpha", "en"), (7, "beta", "en")]
    got = search.ranked_search(_docs(spark, docs), asked).collect()
    assert sorted((r.rank, r.doc_id) for r in got if r.item_id == 1) == [(1, 5), (2, 5), (3, 7)]
    assert {r.item_id for r in got} == {1, None}
    assert search.ranked_search(_docs(spark, []), asked).collect() == []
    assert search.ranked_search(_docs(spark, docs), asked.limit(0)).collect() == []


def _plain_phrases(docs, least, most):
    times, words = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for size in (1, 2, 3):
                times[lang or "und"].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most]):
            out.append((lang, rank + 1, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    texts = _texts(4, 900, 60, 60)
    docs = [(i, t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)]
    docs += [(2000 + i, "Fixed Phrase here, new york", "en") for i in range(40)] + [(3000, None, "en"), (3001, "x y " * 50_000, "de")]
    for least, most in ((10, 2000), (3, 25)):
        got = collocations.collocations(_docs(spark, docs), least, most)
        assert sorted(map(tuple, got.collect())) == _plain_phrases(docs, least, most)
    assert collocations.collocations(_docs(spark, [])).collect() == []


def test_suffix_sort_gives_up_rare_partitions():
    made = np.random.default_rng(5)
    words = made.zipf(1.3, (3, 20_000)) % 50
    times = made.integers(1, 4, 20_000)
    want = Counter()
    for suffix, n in zip(words.T.tolist(), times.tolist()):
        want[tuple(suffix)] += n
    want = {s: n for s, n in want.items() if n >= 10}
    for small in (1, 500):
        got = {tuple(words[:, i].tolist()): n for i, n in collocations.frequent_suffixes(words, times, 10, small)}
        assert got == want

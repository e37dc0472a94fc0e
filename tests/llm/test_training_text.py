"""Training-data operators on small made-up rows, with NULLs, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import language, licenses, lines, mixing, neardup, packing, quality, topk, vectors, warc

WORDS = [f"word{i}" for i in range(200)]


def _docs(spark, rows):
    return spark.createDataFrame(
        [(i, t, lang, source, "x") for i, t, lang, source in rows],
        "doc_id long, text string, lang string, source string, id string",
    )


def test_lines_keep_the_earliest_within_one_word(spark):
    line = " ".join(WORDS[:12])
    edited, longer = line.replace("word5", "other"), line + " more"
    rows = [(1, line + "\nown", "en", "a"), (2, edited, "en", "a"), (3, "new\n" + longer, "en", "a")]
    rows += [(4, None, None, None), (5, "", "en", "a"), (6, "own\nfree text", "en", "a")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(_docs(spark, rows)).collect()}
    assert got == {1: line + "\nown", 2: "", 3: "new", 4: None, 5: "", 6: "free text"}


def test_lines_of_five_words_have_near_repeats(spark):
    texts = ["one two three four five", "one two other four five", "one two three four", "one two three other"]
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    got = [r.text for r in lines.drop_repeated_lines(_docs(spark, rows)).orderBy("doc_id").collect()]
    assert got == [texts[0], "", *texts[2:]]


def _one_edit(a, b):
    """Whether one word more, less or other turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def test_every_removed_line_resembles_one_that_stays(spark):
    made = random.Random(7)
    chain, line = [], WORDS[:9]
    for i in range(9):  # each line is one word off the one before, and the last shares none with the first
        chain.append(line)
        line = [*line[:i], f"new{i}", *line[i + 1 :]]
    texts = chain + [line]
    for _ in range(150):
        base = list(made.choice(texts))
        spot = made.randrange(len(base))
        base[spot : spot + made.choice([0, 1])] = made.choice([[], ["x"], ["y"]])
        texts.append(base)
    kept = []
    for words in texts:
        near = len(words) >= 5 and any(len(k) >= 5 and _one_edit(words, k) for k in kept)
        if not near and words not in kept:
            kept.append(words)
    rows = [(i, " ".join(words), "en", "a") for i, words in enumerate(texts)]
    got = lines.drop_repeated_lines(_docs(spark, rows)).where("text != ''").orderBy("doc_id").collect()
    assert [r.text.split() for r in got] == kept and chain[2] in kept


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(WORDS[: 20 + i]), "en", "abc"[i % 3]) for i in range(60)] + [(90, None, None, None)]
    got = mixing.mix_sources(_docs(spark, rows)).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert len(got) == 61 and all(abs(taken[r.source] - r.target) <= 10 for r in got)


def test_apportionment_gives_seats_by_highest_quotient(spark):
    votes = [53, 24, 23, 7, 1]
    df = spark.createDataFrame([(i, float(v), 11) for i, v in enumerate(votes)], "id int, votes double, seats int")
    want = [0] * len(votes)
    for _ in range(11):
        want[max(range(len(votes)), key=lambda i: votes[i] / (2 * want[i] + 1))] += 1
    got = {r.id: r.quota for r in mixing.apportion(df, [], "votes", "seats").collect()}
    assert [got[i] for i in range(len(votes))] == want


def test_near_duplicates_form_one_group(spark):
    near = [*WORDS]
    near[100] = "changed"
    rows = [(3, " ".join(WORDS), "en", "a"), (5, " ".join(near), "en", "a"), (7, " ".join(WORDS), "en", "a")]
    rows += [(8, " ".join(reversed(WORDS)), "en", "a"), (9, None, None, None), (10, "", "en", "a")]
    got = {r.doc_id: (r.class_id, r.group_id, r.kept) for r in neardup.near_duplicates(_docs(spark, rows)).collect()}
    assert got[3] == (3, 3, True) and got[5] == (5, 3, False) and got[7] == (3, 3, False)
    assert all(got[i] == (i, i, True) for i in (8, 9, 10))


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>WARC/1.1\r\n\r\nétoile</p>" * 10
    rows = [(4, "http://a/", page), (2, None, page), (3, "http://b/", "short"), (5, "http://c/", "short"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert got[2].payload.decode() == page and got[4].refers_to == 2 and got[4].record_type == "revisit"
    assert {got[i].record_type for i in (2, 3, 5, 6)} == {"response"}
    assert all(got[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in rows)


def test_vectors_link_and_top_products(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    data = np.concatenate([base, base[:10] + 0.01 * rng.standard_normal((10, 16)), base[:2]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(90, None), (91, [0.0] * 16), (92, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in vectors.link_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(data))] == list(want)
    assert got[50].component_id == 0 and got[91].n_links == 0 and got[90].kept

    whole = spark.createDataFrame([(i, [int(x * 100) for x in v]) for i, v in enumerate(data)], "vec_id long, embedding array<long>")
    best = topk.nearest_by_product(whole, whole.where("vec_id < 3"), k=4, block_rows=20).collect()
    ints = (data * 100).astype(int)
    for q in range(3):
        score = ints @ ints[q]
        order = [i for i in np.lexsort((np.arange(len(data)), -score)) if i != q][:4]
        assert [(r.vec_id, r.score) for r in sorted(best, key=lambda r: r.rank) if r.query_id == q] == [(i, score[i]) for i in order]


def test_packing_fills_sequences(spark):
    path = packing.default_tokenizer()
    texts = ["A.B, don't... ΑΣ é <|endoftext|> 12", None, "", " ".join(WORDS), "x\x1cy z"]
    rows = packing.token_pieces(_docs(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), path, 64).collect()
    tokenizer, ids = Tokenizer.from_file(path), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [ids[i] for i in range(5)] == [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    plan = packing.filling_plan({60: 3, 40: 2, 24: 2, 4: 3}, 64)
    assert sum(times for _, times in plan) == 5
    assert all(sum(n * c for n, c in made.items()) == 64 for made, _ in plan)


def test_models_learn_and_handle_missing_text(spark):
    rows = [(i, f"the house and the {WORDS[i]} with that", "en", "a") for i in range(40)]
    rows += [(100 + i, f"la maison et les {WORDS[i]} avec une", "fr", "a") for i in range(40)]
    rows += [(300, None, "fr", "a"), (301, "123 !!", "en", "a")]
    docs = _docs(spark, rows)
    found = language.identify_language(docs, language.train_language_model(docs)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 300 else "und") for r in found)
    ratings = spark.createDataFrame([(r[0], 0 if r[0] < 100 else 2) for r in rows[:80]], "doc_id long, grade int")
    graded = {r.doc_id: r for r in quality.grade_documents(docs, ratings).collect()}
    assert not graded[5].kept and graded[105].kept and not graded[300].kept


def test_toxic_texts_are_not_kept(spark, tmp_path):
    # Made up for the test: marker words stand for the three kinds of text.
    kinds = {0: "zzz qqq xxx", 1: "vile hateful insults", 2: "the calm and clear report"}
    rows = [(i, f"{kinds[i % 3]} {WORDS[i]}", "en", "a") for i in range(90)]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = quality.graded_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i in range(90) if i % 3 == 2}


def test_license_notices_are_found(spark):
    rows = [(i, f"{WORDS[i]} some plain text here\nmore", "en", "a") for i in range(30)]
    rows += [(50, "code\nReleased under the MIT License.", "en", "a"), (51, None, None, None)]
    got = licenses.find_licenses(_docs(spark, rows)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got] == [(50, 1, "MIT")]


def test_standard_license_texts_are_found_across_lines(spark):
    # Made up for the test: usual notices, wrapped and marked as comments, among other text.
    texts = {
        "MIT": "x = 1\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files (the “Software”), to deal\n"
        "# in the Software without restriction, including without limitation the rights\n"
        "# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "# copies of the Software, and to permit persons to whom the Software is\n"
        "# furnished to do so, subject to the following conditions:\ny = 2",
        "BSD": "a\n * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions are met:",
        "GPL": "b\nThis program is free software; you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.",
        "Apache-2.0": "c\n// SPDX-License-Identifier: Apache-2.0",
    }
    rows = [(i, f"{WORDS[i]} some plain text here\nmore", "en", "a") for i in range(30)]
    rows += [(50 + i, text, "en", "a") for i, text in enumerate(texts.values())]
    rows += [(60, "d\nLicensed under the MIT License\nLicensed under CC BY-NC 4.0", "en", "a")]
    got = sorted((r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(_docs(spark, rows)).collect())
    assert got == [(50 + i, 1, name) for i, name in enumerate(texts)] + [(60, 1, "MIT"), (60, 2, "CC-BY-NC")]


def test_related_licenses_are_told_apart_and_other_text_stays_unknown(spark):
    # Made up for the test: usual notices, and sentences that only use the same words.
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of\n"
        "the GNU {} General Public License as published by the Free Software Foundation"
    )
    notices = {
        gnu.format("Lesser"): "LGPL",
        gnu.format("Affero"): "AGPL",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "The pictures are licensed under CC BY-ND 4.0": "CC-BY-ND",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "The package is available under the terms of the MIT license": "MIT",
        "GNU GPL v3": "GPL",
        "You need a driving licence to rent a car under the terms of the contract": None,
        "Lawyers often discuss the MIT License in court": None,
        "The software was great, and permission was granted to use it without fee": None,
        "": None,
        "word " * 200_000 + "\n\nReleased under the BSD License.": "BSD",
    }
    rows = [(i, f"{WORDS[i]} some plain text here\nmore", "en", "a") for i in range(30)]
    rows += [(50 + i, text, "en", "a") for i, text in enumerate(notices)]
    got = [(r.doc_id, r.family) for r in licenses.find_licenses(_docs(spark, rows)).orderBy("doc_id").collect()]
    assert got == [(50 + i, family) for i, family in enumerate(notices.values()) if family]
    assert licenses.find_licenses(_docs(spark, rows).limit(0)).collect() == []


def test_unlabelled_documents_stay(spark):
    rows = [(1, "clean text", None, "a"), (2, "123 !!", None, "a"), (3, None, None, "a")]
    got = corpus_pipeline.with_known_language(spark, _docs(spark, rows), "").collect()
    assert [(r.doc_id, r.lang) for r in got] == [(1, None)]


@pytest.mark.parametrize("call", [lines.drop_repeated_lines, mixing.mix_sources, neardup.near_duplicates])
def test_empty_tables_give_empty_results(spark, call):
    assert call(_docs(spark, [(1, "a", "en", "a")]).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("length", [4, 16, 64, 384, 768])
def test_vectors_near_the_bound_meet_whatever_their_length(length):
    made = np.random.default_rng(length)
    one, other = made.standard_normal((2, 3000, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = made.uniform(0.95, 0.96, (3000, 1))
    near = cosine * one + np.sqrt(1 - cosine**2) * other
    scale = vectors.grid_scale(length, 0.95)
    a, b, c = (vectors.lattice_cells(v, 6, 4, scale, 0).reshape(3000, 6, 5) for v in (one, near, one[::-1]))

    def met(x, y):
        return ((x[:, :, :1] == y) | (y[:, :, :1] == x)).any((1, 2)).mean()

    assert met(a, b) >= 0.9
    assert length < 16 or met(a, c) < 0.02


def test_a_grade_that_nobody_gave_is_no_error(spark):
    texts = [f"{'good clear words' if i % 2 else 'zzz qqq xxx'} {i}" for i in range(40)]
    ratings = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, grade int")
    docs = _docs(spark, [(i, t, "en", "a") for i, t in enumerate([*texts, None])])
    got = quality.grade_documents(docs, ratings, keep_from=2).collect()
    assert len(got) == 41 and not any(r.kept for r in got)


def test_pipeline_packs_every_clean_document_once(spark, tmp_path):
    made = random.Random(11)
    body = [" ".join(made.choices(WORDS, k=60)) for _ in range(40)]
    texts = body + [body[0], body[1] + " end", body[2] + "\n" + body[3], "...", None, ""]
    rows = [(i, t, "en", "a", len(t or ""), 0.25) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    named = corpus_pipeline.with_known_language(spark, docs, str(tmp_path))
    assert named.columns == docs.columns and {r.score for r in named.collect()} == {0.25}
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # A single source is taken whole, so each document appears once; repeats and blanks are gone.
    assert sorted(r.doc_id for r in placed) == list(range(40))
    ends = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_one_telling_word_in_a_long_text_lowers_its_grade(spark):
    # Made up for the test: every text is made of the same words, but poor ones hold one more.
    made = random.Random(4)

    def text(size, poor):
        words = made.choices(WORDS, k=size) + ["Awful!"] * poor
        made.shuffle(words)
        return " ".join(words)

    rows = [(i, text(60, i % 4 == 0), "en", "a") for i in range(200)]
    rows += [(200 + i, text(3000, i % 2 == 0), "en", "a") for i in range(20)] + [(220, "", "en", "a"), (221, None, "en", "a")]
    ratings = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, grade int")
    got = {r.doc_id: r.kept for r in quality.grade_documents(_docs(spark, rows), ratings).collect()}
    assert [got[200 + i] for i in range(20)] == [i % 2 == 1 for i in range(20)]
    assert len(got) == 222 and not got[221]

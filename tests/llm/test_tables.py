"""Operators on tables with odd rows, against plain-Python versions.  All rows are made up for these tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm.components import connected_components
from tickstream.llm.embedding_links import vector_links
from tickstream.llm.language_model import chunks_of, score_texts
from tickstream.llm.licences import find_licences
from tickstream.llm.packing import pack_documents
from tickstream.llm.prefix_hashes import with_next
from tickstream.llm.quality import climb, expand, features_of, learn_quality, meet, preference_sums, summed
from tickstream.llm.simhash import close_links, near_duplicates
from tickstream.llm.suffix_groups import remove_repeats


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(9)
    shared = " ".join(draw.choices("abcdefgh", k=40))
    made = [(i, " ".join(draw.choices(["one", "two", "Three", "é", "x\ty"], k=draw.randint(0, 60)))) for i in range(40)]
    made += [(i, f"{i} start {shared} end {i}") for i in range(40, 60)]
    return [*made, (60, None), (61, ""), (None, shared), (5, made[5][1]), (62, "la " * 3000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_words int")


def test_repeats_are_cut_as_by_comparing_all_windows(docs, rows):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in words:
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = []
    for i, w in words:
        gone = {j for k in range(len(w) - 12) if i is not None and first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert remove_repeats(none).count() == near_duplicates(none).count() == pack_documents(none).count() == 0


def test_close_fingerprints_are_grouped_as_by_comparing_all(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(63) for _ in range(40)}
    for p in list(prints):
        prints |= {p ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(3)}
    for distance in (1, 2, 3):
        found = close_links(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
        groups = {r.node: r.component for r in connected_components(found).collect()}
        for p in prints:
            reached, todo = {p}, [p]
            while todo:
                now = todo.pop()
                near = {q for q in prints if (q ^ now).bit_count() <= distance} - reached
                reached |= near
                todo += near
            assert groups.get(p, p) == min(reached)


def test_grouping_near_duplicates_broadcasts_no_table(spark, docs, capsys):
    close_links(spark.range(100).withColumnRenamed("id", "print"), 2).explain()
    near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 3 and "Broadcast" not in plans


def test_vectors_are_linked_as_by_comparing_all(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = [(c + draw.normal(size=16) * 0.15).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0], None, [0.0] * 16, [math.nan] * 16, [None] * 16]
    found = {r.vec_id: r.n_links for r in vector_links(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors[:-4])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.9 * links.sum()
    assert [found[len(x) + i] for i in range(4)] == [0] * 4


def test_vectors_that_share_a_direction_and_rare_lengths_are_linked(spark):
    draw = np.random.default_rng(4)
    # Unit vectors around a common mean of length 0.9, in pairs at a cosine of 0.9 to 0.92.
    spread = draw.normal(size=(1500, 20)) * 0.436 / math.sqrt(20)
    x = np.eye(20)[0] * 0.9 + spread
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    step = draw.normal(size=x.shape)
    step -= (step * x).sum(axis=1, keepdims=True) * x
    x = np.vstack([x, 0.91 * x + math.sqrt(1 - 0.91**2) * step / np.linalg.norm(step, axis=1, keepdims=True)])
    rare = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.1, 2.0, 3.0], [-3.0, 0.0, 1.0], [1.0, 2.0]]
    rows = spark.createDataFrame([*enumerate([*x.tolist(), *rare])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_links(rows).collect()}
    assert [found[len(x) + i] for i in range(5)] == [2, 2, 2, 0, 0]
    links = (x @ x.T >= 0.9).sum() - len(x)
    assert 0.98 * links <= sum(found[i] for i in range(len(x))) <= links


def test_word_frequencies_are_exact(spark, docs, rows):
    scored = score_texts(docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3 > 0, true) training"), "training", depth=2).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), "end"]) for i, t in rows]
    uses = Counter(w for i, t in tokens if i is None or i % 3 for w in t)
    total, distinct = sum(uses.values()), len(uses)
    expected = sorted((str(i), round(sum(math.log10((uses[w] + 1) / (total + distinct + 1)) for w in t), 6)) for i, t in tokens)
    assert sorted((str(r.doc_id), round(r.base_score, 6)) for r in scored) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in scored)


def test_next_rows_go_round(spark):
    keys = [*range(0, 90, 3)]
    found = with_next(spark.createDataFrame([(k, str(k)) for k in keys], "k long, t string"), "k", ["t"]).collect()
    assert {r.k: r.next_t for r in found} == {k: str(keys[i - 1]) for i, k in enumerate(keys)}


def test_licences_are_told_from_talk_about_them(spark):
    texts = ["x\nReleased under the MIT License.", "You need a license to fish here.", None, "Licensed under the Apache License, Version 2.0."]
    found = find_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in found) == [(0, 1, "MIT", True), (3, 0, "Apache", True)]


def test_licence_notices_wrapped_over_lines_are_confirmed_once(spark):
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Keep this list.
 */"""
    gpl = """# A program.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    lines = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License."
    found = find_licences(spark.createDataFrame([*enumerate([bsd, gpl, lines])], "doc_id long, text string")).collect()
    expected = [(0, 1, "BSD", True), (1, 2, "GPL", True), (2, 0, "MIT", True), (2, 1, "Apache", True), (2, 2, "MIT", True)]
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in found) == expected


def test_language_scores_of_no_rows_and_of_rows_without_training(spark, docs):
    assert score_texts(docs.selectExpr("doc_id", "text", "true training").limit(0), "training").collect() == []
    scored = score_texts(docs.selectExpr("doc_id", "text", "false training"), "training").collect()
    # Nothing is known: every byte is one of 256.
    assert len(scored) == docs.count() and all(r.n_known == 0 and r.train_tokens == 0 for r in scored)
    assert max(r.score for r in scored) == pytest.approx(-math.log10(256))


def test_related_licences_are_told_apart(spark):
    gnu = """{0} is free software: you can redistribute it and/or modify it
under the terms of the {1} General Public License as published by
the Free Software Foundation, either version 3 of the License."""
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        "GPL": gnu.format("This program", "GNU"),
        "LGPL": gnu.format("This library", "GNU Lesser"),
        "AGPL": gnu.format("This program", "GNU Affero"),
        "CC BY": creative.format("Attribution"),
        "CC BY-ND": creative.format("Attribution-NoDerivatives"),
        "CC BY-NC-SA": creative.format("Attribution-NonCommercial-ShareAlike"),
        "CC BY-NC-ND": "Licensed under CC BY-NC-ND 4.0.",
        # A licence that does not exist.
        "none": gnu.format("This program", "Example"),
    }
    found = find_licences(spark.createDataFrame([*texts.items()], "doc_id string, text string")).where("confirmed").collect()
    assert sorted((r.doc_id, r.family) for r in found) == sorted((k, k) for k in texts if k != "none")


def test_licences_of_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, family string")
    assert find_licences(none).count() == 0
    text = "Released under the MIT License."
    rows = [(1, None, "x"), (2, "", "x"), (3, text, "x"), (3, text, "y"), (None, text, "x"), (4, "la " * 30_000 + "\n" + text, "x")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string, family string")).collect()
    assert sorted(((r.doc_id or 0), r.paragraph, r.family, r.confirmed) for r in found) == [(0, 0, "MIT", True), (3, 0, "MIT", True), (4, 1, "MIT", True)]


def test_quality_is_learned_from_every_labelled_document(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["river", "The", "of", "12", "HILL!!", "a."], k=draw.randint(5, 40))) for _ in range(60)]
    good = [i % 3 > 0 for i in range(60)]
    features = np.array([features_of(t.encode()) for t in texts])
    whole, is_good = expand(features), np.array(good)
    rows = spark.createDataFrame([(i, good[i], features[i].tolist()) for i in range(60)], "key long, good boolean, features array<double>")
    # The twenty bad rows are there twice, which leaves the mean over all pairs as it is.
    weights = climb(lambda at: summed(meet(rows, 40, 20), at))
    assert np.allclose(weights, climb(lambda at: preference_sums(whole[is_good], whole[~is_good], at)), atol=1e-6)


def test_one_bad_document_among_many_is_learned_from(spark):
    last = spark.range(21_000).orderBy(F.xxhash64("id").desc()).first().id
    texts = ["A quiet river, and a hill.", "BUY!! NOW!! ##"]
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == last, texts[1]).otherwise(texts[0]).alias("text"))
    model = learn_quality(docs, docs.select("doc_id", (F.col("doc_id") != last).cast("int").alias("quality")))
    good, bad = (expand(np.array([features_of(text.encode())])) @ model.weights for text in texts)
    assert good > model.cut > bad


def test_texts_are_scored_in_small_pieces(spark):
    text = "a word or two " * 100
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit(True).alias("learned"))
    sizes = [size for row in chunks_of(docs, "learned", "text", "doc_id").collect() for size in row.sizes]
    assert sum(sizes) == 3000 * len(text)
    assert max(sizes) <= (1 << 20) + len(text)

"""Quality votes, source mixing, neighbours and licences on small rows built here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import licences, neighbours


def test_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [0.0] * 24), (4040, [float("nan")] * 24), (4060, [1.0, None]), (4080, rows[5][1])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                          F.col("vec_id") % 100 == 0, k=10, block_rows=1000, batch_queries=20).collect()
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 3000, 100):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:10]))
    assert hits >= 0.9 * 300 and {r.query_id for r in found} == set(range(0, 3000, 100))


def test_few_vectors_are_all_found(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(docs, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert neighbours.nearest_neighbours(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_lone_vectors_of_another_length_are_found(spark):
    rows = [(k, [1.0, k / 40, 0.5]) for k in range(40)] + [(100, [1.0, 2.0]), (101, [3.0, 1.0]), (102, [3.0, 1.0]), (103, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(docs, F.col("vec_id") == 100, k=5, block_rows=5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 101, 5.0), (2, 102, 5.0), (3, 103, 1.5)]


def test_a_sample_ends_searches_early_and_loses_nothing():
    rng = np.random.default_rng(2)
    groups = rng.standard_normal((40, 1, 16)) * 3 + 0.1 * rng.standard_normal((40, 100, 16))  # 40 dense groups of 100 vectors
    vectors, ids = groups.reshape(-1, 16), np.arange(4000)
    queries, own = vectors[::200], ids[::200]
    sampled = neighbours.best_in_sample(queries, own, ids[1::8], vectors[1::8], 10)
    halves = [neighbours.CollisionIndex(ids[half], vectors[half]) for half in (slice(0, 2000), slice(2000, None))]
    seen = [list(index.search(queries, own, 10, sampled)) for index in halves]
    hits = 0
    for query, me, *parts in zip(queries, own, *seen):
        scores = vectors @ query
        scores[me] = -np.inf
        found = sorted(((-s, i) for part in parts for i, s in zip(*part)))[:10]
        assert len(found) == 10
        hits += len({i for _, i in found} & set(np.argsort(-scores)[:10]))
    assert hits >= 0.95 * 10 * len(queries)
    assert min(len(part[0]) for parts in seen for part in parts) == 0  # a half without near vectors returns none
    assert neighbours.best_in_sample(queries, own, ids[:10], vectors[:10], 10) is None


def test_copies_of_one_vector_are_searched():
    index = neighbours.CollisionIndex(np.arange(30), np.ones((30, 2)))
    (ids, scores), = index.search(np.array([[1.0, 3.0]]), np.array([99]), 4)
    assert set(scores) == {4.0} and set(ids) >= {0, 1, 2, 3}


def test_licences_in_another_spelling(spark):
    known = {r.licence: r.text for r in licences.known_licences(spark).collect() if len(r.text) > 300}
    head, body = known["MIT"].replace("<year> <copyright holders>", "2020 A. Person").upper().split("PERMISSION", 1)
    changed = head + "PERMISSION" + body.replace(" ", "\n  ", 40)
    rows = [(1, changed), (2, known["Zlib"].replace("acknowledgment", "acknowledgement")),
            (3, "Some text.\nlicenced under CC BY-NC 4.0\nmore"), (4, None), (5, "Copyright 2001 Someone"), (6, known["MIT"] + " not")]
    found = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].licence for k in (1, 2, 3, 4, 5, 6)] == ["MIT", "Zlib", None, None, None, None]
    assert found[3].notices == ["CC-BY-NC-4.0"] and found[4].notices == [] and found[5].digest is None


def test_whole_copies_with_other_titles(spark):
    known = {r.licence: r.text for r in reversed(licences.known_licences(spark).collect()) if len(r.text) > 300}
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(known)
    paragraphs = lambda text: "\n\n".join(" ".join(p.split()) for p in text.split("\n\n"))
    untitled = lambda name: known[name].split("\n", 1)[1]
    owner = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    rows = [(name, text) for name, text in known.items()] + [
        ("MIT", untitled("MIT")), ("MIT", "The MIT License (MIT)\n" + untitled("MIT")), ("ISC", untitled("ISC")),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + owner + untitled("BSD-3-Clause")), ("BSD-2-Clause", owner + untitled("BSD-2-Clause")),
        ("Apache-2.0", known["Apache-2.0"].split("   APPENDIX")[0]), ("Apache-2.0", untitled("Apache-2.0")),
        ("MPL-2.0", paragraphs(known["MPL-2.0"])), ("GPL-3.0", known["GPL-3.0"].replace("https:", "http:"))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found if r.doc_id != r.licence] == [] and len(found) == len(rows)


def test_vectors_that_share_an_id_count_once(spark):
    rng = np.random.default_rng(8)
    rows = [(int(i), rng.normal(size=4).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, k=10, block_rows=20).orderBy("rank").collect()
    scores = sorted(((-float(np.dot(rows[0][1], v)), i) for i, v in rows[1:]))
    assert [(r.rank, r.vec_id) for r in found] == [(k + 1, i) for k, (_, i) in enumerate(scores[:10])]
    with pytest.raises(ValueError):
        neighbours.CollisionIndex(np.arange(1 << 16), np.ones((1 << 16, 1)))

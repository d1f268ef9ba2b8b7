"""Runs of repeated words against a brute-force version, and the grammar behind them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quayside.llm.periodic_runs import collapse_runs, find_runs
from quayside.llm.recompression import build_levels, common_extension


def brute_force(words, min_words=24, min_repeats=3):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_words, min_repeats * q):
                found.setdefault((start, i + q), q)
            i += i == start or i + q < len(words)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng, n):
    """Words as numbers: some repeated, some in cycles, some at random."""
    out = []
    while len(out) < n:
        unit = [rng.randrange(rng.choice([2, 4, 50])) for _ in range(rng.randrange(1, 14))]
        out += (unit * rng.randrange(1, 12))[:rng.randrange(1, 100)]
    return np.array(out[:n], np.int64)


def test_common_extension():
    rng = random.Random(2)
    text = np.append(made_up(rng, 600), 99)
    i, j = np.array([(i, j) for i in range(0, 600, 7) for j in range(i + 1, 600, 11)]).T
    expected = [next(k for k in range(601) if text[a + k] != text[b + k]) for a, b in zip(i, j)]
    assert common_extension(build_levels(text), i, j).tolist() == expected


@pytest.mark.parametrize("bounds", [(24, 3), (5, 2)])
def test_runs_equal_brute_force(bounds):
    rng = random.Random(4)
    for _ in range(40):
        texts = [made_up(rng, rng.choice([0, 1, 23, 24, 80, 300])) for _ in range(rng.randrange(6))]
        assert find_runs(texts, *bounds) == [brute_force(t.tolist(), *bounds) for t in texts]


def test_collapsed_texts(spark):
    long = " ".join(["over and over"] * 60_000)
    rows = [(1, "Start " + "a b c " * 9 + "a end"), (2, None), (3, " \n"), (4, "no  runs\nhere"), (5, long), (None, "x " * 24)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, runs int")
    found = {r.doc_id: r for r in collapse_runs(table).collect()}
    assert found[1].text == "Start a b c end" and tuple(found[1].strongest) == (1, 28, 3) and len(found[1].runs) == 1
    assert [(found[k].text, found[k].runs, found[k].strongest) for k in (2, 3, 4)] == [("", [], None), ("", [], None), ("no runs here", [], None)]
    assert found[5].text == "over and over" and tuple(found[5].strongest) == (0, 180_000, 3) and found[None].text == "x"
    assert collapse_runs(table.limit(0)).collect() == []

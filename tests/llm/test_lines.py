"""Shared lines against a brute-force version, and the index behind them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from quayside.llm.line_dedup import drop_shared_lines
from quayside.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 1000, 200_000])
def test_perfect_hash_gives_each_key_its_own_place(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    index = PerfectHash.build(keys)
    stored = PerfectHash(np.frombuffer(index.words.tobytes(), "<u8"), index.sizes)
    assert sorted(stored.places(keys)) == list(range(n))
    strangers = stored.places(keys + np.uint64(1 << 63))
    assert ((strangers >= -1) & (strangers < n)).all() and 64 * len(index.words) <= 4.5 * n + 64 * 30


def brute_force(docs, min_documents=5, min_chars=40):
    def key(line):
        line = line.strip("\t\n\v\f\r ")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("shard_lines", [1 << 18, 3])
def test_shared_lines_equal_brute_force(spark, shard_lines):
    rng = random.Random(5)
    # Made-up lines on both sides of the length bound, one with letters of several bytes.
    pool = ["x" * 39, "x" * 40, "é" * 39, "É" * 40, "  A Line of enough Letters to be Compared, it is\r", "short", "", " \t",
            "a line of enough letters to be compared, it is", *[f"line number {k} of the pool, long enough to count" for k in range(30)]]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n"), (103, "x" * 40 + " " + "y"), (104, "long " * 100_000 + "\n" + "x" * 40)]
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, last int")
    found = drop_shared_lines(table, shard_lines=shard_lines).collect()
    assert sorted(tuple(r)[:4] for r in found) == brute_force(docs)
    assert all((r.shared_by >= 5) == (r.n_dropped > 0) for r in found)


def test_odd_ids_and_no_documents(spark):
    line = "a line of enough letters to be compared, it is"
    schema = "`doc.id` int, text string"
    rows = spark.createDataFrame([(None, line)] * 3 + [(1, line), (4, line), (4, line)], schema)
    found = drop_shared_lines(rows, id_column="doc.id").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "")] * 3 + [(1, ""), (4, line), (4, line)]
    assert drop_shared_lines(spark.createDataFrame([], schema), id_column="doc.id").collect() == []

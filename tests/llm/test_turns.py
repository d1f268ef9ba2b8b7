"""Conversation repair against every possible sequence of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from quayside.llm import turns
from quayside.llm.turns import Repair, repair_reports, repaired_turns

ROWS = [(r, f) for r in ("system", "user", "assistant", "tool") for f in (None, "truncated", "duplicate")]
ALLOWED = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, roles) by trying all edits, with up to two inserted turns at every place."""
    options = [[("D", 4, [])] + ([] if fault == "duplicate" else [
        (edit, cost + 3 * bool(fault), [new]) for edit, cost, new in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant"))])
        for role, fault in rows]
    inserts = [("I" * n, 3 * n, list(new)) for n in range(3) for new in itertools.product(("user", "assistant"), repeat=n)]
    parts = [inserts] + [x for o in options for x in (o, inserts)]
    found = []
    for chosen in itertools.product(*parts):
        roles = [r for _, _, new in chosen for r in new]
        if ALLOWED.fullmatch("".join(r[0] for r in roles)):
            found.append((sum(c for _, c, _ in chosen), "".join(e for e, _, _ in chosen), roles))
    return min(found)


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_repair_is_the_cheapest(n):
    rng = random.Random(n)
    for rows in (itertools.product(ROWS, repeat=n) if n < 3 else [rng.choices(ROWS, k=3) for _ in range(25)]):
        repair = Repair()
        out = [t for role, fault in rows for t in repair.add(role, "x", fault)] + repair.finish()
        assert (repair.cost, "".join(repair.audit), [role for _, role, _ in out]) == cheapest(rows)


@pytest.mark.parametrize("roles", [("user",), ("user", "assistant"), ("assistant", "user", "user", "system")])
def test_early_decisions_change_nothing(roles, monkeypatch):
    rows = [(role, i) for i, role in enumerate(random.Random(3).choices(roles, k=500))]
    results = []
    for decide_at in (5, 10_000):
        monkeypatch.setattr(turns, "DECIDE_AT", decide_at)
        repair = Repair()
        out = [t for role, i in rows for t in repair.add(role, f"{i}.", None)] + repair.finish()
        results.append((repair.cost, "".join(repair.audit), out))
    assert results[0] == results[1]


def test_reports_and_turns(spark):
    rows = [  # made up: a gap, a repeated row, an empty one, a cut one, and conversations without rows or turns
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"),
        (2, None, "assistant", "Hello!"), (2, 3, None, None), (2, 3, "user", " \t"),
        (3, 0, "user", "x."), (4, 0, "user", "Hm. "), (4, 1, "assistant", "Yes.")]
    table = spark.createDataFrame([(*r, r[0] == 3, 5) for r in rows],
                                  "conv_id int, turn int, role string, text string, gone boolean, place int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(table, "gone").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", sha("system:Be brief.\nuser:Why?\nassistant:Because")),
        2: (0, 2, 0, 0, 2, 11, "IKDD", sha("user:\nassistant:Hello!")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hm. \nassistant:Yes."))}
    left = {(r.conv_id, r.place): (r.edit, r.role, r.text) for r in repaired_turns(table, "gone").collect()}
    assert left[2, 0] == ("I", "user", "") and left[1, 2] == ("K", "assistant", "Because") and len(left) == 7
    assert repair_reports(table.limit(0)).collect() == [] == repaired_turns(table.limit(0)).collect()

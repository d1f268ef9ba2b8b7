"""Repair conversations whose turns are out of order, doubled, empty or cut off.

A good conversation is empty, or an optional system turn and then user and
assistant in turn.  A parser for that grammar reads the rows.  Where a row does not
fit, it also follows every way to make it fit, each at its cost: delete it, give it
another role, or insert a turn without text before it.  The parses share one
graph-structured stack.  What may follow depends on the top of a stack alone, so
parses with equal tops merge, and the cheapest lives on (of equal cost, the one
whose edits come first by letter).

The edits of a conversation are its audit, a letter per row and inserted turn:
K keep, R give another role, D delete, I insert.

Rows are shuffled and sorted by conversation, then repaired as they stream by.  A
task holds only the rows on which its parses still disagree, one hash for each
earlier row of the conversation, and its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.columns import named

# Top of the stack -> turn that may follow -> top after it.  An assistant turn
# completes a pair, which is reduced at once with those before it.
GRAMMAR = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "pairs"},
    "pairs": {"u": "user"},
}
FINAL = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}  # that a row can be given, or be inserted with
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
MOST_INSERTS = 2  # lead to every top that can be reached; more would only return to one
DECIDE_AT = 1000


def _next_role(top: str) -> str:
    """The role that a given or inserted turn has after ``top``."""
    return next(r for r in GRAMMAR[top] if r in ROLES)


def _after_inserts(top: str) -> Iterator[tuple[int, str, str]]:
    """(cost, edits, top) after no, one or two inserted turns."""
    for n in range(MOST_INSERTS + 1):
        yield n * INSERT, "I" * n, top
        top = GRAMMAR[top][_next_role(top)]


@cache
def moves(top: str, initial: str, fault: str | None) -> list[tuple[int, str, str]]:
    """(cost, edits, top) of every way past a row.  Turns are inserted after deleted rows, which sorts first."""
    found = [(DELETE, "D", top)]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        for cost, edits, at in _after_inserts(top):
            if initial in GRAMMAR[at]:
                found.append((cost + extra, edits + "K", GRAMMAR[at][initial]))
            found.append((cost + extra + REROLE, edits + "R", GRAMMAR[at][_next_role(at)]))
    return found


@cache
def step(tops: tuple, initial: str, fault: str | None) -> tuple[int, tuple, tuple]:
    """All parses past one row.

    ``tops`` are (top, cost above the cheapest), in the order of their edits.  No
    edits of one parse begin another's, so that order and the new edits give the
    next one.  Returns the added cost, the new tops, and for each the parse it came
    from and its edits.
    """
    best: dict[str, tuple] = {}
    for rank, (top, cost) in enumerate(tops):
        for more, edits, new in moves(top, initial, fault):
            found = cost + more, rank, edits
            best[new] = min(best.get(new, found), found)
    order = sorted(best, key=lambda top: best[top][1:])
    least = min(cost for cost, _, _ in best.values())
    return least, tuple((t, best[t][0] - least) for t in order), tuple(best[t][1:] for t in order)


class Repair:
    """Repairs the rows of one conversation, given in order."""

    def __init__(self):
        self.tops = (("start", 0),)
        self.cost, self.audit = 0, []
        self.decided = "start"  # top of the stack before the waiting rows
        self.waiting: list[tuple[str, str]] = []
        self.links: list[tuple] = []  # of each waiting row, as step() gives them
        self.decide_at = DECIDE_AT

    def add(self, role: str, text: str, fault: str | None) -> list[tuple[str, str, str]]:
        """Read a row; returns the turns (edit, role, text) that no later row can change, if it is time to look."""
        more, self.tops, links = step(self.tops, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
        self.cost += more
        self.waiting.append((role, text))
        self.links.append(links)
        if len(self.waiting) < self.decide_at:
            return []
        parses, k = set(range(len(self.tops))), len(self.links)
        while k and len(parses) > 1:
            k -= 1
            parses = {self.links[k][p][0] for p in parses}
        self.decide_at = max(DECIDE_AT, 2 * (len(self.links) - k))
        return self._decide(k, parses.pop()) if k else []

    def finish(self) -> list[tuple[str, str, str]]:
        """The remaining turns."""
        cost, parse, edits = min((cost + more, p, edits) for p, (top, cost) in enumerate(self.tops)
                                 for more, edits, at in _after_inserts(top) if at in FINAL)
        self.cost += cost
        return self._decide(len(self.links), parse) + self._turns(edits)

    def _decide(self, n: int, parse: int) -> list[tuple[str, str, str]]:
        """The turns of the first ``n`` waiting rows, on the way to ``parse`` after them."""
        edits = []
        for links in reversed(self.links[:n]):
            parse, chosen = links[parse]
            edits.append(chosen)
        turns = [t for row, chosen in zip(self.waiting, reversed(edits)) for t in self._turns(chosen, *row)]
        del self.waiting[:n], self.links[:n]
        return turns

    def _turns(self, edits: str, role: str = "", text: str = "") -> list[tuple[str, str, str]]:
        self.audit.append(edits)
        turns = []
        for edit in edits:
            if edit != "D":
                initial = role[:1] if edit == "K" else _next_role(self.decided)
                self.decided = GRAMMAR[self.decided][initial]
                turns.append((edit, role if edit == "K" else ROLES[initial], "" if edit == "I" else text))
        return turns


SPACES = " \t\n\v\f\r"


class Conversation(Repair):
    """A repair that also finds each row's fault and sums up the conversation."""

    def __init__(self, conv_id):
        super().__init__()
        self.conv_id, self.last, self.seen = conv_id, None, set()
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def read(self, turn: int | None, role: str | None, text: str | None) -> list[tuple[str, str, str]]:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        said, row = text.rstrip(SPACES), xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
        fault = ("blank" if not said else "duplicate" if row in self.seen
                 else None if said[-1] in ".!?" else "truncated")
        self.seen.add(row)
        if fault:
            self.counts[fault] += 1
        if self.last is not None:
            self.counts["illegal"] += self.last + role[:1] not in ("su", "ua", "au")
        self.last = role[:1]
        return self.add(role, text, fault)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _sorted_rows(rows: DataFrame, deleted_column: str | None) -> DataFrame:
    deleted = F.coalesce(named(deleted_column), F.lit(False)) if deleted_column else F.lit(False)
    text = F.when(~deleted, named("text"))
    cut = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", text.alias("text"), deleted.alias("deleted"))
    return cut.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list, bool]]:
    """Each conversation with the turns decided since it last came by, and whether it is complete."""
    now = None
    for batch in batches:
        for conv_id, turn, role, text, deleted in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield now, now.finish(), True
                now = Conversation(conv_id)
            if not deleted:
                turns = now.read(turn, role, text)
                if turns:
                    yield now, turns, False
    if now is not None:
        yield now, now.finish(), True


def repaired_turns(rows: DataFrame, deleted_column: str | None = None) -> DataFrame:
    """The turns of all conversations after the cheapest repair (see ``repair_reports``).

    Returns conv_id, place (from 0), edit (K kept, R given another role, I inserted), role and text.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for conversation, decided, complete in _repaired(batches):
            if decided:
                edits, roles, texts = zip(*decided)
                yield pa.record_batch([pa.array([conversation.conv_id] * len(decided), id_type),
                                       pa.array(range(place, place + len(decided)), pa.int64()), edits, roles, texts],
                                      names=["conv_id", "place", "edit", "role", "text"])
            place = 0 if complete else place + len(decided)

    kind = rows.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)
    return _sorted_rows(rows, deleted_column).mapInArrow(
        turns, f"conv_id {kind.simpleString()}, place long, edit string, role string, text string")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_reports(rows: DataFrame, deleted_column: str | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of what they leave.

    ``rows`` has conv_id, turn, role and text.  They are read by turn, nulls first,
    then by role and text.  A null role or text counts as empty.  A row's first fault
    counts: blank, duplicate (of any earlier row) or truncated (no full stop,
    exclamation or question mark at the end).  Blank and duplicate rows have to go.
    ``gaps`` are turn numbers left out, ``illegal`` neighbours that the grammar does
    not allow.  ``repaired_sha256`` is of the turns left as ``role:text``, joined by
    line breaks.  Rows flagged in ``deleted_column`` only keep their conversation in
    the result.
    """
    kind = rows.schema["conv_id"].dataType
    types = [to_arrow_type(kind), *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, joint = [], hashlib.sha256(), b""
        for conversation, turns, complete in _repaired(batches):
            for _, role, text in turns:
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
            if complete:
                out.append((conversation.conv_id, conversation.gaps(), *conversation.counts.values(), conversation.cost,
                            "".join(conversation.audit), digest.hexdigest()))
                digest, joint = hashlib.sha256(), b""
            if len(out) == 1000:
                yield pa.record_batch(list(map(pa.array, zip(*out), types)), names=names)
                out = []
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out), types)), names=names)

    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    return _sorted_rows(rows, deleted_column).mapInArrow(
        reports, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")

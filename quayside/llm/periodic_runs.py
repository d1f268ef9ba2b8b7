"""Find stretches of text that repeat themselves word for word, and collapse them.

A run is a stretch of words with smallest period q (words q apart are equal) that
is at least ``min_repeats`` periods and ``min_words`` words long and that neither
neighbour extends.  All runs of a text are found, of any period:

1. For each period q, words q apart are compared on a grid so wide that every
   run of that period still holds a grid place.  Over all periods the grids have
   about n log n places.
2. Where they agree, a grammar of the texts tells exactly how far they keep
   agreeing to both sides (see ``recompression``).

The texts of a batch are laid end to end with separators of their own, so one
grammar serves many short texts.  Only texts with a match on the grid get one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.columns import named, portions
from quayside.llm.recompression import build_levels, common_extension

CHECKED = 3  # words in a row that must agree at a grid place


class Texts:
    """Texts of word numbers laid end to end, longest first, each between separators of its own."""

    def __init__(self, texts: list[np.ndarray], min_words: int, min_repeats: int):
        self.min_words, self.min_repeats = min_words, min_repeats
        self.order = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
        self.lengths = np.array([len(texts[t]) for t in self.order], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        n_words = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
        parts = [np.array([n_words])]
        for k, t in enumerate(self.order):
            parts += texts[t], [n_words + k + 1]
        self.words = np.concatenate(parts)

    def matches(self) -> Iterator[tuple[np.ndarray, int]]:
        """Grid places where the words agree with those one period on, for each period that has any."""
        periods = np.arange(1, int(self.lengths.max(initial=0)) // self.min_repeats + 1)
        shortest = np.maximum(self.min_words, self.min_repeats * periods)
        last = np.searchsorted(-self.lengths, -shortest, "right") - 1  # the shortest text that can hold such a run
        ends = np.where(last < 0, 0, self.starts[last] + self.lengths[last] - periods)
        checked = np.minimum(CHECKED, shortest - periods)
        for q, end, step, n in zip(*(x.tolist() for x in (periods, ends, shortest - periods - checked + 1, checked))):
            if end <= 0:
                return
            equal = self.words[:end:step] == self.words[q:end + q:step]
            at = equal.nonzero()[0] * step
            for k in range(1, n):
                if len(at):
                    at = at[self.words[at + k] == self.words[np.minimum(at + k + q, len(self.words) - 1)]]
            if len(at):
                yield at, q

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Which of the texts given holds each place."""
        return np.array(self.order, np.int64)[np.searchsorted(self.starts, at, "right") - 1]

    def runs(self) -> np.ndarray:
        """(start, end, period) of every run, as places in the joint text."""
        levels = build_levels(self.words)
        mirrored = [level.mirrored() for level in levels]
        last = len(self.words) - 1
        found = np.zeros((0, 3), np.int64)
        held = np.full(len(self.words), -1)  # a run around each place, by its row in ``found``
        waiting, most = [], 2
        for at, q in self.matches():
            if q >= most:  # look at periods up to twice as long together
                found = self._extended(levels, mirrored, last, found, held, waiting)
                waiting, most = [], 1 << q.bit_length()
            waiting.append((at, np.full(len(at), q)))
        found = self._extended(levels, mirrored, last, found, held, waiting)
        found = found[np.lexsort(found.T[::-1])]  # of equal stretches, the smallest period comes first
        return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]

    def _extended(self, levels, mirrored, last, found, held, waiting) -> np.ndarray:
        """``found`` and the runs around the waiting matches."""
        if not waiting:
            return found
        at, q = map(np.concatenate, zip(*waiting))
        if len(found):
            # In a known run, a multiple of its period leads to the same run again.
            _, end, period = found[held[at]].T
            new = (held[at] < 0) | (q % period != 0) | (at + q >= end)
            at, q = at[new], q[new]
        ahead = common_extension(levels, at, at + q)
        back = common_extension(mirrored, last - at, last - at - q)
        runs = np.stack([at - back + 1, at + q + ahead, q], axis=1)
        runs = np.unique(runs[runs[:, 1] - runs[:, 0] >= np.maximum(self.min_words, self.min_repeats * q)], axis=0)
        for k, (start, end, _) in enumerate(runs, len(found)):
            held[start:end] = k
        return np.concatenate([found, runs])


def find_runs(texts: list[np.ndarray], min_words: int = 24, min_repeats: int = 3) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each text of word numbers, by start, then period."""
    found: list[list] = [[] for _ in texts]
    joint = Texts(texts, min_words, min_repeats)
    matched = np.zeros(len(texts), bool)
    for at, _ in joint.matches():
        matched[joint.text_of(at)] = True
        if matched.all():
            break
    if matched.any():
        chosen = np.flatnonzero(matched)
        joint = Texts([texts[t] for t in chosen], min_words, min_repeats)
        runs = joint.runs()
        places = np.searchsorted(joint.starts, runs[:, 0], "right") - 1
        for (start, end, q), k in zip(runs.tolist(), places.tolist()):
            found[chosen[joint.order[k]]].append((start - int(joint.starts[k]), end - start, q))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~gone)]
    return b" ".join(words)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 24,
                  min_repeats: int = 3) -> DataFrame:
    """Each document's runs, the strongest one, and its words with every run cut to its first period.

    Returns a row per document: doc_id, runs (start, length, period, counted in
    words), strongest (the most repeats; then the first, then the shortest
    period; null without runs) and text (words joined by spaces).  Words are what
    lies between ASCII white space.  A null or empty text has none.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch, "text")):
            texts = [(t or b"").split() for t in part["text"].cast(pa.binary()).to_pylist()]
            numbers: dict[bytes, int] = {}
            coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in texts]
            runs = find_runs(coded, min_words, min_repeats)
            strongest = [min(r, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None) for r in runs]
            yield pa.record_batch([
                part["id"], pa.array([[dict(zip(RUN.names, x)) for x in r] for r in runs], pa.list_(RUN)),
                pa.array([x and dict(zip(RUN.names, x)) for x in strongest], RUN),
                pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "strongest", "text"])

    rows = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    run = "struct<start:bigint,length:bigint,period:bigint>"
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"doc_id {id_type}, runs array<{run}>, strongest {run}, text string")

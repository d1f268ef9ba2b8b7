"""Compare any two places of a text by a grammar that recompression builds.

Blocks of one symbol (aaa) and pairs of neighbours (ab) turn into new symbols in
turn, until no symbol occurs twice.  Where a new symbol begins depends only on the
symbols beside that place, so equal stretches of text are cut alike but for their
ends.  Two stretches are compared by climbing to the coarsest symbols that both
begin with, and back down at the first difference: about two steps per level.

Everything works on whole arrays: one pass per level builds the grammar, and one
answers any number of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """The symbols of one level and how they group into those of the next."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol, on the next level
    bounds: np.ndarray  # where each symbol of the next level begins, and the end
    is_blocks: bool

    def runs(self, at: np.ndarray, parent: np.ndarray) -> np.ndarray | int:
        """Equal symbols from each place to the end of its group; a pair's symbols differ."""
        return self.bounds[parent + 1] - at if self.is_blocks else 1

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], (len(self.bounds) - 2 - self.parent)[::-1],
                     (len(self.symbols) - self.bounds)[::-1], self.is_blocks)


def _leads(symbols: np.ndarray, level: int) -> np.ndarray:
    """Half of all symbols, chosen anew on each level: those that may be first in a pair."""
    x = (symbols.astype(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63) == 1


def build_levels(text: np.ndarray) -> list[Level]:
    """The grammar of ``text``, an array of small numbers."""
    levels, symbols, turn = [], text.astype(np.int64), 0
    while len(np.unique(symbols)) < len(symbols):
        is_blocks = turn % 2 == 0
        if is_blocks:
            inner = symbols[1:] == symbols[:-1]
        else:
            leads = _leads(symbols, turn)
            inner = leads[:-1] & ~leads[1:]
        turn += 1
        if not inner.any():
            continue
        begins = np.concatenate([[True], ~inner])
        bounds = np.append(np.flatnonzero(begins), len(symbols))
        levels.append(Level(symbols, np.cumsum(begins) - 1, bounds, is_blocks))
        first, size = symbols[bounds[:-1]], np.diff(bounds)
        rest = size if is_blocks else np.where(size == 2, symbols[bounds[1:] - 1] + 1, 0)
        symbols = np.unique(first * (rest.max() + 1) + rest, return_inverse=True)[1]
    return levels


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols the text has in common from place i and from place j on, i != j.

    Each answer must end at a difference inside the text: put a symbol of its own
    at the end.
    """
    a, b = i.copy(), j.copy()
    top, rising = np.full(len(i), len(levels)), np.arange(len(i))
    for k, level in enumerate(levels):
        x, y = a[rising], b[rising]
        up_x, up_y = level.parent[x], level.parent[y]
        inside = (level.bounds[up_x] < x) | (level.bounds[up_y] < y)
        run_x, run_y = level.runs(x, up_x), level.runs(y, up_y)
        same = level.symbols[x] == level.symbols[y]
        step = np.where(inside & same, np.minimum(run_x, run_y), 0)
        ends = inside & (~same | (run_x != run_y))
        x, y = x + step, y + step
        top[rising[ends]] = k
        a[rising] = np.where(ends, x, level.parent[x])
        b[rising] = np.where(ends, y, level.parent[y])
        rising = rising[~ends]
    for k in range(len(levels) - 1, -1, -1):
        level, falling = levels[k], np.flatnonzero(top > k)
        x, y = level.bounds[a[falling]], level.bounds[b[falling]]
        run = np.minimum(level.runs(x, a[falling]), level.runs(y, b[falling]))
        step = np.where(level.symbols[x] == level.symbols[y], run, 0)
        a[falling], b[falling] = x + step, y + step
    return a - i

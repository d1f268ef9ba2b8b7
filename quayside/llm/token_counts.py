"""Count the tokens a byte-level BPE vocabulary gives a text, without making them.

A text is cut into the pieces that merges never cross.  Within a piece the
adjacent pair with the lowest merge rank is merged again and again: a heap holds
the candidate pairs, a linked list the symbols that are left.  The count is the
number of bytes less the number of merges, so no token id is ever looked up.
Each distinct piece is counted once per worker and remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quayside.llm.columns import file_system, named

# The split pattern of byte-level vocabularies: contractions, then letters, digits
# or other signs with the space before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the merge table.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class PieceCounts(dict):
    """Tokens per piece; a piece not seen before is merged.  Holds ``capacity`` pieces at most."""

    def __init__(self, ranks: dict[tuple[str, str], int], capacity: int):
        self.ranks, self.capacity, self.symbols = ranks, capacity, byte_symbols()

    def __missing__(self, piece: str) -> int:
        n = self.count([self.symbols[b] for b in piece.encode()])
        if len(self) < self.capacity:
            self[piece] = n
        return n

    def count(self, symbols: list[str]) -> int:
        """Number of symbols left when no adjacent pair can be merged any more."""
        ranks, left = self.ranks, len(symbols)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        pairs = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := ranks.get(pair)) is not None]
        heapify(pairs)
        while pairs:
            _, i, pair = heappop(pairs)
            j = after[i]
            if symbols[i] != pair[0] or j >= len(symbols) or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i] = pair[0] + pair[1], "", after[j]
            left -= 1
            if after[i] < len(symbols):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(symbols):
                    pair = symbols[a], symbols[after[a]]
                    if (rank := ranks.get(pair)) is not None:
                        heappush(pairs, (rank, a, pair))
        return left


class TokenCounter:
    """Counts tokens by a vocabulary file of a byte-level BPE.

    Strings of the file's added tokens inside a text count as one token each.
    """

    def __init__(self, path: str, capacity: int = 300_000):
        fs, where = file_system(path)
        with fs.open_input_file(where) as f:
            stated = json.loads(f.read())
        merges = (m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"])
        self.counts = PieceCounts({tuple(m): rank for rank, m in enumerate(merges)}, capacity)
        added = sorted((t["content"] for t in stated["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def __call__(self, text: str | None) -> int:
        """Tokens of the whole text; none for an empty or null one."""
        if not text:
            return 0
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, PIECES.findall(part))) for part in parts)


_counters: dict[str, TokenCounter] = {}


def token_counter(path: str) -> TokenCounter:
    """One counter per vocabulary and Python worker."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    A null text counts as empty: no bytes, no tokens.  One row comes out for each
    row that goes in, repeated and null ids included; other columns are not read.
    """
    rows = docs.select(named(id_column).alias("doc_id"), named(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            sizes, tokens = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(counter(text))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                                   pa.array([n > limit for n in tokens], pa.bool_())], names=COUNTED)

    kinds = (T.LongType(), T.LongType(), T.BooleanType())
    return rows.mapInArrow(count, T.StructType([rows.schema["doc_id"], *map(T.StructField, COUNTED[1:], kinds)]))


COUNTED = ["doc_id", "n_bytes", "n_tokens", "over_limit"]

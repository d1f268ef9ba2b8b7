"""Drop lines that many documents share from all of them but one.

Lines are compared by their key: white space stripped at both ends, ASCII letters
in lower case.  Spark counts in how many documents each key occurs and which of
them has the largest id.  Only keys that reach the threshold go into the index.
It is cut into shards by hash; each is a minimal perfect hash that leads to three
arrays: a 64-bit fingerprint of the key, the number of documents, and the one that
keeps the line.  Documents look their lines up there where they are read, so
neither texts nor lines are joined.

Every 128-bit key hash is used in full, half to find a place and half to check it,
so a wrong match is as unlikely as two lines with the same hash.

The index takes about 25 bytes for each line that enough documents share.  A
worker holds a few shards at a time and reads each one it needs once per batch of
texts.  Where the index outgrows that, larger batches of texts save reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import file_system, named, portions, stored
from quayside.llm.perfect_hash import PerfectHash
from quayside.session import new_run_dir

SHARD_LINES = 1 << 18
HELD_SHARDS = 16
HALVES = np.dtype([("fingerprint", "<i8"), ("key", "<i8")])  # of a key's 128-bit hash
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which comes before all others


def key_hashes(lines: list[bytes], min_chars: int) -> dict[int, bytes]:
    """Line number and hash of each line whose key has at least ``min_chars`` code points."""
    found = {}
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                found[i] = xxhash.xxh3_128_digest(key)
    return found


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The id and the lines of each row; a null text is one empty line."""
    for doc_id, text in zip(batch["id"].fill_null(NO_ID).to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
        yield doc_id, (text or b"").split(b"\n")


def shared_lines(rows: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """(key, fingerprint, documents, last): keys found in enough rows, and the largest id that has them."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch, "text")):
            ids, found = [], []
            for doc_id, lines in _documents(part):
                distinct = set(key_hashes(lines, min_chars).values())
                found += distinct
                ids += [doc_id] * len(distinct)
            halves = np.frombuffer(b"".join(found), HALVES)
            yield pa.record_batch([halves["key"].copy(), halves["fingerprint"].copy(), pa.array(ids, pa.int64())],
                                  names=["key", "fingerprint", "id"])

    lines = rows.mapInArrow(hashes, "key long, fingerprint long, id long")
    return (lines.groupBy("key", "fingerprint").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"))
            .where(F.col("documents") >= min_documents))


def _shard(lines: pa.Table) -> pa.Table:
    """One row: the perfect hash of a shard's keys, and the arrays it leads to."""
    # Two keys of one shard with the same half would need over 2 ** 32 lines there.
    keys, chosen = np.unique(lines["key"].to_numpy().view("u8"), return_index=True)
    index = PerfectHash.build(keys)
    order = np.empty_like(chosen)
    order[index.places(keys)] = chosen
    arrays = {c: [lines[c].to_numpy()[order].tobytes()] for c in ("fingerprint", "documents", "last")}
    return pa.table({"shard": lines["shard"][:1], "words": [index.words.tobytes()],
                     "sizes": pa.array([index.sizes], pa.list_(pa.int32())), **arrays})


def write_index(lines: DataFrame, folder: str, shard_lines: int = SHARD_LINES) -> int:
    """Write the shards of the index of ``lines`` under ``folder``; returns their number."""
    lines = stored(lines, "shared_lines")
    n_shards = -(-lines.count() // shard_lines)
    if n_shards:
        # By fingerprint, so that keys with an equal first half come apart as well.
        keyed = lines.withColumn("shard", F.pmod("fingerprint", F.lit(n_shards)).cast("int"))
        (keyed.groupBy("shard").applyInArrow(_shard, "shard int, words binary, sizes array<int>, fingerprint binary, "
                                                     "documents binary, last binary")
         .write.partitionBy("shard").parquet(folder))
    return n_shards


class LineIndex:
    """Looks up key hashes in the index written to ``folder``, ``held`` shards in memory at a time."""

    def __init__(self, folder: str, n_shards: int, held: int = HELD_SHARDS):
        self.n_shards = n_shards
        self.fs, self.path = file_system(folder)
        self.shard = lru_cache(held)(self._read)

    def _read(self, k: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
        path = f"{self.path}/shard={k}"
        if self.fs.get_file_info(path).type == FileType.NotFound:  # no key fell there
            return PerfectHash.build(np.zeros(0, "<u8")), *[np.zeros(0, "<i8")] * 3
        [row] = pq.read_table(path, filesystem=self.fs, partitioning=None).to_pylist()
        return (PerfectHash(np.frombuffer(row["words"], "<u8"), row["sizes"]),
                *[np.frombuffer(row[c], "<i8") for c in ("fingerprint", "documents", "last")])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash (as HALVES) the number of documents with the line, 0 if not in the index, and the last one."""
        documents, last = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        shards = hashes["fingerprint"] % max(self.n_shards, 1)
        for k in np.unique(shards).tolist() if self.n_shards else ():
            mine = np.flatnonzero(shards == k)
            index, fingerprint, counts, holders = self.shard(k)
            place = index.places(hashes["key"][mine].view("u8"))
            mine, place = mine[place >= 0], place[place >= 0]
            same = fingerprint[place] == hashes["fingerprint"][mine]
            documents[mine[same]], last[mine[same]] = counts[place[same]], holders[place[same]]
        return documents, last


def drop_shared_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40, id_column: str = "doc_id",
                      text_column: str = "text", shard_lines: int = SHARD_LINES) -> DataFrame:
    """Each document without the lines that it shares with enough others, of which one has a larger id.

    Returns a row per document: doc_id, text (the lines left, joined by line
    breaks), n_lines (before), n_dropped, and shared_by (the most documents that
    share one of the dropped lines; 0 if there is none).  Lines are cut at line
    feeds only.  A null or empty text is one empty line.  Ids are whole numbers;
    rows that share the largest id of a line all keep it, and a null id counts as
    smaller than all others.
    """
    rows = docs.select(named(id_column).cast("long").alias("id"), named(text_column).alias("text"))
    folder = os.path.join(new_run_dir(docs.sparkSession, "line_index"), "shards")
    n_shards = write_index(shared_lines(rows, min_documents, min_chars), folder, shard_lines)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(folder, n_shards)
        for part in (p for batch in batches for p in portions(batch, "text", 16 << 20)):
            ids, texts = zip(*_documents(part))
            hashes = [key_hashes(lines, min_chars) for lines in texts]
            documents, last = index.find(np.frombuffer(b"".join(h for found in hashes for h in found.values()), HALVES))
            owner = np.repeat(np.array(ids), [len(h) for h in hashes])
            gone, start, out = (documents > 0) & (last != owner), 0, []
            for lines, found in zip(texts, hashes):
                end = start + len(found)
                dropped = {i for i, g in zip(found, gone[start:end]) if g}
                out.append((b"\n".join([x for i, x in enumerate(lines) if i not in dropped] if dropped else lines),
                            len(lines), len(dropped), max(documents[start:end][gone[start:end]], default=0)))
                start = end
            texts, *counts = zip(*out)
            yield pa.record_batch([part["id"], pa.array(texts, pa.binary()).cast(pa.string()),
                                   *[pa.array(c, pa.int64()) for c in counts]],
                                  names=["doc_id", "text", "n_lines", "n_dropped", "shared_by"])

    return rows.mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long, shared_by long")

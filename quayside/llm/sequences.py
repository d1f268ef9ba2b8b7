"""Token sequences of equal length in Arrow stream files with random access.

Documents are encoded in ascending order of their id, each followed by an end
token, and laid end to end into rows of ``length`` tokens.  A row is a
fixed-size list, and every record batch holds the same number of rows, so row i
lies at a place that arithmetic gives: a memory map serves any sequence, and its
mask, without copying and without an index.

One range of document ids makes one shard: a token file (``ids`` and ``mask``;
the mask is true for tokens and false for the filling of a shard's last row) and a small
file of the documents' places.  Both are written under a name of the attempt's
own, and only shards named in the table of shards count, so a task that runs
twice leaves the result as it was.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.columns import file_system, named, portions, stored
from quayside.llm.token_ids import ID, text_encoder


def sequence_schema(length: int, vocabulary_size: int) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it, else four."""
    ids = pa.uint16() if vocabulary_size <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Lays token ids end to end into batches of ``rows`` sequences."""

    def __init__(self, sink, schema: pa.Schema, rows: int):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.dtype = schema.field("ids").type.value_type.to_pandas_dtype()
        self.stream = pa.ipc.new_stream(sink, schema)
        self.block = np.zeros(rows * self.length, self.dtype)
        self.filled = 0

    def add(self, ids: np.ndarray) -> None:
        while len(ids):
            n = min(len(ids), len(self.block) - self.filled)
            self.block[self.filled:self.filled + n] = ids[:n]
            self.filled, ids = self.filled + n, ids[n:]
            if self.filled == len(self.block):
                self._write()

    def _write(self) -> None:
        size = -(-self.filled // self.length) * self.length
        self.block[self.filled:size] = 0
        mask = np.arange(size) < self.filled
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                   for values in (self.block[:size], mask)]
        self.stream.write_batch(pa.record_batch(columns, schema=self.schema))
        self.filled = 0

    def close(self) -> None:
        if self.filled:
            self._write()
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of one token file.

    ``source`` is a memory map, for views without a copy, or any file that can
    seek.
    """

    def __init__(self, source):
        self.source = source
        self.schema = pa.ipc.read_schema(source)
        self.length = self.schema.field("ids").type.list_size
        self.start = source.tell()
        self.held = 0, pa.ipc.read_record_batch(pa.ipc.read_message(source), self.schema)
        self.batch_bytes, self.batch_rows = source.tell() - self.start, self.held[1].num_rows

    def batch(self, k: int) -> pa.RecordBatch:
        if self.held[0] != k:
            self.source.seek(self.start + k * self.batch_bytes)
            self.held = k, pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema)
        return self.held[1]

    def row(self, i: int) -> pa.RecordBatch:
        """Sequence ``i`` and its mask, as a batch of one row that shares the file's memory."""
        k, r = divmod(i, self.batch_rows)
        return self.batch(k).slice(r, 1)

    def pieces(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` ids from place ``start`` of the file, as views into its batches."""
        size = self.batch_rows * self.length
        while n:
            k, at = divmod(start, size)
            found = self.batch(k)["ids"].flatten().to_numpy()[at:at + n]
            yield found
            start, n = start + len(found), n - len(found)


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                    rows_per_batch: int = 64, id_column: str = "doc_id", text_column: str = "text",
                    by_word: bool = False) -> DataFrame:
    """Write the token sequences of ``docs`` under ``folder``; returns the table of shards.

    A null text counts as empty and gives just the end token.  Null ids come
    first; rows that share an id are kept, next to each other in no fixed order.
    No documents give no shards.  Other columns are not read.  ``by_word`` is faster, and
    right only for a vocabulary that drops white space.
    """
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    rows = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    id_type = rows.schema["id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, fs_and_path = text_encoder(tokenizer, by_word), uuid.uuid4().hex, file_system(folder)
        writer = places = first = None
        n_docs = n_tokens = 0
        for batch in batches:
            for part in portions(batch, "text"):
                if writer is None:
                    tokens, index = (fs_and_path[0].open_output_stream(f"{fs_and_path[1]}/{shard}.{kind}.arrows")
                                     for kind in ("tokens", "documents"))
                    writer = SequenceWriter(tokens, sequence_schema(length, encoder.vocabulary_size), rows_per_batch)
                    place_schema = pa.schema([("id", part["id"].type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                    places, first = pa.ipc.new_stream(index, place_schema), part["id"][:1]
                encoded = [np.append(ids, ID.type(end_id)) for ids in encoder.encode(part["text"])]
                sizes = np.array([len(x) for x in encoded], np.int64)
                writer.add(np.concatenate(encoded).astype(writer.dtype))
                starts = n_tokens + np.cumsum(sizes) - sizes
                places.write_batch(pa.record_batch([part["id"], pa.array(starts), pa.array(sizes)],
                                                   schema=place_schema))
                n_docs, n_tokens = n_docs + len(sizes), n_tokens + int(sizes.sum())
        if writer is not None:
            writer.close()
            places.close()
            tokens.close()
            index.close()
            yield pa.record_batch([first, *(pa.array([x]) for x in (shard, n_docs, n_tokens))],
                                  names=["first_id", "shard", "n_docs", "n_tokens"])

    shard_schema = T.StructType([T.StructField("first_id", id_type), T.StructField("shard", T.StringType()),
                                 T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType())])
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    shards = stored(ordered.mapInArrow(write, shard_schema), "sequence_shards")
    # One row per shard: its documents follow those of all shards before it.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from the files of ``shards``.

    start counts the ids of all documents before it, over all shards;
    ids_crc32 is the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with (fs.open_input_file(f"{path}/{shard['shard']}.tokens.arrows") as tokens,
                  fs.open_input_file(f"{path}/{shard['shard']}.documents.arrows") as index):
                sequences = SequenceFile(tokens)
                for places in pa.ipc.open_stream(index):
                    sums = []
                    for start, n in zip(places["start"].to_pylist(), places["n_tokens"].to_pylist()):
                        crc = 0
                        for ids in sequences.pieces(start, n):
                            crc = zlib.crc32(ids.astype(ID).tobytes(), crc)
                        sums.append(crc)
                    starts = pa.array(places["start"].to_numpy() + shard["start"])
                    yield pa.record_batch([places["id"], starts, places["n_tokens"], pa.array(sums, pa.int64())],
                                          names=["id", "start", "n_tokens", "ids_crc32"])

    schema = T.StructType([T.StructField("id", shards.schema["first_id"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32"))])
    n_shards = max(1, shards.count())
    return shards.repartition(n_shards, "shard").mapInArrow(read, schema)


def sequence_files(shards: DataFrame, folder: str) -> DataFrame:
    """Paths of the token files in order, for readers outside Spark."""
    return shards.select("start", F.concat(F.lit(os.path.join(folder, "")), "shard", F.lit(".tokens.arrows")).alias("path"))

"""Token ids, sequence files, packing and counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import sequences
from quayside.llm.columns import file_system
from quayside.llm.token_counts import TokenCounter, count_tokens
from quayside.llm.token_ids import TextEncoder, vocabulary
from quayside.session import new_run_dir

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
# Made up for the tests: odd characters, special strings, repeats and a long text.
TEXTS = ["Hello, world's end", None, "", " \t\n", "x<|endoftext|>y <|startoftext|>", "ΣΑΣ İſ é 中文 😀\x00\x01",
         "a" * 3000, "word " * 6000, "Hello, world's end", " no break\x85 1234"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    signs = " \t\n\r'sdtrevml<|endoftext|>aA1é́中😀ſΣς\x1c\x85\xa0İ!?."
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (3, "same id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def library_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_library_ids_with_a_full_memory_too():
    texts = TEXTS + random_texts(500)
    expected = [library_ids(WORDS, t) for t in texts[:40]]
    for options in ({"by_word": True}, {"by_word": True, "capacity": 3}, {}):
        encoder = TextEncoder(vocabulary(WORDS), **options)
        for column in (pa.array(texts), pa.array(["before", *texts])[1:]):
            assert [ids.tolist() for ids in encoder.encode(column)[:40]] == expected
        assert [ids.tolist() for ids in encoder.encode(pa.array([None, ""], pa.string()))] == [[], []]


def test_counter_agrees_with_the_library():
    counter, library = TokenCounter(vocabulary(BYTES)), Tokenizer.from_file(vocabulary(BYTES))
    for text in TEXTS + random_texts(3000):
        assert counter(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)


def test_count_tokens_keeps_every_row(spark, docs):
    rows = count_tokens(docs, vocabulary(BYTES), limit=3).collect()
    assert len(rows) == docs.count()
    assert {(r.n_bytes, r.n_tokens, r.over_limit) for r in rows if r.doc_id == 1} == {(0, 0, False)}
    assert count_tokens(docs.limit(0), vocabulary(BYTES)).count() == 0


@pytest.mark.parametrize("name, options", [(WORDS, {"by_word": True}), (BYTES, {})])
def test_sequences_round_trip(spark, docs, name, options):
    folder = os.path.join(new_run_dir(spark, "test_sequences"), "files")
    shards = sequences.write_sequences(docs, folder, vocabulary(name), end_id=2, length=16, rows_per_batch=4, **options)
    found = sequences.read_documents(shards, folder).collect()
    assert len(found) == docs.count()
    found.sort(key=lambda r: r.start)
    assert [r.id for r in found] == sorted((r.id for r in found), key=lambda i: (i is not None, i))
    at = 0
    for row in found:
        assert row.start == at
        at += row.n_tokens
        if row.id not in (None, 3):
            ids = np.array([*library_ids(name, TEXTS[row.id]), 2], "<u4")
            assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_any_sequence_is_read_in_place(tmp_path):
    path, ids = str(tmp_path / "tokens"), np.arange(1000) % 700
    with pa.OSFile(path, "wb") as sink:
        writer = sequences.SequenceWriter(sink, sequences.sequence_schema(16, 50_000), rows=4)
        for part in np.array_split(ids, 7):
            writer.add(part)
        writer.close()
    with pa.memory_map(path) as source:
        file = sequences.SequenceFile(source)
        for i in (62, 0, 17):
            row = file.row(i)
            real = ids[16 * i:16 * i + 16]
            assert row["ids"][0].as_py()[:len(real)] == real.tolist()
            assert sum(row["mask"][0].as_py()) == len(real)
        assert np.concatenate(list(file.pieces(333, 400))).tolist() == ids[333:733].tolist()


def test_no_documents_give_no_shards(spark, docs):
    folder = os.path.join(new_run_dir(spark, "test_sequences"), "files")
    shards = sequences.write_sequences(docs.limit(0), folder, vocabulary(WORDS), end_id=2)
    assert sequences.read_documents(shards, folder).count() == 0
    assert file_system(folder)[0] is not None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return sorted(rooms)

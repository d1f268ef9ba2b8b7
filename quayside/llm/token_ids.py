"""Token ids of whole texts, as bytes, by a vocabulary of the tokenizers library."""

from __future__ import annotations

import os
from array import array
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

ID = np.dtype("<u4")


class TextEncoder:
    """Encodes texts into token ids, each id four bytes, little-endian.

    A vocabulary that drops white space (``by_word``) gives a text the ids of
    its words one after another, so each distinct word is encoded once and
    remembered.  The memory is bounded (about 200 bytes a word): once ``capacity`` words are held, words
    not among them are encoded again whenever they occur.  Other vocabularies
    encode each text as a whole.  No special tokens are added; their strings
    inside a text are treated as the library does by default.
    """

    def __init__(self, path: str, by_word: bool = False, capacity: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word, self.capacity, self.known = by_word, capacity, {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return [np.frombuffer(ids, ID) for ids in self._encode_all(texts.to_pylist())]
        # Cut at ASCII white space only, where no token can reach across.
        words = pc.ascii_split_whitespace(texts)
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        places = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = list(filterfalse(self.known.__contains__, distinct))
        self.known.update(zip(new, self._encode_all([w.decode() for w in new])))
        found = list(map(self.known.__getitem__, distinct))
        if len(self.known) > self.capacity:
            for word in new:
                del self.known[word]
        # The ids of the distinct words are laid out once, and each text picks its own.
        bounds = np.cumsum([0, *map(len, found)]) // ID.itemsize
        pool = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), ID)))
        picked = pool.take(places.indices)
        return np.split(picked.values.to_numpy(), picked.offsets.to_numpy()[ends[:-1]])


_encoders: dict[tuple, TextEncoder] = {}


def text_encoder(path: str, by_word: bool = False) -> TextEncoder:
    """One encoder per vocabulary and Python worker, so its words stay known between tasks."""
    if (path, by_word) not in _encoders:
        _encoders[path, by_word] = TextEncoder(path, by_word)
    return _encoders[path, by_word]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Tokenizing many texts with the tokenizers library.

The supported tokenizers never join characters across the start of white space
or the end of a run of letters. So texts are cut there, but not inside an added
token such as <|endoftext|>, and each distinct piece goes through the library
once; the ids are then laid out with NumPy.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces remembered by one worker; the memory is emptied when it is full.
REMEMBERED = 1_000_000
#: Characters that are encoded at a time.
ENCODED_CHARS = 8_000_000
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_NO_LETTER = np.arange(256) < 128
_NO_LETTER &= ~_LETTER


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition (JSON text) of a tokenizer in ``folder``, by default TOKENIZER_DIR's."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts as the tokenizer would one by one, adding no special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in added) or b"(?!)", re.IGNORECASE)
        self.known: dict[str, bytes] = {}

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in pieces if x not in self.known]
        for k in range(0, len(new), 10_000):
            part = new[k : k + 10_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ends = [0, *accumulate(map(len, ids))]
            flat = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
            self.known.update((x, flat[4 * i : 4 * j]) for x, i, j in zip(part, ends, ends[1:]))
        return [self.known[x] for x in pieces]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and where each text's begin (and the last end)."""
        texts = pa.array([t or "" for t in texts], pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        if offsets[-1] == 0:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
        blank = _BLANK[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = blank[1:] & ~blank[:-1]
        odd = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
        if len(odd):  # a blank of more than one byte may stand before another
            begins[np.minimum(odd + 2, len(data))] = begins[np.minimum(odd + 3, len(data))] = False
        begins[1:-1] |= _LETTER[data[:-1]] & _NO_LETTER[data[1:]]
        for token in self.added.finditer(data):
            begins[token.start() + 1 : token.end()] = False
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), texts.buffers()[2]]).dictionary_encode()
        ids = self._pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        index = pieces.indices.to_numpy()
        ends = np.cumsum(sizes[index])
        place = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[index] - ends + sizes[index], sizes[index])
        return np.frombuffer(b"".join(ids), "<u4")[place], np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition."""
    return TextEncoder(definition)


"""Words and word shingles of many texts at once, as NumPy arrays.

A word is a run of letters and digits of the lower-cased text. Texts are
processed in slices of bounded size, so memory follows the slice (or the
longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SLICE_CHARS = 500_000
_CODE_POINTS = 0x110000


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``limit`` characters, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


@lru_cache(maxsize=None)
def char_class(kind: str) -> np.ndarray:
    """For each code point, whether ``str.<kind>()`` holds, e.g. ``isalpha``."""
    test = getattr(str, kind)
    return np.fromiter((test(chr(i)) for i in range(_CODE_POINTS)), bool, _CODE_POINTS)


@lru_cache(maxsize=None)
def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, n, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, one after another.

    ``codes`` holds the code points of all words without what lies between
    them, ``starts`` and ``lengths`` each word's place there, and ``bounds``
    each text's first word (one more entry closes the last text).
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], kind: str = "isalnum") -> Words:
        lowered = [(t or "").lower() for t in texts]
        codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
        inside = char_class(kind)[codes]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, lengths = edges[::2], edges[1::2] - edges[::2]
        text_ends = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
        bounds = np.concatenate([[0], np.searchsorted(first, text_ends)])
        return cls(codes[inside], np.cumsum(lengths) - lengths, lengths, bounds)

    def positions(self) -> np.ndarray:
        """Each character's place in its word."""
        return np.arange(len(self.codes)) - np.repeat(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        factors = _multipliers(4096, 1)[self.positions() & 4095]
        return mix(np.add.reduceat((self.codes + np.uint64(1)) * factors, self.starts))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A shingle is ``size`` words in a row; a text with fewer words is one
    shingle, a text without words has none.
    """
    hashes, bounds = words.hashes(), words.bounds
    counts = np.diff(bounds)
    factors = _multipliers(size, 2)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    windows = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        windows += padded[k : k + len(hashes)] * factors[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        start = bounds[i]
        windows[start] = (hashes[start : bounds[i + 1]] * factors[: counts[i]]).sum(dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - bounds[owner]
    full = place < np.maximum(counts - size + 1, 1)[owner]
    windows, owner = mix(windows[full]), owner[full]
    order = np.lexsort((windows, owner))
    windows, owner = windows[order], owner[order]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])
    windows, owner = windows[new], owner[new]
    return windows, np.searchsorted(owner, np.arange(len(counts) + 1))

"""Whole texts as numpy arrays: words, lines and hashes of any stretch of bytes.

An Arrow column of texts is one buffer of UTF-8 bytes.  ``blocks`` walks that
buffer in pieces of half a megabyte that hold whole texts, so that the work on
a batch needs bounded memory and no Python object for each word.

Hashes are polynomials modulo 2**64 over random values of the bytes.  With the
sums over all prefixes of a block, the hash of any stretch of it is one
subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


EXACT, FOLDED = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the sizes that come again."""
    return _powers(base, max(BLOCK_BYTES + 1, 1 << int(n - 1).bit_length()))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with all bits spread, so that their order is random."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Block:
    """Some whole texts: rows ``first`` and on of their batch, ``bounds`` in ``data``."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray = EXACT) -> np.ndarray:
        terms = values[self.data] * powers(BASE, max(1, len(self.data)))[:len(self.data)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * powers(BASE_INVERSE, len(self.data) + 1)[start]

    def words(self, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and its first word's number for each text.

        A word is a longest run of bytes for which ``gap`` is false.
        """
        inside = ~gap[self.data]
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        before[edges] = False
        start = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        after[edges - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        return start, end, np.searchsorted(start, self.bounds)

    def text_of(self, first: np.ndarray) -> np.ndarray:
        """The text's number in this block for each item, from each text's first item."""
        return np.repeat(np.arange(len(self)), np.diff(first))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks; a null is an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield Block(at, raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def runs_of(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, from the words' hashes."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + mixed(word_hashes[k:k + n])
    return mixed(out)

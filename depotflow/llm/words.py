"""Vectorised word and shingle hashing over Arrow text columns.

Texts stay in Arrow's byte buffers: word bounds and 64-bit word hashes come from a few numpy passes over a
block of texts, with no Python object per word. All of it runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: ASCII white space, 0x20 and 0x09-0x0D.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but letters and digits.
NON_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are processed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

SHINGLE = 5
_RATIO = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
                   np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising steps of the public SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block(NamedTuple):
    """Consecutive texts of a batch: rows first to last-1, their bytes, and each text's start in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (without nulls) into blocks of about ``limit`` bytes."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], kind, rows + 1, column.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, rows)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a block: hash, first byte, byte after the last; text k has words bounds[k] to bounds[k+1]-1."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordHasher:
    """Finds and hashes the lower-cased words of a block. Keeps its tables of powers between blocks."""

    def __init__(self, breaks: np.ndarray = SPACES):
        self.breaks = breaks
        self.up = self.down = self.sums = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.up) < size:
            size = 1 << size.bit_length()  # the tables follow the blocks that a task really reads
            for name, ratio in (("up", _RATIO), ("down", pow(_RATIO, -1, 1 << 64))):
                powers = np.full(size, ratio, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))

    def spans(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        size = len(block.data)
        inside = ~self.breaks[block.data]
        fresh = np.ones(size + 1, bool)  # a word can start here: after a break, or where a text starts
        np.logical_not(inside, out=fresh[1:])
        edges = block.offsets
        fresh[edges] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        over = np.ones(size + 1, bool)  # a word can end before here
        np.logical_not(inside, out=over[:-1])
        over[edges] = True
        return starts, np.flatnonzero(inside & over[1:]) + 1

    def words(self, block: Block) -> Words:
        size = len(block.data)
        self._grow(size + 1)
        starts, ends = self.spans(block)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum((LOWER[block.data].astype(np.uint64) + np.uint64(1)) * self.down[:size], out=self.sums[1:])
        return Words(self.spans_hash(starts, ends), starts, ends, np.searchsorted(starts, block.offsets))

    def spans_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of other stretches of the block that ``words`` saw last."""
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts])


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each text's set of hashed five-word shingles, sorted; with fewer words, the whole sequence as one."""
    h, bounds = words.hashes, words.bounds
    if len(h) >= SHINGLE:
        runs = sum(h[j:len(h) - SHINGLE + 1 + j] * _PLACES[j] for j in range(SHINGLE))
        runs = mix(runs)
    else:
        runs = h[:0]
    for k in range(len(bounds) - 1):
        a, b = bounds[k], bounds[k + 1]
        if b - a >= SHINGLE:
            found = np.sort(runs[a:b - SHINGLE + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix((h[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64))
        else:
            yield h[:0]


def text_sets(column: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The shingle set of every text of a column, in order. Small blocks keep the arrays of a task to some 10 MB."""
    for block in blocks(column, BLOCK_BYTES // 8):
        yield from shingle_sets(hasher.words(block))

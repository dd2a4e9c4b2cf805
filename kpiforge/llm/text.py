"""Vectorised views of text columns: blocks of bytes, words with their places, and 64-bit word hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with the letters A-Z lowered.  Everything works on the Arrow buffers of a
column, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the step and of its inverse; those of longer blocks are made anew, so that none stay in memory."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, BLOCK_BYTES + 1)
    made = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, x, np.uint64))]) for x in (_STEP, _STEP_INVERSE))
    if size == BLOCK_BYTES + 1:
        _powers = made
    return made


class Words(NamedTuple):
    """Words of consecutive documents: hash, first byte, end byte; ``first[d]:first[d + 1]`` are those of document d."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, or of all of a shorter one."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _powers_to(len(self.sums))[1][self.starts])


def byte_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``block_bytes``: (first row, bytes, offsets).

    A null text counts as empty; a text longer than the block makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts in one block; a word never spans two texts."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    inner = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inner.copy()
    begins[1:] &= ~inner[:-1] | edge[1:n]
    closes = inner.copy()
    closes[:-1] &= ~inner[1:] | edge[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    powers, inverses = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), sums)


def in_fold(doc_id: Column, folds: int) -> Column:
    """True for the rows that learning must not see: CRC-32 of the id as text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))

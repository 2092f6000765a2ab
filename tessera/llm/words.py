"""Hashed words of whole Arrow text columns, computed with numpy over the raw UTF-8 bytes.

A word is a run of bytes outside a set of gap bytes; A-Z count as a-z. Equal words have
equal 64-bit hashes. Texts are taken in slices of about a megabyte, so working memory
follows the longest single text, never the size of a batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Gaps that leave only letters: every ASCII byte that is not a letter.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_EXACT_VALUES = _BYTE_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        # Functions travel to tasks with this table, so it stays small where texts are.
        size = max(n, 2 * SLICE_BYTES if n > 4096 else 4096)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = (x ^ np.uint64(salt)) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def rolling(data: np.ndarray):
    """A function that hashes ``data[start:end]`` for arrays of starts and ends."""
    forth, back = _powers_upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUES[data] * forth[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def squeezed(text: Column) -> Column:
    """Whole texts in compressed form, for a shuffle that is mostly text."""

    @F.arrow_udf("binary")
    def squeeze(column: pa.Array) -> pa.Array:
        data, offsets = text_bytes(column)
        return pa.array([zlib.compress(data[a:b], 1) for a, b in zip(offsets, offsets[1:])], pa.binary())

    return squeeze(text)


def expanded(column: pa.Array) -> pa.Array:
    """The texts of a ``squeezed`` column."""
    return pa.array([zlib.decompress(text) for text in column.to_pylist()], pa.large_binary()).view(pa.large_string())


@dataclass
class Words:
    """The words of texts ``first`` to ``last`` of a batch; ``bounds`` cuts them by text
    as ``cuts`` does the bytes ``data``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray
    _sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        inverse = _powers_upto(len(self.data) + 1)[1]
        return mix((self._sums[ends] - self._sums[self.starts]) * inverse[self.starts] + (ends - self.starts).astype(np.uint64))


def words(column: pa.Array, gaps: bytes = SPACES) -> Iterator[Words]:
    """The words of every text of ``column``, in slices of consecutive texts."""
    data, offsets = text_bytes(column)
    is_gap = np.zeros(256, bool)
    is_gap[list(gaps)] = True
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, n)
        part, cuts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = ~is_gap[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = ~inside[:-1]
        edge[cuts] = True
        starts = np.flatnonzero(inside & edge[:-1])
        edge[1:-1] = ~inside[1:]
        edge[cuts] = True
        ends = np.flatnonzero(inside & edge[1:]) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _powers_upto(len(part) + 1)[0][: len(part)], out=sums[1:])
        yield Words(first, last, part, starts, ends, np.searchsorted(starts, cuts), cuts, sums)
        first = last


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and their bounds by text.

    A text with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    cuts = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(cuts[-1]) - cuts[text] + bounds[text]
    length = np.minimum(counts[text], size)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = np.where(k < length, (out * np.uint64(_BASE)) ^ (out >> np.uint64(31)), out) + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(out), cuts

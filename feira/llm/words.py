"""Words of whole texts as numpy arrays: found, counted and hashed on the UTF-8 bytes of Arrow batches.

A word is a longest run of bytes other than the space and the controls 9 to 13, which are never part of
a multi-byte character.  All functions work on whole texts; a chunk only bounds how many texts are
looked at together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 21
# Texts whose words are looked at together; arrays over their bytes take up to some hundred times as much memory.
WORDS_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Tabulation hashing: a random 64-bit number for each byte value at each of 64 places in a word; longer
# words weight every further run of 64 bytes by another power of an odd number.
_PLACES = 64
_TABLE = np.random.default_rng(20240229).integers(0, 2**64, (_PLACES, 256), np.uint64)
_TABLE[:, _IS_SPACE] = 0
_TABLE = _TABLE.reshape(-1)
_LONG = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCA5A826395121157)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts, one after the other.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        first = int(self.starts[0])
        data, starts = self.data[first:], self.starts - first
        lengths = np.diff(starts, append=len(data))
        place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
        values = _TABLE[((place & (_PLACES - 1)) << 8) | data]
        if int((self.ends - self.starts).max()) > _PLACES:
            block = place // _PLACES
            powers = np.cumprod(np.full(int(block.max()) + 1, _LONG)) * _STEP_BACK
            values *= np.where(block > 0, powers[block], np.uint64(1))
        return mix(np.add.reduceat(values, starts))


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a longer text stays whole."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``, lower-casing A to Z if asked."""
    base, data = offsets[0], data[offsets[0] : offsets[-1]]
    if lower:
        data = _LOWER[data]
    inner = (offsets - base)[(offsets > base) & (offsets < offsets[-1])]
    inside = ~_IS_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets - base))


def batch_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for chunks of a string column."""
    data, offsets = texts(column)
    for start, stop in chunks(offsets, WORDS_BYTES):
        yield start, stop, find_words(data, offsets[start : stop + 1], lower)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, in constant time each; windows may cross texts."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(n, _STEP))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    back = np.cumprod(np.full(n - size + 1, _STEP_BACK))
    return mix((sums[size:] - sums[: n - size + 1]) * back)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word hashes in each ``starts[i]:ends[i]``; equals :func:`window_hashes` for equal words."""
    powers = np.cumprod(np.full(len(hashes), _STEP))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    back = np.cumprod(np.full(len(hashes), _STEP_BACK))
    return mix((sums[ends] - sums[starts]) * back[starts])


def texts_of_spans(window_bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions where a window of ``size`` words lies within one text, given the texts' word bounds."""
    counts = np.diff(window_bounds)
    whole = np.maximum(counts - size + 1, 0)
    first = np.repeat(window_bounds[:-1], whole)
    within = np.arange(int(whole.sum())) - np.repeat(np.cumsum(whole) - whole, whole)
    return first + within


def take_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all ranges ``starts[i]:starts[i] + lengths[i]``, one after the other."""
    after = np.cumsum(lengths)
    return np.arange(after[-1] if len(after) else 0) + np.repeat(starts - after + lengths, lengths)


class Numbering(dict):
    """A dict that numbers new keys in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number

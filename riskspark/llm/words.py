"""Hashes of the words and word windows of many texts at once, on numpy arrays.

All work is on the UTF-8 bytes of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What separates words: white space only, or all of ASCII but letters and digits.
SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
# Words hashed in one go; bounds the size of the numpy arrays.
BLOCK_BYTES = 1 << 20

# Text handled at once inside a task.
CHUNK_BYTES = 1 << 19

_CODES = np.random.default_rng(2024).integers(1, 2**64 - 1, 256, np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes in ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            stop = int(np.searchsorted(ends, ends[at] - sizes[at] + limit, "right"))
            stop = max(stop, at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


@dataclass
class Words:
    """Words of a batch: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return _hashed(self.data, self.starts, self.ends, self.codes)

    def heads(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word."""
        return _hashed(self.data, self.starts, np.minimum(self.starts + size, self.ends), self.codes)


def split_words(texts: pa.Array, lower: bool = False, separators: bytes = SPACES) -> Words:
    """Find the words of each text, runs free of ``separators``; a null text has none.

    ``lower`` hashes A-Z like a-z.
    """
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separates[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1 + edges]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    stops[last] = inside[1 + last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets),
                 _LOWER_CODES if lower else _CODES)


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    # The byte after a word separates it from the next one, so it can hold the space.
    inner = np.flatnonzero(text[1:] == text[:-1])
    data, used = np.append(words.data, np.uint8(0)), np.zeros(len(words.data) + 2, np.int8)
    data[ends[inner]] = 32
    stops = ends.copy()
    stops[inner] += 1
    used[starts] += 1
    used[stops] -= 1
    used = np.cumsum(used[:-1], dtype=np.int8).view(bool)
    offsets = np.concatenate([[0], np.cumsum(used)])[words.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(data[used])])


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from running sums over the bytes of a block."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[stop - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        s, e = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[e] - sums[s]) * _power_table(pow(_BASE, -1, 2**64), size + 1)[s]
        at = stop
    return mixed(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, by doubling the run length."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    factor = lambda n: np.uint64(pow(0xD1342543DE82EF95, n, 2**64))
    run, length = words, 1
    for bit in bin(size)[3:]:
        run, length = run[:len(run) - length] * factor(length) + run[length:], 2 * length
        if bit == "1":
            run, length = run[:-1] * factor(1) + words[length:], length + 1
    return mixed(run)

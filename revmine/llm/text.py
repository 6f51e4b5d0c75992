"""Vectorised text helpers that run inside tasks on Arrow batches.

Words are maximal runs of bytes other than space and ``\\t\\n\\v\\f\\r``; upper
case A-Z counts as lower case. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # hashing a block takes some 40 times its size, in every task


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES[65:91] = _CODES[97:123]
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept up to one block's length."""
    kept = _POWERS.get(int(base))
    if kept is not None and len(kept) >= n:
        return kept[:n]
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    made = np.cumprod(steps, dtype=np.uint64)
    if n <= BLOCK_BYTES + 1:
        _POWERS[int(base)] = made
    return made


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]] if len(offsets) else flat[:0], offsets - (offsets[0] if len(offsets) else 0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 16 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts stay near ``most_bytes`` (one long text may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about one block that never cut a word."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + BLOCK_BYTES, n)
        if hi < n:
            start = offsets[np.searchsorted(offsets, hi, side="right") - 1]
            if start > lo:
                hi = int(start)
            else:
                gaps = np.flatnonzero(SPACES[data[lo:hi]])
                if len(gaps):
                    hi = lo + int(gaps[-1]) + 1
                else:
                    end = int(offsets[np.searchsorted(offsets, hi)])
                    rest = np.flatnonzero(SPACES[data[hi:end]])
                    hi = hi + int(rest[0]) if len(rest) else end
        yield lo, hi
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the words' 64-bit hashes, their first bytes' positions in ``data``,
    and each text's offsets into both.
    """
    hashes, places = [], []
    with np.errstate(over="ignore"):
        for lo, hi in _blocks(data, offsets):
            chunk = data[lo:hi]
            word = ~SPACES[chunk]
            edge = np.zeros(hi - lo + 1, dtype=bool)
            edge[offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, side="right")] - lo] = True
            edge[0] = edge[-1] = True
            before = np.concatenate(([True], ~word[:-1]))
            after = np.concatenate((~word[1:], [True]))
            starts = np.flatnonzero(word & (edge[:-1] | before))
            ends = np.flatnonzero(word & (edge[1:] | after)) + 1
            total = np.zeros(hi - lo + 1, dtype=np.uint64)
            np.cumsum(_CODES[chunk] * powers(_BASE, hi - lo), out=total[1:])
            hashes.append(mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, hi - lo)[starts]))
            places.append(starts + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    place = np.concatenate(places)
    return np.concatenate(hashes), place, np.searchsorted(place, offsets)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring hashes (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            total = total * _BASE + words[i:i + n]
    return mix(total)

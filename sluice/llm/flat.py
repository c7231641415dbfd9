"""Whole Arrow batches of texts as flat numpy arrays.

A text column is one byte array plus offsets; splitting, hashing and counting then
run over all texts of a batch at once instead of text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; longer single texts are still taken whole.
CHUNK_BYTES = 1_000_000

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(sizes: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``most``; each has one row at least."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def chunks(batch: pa.RecordBatch, text: str = "text", most: int = CHUNK_BYTES):
    """Slices of a batch with their text bytes and offsets."""
    data, at = text_bytes(batch.column(text))
    for a, b in slices(np.diff(at), most):
        yield batch.slice(a, b - a), data[at[a] : at[b]], at[a : b + 1] - at[a]


def byte_table(codes) -> np.ndarray:
    """A 256-entry truth table of the given byte values."""
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: Bytes of a word where words end at ASCII white space.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
#: ASCII upper case to lower case, all else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (n + 1)."""
    mask = inside[data]
    first = mask.copy()
    first[1:] &= ~mask[:-1]
    bounds = at[:-1][at[:-1] < at[1:]]
    first[bounds] = mask[bounds]
    last = mask.copy()
    last[:-1] &= ~mask[1:]
    stops = at[1:][at[:-1] < at[1:]] - 1
    last[stops] = mask[stops]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def _power(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        with np.errstate(over="ignore"):
            table = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n, CHUNK_BYTES), base, np.uint64)]))
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, so that similar words get unrelated hashes.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def prefix_sums(data: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """Sums from which the hash of any byte range follows; one more entry than bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold][data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges get equal hashes wherever they are."""
    inverse = _power(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each row, and their n + 1 offsets.

    A row with fewer words, but not none, gives its whole sequence as one run.
    """
    n = np.diff(at)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    out_at = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(n)), counts)
    first = at[:-1][row] + (np.arange(out_at[-1]) - out_at[:-1][row])
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = n[row] < size
    for k in range(size):
        word = padded[first + k]
        if short.any():
            word = np.where(short & (k >= n[row]), np.uint64(k + 1), word)
        total = total * np.uint64(_BASE) + word
    return mix(total), out_at

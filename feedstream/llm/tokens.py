"""Token hashes of whole Arrow text columns, computed with array operations.

A token is a run of bytes of one class.  Its hash is a polynomial over its bytes,
taken from running sums, so the cost doesn't depend on how many tokens there are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; only a longer token takes more.
WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words are all that lies between white space.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters and digits form one kind of token, punctuation another.
WORDS_AND_MARKS = np.where([b >= 0x80 or chr(b).isalnum() for b in range(256)], SPACED, SPACED * 2).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits; a one-to-one function."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    """A value for each byte; A-Z have those of a-z."""
    lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
    return mix(lower + np.uint64(1))


_LETTERS = _letters()
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        table = np.ones((2, n), np.uint64)
        table[0, 1:], table[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def hash_tokens(column: pa.Array, classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, in order, and for each text the index of its
    first token, with the number of tokens at the end.  A-Z count as a-z; a null
    text has no tokens."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        while end < len(data) and classes[data[end]]:
            end += 1
        part = data[at:end]
        kind = classes[part]
        new = np.empty(len(part), bool)
        new[0], new[1:] = True, kind[1:] != kind[:-1]
        first, last = np.searchsorted(offsets, (at, end))
        new[offsets[first:last] - at] = True
        edges = np.flatnonzero(new)
        token = kind[edges] > 0
        begin, stop = edges[token], np.append(edges[1:], len(part))[token]
        powers = _power_table(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * powers[0, : len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * powers[1, begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def release_memory() -> None:
    """Gives free memory back to the system.  Spark keeps a task's Python process for later
    tasks, where it would only be in the way."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def texts_at_a_time(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, or one row if it is
    larger, so that a task's memory doesn't depend on the length of texts."""
    try:
        for batch in batches:
            per_row = max(1, batch.nbytes // max(1, batch.num_rows))
            step = max(1, size // per_row)
            for i in range(0, batch.num_rows, step):
                yield batch.slice(i, step)
    finally:
        release_memory()

"""Words of many texts as 64-bit hashes, computed with numpy.

A word is a longest run of bytes that are no separators. Its hash is a
polynomial over the bytes, taken from running sums, so that all words of a
megabyte of text are hashed in a few array operations.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(separators: bytes, fold: bool) -> np.ndarray:
    """A number for each byte value, 0 for separators; with ``fold``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


BLANKS = b"\t\n\v\f\r "
SPACED = _table(BLANKS, fold=False)
SPACED_FOLDED = _table(BLANKS, fold=True)
# Words of digits, letters and everything beyond ASCII.
ALNUM_FOLDED = _table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold=True)
# Scripts written without blanks between words: first and last character, and the characters of a term.
_UNSPACED = ((0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x1950, 0x1AAF, 4), (0xA980, 0xA9FF, 4), (0xAA60, 0xAA7F, 4),
             (0x2E80, 0x2FDF, 2), (0x3005, 0x312F, 2), (0x3190, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0xFF66, 0xFF9F, 2), (0x1AFF0, 0x1B2FF, 2), (0x20000, 0x3FFFF, 2))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE + 4096), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values; equal runs have equal hashes."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    if width <= 12:
        for k, factor in enumerate(powers(BASE, width)):
            out += values[k:k + n] * factor
        return mix(out)
    # Longer windows: differences of running sums, in pieces so that powers stay short.
    for start in range(0, n, SLICE):
        part = values[start:start + SLICE + width - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * powers(BASE, len(part)), dtype=np.uint64)])
        m = len(part) - width + 1
        out[start:start + m] = (sums[width:width + m] - sums[:m]) * powers(INVERSE, m)
    return mix(out)


def hash_words(data: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, and where each starts and ends in it."""
    found, start = [], 0
    while start < len(data):
        end = min(len(data), start + SLICE)
        while end < len(data) and table[data[end]]:
            end += 1
        values = table[np.frombuffer(data, dtype=np.uint8, count=end - start, offset=start)]
        inside = np.zeros(len(values) + 2, dtype=np.int8)
        inside[1:-1] = values != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])
        found.append((hashes, starts + start, ends + start))
        start = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


@cache
def _kinds() -> np.ndarray:
    """For each character 0 if it separates, 1 if it belongs to words, else the characters of a term of its script."""
    categories = [unicodedata.category(chr(point)) for point in range(0x40000)]
    kinds = np.array([1 if x[0] in "LMN" else 2 if x == "So" else 0 for x in categories], dtype=np.uint8)
    for first, last, width in _UNSPACED:
        part = kinds[first:last + 1]
        part[part > 0] = width
    return kinds


def hash_terms(text: str) -> np.ndarray:
    """Hashes of the terms of a text in any script, in lower case and in order.

    A term is a whole word of letters, marks and digits. Runs of symbols, and of
    scripts without blanks between words, give overlapping terms of a few characters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _kinds()[np.minimum(points, 0x3FFFF)]
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(points):
        end = min(len(points), start + SLICE)
        while end < len(points) and kinds[end] and kinds[end] == kinds[end - 1]:
            end += 1
        kind, values = kinds[start:end], mix(points[start:end].astype(np.uint64) + np.uint64(1))
        edges = np.concatenate([[0], np.flatnonzero(np.diff(kind)) + 1, [len(kind)]])
        full = kind[edges[:-1]] > 0
        first, last = edges[:-1][full], edges[1:][full]
        width = np.where(kind[first] == 1, last - first, kind[first])
        n = np.maximum(1, last - first - width + 1)
        starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        ends = np.minimum(starts + np.repeat(width, n), np.repeat(last, n))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
        found.append(mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]))
        start = end
    return np.concatenate(found)


def hash_texts(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and offsets: text i has the words from offsets[i] to offsets[i + 1]."""
    hashes, starts, _ = hash_words(b"\n".join(texts), table)
    ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose texts hold up to ``size`` bytes together, so that a task needs little memory.

    A longer text is a part of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop

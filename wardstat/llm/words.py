"""Hashed words and word shingles of whole Arrow batches in numpy.

Words are maximal runs of bytes other than space and ``\\t\\n\\v\\f\\r``;
A-Z count as a-z.  A word's hash is a polynomial over its bytes modulo 2**64,
mixed at the end, so equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_VALUE = np.where(_SPACE, np.uint64(0), mix(_LOWER + _BASE))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _windows(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about a megabyte that end behind a space or at the end."""
    low = 0
    while low < len(data):
        high = min(low + _WINDOW, len(data))
        while high < len(data) and not _SPACE[data[high - 1]]:
            spaces = np.flatnonzero(_SPACE[data[high:high + _WINDOW]])
            high = high + int(spaces[0]) + 1 if len(spaces) else min(high + _WINDOW, len(data))
        yield low, high
        low = high


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per row the bounds of its words."""
    data, offsets = utf8(texts)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in _windows(data):
        part = data[low:high]
        word = ~_SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        rows = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        first[rows] = word[rows]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        sizes = np.diff(np.append(at, len(part)))
        place = np.arange(at[0], len(part)) - np.repeat(at, sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
        sums = np.add.reduceat(_VALUE[part[at[0]:]] * powers[place], at - at[0])
        starts.append(at + low)
        hashes.append(mix(sums))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words, an empty or a null one has none."""
    words, bounds = word_hashes(texts)

    def chained(parts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(parts[0]), np.uint64)
        for part in parts:
            total = mix(total * _BASE + part)
        return total

    count = max(0, len(words) - width + 1)
    runs = chained([words[i:i + count] for i in range(width)])
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= width:
            yield np.unique(runs[low:high - width + 1])
        elif high > low:
            yield chained([words[i:i + 1] for i in range(low, high)])
        else:
            yield np.zeros(0, np.uint64)

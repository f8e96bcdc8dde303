"""Words, their hashes and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled as UTF-8 bytes, whole Arrow columns at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Words of adjacent texts: byte bounds, hash and the number of the text each lies in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    counts: np.ndarray  # words per text


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(batches, column: str = "text", limit: int = 1 << 20, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of at most ``limit`` bytes of text and ``rows`` rows; a longer text gets its own block."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = int(np.searchsorted(ends, done + limit, side="right"))
            last = min(max(last, first + 1), first + rows)
            yield batch.slice(first, last - first)
            first = last


def word_pieces(starts: np.ndarray, ends: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of words that cover about ``limit`` bytes each, so that work on single bytes takes bounded memory."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + limit, side="right")))
        yield first, last
        first = last


def split_words(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Every word of a string column; ``lower`` folds A-Z before hashing, ``letters`` also splits at ASCII punctuation and folds À-Þ."""
    data, bounds = text_bytes(column)
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    if letters:
        blank[[c for c in range(128) if not chr(c).isalnum()]] = True
        capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
        data = data.copy()
        data[1:][capital] += 32
    inside = ~blank[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | opens[1:-1]
    last[:-1] &= ~inside[1:] | opens[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, starts, side="right") - 1
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    powers = np.full(int((ends - starts).max(initial=1)), 0xF1357AEA2E62A9C5, np.uint64)
    powers[0] = 1
    powers, hashes = np.multiply.accumulate(powers), np.empty(len(starts), np.uint64)
    for first, last in word_pieces(starts, ends):
        lengths = (ends - starts)[first:last]
        begins = np.cumsum(lengths) - lengths
        own = slice(starts[first], ends[last - 1])
        place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        hashes[first:last] = mix(np.add.reduceat(values[data[own][inside[own]]] * powers[place], begins))
    return Words(data, starts, ends, hashes, text, np.bincount(text, minlength=len(bounds) - 1))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` consecutive words from each word on, and whether they lie in one text."""
    n = max(0, len(words.hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        total += words.hashes[k : k + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % 2**64
    return mix(total), words.text[:n] == words.text[size - 1 : size - 1 + n]

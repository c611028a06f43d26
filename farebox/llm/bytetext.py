"""Words, shingles and hashes computed with numpy over the UTF-8 bytes of Arrow string columns.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Words never cross from one row to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are worked on in runs of about this many text bytes, which bounds a task's memory.
RUN_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """The first `count` of a fixed sequence of scrambled odd 64-bit multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(40))) | np.uint64(1)


#: A byte's value in a word's hash, with A-Z folded to a-z.
LOWER = mix(np.arange(1, 257, dtype=np.uint64))
LOWER[IS_SPACE] = 0
LOWER[ord("A") : ord("Z") + 1] = LOWER[ord("a") : ord("z") + 1]

#: The same, with ASCII punctuation after a word ignored and accented Latin capitals folded too.
LETTERS = LOWER.copy()
LETTERS[0x80:0xA0] = LOWER[0xA0:0xC0]
LETTERS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0


class Words(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows; null texts are empty.

    A run ends with the row that brings it to `limit` bytes, so a longer text is never cut.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit)))
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = LOWER) -> Words:
    """Find every word with a 64-bit hash of its bytes' values."""
    solid = ~IS_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[firsts], stops[lasts] = solid[firsts], solid[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if not len(start):
        return Words(start, start, start, np.zeros(0, np.uint64))
    span = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, span)
    terms = values[data[start[0] :]]
    terms *= odd_numbers(int(span.max()), 1)[place]
    hashes = mix(np.add.reduceat(terms, start - start[0]))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def shingles(found: Words, rows: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words; a row with fewer words gives its whole sequence as one.

    Returns the shingles' rows in ascending order and their hashes, repeats included.
    """
    factors = odd_numbers(size, 2)
    total = max(0, len(found.hash) - size + 1)
    value = np.zeros(total, np.uint64)
    for place in range(size):
        value += found.hash[place : place + total] * factors[place]
    whole = found.row[:total] == found.row[size - 1 :][:total] if total else np.zeros(0, bool)
    row, value = found.row[:total][whole], mix(value[whole])
    counts = np.bincount(found.row, minlength=rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(found.row, short)
        sums = np.full(len(short), 0, np.uint64)
        for place in range(size - 1):
            inside = place < counts[short]
            sums[inside] += found.hash[first[inside] + place] * factors[place]
        row = np.concatenate([row, short])
        value = np.concatenate([value, mix(sums + counts[short].astype(np.uint64))])
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    return row, value


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated values within each row; values come out ascending per row."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]

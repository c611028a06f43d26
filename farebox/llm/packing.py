"""Pack texts into training sequences of several permitted lengths by best fit.

Lengths are UTF-8 bytes, one more for the end mark after each piece. Longest
pieces go first, each into the open sequence it fills best. If none has room, a
sequence is opened of the length that costs least per byte of what it can still get:
its own length, or all pieces not yet placed if they are less. At the end every
sequence shrinks to the shortest permitted length that holds its contents.

Every task packs its own rows, some megabytes at a time, so nothing is shuffled
and memory stays bounded whatever the number or length of the texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from farebox.llm import bytetext

#: Permitted lengths in bytes with the cost of one sequence: its bytes and a fixed part for each.
SEQUENCE_COSTS = {4096: 4096 + 512, 8192: 8192 + 512, 16384: 16384 + 512}

END_MARK = 1

#: Text bytes that are packed together.
WINDOW_BYTES = 16 << 20


def cut_texts(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows into pieces of at most `longest` bytes between characters: (row, start, end), at least one per row."""
    begins_letter = (data & 0xC0) != 0x80
    pieces = []
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
        while end - start > longest:
            cut = start + longest
            while not begins_letter[cut]:
                cut -= 1
            pieces.append((row, start, cut))
            start = cut
        pieces.append((row, start, end))
    row, start, end = np.array(pieces, np.int64).reshape(-1, 3).T
    return row, start, end


def best_fit(sizes: np.ndarray, costs: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place sizes into sequences: (sequence of each, offset of each, length of each sequence).

    No size may exceed the longest permitted length. Ties go to the earlier piece.
    """
    lengths = sorted(costs)
    waiting = int(sizes.sum())
    rooms: list[tuple[int, int]] = []
    taken: list[int] = []
    opened: list[int] = []
    sequence, offset = np.zeros((2, len(sizes)), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = bisect_left(rooms, (size, -1))
        if found < len(rooms):
            room, number = rooms.pop(found)
        else:
            number, room = len(taken), min(lengths[bisect_left(lengths, size) :], key=lambda x: costs[x] / min(x, waiting))
            taken.append(0)
            opened.append(room)
        sequence[piece], offset[piece] = number, taken[number]
        taken[number] += size
        waiting -= size
        if room > size:
            insort(rooms, (room - size, number))
    return sequence, offset, np.array(lengths)[np.searchsorted(lengths, taken)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    longest = max(SEQUENCE_COSTS) - END_MARK
    next_sequence = TaskContext.get().partitionId() << 36
    for batch in batches:
        for first, data, offsets in bytetext.runs(batch["text"], WINDOW_BYTES):
            row, start, end = cut_texts(data, offsets, longest)
            sequence, offset, length = best_fit(end - start + END_MARK, SEQUENCE_COSTS)
            bounds = pa.py_buffer(np.append(start, len(data)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(next_sequence + sequence),
                    pa.array(length[sequence]),
                    pa.array(offset),
                    batch["doc_id"].slice(first).take(pa.array(row)),
                    pa.array(start - offsets[row]),
                    pa.Array.from_buffers(pa.string(), len(row), [None, bounds, pa.py_buffer(data)]),
                ],
                ["sequence_id", "sequence_length", "offset", "doc_id", "doc_start", "text"],
            )
            next_sequence += len(length)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Return one row per piece of text with its place in a sequence.

    sequence_id, sequence_length and offset say where the piece lies; doc_start is
    its first byte in the document. Each text, an empty or null one too, gives
    at least one piece, and repeated rows are packed once each.
    """
    schema = "sequence_id long, sequence_length long, offset long, doc_id long, doc_start long, text string"
    return docs.select("doc_id", "text").mapInArrow(_pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text packed into training sequences."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

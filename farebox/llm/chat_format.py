"""Format conversations for chat training by columnar byte assembly.

The turns of many conversations are laid out at once: the lengths of all
segments give their places by one running sum, and headers and contents are
copied into one preallocated buffer that becomes the Arrow column.

A turn is written as `<|im_start|>role`, a line break, its text and `<|im_end|>`
with a line break. Wherever a role or text itself holds `<|`, a backslash is put
between, and one more where backslashes already stand there, so that `read_turns`
gets every text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm import bytetext

BEGIN, END = b"<|im_start|>", b"<|im_end|>\n"
TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: A conversation of more text bytes than this is returned in several parts.
PART_BYTES = 8 << 20

SCHEMA = "conv_id long, part int, text string, loss array<struct<start: long, end: long>>"
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), r"<(\\*)\|", r"<\\\1|")


def _escaped_role(column: pa.Array) -> pa.Array:
    column = pc.replace_substring(pc.replace_substring(pc.fill_null(column, ""), "\\", "\\\\"), "\n", "\\n")
    return _escaped(column)


def unescaped(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def unescaped_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescaped(role))


def read_turns(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield each turn's role and text as they were."""
    for match in TURN.finditer(text):
        yield unescaped_role(match[1]), unescaped(match[2])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return next(bytetext.runs(column, 2**62))[1:]


def _assemble(turns: pa.RecordBatch, first_part: int) -> pa.RecordBatch:
    """One row per conversation of turns in order; the first conversation gets the given part number."""
    size = len(turns)
    (roles, role_at), (texts, text_at) = _bytes(_escaped_role(turns["role"])), _bytes(_escaped(turns["text"]))
    lengths = np.empty((size, 5), np.int64)
    lengths[:, 0], lengths[:, 1], lengths[:, 2], lengths[:, 3], lengths[:, 4] = len(BEGIN), np.diff(role_at), 1, np.diff(text_at), len(END)
    ends = np.cumsum(lengths).reshape(size, 5)
    begins = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for segment, mark in ((0, BEGIN), (2, b"\n"), (4, END)):
        out[begins[:, segment, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for segment, data, at in ((1, roles, role_at), (3, texts, text_at)):
        out[np.repeat(begins[:, segment] - at[:-1], lengths[:, segment]) + np.arange(len(data))] = data

    runs = pc.run_end_encode(turns["conv_id"])
    last = runs.run_ends.to_numpy()
    bounds = np.concatenate([[0], ends[last - 1, -1]])
    spoken = pc.fill_null(pc.equal(turns["role"], "assistant"), False).to_numpy(zero_copy_only=False)
    where = np.flatnonzero(spoken)
    start = bounds[np.searchsorted(last, where, "right")]
    spans = pa.StructArray.from_arrays([pa.array(begins[where, 3] - start), pa.array(ends[where, 3] - start)], fields=list(_LOSS.value_type))
    counts = np.concatenate([[0], np.cumsum(spoken)[last - 1]]).astype(np.int32)
    parts = np.zeros(len(last), np.int32)
    parts[0] = first_part
    formatted = pa.Array.from_buffers(pa.string(), len(last), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays(
        [runs.values, pa.array(parts), formatted, pa.ListArray.from_arrays(pa.array(counts), spans, type=_LOSS)], ["conv_id", "part", "text", "loss"]
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format turns that arrive in order, holding back the last conversation until it is whole or a part is full."""
    held, written, part = None, None, 0
    for batch in batches:
        for first, _, offsets in bytetext.runs(batch["text"], PART_BYTES):
            turns = batch.slice(first, len(offsets) - 1)
            turns = turns if held is None else pa.concat_batches([held, turns])
            ends = pc.run_end_encode(turns["conv_id"]).run_ends
            whole = ends[-2].as_py() if len(ends) > 1 else 0
            if turns.slice(whole).nbytes >= PART_BYTES:
                whole = len(turns)
            held = turns.slice(whole) if whole < len(turns) else None
            if whole:
                done = _assemble(turns.slice(0, whole), part if written == (turns["conv_id"][0],) else 0)
                written, part = (done["conv_id"][-1],), done["part"][-1].as_py() + 1
                yield done
    if held is not None:
        yield _assemble(held, part if written == (held["conv_id"][0],) else 0)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return conv_id, part, text and loss (byte ranges of the assistant's texts) for turns of conversations.

    Turns are ordered by turn, then role and text, so ties and repeated rows have
    a fixed place. Null roles and texts count as empty, and turns without a
    conv_id form one conversation. Parts of a conversation follow each other
    within a partition; loss ranges count from the start of their part.
    """
    turns = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, SCHEMA)


class _Digest:
    """Running counts and hashes of one conversation, read from its formatted parts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, part: dict) -> None:
        text = part["text"].encode()
        self.formatted_chars += len(part["text"])
        for role, said in read_turns(text):
            self.turns.update(b"%s\n%s\n" % (role, said))
            self.n_turns += 1
        for span in part["loss"]:
            said = unescaped(text[span["start"] : span["end"]])
            self.loss.update(said)
            self.loss_chars += len(said.decode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
        }


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = ("turns_sha256", "loss_sha256")
    current = None
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if part["part"] == 0:
                done += [current.row()] if current else []
                current = _Digest(part["conv_id"])
            current.read(part)
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([(k, pa.string() if k in texts else pa.int64()) for k in done[0]]))
    if current:
        last = current.row()
        yield pa.RecordBatch.from_pylist([last], pa.schema([(k, pa.string() if k in texts else pa.int64()) for k in last]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return counts and digests of their turns and of the text under the loss."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(_digest, schema)

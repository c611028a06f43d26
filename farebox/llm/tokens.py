"""Exact token ids of whole texts, encoding each distinct word of a batch once.

Byte-level BPE splits text before it merges, and never joins characters across
the start of a word's own leading space. So the ids of a text are those of its
pieces, cut before the last white-space character ahead of each word. Texts
with white space beyond ASCII are encoded whole, since its runs may cross a cut.
So are texts that hold one of the tokenizer's added tokens, which it looks for
before it splits.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from farebox.llm.bytetext import IS_SPACE

#: White space of the split pattern besides the ASCII characters that texts are cut at.
WIDE_SPACE = "[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

#: Letters beyond Latin, Greek and Cyrillic. The tokenizer may go by another edition of Unicode than this
#: process, so it splits pieces with them itself.
FOREIGN = "[\u0500-\U0010ffff]"

#: The split pattern of byte-level BPE.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct pieces whose ids a worker keeps between batches; it starts afresh when they are reached.
KEPT_PIECES = 1_000_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """Load a tokenizer file once per process; it encodes on one thread, as Spark runs the tasks side by side."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte: itself, or the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class PieceEncoder:
    """Token ids of many texts at once, as one array with row offsets."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([FOREIGN, *added]))
        self.uncut = re.compile("|".join([WIDE_SPACE, *added]))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _merge(self, part: str) -> list[int]:
        """Ids of one part of a split piece. Pieces that differ in their punctuation only share most parts."""
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = [t.id for t in self.model.tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))]
        return ids

    def _ids(self, piece: str, plain: bool = False) -> list[int]:
        if not plain and self.whole.search(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece[piece[0] == " " :].isalpha():
            return self._merge(piece)
        return [i for part in SPLIT.findall(piece) for i in self._merge(part)]

    def _learn(self, pieces: list[bytes]) -> None:
        plain = not self.whole.search(b"\n".join(pieces).decode())
        got = [self._ids(p.decode(), plain) for p in pieces]
        sizes = np.fromiter(map(len, got), np.int64, len(got))
        flat = np.fromiter((i for ids in got for i in ids), np.uint32, int(sizes.sum()))
        count = len(self.known)
        used = int(self.ends[count - 1]) if count else 0
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(got) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used : used + len(flat)] = flat
        self.ends[count : count + len(got)] = used + np.cumsum(sizes)
        self.known.update(zip(pieces, range(count, count + len(got)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (ids, row offsets into ids) for texts given as bytes and row offsets."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = IS_SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[:-1] = space[:-1] & ~space[1:]
        if self.uncut.search(text := data.tobytes().decode()):
            edges = offsets.tolist()
            for first, last in zip(edges, edges[1:], strict=False):
                if self.uncut.search(data[first:last].tobytes().decode()):
                    cut[first:last] = False
        del text
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        # a row's last white space is not followed by a word of its own
        cut[filled[1:] - 1] = False
        cut[filled] = True
        starts = np.flatnonzero(cut)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        if len(self.known) + len(names) > KEPT_PIECES:
            self._forget()
        if new := [x for x in names if x not in self.known]:
            self._learn(new)
        slot = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]
        begin = np.where(slot > 0, self.ends[slot - 1], 0)
        sizes = self.ends[slot] - begin
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

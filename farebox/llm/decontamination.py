"""Find benchmark passages in training documents, word substitutions included, by spaced-seed hashing.

A seed hashes five of eight successive words and ignores the rest. Wherever two
of thirteen words are replaced, at least one seed inside them stays whole. Seeds
that documents and benchmark share are joined, and around each hit the words
are compared one by one along the same alignment.

The benchmark is worked through in blocks of bounded size, each sent to every
task once, so documents are never shuffled. Case and punctuation after words do
not count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bytetext

#: Places of a seed's words. It misses no placement of two substitutions in thirteen words.
SEEDS = ((0, 1, 3, 6, 7),)

#: A passage counts if so many of WINDOW successive words agree.
WINDOW, AGREEING = 13, 11

#: Items shorter than a window occur as a whole. From this many words on, one of them may be replaced.
REPLACED_FROM = 8

#: Text bytes of the benchmark that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20

HITS_AT_ONCE = 100_000
_TABLE_BITS = 22


def _seeds(found: bytetext.Words, places: tuple[int, ...]) -> np.ndarray:
    """The seed hash at each word whose whole span lies in the row, else 0."""
    span = places[-1] + 1
    total = max(0, len(found.hash) - span + 1)
    value = np.zeros(total, np.uint64)
    for place, factor in zip(places, bytetext.odd_numbers(len(places), 5), strict=True):
        value += found.hash[place : place + total] * factor
    return np.where(found.row[:total] == found.row[span - 1 :][:total], bytetext.mix(value), 0)


class _Block:
    """The words of some benchmark items, and their seeds in ascending order."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks()
        _, data, offsets = next(bytetext.runs(items["text"].combine_chunks(), limit=2**62))
        self.words = bytetext.words(data, offsets, bytetext.LETTERS)
        self.sizes = np.bincount(self.words.row, minlength=len(items))
        self.starts = np.searchsorted(self.words.row, np.arange(len(items)))
        size = self.sizes[self.words.row]
        place = np.arange(len(size)) - self.starts[self.words.row]
        self.long = [self._listed(places, size >= WINDOW) for places in SEEDS]
        # A short item is found by all its words, or by either half of the first eight, as one replaced word spares the other.
        half = REPLACED_FROM // 2
        halves = (size >= REPLACED_FROM) & (size < WINDOW) & (place % half == 0) & (place < REPLACED_FROM)
        self.short = [self._listed(tuple(range(n)), (size == n) & (place == 0)) for n in np.unique(self.sizes) if 0 < n < REPLACED_FROM]
        self.short.append(self._listed(tuple(range(half)), halves))

    def _listed(self, places: tuple[int, ...], wanted: np.ndarray) -> tuple:
        """The seeds that begin at wanted words, ascending, with these words and a table of the seeds' first bits."""
        value = _seeds(self.words, places)
        at = np.flatnonzero((value != 0) & wanted[: len(value)])
        at = at[np.argsort(value[at])]
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[value[at] >> np.uint64(64 - _TABLE_BITS)] = True
        return places, value[at], at, table

    @staticmethod
    def _hits(seeds: list[tuple], found: bytetext.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a document's word and a benchmark word that begin equal seeds, some at a time."""
        for places, known, at, table in seeds:
            if not len(at):
                continue
            value = _seeds(found, places)
            word = np.flatnonzero(table[value >> np.uint64(64 - _TABLE_BITS)] & (value != 0))
            low, high = (np.searchsorted(known, value[word], side) for side in ("left", "right"))
            count = high - low
            ends = np.cumsum(count)
            for begin in range(0, int(ends[-1]) if len(ends) else 0, HITS_AT_ONCE):
                hit = np.arange(begin, min(begin + HITS_AT_ONCE, int(ends[-1])))
                which = np.searchsorted(ends, hit, "right")
                yield word[which], at[low[which] + hit - (ends - count)[which]]

    def _whole(self, found: bytetext.Words) -> Iterator[np.ndarray]:
        """Row, item, first and last word of short items."""
        for word, item_word in self._hits(self.short, found):
            item = self.words.row[item_word]
            size, first = self.sizes[item], word - (item_word - self.starts[item])
            reach = np.arange(WINDOW - 1)
            here, there = first[:, None] + reach, self.starts[item][:, None] + reach
            inside = (reach < size[:, None]) & (here >= 0) & (here < len(found.hash))
            here, there = here.clip(0, len(found.hash) - 1), there.clip(0, len(self.words.hash) - 1)
            equal = inside & (found.row[here] == found.row[word][:, None]) & (found.hash[here] == self.words.hash[there])
            keep = equal.sum(1) >= size - (size >= REPLACED_FROM)
            yield np.stack([found.row[word], item, first, first + size - 1])[:, keep]

    def passages(self, found: bytetext.Words) -> pa.Table:
        """One row per hit whose surroundings agree: row, item and the window's first and last word."""
        out = [np.zeros((4, 0), np.int64), *self._whole(found)]
        for word, item_word in self._hits(self.long, found):
            reach = np.arange(1 - WINDOW, WINDOW + SEEDS[0][-1])
            here, there = word[:, None] + reach, item_word[:, None] + reach
            inside = (here >= 0) & (here < len(found.hash)) & (there >= 0) & (there < len(self.words.hash))
            here, there = here.clip(0, len(found.hash) - 1), there.clip(0, len(self.words.hash) - 1)
            inside &= (found.row[here] == found.row[word][:, None]) & (self.words.row[there] == self.words.row[item_word][:, None])
            equal = np.cumsum(inside & (found.hash[here] == self.words.hash[there]), 1)
            equal = equal[:, WINDOW - 1 :] - np.pad(equal, ((0, 0), (1, 0)))[:, : -WINDOW]
            item = self.words.row[item_word]
            best = equal.argmax(1)
            keep = equal.max(1) >= AGREEING
            first = word + reach[0] + best
            out.append(np.stack([found.row[word], item, first, first + WINDOW - 1])[:, keep])
        row, item, first, last = np.concatenate(out, 1)
        begin = np.searchsorted(found.row, row)
        size = np.searchsorted(found.row, row, "right") - begin
        table = pa.table({"row": row, "item": item, "first": (first - begin).clip(0), "last": np.minimum(last - begin, size - 1)})
        return table.group_by(["row", "item"]).aggregate([("first", "min"), ("last", "max")])


def _search(block: _Block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in bytetext.runs(batch["text"]):
                found = block.passages(bytetext.words(data, offsets, bytetext.LETTERS))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first).take(found["row"].combine_chunks()),
                        block.ids.take(found["item"].combine_chunks()),
                        found["first_min"].combine_chunks(),
                        found["last_max"].combine_chunks(),
                    ],
                    ["doc_id", "item_id", "first_word", "last_word"],
                )

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, item_id, first_word and last_word for every document that holds a passage of an item.

    The words are counted from 0 in the document, from the first to the last
    agreeing window. Texts are searched whole. Items of fewer words than a window
    count where they occur whole, from eight words on with one word replaced; so an
    item of one word is found wherever that word stands. Null and empty texts hold nothing; an item without an id
    is reported with a null one, and repeated rows are reported once each.
    """
    items = benchmark.select("item_id", "text").where(F.char_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = []
    for number in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        rows = block.toArrow()
        if rows.num_rows or not found:
            search = _search(_Block(rows)) if rows.num_rows else lambda batches: iter(())
            found.append(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, last_word long"))
    return reduce(DataFrame.unionAll, found)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)

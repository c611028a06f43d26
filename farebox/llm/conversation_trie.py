"""Prefix trie of conversations: which openings they share, and what reading each opening once would save.

Each distinct sequence of first turns is a node. Subtree totals are passed up by
time-forward processing: nodes are sorted by level, deepest first, and each sends
its totals to its parent through a priority queue, which hands them over when the
parent's turn comes. Subtrees of bounded weight form shards that are worked through
side by side. What their roots send up is summed per parent and enters the next
round, over the few nodes that stand above the shards.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.stored import stored
from farebox.sources.files import filesystem
from farebox.sources.storage import new_run_dir

#: Turns under a shard's root at most. They are counted once per conversation, so a shard has no more nodes than that.
SHARD_TURNS = 4096
#: Messages that a queue keeps in memory.
QUEUE_SIZE = 1 << 16

_IDS_LENGTH = 1 << 16
_TOTALS = "a long, b long, pa long, pb long, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long, top boolean"
_TOTALS_ARROW = pa.schema([(field.split()[0], pa.bool_() if field.endswith("boolean") else pa.int64()) for field in _TOTALS.split(", ")])


class Trie(NamedTuple):
    """nodes: one row per node, keyed by (a, b); endings: the last node (a, b) of every conversation (conv_id)."""

    nodes: DataFrame
    endings: DataFrame


class SpillingQueue:
    """A priority queue of tuples that keeps a bounded number in memory and the rest in sorted files of a folder."""

    def __init__(self, folder: str, size: int):
        self.folder, self.size = folder, size
        self.heap: list[tuple] = []
        self.files: list[tuple] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.size:
            fs, folder = filesystem(self.folder)
            fs.create_dir(folder, recursive=True)
            path = f"{folder}/{uuid4().hex}"
            with fs.open_output_stream(path) as out:
                for message in sorted(self.heap):
                    pickle.dump(message, out)
            self.heap = []
            self._next(self._read(fs, path))

    @staticmethod
    def _read(fs, path: str) -> Iterator[tuple]:
        with fs.open_input_stream(path, buffer_size=1 << 16) as file:
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    break
        fs.delete_file(path)

    def _next(self, messages: Iterator[tuple]) -> None:
        first = next(messages, None)
        if first:
            heapq.heappush(self.files, (first, id(messages), messages))

    def pop(self, address: tuple) -> Iterator[tuple]:
        """Take out the messages that begin with this address, which no message in the queue precedes."""
        while self.heap and self.heap[0][: len(address)] == address:
            yield heapq.heappop(self.heap)
        while self.files and self.files[0][0][: len(address)] == address:
            message, _, messages = heapq.heappop(self.files)
            yield message
            self._next(messages)


def _pass_up(folder: str, queue_size: int):
    """Work through shards whose nodes come sorted by level, deepest first.

    A node's row is complete once its parent is known, so it travels in the message
    and is returned when the parent takes it. Rows of shard roots are returned at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, queue_size)
        for batch in batches:
            done = []
            for node in batch.to_pylist():
                shard = node["shard_a"], node["shard_b"]
                children, leaves, saved = node["n_children"], node["n_leaves"], node["saved_tokens"]
                for *_, row in queue.pop((*shard, node["up"], node["a"], node["b"])):
                    done.append((*row[:7], node["conv_id"], *row[7:], False))
                    children, leaves, saved = children + 1, leaves + row[8], saved + row[9]
                row = (node["a"], node["b"], node["pa"], node["pb"], node["conv_id"], node["depth"], node["n_convs"], children, leaves if children else 1, saved)
                if shard == (node["a"], node["b"]):
                    done.append((*row[:7], None, *row[7:], True))
                else:
                    queue.push((*shard, node["up"] + 1, node["pa"], node["pb"], node["a"], node["b"], row))
            columns = zip(*done, strict=True) if done else [[]] * len(_TOTALS_ARROW)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TOTALS_ARROW.types, strict=True)], schema=_TOTALS_ARROW)

    return run


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the node's key (a, b), its parent's, words in its last text and rows from here on.

    A key combines the hashes of all turns so far, each with its depth.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    said = turns.select("conv_id", F.lit(1).alias("said"), F.col("turn").cast("long").alias("turn"), *hashes, F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    start = conversations.select("conv_id", *(F.lit(v).alias(c) for c, v in (("said", 0), ("turn", None), ("a", 0), ("b", 0), ("words", 0))))
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "a", "b")
    steps = start.union(said).withColumns({"depth": F.row_number().over(order) - 1, "rest": F.count("*").over(Window.partitionBy("conv_id"))})
    steps = steps.withColumns({c: F.when(F.col("said") == 1, F.xxhash64("depth", c)).otherwise(0) for c in ("a", "b")})
    keys = {f"k{c}": F.bit_xor(c).over(order) for c in ("a", "b")}
    return steps.withColumns(keys).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "words", (F.col("rest") - F.col("depth")).alias("rest"),
        F.col("ka").alias("a"), F.col("kb").alias("b"), F.col("ka").bitwiseXOR(F.col("a")).alias("pa"), F.col("kb").bitwiseXOR(F.col("b")).alias("pb"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, queue_size: int = QUEUE_SIZE) -> Trie:
    """Build the trie of conversations given as turns (conv_id, turn, role, text).

    A node is named by conv_id, the smallest conversation that passes through it,
    and its depth. It has parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens: over its subtree, the words of each node's last text times the
    conversations beyond the first that pass there.

    `conversations` (conv_id) may name conversations without turns, which end at the
    root. Turns are ordered by turn, nulls first, and equal ones by their content;
    repeated rows are turns of their own. A null role or text is empty. Turns
    without a conv_id belong to no conversation and are left out.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id"))
    steps = stored(_steps(turns, ids.distinct()), "conversation_trie")

    weights = steps.groupBy("a", "b").agg(F.sum("rest").alias("weight"), F.min("conv_id").alias("over"))
    heavy = stored(weights.where(F.col("weight") > shard_turns), "conversation_trie")
    rounds = [shard_turns**n for n in range(1, 64) if shard_turns**n < 2**62]
    tier = sum((F.coalesce(F.col("weight") > limit, F.lit(False)).cast("int") for limit in rounds), F.lit(0))
    path = Window.partitionBy("conv_id", "tier").orderBy("depth")
    placed = steps.join(heavy, ["a", "b"], "left").withColumn("tier", tier)
    placed = placed.withColumns({"shard_a": F.first("a").over(path), "shard_b": F.first("b").over(path)})
    same = [F.max(c).alias(c) for c in ("depth", "words", "pa", "pb", "tier", "shard_a", "shard_b")]
    nodes = stored(placed.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same), "conversation_trie")

    done, folder = None, new_run_dir(spark, "conversation_trie")
    sums = [F.lit(0).alias(c) for c in ("n_children", "n_leaves", "saved")]
    for (number,) in nodes.select("tier").distinct().orderBy("tier").collect():
        now = nodes.where(F.col("tier") == number)
        if done is None:
            now = now.select("*", *sums)
        else:
            sent = done.where("top").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
            sent = sent.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
            now = now.join(sent, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves", "saved"])
        now = now.withColumns({"saved_tokens": F.col("saved") + (F.col("n_convs") - 1) * F.col("words"), "up": -F.col("depth")})
        order = ["shard_a", "shard_b", "up", "a", "b"]
        totals = now.repartition("shard_a", "shard_b").sortWithinPartitions(*order).mapInArrow(_pass_up(folder, queue_size), _TOTALS)
        totals = stored(totals, "conversation_trie")
        done = totals if done is None else done.union(totals)
    if done is None:
        done = spark.createDataFrame([], _TOTALS)
    parents = heavy.select(F.col("a").alias("pa"), F.col("b").alias("pb"), "over")
    tops = done.where("top and depth > 0").join(parents, ["pa", "pb"], "left").withColumn("parent_conv_id", F.col("over"))
    named = done.where("not top or depth = 0").unionByName(tops.drop("over"))
    endings = steps.where("rest = 1").select("a", "b", "conv_id")
    return Trie(named.drop("pa", "pb", "top"), endings)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring conversation ids of one node into texts of bounded length."""
    node, ids, size = None, [], 0
    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ids and (node != (a, b) or size > _IDS_LENGTH):
                done.append((*node, ids[0], ",".join(map(str, ids))))
                ids, size = [], 0
            node = a, b
            ids.append(conv_id)
            size += 20
        yield _texts(done)
    if ids:
        yield _texts([(*node, ids[0], ",".join(map(str, ids)))])


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    types = pa.int64(), pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["a", "b", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's texts in order, holding one at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, 0, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _texts(done)
    if node:
        yield _texts([(*node, 0, digest.hexdigest())])


def trie_digests(trie: Trie) -> DataFrame:
    """The trie's nodes, each with a SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are dealt by ranges and joined into long texts first, so that a node where
    very many conversations end sends few rows to the task that hashes them.
    """
    schema = "a long, b long, first long, ids string"
    keys = ["a", "b", "conv_id"]
    texts = trie.endings.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_listed, schema)
    digests = texts.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hashed, schema)
    empty = F.lit(hashlib.sha256().hexdigest())
    nodes = trie.nodes.join(digests.select("a", "b", "ids"), ["a", "b"], "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ids", empty)).drop("a", "b", "ids")

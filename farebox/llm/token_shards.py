"""Token ids of whole texts as raw binary shards with constant-time access by document key.

The documents are dealt out by range of doc_id, so shards follow each other in
that order. A shard is one row of a Parquet dataset: the ids of its documents
back to back, and an index that maps a key to its document's place by a minimal
perfect hash. Parquet's committed writes leave no half-written shard behind
when an executor is lost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm import bytetext
from farebox.llm.perfect_hash import ABSENT, PerfectHash
from farebox.llm.tokens import PieceEncoder
from farebox.sources.storage import new_run_dir

#: The id after each document's last token.
END_ID = 2

#: A shard ends with the document that brings it to this many ids.
SHARD_IDS = 4_000_000

#: The key that stands for a null doc_id.
NO_KEY = np.iinfo(np.int64).min

SCHEMA = "shard long, n_docs long, n_ids long, width int, ids binary, keys binary, ends binary, hash binary, places binary"


def _shard(number: int, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Keys are ascending; a repeated key's first document is the one that the index names."""
    ids = ids.astype(np.uint16) if ids.max(initial=0) < 2**16 else ids
    distinct, first = np.unique(keys, return_index=True)
    index = PerfectHash.build(distinct)
    places = np.empty(len(distinct), np.int32)
    places[index.find(distinct)] = first
    row = {
        "shard": number,
        "n_docs": len(keys),
        "n_ids": len(ids),
        "width": ids.itemsize,
        "ids": ids.tobytes(),
        "keys": keys.tobytes(),
        "ends": np.cumsum(sizes).tobytes(),
        "hash": index.to_bytes(),
        "places": places.tobytes(),
    }
    kinds = {"width": pa.int32()} | dict.fromkeys(("shard", "n_docs", "n_ids"), pa.int64())
    return pa.RecordBatch.from_pylist([row], pa.schema([(name, kinds.get(name, pa.binary())) for name in row]))


def _write(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = PieceEncoder(tokenizer), TaskContext.get().partitionId() << 32
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for first, data, offsets in bytetext.runs(batch["text"]):
                ids, at = encoder.encode(data, offsets)
                keys = batch["doc_id"].slice(first, len(offsets) - 1).fill_null(NO_KEY).to_numpy()
                parts.append((keys, np.insert(ids, at[1:], END_ID).astype(np.uint32), np.diff(at) + 1))
                if sum(len(x[1]) for x in parts) >= SHARD_IDS:
                    yield _shard(number, *map(np.concatenate, zip(*parts, strict=True)))
                    parts, number = [], number + 1
        if parts:
            yield _shard(number, *map(np.concatenate, zip(*parts, strict=True)))

    return write


def write_token_shards(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text, null ones as empty, and write the shards to a new folder."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(tokenizer), SCHEMA).write.parquet(path)


class TokenShard:
    """One shard as read back, with the ids of any of its documents by key."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.keys, self.ends = (np.frombuffer(row[name], np.int64) for name in ("keys", "ends"))
        self.index, self.places = PerfectHash.from_bytes(row["hash"]), np.frombuffer(row["places"], np.int32)

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document in the shard, or ABSENT."""
        number = self.index.find(keys)
        return np.where(number >= 0, self.places[number], ABSENT) if len(self.places) else number

    def span(self, document: int) -> tuple[int, int]:
        return int(self.ends[document - 1]) if document else 0, int(self.ends[document])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = TokenShard(row)
            keys, counts = np.unique(shard.keys, return_counts=True)
            # documents that repeat a key follow its first one
            found = np.repeat(shard.documents(keys), counts) + np.arange(len(shard.keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            spans = [shard.span(document) for document in found.tolist()]
            sums = [zlib.crc32(shard.ids[start:end].astype("<u4").tobytes()) for start, end in spans]
            start, end = np.array(spans, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(keys := shard.keys)), pa.array(keys, mask=keys == NO_KEY), pa.array(start), pa.array(end - start), pa.array(sums, pa.int64())],
                ["shard", "doc_id", "place", "n_tokens", "ids_crc32"],
            )


def shard_digests(shards: DataFrame) -> DataFrame:
    """Look up every document of the shards: its first id's place over all shards, number of ids, and their CRC-32."""
    found = shards.select(*SCHEMA_NAMES).mapInArrow(_digest, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select(F.col("shard"), F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(starts, "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


SCHEMA_NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids as shards and describe them as read back.

    Without a tokenizer file, `byte_bpe_50k.json` in the folder TOKENIZER_DIR is used.
    """
    path = new_run_dir(spark, "token_shards")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_shards(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return shard_digests(spark.read.schema(SCHEMA).parquet(path))

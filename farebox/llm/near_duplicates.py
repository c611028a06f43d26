"""Near-duplicate documents by b-bit MinHash.

Each text is the set of its five-word shingles. Bands of full minima find
candidates; of the minima only the low four bits are kept, packed into eight
integers per document, from which counting equal groups of bits estimates the
similarity. Candidates whose estimate, corrected for chance collisions, could
reach the threshold are compared on their full sets.

Texts with equal sets are compared once. Within a band, documents are first
compared with two centres only. Then those still in different components are
compared with each other, so no link between components is lost and a large
group of copies never expands into all its pairs. Of these few documents
a second, longer signature is taken, which keeps one bit of each minimum and
tells pairs just below the threshold from links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bytetext
from farebox.llm.stored import stored
from farebox.operators.components import smallest_reachable

#: Two texts are near copies if their shingle sets' Jaccard similarity is at least this many hundredths.
THRESHOLD = 75

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
KEPT_BITS = 4
PACKED = HASHES * KEPT_BITS // 64

#: Estimates deviate by 0.04 at the threshold; a pair this far below it is four deviations away.
LEAST_ESTIMATE = 0.59

#: The longer signature's minima, of which one bit each is kept, and the same limit for its deviation of 0.015.
LONG_HASHES, LEAST_LONG_ESTIMATE = 2048, 0.69


def _arrays(values: np.ndarray) -> pa.Array:
    """Rows of a two-dimensional array of 64-bit integers as Arrow lists."""
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = bytetext.odd_numbers(HASHES, 3)
    for batch in batches:
        for first, data, offsets in bytetext.runs(batch["text"]):
            rows = len(offsets) - 1
            row, value = bytetext.distinct(*bytetext.shingles(bytetext.words(data, offsets), rows))
            size = np.bincount(row, minlength=rows)
            minima = np.full((HASHES, rows), np.uint64(2**64 - 1))
            sums = np.zeros((2, rows), np.uint64)
            if len(row):
                some = np.flatnonzero(size)
                begin = np.searchsorted(row, some)
                for place, factor in enumerate(factors):
                    minima[place, some] = np.minimum.reduceat(value * factor, begin)
                sums[0, some] = np.add.reduceat(value, begin)
                sums[1, some] = np.add.reduceat(bytetext.mix(value), begin)
            minima = bytetext.mix(minima.T)
            bands = bytetext.mix((minima.reshape(rows, BANDS, ROWS) * bytetext.odd_numbers(ROWS, 4)).sum(2) + np.arange(BANDS, dtype=np.uint64))
            low = (minima & np.uint64(2**KEPT_BITS - 1)).reshape(rows, PACKED, -1)
            packed = (low << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, rows), pa.array(size), _arrays(sums.T.copy()), _arrays(bands), _arrays(packed)],
                ["doc_id", "n_shingles", "content", "bands", "packed"],
            )


def sketch_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, content (a 128-bit hash of the set), band keys and packed low bits of each text."""
    schema = "doc_id long, n_shingles long, content array<long>, bands array<long>, packed array<long>"
    return docs.select("doc_id", "text").mapInArrow(_sketch, schema)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = bytetext.odd_numbers(LONG_HASHES, 5)
    for batch in batches:
        for first, data, offsets in bytetext.runs(batch["text"]):
            rows = len(offsets) - 1
            row, value = bytetext.distinct(*bytetext.shingles(bytetext.words(data, offsets), rows))
            some, begin = np.unique(row, return_index=True)
            bits = np.zeros((rows, LONG_HASHES // 64), np.uint64)
            for place, factor in enumerate(factors if len(some) else []):
                low = bytetext.mix(np.minimum.reduceat(value * factor, begin)) & np.uint64(1)
                bits[some, place // 64] |= low << np.uint64(place % 64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, rows), _arrays(bits)], ["doc_id", "bits"])


def long_similarity(left: Column, right: Column) -> Column:
    """Similarity from two long signatures, half of whose bits agree by chance where the minima differ."""
    different = reduce(Column.__add__, (F.bit_count(left[n].bitwiseXOR(right[n])) for n in range(LONG_HASHES // 64)))
    return 1 - 2 * different / LONG_HASHES


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity from two packed signatures, corrected for low bits that agree by chance."""
    ones = F.lit(int("1" * (64 // KEPT_BITS), 2**KEPT_BITS))

    def different(place: int) -> Column:
        x = left[place].bitwiseXOR(right[place])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(ones))

    equal = 1 - reduce(Column.__add__, map(different, range(PACKED))) / HASHES
    chance = 2.0**-KEPT_BITS
    return (equal - chance) / (1 - chance)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, *left in bytetext.runs(batch["text_a"]):
            rows = len(left[1]) - 1
            _, *right = next(bytetext.runs(batch["text_b"].slice(first, rows), limit=2**62))
            sets = [bytetext.distinct(*bytetext.shingles(bytetext.words(*side), rows)) for side in (left, right)]
            row, value = (np.concatenate(x) for x in zip(*sets, strict=True))
            total = np.bincount(row, minlength=rows)
            union = np.bincount(bytetext.distinct(row, value)[0], minlength=rows)
            linked = 100 * (total - union) >= THRESHOLD * union
            yield batch.select(["a", "b"]).slice(first, rows).filter(pa.array(linked))


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) of documents whose full shingle sets reach the threshold."""
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")).hint("merge") for x in "ab")
    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(_linked, "a long, b long"), "near_links")


def _pairs(left: Column | str, right: Column | str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _star_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each document with two centres of every band it shares.

    The first centre is any member. The second is the one most like the first
    centres it was compared with: among copies of one original, the original.
    """
    packed = texts.select("doc_id", "packed")
    any_one = members.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("centre"))
    shared = members.join(any_one.where("n > 1"), "band")
    compared = shared.where("doc_id != centre").select("doc_id", "centre").distinct()
    compared = compared.join(packed, "doc_id").join(packed.toDF("centre", "packed_centre"), "centre")
    compared = stored(compared.select("doc_id", "centre", estimated_similarity(F.col("packed"), F.col("packed_centre")).alias("estimate")), "near_estimates")
    both = compared.union(compared.select("centre", "doc_id", "estimate"))
    likeness = both.groupBy("doc_id").agg(F.avg("estimate").alias("likeness"))
    ranked = shared.select("band", "doc_id").join(likeness, "doc_id")
    best = ranked.groupBy("band").agg(F.max(F.struct("likeness", "doc_id"))["doc_id"].alias("centre"))
    again = shared.select("band", "doc_id").join(best, "band").where("doc_id != centre").select(*_pairs("doc_id", "centre"))
    first = compared.where(F.col("estimate") >= LEAST_ESTIMATE).select(*_pairs("doc_id", "centre"))
    return stored(first.union(_estimated(again.distinct(), texts)).distinct(), "near_candidates")


def _estimated(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("packed").alias(f"packed_{x}")) for x in "ab")
    close = estimated_similarity(F.col("packed_a"), F.col("packed_b")) >= LEAST_ESTIMATE
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b")


def _pairs_apart(members: DataFrame, texts: DataFrame, whole: DataFrame, components: DataFrame) -> DataFrame:
    """Pair documents of one band that are still in different components and could be similar.

    A pair that shares several bands is made in the first of them only.
    """
    apart = members.join(components, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = apart.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    before = F.slice("bands", 1, F.array_position("bands", F.col("band")).cast("int") - 1).alias("before")
    apart = apart.join(mixed.select("band"), "band").join(texts.select("doc_id", "n_shingles", "bands"), "doc_id")
    apart = stored(apart.select("band", "doc_id", "component", "n_shingles", before), "near_apart")
    signed = whole.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sign, "doc_id long, bits array<long>")
    apart = apart.join(stored(signed, "near_signatures"), "doc_id")
    left, right = (apart.select("band", *(F.col(c).alias(f"{c}_{x}") for c in apart.columns if c != "band")) for x in "ab")
    close = long_similarity(F.col("bits_a"), F.col("bits_b")) >= LEAST_LONG_ESTIMATE
    sizes = 100 * F.least("n_shingles_a", "n_shingles_b") >= THRESHOLD * F.greatest("n_shingles_a", "n_shingles_b")
    first_shared = ~F.arrays_overlap("before_a", "before_b")
    joined = left.join(right, (left["band"] == right["band"]) & (F.col("component_a") < F.col("component_b")) & sizes & close & first_shared)
    return joined.select(*_pairs("doc_id_a", "doc_id_b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of documents.

    component_id is the smallest doc_id reachable over links, and kept marks the
    document that has it. Texts without words, null texts and rows without a
    doc_id are linked with nothing and kept. Rows that repeat a doc_id stand for
    one document and share its verdict.
    """
    sketches = stored(sketch_texts(docs), "near_sketches")
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("content")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "packed")).alias("first")
    texts = stored(sets.agg(first).select("content", "first.*"), "near_sets")
    members = texts.select("doc_id", F.explode("bands").alias("band"))

    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    wanted = members.join(shared, "band").select("doc_id").distinct().hint("merge")
    whole = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    whole = stored(whole, "near_texts")
    pairs = _star_pairs(members, texts)
    links = confirm(pairs, whole)
    components = smallest_reachable(links)
    rest = stored(_pairs_apart(members, texts, whole, components).join(pairs, ["a", "b"], "left_anti"), "near_candidates")
    more = confirm(rest, whole)
    if not more.isEmpty():
        components = smallest_reachable(links.union(more))

    named = texts.select("content", F.col("doc_id").alias("first")).join(components, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "content")
        .join(named, "content", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

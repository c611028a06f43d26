"""Tell a text's language by hyperdimensional profiles.

Every letter has a random vector of signs. Three neighbouring letters are bound
into one vector by multiplying theirs, each turned by its place, so that `the`
and `eth` differ. A text's profile is the sum over all its letters, a language's
profile the sum over its texts, and the language with the greatest cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Signs in a vector.
SIZE = 1024
#: Texts profiled at once, letters looked at at once, and distinct letter triples summed at once. They bound memory only.
TEXTS, PIECE, TRIPLES = 128, 1 << 19, 1 << 13
#: A text's profile has length one; sums of whole multiples of this part of it don't depend on their order.
UNIT = 2.0**-20

UNKNOWN = "und"
SPACE = ord(" ")


@cache
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in map(chr, range(0x110000))], np.uint64)


@lru_cache(1 << 14)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, SIZE).astype(np.float32) * 2 - 1


def _bound(triples: np.ndarray) -> np.ndarray:
    """The vectors of letter triples, each given as one number of three 21-bit code points."""
    bound = np.ones((len(triples), SIZE), np.float32)
    for place in range(3):
        letters, which = np.unique(triples >> np.uint64(21 * place) & np.uint64(0x1FFFFF), return_inverse=True)
        bound *= np.roll([_letter(int(code)) for code in letters], place, axis=1)[which]
    return bound


def profiles(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its letters' vectors, each bound with the letters or spaces beside it."""
    sums = np.zeros((len(texts), SIZE), np.float32)
    whole = " ".join(["", *texts, ""])
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    for at in range(1, len(whole) - 1, PIECE):
        letters = _folded()[np.frombuffer(whole[at - 1 : at + PIECE + 1].encode("utf-32-le", "surrogatepass"), np.uint32)]
        where = np.flatnonzero(letters[1:-1] != SPACE)
        triples = letters[where] << np.uint64(42) | letters[where + 1] << np.uint64(21) | letters[where + 2]
        row = np.searchsorted(begins, where + at, "right") - 1
        found, which = np.unique(triples, return_inverse=True)
        for low in range(0, len(found), TRIPLES):
            some = found[low : low + TRIPLES]
            inside = (which >= low) & (which < low + len(some))
            counts = np.bincount(row[inside] * len(some) + which[inside] - low, minlength=len(texts) * len(some))
            sums += counts.reshape(len(texts), -1).astype(np.float32) @ _bound(some)
    return sums


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors brought to length one; those of texts without letters stay zero."""
    length = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the profiles of each language's texts within a task."""
    sums: dict[str, np.ndarray] = {}

    def rows() -> pa.RecordBatch:
        langs = np.repeat(list(sums), SIZE)
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(np.tile(np.arange(SIZE), len(sums))), pa.array(np.concatenate([*sums.values()]))], ["lang", "place", "total"])

    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            part = batch.slice(first, TEXTS)
            counted = np.rint(_unit(profiles(part["text"].to_pylist())) / UNIT).astype(np.int64)
            for lang, vector in zip(part["lang"].to_pylist(), counted, strict=True):
                sums[lang] = sums.get(lang, 0) + vector
        if len(sums) > TEXTS:
            yield rows()
            sums.clear()
    if sums:
        yield rows()


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Learn one profile per language from texts whose lang is known.

    Every text weighs the same, however long. Rows without a text or lang teach
    nothing. The result holds 8 KB per language, whatever the number of texts.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sums = known.mapInArrow(_summed, "lang string, place long, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    vectors = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("totals"))
    return {r["lang"]: np.array(r["totals"], np.float64) for r in vectors.select("lang", "totals.total").toDF("lang", "totals").orderBy("lang").collect()}


def identify_languages(docs: DataFrame, learned: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score, the cosine with that language's profile, from 0 to 1.

    Only the text is looked at, all of it. A null text, or one without a letter, is
    `und` with score 0, and so is every text if no language was learned. Equally
    good languages are decided by name. Columns of these names are replaced.
    """
    names = np.array([*learned, UNKNOWN], object)
    known = _unit(np.array([*learned.values(), np.zeros(SIZE)]))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for first in range(0, len(texts), TEXTS):
            own = _unit(profiles([t or "" for t in texts[first : first + TEXTS]]))
            cosines = own @ known.T
            cosines[:, -1] = np.where(own.any(axis=1), -2, 2)
            best = cosines.argmax(axis=1)
            langs.append(names[best])
            scores.append(np.where(best == len(names) - 1, 0, np.clip(cosines[np.arange(len(own)), best], 0, 1)))
        return pd.DataFrame({"lang": np.concatenate([[], *langs]), "score": np.concatenate([[], *scores]).astype(float)})

    judged = docs.withColumn("lang_pred", nearest("text"))
    return judged.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    learned = language_profiles(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), learned).select("doc_id", "held_out", "lang_pred", "score")

"""Quality rules whose limits come from the data: mergeable quantile sketches per language and source.

Every text gets counts (`text_measures`). Four rates follow from them: symbols
and capital letters per word, word length, and the share of repeated lines.
A KLL sketch per language and source gives each rate's usual values, and a
document is rejected when a rate lies far above them. The limit is the median
plus a multiple of the spread of the lower half, so junk that makes up less than
half of a source does not raise the limit that is meant to catch it.

Null texts count as empty. Null languages and sources are groups of their own.
Repeated rows each keep their own verdict, and further columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each rate with the least distance from the median at which it may count as unusual.
RATES = {"symbol_rate": 0.1, "capital_rate": 1.5, "word_length": 6.0, "repeated_line_rate": 0.5}

#: Multiple of the distance between the median and the lowest twentieth at which a rate is unusual.
SPREADS = 6.0

#: A group's limits are averaged with those of its whole language, which weigh as much as so many of its documents.
LANGUAGE_WEIGHT = 100

SKETCH_SIZE = 400


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Count the words inside five-word windows that occur at least twice in the text."""

    def of_windows(windows: Column) -> Column:
        def of_sorted(ranked: Column) -> Column:
            twin = F.filter(
                ranked,
                lambda x, i: ((i > 0) & (x["h"] == F.get(ranked, i - 1)["h"])) | (x["h"] == F.get(ranked, i + 1)["h"]),
            )
            return _let(
                F.sort_array(F.transform(twin, lambda x: x["i"])),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(at, i + 1) - p, F.lit(5)))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            )

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ranked, of_sorted))

    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - 5), lambda i: F.xxhash64(*(F.get(h, i + place) for place in range(5)))
        ),
    )
    return F.when(F.size(words) < 6, 0).otherwise(_let(windows, of_windows))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct `measures` with the counts of each whole text.

    n_words, word_chars, n_symbols, n_capitals, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words (words in
    five-word windows found at least twice, the first time included).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(
        F.struct("*").alias("doc"),
        whole.alias("whole"),
        F.array_remove(F.split(F.translate(whole, WHITE_SPACE[1:], " " * 5), " "), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: F.char_length(F.translate(x, WHITE_SPACE, "")) > 0).alias("lines"),
    )
    whole = F.col("whole")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(whole) - _count(whole, WHITE_SPACE),
        "n_symbols": _count(whole, SYMBOLS),
        "n_capitals": _count(whole, CAPITALS),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    measures = F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))
    return held.select(*others(docs, "measures"), measures.alias("measures"))


def others(docs: DataFrame, *names: str) -> list[Column]:
    """The columns held in the struct `doc` but those of the given names, which new ones replace."""
    return [F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in names]


def _rates(measures: str = "measures") -> dict[str, Column]:
    def per(name: str, whole: str) -> Column:
        return F.col(f"{measures}.{name}") / F.greatest(F.col(f"{measures}.{whole}"), F.lit(1))

    return {
        "symbol_rate": per("n_symbols", "n_words"),
        "capital_rate": per("n_capitals", "n_words"),
        "word_length": per("word_chars", "n_words"),
        "repeated_line_rate": per("n_dup_lines", "n_lines"),
    }


def _limits(sketches: DataFrame) -> Column:
    def limit(name: str) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.05, 0.5))
        return middle + F.greatest(SPREADS * (middle - low), F.lit(RATES[name]))

    return F.struct(*(limit(name).alias(name) for name in RATES))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add base_failed, unusual (the names of rates above their limits) and kept to measured documents.

    base_failed holds for fewer than ten words, or when over a fifth of the words
    lie in repeated windows. The input needs `lang`, `source` and `measures`; it
    is written once to the shared folder, since limits and verdicts both read it.
    """
    measured = stored(measured, "quality_measures")
    sketches = (F.kll_sketch_agg_double(rate, SKETCH_SIZE).alias(name) for name, rate in _rates().items())
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("size"), *sketches)
    groups = stored(groups, "quality_sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(name) for name in RATES))
    own = groups.select("lang", "source", "size", _limits(groups).alias("own"))
    shared = languages.select(F.col("lang").alias("of"), _limits(languages).alias("shared"))
    weight = F.col("size") / (F.col("size") + LANGUAGE_WEIGHT)
    blended = F.struct(*((weight * F.col(f"own.{name}") + (1 - weight) * F.col(f"shared.{name}")).alias(name) for name in RATES))
    limits = own.join(shared, F.col("lang").eqNullSafe(F.col("of"))).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), blended.alias("limits"))
    rates = _rates("doc.measures")
    unusual = F.array_compact(F.array(*(F.when(rate > F.col(f"limits.{name}"), name) for name, rate in rates.items())))
    base_failed = (F.col("doc.measures.n_words") < 10) | (
        100 * F.col("doc.measures.n_repeat_words") > 20 * F.col("doc.measures.n_words")
    )
    same_group = F.col("doc.lang").eqNullSafe(F.col("of_lang")) & F.col("doc.source").eqNullSafe(F.col("of_source"))
    return (
        measured.select(F.struct("*").alias("doc"))
        .join(limits, same_group, "left")
        .select(*others(measured, "base_failed", "unusual", "kept"), base_failed.alias("base_failed"), unusual.alias("unusual"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    judged = judge_quality(text_measures(docs).drop("text"))
    counts = [f"measures.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "unusual")

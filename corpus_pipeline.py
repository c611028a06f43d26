"""Turn raw documents into packed training sequences: filter, de-duplicate, decontaminate, mask and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run` writes
a stage's result as Parquet before the next one reads it, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import benchmark_passages
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.packing import pack_texts
from farebox.llm.personal_data import mask_personal_data
from farebox.llm.quality_rules import judge_quality, text_measures
from farebox.llm.stored import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(text_measures(docs)).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest doc_id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts and count their characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs

"""Clean raw trips incrementally with Structured Streaming.

Each micro-batch is cleaned exactly as the batch job cleans a table, then
de-duplicated against every earlier batch: a trip whose key (pickup, distance,
total) was already kept is dropped whenever it arrives. Keys of earlier batches
are read from the clean output itself, which is partitioned by pickup month, so
a batch reads only the months it touches. They are not shuffled: the hashes of the
batch's own keys are sent to every task that reads them, and only those that match go on.
These are sent to the batch's rows in turn, which therefore stay where they are too.

Every output of batch N is written under batch_id=N and overwritten if the
batch is replayed, and the earlier-batch keys exclude batch N and later, so a
replay after a stop writes exactly what the first attempt would have: together
with the checkpointed source offsets, no row is lost or written twice.
Running counts are kept as per-batch deltas and summed when read, so late
rows update their own hour or date however late they arrive. A batch's deltas
are bounded by the calendar (hour slots and dates it touches) and are written as
one file each.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.functions import DEDUP_KEY
from farebox.operators import cleaning
from farebox.sources.files import exists as _exists
from farebox.sources.tables import RAW_TRIP_SCHEMA, nan_to_null

PICKUP = "tpep_pickup_datetime"

#: Files that a batch writes for each pickup month at most. With more, later batches spend their time on opening files.
FILES_PER_MONTH = 4


@cache
def _clean_output_schema(spark: SparkSession) -> T.StructType:
    """Columns of the clean output: the clean table's, then the pickup_month and batch_id partitions.

    Planning the cleaning step takes about a second, so a session does it once and not for every batch.
    """
    empty = spark.createDataFrame([], RAW_TRIP_SCHEMA)
    clean = cleaning.clean_trips(empty).schema
    return T.StructType(clean.fields + [T.StructField("pickup_month", T.DateType()), T.StructField("batch_id", T.LongType())])


HOURLY_SCHEMA = "hour_start timestamp_ntz, trips bigint, batch_id bigint"
DAILY_SCHEMA = (
    "date date, trips_with_distance bigint, revenue double, fares bigint, minutes double, timed bigint, batch_id bigint"
)
ALERT_SCHEMA = (
    "row_id bigint, pickup timestamp_ntz, total_amount double, trip_distance double, trip_duration_min double, batch_id bigint"
)


def _read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.schema(_clean_output_schema(spark)).parquet(clean_dir)


def raw_trip_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trip rows arriving as Parquet files in source_dir, oldest file first."""
    return (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _new_clean_rows(candidates: DataFrame, batch_id: int, clean_dir: str) -> DataFrame:
    spark = candidates.sparkSession
    if not _exists(clean_dir):
        return candidates
    key = F.xxhash64(*DEDUP_KEY).alias("key")
    seen = (
        _read_clean(spark, clean_dir)
        .where(F.col("batch_id") < batch_id)
        .select("pickup_month", *DEDUP_KEY, key)
        .join(candidates.select("pickup_month").distinct(), "pickup_month", "left_semi")
        .join(F.broadcast(candidates.select(key)), "key", "left_semi")
        .drop("key")
    )
    same_trip = [candidates["pickup_month"] == seen["pickup_month"]] + [candidates[c].eqNullSafe(seen[c]) for c in DEDUP_KEY]
    # Kept trips have different keys, so hardly more of them match than the batch has rows.
    return candidates.join(F.broadcast(seen), same_trip, "left_anti")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Clean one micro-batch and write its clean rows, alerts and aggregate deltas."""
    spark = batch.sparkSession
    clean_dir = f"{out_dir}/clean"
    # The batch's candidates feed both the month list and the anti-join; a micro-batch is bounded, so keep it once.
    candidates = (
        cleaning.clean_trips(nan_to_null(batch))
        .withColumn("pickup_month", F.trunc(F.to_date(PICKUP), "month"))
        .persist()
    )
    new_rows = _new_clean_rows(candidates, batch_id, clean_dir).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (
        new_rows.repartition("pickup_month", F.pmod("row_id", F.lit(FILES_PER_MONTH)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month", "batch_id")
        .parquet(clean_dir)
    )
    written = _read_clean(spark, clean_dir).where(F.col("batch_id") == batch_id)
    part = f"batch_id={batch_id}"
    (
        written.groupBy(F.date_trunc("hour", PICKUP).cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(f"{out_dir}/hourly_deltas/{part}")
    )
    (
        written.groupBy(F.to_date(PICKUP).alias("date"))
        .agg(
            F.count("trip_distance").alias("trips_with_distance"),
            F.sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("fares"),
            F.sum("trip_duration_min").alias("minutes"),
            F.count("trip_duration_min").alias("timed"),
        )
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(f"{out_dir}/daily_deltas/{part}")
    )
    (
        written.where("is_anomaly")
        .select("row_id", F.col(PICKUP).alias("pickup"), "total_amount", "trip_distance", "trip_duration_min")
        .write.mode("overwrite")
        .parquet(f"{out_dir}/alerts/{part}")
    )
    candidates.unpersist()


def start_trip_stream(
    raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Start cleaning raw_stream into out_dir, saving progress in checkpoint_dir."""
    writer = raw_stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean trips written so far, with the columns of the batch clean table."""
    return _read_clean(spark, f"{out_dir}/clean").drop("pickup_month", "batch_id")


def stream_hourly_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out_dir}/hourly_deltas").groupBy("hour_start").agg(F.sum("trips").alias("trips"))


def stream_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.schema(DAILY_SCHEMA).parquet(f"{out_dir}/daily_deltas").groupBy("date").agg(
        F.sum("trips_with_distance").alias("total_trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("fares").alias("fares"),
        F.sum("minutes").alias("minutes"),
        F.sum("timed").alias("timed"),
    )
    return parts.select(
        "date",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("revenue"), F.col("fares")).alias("avg_fare"),
        F.try_divide(F.col("minutes"), F.col("timed")).alias("avg_duration"),
    )


def stream_anomaly_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts").drop("batch_id")


# DuckDB statements for the stream outputs once every row has arrived.
STREAM_HOURLY_DEMAND_SQL = """
SELECT CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS hour_start, count(*) AS trips
FROM clean_trips GROUP BY 1
"""

STREAM_ANOMALY_ALERTS_SQL = """
SELECT row_id, tpep_pickup_datetime AS pickup, total_amount, trip_distance, trip_duration_min
FROM clean_trips WHERE is_anomaly
"""

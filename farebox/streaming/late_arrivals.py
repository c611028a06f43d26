"""Count, per pickup date, the trip rows that arrive after a row of a later date.

A row is late if any row before it (of a smaller row_id) has a later pickup date. It
is enough to know for every date the first row that carries it, so what is kept
between batches is one row per date, however many trips have passed.

Each batch writes that table anew under its own number, built from the table of the
batch before it. A batch that is run again overwrites what it wrote, so a stop and
a restart from the checkpoint count every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions import parse_wallclock

SCHEMA = "date date, first_row bigint, late_rows bigint"


def count_late_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Take in raw rows that follow those of `known`, a table with the columns of SCHEMA. Unreadable pickups don't count."""
    dated = rows.select("row_id", F.to_date(parse_wallclock(F.col("tpep_pickup_datetime"))).alias("date")).where("date is not null")
    firsts = dated.groupBy("date").agg(F.min("row_id").alias("first_row"))
    dates = known.unionByName(firsts.withColumn("late_rows", F.lit(0).cast("bigint")))
    dates = dates.groupBy("date").agg(F.min("first_row").alias("first_row"), F.sum("late_rows").alias("late_rows"))
    later = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)  # over one row per date
    dates = dates.withColumn("late_after", F.min("first_row").over(later))
    late = dated.join(dates.select("date", "late_after"), "date").where("row_id > late_after").groupBy("date").agg(F.count("*").alias("new"))
    total = F.col("late_rows") + F.coalesce("new", F.lit(0))
    return dates.join(late, "date", "left").select("date", "first_row", total.alias("late_rows"))


def _table(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/late_arrivals/batch_id={batch_id}"


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    known = spark.read.schema(SCHEMA).parquet(_table(out_dir, batch_id - 1)) if batch_id else spark.createDataFrame([], SCHEMA)
    count_late_rows(batch, known).coalesce(1).write.mode("overwrite").parquet(_table(out_dir, batch_id))


def start_late_arrival_stream(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Count late rows of raw_stream, whose rows arrive in row_id order, saving progress in checkpoint_dir."""
    writer = raw_stream.writeStream.foreachBatch(lambda rows, batch_id: process_batch(rows, batch_id, out_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def stream_late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows per pickup date so far, 0 for dates without any."""
    tables = spark.read.schema(f"{SCHEMA}, batch_id bigint").parquet(f"{out_dir}/late_arrivals")
    last = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == last).select("date", "late_rows")


STREAM_LATE_ARRIVALS_SQL = """
SELECT date, count_if(date < latest) AS late_rows FROM (
  SELECT CAST(pickup AS DATE) AS date,
         max(CAST(pickup AS DATE)) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM parsed_trips WHERE pickup IS NOT NULL)
GROUP BY 1
"""

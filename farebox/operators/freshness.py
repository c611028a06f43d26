"""Arrival and lateness report of landed trip files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import parse_wallclock
from farebox.operators import cleaning


def _earlier_max(per_file: DataFrame) -> DataFrame:
    """Add _watermark: the greatest max_pickup of files that first landed strictly earlier.

    A distributed prefix maximum: a running maximum within each landing month,
    partitioned by month, combined with the maximum over all earlier months,
    which runs over one row per month.
    """
    micros = F.unix_micros("first_landed_at")
    with_month = per_file.withColumn("_month", F.date_trunc("month", "first_landed_at"))
    within = Window.partitionBy("_month").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    months = with_month.groupBy("_month").agg(F.max("max_pickup").alias("_month_max"))
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    prior_months = months.select("_month", F.max("_month_max").over(before).alias("_prior_max"))
    return (
        with_month.withColumn("_within_max", F.max("max_pickup").over(within))
        .join(prior_months, "_month", "left")
        .withColumn("_watermark", F.greatest("_within_max", "_prior_max"))
        .drop("_month", "_within_max", "_prior_max")
    )


def file_freshness(landing_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed .csv file: first arrival, arrivals, rows, pickup span and rows that arrived late.

    A row is late when its pickup precedes the greatest pickup of any file that
    first arrived strictly earlier. Trips are scanned twice: once for the
    per-file pickup span, once to count late rows against the per-file
    watermark. The running maximum runs over one row per file, in two levels
    (see _earlier_max), so no task holds every file.
    """
    files = (
        landing_files.where(F.col("file_name").endswith(".csv"))
        .groupBy("file_name")
        .agg(F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("landings"))
    )
    pickups = raw.select("source_file", parse_wallclock(F.col("tpep_pickup_datetime")).alias("_pickup"))
    spans = pickups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.min("_pickup").alias("min_pickup"), F.max("_pickup").alias("max_pickup")
    )
    per_file = files.join(spans, files["file_name"] == spans["source_file"], "left").drop("source_file")
    marks = _earlier_max(per_file)
    watermarks = marks.select(F.col("file_name").alias("source_file"), "_watermark")
    late = (
        pickups.join(watermarks, "source_file")
        .where(F.col("_pickup") < F.col("_watermark"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return marks.join(late, marks["file_name"] == late["source_file"], "left").select(
        "file_name",
        "first_landed_at",
        "landings",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        "min_pickup",
        "max_pickup",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def late_rows_by_day(freshness: DataFrame) -> DataFrame:
    """Per UTC day of first arrival: landed trip files, their rows and their late rows (from file_freshness)."""
    landing_day = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed_at") / F.lit(86400)).cast("int"))
    return freshness.groupBy(landing_day.alias("landing_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


FILE_FRESHNESS_SQL = """
WITH files AS (
  SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS landings
  FROM landing_files WHERE suffix(file_name, '.csv') GROUP BY 1),
pickups AS (SELECT source_file, pickup FROM parsed_trips),
spans AS (SELECT source_file, count(*) AS raw_rows, min(pickup) AS min_pickup, max(pickup) AS max_pickup
          FROM pickups GROUP BY 1),
marks AS (
  SELECT f.*, s.raw_rows, s.min_pickup, s.max_pickup,
         (SELECT max(s2.max_pickup) FROM files f2 JOIN spans s2 ON s2.source_file = f2.file_name
          WHERE f2.first_landed_at < f.first_landed_at) AS watermark
  FROM files f LEFT JOIN spans s ON s.source_file = f.file_name)
SELECT m.file_name, m.first_landed_at, m.landings, coalesce(m.raw_rows, 0) AS raw_rows, m.min_pickup, m.max_pickup,
       (SELECT count(*) FROM pickups p WHERE p.source_file = m.file_name AND p.pickup < m.watermark) AS late_rows
FROM marks m
"""

LATE_ROWS_BY_DAY_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(first_landed_at) / 86400) AS INTEGER) AS DATE) AS landing_date,
       count(*) AS files, CAST(sum(raw_rows) AS BIGINT) AS raw_rows, CAST(sum(late_rows) AS BIGINT) AS late_rows
FROM ({FILE_FRESHNESS_SQL}) GROUP BY 1
"""


def daily_revenue_revisions(landing_files: DataFrame, raw: DataFrame) -> DataFrame:
    """How each pickup date's revenue grew, one row per date and file that added trips to it.

    A file counts at its first arrival. Of trips that cleaning takes for copies, the
    one that arrived first counts, so landing a file again changes nothing, and a
    date's last revenue_so_far is its revenue in the clean trips.
    """
    arrival = F.struct("landed_at", "file_id")
    arrivals = landing_files.groupBy(F.col("file_name").alias("source_file")).agg(F.min(arrival).alias("arrival"))
    columns = ["row_id", "source_file", *cleaning.DEDUP_KEY]
    trips = cleaning.valid(cleaning.parse_times(raw)).select(*columns).join(arrivals, "source_file")
    new = cleaning.keep_first(trips.withColumn("order", F.struct("arrival", "row_id")), order="order")
    added = new.groupBy(F.to_date(cleaning.PICKUP).alias("date"), "arrival").agg(
        F.count("*").alias("new_trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("new_revenue")
    )
    so_far = F.sum("new_revenue").over(Window.partitionBy("date").orderBy("arrival"))
    return added.select("date", "arrival.file_id", "arrival.landed_at", "new_trips", "new_revenue", so_far.alias("revenue_so_far"))


DAILY_REVENUE_REVISIONS_SQL = """
WITH arrivals AS (
  SELECT * FROM landing_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1),
new AS (
  SELECT file_id, landed_at, CAST(pickup AS DATE) AS date, total_amount
  FROM parsed_trips p JOIN arrivals a ON a.file_name = p.source_file WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY pickup, trip_distance, total_amount ORDER BY landed_at, file_id, row_id) = 1)
SELECT date, file_id, landed_at, count(*) AS new_trips, coalesce(sum(total_amount), 0) AS new_revenue,
       sum(coalesce(sum(total_amount), 0)) OVER (PARTITION BY date ORDER BY landed_at, file_id) AS revenue_so_far
FROM new GROUP BY 1, 2, 3
"""

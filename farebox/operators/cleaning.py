"""Parse, validate, de-duplicate and enrich raw trips.

Raw rows become clean trips in one pass over the input with a single shuffle,
on the de-duplication key. Keep-first de-duplication uses the smallest row_id of
each key; Spark trims each key to one row per input partition before the
shuffle, so a key shared by a large share of all rows does not overload a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import (
    DEDUP_KEY,
    day_period,
    distance_category,
    duration_category,
    is_anomaly,
    is_valid,
    is_weekend,
    minutes_between,
    parse_wallclock,
    rejection_reason,
)

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
DERIVED_COLUMNS = (
    "trip_duration_min",
    "revenue_per_min",
    "revenue_per_mile",
    "is_anomaly",
    "distance_category",
    "duration_category",
    "hour",
    "period",
    "is_weekend",
)


def parse_times(raw: DataFrame) -> DataFrame:
    """Replace both time texts with parsed TIMESTAMP_NTZ values and add signed trip minutes."""
    return raw.withColumns(
        {PICKUP: parse_wallclock(F.col(PICKUP)), DROPOFF: parse_wallclock(F.col(DROPOFF))}
    ).withColumn("trip_duration_min", minutes_between(F.col(PICKUP), F.col(DROPOFF)))


def trip_times(raw: DataFrame) -> DataFrame:
    """One row per raw row: its parsed pickup and dropoff and the signed minutes between them."""
    return parse_times(raw).select(
        "row_id",
        F.col(PICKUP).alias("pickup"),
        F.col(DROPOFF).alias("dropoff"),
        "trip_duration_min",
    )


def where_computed(df: DataFrame, condition) -> DataFrame:
    """Filter df on columns it computes, evaluating df's projection once per row.

    Catalyst moves deterministic filters below projections and substitutes the
    projected expressions into them. For the time parse, which many rules read,
    that copies the parse into the filter once per rule, and the generated code
    grows past what the JIT compiles. Catalyst never moves a filter below a
    projection holding a non-deterministic column, so the filter reads an
    always-true spark_partition_id() column computed next to the projection.
    """
    marked = df.withColumn("_task", F.spark_partition_id())
    return marked.where((F.col("_task") >= 0) & condition).drop("_task")


def flag_rows(parsed: DataFrame) -> DataFrame:
    """Add _timed (both times parsed) and _valid (timed and no range rule broken)."""
    timed_row = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    return parsed.withColumns(
        {
            "_timed": timed_row,
            "_valid": F.coalesce(timed_row & is_valid(F.col("trip_duration_min")), F.lit(False)),
        }
    )


def timed(parsed: DataFrame) -> DataFrame:
    """Rows whose two times parsed."""
    return where_computed(flag_rows(parsed), F.col("_timed")).drop("_timed", "_valid")


def valid(parsed: DataFrame) -> DataFrame:
    """Timed rows that break no range rule; missing values break none."""
    return where_computed(flag_rows(parsed), F.col("_valid")).drop("_timed", "_valid")


def keep_first(df: DataFrame, key=DEDUP_KEY, order: str = "row_id") -> DataFrame:
    """Keep the row with the smallest order value among rows equal in key (nulls equal)."""
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return df.withColumn("_copy_rank", F.row_number().over(w)).where("_copy_rank = 1").drop("_copy_rank")


def enrich(df: DataFrame) -> DataFrame:
    """Add ratios, the anomaly flag, buckets and calendar columns, in the clean table's order."""
    distance, total, duration = F.col("trip_distance"), F.col("total_amount"), F.col("trip_duration_min")
    base = [c for c in df.columns if c not in DERIVED_COLUMNS]
    per_min = F.try_divide(total, duration)
    per_mile = F.try_divide(total, distance)
    hour = F.hour(PICKUP)
    return df.select(
        *base,
        duration.alias("trip_duration_min"),
        per_min.alias("revenue_per_min"),
        per_mile.alias("revenue_per_mile"),
        is_anomaly(distance, total, duration, per_mile).alias("is_anomaly"),
        distance_category(distance).alias("distance_category"),
        duration_category(duration).alias("duration_category"),
        hour.alias("hour"),
        day_period(hour).alias("period"),
        is_weekend(F.col(PICKUP)).alias("is_weekend"),
    )


def clean_trips(raw: DataFrame, order: str = "row_id") -> DataFrame:
    """Raw trips (NaN already null) to clean, enriched trips. Of copies, the first by `order` stays.

    The parse, the duration and the validity flag are computed once per row in
    one projection, and invalid rows are dropped above it, before the keep-first
    step shuffles the rest.
    """
    parsed = parse_times(raw)
    flagged = parsed.withColumn(
        "_valid",
        F.coalesce(
            F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & is_valid(F.col("trip_duration_min")),
            F.lit(False),
        ),
    )
    return enrich(keep_first(where_computed(flagged, F.col("_valid")).drop("_valid"), order=order))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rows cleaning drops before de-duplication, with the first rule each breaks.

    The reason is computed once per row and filtered above its projection (see
    where_computed).
    """
    parsed = parse_times(raw)
    reason = rejection_reason(F.col(PICKUP), F.col(DROPOFF), F.col("trip_duration_min"))
    return where_computed(parsed.select("row_id", "source_file", reason.alias("reason")), F.col("reason").isNotNull())


def rejection_reason_counts(raw: DataFrame) -> DataFrame:
    return rejected_trips(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Valid rows removed as copies, each with the smallest row_id of its copy set.

    The smallest row_id per key comes from a partially pre-aggregated group-by.
    The rows then join their key once; adaptive execution splits the partition of
    a key with very many copies.
    """
    rows = valid(parse_times(raw)).select("row_id", *DEDUP_KEY)
    first = rows.groupBy(*DEDUP_KEY).agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("_copies"))
    first = first.where("_copies > 1").select("kept_row_id", *[F.col(c).alias(f"_first_{c}") for c in DEDUP_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in DEDUP_KEY]
    return rows.join(first, same).where("row_id != kept_row_id").select("row_id", "kept_row_id")


def row_counts(raw: DataFrame) -> DataFrame:
    """All rows, rows with both times, rows that also pass validation, and the difference of these two, in one scan."""
    counts = [F.count("*").alias("raw_rows"), F.count_if("_timed").alias("original_rows"), F.count_if("_valid").alias("valid_rows")]
    return flag_rows(parse_times(raw)).agg(*counts).withColumn("removed_rows", F.col("original_rows") - F.col("valid_rows"))


def quality_counts(raw: DataFrame) -> DataFrame:
    """Rows with both times, rows that also pass validation, and the difference."""
    return row_counts(raw).drop("raw_rows")


def quality_counts_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: rows read, rows timed, rows valid and rows kept as clean trips."""
    flagged = flag_rows(parse_times(raw))
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_timed").alias("timed_rows"),
        F.count_if("_valid").alias("valid_rows"),
    )
    kept = (
        keep_first(where_computed(flagged, F.col("_valid")).select("row_id", "source_file", *DEDUP_KEY))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    return (
        per_file.join(kept, "source_file", "left")
        .select(
            "source_file",
            "raw_rows",
            "timed_rows",
            "valid_rows",
            F.coalesce(F.col("clean_rows"), F.lit(0)).alias("clean_rows"),
        )
    )


PARSE_TRIP_TIMES_SQL = "SELECT row_id, pickup, dropoff, trip_duration_min FROM parsed_trips"

REJECTED_TRIPS_SQL = "SELECT row_id, source_file, reason FROM parsed_trips WHERE reason IS NOT NULL"

REJECTION_REASON_COUNTS_SQL = "SELECT reason, count(*) AS rows FROM parsed_trips WHERE reason IS NOT NULL GROUP BY 1"

QUALITY_COUNTS_SQL = """
SELECT count_if(is_timed) AS original_rows, count_if(reason IS NULL) AS valid_rows,
       count_if(is_timed) - count_if(reason IS NULL) AS removed_rows
FROM parsed_trips
"""

DUPLICATE_TRIPS_SQL = """
SELECT row_id, kept_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY pickup, trip_distance, total_amount) AS kept_row_id
  FROM parsed_trips WHERE reason IS NULL)
WHERE row_id <> kept_row_id
"""

QUALITY_COUNTS_BY_FILE_SQL = """
SELECT p.source_file, count(*) AS raw_rows, count_if(p.is_timed) AS timed_rows,
       count_if(p.reason IS NULL) AS valid_rows, count(c.row_id) AS clean_rows
FROM parsed_trips p LEFT JOIN clean_trips c ON c.row_id = p.row_id
GROUP BY 1
"""

"""How many cabs are under way at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def peak_cabs_by_day(clean: DataFrame) -> DataFrame:
    """For each calendar date the most trips under way at one instant, and the earliest such instant.

    A trip counts from its pickup until just before its dropoff. It is cut at
    midnight, so every date is swept alone: starts add one, ends take one off, and
    the running sum over the date's instants is the number under way. Starts and
    ends are summed per instant in each task first, so a busy date sends one row
    per instant to its task, not one per trip.
    """
    last_instant = F.expr(f"{DROPOFF} - INTERVAL '0.000001' SECOND")
    day = F.explode(F.sequence(F.to_date(PICKUP), F.to_date(last_instant)))
    days = clean.where(F.col(PICKUP) < F.col(DROPOFF)).select(PICKUP, DROPOFF, day.alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    start = F.struct(F.greatest(PICKUP, midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))
    ends_today = F.to_date(DROPOFF) == F.col("date")
    events = days.select("date", F.inline(F.when(ends_today, F.array(start, end)).otherwise(F.array(start))))
    changes = events.groupBy("date", "at").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("date").orderBy("at"))
    peak = changes.select("date", F.struct((-under_way).alias("fewer"), "at").alias("moment")).groupBy("date").agg(F.min("moment").alias("peak"))
    return peak.select("date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


PEAK_CABS_BY_DAY_SQL = """
WITH dates AS (
  SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', tpep_pickup_datetime),
                                              tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM clean_trips),
instants AS (
  SELECT midnight AS moment FROM dates UNION SELECT tpep_pickup_datetime FROM clean_trips),
started AS (
  SELECT moment, (SELECT count(*) FROM clean_trips WHERE tpep_pickup_datetime <= moment) AS n FROM instants),
ended AS (
  SELECT moment, (SELECT count(*) FROM clean_trips WHERE tpep_dropoff_datetime <= moment) AS n FROM instants),
levels AS (
  SELECT moment, started.n - ended.n AS trips FROM started JOIN ended USING (moment))
SELECT CAST(moment AS DATE) AS date, trips AS peak_trips, moment AS peak_at FROM levels
WHERE trips > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY trips DESC, moment) = 1
"""

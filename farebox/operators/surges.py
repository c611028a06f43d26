"""Places and days with far more pickups than usual there."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import cell

PICKUP = "tpep_pickup_datetime"
WEEKS = 8


def demand_surges(clean: DataFrame, least_trips: int = 5, least_weeks: int = 4, times: float = 2.0) -> DataFrame:
    """Cells and dates with more than `times` the cell's mean trips on the same weekday of the eight weeks before.

    Earlier weeks without trips count as 0, but weeks before the first pickup of all
    trips don't count. Trips are counted per cell and date first, so a busy cell is one
    row per date. The trips are read twice, so pass written ones.
    """
    located = clean.dropna(subset=["pickup_latitude", "pickup_longitude"]).withColumn("date", F.to_date(PICKUP))
    cells = {"lat_cell": cell(F.col("pickup_latitude")), "lon_cell": cell(F.col("pickup_longitude"))}
    per_day = located.withColumns(cells).groupBy("date", *cells).agg(F.count("*").alias("trips"))
    day = F.unix_date("date")
    same_weekday = Window.partitionBy(*cells, F.pmod(day, F.lit(7))).orderBy(day).rangeBetween(-7 * WEEKS, -7)
    weeks = F.least(F.lit(WEEKS), F.floor(F.datediff("date", located.agg(F.min("date")).scalar()) / 7))
    compared = per_day.withColumns({"before": F.coalesce(F.sum("trips").over(same_weekday), F.lit(0)), "weeks": weeks})
    surges = compared.where((F.col("trips") >= least_trips) & (F.col("weeks") >= least_weeks) & (F.col("trips") * F.col("weeks") > F.col("before") * F.lit(times)))
    return surges.select("date", *cells, "trips", (F.col("before") / F.col("weeks")).alias("usual_trips"))


DEMAND_SURGES_SQL = """
WITH per_day AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell,
         CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell, count(*) AS trips
  FROM clean_trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2, 3),
usual AS (
  SELECT a.date, a.lat_cell, a.lon_cell, a.trips, coalesce(sum(b.trips), 0)::DOUBLE AS before,
         least(8, (a.date - (SELECT min(date) FROM per_day)) // 7) AS weeks
  FROM per_day a LEFT JOIN per_day b
    ON a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell AND a.date - b.date BETWEEN 7 AND 56 AND (a.date - b.date) % 7 = 0
  GROUP BY ALL)
SELECT date, lat_cell, lon_cell, trips, before / weeks AS usual_trips
FROM usual WHERE trips >= 5 AND weeks >= 4 AND trips > 2 * before / weeks
"""

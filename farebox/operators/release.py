"""Trip counts for publication, in which no row stands for few trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.routes import ROUTE, routed_trips

#: The levels from finest to coarsest: the period, and whether places are 0.01-degree or 0.1-degree cells.
LEVELS = (("date", "fine"), ("month", "fine"), ("date", "coarse"), ("month", "coarse"))


def release_trip_groups(clean: DataFrame, least: int = 10) -> DataFrame:
    """Publish each trip in the finest group of at least `least` trips; trips that fit in none are withheld.

    A level groups only trips that no finer level published. Trips are summed per
    date and pair of cells first, and the levels are then decided over these sums.
    Sums that are already published are spread out by hash, so they don't burden
    the large groups of coarser levels.
    """
    date = F.to_date("tpep_pickup_datetime")
    coarse = {f"coarse_{name}": F.round(F.col(degrees) * F.lit(10.0)).cast("bigint") for name, degrees in ROUTE.items()}
    places = {"fine": list(ROUTE), "coarse": list(coarse)}
    trips = routed_trips(clean).withColumns({"date": date, "month": F.trunc(date, "month"), **coarse})
    sums = {"trips": F.count("*"), "minutes": F.sum("trip_duration_min"), "priced": F.count("total_amount"), "amount": F.sum("total_amount")}
    rows = trips.groupBy("date", "month", *ROUTE, *coarse).agg(*(total.alias(name) for name, total in sums.items()))
    rows = rows.withColumn("level", F.lit(None).cast("int"))
    published = F.when(F.col("level").isNotNull(), F.xxhash64("date", *ROUTE))
    for level, (period, size) in enumerate(LEVELS, 1):
        together = F.sum("trips").over(Window.partitionBy(period, *places[size], published))
        rows = rows.withColumn("level", F.coalesce("level", F.when(together >= least, level)))

    def by_level(values: list[str]):
        return F.element_at(F.array(*values), F.col("level"))

    period = by_level([period for period, _ in LEVELS]).alias("period_start")
    cells = [by_level([places[size][i] for _, size in LEVELS]).alias(name) for i, name in enumerate(ROUTE)]
    groups = rows.where("level is not null").groupBy("level", period, *cells).agg(*(F.sum(name).alias(name) for name in sums))
    mean_fare = F.when(F.col("priced") >= least, F.col("amount") / F.col("priced"))
    return groups.select("level", "period_start", *ROUTE, "trips", (F.col("minutes") / F.col("trips")).alias("avg_duration"), mean_fare.alias("avg_fare"))


RELEASE_TRIP_GROUPS_SQL = """
WITH trips AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
         [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude] AS places,
         [CAST(round(x * 100.0::DOUBLE) AS BIGINT) FOR x IN places] AS fine,
         [CAST(round(x * 10.0::DOUBLE) AS BIGINT) FOR x IN places] AS coarse, trip_duration_min, total_amount
  FROM clean_trips
  WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL),
first AS (SELECT *, count(*) OVER (PARTITION BY date, fine) AS n1 FROM trips),
second AS (SELECT *, count(*) OVER (PARTITION BY month, fine) AS n2 FROM first WHERE n1 < 10),
third AS (SELECT *, count(*) OVER (PARTITION BY date, coarse) AS n3 FROM second WHERE n2 < 10),
fourth AS (SELECT *, count(*) OVER (PARTITION BY month, coarse) AS n4 FROM third WHERE n3 < 10),
published AS (
  SELECT 1 AS level, date AS period_start, fine AS cells, trip_duration_min, total_amount FROM first WHERE n1 >= 10
  UNION ALL SELECT 2, month, fine, trip_duration_min, total_amount FROM second WHERE n2 >= 10
  UNION ALL SELECT 3, date, coarse, trip_duration_min, total_amount FROM third WHERE n3 >= 10
  UNION ALL SELECT 4, month, coarse, trip_duration_min, total_amount FROM fourth WHERE n4 >= 10)
SELECT level, period_start, cells[1] AS pickup_lat_cell, cells[2] AS pickup_lon_cell, cells[3] AS dropoff_lat_cell,
       cells[4] AS dropoff_lon_cell, count(*) AS trips, avg(trip_duration_min) AS avg_duration,
       CASE WHEN count(total_amount) >= 10 THEN avg(total_amount) END AS avg_fare
FROM published GROUP BY level, period_start, cells
"""

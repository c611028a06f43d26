"""Rides that two parties on the same route could have shared."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.routes import ROUTE, routed_trips


def _chained(spans: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Number the chains of spans that follow each other within so many minutes, from 1 for each key."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    apart = F.col("start") > F.lag("end").over(in_order) + F.make_dt_interval(mins=F.lit(minutes))
    spans = spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    return spans.withColumn("chain", F.sum("apart").over(in_order)).drop("apart")


def _whole(keys: list[str], chains: DataFrame, *more) -> DataFrame:
    return chains.groupBy(*keys).agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"), *more)


def shared_ride_savings(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """Per route its trips and the most pairs of trips that start within `minutes` of each other, each trip in one pair.

    Trips that follow each other closely form a chain, and a chain of n trips gives
    n / 2 pairs, rounded down. Chains are found within each date. Only a date's first
    and last chain can go on beyond midnight, so a route's dates are then joined from
    three rows each: these two, and the sum of all chains between them.
    """
    trips = routed_trips(clean).groupBy(*ROUTE, F.col("tpep_pickup_datetime").alias("start")).agg(F.count("*").alias("trips"))
    daily = [*ROUTE, "date"]
    chains = _chained(trips.withColumns({"date": F.to_date("start"), "end": F.col("start")}), daily, minutes)
    # The date's last chain is known while its trips are in order, so that its chains need no sort of their own.
    chains = _whole([*daily, "chain", "last"], chains.withColumn("last", F.max("chain").over(Window.partitionBy(*daily))))
    chains = chains.withColumn("part", F.when(F.col("chain") == 1, "first").when(F.col("chain") == F.col("last"), "last").otherwise("between"))
    pairs = F.floor(F.col("trips") / 2)
    parts = _whole([*daily, "part"], chains, F.sum(F.when(F.col("part") == "between", pairs)).alias("settled"))
    joined = _whole([*ROUTE, "chain"], _chained(parts, list(ROUTE), minutes), F.sum("settled").alias("settled"))
    return joined.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.coalesce("settled", pairs)).alias("saved_rides"))


SHARED_RIDE_SAVINGS_SQL = """
WITH routed AS (
  SELECT CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS pickup_lat_cell,
         CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS pickup_lon_cell,
         CAST(round(dropoff_latitude * 100.0::DOUBLE) AS BIGINT) AS dropoff_lat_cell,
         CAST(round(dropoff_longitude * 100.0::DOUBLE) AS BIGINT) AS dropoff_lon_cell,
         row_id, tpep_pickup_datetime AS picked_up
  FROM clean_trips
  WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL),
gaps AS (
  SELECT *, coalesce(picked_up > lag(picked_up) OVER (
    PARTITION BY pickup_lat_cell, pickup_lon_cell, dropoff_lat_cell, dropoff_lon_cell ORDER BY picked_up, row_id) + INTERVAL 5 MINUTE, true) AS apart
  FROM routed),
chains AS (
  SELECT *, sum(apart::INT) OVER (
    PARTITION BY pickup_lat_cell, pickup_lon_cell, dropoff_lat_cell, dropoff_lon_cell ORDER BY picked_up, row_id) AS chain
  FROM gaps),
sizes AS (SELECT pickup_lat_cell, pickup_lon_cell, dropoff_lat_cell, dropoff_lon_cell, chain, count(*) AS n FROM chains GROUP BY ALL)
SELECT pickup_lat_cell, pickup_lon_cell, dropoff_lat_cell, dropoff_lon_cell,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_rides
FROM sizes GROUP BY ALL
"""

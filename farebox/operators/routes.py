"""What a route usually costs, and the trips that cost far more.

A route leads from one 0.01-degree cell to another; the way back is another route.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import cell

ROUTE = {
    "pickup_lat_cell": "pickup_latitude",
    "pickup_lon_cell": "pickup_longitude",
    "dropoff_lat_cell": "dropoff_latitude",
    "dropoff_lon_cell": "dropoff_longitude",
}


def routed_trips(clean: DataFrame) -> DataFrame:
    """Trips with both places known, with the four cells of their route."""
    return clean.dropna(subset=list(ROUTE.values())).withColumns({name: cell(F.col(degrees)) for name, degrees in ROUTE.items()})


def usual_cents(priced: DataFrame) -> DataFrame:
    """Per route its trips and the exact median of their cents, as the two middle values low and high.

    Equal amounts of a route are counted first, and a running count over the
    distinct amounts finds the middle. So a route with very many trips is as many
    rows as it has different amounts.
    """
    counted = priced.groupBy(*ROUTE, "cents").agg(F.count("*").alias("n"))
    route = Window.partitionBy(*ROUTE)
    placed = counted.withColumns({"upto": F.sum("n").over(route.orderBy("cents")), "trips": F.sum("n").over(route)})

    def value_at(rank):
        return F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("cents")))

    low, high = F.floor((F.col("trips") - 1) / 2), F.floor(F.col("trips") / 2)
    return placed.groupBy(*ROUTE).agg(F.max("trips").alias("route_trips"), value_at(low).alias("low"), value_at(high).alias("high"))


def route_fare_outliers(clean: DataFrame, times: float = 2.0) -> DataFrame:
    """Trips whose total amount is more than `times` the median of their route.

    Amounts are compared in whole cents. The trips are read twice, so pass written ones.
    """
    cents = F.round(F.col("total_amount") * F.lit(100.0)).cast("bigint")
    priced = routed_trips(clean.where("total_amount is not null")).select("row_id", "total_amount", "is_anomaly", *ROUTE, cents.alias("cents"))
    median = (F.col("low") + F.col("high")) / F.lit(2.0)
    joined = priced.join(usual_cents(priced), list(ROUTE)).where(F.col("cents") > median * F.lit(times))
    return joined.select("row_id", "total_amount", (median / F.lit(100.0)).alias("usual_amount"), "route_trips", "is_anomaly")


ROUTE_FARE_OUTLIERS_SQL = """
WITH priced AS (
  SELECT row_id, total_amount, is_anomaly, CAST(round(total_amount * 100.0::DOUBLE) AS BIGINT) AS cents,
         [round(pickup_latitude * 100.0::DOUBLE), round(pickup_longitude * 100.0::DOUBLE),
          round(dropoff_latitude * 100.0::DOUBLE), round(dropoff_longitude * 100.0::DOUBLE)] AS route
  FROM clean_trips
  WHERE total_amount IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL),
usual AS (SELECT route, median(cents) AS cents, count(*) AS trips FROM priced GROUP BY 1)
SELECT row_id, total_amount, usual.cents / 100.0::DOUBLE AS usual_amount, trips AS route_trips, is_anomaly
FROM priced JOIN usual USING (route) WHERE priced.cents > 2 * usual.cents
"""

"""Areas of busy pickup cells, as groups of neighbours on a grid of 0.001 degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.components import smallest_reachable

CELL = ("lat_cell", "lon_cell")

#: Steps to half of a cell's eight neighbours; the other half are the same links seen from the other end.
STEPS = ((0, 1), (1, -1), (1, 0), (1, 1))


def pickup_cells(clean: DataFrame) -> DataFrame:
    """Clean trips per 0.001-degree pickup cell."""
    located = clean.dropna(subset=["pickup_latitude", "pickup_longitude"])
    lat, lon = (F.round(F.col(degrees) * F.lit(1000.0)).cast("bigint") for degrees in ("pickup_latitude", "pickup_longitude"))
    return located.groupBy(lat.alias("lat_cell"), lon.alias("lon_cell")).agg(F.count("*").alias("trips"))


def join_busy_cells(cells: DataFrame, times: float = 2.0) -> DataFrame:
    """Cells with more than `times` the mean trips, each with its hotspot's smallest cell and total trips.

    A hotspot holds all busy cells reachable over neighbours, corners included. The
    cells are read several times, so pass written ones.
    """
    mean = cells.agg(F.avg("trips")).scalar()
    busy = cells.where(F.col("trips") > mean * F.lit(times)).withColumn("node", F.struct(*CELL))
    steps = F.array(*(F.struct(*((F.col(name) + step).alias(name) for name, step in zip(CELL, by, strict=True))) for by in STEPS))
    links = busy.select(F.col("node").alias("a"), F.explode(steps).alias("b")).join(busy.select(F.col("node").alias("b")), "b", "left_semi")
    placed = busy.join(smallest_reachable(links.select("a", "b")), "node", "left").withColumn("hotspot", F.coalesce("component", "node"))
    placed = placed.select(*CELL, "trips", F.col("hotspot.lat_cell").alias("hotspot_lat"), F.col("hotspot.lon_cell").alias("hotspot_lon"))
    totals = placed.groupBy("hotspot_lat", "hotspot_lon").agg(F.sum("trips").alias("hotspot_trips"))
    return placed.join(totals, ["hotspot_lat", "hotspot_lon"]).select(*CELL, "trips", "hotspot_lat", "hotspot_lon", "hotspot_trips")

"""Pickup cells and the demand model's zone code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell(degrees: Column) -> Column:
    """0.01-degree cell index: degrees x 100 in double arithmetic, rounded half away from zero."""
    return F.round(degrees * F.lit(100.0)).cast("bigint")


def zone_code(lat: Column, lon: Column) -> Column:
    """Zone code lat_cell + 10 x lon_cell. Distant cells can share a code; null if either part is null."""
    return (F.round(lat * F.lit(100.0)) + F.lit(10.0) * F.round(lon * F.lit(100.0))).cast("bigint")

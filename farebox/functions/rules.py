"""Validity rules, anomaly flag, buckets and calendar columns of a clean trip.

Every comparison with a missing value counts as false: a null value breaks no
range rule and raises no anomaly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows equal in these columns (nulls equal) are copies of one trip.
DEDUP_KEY = ("tpep_pickup_datetime", "trip_distance", "total_amount")

# Valid ranges: distance (0, 500] miles, passengers [0, 8], total above 0,
# duration (0, 1440] minutes, latitudes [40, 42], longitudes [-75, -72].
MAX_DISTANCE = 500.0
MAX_PASSENGERS = 8
MAX_DURATION_MIN = 1440.0
LAT_RANGE = (40.0, 42.0)
LON_RANGE = (-75.0, -72.0)

# Anomaly thresholds: under 1.5 per mile on trips over 5 miles, over 120 minutes, over 150.
CHEAP_PER_MILE = 1.5
CHEAP_MIN_DISTANCE = 5.0
LONG_DURATION_MIN = 120.0
HIGH_TOTAL = 150.0

# Day periods in the order a day runs through them.
PERIODS = ("madrugada", "manhã", "tarde", "noite")


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _outside(c: Column, low: float, high: float) -> Column:
    return _false_if_null((c < low) | (c > high))


def range_rules(duration: Column) -> list[tuple[str, Column]]:
    """Range rules of a timed row, each true when broken, in attribution order."""
    distance = F.col("trip_distance")
    return [
        ("distance", _false_if_null((distance <= 0) | (distance > MAX_DISTANCE))),
        ("passengers", _outside(F.col("passenger_count"), 0, MAX_PASSENGERS)),
        ("total", _false_if_null(F.col("total_amount") <= 0)),
        ("duration", _false_if_null((duration <= 0) | (duration > MAX_DURATION_MIN))),
        ("pickup_latitude", _outside(F.col("pickup_latitude"), *LAT_RANGE)),
        ("pickup_longitude", _outside(F.col("pickup_longitude"), *LON_RANGE)),
        ("dropoff_latitude", _outside(F.col("dropoff_latitude"), *LAT_RANGE)),
        ("dropoff_longitude", _outside(F.col("dropoff_longitude"), *LON_RANGE)),
    ]


def rejection_rules(
    pickup: Column, dropoff: Column, duration: Column
) -> list[tuple[str, Column]]:
    """All cleaning rules in the order a rejected row is attributed to them."""
    return [("pickup_time", pickup.isNull()), ("dropoff_time", dropoff.isNull())] + range_rules(duration)


def rejection_reason(pickup: Column, dropoff: Column, duration: Column) -> Column:
    """Name of the first rule a row breaks, or null for a row that passes them all.

    One flat CASE with a branch per rule, which code generation can split into
    small methods.
    """
    reason = None
    for name, broken in rejection_rules(pickup, dropoff, duration):
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason


def is_valid(duration: Column) -> Column:
    """True when a timed row breaks no range rule (times are checked separately)."""
    broken = F.lit(False)
    for _, rule in range_rules(duration):
        broken = broken | rule
    return ~broken


def is_anomaly(distance: Column, total: Column, duration: Column, per_mile: Column) -> Column:
    """Cheap long trip, very long trip or very expensive trip; never null."""
    cheap_long = _false_if_null((per_mile < CHEAP_PER_MILE) & (distance > CHEAP_MIN_DISTANCE))
    return (
        cheap_long
        | _false_if_null(duration > LONG_DURATION_MIN)
        | _false_if_null(total > HIGH_TOTAL)
    )


def _right_closed_bins(value: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    out = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        hit = (value > low) & (value <= high)
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out


def distance_category(distance: Column) -> Column:
    """(0, 2] curta, (2, 10] media, (10, 500] longa, otherwise null."""
    return _right_closed_bins(distance, (0.0, 2.0, 10.0, 500.0), ("curta", "media", "longa"))


def duration_category(duration: Column) -> Column:
    """(0, 5] muito_curta, (5, 30] normal, (30, 1440] longa, otherwise null."""
    return _right_closed_bins(duration, (0.0, 5.0, 30.0, 1440.0), ("muito_curta", "normal", "longa"))


def day_period(hour: Column) -> Column:
    """Hours 5-11 manhã, 12-16 tarde, 17-20 noite, the rest madrugada."""
    return (
        F.when((hour >= 5) & (hour < 12), F.lit("manhã"))
        .when((hour >= 12) & (hour < 17), F.lit("tarde"))
        .when((hour >= 17) & (hour < 21), F.lit("noite"))
        .otherwise(F.lit("madrugada"))
    )


def is_weekend(ts: Column) -> Column:
    """True for a Saturday or Sunday (weekday counts Monday as 0)."""
    return F.weekday(ts) >= 5

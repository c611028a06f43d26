"""Column expressions shared by every job: time parsing, rules, labels and geo cells."""

from farebox.functions.times import parse_wallclock, minutes_between
from farebox.functions.rules import (
    DEDUP_KEY,
    is_anomaly,
    rejection_reason,
    is_valid,
    distance_category,
    duration_category,
    day_period,
    is_weekend,
    PERIODS,
)
from farebox.functions.labels import payment_label, vendor_label, weekday_label, day_order
from farebox.functions.geo import cell, zone_code

__all__ = [
    "parse_wallclock",
    "minutes_between",
    "DEDUP_KEY",
    "is_anomaly",
    "rejection_reason",
    "is_valid",
    "distance_category",
    "duration_category",
    "day_period",
    "is_weekend",
    "PERIODS",
    "payment_label",
    "vendor_label",
    "weekday_label",
    "day_order",
    "cell",
    "zone_code",
]

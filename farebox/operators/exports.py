"""The tables that readers without Spark get, each with a label and one figure per line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import day_order, payment_label, vendor_label
from farebox.functions.labels import WEEKDAY_NAMES
from farebox.operators import summaries

PICKUP = "tpep_pickup_datetime"


def _daily_revenue(clean: DataFrame) -> DataFrame:
    days = summaries.daily_summary(clean)
    return days.select(F.col("date").alias("place"), F.col("date").cast("string").alias("label"), F.col("total_revenue").alias("value"))


def _trips_by_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("hour").alias("place")).agg(F.count("*").alias("value")).withColumn("label", F.col("place").cast("string"))


def _trips_by_weekday(clean: DataFrame) -> DataFrame:
    """All seven days; those without trips have no value."""
    days = clean.sparkSession.createDataFrame(list(enumerate(WEEKDAY_NAMES, 1)), "place int, label string")
    return days.join(clean.groupBy(day_order(F.col(PICKUP)).alias("place")).agg(F.count("*").alias("value")), "place", "left")


def _revenue_by(label: Callable[[Column], Column], code: str) -> Callable[[DataFrame], DataFrame]:
    def table(clean: DataFrame) -> DataFrame:
        revenue = F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("value")
        return clean.groupBy(label(F.col(code)).alias("label")).agg(revenue).withColumn("place", F.col("label"))

    return table


#: Each table has a label, a value and its line's place among the others.
EXPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily": _daily_revenue,
    "hourly": _trips_by_hour,
    "weekday": _trips_by_weekday,
    "payment": _revenue_by(payment_label, "payment_type"),
    "vendor": _revenue_by(vendor_label, "VendorID"),
}

"""Exact percentiles of a column of any length, without gathering its values in one place."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, column: str, quantiles: dict[str, float], width: float = 1.0) -> DataFrame:
    """One row with a column per quantile, interpolated between the two neighbouring values.

    Of n sorted values, the fraction q lies at place (n - 1) q. Equal values are
    counted, and the counts are summed over ranges of the given width. Only the
    ranges that hold a wanted place are then sorted, each in a task of its own.
    Nulls don't count, and without values every quantile is null.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("range", F.floor(F.col("value") / F.lit(width)))
    every = Window.partitionBy()
    ranges = counted.groupBy("range").agg(F.sum("n").alias("inside"))
    ranges = ranges.withColumns({"before": F.sum("inside").over(every.orderBy("range")) - F.col("inside"), "total": F.sum("inside").over(every)})
    places = []
    for name, q in quantiles.items():
        place = (F.col("total") - 1) * F.lit(float(q))
        part = place - F.floor(place)
        places += [F.struct(F.lit(name).alias("name"), F.floor(place).alias("place"), (1 - part).alias("weight"))]
        places += [F.struct(F.lit(name).alias("name"), F.ceil(place).alias("place"), part.alias("weight"))]
    wanted = ranges.withColumn("places", F.filter(F.array(*places), lambda p: (p["place"] >= F.col("before")) & (p["place"] < F.col("before") + F.col("inside"))))
    wanted = wanted.where(F.size("places") > 0).select(F.col("range").alias("chosen"), "before", "places")

    found = counted.join(wanted, F.col("range").eqNullSafe(F.col("chosen")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    found = found.withColumn("upto", upto).select("value", "n", "upto", F.inline("places"))
    found = found.where((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))

    return found.agg(*(F.sum(F.when(F.col("name") == name, F.col("weight") * F.col("value"))).alias(name) for name in quantiles))

"""How long a trip will take, from what is known at its pickup."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.routes import ROUTE, routed_trips

PICKUP, MINUTES = "tpep_pickup_datetime", "trip_duration_min"

#: What the model reads, as SQL over a trip at its pickup. A missing code is a value of its own.
FEATURES = {
    "clock": "hour(tpep_pickup_datetime) + minute(tpep_pickup_datetime) / 60",
    "weekday": "weekday(tpep_pickup_datetime)",
    "north": "dropoff_latitude - pickup_latitude",
    "east": "(dropoff_longitude - pickup_longitude) * cos(radians(pickup_latitude))",
    "apart": "sqrt(pow(dropoff_latitude - pickup_latitude, 2) + pow((dropoff_longitude - pickup_longitude) * cos(radians(pickup_latitude)), 2))",
    "from_lat": "pickup_latitude",
    "from_lon": "pickup_longitude",
    "passengers": "coalesce(passenger_count, -1)",
    "vendor": "coalesce(VendorID, -1)",
    "rate": "coalesce(RatecodeID, -1)",
}

#: Training trips that a task of the forest reads at most, about. Each takes some 300 bytes while the forest grows.
TASK_TRIPS = 250_000

FOREST_PARAMS = dict(numTrees=40, maxDepth=8, minInstancesPerNode=10, subsamplingRate=0.7, seed=42)


def split_latest_month(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips with all four coordinates: those before the calendar month of the latest pickup, and those of that month."""
    located = routed_trips(clean)
    latest = F.trunc(located.agg(F.max(PICKUP)).scalar(), "month")
    return located.where(F.to_date(PICKUP) < latest), located.where(F.to_date(PICKUP) >= latest)


def dealt_out(training: DataFrame, task_trips: int = TASK_TRIPS) -> DataFrame:
    """The same trips in parts of about `task_trips`, however large the files are that they are read from. Fewer stay as they are."""
    parts = -(-training.count() // task_trips)
    return training.repartition(parts, "row_id") if parts > 1 else training


def fit_duration_model(training: DataFrame, **params) -> PipelineModel:
    """Fit a forest to the logarithm of the minutes, so that a few very long trips don't raise all estimates."""
    features = ", ".join(f"{sql} AS {name}" for name, sql in FEATURES.items())
    forest = RandomForestRegressor(labelCol="log_minutes", predictionCol="log_estimate", **{**FOREST_PARAMS, **params})
    stages = [SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"), VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    return Pipeline(stages=stages).fit(dealt_out(training).withColumn("log_minutes", F.log1p(MINUTES)))


def estimate_durations(model: PipelineModel, training: DataFrame, trips: DataFrame) -> DataFrame:
    """The model's minutes for each trip, beside its actual ones and the training mean of its route, or of all routes."""
    routes = training.groupBy(*ROUTE).agg(F.avg(MINUTES).alias("route_min"))
    every = training.agg(F.avg(MINUTES)).scalar()
    scored = model.transform(trips).join(routes, list(ROUTE), "left")
    estimate = F.greatest(F.lit(0.0), F.expm1("log_estimate"))
    return scored.select("row_id", F.col(MINUTES).alias("actual_min"), F.coalesce("route_min", every).alias("route_min"), estimate.alias("predicted_min"))


def without_estimates(trips: DataFrame) -> DataFrame:
    """The empty result for trips that no earlier month precedes."""
    return trips.where("false").select("row_id", *(F.col(MINUTES).alias(name) for name in ("actual_min", "route_min", "predicted_min")))

"""Historical demand groups and the boosted-tree demand model.

Demand is the number of clean trips per (pickup hour, day of week, zone code)
over all loaded history, so it is a total and not a rate. The model is MLlib's
gradient-boosted regression trees with hour, weekday and zone as numeric
features. The train/test split is a hash of the group key and the seed, so the
same groups are held out whatever the partitioning or run.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import cell, zone_code

PICKUP = "tpep_pickup_datetime"
GROUP_KEY = ("hora", "dia_semana", "zona")
MIN_GROUP_TRIPS = 5
HIGH_DEMAND = 50.0
SPLIT_SEED = 42
TEST_PERCENT = 20
# Boosted trees: 100 trees of depth 6, learning rate 0.1, squared error.
GBT_PARAMS = dict(maxIter=100, maxDepth=6, stepSize=0.1, lossType="squared", maxBins=256, seed=SPLIT_SEED)


def demand_trips(clean: DataFrame) -> DataFrame:
    """Clean trips with a usable pickup latitude (present and not 0)."""
    lat = F.col("pickup_latitude")
    return clean.where(lat.isNotNull() & (lat != 0) & F.col(PICKUP).isNotNull())


def _group_columns():
    return [
        F.hour(PICKUP).alias("hora"),
        F.dayofweek(PICKUP).alias("dia_semana"),
    ]


def demand_table(clean: DataFrame, min_trips: int = MIN_GROUP_TRIPS) -> DataFrame:
    """Trips per (hour, Sunday-first weekday, zone code), keeping groups above min_trips."""
    return (
        demand_trips(clean)
        .groupBy(*_group_columns(), zone_code(F.col("pickup_latitude"), F.col("pickup_longitude")).alias("zona"))
        .agg(F.count(F.lit(1)).alias("demanda"))
        .where(F.col("demanda") > min_trips)
    )


DEMAND_TABLE_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hora, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dia_semana,
       CAST(round(pickup_latitude * 100.0::DOUBLE) + 10 * round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS zona,
       count(*) AS demanda
FROM clean_trips WHERE pickup_latitude IS NOT NULL AND pickup_latitude != 0
GROUP BY 1, 2, 3 HAVING count(*) > 5
"""


def high_demand_groups(demand: DataFrame, threshold: float = HIGH_DEMAND) -> DataFrame:
    return demand.where(F.col("demanda") > threshold)


HIGH_DEMAND_GROUPS_SQL = f"SELECT * FROM ({DEMAND_TABLE_SQL}) WHERE demanda > 50"


def cell_demand_table(clean: DataFrame, min_trips: int = MIN_GROUP_TRIPS) -> DataFrame:
    """Demand per hour, weekday and 0.01-degree pickup cell, which never merges distant places."""
    return (
        demand_trips(clean)
        .groupBy(
            *_group_columns(),
            cell(F.col("pickup_latitude")).alias("lat_cell"),
            cell(F.col("pickup_longitude")).alias("lon_cell"),
        )
        .agg(F.count(F.lit(1)).alias("demanda"))
        .where(F.col("demanda") > min_trips)
    )


CELL_DEMAND_TABLE_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hora, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dia_semana,
       CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell,
       CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell, count(*) AS demanda
FROM clean_trips WHERE pickup_latitude IS NOT NULL AND pickup_latitude != 0
GROUP BY 1, 2, 3, 4 HAVING count(*) > 5
"""


def _zoned_trips(clean: DataFrame) -> DataFrame:
    return demand_trips(clean).where(F.col("pickup_longitude").isNotNull()).withColumn(
        "zona", zone_code(F.col("pickup_latitude"), F.col("pickup_longitude"))
    )


def zone_code_collisions(clean: DataFrame) -> DataFrame:
    """Zone codes fed by two or more distinct pickup cells.

    Trips are first counted per (zona, cell), which pre-aggregates a hot cell in
    every task; the second aggregation runs over cells, not trips.
    """
    per_cell = _zoned_trips(clean).groupBy(
        "zona", cell(F.col("pickup_latitude")).alias("lat_cell"), cell(F.col("pickup_longitude")).alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return (
        per_cell.groupBy("zona")
        .agg(F.count(F.lit(1)).alias("cells"), F.sum("trips").alias("trips"))
        .where(F.col("cells") >= 2)
    )


ZONE_CODE_COLLISIONS_SQL = """
SELECT zona, count(*) AS cells, sum(trips)::BIGINT AS trips FROM (
  SELECT CAST(round(pickup_latitude * 100.0::DOUBLE) + 10 * round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS zona,
         round(pickup_latitude * 100.0::DOUBLE) AS lat_cell, round(pickup_longitude * 100.0::DOUBLE) AS lon_cell,
         count(*) AS trips
  FROM clean_trips
  WHERE pickup_latitude IS NOT NULL AND pickup_latitude != 0 AND pickup_longitude IS NOT NULL
  GROUP BY 1, 2, 3)
GROUP BY zona HAVING count(*) >= 2
"""


def top_demand_zones(clean: DataFrame, top: int = 10) -> DataFrame:
    """Busiest zone codes over all history; every zone tied at the boundary is kept.

    The ranking runs over one row per zone code, a table bounded by the number
    of distinct codes rather than by the number of trips.
    """
    per_zone = _zoned_trips(clean).groupBy("zona").agg(F.count(F.lit(1)).alias("trips"))
    rank = F.rank().over(Window.orderBy(F.desc("trips")))
    return per_zone.withColumn("zone_rank", rank.cast("int")).where(F.col("zone_rank") <= top)


TOP_DEMAND_ZONES_SQL = """
SELECT zona, trips, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS zone_rank FROM (
  SELECT CAST(round(pickup_latitude * 100.0::DOUBLE) + 10 * round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS zona,
         count(*) AS trips
  FROM clean_trips
  WHERE pickup_latitude IS NOT NULL AND pickup_latitude != 0 AND pickup_longitude IS NOT NULL GROUP BY 1)
QUALIFY rank() OVER (ORDER BY trips DESC) <= 10
"""


def top_zones_by_hour(clean: DataFrame, top: int = 5) -> DataFrame:
    per_zone = _zoned_trips(clean).groupBy("hour", "zona").agg(F.count(F.lit(1)).alias("trips"))
    rank = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("trips")))
    return per_zone.withColumn("zone_rank", rank.cast("int")).where(F.col("zone_rank") <= top)


TOP_ZONES_BY_HOUR_SQL = """
SELECT hour, zona, trips, CAST(rank() OVER (PARTITION BY hour ORDER BY trips DESC) AS INTEGER) AS zone_rank FROM (
  SELECT hour,
         CAST(round(pickup_latitude * 100.0::DOUBLE) + 10 * round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS zona,
         count(*) AS trips
  FROM clean_trips
  WHERE pickup_latitude IS NOT NULL AND pickup_latitude != 0 AND pickup_longitude IS NOT NULL GROUP BY 1, 2)
QUALIFY rank() OVER (PARTITION BY hour ORDER BY trips DESC) <= 5
"""


def demand_features(demand: DataFrame) -> DataFrame:
    """Groups with a zone code, the label being demand as a double."""
    return demand.where(F.col("zona").isNotNull()).select(
        *GROUP_KEY, F.col("demanda").cast("double").alias("label")
    )


DEMAND_FEATURES_SQL = f"""
SELECT hora, dia_semana, zona, CAST(demanda AS DOUBLE) AS label FROM ({DEMAND_TABLE_SQL}) WHERE zona IS NOT NULL
"""


def split_marks(seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT):
    """True for test rows: a hash of the group key and the seed, in [0, 100), below test_percent."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in GROUP_KEY]), F.lit(100))
    return bucket < test_percent


def demand_split(features: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    return features.select(
        *GROUP_KEY, F.col("label").cast("bigint").alias("demanda"), split_marks(seed, test_percent).alias("is_test")
    )


def demand_pipeline(**params) -> Pipeline:
    gbt_params = {**GBT_PARAMS, **params}
    # Unusable requests are scored with missing features and their results masked afterwards.
    assembler = VectorAssembler(inputCols=list(GROUP_KEY), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction", **gbt_params)
    return Pipeline(stages=[assembler, gbt])


def fit_demand_model(split: DataFrame, **params) -> PipelineModel:
    """Fit on the train rows only. The demand table is bounded by hours x weekdays x zone codes."""
    train = split.where(~F.col("is_test")).select(*GROUP_KEY, F.col("demanda").cast("double").alias("label"))
    return demand_pipeline(**params).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features")


def evaluate_demand_model(scored: DataFrame) -> DataFrame:
    """Test-row RMSE of the model against predicting the mean train demand, in one aggregation.

    The baseline error expands as mean(d^2) - 2 m mean(d) + m^2 over test rows,
    with m the train mean, so no second pass or join is needed.
    """
    test = F.col("is_test")
    demand = F.col("demanda").cast("double")
    sums = scored.agg(
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(~test, demand)).alias("_m"),
        F.avg(F.when(test, F.pow(F.col("prediction") - demand, 2))).alias("_mse"),
        F.avg(F.when(test, demand)).alias("_d1"),
        F.avg(F.when(test, demand * demand)).alias("_d2"),
    )
    baseline_mse = F.col("_d2") - F.lit(2.0) * F.col("_m") * F.col("_d1") + F.col("_m") * F.col("_m")
    return sums.select(
        "test_rows",
        F.sqrt("_mse").alias("rmse"),
        F.when(baseline_mse.isNotNull(), F.sqrt(F.greatest(baseline_mse, F.lit(0.0)))).alias("baseline_rmse"),
    )


def request_zone(requests: DataFrame) -> DataFrame:
    """The request's zone code, else the zone of its two coordinates when both are present."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    lat = F.nanvl(lat, F.lit(None).cast("double"))
    lon = F.nanvl(lon, F.lit(None).cast("double"))
    return requests.withColumn("zona", F.coalesce(F.col("zona"), zone_code(lat, lon)))


def predict_demand(model: PipelineModel, requests: DataFrame, threshold: float = HIGH_DEMAND) -> DataFrame:
    """Score requests in one pass; invalid ones (hour, weekday or zone unusable) get null results."""
    zoned = request_zone(requests)
    is_valid = F.coalesce(
        F.col("hora").between(0, 23) & F.col("dia_semana").between(1, 7) & F.col("zona").isNotNull(),
        F.lit(False),
    )
    scored = score(model, zoned.withColumn("is_valid", is_valid))
    masked = scored.withColumn("prediction", F.when(F.col("is_valid"), F.col("prediction")))
    return classify_demand(masked, threshold).select(
        "request_id", "hora", "dia_semana", "zona", "is_valid", "prediction", "estimated_trips", "is_high_demand"
    )


def classify_demand(scored: DataFrame, threshold: float = HIGH_DEMAND) -> DataFrame:
    """Estimated trips (prediction clamped at 0, truncated) and the high-demand flag (raw prediction above threshold)."""
    prediction = F.col("prediction")
    return scored.withColumns(
        {
            "estimated_trips": F.when(
                prediction.isNotNull(), F.floor(F.greatest(prediction, F.lit(0.0))).cast("bigint")
            ),
            "is_high_demand": prediction > threshold,
        }
    )


def week_of_requested_zones(requests: DataFrame) -> DataFrame:
    """Every hour of a week for each distinct zone that requests name or lie in."""
    zones = request_zone(requests).select("zona").where("zona is not null").distinct()
    days = zones.withColumn("dia_semana", F.explode(F.sequence(F.lit(1), F.lit(7))))
    return days.withColumn("hora", F.explode(F.sequence(F.lit(0), F.lit(23))))


def forecast_week(model: PipelineModel, requests: DataFrame, threshold: float = HIGH_DEMAND) -> DataFrame:
    """Estimated trips of every requested zone for a whole week, by a model fitted earlier."""
    scored = classify_demand(score(model, week_of_requested_zones(requests)), threshold)
    return scored.select("zona", "dia_semana", "hora", "prediction", "estimated_trips", "is_high_demand")


def last_two_years(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The demand groups of the latest pickup year and of the year before, each built from its own trips alone."""
    year = F.year(PICKUP)
    last = clean.agg(F.max(year)).first()[0] or 0
    return tuple(demand_features(demand_table(clean.where(year == y))).withColumn("demanda", F.col("label").cast("bigint")) for y in (last, last - 1))


def backtest(groups: DataFrame, prior: DataFrame, **params) -> DataFrame:
    """Predict the demand of `groups` by a model fitted on `prior` alone, beside what the same group had there.

    No rows if either table is empty.
    """
    if prior.isEmpty() or groups.isEmpty():
        groups = groups.where("false").withColumn("prediction", F.lit(None).cast("double"))
    else:
        groups = score(demand_pipeline(**params).fit(prior.drop("demanda")), groups)
    before = prior.select(*GROUP_KEY, F.col("demanda").alias("prior_demanda"))
    return groups.join(before, list(GROUP_KEY), "left").select(*GROUP_KEY, "demanda", "prior_demanda", "prediction")

"""Demand groups, the repeatable split and the boosted-tree model."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farebox.operators import demand
from farebox.plans import batch, reports


def test_threshold_and_null_zone(spark):
    rows = [("2016-01-04 10:00:00", 40.75, -73.98)] * 5 + [("2016-01-04 11:00:00", 40.75, -73.98)] * 6
    rows += [("2016-01-04 12:00:00", 40.75, None)] * 6
    df = spark.createDataFrame(rows, "t string, pickup_latitude double, pickup_longitude double").select(
        F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"), "pickup_latitude", "pickup_longitude"
    )
    got = {(r["hora"], r["zona"]): r["demanda"] for r in demand.demand_table(df).collect()}
    assert got == {(11, -69905): 6, (12, None): 6}
    assert demand.demand_features(demand.demand_table(df)).count() == 1


def test_classify_demand(spark):
    df = spark.createDataFrame([(-3.2,), (49.9,), (50.0,), (50.5,)], "prediction double")
    got = [(r["estimated_trips"], r["is_high_demand"]) for r in demand.classify_demand(df).collect()]
    assert got == [(0, False), (49, False), (50, False), (50, True)]


@pytest.fixture(scope="module")
def split(spark, sf001):
    return reports.demand_split(spark, sf001).cache()


def test_split_is_repeatable_and_complete(spark, split):
    again = split.repartition(7).select("hora", "dia_semana", "zona", "is_test")
    a = {(r["hora"], r["dia_semana"], r["zona"]): r["is_test"] for r in split.collect()}
    b = {(r["hora"], r["dia_semana"], r["zona"]): r["is_test"] for r in again.collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.1 < share < 0.3


def test_split_share_on_larger_table(spark):
    keys = spark.range(20000).select(
        (F.col("id") % 24).cast("int").alias("hora"),
        (F.col("id") % 7 + 1).cast("int").alias("dia_semana"),
        (F.col("id") - 70000).alias("zona"),
        F.lit(10.0).alias("label"),
    )
    share = demand.demand_split(keys).agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 <= share <= 0.25


@pytest.fixture(scope="module")
def trained(spark, split, scratch_module):
    model, path = batch.demand_model(spark, split, f"{scratch_module}/models")
    scored = demand.score(model, split).cache()
    return model, path, scored


@pytest.fixture(scope="module")
def scratch_module(tmp_path_factory):
    return str(tmp_path_factory.mktemp("demand"))


def test_model_beats_mean_and_is_finite(trained):
    _, _, scored = trained
    ev = demand.evaluate_demand_model(scored).first()
    assert ev["test_rows"] >= 50
    assert ev["rmse"] < ev["baseline_rmse"]
    assert all(math.isfinite(r["prediction"]) for r in scored.select("prediction").collect())


def test_evaluation_matches_direct_computation(trained):
    _, _, scored = trained
    rows = scored.select("demanda", "is_test", "prediction").collect()
    train = [r["demanda"] for r in rows if not r["is_test"]]
    test = [r for r in rows if r["is_test"]]
    mean = sum(train) / len(train)
    rmse = math.sqrt(sum((r["prediction"] - r["demanda"]) ** 2 for r in test) / len(test))
    base = math.sqrt(sum((mean - r["demanda"]) ** 2 for r in test) / len(test))
    ev = demand.evaluate_demand_model(scored).first()
    assert ev["rmse"] == pytest.approx(rmse)
    assert ev["baseline_rmse"] == pytest.approx(base)


def test_saved_model_reproduces_predictions(spark, split, trained):
    _, path, scored = trained
    reloaded = demand.score(PipelineModel.load(path), split)
    joined = scored.alias("a").join(reloaded.alias("b"), ["hora", "dia_semana", "zona"])
    worst = joined.agg(F.max(F.abs(F.col("a.prediction") - F.col("b.prediction")))).first()[0]
    assert worst <= 1e-9


def test_predict_requests(spark, sf001, trained):
    model, _, _ = trained
    requests = spark.createDataFrame(
        [
            (1, 10, 2, -69905, None, None),
            (2, 10, 2, None, 40.75, -73.98),
            (3, 24, 2, -69905, None, None),
            (4, 10, 0, -69905, None, None),
            (5, None, 2, -69905, None, None),
            (6, 10, 2, None, 40.75, None),
        ],
        "request_id bigint, hora int, dia_semana int, zona bigint, pickup_latitude double, pickup_longitude double",
    )
    got = {r["request_id"]: r for r in demand.predict_demand(model, requests).collect()}
    assert got[1]["is_valid"] and got[2]["is_valid"]
    assert got[2]["zona"] == -69905 and got[1]["prediction"] == got[2]["prediction"]
    for bad in (3, 4, 5, 6):
        assert not got[bad]["is_valid"]
        assert got[bad]["prediction"] is None and got[bad]["estimated_trips"] is None and got[bad]["is_high_demand"] is None


def test_evaluation_without_test_rows(spark):
    scored = spark.createDataFrame(
        [(10, 2, -69905, 8, False, 7.5), (11, 2, -69905, 9, False, 9.5)],
        "hora int, dia_semana int, zona bigint, demanda bigint, is_test boolean, prediction double",
    )
    r = demand.evaluate_demand_model(scored).first()
    assert (r["test_rows"], r["rmse"], r["baseline_rmse"]) == (0, None, None)


def _years(spark, counts: dict):
    """Trips made up for the test: so many per (year, hour), all on the first Monday of the year and in one place."""
    mondays = {2014: "2014-01-06", 2015: "2015-01-05", 2016: "2016-01-04"}
    rows = [(f"{mondays[year]} {hour:02}:00:00", 40.75, -73.98) for (year, hour), n in counts.items() for _ in range(n)]
    trips = spark.createDataFrame(rows, "t string, pickup_latitude double, pickup_longitude double")
    return trips.withColumn("tpep_pickup_datetime", F.col("t").cast("timestamp_ntz"))


def test_backtest_learns_from_the_year_before_alone(spark):
    counts = {(2016, 5): 20, (2016, 6): 7, (2016, 7): 3, (2015, 5): 10, (2015, 6): 4, (2015, 7): 8, (2014, 6): 50}
    groups, prior = demand.last_two_years(_years(spark, counts))
    found = {r["hora"]: r for r in demand.backtest(groups, prior, maxIter=3).collect()}
    assert {h: (r["demanda"], r["prior_demanda"]) for h, r in found.items()} == {5: (20, 10), 6: (7, None)}
    assert all(7 < r["prediction"] < 11 for r in found.values())  # between the two groups of 2015
    for gap in ({(2016, 5): 9}, {(2016, 5): 5, (2015, 5): 9}, {}):
        assert demand.backtest(*demand.last_two_years(_years(spark, gap)), maxIter=1).count() == 0


def test_last_year_predicts_better_than_its_mean(spark):
    counts = {(year, hour): 6 + hour * 3 + (year == 2016) for year in (2015, 2016) for hour in range(24)}
    rows = demand.backtest(*demand.last_two_years(_years(spark, counts)), maxIter=20).collect()
    mean = sum(r["prior_demanda"] for r in rows) / len(rows)
    assert sum((r["prediction"] - r["demanda"]) ** 2 for r in rows) < sum((mean - r["demanda"]) ** 2 for r in rows) / 4


def test_forecast_needs_a_saved_model_but_no_trips(spark, scratch):
    requests = [(1, 99, None, -69905, None, None), (2, 5, 3, None, 40.75, -73.98), (3, 5, 3, None, None, -73.98), (4, 1, 1, 7, 40.0, -73.0)]
    schema = "request_id long, hora int, dia_semana int, zona long, pickup_latitude double, pickup_longitude double"
    spark.createDataFrame(requests, schema).write.parquet(f"{scratch}/demand_requests.parquet")
    with pytest.raises(Exception, match="last-"):
        batch.forecast_requested_zones(spark, scratch)
    groups = spark.createDataFrame([(h, d, -69905, h * 5, False) for h in range(24) for d in range(1, 8)], "hora int, dia_semana int, zona long, demanda long, is_test boolean")
    demand.fit_demand_model(groups, maxIter=5).write().save(f"{scratch}/model")
    batch.record_model(spark, scratch, f"{scratch}/model")
    rows = batch.forecast_requested_zones(spark, scratch).collect()
    assert {(r["zona"], r["dia_semana"], r["hora"]) for r in rows} == {(z, d, h) for z in (-69905, 7) for d in range(1, 8) for h in range(24)}
    assert len(rows) == 336 and all(math.isfinite(r["prediction"]) and r["is_high_demand"] == (r["prediction"] > 50) for r in rows)
    again = demand.predict_demand(batch.recorded_model(spark, scratch), spark.createDataFrame(requests, schema)).where("request_id = 2").first()
    assert again["prediction"] == next(r["prediction"] for r in rows if (r["zona"], r["dia_semana"], r["hora"]) == (-69905, 3, 5))

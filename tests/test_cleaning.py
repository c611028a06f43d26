import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.times import parse_wallclock
from farebox.operators import cleaning, dashboard, demand, summaries
from farebox.sources.tables import nan_to_null
from tests.boundary_rows import boundary_trips


@pytest.fixture(scope="module")
def raw(spark):
    return nan_to_null(boundary_trips(spark))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_trips(raw).cache()


def test_kept_rows_and_columns(clean):
    rows = {r["row_id"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 22]
    expected = {
        1: (5, False, "curta", "muito_curta", "manhã", False),
        3: (30, False, "media", "normal", "tarde", False),
        4: (31, True, "longa", "longa", "noite", False),
        5: (120, False, "media", "longa", "madrugada", True),
        6: (1440, True, "longa", "longa", "madrugada", True),
        7: (10, False, "media", "normal", "manhã", False),
        8: (10, True, "media", "normal", "tarde", False),
        9: (10, False, None, "normal", "noite", False),
        10: (80, False, "media", "longa", "madrugada", True),
        22: (10, False, "curta", "normal", "manhã", False),
    }
    for row_id, (minutes, anomaly, dist, dur, period, weekend) in expected.items():
        r = rows[row_id]
        assert r["trip_duration_min"] == pytest.approx(minutes)
        assert r["is_anomaly"] is anomaly
        assert r["distance_category"] == dist
        assert r["duration_category"] == dur
        assert r["period"] == period
        assert r["is_weekend"] is weekend


def test_clean_schema_order(clean):
    derived = clean.columns[-9:]
    assert derived == list(cleaning.DERIVED_COLUMNS)
    assert clean.schema["tpep_pickup_datetime"].dataType.typeName() == "timestamp_ntz"
    assert clean.schema["hour"].dataType.typeName() == "integer"


def test_quality_counts(raw):
    r = cleaning.quality_counts(raw).first()
    assert (r["original_rows"], r["valid_rows"], r["removed_rows"]) == (21, 12, 9)


def test_rejections_and_duplicates_partition_input(raw, clean):
    rejected = {r["row_id"]: r["reason"] for r in cleaning.rejected_trips(raw).collect()}
    assert rejected == {
        11: "pickup_time",
        12: "dropoff_time",
        13: "distance",
        14: "distance",
        15: "passengers",
        16: "passengers",
        17: "total",
        18: "duration",
        19: "duration",
        20: "pickup_latitude",
        21: "dropoff_longitude",
    }
    dups = {r["row_id"]: r["kept_row_id"] for r in cleaning.duplicate_trips(raw).collect()}
    assert dups == {2: 1, 23: 9}
    kept = {r["row_id"] for r in clean.select("row_id").collect()}
    assert len(kept) + len(rejected) + len(dups) == raw.count()
    assert not (kept & set(rejected)) and not (kept & set(dups))


def test_overall_and_daily(clean):
    m = summaries.overall_metrics(clean).first()
    assert m["total_trips"] == 10
    assert m["total_revenue"] == pytest.approx(1385.01)
    assert m["avg_duration"] == pytest.approx(174.6)
    day = {r["date"]: r for r in summaries.daily_summary(clean).collect()}[dt.date(2016, 1, 6)]
    assert day["total_trips"] == 2
    assert day["total_revenue"] == pytest.approx(312.01)


def test_period_payment_groups(clean):
    assert summaries.period_payment_summary(clean).count() == 9


def test_exact_percentiles(clean):
    p = summaries.duration_percentiles(clean).first()
    assert (p["p50_duration"], p["p90_duration"], p["p95_duration"]) == pytest.approx((20, 252, 846), abs=1e-9)


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "trip_duration_min double")
    p = summaries.duration_percentiles(df).first()
    assert (p["p50_duration"], p["p90_duration"], p["p95_duration"]) == pytest.approx((2.5, 7.9, 8.95))


def test_weekday_completion_and_order(spark, clean):
    selections = spark.createDataFrame([(1, "all", None, None)], "selection_id bigint, label string, years array<int>, periods array<string>")
    rows = dashboard.weekday_demand(clean, selections).orderBy("day_order").collect()
    assert [r["qtd"] for r in rows] == [3, 1, 3, None, None, 1, 2]
    assert [r["weekday_pt"] for r in rows][:2] == ["Segunda", "Terça"]


def test_anomaly_report_order(clean):
    ids = [r["row_id"] for r in dashboard.anomaly_report(clean).collect()]
    assert ids == [6, 8, 4]


def test_zone_codes(clean):
    zones = {
        r["row_id"]: r["zona"]
        for r in clean.select("row_id", demand.zone_code(F.col("pickup_latitude"), F.col("pickup_longitude")).alias("zona")).collect()
    }
    assert zones[1] == -69905 and zones[3] == -69905
    assert zones[6] == -71000
    assert zones[9] is None


def test_daylight_saving_night_is_wall_clock(spark):
    df = spark.createDataFrame([("2016-03-13 01:50:00", "2016-03-13 03:10:00", 1)], "a string, b string, row_id long")
    df = df.withColumnsRenamed({"a": "tpep_pickup_datetime", "b": "tpep_dropoff_datetime"})
    r = cleaning.trip_times(df).first()
    assert r["trip_duration_min"] == pytest.approx(80.0)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2016-01-04 05:00:00", dt.datetime(2016, 1, 4, 5, 0, 0)),
        ("  2016-01-04T05:00:00.000 ", dt.datetime(2016, 1, 4, 5, 0, 0)),
        ("2016-01-04 05:00:00.5", dt.datetime(2016, 1, 4, 5, 0, 0, 500000)),
        ("2016-02-30 10:00:00", None),
        ("1/4/2016 25:61", None),
        ("2016-01-04", None),
        ("2016-01-04 05:00", None),
        ("2016-01-04 05:00:00Z", None),
        ("", None),
        (None, None),
        ("not a time", None),
        ("0000-00-00 00:00:00", None),
        ("2015-13-01 08:00:00", None),
    ],
)
def test_time_parsing(spark, text, expected):
    from farebox.functions import parse_wallclock

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_wallclock(F.col("t")).alias("p")).first()["p"] == expected


def test_clean_is_idempotent_on_its_own_output(spark, clean):
    again = clean.select(
        *[F.col(c).cast("string") if c in ("tpep_pickup_datetime", "tpep_dropoff_datetime") else F.col(c) for c in clean.columns[:21]]
    )
    assert sorted(r["row_id"] for r in cleaning.clean_trips(again).collect()) == sorted(
        r["row_id"] for r in clean.collect()
    )


def test_optional_columns(clean):
    bare = clean.drop("tip_amount", "payment_type")
    assert "avg_tip_pct" not in summaries.overall_metrics(bare).columns
    assert "avg_tip_pct" not in summaries.trip_summary(bare).columns
    assert summaries.period_payment_summary(bare) is None


def test_single_selection_filter(clean):
    assert dashboard.select_trips(clean).count() == 10
    assert dashboard.select_trips(clean, years=[]).count() == 0
    assert dashboard.select_trips(clean, years=[None, 2016], periods=["madrugada"]).count() == 3
    assert dashboard.select_trips(clean, periods=["Tarde", " noite"]).count() == 0
    assert summaries.pickup_points(clean).count() == 9


def test_hot_key_copies_join_through_broadcast(spark):
    rows = [
        {"row_id": i, "tpep_pickup_datetime": "2016-01-04 05:00:00", "tpep_dropoff_datetime": "2016-01-04 05:10:00",
         "trip_distance": 1.0, "total_amount": 9.0, "source_file": "hot.csv"}
        for i in range(50, 0, -1)
    ] + [
        {"row_id": 100 + i, "tpep_pickup_datetime": "2016-01-05 05:00:00", "tpep_dropoff_datetime": "2016-01-05 05:10:00",
         "trip_distance": 2.0, "total_amount": 9.0, "source_file": "cold.csv"}
        for i in range(3)
    ]
    from farebox.sources.tables import RAW_TRIP_SCHEMA

    full = [{**{f.name: None for f in RAW_TRIP_SCHEMA.fields}, **r} for r in rows]
    raw = spark.createDataFrame(full, RAW_TRIP_SCHEMA)
    got = {r["row_id"]: r["kept_row_id"] for r in cleaning.duplicate_trips(raw).collect()}
    assert got == {**{i: 1 for i in range(2, 51)}, 101: 100, 102: 100}


def test_times_with_anything_after_the_fraction_are_null(spark):
    texts = ["05:00:00.5Z", "05:00:00.5+02:00", "05:00:0Z", "05:00:00. UTC", "05:00:5.", "05:00:00.", "05:00:00.25", "05:00:00"]
    rows = spark.createDataFrame([(i, f"2016-01-04 {t}") for i, t in enumerate(texts)], "i int, t string")
    got = rows.orderBy("i").select(parse_wallclock(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in got] == [False] * 6 + [True] * 2

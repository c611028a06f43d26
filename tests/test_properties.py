"""Properties of cleaning over generated raw rows (all made up for the tests)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators import cleaning, summaries
from farebox.sources.tables import RAW_TRIP_SCHEMA, nan_to_null

TIMES = [
    "2016-01-04 05:00:00",
    "2016-01-04T05:00:00",
    " 2016-01-04 05:00:00.000 ",
    "2016-01-04 05:30:00",
    "2016-01-04 07:00:00",
    "2016-01-05 05:00:00",
    "2016-03-13 01:50:00",
    "2016-03-13 03:10:00",
    "2016-02-30 10:00:00",
    "not a time",
    "",
    None,
]
DISTANCES = [0.0, -1.0, 0.5, 2.0, 5.0, 10.0, 500.0, 500.01, math.nan, None]
TOTALS = [-5.0, 0.0, 7.5, 150.0, 150.01, 1000.0, None]
LATS = [40.75, 40.0, 42.0, 39.99, 0.0, None]
LONS = [-73.98, -75.0, -72.0, -71.99, None]

row = st.fixed_dictionaries(
    {
        "VendorID": st.sampled_from([1, 2, 3, None]),
        "tpep_pickup_datetime": st.sampled_from(TIMES),
        "tpep_dropoff_datetime": st.sampled_from(TIMES),
        "passenger_count": st.sampled_from([-1, 0, 1, 8, 9, None]),
        "trip_distance": st.sampled_from(DISTANCES),
        "pickup_longitude": st.sampled_from(LONS),
        "pickup_latitude": st.sampled_from(LATS),
        "dropoff_longitude": st.sampled_from(LONS),
        "dropoff_latitude": st.sampled_from(LATS),
        "payment_type": st.sampled_from([0, 1, 2, 6, None]),
        "tip_amount": st.sampled_from([0.0, 1.5, None]),
        "total_amount": st.sampled_from(TOTALS),
    }
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
        rec.update(r)
        rec["row_id"] = 1000 - i if i % 2 else i
        rec["source_file"] = f"f{i % 3}.csv"
        full.append(rec)
    return nan_to_null(spark.createDataFrame(full, RAW_TRIP_SCHEMA))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_every_row_lands_in_exactly_one_outcome(spark, rows):
    raw = _frame(spark, rows)
    clean = {r[0] for r in cleaning.clean_trips(raw).select("row_id").collect()}
    rejected = {r[0] for r in cleaning.rejected_trips(raw).select("row_id").collect()}
    dups = {r[0] for r in cleaning.duplicate_trips(raw).select("row_id").collect()}
    assert clean | rejected | dups == {r[0] for r in raw.select("row_id").collect()}
    assert not (clean & rejected) and not (clean & dups) and not (rejected & dups)
    q = cleaning.quality_counts(raw).first()
    assert q["original_rows"] == q["valid_rows"] + q["removed_rows"]
    assert q["valid_rows"] == len(clean) + len(dups)
    by_file = cleaning.quality_counts_by_file(raw).agg(F.sum("clean_rows"), F.sum("valid_rows")).first()
    assert (by_file[0], by_file[1]) == (len(clean), q["valid_rows"])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_flags_never_null_and_shares_sum_to_one(spark, rows):
    clean = cleaning.clean_trips(_frame(spark, rows))
    assert clean.where(F.col("is_anomaly").isNull() | F.col("is_weekend").isNull()).count() == 0
    shares = summaries.passenger_count_distribution(clean).agg(F.sum("share")).first()[0]
    if clean.count():
        assert abs(shares - 1.0) < 1e-9


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_independent_of_partitioning_and_time_zone(spark, rows, parts):
    raw = _frame(spark, rows)
    base = sorted(tuple(r) for r in cleaning.clean_trips(raw).collect())
    assert sorted(tuple(r) for r in cleaning.clean_trips(raw.repartition(parts)).collect()) == base
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC" if zone != "UTC" else "Asia/Kolkata")
        assert sorted(tuple(r) for r in cleaning.clean_trips(raw).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_cleaning_is_idempotent(spark, rows):
    clean = cleaning.clean_trips(_frame(spark, rows))
    as_text = clean.select(
        *[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c in ("tpep_pickup_datetime", "tpep_dropoff_datetime") else F.col(c)
            for c in clean.columns[:21]
        ]
    )
    again = cleaning.clean_trips(as_text)
    assert sorted(r[0] for r in again.select("row_id").collect()) == sorted(r[0] for r in clean.select("row_id").collect())

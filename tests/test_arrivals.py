"""Late rows in a stream, and revenue as files land (rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import freshness
from farebox.plans import reports
from farebox.sources.tables import read_table, read_trip_records
from farebox.streaming import late_arrivals

DAYS = [3, 3, 1, None, 4, 3, 4, 1, 9, 2, 9, 10, 8, 8]
LATE = {1: 2, 2: 1, 3: 1, 4: 0, 8: 2, 9: 0, 10: 0}


@pytest.mark.parametrize("size", [1, 4, 20])
def test_late_rows_do_not_depend_on_batches_or_replays(spark, scratch, size):
    texts = ["junk" if d is None else f"2016-01-{d:02} {23 - i:02}:00:00" for i, d in enumerate(DAYS)]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id long, tpep_pickup_datetime string")
    for number, start in enumerate(range(0, len(DAYS), size)):
        batch = rows.where(F.col("row_id").between(start, start + size - 1))
        late_arrivals.process_batch(batch, number, scratch)
        if number % 2 == 0:
            late_arrivals.process_batch(batch, number, scratch)
    assert {r["date"].day: r["late_rows"] for r in late_arrivals.stream_late_arrivals(spark, scratch).collect()} == LATE


def test_late_rows_survive_a_restart(spark, sf0001, scratch):
    def stream():
        rows = spark.readStream.schema(read_table(spark, sf0001, "trip_records").schema).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in")
        late_arrivals.start_late_arrival_stream(rows, f"{scratch}/out", f"{scratch}/progress", available_now=True).awaitTermination()

    trips = read_table(spark, sf0001, "trip_records")
    edges = [0, *trips.approxQuantile("row_id", [0.2, 0.5, 0.7], 0.01), float("inf")]
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        trips.where((F.col("row_id") >= low) & (F.col("row_id") < high)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if number in (1, 3):
            stream()
    latest, want = None, {}
    for r in reports.parse_trip_times(spark, sf0001).where("pickup is not null").orderBy("row_id").collect():
        day = r["pickup"].date()
        want[day] = want.get(day, 0) + (latest is not None and day < latest)
        latest = max(latest or day, day)
    assert {r["date"]: r["late_rows"] for r in late_arrivals.stream_late_arrivals(spark, f"{scratch}/out").collect()} == want


def test_landing_a_file_again_revises_nothing_and_the_last_revision_is_the_days_revenue(spark, sf0001):
    files, raw = read_table(spark, sf0001, "landing_files"), read_trip_records(spark, sf0001)
    revisions = freshness.daily_revenue_revisions(files, raw)
    again = files.withColumns({"file_id": F.col("file_id") + 10_000, "landed_at": F.col("landed_at") + F.expr("INTERVAL 9 DAYS")})
    rows = revisions.collect()
    assert sorted(map(tuple, freshness.daily_revenue_revisions(files.union(again), raw).collect())) == sorted(map(tuple, rows))
    last = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["file_id"])):
        assert r["revenue_so_far"] == pytest.approx(last.get(r["date"], 0) + r["new_revenue"])
        last[r["date"]] = r["revenue_so_far"]
    assert last == {r["date"]: pytest.approx(r["total_revenue"]) for r in reports.daily_summary(spark, sf0001).collect()}


def test_a_copy_counts_where_it_arrived_first(spark):
    trip = ("2016-01-04 05:00:00", "2016-01-04 05:10:00")
    rows = [(1, "late.csv", *trip, 9.0), (2, "early.csv", *trip, 9.0), (3, "late.csv", *trip, 5.0), (4, "early.csv", *trip, None)]
    names = "row_id long, source_file string, tpep_pickup_datetime string, tpep_dropoff_datetime string, total_amount double"
    others = {c: F.lit(None).cast("double") for c in ("trip_distance", "passenger_count", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")}
    noon = dt.datetime(2016, 2, 1, 12)
    files = spark.createDataFrame([(5, "late.csv", noon), (9, "early.csv", noon - dt.timedelta(hours=1)), (2, "early.csv", noon)], "file_id long, file_name string, landed_at timestamp")
    found = freshness.daily_revenue_revisions(files, spark.createDataFrame(rows, names).withColumns(others))
    assert sorted((r["file_id"], r["new_trips"], r["new_revenue"], r["revenue_so_far"]) for r in found.collect()) == [(5, 1, 5.0, 14.0), (9, 2, 9.0, 9.0)]

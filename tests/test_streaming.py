"""The incremental trip stream against the batch tables, with a restart and a replayed batch."""

import os
import time

import pytest
from pyspark.sql import functions as F

from farebox.operators import summaries
from farebox.plans import reports
from farebox.sources.tables import read_table
from farebox.streaming import trip_stream


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=lambda t: repr(t))


@pytest.fixture(scope="module")
def streamed(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    staging = os.path.join(base, "staging")
    read_table(spark, sf0001, "trip_records").repartitionByRange(6, "row_id").sortWithinPartitions("row_id").write.parquet(staging)
    parts = sorted(os.path.join(staging, n) for n in os.listdir(staging) if n.startswith("part-"))
    source, out, checkpoint = os.path.join(base, "source"), os.path.join(base, "out"), os.path.join(base, "checkpoint")
    os.makedirs(source)
    start = time.time() - 100

    def arrive(paths, first):
        for i, p in enumerate(paths, start=first):
            target = os.path.join(source, f"{i:05d}.parquet")
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            os.utime(target, (start + i, start + i))

    arrive(parts[:3], 0)
    trip_stream.start_trip_stream(trip_stream.raw_trip_stream(spark, source, 1), out, checkpoint, available_now=True).awaitTermination()
    arrive(parts[3:], 3)
    trip_stream.start_trip_stream(trip_stream.raw_trip_stream(spark, source, 2), out, checkpoint, available_now=True).awaitTermination()
    return out


def test_stream_equals_batch_clean(spark, sf0001, streamed):
    batch = reports.clean(spark, sf0001)
    stream = trip_stream.stream_clean_trips(spark, streamed)
    assert stream.columns == batch.columns
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_stream_daily_and_hourly(spark, sf0001, streamed):
    clean = reports.clean(spark, sf0001)
    daily = {r["date"]: r for r in summaries.daily_summary(clean).collect()}
    for r in trip_stream.stream_daily_revenue(spark, streamed).collect():
        d = daily.pop(r["date"])
        assert r["total_trips"] == d["total_trips"]
        assert r["total_revenue"] == pytest.approx(d["total_revenue"])
        assert r["avg_fare"] == pytest.approx(d["avg_fare"])
        assert r["avg_duration"] == pytest.approx(d["avg_duration"])
    assert not daily
    hourly = clean.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start")).count()
    want = {r[0]: r[1] for r in hourly.collect()}
    got = {r["hour_start"]: r["trips"] for r in trip_stream.stream_hourly_demand(spark, streamed).collect()}
    assert got == want


def test_stream_alerts(spark, sf0001, streamed):
    clean = reports.clean(spark, sf0001)
    want = sorted(r[0] for r in clean.where("is_anomaly").select("row_id").collect())
    got = sorted(r[0] for r in trip_stream.stream_anomaly_alerts(spark, streamed).select("row_id").collect())
    assert got == want


def test_replayed_batch_writes_nothing_twice(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "trip_records")
    middle = raw.approxQuantile("row_id", [0.5], 0.01)[0]
    first, second = raw.where(F.col("row_id") < middle), raw.where(F.col("row_id") >= middle)
    out = str(tmp_path / "out")
    trip_stream.process_batch(first, 0, out)
    trip_stream.process_batch(second, 1, out)
    trip_stream.process_batch(second, 1, out)
    stream = trip_stream.stream_clean_trips(spark, out)
    assert stream.count() == stream.select("row_id").distinct().count()
    batch_keys = reports.clean(spark, sf0001).select("row_id")
    assert stream.select("row_id").exceptAll(batch_keys).isEmpty()
    assert batch_keys.exceptAll(stream.select("row_id")).isEmpty()


def test_a_batch_writes_few_files_for_each_month(spark, sf0001, tmp_path):
    trips = read_table(spark, sf0001, "trip_records").repartition(8)
    trip_stream.process_batch(trips, 0, str(tmp_path))
    for month in (tmp_path / "clean").glob("pickup_month=*"):
        assert len(list(month.glob("batch_id=0/*.parquet"))) <= trip_stream.FILES_PER_MONTH


def test_a_batch_is_compared_with_earlier_trips_where_it_lies(spark, sf0001, tmp_path):
    trip_stream.process_batch(read_table(spark, sf0001, "trip_records"), 0, str(tmp_path))
    batch = trip_stream._read_clean(spark, f"{tmp_path}/clean").drop("batch_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        new = trip_stream._new_clean_rows(batch, 1, f"{tmp_path}/clean")
        joins = [line for line in new._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]
    assert new.isEmpty()


def test_batches_share_one_plan_of_the_clean_columns(spark, sf0001, tmp_path, monkeypatch):
    planned = []
    clean_trips = trip_stream.cleaning.clean_trips
    monkeypatch.setattr(trip_stream.cleaning, "clean_trips", lambda raw: planned.append(1) or clean_trips(raw))
    for batch_id in range(3):
        trip_stream.process_batch(read_table(spark, sf0001, "trip_records").where(F.col("row_id") % 3 == batch_id), batch_id, str(tmp_path))
    assert len(planned) <= 4  # once for each batch, and once for the columns

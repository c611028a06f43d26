"""Landed CSV files, the landing copy and the catalog table refresh (rows made up for the tests)."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import batch, reports
from farebox.sources import landing, raw_csv, sinks
from farebox.sources.tables import RAW_TRIP_SCHEMA

HEADER_A = "row_id,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
HEADER_B = "row_id,tpep_pickup_datetime,tpep_dropoff_datetime,VendorID,trip_distance,passenger_count,pickup_latitude,pickup_longitude,dropoff_latitude,dropoff_longitude,RatecodeID,store_and_fwd_flag,fare_amount,extra,mta_tax,improvement_surcharge,tolls_amount,tip_amount,total_amount,payment_type"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


@pytest.fixture()
def landed(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write(folder, "a.csv", HEADER_A + "\n1,1,2016-01-04 05:00:00,2016-01-04 05:05:00,1,2.5,-73.98,40.75,1,N,-73.97,40.76,1,9.0,0.5,0.5,2.0,0,0.3,12.3\n"
           "2,2, 2016-01-04T06:00:00 ,2016-01-04 06:09:00,,NaN,-73.9,40.7,1,,-73.97,40.76,2,7.0,0,0.5,,0,0.3,8.8\n")
    _write(folder, "b.csv", HEADER_B + "\n3,2016-01-05 17:00:00,2016-01-05 17:31:00,2,10.01,8,40.75,-73.98,40.76,-73.97,99,Y,14,0,0.5,0.3,0,0,15,3\n")
    _write(folder, "README_landing.txt", "not trip data\n")
    _write(folder, "meta.json", '{"a": 1}\n')
    _write(folder, "upper.CSV", HEADER_A + "\n9,1,2016-01-04 05:00:00,2016-01-04 05:05:00,1,2,-73.98,40.75,1,N,-73.97,40.76,1,9,0,0,0,0,0,9\n")
    return folder


def test_reads_each_file_by_its_own_header(spark, landed):
    df = raw_csv.read_raw_trips(spark, landed)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in RAW_TRIP_SCHEMA.fields]
    rows = {r["row_id"]: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3]["source_file"] == "b.csv"
    assert rows[3]["passenger_count"] == 8 and rows[3]["trip_distance"] == 10.01
    assert rows[3]["pickup_latitude"] == 40.75 and rows[3]["pickup_longitude"] == -73.98
    assert rows[3]["payment_type"] == 3 and rows[3]["RatecodeID"] == 99
    assert rows[2]["tpep_pickup_datetime"] == " 2016-01-04T06:00:00 "
    assert rows[2]["trip_distance"] is None and rows[2]["passenger_count"] is None
    assert rows[2]["store_and_fwd_flag"] is None and rows[2]["tip_amount"] is None


def test_rows_are_not_shuffled_to_find_their_header(spark, landed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        plan = raw_csv.read_raw_trips(spark, landed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_cleaning_job_parses_landed_files_once(spark, landed, scratch):
    clean, counts = batch.run_landed_clean_job(spark, landed, f"{scratch}/out", table=None)
    assert spark.read.parquet(f"{scratch}/out/raw_trips").count() == counts["raw_rows"] == clean.count() == 3


def test_land_once_and_rerun(spark, landed, scratch):
    target = os.path.join(scratch, "area")
    os.makedirs(target)
    first = landing.land_raw_files(spark, landed, target).first()
    assert (first["file_count"], first["copied"]) == (5, True)
    assert sorted(os.listdir(target)) == sorted(os.listdir(landed))
    for name in os.listdir(landed):
        assert open(os.path.join(target, name), "rb").read() == open(os.path.join(landed, name), "rb").read()
    again = landing.land_raw_files(spark, landed, target).first()
    assert (again["file_count"], again["copied"]) == (5, False)
    assert raw_csv.read_raw_trips(spark, target).count() == 3


def test_refresh_shows_the_old_table_until_the_new_one_is_whole(spark, scratch):
    old, new = (spark.range(a, b).select(F.col("id").alias("row_id"), (F.col("id") * 2).alias("v")) for a, b in ((5000, 5005), (0, 1000)))
    sinks.refresh_table(spark, old, "refresh_probe", f"{scratch}/1")
    reader = spark.read.table("refresh_probe")
    broken = new.withColumn("v", F.when(F.col("row_id") == 999, F.raise_error(F.lit("made up")).cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made up"):
        sinks.refresh_table(spark, broken, "refresh_probe", f"{scratch}/2")
    assert sorted(r["row_id"] for r in spark.read.table("refresh_probe").collect()) == list(range(5000, 5005))
    result = sinks.refresh_table(spark, new, "refresh_probe", f"{scratch}/3", batch_rows=100)
    assert sorted(r["row_id"] for r in result.collect()) == list(range(1000))
    assert reader.count() == 5  # a reader that began before the switch
    assert sum(n.endswith(".parquet") for n in os.listdir(f"{scratch}/3")) >= 10


def test_a_table_with_other_columns_is_replaced(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/a")
    spark.range(4).select(F.col("id").cast("string").alias("name")).write.parquet(f"{scratch}/b")
    sinks.publish_table(spark, "columns_probe", f"{scratch}/a")
    assert sinks.publish_table(spark, "columns_probe", f"{scratch}/b").columns == ["name"]


def test_publish_replaces_table(spark, scratch):
    first, second = os.path.join(scratch, "run1"), os.path.join(scratch, "run2")
    spark.range(10).write.parquet(first)
    spark.range(100, 103).write.parquet(second)
    assert sinks.publish_table(spark, "publish_probe", first).count() == 10
    rows = sorted(r[0] for r in sinks.publish_table(spark, "publish_probe", second).collect())
    assert rows == [100, 101, 102]


def test_quoted_text_keeps_its_columns_and_long_lines_fail(spark, scratch):
    _write(scratch, "q.csv", 'row_id,store_and_fwd_flag,total_amount\n1,"say ""hi"", ok",12.5\n2,"a\\b",3\n')
    rows = {r["row_id"]: (r["store_and_fwd_flag"], r["total_amount"]) for r in raw_csv.read_raw_trips(spark, scratch).collect()}
    assert rows == {1: ('say "hi", ok', 12.5), 2: ("a\\b", 3.0)}
    _write(scratch, "r.csv", "row_id,total_amount\n3,1.0,surplus\n")  # corrupted on purpose
    with pytest.raises(Exception, match="more fields than the header"):
        raw_csv.read_raw_trips(spark, scratch).collect()


def test_landing_completes_moves_that_a_stop_cut_short(spark, landed, scratch):
    target = os.path.join(scratch, "target")
    os.makedirs(os.path.join(target, ".ready-0"))
    for name in ("b.csv", "meta.json"):
        _write(os.path.join(target, ".ready-0"), name, "copied before the stop")
    _write(target, "a.csv", "moved before the stop")
    assert tuple(landing.land_raw_files(spark, landed, target).first()) == (3, True)
    assert tuple(landing.land_raw_files(spark, landed, target).first()) == (3, False)


def test_text_with_line_breaks_reads_back(spark, scratch):
    _write(scratch, "n.csv", 'row_id,store_and_fwd_flag,total_amount\n1,"two\nlines",12.5\n2,N,3\n')  # made up for the test
    rows = {r["row_id"]: (r["store_and_fwd_flag"], r["total_amount"]) for r in raw_csv.read_raw_trips(spark, scratch, line_breaks=True).collect()}
    assert rows == {1: ("two\nlines", 12.5), 2: ("N", 3.0)}


@pytest.mark.parametrize("line", ["3,1.0,", "3,1.0,,", "3,1.0,,x", '3,"1.0",""'])
def test_a_surplus_field_fails_even_if_it_is_empty(spark, scratch, line):
    _write(scratch, "wide.csv", "row_id,total_amount,tip_amount,extra\n1,2.0,3.0,4.0\n5,6.0,,\n")
    _write(scratch, "r.csv", 'row_id,total_amount\n4,"1.0"\n')
    assert raw_csv.read_raw_trips(spark, scratch).count() == 3
    _write(scratch, "r.csv", f"row_id,total_amount\n{line}\n")  # corrupted on purpose
    with pytest.raises(Exception, match="more fields than the header"):
        raw_csv.read_raw_trips(spark, scratch).collect()


PUBLISHED = "tpep_pickup_datetime,tpep_dropoff_datetime,total_amount,store_and_fwd_flag,Hour,note\n"


@pytest.mark.parametrize("split", ["1k", "7k", "128m"])
def test_published_files_keep_the_first_copy_however_they_are_split(spark, scratch, split):
    def trip(minute: int, tag: str) -> str:
        return f'2016-01-04 05:{minute:02}:00,2016-01-04 06:00:00,9.5,N,{tag},"a ""b"", \\ {tag} "\n'

    _write(scratch, "b.csv", PUBLISHED + "".join(trip(i % 50, f"b{i}") for i in range(400)))
    _write(scratch, "a.csv", PUBLISHED.replace(",note", ",other") + "".join(trip(i % 10, f"a{i}") for i in range(300)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        clean = batch.clean_published_files(spark, scratch)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert clean.columns[-4:] == ["is_weekend", "Hour_text", "note", "other"] and "row_id" not in clean.columns
    got = sorted((r["source_file"], r["tpep_pickup_datetime"].minute, r["Hour_text"], r["note"], r["other"]) for r in clean.collect())
    want = [("a.csv", i, f"a{i}", None, f'a "b", \\ a{i} ') for i in range(10)] + [("b.csv", i, f"b{i}", f'a "b", \\ b{i} ', None) for i in range(10, 50)]
    assert got == want


def test_exports_are_ordered_files(spark, sf0001, scratch):
    clean = reports.clean(spark, sf0001).cache()
    lines = {}
    for r in batch.export_tables(clean, scratch).orderBy("report", "line_no").collect():
        lines.setdefault(r["report"], []).append((r["line_no"], r["label"], r["value"]))
    assert sorted(n for n in os.listdir(scratch) if n.endswith(".csv")) == sorted(f"{name}.csv" for name in lines)
    for name, rows in lines.items():
        with open(f"{scratch}/{name}.csv", newline="", encoding="utf-8") as file:
            read = list(csv.DictReader(file))
        assert [(i, r["label"], float(r["value"]) if r["value"] else None) for i, r in enumerate(read, 1)] == rows
    assert [label for _, label, _ in lines["weekday"]] == ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]
    assert [label for _, label, _ in lines["hourly"]] == [str(h) for h in sorted(int(label) for _, label, _ in lines["hourly"])]
    daily = {str(r["date"]): r["total_revenue"] for r in reports.daily_summary(spark, sf0001).collect()}
    assert [(label, value) for _, label, value in lines["daily"]] == [(d, pytest.approx(daily[d])) for d in sorted(daily)]
    for name in ("payment", "vendor"):
        labels = [label for _, label, _ in lines[name]]
        assert labels == sorted(labels) and sum(v for *_, v in lines[name]) == pytest.approx(sum(daily.values()))

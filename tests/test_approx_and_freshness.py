"""Approximate summaries within their error bounds, and file freshness against brute force."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.functions import parse_wallclock
from farebox.operators import summaries
from farebox.plans import reports
from farebox.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return reports.clean(spark, sf001).cache()


def _rank_ok(values, result, q, err=0.01):
    n = len(values)
    at_most = sum(1 for v in values if v <= result)
    at_least = sum(1 for v in values if v >= result)
    return result in values and at_most >= (q - err) * n and at_least >= (1 - q - err) * n


def test_approx_percentiles_rank_error(clean):
    values = [r[0] for r in clean.select("trip_duration_min").collect() if r[0] is not None]
    got = summaries.approx_duration_percentiles(clean).first()
    for q, col in ((0.5, "p50_duration"), (0.9, "p90_duration"), (0.95, "p95_duration")):
        assert _rank_ok(values, got[col], q)


def test_approx_median_by_hour(clean):
    by_hour = defaultdict(list)
    for r in clean.select("hour", "trip_duration_min").collect():
        by_hour[r[0]].append(r[1])
    for r in summaries.approx_median_duration_by_hour(clean).collect():
        assert r["trips"] == len(by_hour[r["hour"]])
        assert _rank_ok([v for v in by_hour[r["hour"]] if v is not None], r["median_duration"], 0.5)


def test_approx_distinct_cells(clean):
    exact = defaultdict(set)
    trips = defaultdict(int)
    for r in clean.where("pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL").select(
        F.to_date("tpep_pickup_datetime").alias("d"),
        F.round(F.col("pickup_latitude") * 100).alias("a"),
        F.round(F.col("pickup_longitude") * 100).alias("b"),
    ).collect():
        exact[r["d"]].add((r["a"], r["b"]))
        trips[r["d"]] += 1
    got = {r["date"]: r for r in summaries.approx_distinct_cells(clean).collect()}
    assert set(got) == set(exact)
    for d, cells in exact.items():
        assert got[d]["trips"] == trips[d]
        assert abs(got[d]["cells"] - len(cells)) <= max(0.05 * len(cells), 0.5)


def test_file_freshness_brute_force(spark, sf001):
    got = {r["file_name"]: r for r in reports.file_freshness(spark, sf001).collect()}
    files = defaultdict(list)
    for r in read_table(spark, sf001, "landing_files").collect():
        if r["file_name"].endswith(".csv"):
            files[r["file_name"]].append(r["landed_at"])
    pickups = defaultdict(list)
    for r in read_table(spark, sf001, "trip_records").select(
        "source_file", parse_wallclock(F.col("tpep_pickup_datetime")).alias("p")
    ).collect():
        pickups[r["source_file"]].append(r["p"])
    first = {f: min(ts) for f, ts in files.items()}
    top = {f: max((p for p in pickups.get(f, []) if p is not None), default=None) for f in files}
    assert set(got) == set(files)
    for f in files:
        r = got[f]
        assert r["landings"] == len(files[f])
        assert r["raw_rows"] == len(pickups.get(f, []))
        marks = [top[g] for g in files if first[g] < first[f] and top[g] is not None]
        mark = max(marks) if marks else None
        late = 0 if mark is None else sum(1 for p in pickups.get(f, []) if p is not None and p < mark)
        assert r["late_rows"] == late

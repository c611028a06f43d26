"""Cabs under way, route prices and exact percentiles against brute force (trips made up for the tests)."""

import datetime as dt
import random
from statistics import median

import numpy as np
import pytest

from farebox.operators import fleet, percentiles, routes

START = dt.datetime(2016, 1, 4)


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _peaks(spark, spans: list[tuple[float, float]]) -> dict:
    trips = spark.createDataFrame([(_at(a), _at(b)) for a, b in spans], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    return {r["date"]: (r["peak_trips"], r["peak_at"]) for r in fleet.peak_cabs_by_day(trips).collect()}


def test_trips_that_meet_do_not_overlap_and_midnight_counts(spark):
    first, second, third = (START.date() + dt.timedelta(days=i) for i in range(3))
    assert _peaks(spark, [(60, 70), (70, 80)]) == {first: (1, _at(60))}
    assert _peaks(spark, [(1400, 1440)]) == {first: (1, _at(1400))}  # ends exactly at midnight
    assert _peaks(spark, [(1430, 1450), (1435, 1460), (1455, 1456)]) == {first: (2, _at(1435)), second: (2, _at(1440))}
    assert _peaks(spark, [(0, 1440), (0, 1440), (1439.5, 2879.5)]) == {first: (3, _at(1439.5)), second: (1, _at(1440))}
    assert _peaks(spark, [(1439, 2879 + 2)]) == {first: (1, _at(1439)), second: (1, _at(1440)), third: (1, _at(2880))}
    assert _peaks(spark, []) == {}


def test_peaks_equal_counting_at_every_instant(spark):
    dice = random.Random(5)
    spans = [(a, a + dice.choice([0.5, 5, 30, 600, 1440])) for a in (dice.randint(0, 4000) for _ in range(300))]
    want = {}
    for at in sorted({a for a, _ in spans} | {1440 * d for d in range(5)}):
        count = sum(a <= at < b for a, b in spans)
        if count > want.get(_at(at).date(), (0,))[0]:
            want[_at(at).date()] = count, _at(at)
    assert _peaks(spark, spans) == want


def test_outliers_cost_more_than_twice_the_exact_median(spark):
    dice = random.Random(6)
    amounts = {1: [10.0, 20.0, 20.0, 40.0, 40.01], 2: [5.0, 6.0, 11.0, 17.01], 3: [1.0, 99.0], 4: [7.0] * 2000 + [14.0] * 50 + [14.01]}
    amounts |= {i: [dice.randint(1, 400) / 100 for _ in range(dice.randint(1, 30))] for i in range(5, 40)}
    rows = [(i, 40 + i / 100, total) for i, totals in amounts.items() for total in totals]
    rows = [(n, lat, -73.9, 40.7, -73.8, total, False) for n, (_, lat, total) in enumerate(rows)]
    odd = [(-1, None, -73.9, 40.7, -73.8, 500.0, True), (-2, 40.01, -73.9, 40.7, -73.8, None, True)]
    schema = "row_id long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, total_amount double, is_anomaly boolean"
    found = routes.route_fare_outliers(spark.createDataFrame(rows + odd, schema)).collect()
    by_route = {round(40 + i / 100, 2): totals for i, totals in amounts.items()}
    want = set()
    for row_id, lat, *_, total, _ in rows:
        totals = by_route[round(lat, 2)]
        usual = median(round(t * 100) for t in totals)
        if round(total * 100) > 2 * usual:
            want.add((row_id, total, usual / 100, len(totals)))
    assert {(r["row_id"], r["total_amount"], r["usual_amount"], r["route_trips"]) for r in found} == want
    assert {r["total_amount"] for r in found} >= {40.01, 17.01, 14.01}


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0], [-3.5, -3.25, 0.0, 0.0, 7.0], [], np.random.default_rng(1).normal(0, 50, 999).round(2).tolist()])
def test_exact_percentiles_interpolate(spark, values):
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    got = percentiles.exact_percentiles(rows, "v", {"low": 0.0, "mid": 0.5, "p95": 0.95, "top": 1.0}).first()
    want = np.quantile(values, [0, 0.5, 0.95, 1]) if values else [None] * 4
    assert list(got) == [w if w is None else pytest.approx(w) for w in want]

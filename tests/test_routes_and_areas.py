"""Shared rides, surges, hotspots, published groups and estimated durations against brute force (trips made up for the tests)."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.operators import durations, hotspots, release, sharing, surges

START = dt.datetime(2016, 1, 4)
TRIP = "row_id long, tpep_pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"


def _trips(spark, rows: list[tuple], more: str = ""):
    """Trips from (minutes after START, four coordinates, further values)."""
    return spark.createDataFrame([(i, START + dt.timedelta(minutes=at), *rest) for i, (at, *rest) in enumerate(rows)], TRIP + more)


def _most_pairs(times: list[float], minutes: float) -> int:
    """The best over pairing a trip with the next one or leaving it alone."""
    times, best = sorted(times), [0, 0]
    for i in range(1, len(times)):
        best.append(max(best[-1], best[-2] + (times[i] - times[i - 1] <= minutes)))
    return best[-1]


@pytest.mark.parametrize("minutes", [5, 60, 2000])
def test_shared_rides_are_the_most_pairs(spark, minutes):
    dice = random.Random(3)
    routes = {0: [480, 484, 488, 492], 1: [480, 484, 488], 2: [1438, 1440, 1443, 1446], 3: [7, 7, 7], 4: [5], 5: [0, 5.01], 6: [1439, 1441, 2879, 2881]}
    routes |= {i: [dice.randint(0, 12000) / dice.choice([1, 2]) for _ in range(dice.choice([2, 30, 900]))] for i in range(7, 25)}
    rows = [(at, 40 + i / 100, -73.9, 40.7, -73.8) for i, times in routes.items() for at in times]
    found = sharing.shared_ride_savings(_trips(spark, [*rows, (5, None, -73.9, 40.7, -73.8)]), minutes).collect()
    assert {r["pickup_lat_cell"] - 4000: (r["trips"], r["saved_rides"]) for r in found} == {i: (len(t), _most_pairs(t, minutes)) for i, t in routes.items()}


def test_shared_rides_sort_each_trip_once_within_its_date(spark):
    plan = sharing.shared_ride_savings(_trips(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort ") == 2  # trips within each date, then the dates of each route


def test_surges_exceed_the_weekdays_before(spark):
    def week(place: float, number: int, trips: int) -> list[tuple]:
        return [(number * 7 * 1440, place, -73.9, None, None)] * trips

    counts = {40.1: [2, 2, 2, 2, 5, 4], 40.2: [0, 0, 0, 0, 5], 40.3: [0, 0, 0, 9, 4], 40.4: [4, 4, 4, 4, 8, 10], 40.5: [90, 1, 1, 1, 1, 1, 1, 1, 1, 5]}
    rows = [row for place, trips in counts.items() for number, n in enumerate(trips) for row in week(place, number, n)]
    found = {(r["lat_cell"], (r["date"] - START.date()).days // 7): (r["trips"], r["usual_trips"]) for r in surges.demand_surges(_trips(spark, rows)).collect()}
    assert found == {(4010, 4): (5, 2.0), (4020, 4): (5, 0.0), (4040, 5): (10, 4.8), (4050, 9): (5, 1.0)}


def test_hotspots_follow_long_ways_and_corners(spark):
    dice = random.Random(4)
    snake = [(41000 + i, -73000 + i % 2) for i in range(150)]
    busy = set(snake) | {(40000 + dice.randrange(25), -74000 + dice.randrange(25)) for _ in range(230)} | {(0, 0)}
    trips = {cell: 50 + n for n, cell in enumerate(sorted(busy))} | {(10 + 2 * i, 5): 1 for i in range(4000)}
    cells = spark.createDataFrame([(*cell, n) for cell, n in trips.items()], "lat_cell long, lon_cell long, trips long")
    want, left = {}, set(busy)
    while left:
        area, edge = set(), [left.pop()]
        while edge:
            lat, lon = edge.pop()
            area.add((lat, lon))
            near = {(lat + a, lon + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            edge += near
        want |= {cell: (trips[cell], *min(area), sum(trips[c] for c in area)) for cell in area}
    assert {(r[0], r[1]): tuple(r[2:]) for r in hotspots.join_busy_cells(cells).collect()} == want


def test_twice_the_mean_is_not_busy(spark):
    cells = spark.createDataFrame([(1, 1, 4), (5, 5, 1), (9, 9, 1)], "lat_cell long, lon_cell long, trips long")
    assert hotspots.join_busy_cells(cells).count() == 0  # the mean is 2
    assert hotspots.join_busy_cells(cells, 1.9).count() == 1
    assert hotspots.join_busy_cells(cells.where("false")).count() == 0


def test_published_groups_are_the_finest_of_ten(spark):
    dice = random.Random(8)
    rows = [(dice.randrange(60) * 1440, 40.7 + dice.randrange(12) / 100, -73.9, 40.7 + dice.randrange(2) / 10, -73.8, 10.0, dice.choice([None, 8.0, 9.0])) for _ in range(3000)]
    rows += [(5, 41.5, -73.9, 40.7, -73.8, 1.0 * i, 7.0 if i else None) for i in range(10)] + [(5, 41.9, -73.9, 40.7, -73.8, 5.0, 7.0)] * 9
    trips = _trips(spark, rows, ", trip_duration_min double, total_amount double")
    found = {tuple(r[:6]): r["trips"] for r in release.release_trip_groups(trips).collect()}
    want, left = {}, rows
    for level, (monthly, degrees) in enumerate([(False, 100), (True, 100), (False, 10), (True, 10)], 1):
        groups = defaultdict(list)
        for row in left:
            date = (START + dt.timedelta(minutes=row[0])).date()
            groups[(level, date.replace(day=1) if monthly else date, *(round(x * degrees) for x in row[1:5]))].append(row)
        want |= {key: len(members) for key, members in groups.items() if len(members) >= 10}
        left = [row for members in groups.values() if len(members) < 10 for row in members]
    assert found == want
    assert set(Counter(key[0] for key in want)) >= {1, 2, 3} and len(left) >= 9
    ten = release.release_trip_groups(trips).where("pickup_lat_cell = 4150").first()
    assert (ten["level"], ten["trips"], ten["avg_duration"], ten["avg_fare"]) == (1, 10, 4.5, None)


def test_durations_are_learned_from_earlier_months(spark):
    dice = random.Random(9)
    more = ", trip_duration_min double, passenger_count int, VendorID int, RatecodeID int"
    rows = []
    for _ in range(1500):
        places = [40.7 + dice.random() / 5, -73.9 + dice.random() / 5, 40.7 + dice.random() / 5, -73.9]
        rows.append((dice.randrange(60 * 1440), *places, 5 + 300 * abs(places[0] - places[2]), dice.choice([None, 1]), 1, None))
    rows += [(58 * 1440, 40.7, -73.9, 40.8, -73.9, minutes, 1, 1, 1) for minutes in (10.0, 60.0)]
    training, latest = durations.split_latest_month(_trips(spark, rows, more))
    assert (training.count(), latest.count()) == tuple(sum((START + dt.timedelta(minutes=r[0])).month in m for r in rows) for m in ((1, 2), (3,)))
    model = durations.fit_duration_model(training, numTrees=5)
    scored = durations.estimate_durations(model, training, latest).toPandas()
    assert len(scored) == latest.count() and (scored["predicted_min"] >= 0).all()
    assert scored[scored["row_id"] >= len(rows) - 2]["predicted_min"].nunique() == 1  # alike in all but the minutes
    assert (scored["actual_min"] - scored["predicted_min"]).abs().mean() < (scored["actual_min"] - scored["route_min"]).abs().mean()
    assert durations.without_estimates(latest).collect() == []


def test_one_large_file_of_trips_is_dealt_out_for_training(spark):
    trips = spark.range(2000).withColumnRenamed("id", "row_id").coalesce(1)  # made up for the test
    parts = durations.dealt_out(trips, task_trips=250).groupBy(F.spark_partition_id()).agg(F.collect_list("row_id").alias("rows")).collect()
    assert max(len(part.rows) for part in parts) < 500
    assert sorted(row for part in parts for row in part.rows) == list(range(2000))
    assert durations.dealt_out(trips, task_trips=2000) is trips

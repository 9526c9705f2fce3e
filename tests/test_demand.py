"""Taxis under way and shared rides on hand-made trips, where the shared tables have few cases."""

from __future__ import annotations

import datetime as dt
import random

from tripspark.operators import occupancy
from tripspark.plans.trip_statistics import clean_trip_rows


def test_shareable_trips_match_a_comparison_of_all_pairs(spark):
    rnd, start = random.Random(4), dt.datetime(2016, 3, 13, 1, 30)  # clocks change in this night
    rows = [(rnd.choice([1, 2]), 3, rnd.randint(1, 6), start + dt.timedelta(seconds=rnd.choice([0, 1, 600, 601]) + 300 * rnd.randint(0, 80)))
            for _ in range(150)]
    df = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, passenger_count int, pickup_datetime timestamp_ntz")
    expected: dict[int, list[int]] = {}
    for a in set(rows):
        near = any(a != b and a[:2] == b[:2] and a[2] + b[2] <= 6 and abs((a[3] - b[3]).total_seconds()) <= 600 for b in set(rows))
        total = expected.setdefault(a[3].hour, [0, 0])
        total[0] += 1
        total[1] += near
    assert {r["hour"]: [r["trips"], r["shareable"]] for r in occupancy.shareable_trips(df).collect()} == expected


def test_stretches_run_over_midnight_and_add_up(spark):
    at = lambda day, h, m, s=0: dt.datetime(2016, 3, day, h, m, s)
    rows = [(5, at(12, 23, 50), at(13, 0, 10)), (5, at(12, 23, 50, 59), at(14, 1, 0)), (6, at(13, 0, 10), at(13, 0, 10, 30)), (6, at(13, 0, 10), at(13, 0, 11))]
    df = spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted(tuple(r) for r in occupancy.trips_under_way(df).collect())
    zone = [(5, at(12, 23, 50), at(13, 0, 10), 2), (5, at(13, 0, 10), at(14, 1, 0), 1), (6, at(13, 0, 10), at(13, 0, 11), 1)]
    city = [(0, at(12, 23, 50), at(13, 0, 11), 2), (0, at(13, 0, 11), at(14, 1, 0), 1)]
    assert got == sorted(zone + city)

"""Routes against all shortest paths, the curve against its definition, and files skipped by the map store."""

from __future__ import annotations

import random

import numpy as np

from tripspark.operators import map_store, routes
from tripspark.plans import travel


def check_routes(got, links):
    """Every pair that a chain joins, with the least sum, and a route that takes it."""
    size = 1 + max(max(pair) for pair in links)
    least = np.full((size, size), np.inf)
    for pair, minutes in links.items():
        least[pair] = minutes
    for via in range(size):
        least = np.minimum(least, least[:, [via]] + least[[via]])
    np.fill_diagonal(least, np.inf)
    assert {(r["source"], r["target"]) for r in got} == set(zip(*map(np.ndarray.tolist, np.nonzero(np.isfinite(least))))) and len(got) == np.isfinite(least).sum()
    for r in got:
        stops = r["route"]
        assert (stops[0], stops[-1]) == (r["source"], r["target"]) and r["direct_minutes"] == links.get((r["source"], r["target"]))
        assert np.isclose(r["minutes"], least[r["source"], r["target"]]) and np.isclose(r["minutes"], sum(links[x] for x in zip(stops, stops[1:])))


def test_routes_over_many_hops(spark):
    rnd = random.Random(1)
    links = {(i, i + 1): 1.0 for i in range(1, 12)}  # a chain that beats every shortcut
    links |= {(rnd.randint(1, 20), rnd.randint(21, 30)): rnd.uniform(1, 9) for _ in range(30)} | {(1, 12): 50.0, (30, 2): 3.5}
    df = spark.createDataFrame([(a, b, m) for (a, b), m in links.items()], "source int, target int, minutes double")
    check_routes(routes.fastest_routes(df).collect(), links)
    assert routes.fastest_routes(df.limit(0)).count() == 0


def test_routes_of_clean_trips(spark, small_dir):
    links = {(r["source"], r["target"]): r["minutes"] for r in routes.zone_links(travel.clean_trip_rows(spark, small_dir)).collect()}
    check_routes(travel.fastest_zone_routes(spark, small_dir).collect(), links)


def test_curve_visits_neighbours(spark):
    step = 360 / (1 << map_store.BITS)
    points = [(-180 + step * (x + 0.5), -90 + step / 2 * (y + 0.5), x, y) for x in range(16) for y in range(16)]
    df = spark.createDataFrame([*points, (None, 1.0, 0, 0), (float("nan"), 1.0, 0, 0), (200.0, 1.0, 0, 0)], "lon double, lat double, x int, y int")
    rows = sorted((r["key"], r["x"], r["y"]) for r in df.select(map_store.hilbert_key("lon", "lat").alias("key"), "x", "y").collect() if r["key"] is not None)
    assert [key for key, *_ in rows] == list(range(256))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(rows, rows[1:]))


def test_a_window_reads_few_files(spark, small_dir, scratch):
    trips = spark.read.parquet(f"{small_dir}/yellow_trips_v1.parquet")
    map_store.store_by_place(trips, scratch, rows_per_file=8)
    assert spark.read.parquet(f"{scratch}/trips").count() == trips.count()
    west, east, south, north = window = travel.MIDTOWN
    found = map_store.trips_in_window(spark, scratch, trips.schema, *window)
    inside = trips.filter(f"pickup_longitude between {west} and {east} and pickup_latitude between {south} and {north}")
    assert sorted(map(str, found.collect())) == sorted(map(str, inside.collect())) and found.count()
    assert len(found.inputFiles()) < len(spark.read.parquet(f"{scratch}/trips").inputFiles()) / 2
    assert map_store.trips_in_window(spark, scratch, trips.schema, 10, 11, 10, 11).count() == 0

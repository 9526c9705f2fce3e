"""Zone flows against linear algebra, greedy grouping and planted groups; nearest zones against all edges; ride times against a plain guess."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tripspark.operators import flows
from tripspark.operators.durations import predict_durations
from tripspark.operators.nearest import nearest_zone
from tripspark.plans import travel, zones

FLOWS = "source int, target int, trips bigint"


def counts(df):
    """The trips between zones 0 to 265 as a matrix."""
    out = np.zeros((266, 266))
    for r in df.collect():
        out[r["source"], r["target"]] = r["trips"]
    return out


def check_importance(got, trips, ids):
    ids = sorted(ids)
    trips = trips[np.ix_(ids, ids)] * (1 - np.eye(len(ids)))
    out = trips.sum(1, keepdims=True)
    passed = np.where(out > 0, trips / np.maximum(out, 1), 1 / len(ids))
    expected = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed.T, np.full(len(ids), 0.15 / len(ids)))
    assert np.allclose([got[i] for i in ids], expected, rtol=1e-8, atol=0) and len(got) == len(ids) and np.isclose(sum(got.values()), 1)


def test_importance(spark, odd_dir):
    table = [(1, 2, 5), (2, 3, 1), (2, 1, 1), (3, 3, 9), (2, 9, 100), (9, 1, 7)]  # 3 keeps its trips, 4 has none, 9 is no zone
    known = spark.createDataFrame([(i, f"zone {i}") for i in (1, 2, 3, 4)], "location_id int, zone string")
    trips = spark.createDataFrame(table, FLOWS)
    check_importance({r["location_id"]: r["importance"] for r in flows.importance(trips, known).collect()}, counts(trips), [1, 2, 3, 4])
    assert {r["importance"] for r in flows.importance(trips.limit(0), known).collect()} == {0.25}
    assert flows.importance(trips, known.limit(0)).count() == 0
    got = travel.zone_importance(spark, odd_dir).collect()
    check_importance({r["location_id"]: r["importance"] for r in got}, counts(flows.zone_flows(travel.clean_trip_rows(spark, odd_dir))),
                     [r["location_id"] for r in got])


def modularity(both, group):
    same = group[:, None] == group[None]
    share = both.sum(1) / both.sum()
    return (both / both.sum() - np.outer(share, share))[same].sum()


def greedy_modularity(both):
    """Join the two groups that raise modularity most, until none do."""
    group = np.arange(len(both))
    while True:
        member = np.eye(len(both))[group]
        joint = member.T @ both @ member / both.sum()
        gain = joint - np.outer(joint.sum(1), joint.sum(1))
        np.fill_diagonal(gain, -1)
        low, high = np.unravel_index(gain.argmax(), gain.shape)
        if gain[low, high] <= 1e-15:
            return modularity(both, group)
        group[group == high] = low


def test_communities(spark, small_dir):
    got = travel.zone_communities(spark, small_dir).toPandas().sort_values("location_id")
    trips = counts(flows.zone_flows(travel.clean_trip_rows(spark, small_dir)))
    np.fill_diagonal(trips, 0)
    both = trips + trips.T
    ids = np.flatnonzero(both.sum(1))
    assert got["location_id"].tolist() == ids.tolist()
    assert (got.groupby("community")["location_id"].min() == got.groupby("community")["community"].first()).all()
    found = modularity(both[np.ix_(ids, ids)], got["community"].to_numpy())
    assert np.allclose(got["modularity"], found) and found >= 0.95 * greedy_modularity(both[np.ix_(ids, ids)])


def test_planted_communities(spark):
    table = [(a, b, 20 if a % 4 == b % 4 else 1) for a in range(1, 21) for b in range(1, 21)] + [(30, 30, 5)]
    trips = spark.createDataFrame(table, FLOWS)
    assert {(r["location_id"], r["community"]) for r in flows.communities(trips).collect()} == {(i, (i - 1) % 4 + 1) for i in range(1, 21)}
    assert flows.communities(trips.limit(0)).count() == 0


def test_estimated_flows(spark, small_dir):
    before, after = (counts(flows.zone_flows(travel.clean_trip_rows(spark, small_dir).filter(F.year("pickup_datetime") == year))) for year in (2016, 2017))
    starts, ends = np.flatnonzero(after.sum(1)), np.flatnonzero(after.sum(0))
    estimate = 1 + before[np.ix_(starts, ends)]
    for _ in range(500):
        estimate *= after.sum(1)[starts, None] / estimate.sum(1, keepdims=True)
        estimate *= after.sum(0)[ends] / estimate.sum(0)
    rows = travel.estimate_zone_flows(spark, small_dir).collect()
    got = {(r["pickup_location_id"], r["dropoff_location_id"]): (r["estimate"], r["actual"]) for r in rows}
    assert len(rows) == len(got) == estimate.size
    for i, a in enumerate(starts.tolist()):
        for j, b in enumerate(ends.tolist()):
            assert got[a, b] == (pytest.approx(estimate[i, j], rel=1e-7), after[a, b])
    none = spark.createDataFrame([], FLOWS)
    assert flows.estimate_flows(none, none).count() == 0


def least_distance(x, y, edges):
    """Least distance per zone from a point to any edge (zone, x1, y1, x2, y2)."""
    zone, start, step = edges[:, 0], edges[:, 1:3], edges[:, 3:5] - edges[:, 1:3]
    part = np.clip((([x, y] - start) * step).sum(1) / (step ** 2).sum(1), 0, 1)
    away = np.hypot(*([x, y] - start - part[:, None] * step).T)
    return {z: away[zone == z].min() for z in np.unique(zone)}


def test_nearest_zone(spark):
    squares = {7: (0, 0), 3: (10, 0), 5: (30, 40)}  # squares with sides of 4
    vertices = spark.createDataFrame([(z, 0, i, float(x + dx), float(y + dy)) for z, (x, y) in squares.items()
                                      for i, (dx, dy) in enumerate([(0, 0), (4, 0), (4, 4), (0, 4)])], "location_id int, ring int, seq int, x double, y double")
    points = [(7.0, 2.0), (6.0, 2.0), (-3.0, -4.0), (1e9, 1e9), (20.0, 30.0), (6.0, 2.0), (None, 1.0)]
    got = {(r["x"], r["y"]): (r["location_id"], r["distance"]) for r in nearest_zone(spark.createDataFrame(points, "x double, y double"), vertices).collect()}
    assert got.pop((1e9, 1e9))[0] == 5
    assert got == {(7.0, 2.0): (3, 3.0), (6.0, 2.0): (7, 2.0), (-3.0, -4.0): (7, 5.0), (20.0, 30.0): (5, pytest.approx(200 ** 0.5))}


def test_nearest_zone_for_stray_points(spark, odd_dir):
    vertices = zones.read_table(spark, odd_dir, "zone_vertices")
    edges = zones.geo.zone_edges(vertices).select("location_id", "x1", "y1", "x2", "y2").toPandas().to_numpy(float)
    stray = zones.geo.project_points(zones.nearest_zone_for_stray_points(spark, odd_dir)).collect()
    assert len(stray) == len({(r["longitude"], r["latitude"]) for r in stray}) > 0
    for r in stray:
        distances = least_distance(r["x"], r["y"], edges)
        assert r["distance_ft"] == pytest.approx(min(distances.values()), rel=1e-9) and distances[r["location_id"]] <= r["distance_ft"] + 1


def test_predicted_durations(spark, small_dir, scratch):
    got = travel.predict_trip_duration(spark, small_dir, out_path=f"{scratch}/run")
    later = travel.clean_trip_rows(spark, small_dir).filter("year(pickup_datetime) >= 2017")
    assert got.count() == later.count() and got.filter("predicted IS NULL").isEmpty()
    error = spark.read.parquet(f"{scratch}/run/error").first()
    assert error["trips"] == got.count() and error["error"] <= 0.8 * error["error_of_mean"]
    unseen = later.limit(1).withColumn("ratecode_id", F.lit(99)).withColumn("pickup_location_id", F.lit(999))
    assert predict_durations(PipelineModel.load(f"{scratch}/run/model"), unseen).first()["predicted"] >= 0

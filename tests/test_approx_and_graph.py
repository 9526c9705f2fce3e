"""Approximate statistics against exact answers, and graph edge cases on hand-built trips."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tripspark.operators import graph, stats
from tripspark.plans import views
from tripspark.plans.trip_statistics import clean_trip_rows


def test_approx_quantiles_within_rank_tolerance(spark, odd_dir):
    got = views.approx_trip_quantiles_by_year(spark, odd_dir).toPandas()
    trips = clean_trip_rows(spark, odd_dir).select(
        F.year("pickup_datetime").alias("year"),
        (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")).cast("double").alias("duration_s"),
        "trip_distance", "total_amount").toPandas()
    assert set(got["measure"]) == {"duration_s", "trip_distance", "total_amount"}
    for _, row in got.iterrows():
        values = sorted(trips.loc[trips["year"] == row["year"], row["measure"]])
        n = len(values)
        lo_rank = sum(v < row["value"] for v in values)
        hi_rank = sum(v <= row["value"] for v in values)
        target = row["p"] * n
        assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1, row.to_dict()


def test_approx_distinct_routes_within_five_percent(spark, odd_dir):
    got = {(r["year"], r["month"]): r["routes"] for r in views.approx_distinct_routes_by_month(spark, odd_dir).collect()}
    exact = (clean_trip_rows(spark, odd_dir)
             .groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
             .agg(F.countDistinct("pickup_location_id", "dropoff_location_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r["year"], r["month"])] - r["n"]) <= 0.05 * r["n"] + 1e-9


def _trips(spark, pairs):
    rows = []
    base = dt.datetime(2015, 3, 4, 10, 0, 0)
    for pu, do, n in pairs:
        for _ in range(n):
            rows.append((pu, do, base, base + dt.timedelta(minutes=10), 2.0, 10.0))
    return spark.createDataFrame(pd.DataFrame(rows, columns=[
        "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime",
        "trip_distance", "total_amount"]))


def test_rank_drops_self_loops_and_shares_ties(spark):
    trips = _trips(spark, [(1, 1, 9), (1, 2, 5), (1, 3, 5), (1, 4, 2)])
    got = {r["dropoff_location_id"]: r["rank"] for r in stats.rank_destinations(trips).collect()}
    assert got == {2: 1, 3: 1, 4: 3}


def test_budget_scales_with_pickups(spark):
    trips = _trips(spark, [(1, 2, 1), (2, 1, 26), (3, 1, 76), (4, 1, 101)])
    got = {r["pickup_location_id"]: r["budget"] for r in graph.edge_budget(trips).collect()}
    assert got == {1: 2, 2: 2, 3: 8, 4: 10}
    flat = _trips(spark, [(1, 2, 3), (2, 1, 3)])
    assert {r["budget"] for r in graph.edge_budget(flat).collect()} == {2}


def test_edges_are_directed(spark):
    trips = _trips(spark, [(1, 2, 4), (2, 1, 4)])
    edges = {(r["source"], r["target"]) for r in graph.graph_edges(trips).collect()}
    assert edges == {(1, 2), (2, 1)}


def test_levels_use_interpolated_quartiles(spark):
    m = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)],
                              "pickup_location_id int, activity double")
    got = {r["pickup_location_id"]: r["activity_level"] for r in graph.zone_levels(m, ["activity"]).collect()}
    assert got == {1: "LOW", 2: "MEDIUM", 3: "MEDIUM", 4: "HIGH", 5: None}


def test_graph_written_from_one_aggregate_matches_direct_edges(spark, odd_dir, scratch):
    from tests.conftest import assert_frames_match
    from tripspark.plans.trip_statistics import clean_trip_rows

    views.zone_graph_nodes(spark, odd_dir, f"{scratch}/graph")
    stored = spark.read.parquet(f"{scratch}/graph/edges").toPandas()
    direct = graph.graph_edges(clean_trip_rows(spark, odd_dir)).toPandas()
    assert_frames_match(stored, direct)


def test_segment_graph_keeps_flows_ranked_over_all_segments(spark, odd_dir, scratch):
    trips = _trips(spark, [(1, 2, 5), (1, 3, 4), (2, 1, 1)]).withColumn("cluster", F.lit(0)).unionByName(
        _trips(spark, [(1, 2, 3), (1, 1, 9)]).withColumn("cluster", F.lit(1)))
    edges = {(r["source"], r["target"], r["cluster"]): (r["weight"], r["rank"])
             for r in graph.graph_edges(trips, by=("cluster",)).collect()}
    assert edges == {(1, 2, 0): (5, 1), (1, 3, 0): (4, 2), (1, 2, 1): (3, 3), (2, 1, 0): (1, 1)}
    stored = views.segment_flow_edges(spark, odd_dir, f"{scratch}/g")
    assert stored.columns == ["source", "target", "cluster", "weight", "rank"] and stored.count() > 0
    assert spark.read.parquet(f"{scratch}/g/nodes").count() > 0

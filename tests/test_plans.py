"""Physical plans: filters reach the scan, no Python evaluation, broadcasts and single scans where intended."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tripspark.operators import geo
from tripspark.plans import trip_statistics as ts
from tripspark.plans import views


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ts.trips_by_hour, ts.avg_speed_by_zone, ts.rank_destinations,
                                   ts.monthly_revenue_share, ts.trip_profile, ts.borough_destinations,
                                   ts.trip_derived_columns, views.density_rasters, views.zone_graph_edges])
def test_no_python_evaluation(spark, small_dir, scratch, query):
    kwargs = {"out_path": f"{scratch}/out"} if query is views.density_rasters else {}
    text = plan_text(query(spark, small_dir, **kwargs))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ts.trips_by_hour(spark, small_dir).explain("formatted")
    text = buf.getvalue()
    pushed = re.search(r"PushedFilters: \[(.*)\]$", text, re.MULTILINE).group(1)
    for needle in ["In(taxi_company", "GreaterThanOrEqual(pickup_location_id,1)", "LessThanOrEqual(total_amount,250.0)",
                   "LessThan(pickup_datetime,2019-01-01"]:
        assert needle in pushed


@pytest.mark.parametrize("query", [ts.monthly_revenue_share, ts.trips_by_airport, ts.revenue_by_airport,
                                   views.daily_timeline, ts.category_slices])
def test_single_scan(spark, small_dir, query):
    df = query(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # in the final plan a repeated branch appears as a reused exchange, not a second scan
    assert final.count("FileScan parquet") == 1


def test_rasters_scan_each_layout_once(spark, small_dir):
    from tripspark.operators.raster import density_raster

    df = density_raster(views.coordinate_trips(spark, small_dir))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # four coordinate layouts; the overall layer re-aggregates the per-company result, whose
    # shuffle is reused rather than recomputed
    assert final.count("FileScan parquet") == 4 and "ReusedExchange" in final


def test_grid_lookup_is_a_broadcast_join(spark, small_dir, scratch):
    vertices = spark.read.parquet(f"{small_dir}/zone_vertices.parquet")
    index = geo.save_tile_index(spark, vertices, f"{scratch}/index", tiles=100)
    df = spark.read.parquet(f"{small_dir}/yellow_trips_v2.parquet")
    out = geo.assign_zone_grid(df, index, "pickup_longitude", "pickup_latitude", "zone")
    out.write.format("noop").mode("overwrite").save()
    text = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_zone_lookups_share_one_broadcast(spark, small_dir, scratch):
    from tripspark.plans import zones

    vertices = spark.read.parquet(f"{small_dir}/zone_vertices.parquet")
    geo.save_tile_index(spark, vertices, f"{scratch}/index", tiles=100)
    df = zones.assign_zones_grid(spark, small_dir, index_path=f"{scratch}/index")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text

"""Projection and point-in-zone assignment, against hand values and a brute-force even-odd test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripspark.operators import geo
from tripspark.plans import zones


def _rect(zone, ring, x0, y0, x1, y1):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [(zone, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def _poly(zone, ring, pts):
    pts = list(pts) + [pts[0]]
    return [(zone, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def shapes():
    rows = []
    rows += _rect(1, 0, 0, 0, 10, 10)                                          # square
    rows += _poly(2, 0, [(20, 0), (40, 0), (40, 10), (30, 10), (30, 30), (20, 30)])  # concave L
    rows += _rect(3, 0, 50, 0, 80, 30)                                         # square with a hole
    rows += _rect(3, 1, 60, 10, 70, 20)                                        # the hole
    rows += _rect(4, 0, 62, 12, 68, 18)                                        # island inside the hole
    rows += _rect(5, 0, 0, 40, 10, 50)                                         # two-part zone
    rows += _rect(5, 1, 30, 40, 40, 50)
    rows += _poly(6, 0, [(50, 40), (80, 40), (80, 70)])                        # triangles sharing
    rows += _poly(7, 0, [(50, 40), (80, 70), (50, 70)])                        # a diagonal
    rows += _rect(8, 0, 90, 90, 100, 100)                                      # stretches the extent
    rows += [rows[0]]                                                          # a repeated vertex row
    return rows


def brute_force_zone(rows, x, y):
    """Plain even-odd rule over each zone's rings; lowest zone wins."""
    rings = {}
    for z, r, s, vx, vy in sorted(set(rows)):
        rings.setdefault((z, r), []).append((vx, vy))
    crossings = {}
    for (z, _), pts in rings.items():
        for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                crossings[z] = crossings.get(z, 0) + 1
    inside = [z for z, c in crossings.items() if c % 2 == 1]
    return min(inside) if inside else -1


def test_projection_origin_and_landmark(spark):
    df = spark.createDataFrame([(-74.0, 40.0 + 10 / 60), (-73.9857, 40.7484), (None, 40.7), (180.0, 40.0)],
                               "longitude double, latitude double")
    rows = geo.project_points(df).collect()
    assert rows[0]["x"] == pytest.approx(984250.0, abs=1e-6)
    assert rows[0]["y"] == pytest.approx(0.0, abs=1e-6)
    # A Midtown Manhattan landmark sits near (988200, 211950) on the state-plane grid.
    assert rows[1]["x"] == pytest.approx(988212, abs=50)
    assert rows[1]["y"] == pytest.approx(211939, abs=50)
    assert rows[2]["x"] is None and rows[3]["x"] is None


@pytest.mark.parametrize("search_tiles,fine_tiles", [(1, 0), (4, 37), (16, 1000)])
def test_exact_assignment_matches_brute_force(spark, search_tiles, fine_tiles):
    rows = shapes()
    vertices = spark.createDataFrame(rows, "location_id int, ring int, seq int, x double, y double")
    rnd = random.Random(7)
    pts = [(rnd.uniform(-5, 105) + 0.0137, rnd.uniform(-5, 105) + 0.0071) for _ in range(1500)]
    pts += [(5.5, 5.5), (65.3, 15.2), (61.1, 11.3), (35.5, 45.5), (55.1, 60.3), (75.2, 45.1), (25.1, 25.3),
            (35.2, 20.1)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r["x"], r["y"]): r["location_id"]
           for r in geo.assign_zone_exact(df, vertices, tiles=search_tiles, fine_tiles=fine_tiles).collect()}
    for x, y in pts:
        assert got[(x, y)] == brute_force_zone(rows, x, y), (x, y)
    assert got[(65.3, 15.2)] == 4       # island inside the hole belongs to its own zone
    assert got[(61.1, 11.3)] == -1      # the hole itself is outside zone 3
    assert got[(35.5, 45.5)] == 5       # second part of a two-part zone
    assert got[(35.2, 20.1)] == -1      # notch of the concave L


def test_exact_assignment_on_zone_map(spark, small_dir):
    vertices = spark.read.parquet(f"{small_dir}/zone_vertices.parquet")
    rows = [tuple(r) for r in vertices.collect()]
    ext = geo.zone_extent(vertices)
    rnd = random.Random(11)
    pts = [(rnd.uniform(ext.min_x - 500, ext.max_x + 500), rnd.uniform(ext.min_y - 500, ext.max_y + 500))
           for _ in range(300)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r["x"], r["y"]): r["location_id"] for r in geo.assign_zone_exact(df, vertices).collect()}
    for x, y in pts:
        assert got[(x, y)] == brute_force_zone(rows, x, y)


def test_grid_agrees_with_exact_away_from_borders(spark, scratch):
    rows = shapes()
    vertices = spark.createDataFrame(rows, "location_id int, ring int, seq int, x double, y double")
    index = geo.save_tile_index(spark, vertices, f"{scratch}/index", tiles=50)
    cells = spark.read.parquet(f"{index.path}/cells")
    # tile centres of a 50 x 50 grid over (0..100): centre of tile (i, j) is (2i + 1, 2j + 1)
    labels = {(r["tile_x"], r["tile_y"]): r["location_id"] for r in cells.collect()}
    for i in range(50):
        for j in range(50):
            assert labels.get((i, j), -1) == brute_force_zone(rows, 2 * i + 1, 2 * j + 1), (i, j)


def test_scanline_index_matches_exact_join_on_zone_map(spark, small_dir):
    vertices = spark.read.parquet(f"{small_dir}/zone_vertices.parquet")
    ext = geo.zone_extent(vertices)
    n = 120
    index = {r["tile_id"]: r["location_id"] for r in geo.build_tile_index(spark, vertices, n).collect()}
    cells = spark.range(n * n).select(
        F.col("id").alias("tile_id"),
        (F.lit(ext.min_x) + (F.col("id") % n + 0.5) * (ext.width / n)).alias("x"),
        (F.lit(ext.min_y) + ((F.col("id") / n).cast("int") + 0.5) * (ext.height / n)).alias("y"))
    exact = {r["tile_id"]: r["location_id"] for r in geo.assign_zone_exact(cells, vertices).collect()}
    assert all(index.get(t, -1) == z for t, z in exact.items())


def test_grid_assignment_on_coordinates(spark, small_dir, scratch):
    vertices = spark.read.parquet(f"{small_dir}/zone_vertices.parquet")
    index = geo.save_tile_index(spark, vertices, f"{scratch}/index", tiles=200)
    df = spark.createDataFrame([(-73.9857, 40.7484), (0.0, 0.0), (None, 40.7), (-73.97, 40.75)],
                               "lon double, lat double")
    out = geo.assign_zone_grid(df, index, "lon", "lat", "zone").collect()
    assert out[1]["zone"] == -1 and out[2]["zone"] == -1
    assert df.count() == len(out)

    points = spark.read.parquet(f"{small_dir}/yellow_trips_v1.parquet")
    lon, lat = (next(c for c in points.columns if c.strip().lower() in names)
                for names in (("start_lon", "pickup_longitude"), ("start_lat", "pickup_latitude")))
    points = points.select(F.monotonically_increasing_id().alias("id"), F.col(lon).alias("lon"), F.col(lat).alias("lat"))
    points = points.where(geo.valid_coordinates("lon", "lat"))
    exact = geo.assign_zone_exact(geo.project_points(points, "lon", "lat"), vertices, out="exact")
    both = geo.assign_zone_grid(points, index, "lon", "lat", "zone").join(exact.select("id", "exact", "x", "y"), "id")
    ext = index.extent
    cell = (F.floor((F.col("y") - ext.min_y) / (ext.height / 200)) * 200 + F.floor((F.col("x") - ext.min_x) / (ext.width / 200)))
    inner = geo.cell_status(spark, vertices, ext, 200).where("not boundary").select("tile_id")
    away = both.withColumn("tile_id", cell).join(inner, "tile_id")  # no zone border crosses these cells
    assert away.count() > 50 and away.where("zone <> exact").count() == 0


def test_zone_edges_close_rings(spark):
    vertices = spark.createDataFrame(_poly(1, 0, [(0, 0), (4, 0), (0, 3)])[:-1],
                                     "location_id int, ring int, seq int, x double, y double")
    edges = geo.zone_edges(vertices).orderBy("seq").collect()
    assert len(edges) == 3
    assert (edges[-1]["x2"], edges[-1]["y2"]) == (0.0, 0.0)


def test_bounding_boxes(spark):
    vertices = spark.createDataFrame(shapes(), "location_id int, ring int, seq int, x double, y double")
    out = {r["location_id"]: r for r in geo.zone_bounding_boxes(geo.clean_vertices(vertices)).collect()}
    assert out[3]["rings"] == 2 and out[3]["vertices"] == 10
    assert out[1]["ext_max_x"] == 100.0 and out[1]["ext_min_y"] == 0.0
    assert F is not None


def test_stored_cells_give_the_same_zones(spark, small_dir, scratch):
    expected = sorted(map(str, zones.assign_zones_exact(spark, small_dir).collect()))
    for _ in range(2):  # the first run stores the cells, the second reads them
        stored = zones.assign_zones_exact(spark, small_dir, f"{scratch}/cells")
        assert sorted(map(str, stored.collect())) == expected

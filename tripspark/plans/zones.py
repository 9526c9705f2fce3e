"""Zone geometry jobs: polygon summaries, projection, exact and grid zone assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import geo
from tripspark.operators.nearest import nearest_zone
from tripspark.schema import COORDINATE_LAYOUTS, LAYOUTS_BY_NAME
from tripspark.session import path_exists, work_folder
from tripspark.sources.tables import read_layout, read_table


def trip_points(trips: DataFrame) -> DataFrame:
    """Distinct (longitude, latitude) pairs among pickups and dropoffs, nulls kept as values."""
    ends = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]
    pts = trips.select(F.inline(F.array(*[
        F.struct(F.col(lo).alias("longitude"), F.col(la).alias("latitude")) for lo, la in ends])))
    return pts.distinct()


def zone_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: rings, vertices and bounding box, plus the extent of all zones."""
    return geo.zone_bounding_boxes(read_table(spark, data_dir, "zone_vertices"))


def project_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid trip coordinates of the earliest yellow layout, in planar feet."""
    trips = read_layout(spark, data_dir, LAYOUTS_BY_NAME["yellow_trips_v1"])
    pts = trip_points(trips).where(geo.valid_coordinates("longitude", "latitude"))
    return geo.project_points(pts)


def assign_zones_exact(spark: SparkSession, data_dir: str, cells_path: str | None = None) -> DataFrame:
    """Zone containing each distinct trip coordinate of the 2015-2016 yellow layout (-1 if none).

    Most points are decided by a table of map cells. With ``cells_path`` it is stored there by the
    first run and read by later ones; use another path when the zone map changes.
    """
    trips = read_layout(spark, data_dir, LAYOUTS_BY_NAME["yellow_trips_v2"])
    pts = geo.project_points(trip_points(trips))
    vertices = read_table(spark, data_dir, "zone_vertices")
    cells = None
    if cells_path is not None:
        if not path_exists(spark, f"{cells_path}/_SUCCESS"):
            geo.cell_status(spark, vertices, geo.zone_extent(vertices), geo.DEFAULT_INDEX_TILES).write.parquet(cells_path)
        cells = spark.read.parquet(cells_path)
    return geo.assign_zone_exact(pts, vertices, cells=cells).select("longitude", "latitude", "location_id")


def build_zone_tile_index(spark: SparkSession, data_dir: str, tiles: int = geo.DEFAULT_INDEX_TILES,
                          path: str | None = None) -> DataFrame:
    """Build the tile index from the zone polygons, store it, and return the stored cells.

    Stored under ``path`` or, by default, a fresh folder under the session's checkpoint root.
    Each row is a tile inside some zone; a tile without a row means -1.
    """
    target = path or work_folder(spark, "zone-tile-index")
    index = geo.save_tile_index(spark, read_table(spark, data_dir, "zone_vertices"), target, tiles)
    return spark.read.parquet(f"{index.path}/cells")


def assign_zones_grid(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Zones of every pickup and dropoff of the four coordinate layouts, via the tile index.

    Builds the index first unless ``index_path`` names a stored one. Returns one row per trip
    row: layout, both coordinate pairs and both zone ids.
    """
    if index_path is None:
        index_path = work_folder(spark, "zone-tile-index")
        geo.save_tile_index(spark, read_table(spark, data_dir, "zone_vertices"), index_path)
    index = geo.load_tile_index(spark, index_path)
    parts = []
    for layout in COORDINATE_LAYOUTS:
        trips = read_layout(spark, data_dir, layout).select(
            F.lit(layout.name).alias("layout"), "pickup_longitude", "pickup_latitude",
            "dropoff_longitude", "dropoff_latitude")
        parts.append(trips)
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    cells = geo.index_cells(spark, index)
    trips = geo.assign_zone_grid(trips, index, "pickup_longitude", "pickup_latitude", "pickup_location_id", cells)
    return geo.assign_zone_grid(trips, index, "dropoff_longitude", "dropoff_latitude", "dropoff_location_id", cells)


def nearest_zone_for_stray_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest zone, and how far it is, for every distinct trip end of the coordinate layouts that lies in no zone."""
    vertices = read_table(spark, data_dir, "zone_vertices")
    ends = [trip_points(read_layout(spark, data_dir, lay)).where(geo.valid_coordinates("longitude", "latitude")) for lay in COORDINATE_LAYOUTS]
    placed = geo.assign_zone_exact(geo.project_points(reduce(DataFrame.union, ends).distinct()), vertices)
    stray = placed.filter("location_id = -1").drop("location_id")
    return nearest_zone(stray, vertices).select("longitude", "latitude", "location_id", F.col("distance").alias("distance_ft"))

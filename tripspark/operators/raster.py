"""Trip density rasters: counts of pickups and dropoffs per cell of a fine lon/lat grid.

Cells are sparse rows; an absent cell means zero trips. The per-company layers are one
aggregate over both trip ends; the "all" layer re-aggregates that (already small) result
instead of the trips, and Spark reuses the first shuffle for it. A crowded cell is combined
map-side, so a hot spot never lands in one task as raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RasterGrid:
    """Bounds (open intervals) and resolution of the city raster."""

    min_lon: float = -74.354857
    max_lon: float = -73.708329
    min_lat: float = 40.437467
    max_lat: float = 41.083995
    span: float = 0.646528
    cells: int = 5000

    @property
    def step(self) -> float:
        return self.span / self.cells


CITY_GRID = RasterGrid()


def _inside(lon: Column, lat: Column, g: RasterGrid) -> Column:
    return (lon > g.min_lon) & (lon < g.max_lon) & (lat > g.min_lat) & (lat < g.max_lat)


def clip_to_bounds(trips: DataFrame, g: RasterGrid = CITY_GRID) -> DataFrame:
    """Trips with both ends strictly inside the grid bounds (nulls fail)."""
    ok = (_inside(F.col("pickup_longitude"), F.col("pickup_latitude"), g)
          & _inside(F.col("dropoff_longitude"), F.col("dropoff_latitude"), g))
    return trips.where(F.coalesce(ok, F.lit(False)))


def _cell(lon: str, lat: str, g: RasterGrid) -> list[Column]:
    return [((F.col(lat) - F.lit(g.min_lat)) / F.lit(g.step)).cast("int").alias("lat_index"),
            ((F.col(lon) - F.lit(g.min_lon)) / F.lit(g.step)).cast("int").alias("lng_index")]


def density_raster(trips: DataFrame, g: RasterGrid = CITY_GRID) -> DataFrame:
    """Six layers: (pickup | dropoff) x (yellow | green | all), trips and ln(trips + 1) per cell.

    ``trips`` needs a ``company`` column and the four coordinate columns.
    """
    clipped = clip_to_bounds(trips, g)
    ends = clipped.select("company", F.inline(F.array(
        F.struct(F.lit("pickup").alias("trip_end"), *_cell("pickup_longitude", "pickup_latitude", g)),
        F.struct(F.lit("dropoff").alias("trip_end"), *_cell("dropoff_longitude", "dropoff_latitude", g)))))
    by_company = ends.groupBy("trip_end", "company", "lat_index", "lng_index").agg(F.count(F.lit(1)).alias("trips"))
    overall = (by_company.groupBy("trip_end", "lat_index", "lng_index").agg(F.sum("trips").alias("trips"))
               .select("trip_end", F.lit("all").alias("company"), "lat_index", "lng_index", "trips"))
    layers = by_company.unionByName(overall)
    return layers.withColumn("intensity", F.log1p(F.col("trips").cast("double")))


def raster_intensity(cells: DataFrame) -> DataFrame:
    """ln(count + 1) of a sparse cell table; absent cells are 0."""
    return cells.withColumn("intensity", F.log1p(F.col("trips").cast("double")))

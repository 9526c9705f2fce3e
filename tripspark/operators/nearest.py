"""The zone nearest to a point that lies in none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.operators.geo import zone_edges
from tripspark.session import broadcast_if_small

MAX_BROADCAST_ZONES = 10_000


def _length(dx, dy):
    return F.sqrt(dx * dx + dy * dy)


def nearest_zone(points: DataFrame, vertices: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add the zone with the edge nearest to each point and the distance to it, in units of the map.

    Every side of a zone's bounding box touches the zone, so the zone is no farther than the far end of
    any side. Only zones whose box begins within the least such distance can be nearest, mostly a handful, and only
    their edges are measured. The boxes (one per zone) are a scalar subquery. Of zones at the same
    distance the lowest is given. Points without x or y are left out; repeated points give one row.
    """
    edges = zone_edges(vertices)
    zones = edges.groupBy("location_id").agg(
        F.min("x1").alias("west"), F.max("x1").alias("east"), F.min("y1").alias("south"), F.max("y1").alias("north"),
        F.collect_list(F.struct("x1", "y1", (F.col("x2") - F.col("x1")).alias("dx"), (F.col("y2") - F.col("y1")).alias("dy"))).alias("edges"))
    boxes = zones.agg(F.collect_list(F.struct("location_id", "west", "east", "south", "north"))).scalar()
    px, py = F.col(x), F.col(y)

    def reach(box):
        across = F.greatest(F.abs(px - box["west"]), F.abs(px - box["east"]))
        along = F.greatest(F.abs(py - box["south"]), F.abs(py - box["north"]))
        return F.least(_length(px - box["west"], along), _length(px - box["east"], along),
                       _length(across, py - box["south"]), _length(across, py - box["north"]))

    def gap(box):
        none = F.lit(0.0)
        return _length(F.greatest(box["west"] - px, px - box["east"], none), F.greatest(box["south"] - py, py - box["north"], none))

    def distance(edge):
        length = edge["dx"] * edge["dx"] + edge["dy"] * edge["dy"]
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - edge["x1"]) * edge["dx"] + (py - edge["y1"]) * edge["dy"]) / length))
        return _length(px - edge["x1"] - part * edge["dx"], py - edge["y1"] - part * edge["dy"])

    near = (points.filter(px.isNotNull() & py.isNotNull()).withColumn("__boxes", boxes)
            .withColumn("__limit", F.array_min(F.transform("__boxes", reach)) * (1 + 1e-9))
            .withColumn("location_id", F.explode(F.transform(F.filter("__boxes", lambda b: gap(b) <= F.col("__limit")), lambda b: b["location_id"])))
            .drop("__boxes", "__limit"))
    measured = near.join(broadcast_if_small(zones.select("location_id", "edges"), MAX_BROADCAST_ZONES), "location_id").select(
        *points.columns, F.struct(F.array_min(F.transform("edges", distance)).alias("distance"), "location_id").alias("__zone"))
    return (measured.groupBy(*points.columns).agg(F.min("__zone").alias("__zone"))
            .select(*points.columns, F.col("__zone.location_id").alias("location_id"), F.col("__zone.distance").alias("distance")))

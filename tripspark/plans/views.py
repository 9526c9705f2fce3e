"""Rasters, timelines, map geometry, the zone flow graph and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import graph, raster, stats, timeline
from tripspark.operators.segments import assign_segments, fit_segments
from tripspark.plans.trip_statistics import clean_trip_rows
from tripspark.schema import COORDINATE_LAYOUTS
from tripspark.session import work_folder
from tripspark.sources.sinks import write_result_csv
from tripspark.sources.tables import read_daily_service, read_layout, read_table


def coordinate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and the four coordinates of every row of the coordinate layouts, stacked."""
    frames = [read_layout(spark, data_dir, lay).select(
        F.lit(lay.company).alias("company"), "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude") for lay in COORDINATE_LAYOUTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def density_rasters(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Pickup and dropoff counts per cell of the city grid, per company and overall.

    The six layers are written as Parquet partitioned by trip end and company, then read back.
    """
    target = out_path or work_folder(spark, "density-rasters")
    layers = raster.density_raster(coordinate_trips(spark, data_dir))
    layers.write.mode("errorifexists").partitionBy("trip_end", "company").parquet(target)
    return spark.read.schema(layers.schema).parquet(target).select("trip_end", "company", "lat_index", "lng_index", "trips", "intensity")


def ride_hail_vs_taxi(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily ride-hail trips per parent service on the taxi day axis; also written as CSV."""
    computed, stored = timeline.service_timeline(read_daily_service(spark, data_dir)), work_folder(spark, "ride-hail-timeline")
    computed.write.parquet(stored)
    result = spark.read.schema(computed.schema).parquet(stored)
    write_result_csv(result, out_path or work_folder(spark, "ride-hail-csv"))
    return result


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups, dropoffs, mean fare and mean total of clean trips on one day axis."""
    return timeline.daily_timeline(clean_trip_rows(spark, data_dir))


def zone_result_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon vertices of each zone with clean pickups, carrying that zone's pickup count."""
    counts = stats.compute(clean_trip_rows(spark, data_dir), "trips_by_pickup_zone").select(
        F.col("pickup_location_id").alias("location_id"), "trips")
    vertices = read_table(spark, data_dir, "zone_vertices").select(
        F.col("location_id").cast("int"), F.col("ring").cast("int"), F.col("seq").cast("int"), "x", "y")
    # one row per pickup zone of clean trips: at most the zone domain, so it is broadcast
    return vertices.join(F.broadcast(counts), "location_id")


def zone_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's busiest destinations as directed weighted edges."""
    return graph.graph_edges(clean_trip_rows(spark, data_dir))


def zone_graph_edges_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's busiest flows, a flow being a destination and the segment of its trips."""
    trips = clean_trip_rows(spark, data_dir)
    return graph.graph_edges(assign_segments(fit_segments(trips), trips), by=("cluster",))


def segment_flow_edges(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each pickup zone's busiest flows per trip segment, stored with the zone nodes as one graph."""
    target = out_path or work_folder(spark, "segment-graph")
    nodes = graph.graph_nodes(clean_trip_rows(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))
    nodes.write.mode("errorifexists").parquet(f"{target}/nodes")
    edges = zone_graph_edges_by_segment(spark, data_dir)
    edges.write.mode("errorifexists").parquet(f"{target}/edges")
    return spark.read.schema(edges.schema).parquet(f"{target}/edges")


def zone_graph_nodes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every zone as a node with activity, distance, duration, speed and fare levels.

    Nodes and edges are written together as one graph (two Parquet tables in one folder) from
    one stored aggregate of the trips (per zone and per zone pair); the nodes are returned.
    """
    trips = clean_trip_rows(spark, data_dir)
    target = out_path or work_folder(spark, "zone-graph")
    graph.flow_aggregates(trips).write.mode("errorifexists").parquet(f"{target}/flows")
    flows = spark.read.parquet(f"{target}/flows")
    nodes = graph.graph_nodes(trips, read_table(spark, data_dir, "taxi_zones"), graph.measures_from_flows(flows))
    nodes.write.mode("errorifexists").parquet(f"{target}/nodes")
    graph.graph_edges(trips, pairs=graph.pairs_from_flows(flows)).write.mode("errorifexists").parquet(f"{target}/edges")
    return spark.read.parquet(f"{target}/nodes")


def approx_trip_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of duration, distance and total per year."""
    return stats.approx_trip_quantiles_by_year(clean_trip_rows(spark, data_dir))


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct origin-destination pairs used each month."""
    return stats.approx_distinct_routes_by_month(clean_trip_rows(spark, data_dir))


def daily_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail trips per (year, day of year, parent service), all locations summed."""
    return timeline.daily_trips_by_service(read_daily_service(spark, data_dir))


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips of taxi companies and ride-hail services side by side, with their shares."""
    return timeline.monthly_market_share(clean_trip_rows(spark, data_dir), read_daily_service(spark, data_dir))

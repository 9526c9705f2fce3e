"""Jobs on where trips start, how they flow between zones and how long they take."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import durations, flows, map_store, routes
from tripspark.plans.trip_statistics import clean_trip_rows
from tripspark.schema import COORDINATE_LAYOUTS
from tripspark.session import path_exists, work_folder
from tripspark.sources.tables import read_layout, read_table

MIDTOWN = (-73.99, -73.97, 40.75, 40.77)
MAP_COLUMNS = ("layout", "pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
               "dropoff_latitude", "passenger_count", "trip_distance", "total_amount")


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest way between any two zones by mean trip durations, also through other zones."""
    return routes.fastest_routes(routes.zone_links(clean_trip_rows(spark, data_dir)))


def map_window_trips(spark: SparkSession, data_dir: str, window: tuple[float, float, float, float] = MIDTOWN,
                     store_path: str | None = None) -> DataFrame:
    """All coordinate trips that start in a ``window`` (west, east, south, north) of the map.

    They come from a store of all such trips ordered by place, which is built first if ``store_path`` has none.
    """
    trips = reduce(DataFrame.union, [read_layout(spark, data_dir, lay).withColumn("layout", F.lit(lay.name)).select(*MAP_COLUMNS)
                                     for lay in COORDINATE_LAYOUTS])
    path = store_path or work_folder(spark, "trips-by-place")
    if not path_exists(spark, f"{path}/files/_SUCCESS"):
        map_store.store_by_place(trips, path)
    return map_store.trips_in_window(spark, path, trips.schema, *window)


def zone_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each taxi zone is in the flow of clean trips; flows from central zones count for more."""
    zones = read_table(spark, data_dir, "taxi_zones").select(F.col("location_id").cast("bigint"), "zone")
    return flows.importance(flows.zone_flows(clean_trip_rows(spark, data_dir)), zones)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped into areas that exchange most of their clean trips among themselves."""
    return flows.communities(flows.zone_flows(clean_trip_rows(spark, data_dir)))


def estimate_zone_flows(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Trips of a ``year`` between all pairs of zones, estimated from the year before and the new totals per zone."""
    trips = clean_trip_rows(spark, data_dir)
    before, after = (flows.zone_flows(trips.filter(F.year("pickup_datetime") == y)) for y in (year - 1, year))
    return flows.estimate_flows(before, after).select(F.col("source").alias("pickup_location_id"), F.col("target").alias("dropoff_location_id"),
                                                      "estimate", "actual")


def predict_trip_duration(spark: SparkSession, data_dir: str, year: int = 2017, out_path: str | None = None) -> DataFrame:
    """Minutes predicted at pickup for the clean trips from ``year`` on, learnt from all earlier ones.

    Under ``out_path`` the job leaves the model, the predictions, and in ``error`` how far off they are.
    """
    target = out_path or work_folder(spark, "trip-durations")
    trips = clean_trip_rows(spark, data_dir)
    earlier = trips.filter(F.year("pickup_datetime") < year)
    durations.fit_durations(earlier).save(f"{target}/model")
    predicted = durations.predict_durations(PipelineModel.load(f"{target}/model"), trips.filter(F.year("pickup_datetime") >= year))
    predicted = predicted.select("taxi_company", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance",
                                 F.expr(durations.MINUTES).alias("duration"), "predicted")
    predicted.write.parquet(f"{target}/predictions")
    stored = spark.read.schema(predicted.schema).parquet(f"{target}/predictions")
    usual = earlier.agg(F.avg(F.expr(durations.MINUTES))).first()[0]
    durations.prediction_error(stored, usual).write.parquet(f"{target}/error")
    return stored

"""Jobs on how demand moves: taxis under way, trips that could be shared, moving quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators import occupancy, summaries
from tripspark.operators.cleaning import clean_predicate
from tripspark.plans.trip_statistics import clean_trip_rows
from tripspark.session import work_folder
from tripspark.sources.tables import read_common_trips


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean trips were under way, minute by minute, per pickup zone and in the whole city."""
    return occupancy.trips_under_way(clean_trip_rows(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup hour, and how many could have shared a taxi with another party."""
    return occupancy.shareable_trips(read_common_trips(spark, data_dir).where(clean_predicate()))


def rolling_trip_quantiles(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Median and high quantiles of duration, distance and total over the four weeks up to each date.

    A summary per day and measure is stored under ``summary_path``; answers come from these alone.
    """
    daily, target = summaries.daily_summaries(clean_trip_rows(spark, data_dir)), summary_path or work_folder(spark, "daily-summaries")
    daily.write.mode("errorifexists").parquet(target)
    return summaries.rolling_quantiles(spark.read.schema(daily.schema).parquet(target), 28, (0.5, 0.9, 0.99))

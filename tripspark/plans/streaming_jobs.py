"""Streaming jobs over the common trip table of a data folder, run until caught up.

A table stored as a folder of part files is watched itself; for one stored as a single file, its
folder is watched for that file. With
``available_now`` the query processes everything present and stops, and a later call with the
same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.schema import CLEAN_COLUMNS
from tripspark.session import is_folder, table_path, work_folder
from tripspark.streaming import surges
from tripspark.streaming import trips as st


def _source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    table = table_path(data_dir, "common_trips")
    schema = spark.read.parquet(table).schema
    if is_folder(spark, table):
        return st.trip_stream(spark, table, schema, max_files_per_trigger=max_files_per_trigger)
    return st.trip_stream(spark, data_dir, schema, glob="common_trips.parquet",
                          max_files_per_trigger=max_files_per_trigger)


def stream_clean_trips(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean common trips as a stream into a partitioned table; return the committed rows.

    ``max_files_per_trigger`` bounds each micro-batch when a large backlog of files waits.
    """
    root = work_folder(spark, "stream-clean") if out_path is None or checkpoint is None else None
    out = out_path or f"{root}/table"
    ckpt = checkpoint or f"{root}/checkpoint"
    trips = _source(spark, data_dir, max_files_per_trigger)
    st.stream_clean(trips, out, ckpt).awaitTermination()
    return st.read_clean_table(spark, out, trips.select(*CLEAN_COLUMNS).schema)


def stream_daily_pickups(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep clean trips per pickup day from a stream of common trips; return the newest table.

    ``max_files_per_trigger`` bounds each micro-batch when a large backlog of files waits.
    """
    root = work_folder(spark, "stream-daily") if out_path is None or checkpoint is None else None
    out = out_path or f"{root}/table"
    ckpt = checkpoint or f"{root}/checkpoint"
    st.stream_daily_pickups(_source(spark, data_dir, max_files_per_trigger), out, ckpt).awaitTermination()
    return st.read_daily_pickups(spark, out)


def stream_demand_surges(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report zones and hours with far more clean pickups than usual from a stream of common trips."""
    root = work_folder(spark, "stream-surges") if out_path is None or checkpoint is None else None
    out = out_path or f"{root}/surges"
    ckpt = checkpoint or f"{root}/checkpoint"
    surges.stream_surges(_source(spark, data_dir, max_files_per_trigger), out, ckpt).awaitTermination()
    return surges.read_surges(spark, out)

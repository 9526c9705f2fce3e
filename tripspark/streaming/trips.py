"""Structured Streaming over arriving trip files.

* :func:`stream_clean` cleans common trips as files arrive and appends them to a Parquet table
  partitioned by company and year. The file sink's metadata log plus the checkpoint make the
  output exactly-once across stops and restarts.
* :func:`stream_daily_pickups` keeps trips per pickup day current. It has no watermark on
  purpose: a row arriving weeks late still counts in its own day. The state holds one row per
  calendar day, so it stays small however many trips arrive. Each micro-batch writes the full
  table to its own epoch folder; readers take the newest complete one, and a replayed epoch
  finds its folder already written and skips it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.operators.cleaning import clean_trips
from tripspark.schema import CLEAN_COLUMNS, COMMON_COLUMNS
from tripspark.session import matching_paths, path_exists


def trip_stream(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of common trips from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*COMMON_COLUMNS)


def stream_clean(trips: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start appending clean trips to ``out_path`` (partitioned by company and year)."""
    clean = clean_trips(trips).withColumn("year", C.pickup_year())
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("taxi_company", "year"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def read_clean_table(spark: SparkSession, out_path: str, schema=None) -> DataFrame:
    """The committed rows of a streamed clean table, in the clean column order.

    With its ``schema`` a table that has no rows yet can be read too.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out_path).select(*CLEAN_COLUMNS)


def daily_pickup_counts(trips: DataFrame) -> DataFrame:
    """Running clean trips per pickup day (no watermark: late rows always count)."""
    clean = clean_trips(trips)
    return clean.groupBy(C.pickup_year().alias("year"), C.day_of_year().alias("day_of_year")) \
        .agg(F.count(F.lit(1)).alias("trips"))


def _epoch_writer(out_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{out_path.rstrip('/')}/epoch={epoch_id:012d}"
        if not matching_paths(spark, f"{target}-*/_SUCCESS"):
            batch.repartition(1).write.parquet(f"{target}-{uuid.uuid4().hex[:12]}")  # each try has its own folder
    return write


def stream_daily_pickups(trips: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start maintaining trips per pickup day; each epoch writes the complete table."""
    counts = daily_pickup_counts(trips)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_epoch_writer(out_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_pickups(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete epoch of the daily pickup table."""
    epochs = reversed(matching_paths(spark, f"{out_path.rstrip('/')}/epoch=*"))
    newest = next((e for e in epochs if path_exists(spark, f"{e}/_SUCCESS")), None)
    if newest is None:
        raise FileNotFoundError(f"no complete epoch under {out_path}")
    return spark.read.schema("year int, day_of_year int, trips bigint").parquet(newest).select(F.col("year").cast("int"), F.col("day_of_year").cast("int"),
                                             F.col("trips").cast("bigint"))

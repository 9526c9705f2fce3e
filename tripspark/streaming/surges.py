"""Hours in which far more taxis are taken in a zone than usual, from a stream of trips.

The stream keeps clean pickups per zone and hour; a trip that arrives weeks late still counts. Each
micro-batch appends the counts that changed to ``<out>/counts``, then judges every hour whose own count or
whose 28 days before changed, and appends the findings to ``<out>/reports``. Counts and usual values
never fall, so the greatest entry of an hour is its newest: later entries correct earlier ones, and a
micro-batch that runs again after a stop repeats its entries without effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.operators.cleaning import clean_trips
from tripspark.operators.occupancy import wall_minute, wall_time

DAYS_BEFORE, LEAST_TRIPS, TIMES_USUAL = 28, 2, 3
COUNTS = "pickup_location_id int, hour long, trips long"
REPORTS = "pickup_location_id int, hour long, trips long, usual double"


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Clean pickups per zone and clock hour (hours since 1970)."""
    hour = F.floor(wall_minute("pickup_datetime") / 60).alias("hour")
    return clean_trips(trips).groupBy("pickup_location_id", hour).agg(F.count(F.lit(1)).alias("trips"))


def _judge(counts: DataFrame) -> DataFrame:
    """``counts`` with the usual pickups of each hour, for hours that a row with ``changed`` bears on."""
    same_hour = Window.partitionBy("pickup_location_id", F.col("hour") % 24).orderBy(F.expr("hour div 24"))
    return (counts.withColumns({
        "usual": F.coalesce(F.sum("trips").over(same_hour.rangeBetween(-DAYS_BEFORE, -1)), F.lit(0)) / DAYS_BEFORE,
        "touched": F.max("changed").over(same_hour.rangeBetween(-DAYS_BEFORE, 0))})
        .filter("touched").select("pickup_location_id", "hour", "trips", "usual"))


def _reporter(out_path: str):
    def report(batch: DataFrame, _epoch: int) -> None:
        spark, columns = batch.sparkSession, ["pickup_location_id", "hour", "trips"]
        batch = batch.select(*columns).persist()
        try:
            first, last = batch.agg(F.min("hour"), F.max("hour")).first()
            if first is None:
                return
            batch.write.mode("append").parquet(f"{out_path}/counts")
            span = F.col("hour").between(first - 24 * DAYS_BEFORE, last + 24 * DAYS_BEFORE)  # skips other files
            known = spark.read.schema(COUNTS).parquet(f"{out_path}/counts").filter(span)
            marked = known.withColumn("changed", F.lit(False)).union(batch.withColumn("changed", F.lit(True)))
            counts = marked.groupBy("pickup_location_id", "hour").agg(F.max("trips").alias("trips"), F.max("changed").alias("changed"))
            _judge(counts).filter(F.col("trips") >= LEAST_TRIPS).write.mode("append").parquet(f"{out_path}/reports")
        finally:
            batch.unpersist()
    return report


def stream_surges(trips: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start judging hours as trips arrive; restarting with the same folders goes on where it stopped."""
    writer = (hourly_pickups(trips).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_reporter(out_path.rstrip("/"))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_surges(spark: SparkSession, out_path: str) -> DataFrame:
    """The surges as they stand now: zone, hour_start, trips and usual."""
    spark.createDataFrame([], REPORTS).write.mode("append").parquet(f"{out_path.rstrip('/')}/reports")  # there may be none yet
    reports = spark.read.schema(REPORTS).parquet(f"{out_path.rstrip('/')}/reports")
    newest = reports.groupBy("pickup_location_id", "hour").agg(F.max("trips").alias("trips"), F.max("usual").alias("usual"))
    return (newest.filter(F.col("trips") > TIMES_USUAL * F.col("usual")).withColumn("minute", F.col("hour") * 60)
            .select("pickup_location_id", wall_time("minute").alias("hour_start"), "trips", "usual"))

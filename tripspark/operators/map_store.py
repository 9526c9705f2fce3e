"""Trips stored by where they start, so that a question about part of the map reads few files.

Points are numbered along a Hilbert curve, which visits near places soon after another. Files hold consecutive
stretches of the curve, and a directory beside them lists the corners of each file's area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 24
"""Grid lines per axis as a power of two; cells are about two metres wide."""
LONGITUDE, LATITUDE = "pickup_longitude", "pickup_latitude"


def on_map(longitude: str = LONGITUDE, latitude: str = LATITUDE) -> Column:
    """Whether both coordinates are there and on the globe."""
    return F.expr(f"coalesce({longitude} BETWEEN -180 AND 180 AND {latitude} BETWEEN -90 AND 90, false)")


def hilbert_key(longitude: str = LONGITUDE, latitude: str = LATITUDE) -> Column:
    """The place of a point along the curve; null for a point that is not on the map."""
    side = 1 << BITS
    cell = [F.least(F.floor((F.col(c) + half) / (2 * half) * side), F.lit(side - 1)) for c, half in ((longitude, 180), (latitude, 90))]
    start = F.struct(cell[0].alias("x"), cell[1].alias("y"), F.lit(0).cast("long").alias("key"))

    def halve(at: Column, bit: Column) -> Column:
        """Append the quarter that holds the point, then turn that quarter so the curve runs through it from start to end."""
        size = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        right, upper = at["x"].bitwiseAND(size) > 0, at["y"].bitwiseAND(size) > 0
        quarter = F.when(right, F.when(upper, 2).otherwise(3)).otherwise(F.when(upper, 1).otherwise(0))
        x, y = at["x"].bitwiseAND(size - 1), at["y"].bitwiseAND(size - 1)
        turned = F.when(upper, F.struct(x.alias("x"), y.alias("y"))).when(
            right, F.struct((size - 1 - y).alias("x"), (size - 1 - x).alias("y"))).otherwise(F.struct(y.alias("x"), x.alias("y")))
        return F.struct(turned["x"].alias("x"), turned["y"].alias("y"), (at["key"] * 4 + quarter).alias("key"))

    walked = F.aggregate(F.sequence(F.lit(BITS - 1), F.lit(0)), start, halve)
    return F.when(on_map(longitude, latitude), walked["key"])


def store_by_place(trips: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write every trip under ``path``, near ones together, with a directory of the files.

    Many trips at one point are spread over several tasks by their other values.
    """
    keyed = trips.withColumns({"_key": hilbert_key(), "_other": F.xxhash64(*trips.columns)})
    (keyed.repartitionByRange("_key", "_other").sortWithinPartitions("_key").drop("_key", "_other")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/trips"))
    stored = trips.sparkSession.read.schema(trips.schema).parquet(f"{path}/trips")
    area = [f(c).alias(f"{name}_{c}") for c in (LONGITUDE, LATITUDE) for name, f in (("low", F.min), ("high", F.max))]
    (stored.filter(on_map()).groupBy(F.col("_metadata.file_path").alias("file")).agg(*area).write.parquet(f"{path}/files"))


def trips_in_window(spark: SparkSession, path: str, schema, west: float, east: float, south: float, north: float) -> DataFrame:
    """Stored trips that start inside the window, its edges included, from the files whose area meets it."""
    directory = ", ".join(f"{name}_{c} double" for c in (LONGITUDE, LATITUDE) for name in ("low", "high"))
    near = spark.read.schema(f"file string, {directory}").parquet(f"{path}/files").filter(
        (F.col(f"low_{LONGITUDE}") <= east) & (F.col(f"high_{LONGITUDE}") >= west)
        & (F.col(f"low_{LATITUDE}") <= north) & (F.col(f"high_{LATITUDE}") >= south))
    files = [r["file"] for r in near.select("file").collect()]
    inside = F.col(LONGITUDE).between(west, east) & F.col(LATITUDE).between(south, north)
    return spark.read.schema(schema).parquet(*files).filter(inside) if files else spark.createDataFrame([], schema)

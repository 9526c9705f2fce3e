"""What is written comes back unchanged: folders, empty stages, stopped runs, odd text, samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripspark.plans import segmentation, stage_jobs, streaming_jobs, views


@pytest.fixture()
def trips(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/common_trips.parquet")


def days(rows):
    return sorted(tuple(r) for r in rows.collect())


def test_streams_read_a_table_stored_as_a_folder(spark, trips, scratch):
    table = f"{scratch}/common_trips.parquet"
    trips.repartition(3).write.parquet(table)
    out = {"out_path": f"{scratch}/out", "checkpoint": f"{scratch}/state"}
    assert streaming_jobs.stream_clean_trips(spark, scratch, **out).count() == stage_jobs.clean_trips(spark, scratch).count()
    counts = {"out_path": f"{scratch}/days", "checkpoint": f"{scratch}/day-state"}
    before = streaming_jobs.stream_daily_pickups(spark, scratch, **counts).agg(F.sum("trips")).first()[0]
    assert before == stage_jobs.clean_trips(spark, scratch).count()
    trips.limit(500).coalesce(1).write.mode("append").parquet(table)  # more arrives, the streams start again
    now = stage_jobs.clean_trips(spark, scratch).count()
    assert now > before and streaming_jobs.stream_clean_trips(spark, scratch, **out).count() == now
    assert streaming_jobs.stream_daily_pickups(spark, scratch, **counts).agg(F.sum("trips")).first()[0] == now


def test_no_clean_trip_gives_no_rows(spark, trips, scratch):
    trips.withColumn("trip_distance", F.lit(-1.0).cast(trips.schema["trip_distance"].dataType)).write.parquet(f"{scratch}/common_trips.parquet")
    clean = stage_jobs.clean_trips(spark, scratch)
    assert clean.count() == 0 and "taxi_company" in clean.columns
    assert streaming_jobs.stream_clean_trips(spark, scratch).count() == 0


def test_service_names_come_back_unchanged(spark, scratch):
    from tripspark.schema import RIDE_HAIL_SCHEMA

    names = ["", "two\nlines", 'a "quoted", name', " padded ", "back\\slash", "plain"]
    fields = {f.name: f.dataType for f in RIDE_HAIL_SCHEMA.fields}
    text = [n for n, t in fields.items() if t.typeName() == "string"]
    rows = spark.createDataFrame([(n, dt.date(2017, 1, 5)) for n in names], "name string, day date")
    value = {"string": F.col("name"), "date": F.col("day")}
    rows.select(*[value.get(t.typeName(), F.lit(4)).cast(t).alias(n) for n, t in fields.items()]).write.parquet(f"{scratch}/ride_hail_daily.parquet")
    got = views.ride_hail_vs_taxi(spark, scratch, f"{scratch}/csv")
    assert text and {r.parent for r in got.collect()} == set(names)
    stored = (spark.read.schema(got.schema).option("header", True).option("multiLine", True).option("escape", '"')
              .option("nullValue", "\\N").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv"))
    assert {r.parent for r in stored.collect()} == set(names)


def test_a_seed_gives_the_same_rows_for_any_file_splits(spark, small_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(key), []
    try:
        for size in ("128m", "10k"):
            spark.conf.set(key, size)
            samples.append(sorted(map(str, segmentation.sample_clean_trips(spark, small_dir, 0.2).collect())))
    finally:
        spark.conf.set(key, before)
    total = stage_jobs.clean_trips(spark, small_dir).count()
    assert samples[0] == samples[1] and 0.15 * total < len(samples[0]) < 0.25 * total


def test_flow_edges_of_each_cluster(spark):
    from tripspark.operators.graph import graph_edges

    rows = [(1, 2, 0)] * 3 + [(1, 3, 0)] + [(1, 3, 1)] * 4  # made-up trips of two clusters
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, cluster int")
    edges = {(r["cluster"], r["target"]): (r["weight"], r["rank"]) for r in graph_edges(trips, by=("cluster",)).collect()}
    assert edges[1, 3] == (4, 1) and edges[0, 2] == (3, 2)  # ranked together, counted apart

"""Streaming jobs end up with the same rows as batch cleaning, across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.conftest import assert_frames_match, duckdb_frame
from tripspark.plans.sql import load
from tripspark.plans.trip_statistics import clean_trip_rows, daily_pickups
from tripspark.streaming import surges
from tripspark.streaming import trips as st


def _split_source(src_file, folder, parts):
    """Copy the table into ``parts`` files, in file order, so a stream sees them one by one."""
    table = pq.read_table(src_file)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return table.schema, paths


def _stream_in_two_runs(spark, odd_dir, scratch, start, read):
    staging = os.path.join(scratch, "all")
    source = os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    _, paths = _split_source(os.path.join(odd_dir, "common_trips.parquet"), staging, 4)
    schema = spark.read.parquet(paths[0]).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    start(st.trip_stream(spark, source, schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    first = read(spark, out).count()
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    start(st.trip_stream(spark, source, schema, max_files_per_trigger=1), out, ckpt).awaitTermination()
    # a third run with nothing new must change nothing
    start(st.trip_stream(spark, source, schema), out, ckpt).awaitTermination()
    return first, read(spark, out)


def test_stream_clean_matches_batch_after_restart(spark, odd_dir, scratch):
    first, final = _stream_in_two_runs(spark, odd_dir, scratch, st.stream_clean, st.read_clean_table)
    batch = clean_trip_rows(spark, odd_dir)
    assert 0 < first < final.count()
    assert_frames_match(final.toPandas(), batch.toPandas())


def test_stream_daily_pickups_counts_late_rows_once(spark, odd_dir, scratch):
    _, final = _stream_in_two_runs(spark, odd_dir, scratch, st.stream_daily_pickups, st.read_daily_pickups)
    expected = duckdb_frame(odd_dir, load("daily_pickups"))
    assert_frames_match(final.toPandas(), expected)
    assert_frames_match(final.toPandas(), daily_pickups(spark, odd_dir).toPandas())


def test_surges_are_corrected_by_late_trips(spark, odd_dir, scratch):
    first, final = _stream_in_two_runs(spark, odd_dir, scratch, surges.stream_surges, surges.read_surges)
    assert first > 0
    assert_frames_match(final.toPandas(), duckdb_frame(odd_dir, load("stream_demand_surges")))


def test_usual_pickups_revoke_a_surge(spark, scratch):
    zone_hour = lambda hour, trips: spark.createDataFrame([(7, hour, trips)], surges.COUNTS)
    report = surges._reporter(scratch)
    report(zone_hour(24 * 100 + 5, 3), 0)
    assert [(r["trips"], r["usual"]) for r in surges.read_surges(spark, scratch).collect()] == [(3, 0.0)]
    for _ in range(2):  # the same micro-batch again changes nothing
        report(zone_hour(24 * 72 + 5, 28), 1)  # made-up late trips, 28 days before: usual is now 1
        surge, = surges.read_surges(spark, scratch).collect()
        assert (surge["trips"], surge["hour_start"].hour) == (28, 5)

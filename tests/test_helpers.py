"""Smaller building blocks: filters, helpers and readers used by the jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.operators import stats
from tripspark.operators.cleaning import borough_trips, card_trips, drop_incomplete
from tripspark.operators.raster import raster_intensity
from tripspark.session import broadcast_if_small


def test_drop_incomplete_and_card_trips(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/common_trips.parquet")
    complete = drop_incomplete(trips)
    assert "vendor_id" not in complete.columns and "store_and_forward_flag" not in complete.columns
    assert complete.count() == trips.drop("vendor_id", "store_and_forward_flag").dropna().count()
    assert card_trips(trips).where(F.col("payment_type") != 1).count() == 0


def test_borough_trips_uses_distinct_membership(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/common_trips.parquet")
    members = spark.read.parquet(f"{odd_dir}/borough_members.parquet")
    borough = members.first()["borough"]
    zones = {r[0] for r in members.where(F.col("borough") == borough).select("location_id").collect()}
    expected = trips.where(F.col("pickup_location_id").isin(*zones)).count()
    assert borough_trips(trips, members, borough).count() == expected


def test_broadcast_if_small_checks_rows(spark):
    small = spark.range(5)
    assert broadcast_if_small(small, 10).count() == 5
    big = spark.range(50)
    assert broadcast_if_small(big, 10).count() == 50


def test_raster_intensity_and_expression_mean(spark):
    cells = spark.createDataFrame([(1, 1, 0), (1, 2, 9)], "lat_index int, lng_index int, trips bigint")
    got = [r["intensity"] for r in raster_intensity(cells).orderBy("lng_index").collect()]
    assert got == pytest.approx([0.0, 2.302585092994046])
    v = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "x double")
    assert stats.expression_mean(v, F.col("x")).first()["mean"] == pytest.approx(3.0)


def test_calendar_and_fare_share(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 2, 29, 23, 5), 8.0, 10.0), (dt.datetime(2016, 3, 1, 0, 0), 1.0, 0.0)],
                               "pickup_datetime timestamp_ntz, fare_amount double, total_amount double")
    parts = C.calendar_parts()
    got = df.select(*[c.alias(n) for n, c in parts.items()], C.fare_share().alias("share")).collect()
    assert (got[0]["hour"], got[0]["day_of_year"], got[0]["weekday"], got[0]["month"], got[0]["year"]) == (23, 60, 2, 2, 2016)
    assert got[0]["share"] == pytest.approx(0.8) and got[1]["share"] is None


def test_cluster_settings_apply_off_this_machine():
    from tripspark.session import CLUSTER_CONF, session_conf

    assert session_conf("local[8]")["spark.sql.shuffle.partitions"] == "8"
    assert CLUSTER_CONF.items() <= session_conf("spark://host:7077").items()
    assert session_conf("yarn", 64)["spark.sql.shuffle.partitions"] == "64"

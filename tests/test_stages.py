"""Raw ingest, harmonisation and the clean stage: row conservation, restarts and refusals."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripspark.operators.harmonize import harmonize
from tripspark.plans import stage_jobs
from tripspark.schema import COMMON_COLUMNS, LAYOUTS, LAYOUTS_BY_NAME
from tripspark.sources.tables import read_layout


def _rows(path):
    return pq.ParquetFile(path).metadata.num_rows


def test_harmonize_all_layouts_keeps_every_row(spark, small_dir, scratch):
    out = stage_jobs.harmonize_all_layouts(spark, small_dir, f"{scratch}/common")
    assert out.columns == COMMON_COLUMNS
    expected = sum(_rows(os.path.join(small_dir, f"{lay.name}.parquet")) for lay in LAYOUTS)
    assert out.count() == expected
    zones = out.where(F.col("pickup_location_id").isNotNull()).agg(
        F.min("pickup_location_id"), F.max("pickup_location_id")).first()
    assert zones[0] >= -1 and zones[1] <= 265


def test_yellow_v1_codes_and_charges(spark):
    lay = LAYOUTS_BY_NAME["yellow_trips_v1"]
    # made-up rows for the test: text codes in mixed spelling and case
    rows = [("CMT", "CRD", 1.0), ("vts ", " csh", 0.5), ("Dds", "Cash", None), (None, None, 0.0)]
    df = spark.createDataFrame(rows, "v string, p string, s double")
    bound = df.select(
        *[F.lit(None).cast(t).alias(n) for n, t in lay.fields if n not in ("vendor_id", "payment_type", "surcharge")],
        F.col("v").alias("vendor_id"), F.col("p").alias("payment_type"), F.col("s").alias("surcharge"))
    common = harmonize(bound, lay, resolver=lambda d, lo, la, out: d.withColumn(out, F.lit(-1)))
    got = [(r["vendor_id"], r["payment_type"], r["improvement_surcharge"], r["extra"]) for r in common.collect()]
    assert got == [(1, 1, 1.0, 0.0), (None, None, 0.5, 0.0), (3, None, None, 0.0), (None, None, 0.0, 0.0)]


def test_read_layout_binds_by_position(spark, small_dir):
    lay = LAYOUTS_BY_NAME["green_trips_v2"]
    df = read_layout(spark, small_dir, lay)
    assert df.columns == lay.names


def test_quarantine_holds_every_rejected_trip_with_its_reasons(spark, odd_dir, scratch):
    from collections import Counter

    from tripspark.operators.cleaning import clean_trips, rejected_trips
    from tripspark.schema import CLEAN_COLUMNS
    from tripspark.sources.tables import read_common_trips

    trips = read_common_trips(spark, odd_dir)
    rejected = stage_jobs.quarantine_rejected_trips(spark, odd_dir, f"{scratch}/q")
    assert rejected.columns == [*COMMON_COLUMNS, "reasons"]
    assert rejected.where("size(reasons) = 0").count() == 0

    def rows(df):
        return Counter(map(str, df.select(*CLEAN_COLUMNS).collect()))

    assert rows(rejected) + rows(clean_trips(trips)) == rows(trips)

    good = clean_trips(trips).limit(1).selectExpr("1 AS vendor_id", "'N' AS store_and_forward_flag", "*").select(*COMMON_COLUMNS)
    cases = [({"fare_amount": "double('NaN')", "taxi_company": "'Yellow'"}, ["fare_amount", "taxi_company"]),
             ({"dropoff_datetime": "CAST(NULL AS TIMESTAMP_NTZ)"}, ["dropoff_datetime"]),
             ({"dropoff_datetime": "pickup_datetime - INTERVAL 2 MINUTES"}, ["duration"]),
             ({"vendor_id": "NULL", "passenger_count": "7"}, ["passenger_count"])]
    for changes, reasons in cases:
        changed = good.withColumns({name: F.expr(value) for name, value in changes.items()})
        assert rejected_trips(changed).first()["reasons"] == reasons


def test_surcharge_of_green_trips_is_bound_to_its_own_column(spark, odd_dir):
    for name in ("green_trips_v2", "green_trips_v3"):
        path = os.path.join(odd_dir, f"{name}.parquet")
        bound = read_layout(spark, odd_dir, LAYOUTS_BY_NAME[name]).agg(F.sum("improvement_surcharge")).first()[0]
        assert bound == pytest.approx(spark.read.parquet(path).agg(F.sum("improvement_surcharge")).first()[0])

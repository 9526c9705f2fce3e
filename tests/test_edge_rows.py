"""Hand-built edge rows for the column functions, decoders and every cleaning bound."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.functions.codes import decode_payment_type, decode_vendor
from tripspark.operators import stats
from tripspark.operators.cleaning import clean_trips, cleaning_audit, rule_rejections
from tripspark.operators.harmonize import harmonize
from tripspark.schema import COMMON_SCHEMA, LAYOUTS, LAYOUTS_BY_NAME
from tripspark.sources.tables import read_daily_service_csv, read_layout, read_trip_csv

T0 = dt.datetime(2015, 6, 10, 10, 0, 0)


def trip(**over):
    base = dict(vendor_id=1, taxi_company="yellow", pickup_datetime=T0,
                dropoff_datetime=T0 + dt.timedelta(minutes=10), pickup_location_id=10, dropoff_location_id=20,
                passenger_count=1, trip_distance=2.0, store_and_forward_flag="N", ratecode_id=1,
                fare_amount=10.0, tolls_amount=0.0, total_amount=12.0, mta_tax=0.5,
                improvement_surcharge=0.3, extra=0.5, tip_amount=1.0, payment_type=1)
    base.update(over)
    return tuple(base[f.name] for f in COMMON_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, COMMON_SCHEMA)


def kept(spark, **over):
    return clean_trips(frame(spark, [trip(**over)])).count() == 1


def test_decoders(spark):
    df = spark.createDataFrame([("CRD", "CMT"), ("csh", "vts"), ("Noc", "Dds"), ("DIS", "x"), ("unk", None),
                                ("CAS", "VTS "), (None, " cmt"), (" csh", "cmt")], "p string, v string")
    got = df.select(decode_payment_type("p").alias("p"), decode_vendor("v").alias("v")).collect()
    assert [r["p"] for r in got] == [1, 2, 3, 4, 5, None, None, None]
    assert [r["v"] for r in got] == [1, 2, 3, None, None, None, None, 1]


def test_completeness(spark):
    assert kept(spark, vendor_id=None, store_and_forward_flag=None)
    assert not kept(spark, tip_amount=None)
    assert not kept(spark, fare_amount=float("nan"))


@pytest.mark.parametrize("column,inside,outside", [
    ("passenger_count", [1, 6], [0, 7]),
    ("trip_distance", [0.0, 110.0], [-0.01, 110.01]),
    ("fare_amount", [0.0, 200.0], [-0.01, 200.01]),
    ("tolls_amount", [0.0, 120.0], [-0.01, 120.01]),
    ("total_amount", [0.0, 250.0], [-0.01, 250.01]),
    ("mta_tax", [0.0, 1.0], [-0.5, 1.01]),
    ("improvement_surcharge", [0.0, 0.5], [-0.01, 1.0]),
    ("extra", [0.0, 1.0], [-0.01, 1.01]),
    ("tip_amount", [0.0, 60.0], [-0.01, 60.01]),
    ("pickup_location_id", [1, 265], [0, 266]),
    ("dropoff_location_id", [1, 265], [-1, 266]),
    ("ratecode_id", [1, 6], [0, 99]),
    ("payment_type", [1, 6], [0, 7]),
    ("taxi_company", ["yellow", "green"], ["other", "Yellow"]),
])
def test_value_bounds_from_both_sides(spark, column, inside, outside):
    for v in inside:
        assert kept(spark, **{column: v}), (column, v)
    for v in outside:
        assert not kept(spark, **{column: v}), (column, v)


def test_time_bounds(spark):
    assert kept(spark, dropoff_datetime=T0 + dt.timedelta(minutes=720))
    assert not kept(spark, dropoff_datetime=T0 + dt.timedelta(minutes=721))
    start = dt.datetime(2018, 12, 31, 23, 50)
    assert not kept(spark, pickup_datetime=start, dropoff_datetime=dt.datetime(2019, 1, 1, 0, 5))
    assert not kept(spark, pickup_datetime=dt.datetime(2009, 12, 31, 23, 59), dropoff_datetime=T0)
    reversed_in_minute = dt.datetime(2015, 6, 10, 10, 0, 30)
    assert kept(spark, pickup_datetime=reversed_in_minute, dropoff_datetime=dt.datetime(2015, 6, 10, 10, 0, 10))


def test_cleaning_is_idempotent_and_audited(spark, odd_dir):
    trips = spark.read.parquet(os.path.join(odd_dir, "common_trips.parquet"))
    once = clean_trips(trips)
    again = clean_trips(once.withColumn("vendor_id", F.lit(1)).withColumn("store_and_forward_flag", F.lit("N")))
    assert once.count() == again.count()
    audit = cleaning_audit(trips).first()
    assert audit["rows_after"] == once.count() and audit["rows_rejected"] == audit["rows_before"] - audit["rows_after"]
    assert all(r["rejected"] > 0 for r in rule_rejections(trips).collect() if r["rule"] == "duration_in_bounds")


def test_durations_speed_bins_and_ratios(spark):
    rows = [(dt.datetime(2015, 1, 1, 10, 0, 59), dt.datetime(2015, 1, 1, 10, 1, 0), 5.0, 2.7, 2.0, 12.0),
            (dt.datetime(2015, 1, 1, 10, 0, 0), dt.datetime(2015, 1, 1, 10, 0, 59), 5.0, 0.5, 5.0, 5.0),
            (dt.datetime(2015, 1, 1, 10, 0, 30), dt.datetime(2015, 1, 1, 10, 0, 10), 5.0, -0.7, 0.0, 0.0),
            (dt.datetime(2015, 1, 1, 10, 0, 0), dt.datetime(2015, 1, 1, 10, 30, 0), 5.0, 1e12, 1.0, 3.0),
            (dt.datetime(2015, 1, 1, 10, 0, 0), dt.datetime(2015, 1, 1, 10, 0, 0), 5.0, 0.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                     "trip_distance double, v double, tip_amount double, total_amount double")
    got = df.select(C.duration_minutes().alias("d"), C.speed_mph().alias("s"), C.unit_bin("v").alias("b"),
                    C.tip_rate().alias("r")).collect()
    assert [r["d"] for r in got] == [1, 0, 0, 30, 0]
    assert got[3]["s"] == pytest.approx(10.0) and got[4]["s"] is None and got[2]["s"] < 0
    assert [r["b"] for r in got] == [2, 0, 0, None, 0]
    assert got[0]["r"] == pytest.approx(0.2) and got[1]["r"] is None


def test_weekend_and_feature_speed(spark):
    rows = [(dt.datetime(2018, 1, 4, 12), dt.datetime(2018, 1, 4, 12, 16, 39), 1.0),   # Thursday, 999 s
            (dt.datetime(2018, 1, 7, 12), dt.datetime(2018, 1, 7, 11, 59, 55), 1.0)]   # Sunday, -5 s
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                     "trip_distance double")
    got = df.select(C.weekend_flag().alias("w"), C.feature_speed().alias("f")).collect()
    assert [r["w"] for r in got] == [True, False]
    assert got[0]["f"] == pytest.approx(1.0)
    assert got[1]["f"] == pytest.approx(1 / 86.396)


def test_speed_cap_and_variance(spark):
    sixty = trip(trip_distance=10.0, dropoff_datetime=T0 + dt.timedelta(minutes=10))
    df = frame(spark, [sixty])
    assert stats.compute(df, "avg_speed_by_hour").first()["avg_speed_mph"] == pytest.approx(60.0)
    assert stats.compute(df, "avg_speed_by_zone").count() == 0
    v = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert stats.expression_variance(v, F.col("x")).first()["variance"] == pytest.approx(12.5)


def test_airport_classes_overlap(spark):
    df = frame(spark, [trip(pickup_location_id=132, dropoff_location_id=138, ratecode_id=3)])
    got = {r["airport_class"]: r["trips"] for r in stats.trips_by_airport(df).collect()}
    assert got == {"jfk": 1, "laguardia": 1, "newark": 1, "no_airport": 0}
    revenue = {r["airport_class"]: r["revenue"] for r in stats.revenue_by_airport(df).collect()}
    assert revenue["no_airport"] is None and revenue["jfk"] == 12.0


def test_dominance_needs_both_companies(spark):
    rows = [trip(pickup_location_id=5, taxi_company=c) for c in ["yellow"] * 3 + ["green"] * 3]
    rows += [trip(pickup_location_id=6, taxi_company="yellow") for _ in range(3)]
    got = {r["pickup_location_id"]: r["yellow_dominant"] for r in stats.zone_company_dominance(frame(spark, rows)).collect()}
    assert got == {5: 1}


def test_monthly_shares_sum_to_one(spark, odd_dir):
    from tripspark.plans.trip_statistics import monthly_revenue_share

    sums = monthly_revenue_share(spark, odd_dir).groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_raw_csv_round_trip_for_every_layout(spark, small_dir, scratch):
    for layout in LAYOUTS:
        table = read_layout(spark, small_dir, layout)
        folder = os.path.join(scratch, layout.name)
        os.makedirs(folder)
        pdf = table.toPandas()
        # headers spelled differently from the declared names: binding is by position
        pdf.columns = [f"Col {i}" for i in range(len(pdf.columns))]
        with gzip.open(os.path.join(folder, "part.csv.gz"), "wt") as fh:
            pdf.to_csv(fh, index=False, date_format="%Y-%m-%d %H:%M:%S")
        back = read_trip_csv(spark, folder, layout)
        assert back.columns == layout.names
        assert back.count() == table.count()
        a = sorted(map(str, table.select("pickup_datetime", "trip_distance").collect()))
        b = sorted(map(str, back.select("pickup_datetime", "trip_distance").collect()))
        assert a == b, layout.name
    zoned = LAYOUTS_BY_NAME["green_trips_v3"]
    common = harmonize(read_trip_csv(spark, os.path.join(scratch, zoned.name), zoned), zoned)
    assert [(f.name, f.dataType) for f in common.schema] == [(f.name, f.dataType) for f in COMMON_SCHEMA]


def test_ride_hail_csv_reads_na_as_null(spark, scratch):
    path = os.path.join(scratch, "daily.csv")
    with open(path, "w") as fh:
        fh.write("company,date,location,count,grouping,monthly,parent,estimated\n")
        fh.write("B01,2016-03-01,Queens,12,base,NA,NA,false\n")
        fh.write("B02,2016-03-01,NA,7,base,100,Ride Co ,true\n")
    rows = read_daily_service_csv(spark, path).collect()
    assert rows[0]["parent"] is None and rows[0]["monthly"] is None and rows[0]["count"] == 12
    assert rows[1]["parent"] == "Ride Co " and rows[1]["location"] is None


def test_archives_pick_the_layout_of_each_year(spark, small_dir, scratch):
    from tripspark.schema import layout_for
    from tripspark.sources.tables import read_trip_archives

    assert layout_for("yellow", 2012).name == "yellow_trips_v1"
    assert layout_for("green", 2016).name == "green_trips_v2"
    with pytest.raises(KeyError):
        layout_for("green", 2011)
    archives = {}
    for company, year, layout in [("yellow", 2017, "yellow_trips_v3"), ("green", 2018, "green_trips_v3")]:
        table = read_layout(spark, small_dir, LAYOUTS_BY_NAME[layout])
        folder = os.path.join(scratch, f"{company}-{year}")
        os.makedirs(folder)
        with gzip.open(os.path.join(folder, "part.csv.gz"), "wt") as fh:
            table.toPandas().to_csv(fh, index=False, date_format="%Y-%m-%d %H:%M:%S")
        archives[(company, year)] = folder
    stacked = read_trip_archives(spark, archives)
    expected = sum(read_layout(spark, small_dir, LAYOUTS_BY_NAME[n]).count() for n in ("yellow_trips_v3", "green_trips_v3"))
    assert stacked.count() == expected
    assert {r[0] for r in stacked.select("taxi_company").distinct().collect()} == {"yellow", "green"}

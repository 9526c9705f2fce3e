"""Report suites write one result per statistic; per-cluster results add up to global ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripspark.operators.stats import CATALOGUE
from tripspark.plans import reports
from tripspark.plans.trip_statistics import clean_trip_rows


def _read(spark, path, schema):
    return spark.read.schema(schema).option("header", True).csv(path)


def test_global_and_segment_reports(spark, small_dir, scratch):
    summary = {r["statistic"]: r for r in reports.global_report(spark, small_dir, f"{scratch}/g").collect()}
    assert set(CATALOGUE) <= set(summary)
    n = clean_trip_rows(spark, small_dir).count()
    hours = _read(spark, summary["trips_by_hour"]["path"], "pickup_hour int, trips bigint")
    assert hours.agg(F.sum("trips")).first()[0] == n
    assert hours.count() == summary["trips_by_hour"]["rows"]

    seg = {r["statistic"]: r for r in reports.segment_report(spark, small_dir, f"{scratch}/s").collect()}
    by_cluster = _read(spark, seg["trips_by_hour"]["path"], "pickup_hour int, cluster int, trips bigint")
    merged = by_cluster.groupBy("pickup_hour").agg(F.sum("trips").alias("trips"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, hours.collect()))


def test_airport_report(spark, small_dir, scratch):
    summary = {r["statistic"]: r for r in reports.airport_report(spark, small_dir, f"{scratch}/a").collect()}
    assert summary["trips_by_airport"]["rows"] == 4
    assert "airport_trips_by_hour" in summary


def test_counts_from_base_tables_equal_separate_statistics(spark, odd_dir):
    from tripspark.operators import stats

    trips = clean_trip_rows(spark, odd_dir).withColumn("cluster", F.col("passenger_count") % 3)
    for by in ((), ("cluster",)):
        split = stats.counts_from_base([table.persist() for table in stats.base_counts(trips, by)], by)
        assert set(split) == set(stats.shareable_counts())
        for name, df in split.items():
            separate = stats.compute(trips, name, by)
            assert df.columns == separate.columns, name
            assert sorted(map(tuple, df.collect())) == sorted(map(tuple, separate.collect())), name


def test_shared_measures_equal_separate_statistics(spark, odd_dir):
    from tests.conftest import assert_frames_match
    from tripspark.operators import stats

    trips = clean_trip_rows(spark, odd_dir)
    groups = [g for g in stats.shareable_measure_groups().values() if len(g) > 1]
    assert groups
    for group in groups:
        split = stats.split_shared_measures(stats.shared_measures(trips, group), group)
        for name in group:
            assert_frames_match(split[name].toPandas(), stats.compute(trips, name).toPandas())


def test_segment_airport_statistics_add_up_to_airport_trips(spark, odd_dir, scratch):
    from tripspark.operators.cleaning import airport_trips

    got = reports.segment_airport_statistics(spark, odd_dir, f"{scratch}/s").toPandas()
    airport = airport_trips(clean_trip_rows(spark, odd_dir)).toPandas()
    for name, values in {"payment_type": airport["payment_type"], "fare_amount": airport["fare_amount"].astype(int),
                         "pickup_hour": airport["pickup_datetime"].dt.hour}.items():
        merged = got[got["statistic"] == name].groupby("value")["trips"].sum()
        assert merged.to_dict() == values.value_counts().to_dict()
    assert got.groupby(["cluster", "statistic"])["trips"].sum().groupby("cluster").nunique().eq(1).all()


def test_statistics_split_by_a_key_equal_those_of_each_part(spark, odd_dir):
    from tests.conftest import assert_frames_match

    trips = clean_trip_rows(spark, odd_dir).withColumn("cluster", F.col("passenger_count") % 2)
    split = reports._special_statistics(None)
    for name in ("zone_company_dominance", "category_slices", "daily_timeline", "pickup_zones_by_company_since_2014"):
        whole = split[name](trips, ("cluster",))
        for cluster in (0, 1):
            alone = split[name](trips.where(F.col("cluster") == cluster), ())
            assert_frames_match(whole.where(F.col("cluster") == cluster).select(*alone.columns).toPandas(), alone.toPandas())

"""Years delivered again: counts, untouched files, renewed clean trips, and a second merge that changes nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tripspark.operators.cleaning import clean_trips
from tripspark.operators.corrections import count_changes, current_folders, merge_delivery, put_years, read_years
from tripspark.sources.tables import read_common_trips


def rows(df):
    return Counter(map(str, df.collect()))


def test_copies_pair_off_and_missing_values_are_equal(spark):
    schema = "taxi_company string, pickup_datetime timestamp_ntz, tip double"
    at = F.expr("timestamp_ntz'2016-05-01 10:00:00'")
    before, after = (spark.createDataFrame([("yellow", None, tip) for tip in tips], schema).withColumn("pickup_datetime", at)
                     for tips in ([1.0, 1.0, 1.0, None, float("nan"), 7.0], [1.0, None, float("nan"), 8.0, 8.0]))
    assert [tuple(r) for r in count_changes(before, after).collect()] == [("yellow", 2016, 6, 3, 2)]


def test_only_changed_years_are_replaced(spark, odd_dir, scratch):
    trips = read_common_trips(spark, odd_dir).filter("pickup_datetime IS NOT NULL")
    stores = all_trips, clean = f"{scratch}/trips", f"{scratch}/clean"
    put_years(trips, all_trips)
    put_years(clean_trips(trips), clean)
    assert rows(read_years(spark, all_trips, trips.schema)) == rows(trips)
    first = [current_folders(spark, root) for root in stores]
    year = F.year("pickup_datetime")
    # made up: 2013 as before, in 2014 all fares too high to be clean, and a company that is new
    delivered = (trips.filter(year == 2013).union(trips.filter(year == 2014).withColumn("fare_amount", F.lit(999.0)))
                 .union(trips.filter(year == 2012).limit(3).withColumn("taxi_company", F.lit("new: cabs"))))
    report = {(r["taxi_company"], r["year"]): r for r in merge_delivery(delivered, *stores).collect()}
    assert {y for y, r in report.items() if r["replaced"]} == {y for y in report if y[1] != 2013} and report["new: cabs", 2012]["added"] == 3
    assert all(r["rows_after"] == r["rows_before"] - r["removed"] + r["added"] for r in report.values())
    for root, folders in zip(stores, first):
        now = current_folders(spark, root)
        assert {y for y in folders if now.get(y) != folders[y]} == {y for y in folders if y[1] == 2014}
    expected = trips.filter(~year.isin(2013, 2014)).union(delivered)
    assert rows(read_years(spark, all_trips, trips.schema)) == rows(expected)
    kept = clean_trips(expected)
    assert rows(read_years(spark, clean, kept.schema)) == rows(kept)
    again = merge_delivery(delivered, *stores)
    assert again.filter("replaced OR removed + added > 0").isEmpty() and again.count() == len(report)


def test_a_delivery_is_worked_out_once(spark, odd_dir, scratch):
    trips = read_common_trips(spark, odd_dir).filter("year(pickup_datetime) = 2014")
    put_years(trips, f"{scratch}/trips")
    made = spark.sparkContext.accumulator(0)

    def corrected(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch.assign(fare_amount=batch["fare_amount"] + 1)

    report = merge_delivery(trips.mapInPandas(corrected, trips.schema), f"{scratch}/trips", f"{scratch}/clean").collect()
    assert all(r["replaced"] for r in report) and made.value == sum(r["rows_after"] for r in report) == trips.count()

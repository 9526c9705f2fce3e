"""Segmentation: exact features against pandas, planted groups recovered, model round trip."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tripspark.operators import segments
from tripspark.plans import segmentation
from tripspark.plans.trip_statistics import clean_trip_rows


def test_features_match_a_direct_computation(spark, small_dir):
    got = segmentation.segment_features(spark, small_dir).toPandas()
    trips = clean_trip_rows(spark, small_dir).toPandas()
    assert len(got) == len(trips)
    counts = trips["taxi_company"].value_counts()
    top = sorted(counts.index, key=lambda c: (-counts[c], c))[0]
    s = (trips["dropoff_datetime"] - trips["pickup_datetime"]).dt.total_seconds().astype("int64")
    numeric = pd.DataFrame({
        "passenger_count": trips["passenger_count"].astype(float),
        "trip_distance": trips["trip_distance"],
        "fare_amount": trips["fare_amount"],
        "tolls_amount": trips["tolls_amount"],
        "pickup_hour": trips["pickup_datetime"].dt.hour.astype(float),
        "dropoff_hour": trips["dropoff_datetime"].dt.hour.astype(float),
        "speed": trips["trip_distance"] / ((np.mod(s, 86400) + 1) / 1000.0),
    })
    std = numeric.std(ddof=1)
    z = (numeric - numeric.mean()) / std.replace(0, np.nan)
    z = z.fillna(0.0)
    rate_w = int(trips["ratecode_id"].max()) + 1
    pay_w = int(trips["payment_type"].max()) + 1
    expected = []
    for i, row in trips.iterrows():
        v = [0.0 if row["taxi_company"] == top else 1.0]
        v += [1.0 if j == row["ratecode_id"] else 0.0 for j in range(rate_w)]
        v += [1.0 if j == row["payment_type"] else 0.0 for j in range(pay_w)]
        v += [1.0 if row["pickup_datetime"].isoweekday() % 7 + 1 in (5, 6, 7) else 0.0]
        v += list(z.iloc[i])
        expected.append(v)
    assert len(got["features"].iloc[0]) == len(expected[0])
    key = lambda vs: tuple(round(x, 9) for x in vs)
    assert sorted(key(f) for f in got["features"]) == sorted(key(e) for e in expected)


def planted_trips(spark):
    """Made-up trips in five well-separated groups: early morning, daytime, evening,
    airport flat fares and large parties."""
    rnd = random.Random(3)
    rows = []
    groups = [(4, 1, 1, 2.0, 1), (13, 1, 2, 1.0, 1), (20, 1, 1, 3.0, 2), (11, 2, 1, 18.0, 1), (15, 1, 2, 2.0, 6)]
    for g, (hour, rate, pay, miles, party) in enumerate(groups):
        for _ in range(200):
            pu = dt.datetime(2016, 5, 3, hour, rnd.randint(0, 50), 0)
            dist = miles + rnd.uniform(-0.2, 0.2)
            rows.append(("yellow" if g % 2 else "green", pu, pu + dt.timedelta(minutes=10), 100, 101, party, dist,
                         rate, 2.5 + 2 * dist, 5.76 if rate == 2 else 0.0, 10.0, 0.5, 0.3, 0.5, 1.0, pay, g))
    return spark.createDataFrame(rows, "taxi_company string, pickup_datetime timestamp_ntz, "
                                       "dropoff_datetime timestamp_ntz, pickup_location_id int, "
                                       "dropoff_location_id int, passenger_count int, trip_distance double, "
                                       "ratecode_id int, fare_amount double, tolls_amount double, "
                                       "total_amount double, mta_tax double, improvement_surcharge double, "
                                       "extra double, tip_amount double, payment_type int, planted int")


def test_features_of_values_not_seen_when_fitting(spark):
    trips = planted_trips(spark).drop("planted")
    stage = segments.fit_features(trips.where("taxi_company = 'green' AND ratecode_id = 1"))
    other = trips.limit(1).withColumns({"taxi_company": F.lit("it's \"new\""), "ratecode_id": F.lit(5),
                                        "fare_amount": F.lit(None).cast("double"), "tolls_amount": F.lit(9.0)})
    row = stage.transform(other).first()["features"]
    assert row[:3] == [1.0, 0.0, 0.0]  # another company; no place for a code above the largest one
    assert row[-5] == row[-4] == 0.0  # a missing fare is the mean; tolls never varied
    nothing = trips.limit(0)
    assert segments.fit_features(nothing).transform(nothing).count() == 0


def test_planted_groups_are_recovered_and_model_round_trips(spark, scratch):
    trips = planted_trips(spark)
    model = segments.fit_segments(trips.drop("planted"), k=5, train_fraction=1.0, seed=1)
    labelled = segments.assign_segments(model, trips)
    pairs = labelled.groupBy("planted").agg(F.countDistinct("cluster").alias("n"), F.first("cluster").alias("c"))
    rows = pairs.collect()
    assert all(r["n"] == 1 for r in rows)
    assert len({r["c"] for r in rows}) == 5
    segments.save_model(model, f"{scratch}/model")
    again = segments.assign_segments(segments.load_model(f"{scratch}/model"), trips)
    a = sorted(tuple(r) for r in labelled.select("planted", "cluster").collect())
    b = sorted(tuple(r) for r in again.select("planted", "cluster").collect())
    assert a == b


def test_sample_is_seeded_and_sized(spark, odd_dir):
    a = segmentation.sample_clean_trips(spark, odd_dir, 0.1, seed=5)
    b = segmentation.sample_clean_trips(spark, odd_dir, 0.1, seed=5)
    n = clean_trip_rows(spark, odd_dir).count()
    ca = a.count()
    assert abs(ca - 0.1 * n) <= 4 * (0.1 * 0.9 * n) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_elbow_errors_fall_with_k(spark):
    trips = planted_trips(spark).drop("planted")
    curve = segments.elbow_curve(trips, ks=[2, 5], train_fraction=0.5, eval_fraction=0.5).orderBy("k").collect()
    errors = [r["error"] for r in curve]
    assert [r["k"] for r in curve] == [2, 5]
    assert errors[0] > errors[1] >= 0


def test_segment_profiles_cover_every_trip(spark):
    trips = planted_trips(spark).drop("planted")
    labelled = segments.assign_segments(segments.fit_segments(trips, k=5, train_fraction=1.0, seed=1), trips)
    profiles = segments.segment_profiles(labelled).collect()
    assert len(profiles) == 5 and sum(r["trips"] for r in profiles) == trips.count()
    airport = [r for r in profiles if r["mean_distance"] > 10]
    assert len(airport) == 1 and airport[0]["trips"] == 200


def test_the_same_trips_stored_elsewhere_get_the_same_segments(spark, small_dir, scratch):
    trips = clean_trip_rows(spark, small_dir)
    labelled = []
    for name, parts in (("one", 1), ("other", 5)):
        trips.repartition(parts).write.parquet(f"{scratch}/{name}")
        stored = spark.read.parquet(f"{scratch}/{name}")
        segmented = segments.assign_segments(segments.fit_segments(stored, train_fraction=0.3), stored)
        labelled.append(sorted(map(str, segmented.select(*sorted(segmented.columns)).collect())))
    assert labelled[0] == labelled[1]

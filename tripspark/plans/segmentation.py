"""Segmentation jobs over clean trips: features, samples, model fit, labelling, elbow curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators import segments
from tripspark.plans.trip_statistics import clean_trip_rows
from tripspark.session import path_exists, work_folder


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vector k-means clusters on, for every clean trip (fitted on all of them)."""
    trips = clean_trip_rows(spark, data_dir)
    return segments.fit_features(trips).transform(trips).select("pickup_datetime", "taxi_company", "trip_distance", "features")


def sample_clean_trips(spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of clean trips."""
    return segments.sample_trips(clean_trip_rows(spark, data_dir), fraction, seed)


def fit_trip_segments(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      k: int = segments.DEFAULT_K, seed: int = 42) -> DataFrame:
    """Fit features and k-means on a 3% sample, save the model, and label every clean trip."""
    trips = clean_trip_rows(spark, data_dir)
    model = segments.fit_segments(trips, k=k, seed=seed)
    target = model_path or work_folder(spark, "segment-model")
    segments.save_model(model, target)
    return segments.assign_segments(segments.load_model(target), trips)


def assign_segments(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every clean trip with the cluster of a saved model (fitted and saved first if absent)."""
    trips = clean_trip_rows(spark, data_dir)
    if model_path is None or not path_exists(spark, model_path):
        target = model_path or work_folder(spark, "segment-model")
        segments.save_model(segments.fit_segments(trips), target)
        model_path = target
    return segments.assign_segments(segments.load_model(model_path), trips)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means error on a held-out sample for k = 7 to 19."""
    return segments.elbow_curve(clean_trip_rows(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str, k: int = segments.DEFAULT_K, seed: int = 42) -> DataFrame:
    """Describe each fitted segment: trips, mean pickup hour, distance, fare, party size and
    the share of trips touching an airport, to interpret what the clusters stand for."""
    trips = clean_trip_rows(spark, data_dir)
    labelled = segments.assign_segments(segments.fit_segments(trips, k=k, seed=seed), trips)
    return segments.segment_profiles(labelled)

"""Trip segmentation with MLlib k-means.

Features, in order: company index (0 for the commoner company), one-hot rate code, one-hot
payment type (each as wide as its largest code + 1; a larger code later encodes as all
zeros), a weekend flag, then z-scores (sample deviation) of party size, distance, fare, tolls,
pickup and dropoff hour and the segmentation speed. Zones are left out on purpose.

One aggregate fits the features. Its single row (the commoner company, largest codes, means and
deviations) becomes part of an SQL stage, which an MLlib ``Pipeline`` saves beside the centres.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.columns import DEFAULT_WEEKEND_DAYS

SCALED_INPUTS = (
    "passenger_count", "trip_distance", "fare_amount", "tolls_amount", "hour(pickup_datetime)", "hour(dropoff_datetime)",
    "trip_distance / ((pmod(unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime), 86400) + 1) / 1000D)")
CODES = ("ratecode_id", "payment_type")
DEFAULT_K = 5
DEFAULT_MAX_ITER = 40
DEFAULT_TRAIN_FRACTION = 0.03
ROWS_PER_PART = 100_000


def fit_features(trips: DataFrame, weekend_days: Sequence[int] = DEFAULT_WEEKEND_DAYS) -> SQLTransformer:
    """A stage that adds ``features`` (array<double>), fitted on ``trips`` in one aggregate.

    No element is null, as k-means asks: a missing value counts as the mean, and so does every value of a column that never varies.
    """
    scaled = [F.expr(sql).cast("double") for sql in SCALED_INPUTS]
    fitted = trips.agg(F.mode("taxi_company", deterministic=True).alias("company"), *[F.max(c).alias(c) for c in CODES],
                       F.array(*[F.avg(c) for c in scaled]).alias("means"),
                       F.array(*[F.stddev_samp(c) for c in scaled]).alias("deviations")).first()
    days = ", ".join(str(int(d)) for d in weekend_days)
    flags = [f"NOT taxi_company <=> {json.dumps(fitted['company'] or '')}",
             *[f"{code} <=> {i}" for code in CODES for i in range((fitted[code] or 0) + 1)],
             f"coalesce(dayofweek(pickup_datetime) IN ({days}), false)"]
    scores = [f"coalesce(({sql} - {mean!r}D) / {deviation!r}D, 0D)" if deviation else "0D"
              for sql, mean, deviation in zip(SCALED_INPUTS, fitted["means"], fitted["deviations"])]
    values = ", ".join([f"CAST({flag} AS DOUBLE)" for flag in flags] + scores)
    return SQLTransformer(statement=f"SELECT *, array({values}) AS features FROM __THIS__")


def sample_trips(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    Rows read from files are drawn by a hash of their place in the file, so the same seed gives the
    same rows however Spark splits the files. Other rows are drawn by Spark's own sampling.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
    try:
        return trips.where(F.shiftrightunsigned(place, 11) < int(fraction * (1 << 53)))
    except AnalysisException:
        return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def draw_by_value(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each distinct trip with probability ``fraction``, by a hash of its values.

    The same seed draws the same trips wherever and however they are stored; exact repeats of a
    trip are drawn together.
    """
    values = F.xxhash64(*sorted(trips.columns), F.lit(seed))
    return trips.where(F.shiftrightunsigned(values, 11) < int(fraction * (1 << 53)))


def fit_segments(trips: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                 train_fraction: float = DEFAULT_TRAIN_FRACTION, seed: int = 42) -> PipelineModel:
    """Fit the features and k-means on a seeded sample of the trips.

    k-means picks its first centres partition by partition, so the sample is dealt out and sorted by its values:
    the same trips and seed give the same segments. The sample is persisted while both are
    fitted; executors that are lost recompute their part.
    """
    drawn = draw_by_value(trips, train_fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    columns = sorted(trips.columns)
    sample = (drawn.repartition(1 + drawn.count() // ROWS_PER_PART, *columns).sortWithinPartitions(*columns)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")
        return Pipeline(stages=[fit_features(sample), kmeans]).fit(sample)
    finally:
        sample.unpersist()
        drawn.unpersist()


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing model is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def assign_segments(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Label every trip with its cluster (int) and drop the helper columns."""
    labelled = model.transform(trips)
    return labelled.select(*trips.columns, F.col("cluster").cast("int").alias("cluster"))


def clustering_cost(model, features: DataFrame) -> DataFrame:
    """Sum of squared distances from each row to its nearest centre, as a one-row DataFrame.

    The centres (k rows) are joined as a broadcast table; the sum is a distributed aggregate.
    """
    spark = features.sparkSession
    centres = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    scored = model.transform(features).select(F.col("cluster").cast("int"), F.col("features").alias("f"))
    sq = F.aggregate(F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    # k rows, one per centre
    return scored.join(F.broadcast(centres), "cluster").agg(F.sum(sq).alias("error"))


def elbow_curve(trips: DataFrame, ks: Sequence[int] = tuple(range(7, 20)), max_iter: int = DEFAULT_MAX_ITER,
                train_fraction: float = 0.025, eval_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """For each k, fit k-means on one sample and sum squared distances on another.

    The two samples are drawn once, given features fitted on the training
    sample, and persisted; only k-means is refitted per k.
    """
    train = sample_trips(trips, train_fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    evaluate = sample_trips(trips, eval_fraction, seed + 1)
    feats = fit_features(train)
    train_f = feats.transform(train).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    eval_f = feats.transform(evaluate).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for k in ks:
            model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster").fit(train_f)
            error = clustering_cost(model, eval_f).first()["error"]
            rows.append((int(k), float(error) if error is not None else None))
    finally:
        train.unpersist()
        train_f.unpersist()
        eval_f.unpersist()
    return trips.sparkSession.createDataFrame(rows, "k int, error double")


def segment_profiles(labelled: DataFrame) -> DataFrame:
    """Per cluster: trips and the means that tell segments apart (one aggregate)."""
    from tripspark.operators.cleaning import is_airport_trip

    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.hour("pickup_datetime")).alias("mean_pickup_hour"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("passenger_count").alias("mean_passengers"),
        F.avg(F.coalesce(is_airport_trip(), F.lit(False)).cast("double")).alias("airport_share"))

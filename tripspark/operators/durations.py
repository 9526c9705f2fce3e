"""How long a ride will take, learnt from past trips and predicted from what is known at pickup.

A linear model: minutes per mile that depend on the hour, plus an amount for each hour, weekday, zone,
rate code and company. Fitting it is one distributed pass over all trips, however many there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTES = "CAST(floor(unix_timestamp(dropoff_datetime) / 60) - floor(unix_timestamp(pickup_datetime) / 60) AS INT)"
KINDS = ("pickup_location_id", "dropoff_location_id", "ratecode_id", "passenger_count", "__hour", "__weekday")
KNOWN_AT_PICKUP = """SELECT *, hour(pickup_datetime) AS __hour, weekday(pickup_datetime) AS __weekday,
    CAST(taxi_company <=> 'green' AS DOUBLE) AS __green, sqrt(trip_distance) AS __root FROM __THIS__"""


def fit_durations(trips: DataFrame, penalty: float = 0.1) -> PipelineModel:
    """A model of the minutes that ``trips`` took. ``penalty`` holds back the amounts of rarely seen zones and codes."""
    flags = [f"__is_{kind}" for kind in KINDS]
    stages = [SQLTransformer(statement=KNOWN_AT_PICKUP),
              OneHotEncoder(inputCols=list(KINDS), outputCols=flags, handleInvalid="keep"),
              Interaction(inputCols=["trip_distance", "__is___hour"], outputCol="__pace"),
              VectorAssembler(inputCols=["trip_distance", "__root", "__green", "__pace", *flags], outputCol="__known"),
              LinearRegression(featuresCol="__known", labelCol="__minutes", predictionCol="predicted", regParam=penalty, solver="normal")]
    return Pipeline(stages=stages).fit(trips.withColumn("__minutes", F.expr(MINUTES).cast("double")))


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``trips`` with predicted: the minutes expected at pickup, never below zero. Zones and codes not seen before are allowed."""
    return model.transform(trips).select(*trips.columns, F.greatest("predicted", F.lit(0.0)).alias("predicted"))


def prediction_error(predictions: DataFrame, usual: float) -> DataFrame:
    """One row: trips, the root mean square error of predicted, and that of always predicting ``usual``."""
    def error(guess):
        return F.sqrt(F.avg(F.pow(F.col("duration") - guess, 2)))
    return predictions.agg(F.count("*").alias("trips"), error(F.col("predicted")).alias("error"), error(F.lit(usual)).alias("error_of_mean"))

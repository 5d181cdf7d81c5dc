"""Ratings by the time they came in: ``rating_arrivals(user_id, movie_id, rating, received_at, rated_at)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.tastes import learn_tastes, predict_ratings, prediction_errors
from tallyframe.sources.tables import read_table

KNOWN_UNTIL = "2024-07-01 00:00:00Z"

log = logging.getLogger(__name__)


def predictions_since(arrivals: DataFrame, moment: str = KNOWN_UNTIL) -> tuple[DataFrame, DataFrame]:
    """The ratings that came in from ``moment`` on with a prediction learned from those before, and its errors."""
    rated = arrivals.where("rating IS NOT NULL").select("user_id", "movie_id", "received_at", "rating")
    asked = F.col("received_at") >= F.lit(moment).cast("timestamp")
    tastes = learn_tastes(rated.where(~asked), "user_id", "movie_id", "rating")
    predicted = predict_ratings(rated.where(asked), tastes, "user_id", "movie_id")
    return predicted, prediction_errors(predicted, tastes, "rating")


def predicted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The expected rating of each user and film rated since July 2024; logs the error beside that of the mean."""
    predicted, errors = predictions_since(read_table(spark, root, "rating_arrivals"))
    report = errors.first()
    log.warning("%d ratings predicted: error %s, with the mean instead %s", report["n"], report["error"], report["error_of_mean"])
    return predicted

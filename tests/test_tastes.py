"""Predicted ratings: quality on ratings never learned from, unknown users and films, and independence of what is asked."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import tastes
from tallyframe.plans.arrivals import predictions_since


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_error_is_well_below_that_of_the_mean(spark, data_dir, scale):
    table = spark.read.parquet(f"{data_dir}/{scale}/rating_arrivals.parquet")
    predicted, errors = predictions_since(table)
    report = errors.first()
    assert report["n"] == table.where("rating IS NOT NULL AND received_at >= '2024-07-01'").count() == predicted.count()
    assert report["error"] < 0.7 * report["error_of_mean"]
    assert predicted.where("prediction IS NULL OR isnan(prediction)").count() == 0


def test_unknown_ids_and_changed_questions(spark):
    known = spark.createDataFrame([(u, 10**12 + m, float((u * m) % 5)) for u in range(12) for m in range(9)] + [(1, 1, None), (None, 2, 3.0), (3, 3, math.nan)], "u long, m long, r double")
    learned = tastes.learn_tastes(known, "u", "m", "r")
    asked = spark.createDataFrame([(1, 10**12, 0.0), (1, 10**12, 5.0), (99, 10**12, 1.0), (1, 98, 1.0), (97, 97, 1.0), (None, None, 1.0)], "u long, m long, r double")
    found = {(r.u, r.m): r.prediction for r in tastes.predict_ratings(asked, learned, "u", "m").collect()}
    assert len(found) == 5 and all(0 <= x <= 4 for x in found.values())
    assert found[97, 97] == found[None, None] == pytest.approx(learned.mean)
    alone = tastes.predict_ratings(asked.where("m = 98"), learned, "u", "m").first()
    assert alone.prediction == found[1, 98]
    assert tastes.learn_tastes(known.limit(0), "u", "m", "r") is None
    assert tastes.predict_ratings(asked, None, "u", "m").agg(F.max("prediction")).first()[0] == 0


def test_numbers_have_no_gaps(spark):
    keys = spark.range(0, 5000, 7).union(spark.range(0, 5000, 7)).withColumnRenamed("id", "k").repartition(9)
    found = tastes.numbered(keys, "k", "no").collect()
    assert sorted(r.no for r in found) == list(range(len(range(0, 5000, 7)))) and len({r.k for r in found}) == len(found)

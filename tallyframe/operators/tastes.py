"""Predicts ratings from what users and items have in common, learned from known ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# As many made-up ratings without any deviation stand beside the known ones of a user or an item.
CAUTION = 3.0
RANK = 4
PENALTY = 0.08


@dataclass(frozen=True)
class Tastes:
    """What was learned: the mean rating, its bounds, and a deviation and ``factors`` per user and item."""

    mean: float
    lowest: float
    highest: float
    users: DataFrame
    items: DataFrame


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` with whole numbers from 0 without gaps, as model training needs them.

    Values are counted within each partition; only one small row per partition is ordered as a whole.
    """
    parts = keys.select(key).distinct().withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    starts = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_place") - F.col("_first")
    return parts.join(starts, "_part").select(key, place.cast("int").alias(number))


def _deviation(left: Column) -> Column:
    return (F.sum(left) / (F.count(left) + CAUTION)).alias("deviation")


def learn_tastes(known: DataFrame, user: str, item: str, rating: str, rank: int = RANK, seed: int = 5) -> Tastes | None:
    """Learn from the rows of ``known`` with a rating that is a number; None if there is none.

    A rating is explained by the mean, by how kindly the user rates, by how well the item is
    rated, and by ``rank`` hidden features that users like and items have (alternating least squares).
    """
    checkpoint_root(known.sparkSession)
    rows = known.where(F.col(rating).isNotNull() & ~F.isnan(rating)).select(F.col(user).alias("user"), F.col(item).alias("item"), F.col(rating).cast("double").alias("rating"))
    size = rows.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first()
    if size[0] is None:
        return None
    rows = rows.withColumn("left", F.col("rating") - size[0])
    items = rows.groupBy("item").agg(_deviation(F.col("left")))
    rows = rows.join(items.withColumnRenamed("deviation", "of_item"), "item").withColumn("left", F.col("left") - F.col("of_item"))
    users = rows.groupBy("user").agg(_deviation(F.col("left")))
    rows = rows.join(users.withColumnRenamed("deviation", "of_user"), "user").withColumn("left", F.col("left") - F.col("of_user"))

    users = users.join(numbered(users, "user", "user_no"), "user").checkpoint()
    items = items.join(numbered(items, "item", "item_no"), "item").checkpoint()
    pairs = rows.join(users.select("user", "user_no"), "user").join(items.select("item", "item_no"), "item").select("user_no", "item_no", "left")
    als = ALS(rank=rank, maxIter=12, regParam=PENALTY, userCol="user_no", itemCol="item_no", ratingCol="left", seed=seed)
    model = als.fit(pairs)
    factors = lambda found, number: found.select(F.col("id").alias(number), F.col("features").alias("factors"))
    users = users.join(factors(model.userFactors, "user_no"), "user_no", "left").select("user", "deviation", "factors")
    items = items.join(factors(model.itemFactors, "item_no"), "item_no", "left").select("item", "deviation", "factors")
    return Tastes(*size, users.checkpoint(), items.checkpoint())


def predict_ratings(asked: DataFrame, tastes: Tastes | None, user: str, item: str, result: str = "prediction") -> DataFrame:
    """``asked`` with the expected rating in ``result``, within the range of the known ratings.

    An unknown user counts as an average one, and so does an unknown item. Without anything learned all
    predictions are 0.
    """
    if tastes is None:
        return asked.withColumn(result, F.lit(0.0))
    of = lambda side, key, name: side.select(F.col(name).alias(key), F.struct("deviation", "factors").alias(f"_{name}"))
    joined = asked.join(of(tastes.users, user, "user"), user, "left").join(of(tastes.items, item, "item"), item, "left")
    liked = F.aggregate(F.zip_with(F.col("_user.factors"), F.col("_item.factors"), lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
    expected = F.lit(tastes.mean) + sum(F.coalesce(part, F.lit(0.0)) for part in (F.col("_user.deviation"), F.col("_item.deviation"), liked))
    bounded = F.greatest(F.lit(tastes.lowest), F.least(F.lit(tastes.highest), expected))
    return joined.withColumn(result, bounded).select(*asked.columns, result)


def prediction_errors(predicted: DataFrame, tastes: Tastes | None, rating: str, result: str = "prediction") -> DataFrame:
    """``n``, ``error`` and ``error_of_mean``: root mean squares over the predictions, and over the known mean in their place."""
    root = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col(rating), F.lit(2))))
    return predicted.agg(F.count(rating).alias("n"), root(F.col(result)).alias("error"), root(F.lit(tastes.mean if tastes else 0.0)).alias("error_of_mean"))

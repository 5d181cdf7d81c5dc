"""What was known before: counts and means of earlier rows beside each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_MICROS = 86_400_000_000


def with_earlier_mean(rows: DataFrame, key: str, time: str, value: str, n: str, mean: str) -> DataFrame:
    """``rows`` with the number and the mean of the non-null ``value`` of the same ``key`` at strictly earlier times.

    A key's history is summed in two levels: whole days before the row's day, from one row per key and day, and
    the times before it on its day. A key with a large share of all rows is thus spread over its days. Rows
    with a null ``key`` share a history. ``time`` must not be null.
    """
    # Null values count for nothing, but their rows get a history too.
    micros = F.unix_micros(F.col(time))
    timed = rows.withColumn("_at", micros).withColumn("_day", F.floor(micros / PERIOD_MICROS))
    totals = lambda df, *by: df.groupBy(*by).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    over = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))

    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = totals(timed, key, "_day").select(F.col(key).alias("_key"), F.col("_day").alias("_on"), over("_sum", before).alias("_day_sum"), over("_n", before).alias("_day_n"))
    earlier = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = timed.withColumn("_sum", over(value, earlier)).withColumn("_n", F.count(value).over(earlier))
    joined = same_day.join(days, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_on")))
    count = F.col("_day_n") + F.col("_n")
    total = F.col("_day_sum") + F.col("_sum")
    return joined.select(*rows.columns, count.cast("long").alias(n), F.when(count > 0, total / count).alias(mean))

"""Bounded-memory estimates: distinct counts, heavy hitters and medians.

Each is a mergeable summary built per task and combined after the shuffle, so memory
per group stays fixed however many rows a group has. Where a group's summaries are large
(frequent items, quantiles), they are merged in two levels: every task's summary goes to
one of ``MERGE_BUCKETS`` buckets (by task), each bucket is merged in parallel, and only
the bucket summaries meet in the final merge. A single group of any size therefore never
sends one summary per input partition to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_BUCKETS = 256
# Size parameter of the quantile sketch: normalized rank error about 0.3%.
QUANTILE_SKETCH_K = 1000


def _merge_bucket() -> Column:
    """The bucket of the task holding a row; all rows of one task share it."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS))


def approx_distinct(col: Column | str, lg_k: int = 12) -> Column:
    """HyperLogLog estimate of distinct values; exact for small sets, ~1.6% error at ``lg_k=12``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def distinct_sketches(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 12) -> DataFrame:
    """``keys..., sketch, n``: a mergeable summary of the distinct ``value`` per group, and exact row counts.

    Sketches are merged in two levels, so a key holding most rows still merges at most
    ``MERGE_BUCKETS`` sketches in its final task.
    """
    buckets = df.select(*keys, F.col(value).alias("_v"), _merge_bucket().alias("_bucket"))
    partial = buckets.groupBy(*keys, "_bucket").agg(F.hll_sketch_agg("_v", lg_k).alias("sketch"), F.count(F.lit(1)).alias("n"))
    return merged_sketches(partial, keys)


def merged_sketches(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., sketch, n`` of summaries that cover separate rows, brought together by ``keys``."""
    return summaries.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("n").alias("n"))


def approx_group_distinct(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 12) -> DataFrame:
    """``keys..., distinct, n``: HyperLogLog estimates of distinct ``value`` and exact row counts."""
    return distinct_sketches(df, keys, value, lg_k).select(*keys, F.hll_sketch_estimate("sketch").alias("distinct"), "n")


def approx_median(col: Column | str, accuracy: int = 1000) -> Column:
    """A value of the column whose rank is within ``1/accuracy`` of the middle (single-level)."""
    return F.percentile_approx(col, 0.5, accuracy)


def approx_group_medians(df: DataFrame, keys: Sequence[str], value: str, k: int = QUANTILE_SKETCH_K) -> DataFrame:
    """``keys..., n, median`` with exact row counts and a median from a KLL sketch per group.

    The median is a value of the group whose rank lies within about 0.3% of the group's
    size from the middle. Sketches are merged in two levels.
    """
    buckets = df.select(*keys, F.col(value).cast("double").alias("_v"), _merge_bucket().alias("_bucket"))
    partial = buckets.groupBy(*keys, "_bucket").agg(
        F.expr(f"kll_sketch_agg_double(_v, {int(k)})").alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    merged = partial.groupBy(*keys).agg(
        F.expr("kll_merge_agg_double(_sketch)").alias("_sketch"), F.sum("_n").alias("n")
    )
    return merged.select(*keys, "n", F.expr("kll_sketch_get_quantile_double(_sketch, 0.5)").alias("median"))


def approx_heavy_hitters(df: DataFrame, item: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent items with estimated counts: ``item, n``.

    A frequent-items summary tracks at most ``tracked`` items; the count error is at most
    about ``3.5 / tracked`` of all occurrences. Summaries are merged in two levels.
    When more items than that are about equally frequent, the summary may name fewer than
    ``k``; the rest is then found by an exact count of all items.
    """
    summaries = (
        df.select(F.col(item).alias("_item"), _merge_bucket().alias("_bucket"))
        .groupBy("_bucket")
        .agg(F.expr(f"approx_top_k_accumulate(_item, {int(tracked)})").alias("_sketch"))
    )
    top = summaries.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {int(tracked)}), {int(k)})").alias("_top")
    )
    hits = top.select(F.explode("_top").alias("_hit")).select(
        F.col("_hit.item").alias(item), F.col("_hit.count").cast("bigint").alias("n")
    )
    # At most k rows reach the driver.
    found = df.sparkSession.createDataFrame(hits.collect(), hits.schema)
    missing = k - found.count()
    if not missing:
        return found
    others = df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    others = others.join(F.broadcast(found), item, "left_anti")
    return found.unionByName(others.orderBy(F.desc("n"), item).limit(missing))

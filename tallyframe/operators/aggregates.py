"""Grouped totals, means and duplicate reports, all as partial-then-final aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nonzero_totals(df: DataFrame, key: str | Sequence[str], value: str, total: str = "total", n: str = "n") -> DataFrame:
    """Sum and count of non-null ``value`` per key, dropping keys with no value or a zero sum."""
    keys = [key] if isinstance(key, str) else list(key)
    sums = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sum(value).alias(total), F.count(F.lit(1)).alias(n)
    )
    return sums.filter(F.col(total) != 0)


def group_mean(df: DataFrame, key: str | Sequence[str], value: str, n: str = "n", average: str = "average") -> DataFrame:
    """Row count and unweighted mean of ``value`` per key (NULL values must be removed first)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n), F.avg(value).alias(average))


def measure_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of each measure per key as 64-bit integers; NULL when a group has no value."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


def repeated_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once, with their number of occurrences (NULLs equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (NULLs equal)."""
    return df.distinct()


def bag_difference(before: DataFrame, after: DataFrame, columns: Sequence[str], change: str = "change") -> DataFrame:
    """``columns..., change``: how many copies of each row ``after`` has more than ``before``, if not equally many.

    Copies are summed per task before the shuffle, so rows repeated very often cost no more than others.
    Nulls are equal to each other.
    """
    signed = before.select(*columns, F.lit(-1).alias("_copies")).unionByName(after.select(*columns, F.lit(1).alias("_copies")))
    return signed.groupBy(*columns).agg(F.sum("_copies").alias(change)).where(F.col(change) != 0)


def apply_bag_difference(before: DataFrame, difference: DataFrame, columns: Sequence[str], change: str = "change") -> DataFrame:
    """The rows of ``before`` with the copies of a :func:`bag_difference` added and removed; their order is lost."""
    copies = before.select(*columns, F.lit(1).alias("_copies")).unionByName(difference.select(*columns, F.col(change).alias("_copies")))
    totals = copies.groupBy(*columns).agg(F.sum("_copies").cast("int").alias("_copies")).where("_copies > 0")
    return totals.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")

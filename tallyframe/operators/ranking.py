"""Top-k selection and clustered layouts.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-task bounded
selection followed by a merge of at most ``k`` rows per task. Per-group top-k filters a
``row_number`` window, which Spark evaluates with a partial per-group limit before the
shuffle, so a group holding a third of the rows ships at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), optionally numbered 1..k in ``rank``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # The window sees at most k rows.
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *df.columns)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], k: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)
    return ranked.select(*groups, rank, *[c for c in df.columns if c not in groups])


def clustered(df: DataFrame, key: str, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """All rows of a key in one partition, partitions holding key ranges, sorted by ``key`` then ``order``.

    Range partitioning keeps keys ordered across partitions and gives a hot key a
    partition of its own rather than sharing it with many others.
    """
    parts = df.repartitionByRange(num_partitions, key) if num_partitions else df.repartitionByRange(key)
    return parts.sortWithinPartitions(F.col(key), *order)


def grouped_layout(df: DataFrame, key: str, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """All rows of a key in one hash partition, each partition sorted by ``key`` then ``order``."""
    parts = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    return parts.sortWithinPartitions(F.col(key), *order)

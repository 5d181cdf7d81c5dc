"""Equi-joins between a fact table and a dimension.

Dimensions are broadcast only after their rows and bytes prove them small; otherwise the join
is a shuffle join, where adaptive execution splits partitions of skewed keys. Aggregating
the fact side before a join is left to the callers, which know when it is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 500_000
# Largest dimension in bytes: UTF-8 text, and 8 for every other value.
DEFAULT_BROADCAST_BYTES = 200_000_000


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes. Each task sends one row of totals."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * (len(df.columns) - len(texts))).cast("long"))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven to have at most ``max_rows`` rows and few bytes, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (inner, left, left_semi or left_anti), broadcasting a proven-small ``dim``.

    The fact side is streamed: with a broadcast dimension no fact row is shuffled, so hot
    keys in the facts cost nothing extra.
    """
    return facts.join(small_side(dim, max_rows), on, how)


def matched_split(key: str, value: Column) -> Column:
    """``value`` where the row met its file split (``key`` is set); any other row fails the job.

    Files can be cut differently between two scans, for example when executors join. Such
    rows would otherwise vanish or get a wrong number.
    """
    changed = F.raise_error("the files were split differently between two scans; run the job again")
    return F.when(F.col(key).isNotNull(), value).otherwise(changed.cast("long"))


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    value: str,
    default: str = "",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left lookup: exactly one output row per fact row.

    ``dim`` may hold several rows per key; the greatest non-null ``value`` (code-point
    order) is taken, so duplicates never multiply facts. Unmatched facts get ``default``.
    """
    best = dim.filter(F.col(on).isNotNull() & F.col(value).isNotNull()).groupBy(on).agg(F.max(value).alias(value))
    joined = join_dimension(facts, best, on, "left", max_rows)
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def all_join_kinds(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    fact_cols: Sequence[str],
    dim_cols: Sequence[str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner, left, right and full outer joins in one pass, tagged by ``join_type``.

    Every fact row is joined once against the (broadcast) dimension; matched rows belong
    to all four results and unmatched facts to ``left`` and ``full``. Dimension rows that
    no fact matches are found with an anti join against the distinct fact keys (a small,
    pre-aggregated set) and belong to ``right`` and ``full``. No fact row is shuffled, so a
    key holding a third of the facts does not skew the job.
    """
    marked = dim.select(on, *dim_cols, F.lit(True).alias("_matched"))
    joined = join_dimension(facts.select(on, *fact_cols), marked, on, "left", max_rows)
    kinds = F.when(
        F.col("_matched"), F.array(*[F.lit(x) for x in ("inner", "left", "right", "full")])
    ).otherwise(F.array(F.lit("left"), F.lit("full")))
    from_facts = joined.select(F.explode(kinds).alias("join_type"), on, *fact_cols, *dim_cols)

    fact_keys = facts.select(on).filter(F.col(on).isNotNull()).distinct()
    lonely = dim.join(fact_keys, on, "left_anti")
    from_dim = lonely.select(
        F.explode(F.array(F.lit("right"), F.lit("full"))).alias("join_type"),
        on,
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
        *dim_cols,
    )
    return from_facts.unionByName(from_dim)

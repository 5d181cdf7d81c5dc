"""Sparse integer matrices stored as ``(row_idx, col_idx, value)`` cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.relational import DEFAULT_BROADCAST_ROWS, has_at_most


def matrix_cells(entries: DataFrame, label: str, name: str = "matrix") -> DataFrame:
    """The cells of one matrix: rows whose label equals ``label`` exactly."""
    return entries.filter(F.col(name) == label).select("row_idx", "col_idx", "value")


def transpose(m: DataFrame) -> DataFrame:
    """Swap every cell's row and column; repeated coordinates stay separate rows."""
    return m.select(F.col("col_idx").alias("row_idx"), F.col("row_idx").alias("col_idx"), "value")


def sparse_product(a: DataFrame, b: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """C = A x B in 64-bit integers: one cell per (i, j) with at least one term, even if it sums to 0.

    Each stored cell is a term, so repeated coordinates add. B's repeated coordinates are
    summed first (exact, since the product distributes over the sum). When B is proven
    small it is broadcast: A streams through without a shuffle, so a hot inner index costs
    nothing, and products are partially summed per (i, j) before the only shuffle.
    Otherwise both sides shuffle on the inner index and adaptive execution splits skewed
    indices.
    """
    right = b.groupBy(F.col("row_idx").alias("k"), F.col("col_idx").alias("j")).agg(
        F.sum(F.col("value").cast("bigint")).alias("y")
    )
    if has_at_most(right, max_rows):
        right = F.broadcast(right)
    left = a.select(F.col("row_idx").alias("i"), F.col("col_idx").alias("k"), F.col("value").cast("bigint").alias("x"))
    terms = left.join(right, "k")
    return terms.groupBy(F.col("i").alias("row_idx"), F.col("j").alias("col_idx")).agg(
        F.sum(F.col("x") * F.col("y")).alias("value")
    )

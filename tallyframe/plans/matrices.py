"""Sparse integer matrices stored as labelled cells.

Table ``matrix_entries(matrix, row_idx, col_idx, value)``: label ``matrix_a`` is the left
matrix and ``matrix_b`` the right one; other labels are noise. One inner index can hold a
tenth of the left cells, which the broadcast product streams through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.matrix import matrix_cells, sparse_product, transpose
from tallyframe.operators.ranking import top_k
from tallyframe.sources.tables import read_table

LEFT = "matrix_a"
RIGHT = "matrix_b"
RANKED_CELLS_K = 20


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_entries")


def product(entries: DataFrame) -> DataFrame:
    """``row_idx, col_idx, value``: the left matrix times the right one."""
    return sparse_product(matrix_cells(entries, LEFT), matrix_cells(entries, RIGHT))


def largest_cells(entries: DataFrame, k: int = RANKED_CELLS_K) -> DataFrame:
    """``rank, row_idx, col_idx, value``: the k largest product cells."""
    order = [F.col("value").desc(), F.col("row_idx").asc(), F.col("col_idx").asc()]
    return top_k(product(entries), k, order, rank="rank")


# --- queries over a folder of tables -----------------------------------------------------


def matrix_transpose(spark: SparkSession, root: str) -> DataFrame:
    """The left matrix with every cell's row and column swapped."""
    return transpose(matrix_cells(_entries(spark, root), LEFT))


def sparse_matrix_multiply_job(spark: SparkSession, root: str) -> DataFrame:
    """Every nonempty cell of the left-by-right product."""
    return product(_entries(spark, root))


def sparse_matrix_product_ranked_cells(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest cells of the left-by-right product."""
    return largest_cells(_entries(spark, root))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

MATRIX_TRANSPOSE_SQL = """
SELECT col_idx AS row_idx, row_idx AS col_idx, value FROM matrix_entries WHERE matrix = 'matrix_a'
"""

_PRODUCT = """product AS (
    SELECT a.row_idx, b.col_idx, sum(a.value::BIGINT * b.value::BIGINT)::BIGINT AS value
    FROM (SELECT * FROM matrix_entries WHERE matrix = 'matrix_a') a
    JOIN (SELECT * FROM matrix_entries WHERE matrix = 'matrix_b') b ON a.col_idx = b.row_idx
    GROUP BY a.row_idx, b.col_idx)"""

SPARSE_MATRIX_MULTIPLY_JOB_SQL = f"WITH {_PRODUCT} SELECT row_idx, col_idx, value FROM product"

SPARSE_MATRIX_PRODUCT_RANKED_CELLS_SQL = f"""
WITH {_PRODUCT},
ranked AS (SELECT *, row_number() OVER (ORDER BY value DESC, row_idx, col_idx) AS rank FROM product)
SELECT rank::INTEGER AS rank, row_idx, col_idx, value FROM ranked WHERE rank <= 20
"""

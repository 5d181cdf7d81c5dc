"""Brings the product table up to date from landed product lines.

The output folder holds ``products.parquet``, which the next run can read as its own table, and
``rejected`` with the ``path``, ``line_no`` and text of lines that could not be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import duckdb_sql as _d
from tallyframe.plans.landed import landed_lines, parse_products
from tallyframe.session import run_folder
from tallyframe.sources.tables import read_table


def updated_products(products: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``product_id, price, code, change`` per known or new product, and the lines set aside.

    Of several lines for one product the last counts, by path and then line number. ``change`` is 'new',
    'changed' or 'kept'. Both sides have one row per product when they meet.
    """
    good, bad = parse_products(lines)
    last = good.groupBy("product_id").agg(F.max_by(F.struct("price", "code"), F.struct("path", "line_no")).alias("line"))
    known = products.select("product_id", F.struct("price", "code").alias("stored"))
    met = known.join(last, "product_id", "full")
    value = lambda name: F.when(F.col("line").isNotNull(), F.col("line")[name]).otherwise(F.col("stored")[name]).alias(name)
    same = F.col("line").isNull() | (F.col("line.price").eqNullSafe(F.col("stored.price")) & F.col("line.code").eqNullSafe(F.col("stored.code")))
    change = F.when(F.col("stored").isNull(), "new").when(same, "kept").otherwise("changed")
    return met.select("product_id", value("price"), value("code"), change.alias("change")), bad


def update_product_table(products: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Write the updated table and the rejected lines below ``output``, which must be new, and return all products with their change."""
    updated, bad = updated_products(products, lines)
    updated.write.parquet(f"{output}/changes")
    bad.write.parquet(f"{output}/rejected")
    saved = products.sparkSession.read.parquet(f"{output}/changes")
    saved.select("product_id", "price", "code").write.parquet(f"{output}/products.parquet")
    return saved


def product_table_update_job(spark: SparkSession, root: str) -> DataFrame:
    """The products after the landed relation_a files: which are new, changed or kept."""
    return update_product_table(read_table(spark, root, "products"), landed_lines(spark, root), run_folder(spark, "products"))


_P = _d.stripped_tokens("line", "|")
PRODUCT_TABLE_UPDATE_SQL = f"""
WITH typed AS (
  SELECT path, line_no, {_d.integer_or_null(_P + '[1]', 'BIGINT')} AS product_id, {_d.integer_or_null(_P + '[2]')} AS price, {_P}[3] AS code
  FROM landed_lines WHERE regexp_extract(path, '[^/]*$') = 'relation_a' AND len({_P}) >= 3
), last AS (
  SELECT * FROM typed WHERE product_id IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY path DESC, line_no DESC) = 1
)
SELECT coalesce(l.product_id, p.product_id) AS product_id,
  CASE WHEN l.product_id IS NULL THEN p.price ELSE l.price END AS price, CASE WHEN l.product_id IS NULL THEN p.code ELSE l.code END AS code,
  CASE WHEN p.product_id IS NULL THEN 'new'
       WHEN l.product_id IS NULL OR (l.price IS NOT DISTINCT FROM p.price AND l.code IS NOT DISTINCT FROM p.code) THEN 'kept' ELSE 'changed' END AS change
FROM products p FULL JOIN last l ON l.product_id = p.product_id
"""

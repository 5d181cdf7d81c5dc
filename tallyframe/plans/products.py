"""Products and their category descriptions: lookups, merges and the four join kinds.

Tables ``products(product_id, price, code)`` (one code can hold a third of all products)
and ``categories(code, description)`` (a small, fixed dimension in which a code may have
several rows). The dimension is broadcast after a size check, so no product row is
shuffled to meet its category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import java_strip
from tallyframe.operators.relational import DEFAULT_BROADCAST_ROWS, all_join_kinds, has_at_most, join_dimension, lookup
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.tables import read_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "categories")


def describe(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id, price, description``: one row per product.

    Codes are stripped on both sides and matched exactly; the description is the
    greatest stripped non-null description of the code, '' when there is none.
    """
    facts = products.select("product_id", "price", java_strip("code").alias("code"))
    dim = categories.select(java_strip("code").alias("code"), java_strip("description").alias("description"))
    return lookup(facts, dim, "code", "description", "").select("product_id", "price", "description")


def description_stats(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``description, products, priced, mean_price`` per looked-up description."""
    return describe(products, categories).groupBy("description").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"), F.avg("price").alias("mean_price")
    )


def merge(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``code, product_id, price, description``: every product paired with each row of its code."""
    facts = products.select(java_strip("code").alias("code"), "product_id", "price")
    dim = categories.select(java_strip("code").alias("code"), java_strip("description").alias("description"))
    return join_dimension(facts, dim, "code").select("code", "product_id", "price", "description")


def merge_layout(merged: DataFrame) -> DataFrame:
    """Merged rows grouped and ordered by code; the product id spreads a hot code over partitions."""
    return merged.orderBy("code", "product_id", "description")


def joins(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``join_type, code, product_id, price, description`` for the inner, left, right and full joins."""
    tagged = all_join_kinds(products, categories, "code", ["product_id", "price"], ["description"])
    return tagged.select("join_type", "code", "product_id", "price", "description")


def code_issues(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``issue, products, codes``: how product codes relate to the category codes.

    ``exact``: the code is a category code as stored; ``padded``: it matches only after
    stripping characters up to U+0020; ``case``: it matches only ignoring letter case;
    ``unknown``: it matches no category; ``missing``: the code is NULL. ``codes`` counts the
    distinct stored codes of each issue.
    """
    known = categories.select("code").filter(F.col("code").isNotNull()).distinct()
    exact = known.select(F.col("code").alias("_exact"), F.lit(True).alias("_is_exact"))
    padded = known.select(java_strip("code").alias("_padded")).distinct().withColumn("_is_padded", F.lit(True))
    cased = known.select(F.upper(java_strip("code")).alias("_cased")).distinct().withColumn("_is_cased", F.lit(True))
    facts = products.select(
        "code",
        F.col("code").alias("_exact"),
        java_strip("code").alias("_padded"),
        F.upper(java_strip("code")).alias("_cased"),
    )
    # The three key sets are each at most as large as the distinct codes, so one bound covers all.
    small = has_at_most(known, DEFAULT_BROADCAST_ROWS)
    for dim, key in ((exact, "_exact"), (padded, "_padded"), (cased, "_cased")):
        facts = facts.join(F.broadcast(dim) if small else dim, key, "left")
    issue = (
        F.when(F.col("code").isNull(), "missing")
        .when(F.col("_is_exact"), "exact")
        .when(F.col("_is_padded"), "padded")
        .when(F.col("_is_cased"), "case")
        .otherwise("unknown")
    )
    return facts.groupBy(issue.alias("issue")).agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("code").alias("codes")
    )


# --- queries over a folder of tables -----------------------------------------------------


def product_category_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category description, '' when its code has none."""
    return describe(_products(spark, root), _categories(spark, root))


def category_product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Product count and mean price per category description."""
    return description_stats(_products(spark, root), _categories(spark, root))


def product_category_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with a category paired with each description of their code, ordered by code."""
    return merge_layout(merge(_products(spark, root), _categories(spark, root)))


def product_code_issues(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report: products per kind of code problem (padded, case, unknown, missing)."""
    return code_issues(_products(spark, root), _categories(spark, root))


def product_category_joins_job(spark: SparkSession, root: str) -> DataFrame:
    """Inner, left, right and full joins of products with categories on the stored code."""
    return joins(_products(spark, root), _categories(spark, root))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_LOOKUP = f"""best AS (
    SELECT {_d.java_trim('code')} AS code, max({_d.java_trim('description')}) AS description
    FROM categories WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY 1),
described AS (
    SELECT p.product_id, p.price, coalesce(b.description, '') AS description
    FROM products p LEFT JOIN best b ON {_d.java_trim('p.code')} = b.code)"""

PRODUCT_CATEGORY_LOOKUP_JOB_SQL = f"WITH {_LOOKUP} SELECT product_id, price, description FROM described"

CATEGORY_PRODUCT_STATS_SQL = f"""
WITH {_LOOKUP}
SELECT description, count(*)::BIGINT AS products, count(price)::BIGINT AS priced, avg(price) AS mean_price
FROM described GROUP BY description
"""

PRODUCT_CATEGORY_MERGE_JOB_SQL = f"""
SELECT {_d.java_trim('p.code')} AS code, p.product_id, p.price, {_d.java_trim('c.description')} AS description
FROM products p JOIN categories c ON {_d.java_trim('p.code')} = {_d.java_trim('c.code')}
"""

PRODUCT_CATEGORY_JOINS_JOB_SQL = """
SELECT 'inner' AS join_type, p.code, p.product_id, p.price, c.description
FROM products p JOIN categories c ON p.code = c.code
UNION ALL
SELECT 'left', p.code, p.product_id, p.price, c.description
FROM products p LEFT JOIN categories c ON p.code = c.code
UNION ALL
SELECT 'right', coalesce(p.code, c.code), p.product_id, p.price, c.description
FROM products p RIGHT JOIN categories c ON p.code = c.code
UNION ALL
SELECT 'full', CASE WHEN p.product_id IS NULL THEN c.code ELSE p.code END, p.product_id, p.price, c.description
FROM products p FULL JOIN categories c ON p.code = c.code
"""

PRODUCT_CODE_ISSUES_SQL = f"""
WITH known AS (SELECT DISTINCT code FROM categories WHERE code IS NOT NULL),
judged AS (
    SELECT p.code,
           CASE WHEN p.code IS NULL THEN 'missing'
                WHEN p.code IN (SELECT code FROM known) THEN 'exact'
                WHEN {_d.java_trim('p.code')} IN (SELECT {_d.java_trim('code')} FROM known) THEN 'padded'
                WHEN upper({_d.java_trim('p.code')}) IN (SELECT upper({_d.java_trim('code')}) FROM known) THEN 'case'
                ELSE 'unknown' END AS issue
    FROM products p)
SELECT issue, count(*)::BIGINT AS products, count(DISTINCT code)::BIGINT AS codes FROM judged GROUP BY issue
"""

"""Whole jobs over input files that the caller names.

Every function takes the lines ``(path, line_no, value)`` of its input, whatever the files are called. A line
that cannot be read fails the run while it is computed, before any output is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import lenient_date, weekday_label
from tallyframe.functions.text import file_name_of, integer_or_null, java_fields, nonempty_tokens, stripped_tokens
from tallyframe.plans import duckdb_sql as _d
from tallyframe.plans import products, trips, videos
from tallyframe.plans.landed import checked, landed_lines
from tallyframe.sources.text import lines_of_files, route_by_name


def untrimmed_genres(lines: DataFrame) -> DataFrame:
    """``genre, n`` over '::' film lines; spaces around a genre stay. A line without genres fails the run."""
    fields = java_fields("value", "::")
    (genres,) = checked(F.size(fields) >= 3, "film", genres=F.get(fields, 2))
    return lines.select(F.explode(nonempty_tokens(genres, "|")).alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def lenient_trip_totals(lines: DataFrame) -> DataFrame:
    """``base, weekday, trips, vehicles`` over comma lines, dates read leniently; other damage fails the run."""
    fields = java_fields("value", ",")
    vehicles, trip_count = (integer_or_null(F.get(fields, k), "int") for k in (2, 3))
    ok = (F.size(fields) >= 4) & vehicles.isNotNull() & trip_count.isNotNull()
    rows = lines.select(*checked(ok, "trip", base=F.get(fields, 0), day=lenient_date(F.get(fields, 1)), vehicles=vehicles, trips=trip_count))
    return trips.weekday_totals(rows.select("base", weekday_label("day").alias("weekday"), "trips", "vehicles"))


def best_video_categories(lines: DataFrame, k: int = videos.TOP_CATEGORIES_K) -> DataFrame:
    """``category, average`` of the k best categories of listing lines, in ascending order."""
    return videos.strict_best_categories(lines.select(F.col("value").alias("line")), k)


def _products(lines: DataFrame, pieces: Column) -> DataFrame:
    product_id, price = integer_or_null(F.get(pieces, 0), "bigint"), integer_or_null(F.get(pieces, 1), "int")
    ok = (F.size(pieces) >= 3) & product_id.isNotNull() & price.isNotNull()
    return lines.select(*checked(ok, "product", product_id=product_id, price=price, code=F.get(pieces, 2)))


def _categories(lines: DataFrame, pieces: Column) -> DataFrame:
    return lines.select(*checked(F.size(pieces) >= 2, "category", code=F.get(pieces, 0), description=F.get(pieces, 1)))


def merged_products(lines: DataFrame) -> DataFrame:
    """``code, product_id, price, description``: each product line with every description of its code, in order of code.

    Files whose name contains ``relation_a`` hold products, all others categories.
    """
    pieces = stripped_tokens("value", "|")
    product_lines, category_lines = route_by_name(lines, "relation_a")
    return products.merge_layout(products.merge(_products(product_lines, pieces), _categories(category_lines, pieces)))


def joined_products(product_lines: DataFrame, category_lines: DataFrame) -> DataFrame:
    """``join_type, code, product_id, price, description`` of all four joins; codes compare with their spaces."""
    pieces = nonempty_tokens("value", "|")
    return products.joins(_products(product_lines, pieces), _categories(category_lines, pieces))


# --- queries over the table of landed lines ------------------------------------------------


def _named(spark: SparkSession, root: str, *names: str) -> DataFrame:
    return lines_of_files(landed_lines(spark, root, "clean_landed_lines"), *names)


def genre_count_untrimmed_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Genres as written, spaces included, in the files named film_list.txt."""
    return untrimmed_genres(_named(spark, root, "film_list.txt"))


def weekday_trip_totals_lenient_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday totals of the files named day_reports.csv, with impossible dates rolled over."""
    return lenient_trip_totals(_named(spark, root, "day_reports.csv"))


def top_video_categories_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best categories of the files named listings.txt."""
    return best_video_categories(_named(spark, root, "listings.txt"))


def product_category_merge_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Products of the relation files with each description of their code."""
    return merged_products(_named(spark, root, "relation_a", "relation_b"))


def product_category_joins_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """All four joins of the products in relation_a files with the categories in relation_b files."""
    return joined_products(_named(spark, root, "relation_a"), _named(spark, root, "relation_b"))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_FILE = "(SELECT line FROM clean_landed_lines WHERE regexp_extract(path, '[^/]*$') = '{}')"

GENRE_COUNT_UNTRIMMED_FROM_FILES_SQL = f"""
SELECT genre, count(*) AS n FROM (SELECT unnest({_d.tokens(_d.fields('line', '::') + '[3]', '|')}) AS genre FROM {_FILE.format('film_list.txt')})
GROUP BY genre
"""
TOP_VIDEO_CATEGORIES_FROM_FILES_SQL = f"""
SELECT coalesce(pieces[4], '') AS category, avg(CAST(pieces[-1] AS DOUBLE)) AS average
FROM (SELECT {_d.tokens('line', '|')} AS pieces FROM {_FILE.format('listings.txt')})
GROUP BY category ORDER BY average DESC, category LIMIT {videos.TOP_CATEGORIES_K}
"""
_PRODUCTS = "(SELECT CAST(p[1] AS BIGINT) AS product_id, CAST(p[2] AS INT) AS price, p[3] AS code FROM (SELECT {} AS p FROM " + _FILE.format("relation_a") + "))"
_CATEGORIES = "(SELECT p[1] AS code, p[2] AS description FROM (SELECT {} AS p FROM " + _FILE.format("relation_b") + "))"
PRODUCT_CATEGORY_MERGE_FROM_FILES_SQL = f"""
SELECT code, product_id, price, description
FROM {_PRODUCTS.format(_d.stripped_tokens('line', '|'))} JOIN {_CATEGORIES.format(_d.stripped_tokens('line', '|'))} USING (code)
"""
PRODUCT_CATEGORY_JOINS_FROM_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS join_type, code, product_id, price, description "
    f"FROM {_PRODUCTS.format(_d.tokens('line', '|'))} {kind.upper()} JOIN {_CATEGORIES.format(_d.tokens('line', '|'))} USING (code)"
    for kind in ("inner", "left", "right", "full")
)
WEEKDAY_TRIP_TOTALS_LENIENT_FROM_FILES_SQL = f"""
WITH reports AS (
  SELECT f[1] AS base, f[2] AS day, CAST(f[3] AS INT) AS vehicles, CAST(f[4] AS INT) AS trips
  FROM (SELECT {_d.fields('line', ',')} AS f FROM {_FILE.format('day_reports.csv')})
), dated AS (
  SELECT *, regexp_extract(day, '^([0-9]+)/([0-9]+)/([0-9]+)', ['m', 'd', 'y']) AS p FROM reports
), rolled AS (
  SELECT *, {_d.rolled_date('try_cast(p.m AS INT)', 'try_cast(p.d AS INT)', 'try_cast(p.y AS INT)')} AS trip_day FROM dated
)
SELECT base, {_d.weekday('trip_day')} AS weekday, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM rolled GROUP BY ALL
"""

"""Video listings: ragged '|'-separated lines read by position after dropping empty pieces.

Table ``video_lines(line)``. After splitting on '|' and dropping empty pieces, the 4th
piece is the category ('' when missing) and the last piece the rating. An empty field
therefore shifts later fields left, which is the reading these jobs reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import decimal_or_null, is_decimal, java_fields, nonempty_tokens
from tallyframe.operators.aggregates import group_mean
from tallyframe.operators.graph import link_rank
from tallyframe.operators.ranking import top_k
from tallyframe.operators.validation import require
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.delimited import ragged_pairs
from tallyframe.sources.tables import read_table

TOP_CATEGORIES_K = 5


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_lines")


def _pieces() -> Column:
    return nonempty_tokens("line", "|")


def category_of(pieces: Column) -> Column:
    """The 4th non-empty piece, or '' when there are fewer than four."""
    return F.coalesce(F.get(pieces, 3), F.lit(""))


def last_piece(pieces: Column) -> Column:
    """The last non-empty piece, NULL when there is none."""
    return F.get(pieces, F.size(pieces) - 1)


def category_ratings(lines: DataFrame) -> DataFrame:
    """``category, rating`` for every line whose last piece is a decimal number."""
    pairs = ragged_pairs(lines, "|", key_index=3, value="line")
    rows = pairs.select(F.col("key").alias("category"), decimal_or_null("last").alias("rating"))
    return rows.filter(F.col("rating").isNotNull())


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines with no pieces or whose last piece is not a decimal number."""
    return lines.filter(~F.coalesce(is_decimal(last_piece(_pieces())), F.lit(False))).select("line")


def category_means(lines: DataFrame) -> DataFrame:
    """``category, n, average`` over readable lines; zero ratings count."""
    return group_mean(category_ratings(lines), "category", "rating")


def best_categories(lines: DataFrame, k: int = TOP_CATEGORIES_K) -> DataFrame:
    """``rank, category, average``: the k categories with the highest mean rating."""
    means = category_means(lines).select("category", "average")
    return top_k(means, k, [F.col("average").desc(), F.col("category").asc()], rank="rank")


def related_videos(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All videos named in listing lines (``node``), and their distinct links (``source, target``).

    Fields keep their places here: the first is the video, those from the seventh to the third-last
    the videos it links to. Lines without a video count for nothing.
    """
    fields = java_fields("line", "|")
    targets = F.when(F.size(fields) >= 9, F.array_remove(F.slice(fields, 7, F.size(fields) - 8), "")).otherwise(F.array().cast("array<string>"))
    named = lines.select(F.get(fields, 0).alias("source"), targets.alias("targets")).where("source <> ''")
    links = named.select("source", F.explode("targets").alias("target")).distinct()
    nodes = named.select(F.explode(F.array_union(F.array("source"), "targets")).alias("node")).distinct()
    return nodes, links


def strict_best_categories(lines: DataFrame, k: int = TOP_CATEGORIES_K) -> DataFrame:
    """``category, average`` of the k best categories; any unreadable line fails the job."""
    pieces = _pieces()
    last = last_piece(pieces)
    rating = require(
        F.coalesce(is_decimal(last), F.lit(False)),
        last.try_cast("double"),
        F.concat(F.lit("video line without a readable rating: "), F.col("line")),
    )
    rows = lines.select(category_of(pieces).alias("category"), rating.alias("rating"))
    means = group_mean(rows, "category", "rating").select("category", "average")
    best = top_k(means, k, [F.col("average").desc(), F.col("category").asc()])
    return best.orderBy(F.col("average").asc(), F.col("category").asc())


def category_counts(lines: DataFrame) -> DataFrame:
    """``category, n`` over every line, unreadable ones included."""
    return lines.select(category_of(_pieces()).alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n")
    )


# --- queries over a folder of tables -----------------------------------------------------


def video_category_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Category and rating of every readable listing line."""
    return category_ratings(_lines(spark, root))


def video_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of listing lines whose rating cannot be read."""
    return line_rejects(_lines(spark, root))


def video_category_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean rating per category over readable lines."""
    return category_means(_lines(spark, root))


def top_video_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest mean rating over readable lines."""
    return best_categories(_lines(spark, root))


def video_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """``video, links_in, score``: how important each video is by the related videos that point to it."""
    ranked = link_rank(*related_videos(_lines(spark, root)))
    return ranked.withColumnRenamed("node", "video")


def top_video_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best categories in ascending output order; any unreadable line fails the run."""
    return strict_best_categories(read_table(spark, root, "clean_video_lines"))


def video_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings per category piece as the ragged reading finds it."""
    return category_counts(_lines(spark, root))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_PIECES = f"""pieces AS (SELECT line, {_d.tokens('line', '|')} AS toks FROM video_lines),
parsed AS (
    SELECT line, coalesce(toks[4], '') AS category,
           CASE WHEN len(toks) > 0 THEN toks[-1] END AS last FROM pieces),
readable AS (
    SELECT category, CAST(last AS DOUBLE) AS rating FROM parsed WHERE {_d.is_decimal('last')})"""

VIDEO_CATEGORY_RATINGS_SQL = f"WITH {_PIECES} SELECT category, rating FROM readable"

VIDEO_LINE_REJECTS_SQL = f"WITH {_PIECES} SELECT line FROM parsed WHERE NOT {_d.is_decimal('last')}"

VIDEO_CATEGORY_MEANS_SQL = f"""
WITH {_PIECES}
SELECT category, count(*)::BIGINT AS n, avg(rating) AS average FROM readable GROUP BY category
"""

TOP_VIDEO_CATEGORIES_SQL = f"""
WITH {_PIECES},
means AS (SELECT category, avg(rating) AS average FROM readable GROUP BY category),
ranked AS (SELECT *, row_number() OVER (ORDER BY average DESC, category) AS rank FROM means)
SELECT rank::INTEGER AS rank, category, average FROM ranked WHERE rank <= 5
"""

VIDEO_CATEGORY_COUNTS_SQL = f"""
WITH {_PIECES}
SELECT category, count(*)::BIGINT AS n FROM parsed GROUP BY category
"""

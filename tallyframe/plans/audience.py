"""Audiences of genres and years, from saved summaries that later ratings are merged into.

A summary holds, per genre and UTC year, the number of ratings and a sketch of their raters. A row
without a genre covers a whole year: a rating of a film with several genres counts once there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.relational import join_dimension
from tallyframe.operators.sketches import distinct_sketches, merged_sketches
from tallyframe.operators.tags import tag_array
from tallyframe.session import run_folder
from tallyframe.sources.tables import read_table

LEVELS = ["genre", "year"]


def audience_summaries(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, year, sketch, n`` of the ratings of films that have a genre."""
    genres = movies.select("movie_id", tag_array("genres", distinct=True).alias("genres")).where(F.size("genres") > 0).dropDuplicates(["movie_id"])
    rated = join_dimension(ratings.select("movie_id", "user_id", "rated_at"), genres, "movie_id")
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("rated_at") / 86_400_000_000).cast("int")))
    whole_year = F.array(F.lit(None).cast("string"))
    return distinct_sketches(rated.select("user_id", year.alias("year"), F.explode(F.concat("genres", whole_year)).alias("genre")), LEVELS, "user_id")


def merge_summaries(saved: DataFrame, later: DataFrame) -> DataFrame:
    """The summaries of both, as if made from all their ratings; no earlier rating is read again."""
    return merged_sketches(saved.select(*LEVELS, "sketch", "n").unionByName(later.select(*LEVELS, "sketch", "n")), LEVELS)


def audience_levels(summaries: DataFrame) -> DataFrame:
    """``genre, year, n, raters`` per genre and year, per genre, per year and for everything."""
    all_years = merged_sketches(summaries, ["genre"]).withColumn("year", F.lit(None).cast("int"))
    levels = summaries.select(*LEVELS, "sketch", "n").unionByName(all_years.select(*LEVELS, "sketch", "n"))
    return levels.select(*LEVELS, "n", F.hll_sketch_estimate("sketch").alias("raters"))


def raters_by_genre_and_year(spark: SparkSession, root: str) -> DataFrame:
    """The estimated audience of every genre and year with subtotals, from summaries saved for later merges."""
    folder = run_folder(spark, "audience")
    audience_summaries(read_table(spark, root, "movies"), read_table(spark, root, "ratings")).write.parquet(folder)
    return audience_levels(spark.read.parquet(folder))


AUDIENCE_LEVELS_SQL = """
WITH films AS (
  SELECT DISTINCT movie_id, list_distinct(list_transform(list_filter(string_split(genres, '|'), lambda g: g <> ''), lambda g: trim(g))) AS genres
  FROM movies WHERE genres IS NOT NULL
), rated AS (
  SELECT r.user_id, year(r.rated_at)::INT AS year, unnest(list_append(genres, NULL)) AS genre
  FROM ratings r JOIN films USING (movie_id) WHERE len(genres) > 0
)
SELECT genre, year, count(*) AS n, count(DISTINCT user_id) AS raters FROM rated GROUP BY genre, year
UNION ALL
SELECT genre, NULL, count(*), count(DISTINCT user_id) FROM rated GROUP BY genre
"""

"""Films and their ratings: genre statistics, per-film means, rankings and data checks.

Tables: ``movies(movie_id, title, genres)`` where rows with the same id are copies, and
``ratings(user_id, movie_id, rating, rated_at)``, the large fact table, in which one film
can hold a tenth of all rows. Ratings are aggregated per film before any join, so a hot
film is a single row by the time it meets the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_day, weekday_label
from tallyframe.operators.arrival import ahead_rows, late_rows, lateness_bands
from tallyframe.operators.aggregates import nonzero_totals, repeated_rows
from tallyframe.operators.history import with_earlier_mean
from tallyframe.operators.ranking import clustered, top_k, top_k_per_group
from tallyframe.operators.relational import join_dimension
from tallyframe.operators.sketches import approx_group_distinct, approx_group_medians
from tallyframe.operators.tags import explode_tags, has_tag, tag_count
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.tables import read_table

FANTASY = "Fantasy"
TOP_FANTASY_K = 10
TOP_PER_GENRE_K = 5
MOST_RATED_K = 10
MOST_ACTIVE_K = 10
# A rating stored more than this many seconds behind the latest earlier rating is late.
LATE_RATING_SECONDS = 86_400
# A rating stamped more than this many seconds ahead of both stored neighbours is ahead.
AHEAD_RATING_SECONDS = 604_800


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


# --- building blocks -------------------------------------------------------------------


def film_titles(movies: DataFrame) -> DataFrame:
    """One ``(movie_id, title)`` row per catalogued film; repeated rows count once."""
    return movies.select("movie_id", "title").distinct()


def film_genres(movies: DataFrame) -> DataFrame:
    """One ``(movie_id, genre)`` row per genre of each film.

    Genres: split on '|', empty tokens dropped, each token stripped, case kept; a genre
    listed twice for a film counts once; NULL genres give none.
    """
    films = movies.select("movie_id", "genres").distinct()
    return explode_tags(films, "genres", keep=["movie_id"], distinct=True, tag="genre")


def rating_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, total, n`` over non-null ratings, films with a zero sum dropped."""
    return nonzero_totals(ratings, "movie_id", "rating")


def mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id, title, n, average`` for every catalogued film with a nonzero rating sum."""
    # Both sides hold one row per film, so no key is hot; Spark picks the join strategy.
    joined = rating_totals(ratings).join(film_titles(movies), "movie_id")
    return joined.select("movie_id", "title", "n", (F.col("total") / F.col("n")).alias("average"))


def fantasy_films(movies: DataFrame, genre: str = FANTASY) -> DataFrame:
    """Catalogue rows whose stripped genre list holds the exact token ``genre``."""
    return movies.filter(has_tag("genres", genre))


# --- queries over DataFrames -------------------------------------------------------------


def genre_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, n, average``: every known, non-null rating counted once per genre of its film."""
    per_film = ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n")
    )
    joined = per_film.join(film_genres(movies), "movie_id")
    sums = joined.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return sums.select("genre", "n", (F.col("total") / F.col("n")).alias("average"))


def best_films_per_genre(movies: DataFrame, ratings: DataFrame, k: int = TOP_PER_GENRE_K) -> DataFrame:
    """``genre, rank, movie_id, title, average``: the k best-rated films of every genre."""
    films = mean_ratings(movies, ratings).join(film_genres(movies), "movie_id")
    ranked = top_k_per_group(
        films.select("genre", "movie_id", "title", "average"),
        "genre",
        k,
        [F.col("average").desc(), F.col("movie_id").asc()],
    )
    return ranked.select("genre", "rank", "movie_id", "title", "average")


def most_rated(movies: DataFrame, ratings: DataFrame, k: int = MOST_RATED_K) -> DataFrame:
    """``rank, movie_id, title, n``: the k ids with the most rating rows, titles where known."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, k, [F.col("n").desc(), F.col("movie_id").asc()], rank="rank")
    # At most k ids, so broadcasting them to pick their titles is bounded.
    titles = film_titles(movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi"))
    return top.join(titles, "movie_id", "left").select("rank", "movie_id", "title", "n")


def most_active(ratings: DataFrame, k: int = MOST_ACTIVE_K) -> DataFrame:
    """``rank, user_id, n, films``: the k users with the most rating rows."""
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("films")
    )
    return top_k(per_user, k, [F.col("n").desc(), F.col("user_id").asc()], rank="rank")


def weekday_counts(ratings: DataFrame) -> DataFrame:
    """``weekday, n, rated, average`` by the UTC weekday of ``rated_at``."""
    labelled = ratings.select(weekday_label(utc_day("rated_at")).alias("weekday"), "rating")
    return labelled.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.avg("rating").alias("average")
    )


def unknown_film_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows whose ``movie_id`` is not in the catalogue, columns unchanged."""
    ids = movies.select("movie_id").distinct()
    return join_dimension(ratings, ids, "movie_id", "left_anti").select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def fantasy_ratings(movies: DataFrame, ratings: DataFrame, genre: str = FANTASY) -> DataFrame:
    """Rating rows of films of ``genre`` with the film's title; null ratings kept."""
    films = film_titles(fantasy_films(movies, genre))
    return join_dimension(ratings, films, "movie_id").select(
        "user_id", "movie_id", "title", "rating", "rated_at"
    )


def fantasy_means(movies: DataFrame, ratings: DataFrame, genre: str = FANTASY) -> DataFrame:
    """``movie_id, title, average`` for films of ``genre`` with a nonzero rating sum."""
    return mean_ratings(fantasy_films(movies, genre), ratings).select("movie_id", "title", "average")


def top_fantasy(movies: DataFrame, ratings: DataFrame, k: int = TOP_FANTASY_K, genre: str = FANTASY) -> DataFrame:
    """The k films of ``genre`` with the highest mean rating, the smaller id winning ties."""
    return top_k(fantasy_means(movies, ratings, genre), k, [F.col("average").desc(), F.col("movie_id").asc()])


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """``movie_id, raters, n``: exact distinct users and rows per film id."""
    return ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters"), F.count(F.lit(1)).alias("n")
    )


def approx_raters(ratings: DataFrame) -> DataFrame:
    """``movie_id, raters, n`` with ``raters`` from a HyperLogLog sketch per film."""
    estimates = approx_group_distinct(ratings, ["movie_id"], "user_id")
    return estimates.select("movie_id", F.col("distinct").alias("raters"), "n")


def genre_medians(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, n, median`` with an approximate median of each genre's ratings."""
    rated = ratings.filter(F.col("rating").isNotNull()).select("movie_id", "rating")
    per_genre = join_dimension(rated, film_genres(movies), "movie_id")
    return approx_group_medians(per_genre, ["genre"], "rating")


def genre_counts(movies: DataFrame, trim: bool = True) -> DataFrame:
    """``genre, n`` over every row; a genre repeated in one row counts twice."""
    return tag_count(movies, "genres", trim=trim, tag="genre")


def genre_months(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, month, n, average``: known, non-null ratings per genre and UTC calendar month.

    Each rating counts once for every genre of its film. Ratings meet the film genres
    through a proven-small broadcast, so a hot film is never gathered in one task.
    """
    rated = ratings.filter(F.col("rating").isNotNull()).select(
        "movie_id", F.trunc(utc_day("rated_at"), "month").alias("month"), "rating"
    )
    joined = join_dimension(rated, film_genres(movies), "movie_id")
    return joined.groupBy("genre", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("average"))


# The release year written in brackets at the end of a title, e.g. "Tide, The (1975)".
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)[\x00-\x20]*$"


def year_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``year, films, ratings, average`` per release year of rated catalogued films.

    The year comes from the bracketed year ending the title (NULL when there is none);
    films with no rating or a zero rating sum are left out, as for per-film means;
    ``average`` weighs every rating equally.
    """
    years = film_titles(movies).select(
        "movie_id", F.regexp_extract("title", TITLE_YEAR_PATTERN, 1).try_cast("int").alias("year")
    )
    per_film = rating_totals(ratings).join(years, "movie_id")
    return per_film.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("n").alias("ratings"),
        (F.sum("total") / F.sum("n")).alias("average"),
    )


def late_ratings(ratings: DataFrame, min_late_seconds: float = LATE_RATING_SECONDS) -> DataFrame:
    """Ratings stored more than ``min_late_seconds`` behind the latest rating stored before them.

    ``user_id, movie_id, rating, rated_at, latest_before, late_seconds, file_name,
    row_index``. ``ratings`` must be read straight from its Parquet files: storage order
    (files by path, rows by position) is the order the feed delivered them.
    """
    return late_rows(ratings, "rated_at", ["user_id", "movie_id", "rating"], min_late_seconds)


def ratings_ahead(ratings: DataFrame, min_ahead_seconds: float = AHEAD_RATING_SECONDS) -> DataFrame:
    """Ratings stamped more than ``min_ahead_seconds`` ahead of both stored neighbours.

    ``user_id, movie_id, rating, rated_at, previous_at, next_at, ahead_seconds, file_name,
    row_index``; ``ratings`` must be read straight from its Parquet files.
    """
    return ahead_rows(ratings, "rated_at", ["user_id", "movie_id", "rating"], min_ahead_seconds)


def rating_lateness(ratings: DataFrame) -> DataFrame:
    """``max_delay_seconds, rows, kept_share``: ratings a watermark of each delay would drop and keep."""
    return lateness_bands(ratings, "rated_at")


# --- queries over a folder of tables -----------------------------------------------------


def genre_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre, each rating counted once for every genre of its film."""
    return genre_means(_movies(spark, root), _ratings(spark, root))


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The five best-rated films of every genre by mean rating."""
    return best_films_per_genre(_movies(spark, root), _ratings(spark, root))


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten film ids with the most rating rows: how concentrated rating traffic is."""
    return most_rated(_movies(spark, root), _ratings(spark, root))


def most_active_raters(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most ratings and how many distinct films they rated."""
    return most_active(_ratings(spark, root))


def rating_weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per UTC weekday of the rating time, labelled MON..SUN with THR for Thursday."""
    return weekday_counts(_ratings(spark, root))


def unknown_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Referential check: rating rows whose film id is missing from the catalogue."""
    return unknown_film_ratings(_movies(spark, root), _ratings(spark, root))


def repeated_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows that arrive more than once, with their number of copies."""
    return repeated_rows(_ratings(spark, root).select("user_id", "movie_id", "rating", "rated_at"))


def distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct users, and of rows, per rated film id."""
    return distinct_raters(_ratings(spark, root))


def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per film id from fixed-size sketches."""
    return approx_raters(_ratings(spark, root))


def approx_median_rating_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median rating per genre, each rating counted once per genre of its film."""
    return genre_medians(_movies(spark, root), _ratings(spark, root))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per stripped, non-empty genre token of every film row, numbered from 1."""
    return explode_tags(_movies(spark, root), "genres", keep=["movie_id"], tag="genre", pos="pos").select(
        "movie_id", "pos", "genre"
    )


def movies_with_genre(spark: SparkSession, root: str) -> DataFrame:
    """Film rows carrying the exact genre token Fantasy, repeated rows kept."""
    return fantasy_films(_movies(spark, root))


def movie_rating_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rating sum and count per rated film id, films whose ratings sum to zero dropped."""
    return rating_totals(_ratings(spark, root)).select("movie_id", "total", "n")


def movie_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of every catalogued film, labelled by title."""
    return mean_ratings(_movies(spark, root), _ratings(spark, root))


def fantasy_movie_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of every Fantasy film."""
    return fantasy_means(_movies(spark, root), _ratings(spark, root))


def ratings_of_fantasy_movies(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows of Fantasy films, with the film title."""
    return fantasy_ratings(_movies(spark, root), _ratings(spark, root))


def ratings_clustered_by_movie(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows laid out by film id (one partition per id) and ordered by time, for merge joins."""
    return clustered(
        _ratings(spark, root).select("user_id", "movie_id", "rating", "rated_at"),
        "movie_id",
        [F.col("rated_at").asc(), F.col("user_id").asc()],
    )


def top_fantasy_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten Fantasy films with the highest mean rating, in the job's ascending output order."""
    best = top_fantasy(_movies(spark, root), _ratings(spark, root))
    return best.orderBy(F.col("average").asc(), F.col("movie_id").asc())


def ratings_with_earlier_means(spark: SparkSession, root: str) -> DataFrame:
    """Each rating beside the count and mean of the earlier ratings of its film and of its rater, without hindsight."""
    ratings = _ratings(spark, root).select("user_id", "movie_id", "rating", "rated_at")
    of_film = with_earlier_mean(ratings, "movie_id", "rated_at", "rating", "movie_n", "movie_mean")
    return with_earlier_mean(of_film, "user_id", "rated_at", "rating", "user_n", "user_mean")


def genre_monthly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and mean per genre and month, to follow how taste shifts over time."""
    return genre_months(_movies(spark, root), _ratings(spark, root))


def movie_year_means(spark: SparkSession, root: str) -> DataFrame:
    """Rated films, ratings and mean rating per release year taken from the title."""
    return year_means(_movies(spark, root), _ratings(spark, root))


def late_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that arrived more than a day behind the stream, with how late each was."""
    return late_ratings(_ratings(spark, root))


def ratings_ahead_of_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ratings stamped over a week ahead of the ratings stored around them: the rows that
    push a watermark forward, to be filtered before a stream."""
    return ratings_ahead(_ratings(spark, root))


def rating_lateness_bands(spark: SparkSession, root: str) -> DataFrame:
    """Share of ratings a streaming watermark of 1 minute to 30 days would keep."""
    return rating_lateness(_ratings(spark, root))


def genre_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Films per stripped genre over every film row, in genre order."""
    return genre_counts(_movies(spark, root), trim=True).orderBy("genre")


def genre_count_untrimmed_job(spark: SparkSession, root: str) -> DataFrame:
    """Films per genre token exactly as stored (surrounding spaces kept)."""
    return genre_counts(_movies(spark, root), trim=False)


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_FILM_GENRES = f"""film_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest({_d.stripped_tokens('genres', '|')}) AS genre
          FROM (SELECT DISTINCT movie_id, genres FROM movies)))"""
_TITLES = "titles AS (SELECT DISTINCT movie_id, title FROM movies)"
_TOTALS = """totals AS (
    SELECT movie_id, sum(rating) AS total, count(*) AS n
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING sum(rating) <> 0)"""
_MEANS = f"""{_TITLES}, {_TOTALS},
means AS (SELECT movie_id, title, n, total / n AS average FROM titles JOIN totals USING (movie_id))"""
_FANTASY = f"list_contains({_d.tokens(_d.java_trim('genres'), '|')}, 'Fantasy')"

GENRE_MEAN_RATINGS_SQL = f"""
WITH {_FILM_GENRES}
SELECT genre, count(*)::BIGINT AS n, sum(rating) / count(*) AS average
FROM ratings JOIN film_genres USING (movie_id)
WHERE rating IS NOT NULL
GROUP BY genre
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {_FILM_GENRES}, {_MEANS},
ranked AS (
    SELECT genre, movie_id, title, average,
           row_number() OVER (PARTITION BY genre ORDER BY average DESC, movie_id) AS rank
    FROM means JOIN film_genres USING (movie_id))
SELECT genre, rank::INTEGER AS rank, movie_id, title, average FROM ranked WHERE rank <= 5
"""

MOST_RATED_MOVIES_SQL = f"""
WITH {_TITLES},
counts AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
top AS (SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS rank FROM counts)
SELECT rank::INTEGER AS rank, movie_id, title, n::BIGINT AS n
FROM top LEFT JOIN titles USING (movie_id)
WHERE rank <= 10
"""

MOST_ACTIVE_RATERS_SQL = """
WITH per_user AS (
    SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS films FROM ratings GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, user_id) AS rank FROM per_user)
SELECT rank::INTEGER AS rank, user_id, n::BIGINT AS n, films::BIGINT AS films FROM ranked WHERE rank <= 10
"""

RATING_WEEKDAY_COUNTS_SQL = f"""
SELECT {_d.WEEKDAY_LIST}[((epoch_us(rated_at) // 86400000000 + 3) % 7) + 1] AS weekday,
       count(*)::BIGINT AS n, count(rating)::BIGINT AS rated, avg(rating) AS average
FROM ratings GROUP BY 1
"""

UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""

REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*)::BIGINT AS copies
FROM ratings GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) > 1
"""

DISTINCT_RATERS_PER_MOVIE_SQL = """
SELECT movie_id, count(DISTINCT user_id)::BIGINT AS raters, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id
"""

EXPLODE_GENRES_SQL = f"""
SELECT movie_id, unnest(generate_series(1, len(tags)))::INTEGER AS pos, unnest(tags) AS genre
FROM (SELECT movie_id, {_d.stripped_tokens('genres', '|')} AS tags FROM movies)
"""

MOVIES_WITH_GENRE_SQL = f"SELECT movie_id, title, genres FROM movies WHERE {_FANTASY}"

MOVIE_RATING_TOTALS_SQL = f"WITH {_TOTALS} SELECT movie_id, total, n::BIGINT AS n FROM totals"

MOVIE_MEAN_RATINGS_SQL = f"WITH {_MEANS} SELECT movie_id, title, n::BIGINT AS n, average FROM means"

FANTASY_MOVIE_MEANS_SQL = f"""
WITH {_MEANS}
SELECT movie_id, title, average FROM means
WHERE movie_id IN (SELECT movie_id FROM movies WHERE {_FANTASY})
"""

RATINGS_OF_FANTASY_MOVIES_SQL = f"""
SELECT r.user_id, r.movie_id, f.title, r.rating, r.rated_at
FROM ratings r JOIN (SELECT DISTINCT movie_id, title FROM movies WHERE {_FANTASY}) f USING (movie_id)
"""

RATINGS_CLUSTERED_BY_MOVIE_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"

TOP_FANTASY_MOVIES_JOB_SQL = f"""
{FANTASY_MOVIE_MEANS_SQL.strip()}
ORDER BY average DESC, movie_id LIMIT 10
"""

GENRE_COUNT_JOB_SQL = f"""
SELECT genre, count(*)::BIGINT AS n
FROM (SELECT unnest({_d.stripped_tokens('genres', '|')}) AS genre FROM movies) GROUP BY genre
"""

GENRE_COUNT_UNTRIMMED_JOB_SQL = f"""
SELECT genre, count(*)::BIGINT AS n
FROM (SELECT unnest({_d.tokens('genres', '|')}) AS genre FROM movies) GROUP BY genre
"""

STREAMING_MOVIE_RATING_MEANS_SQL = """
SELECT movie_id, count(*)::BIGINT AS n, sum(rating) / count(*) AS average
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

GENRE_MONTHLY_RATINGS_SQL = f"""
WITH {_FILM_GENRES}
SELECT genre, CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(rated_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
       count(*)::BIGINT AS n, avg(rating) AS average
FROM ratings JOIN film_genres USING (movie_id)
WHERE rating IS NOT NULL
GROUP BY 1, 2
"""

MOVIE_YEAR_MEANS_SQL = rf"""
WITH {_TITLES}, {_TOTALS},
years AS (
    SELECT movie_id, try_cast(regexp_extract(title, '\(([0-9]{{4}})\)[\x00-\x20]*$', 1) AS INTEGER) AS year
    FROM titles)
SELECT year, count(*)::BIGINT AS films, sum(n)::BIGINT AS ratings, sum(total) / sum(n) AS average
FROM totals JOIN years USING (movie_id) GROUP BY year
"""

RATINGS_WITH_EARLIER_MEANS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  count(rating) OVER film AS movie_n, avg(rating) OVER film AS movie_mean,
  count(rating) OVER rater AS user_n, avg(rating) OVER rater AS user_mean
FROM ratings WINDOW
  film AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  rater AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

"""Estimated queries stay within their stated error against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.words import word_count
from tallyframe.plans import movies, text


def test_distinct_rater_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    est = movies.approx_distinct_raters_per_movie(spark, root).withColumnRenamed("raters", "est")
    exact = movies.distinct_raters_per_movie(spark, root)
    rows = est.join(exact, ["movie_id", "n"]).collect()
    assert len(rows) == exact.count()
    errors = [abs(r.est - r.raters) / r.raters for r in rows]
    assert all(r.est > 0 for r in rows)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_estimated_top_words_are_within_bounds(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.1/text_lines.parquet")
    exact = {r.word: r.n for r in word_count(lines, "line").collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = text.estimated_most_frequent(lines).collect()
    assert len(got) == 20
    listed = {r.word for r in got}
    assert all(w in listed for w, n in exact.items() if n > c20 + 0.001 * total)
    assert all(exact[r.word] >= c20 - 0.001 * total for r in got)
    assert all(abs(r.n - exact[r.word]) <= 0.001 * total for r in got)
    assert [r.rank for r in got] == list(range(1, 21))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_genre_medians_lie_in_the_middle_rank_band(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    m, r = spark.read.parquet(f"{root}/movies.parquet"), spark.read.parquet(f"{root}/ratings.parquet")
    medians = {x.genre: (x.n, x.median) for x in movies.genre_medians(m, r).collect()}
    rated = r.filter(F.col("rating").isNotNull()).join(movies.film_genres(m), "movie_id")
    for genre, values in rated.groupBy("genre").agg(F.collect_list("rating").alias("v")).collect():
        values = sorted(values)
        n, median = medians[genre]
        assert n == len(values)
        below = sum(v < median for v in values)
        at_most = sum(v <= median for v in values)
        # Some rank of the chosen value lies within 1% of n from n/2.
        assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n

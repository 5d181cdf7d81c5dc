"""Sessions, overlaps, earlier means and audiences against direct SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyframe.operators.history import with_earlier_mean
from tallyframe.plans import audience, movies
from tests.compare import assert_same_rows, duckdb_views


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_earlier_means_equal_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(movies.ratings_with_earlier_means(spark, root).collect(), duckdb_views(root).sql(movies.RATINGS_WITH_EARLIER_MEANS_SQL).fetchall())


def test_equal_times_do_not_count_for_each_other(spark):
    times = [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13), dt.datetime(2024, 1, 3)]
    rows = spark.createDataFrame([(None, time, value) for time, value in zip(times, (1.0, None, 4.0, 9.0))] + [(1, times[2], 7.0)], "k long, t timestamp, v double")
    found = with_earlier_mean(rows, "k", "t", "v", "n", "mean").orderBy("k", "t", "v").collect()
    assert [(r.n, r.mean) for r in found] == [(0, None), (0, None), (1, 1.0), (2, 2.5), (0, None)]


def test_audiences_lie_close_to_exact_counts_and_merge(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {(genre, year): (n, raters) for genre, year, n, raters in duckdb_views(root).sql(audience.AUDIENCE_LEVELS_SQL).fetchall()}
    films, ratings = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("movies", "ratings"))
    first, later = ratings.randomSplit([0.7, 0.3], seed=4)
    merged = audience.merge_summaries(audience.audience_summaries(films, first), audience.audience_summaries(films, later))
    for found in (audience.raters_by_genre_and_year(spark, root), audience.audience_levels(merged)):
        rows = {(r.genre, r.year): (r.n, r.raters) for r in found.collect()}
        assert {key: n for key, (n, _) in rows.items()} == {key: n for key, (n, _) in exact.items()}
        errors = [abs(rows[key][1] / exact[key][1] - 1) for key in exact]
        assert max(errors) < 0.15 and sum(error < 0.05 for error in errors) >= 0.95 * len(errors)

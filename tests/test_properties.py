"""Properties: splitting matches a direct model of the JVM rules, and results do not depend
on how many partitions the shuffles use."""

from __future__ import annotations

import random

import pytest

from tallyframe.functions.text import java_fields, java_strip, nonempty_tokens
from tallyframe.plans import employees, matrices, movies, products, text, trips
from tests.compare import assert_same_rows


def model_fields(s: str, sep: str) -> list[str]:
    """Left-to-right cuts at every separator, trailing empty fields removed, '' gives ['']."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_strip(s: str) -> str:
    lo, hi = 0, len(s)
    while lo < hi and ord(s[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(s[hi - 1]) <= 0x20:
        hi -= 1
    return s[lo:hi]


def _random_texts(alphabet: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("sep, alphabet", [(" ", "ab \t"), ("::", "a:b "), ("|", "a| b"), (",", "1,x")])
def test_splitting_matches_the_model(spark, sep, alphabet):
    texts = _random_texts(alphabet, 400, seed=len(alphabet) + len(sep))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", java_fields("s", sep).alias("f"), nonempty_tokens("s", sep).alias("t")).collect()
    for row in got:
        assert row.f == model_fields(row.s, sep), row.s
        assert row.t == [p for p in row.s.split(sep) if p != ""], row.s


def test_strip_matches_the_model(spark):
    texts = _random_texts("a \t\x01\x1f\x20b ", 400, seed=5)
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", java_strip("s").alias("x")).collect()
    assert all(r.x == model_strip(r.s) for r in rows)


QUERIES = [
    movies.genre_mean_ratings, movies.top_movies_per_genre, movies.distinct_raters_per_movie,
    products.product_category_joins_job, employees.top_paid_per_department, trips.weekday_trip_totals_validated,
    matrices.sparse_matrix_multiply_job, text.document_word_counts,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partition_count(spark, data_dir, query):
    root = f"{data_dir}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = query(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = query(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(one, many)


def test_unknown_and_known_ratings_give_back_all_ratings(spark, data_dir):
    root = f"{data_dir}/odd"
    ratings = spark.read.parquet(f"{root}/ratings.parquet")
    unknown = movies.unknown_movie_ratings(spark, root)
    known = ratings.join(spark.read.parquet(f"{root}/movies.parquet").select("movie_id").distinct(), "movie_id", "left_semi")
    assert unknown.count() + known.count() == ratings.count()


def test_ratings_layout_keeps_each_film_in_one_sorted_partition(spark, data_dir):
    parts = movies.ratings_clustered_by_movie(spark, f"{data_dir}/odd").rdd.glom().collect()
    home: dict[int, int] = {}
    total = 0
    for index, rows in enumerate(parts):
        total += len(rows)
        for r in rows:
            assert home.setdefault(r.movie_id, index) == index
        keys = [(r.movie_id, r.rated_at, r.user_id) for r in rows]
        assert keys == sorted(keys)
    assert total == spark.read.parquet(f"{data_dir}/odd/ratings.parquet").count()


def model_strict(text: str | None):
    import datetime as dt
    import re

    if text is None:
        return None
    pieces = [p for p in model_strip(text).split("/") if p != ""]
    if len(pieces) < 3:
        return None
    parts = [model_strip(p) for p in pieces[:3]]
    if not all(re.fullmatch(r"[+-]?[0-9]+", p) for p in parts):
        return None
    try:
        m, d, y = (int(p) for p in parts)
        return dt.date(y, m, d)
    except ValueError:
        return None


def model_lenient(text: str | None):
    import datetime as dt
    import re

    match = re.match(r"([0-9]+)/([0-9]+)/([0-9]+)", text or "")
    if not match:
        return None
    m, d, y = (int(g) for g in match.groups())
    if not 1 <= y <= 9999:
        return None
    months = y * 12 + (m - 1)
    first = dt.date(months // 12, months % 12 + 1, 1)
    return first + dt.timedelta(days=d - 1)


def test_date_readings_match_a_calendar_model(spark):
    from tallyframe.functions.dates import lenient_date, strict_date

    rng = random.Random(17)
    texts = []
    for _ in range(600):
        m, d, y = rng.randint(0, 14), rng.randint(0, 33), rng.choice([15, 23, 1900, 2000, 2023, 2024])
        form = rng.choice(["{m}/{d}/{y}", "{m:02d}/{d:02d}/{y}", " {m}/{d}/{y} ", "{m}/{d}/{y} 08:00", "{m}//{d}/{y}", "{m}/{d}"])
        texts.append(form.format(m=m, d=d, y=y))
    texts += ["", "unknown", None, "+1/2/2023", "1/ 2 /2023"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", strict_date("t").alias("s"), lenient_date("t").alias("l")).collect()
    for r in rows:
        assert r.s == model_strict(r.t), r.t
        assert r.l == model_lenient(r.t), r.t

"""Arrival lateness against a row-by-row model of a watermark over the stored order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.arrival import LATENESS_BANDS, ahead_rows, late_rows, lateness_bands
from tallyframe.plans import movies

UTC = dt.timezone.utc


def micros(when: dt.datetime) -> int:
    return (when - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def model_lateness(paths: list[str]) -> list[tuple]:
    """Each stored rating with the latest earlier event time, reading files in path order."""
    out = []
    latest = None
    for path in sorted(paths):
        table = pq.read_table(path).to_pylist()
        for row_index, row in enumerate(table):
            when = row["rated_at"]
            out.append((os.path.basename(path), row_index, row, latest))
            if when is not None and (latest is None or when > latest):
                latest = when
    return out


def model_late(paths: list[str], min_late_seconds: float) -> set[tuple]:
    late = set()
    for name, row_index, row, latest in model_lateness(paths):
        when = row["rated_at"]
        if when is not None and latest is not None and (latest - when).total_seconds() > min_late_seconds:
            late.add((name, row_index, row["user_id"], row["movie_id"], row["rating"], micros(when), micros(latest)))
    return late


def model_bands(paths: list[str]) -> dict[int, tuple[int, float]]:
    rows = model_lateness(paths)
    timed = [(row["rated_at"], latest) for _, _, row, latest in rows if row["rated_at"] is not None]
    bands = {}
    for limit in LATENESS_BANDS:
        late = sum(1 for when, latest in timed if latest is not None and (latest - when).total_seconds() > limit)
        bands[limit] = (late, 1 - late / len(timed))
    return bands


def model_ahead(paths: list[str], min_ahead_seconds: float) -> set[tuple]:
    """Rows stamped more than the limit ahead of every timed neighbour in storage order."""
    stored = []
    for path in sorted(paths):
        for row_index, row in enumerate(pq.read_table(path).to_pylist()):
            stored.append((os.path.basename(path), row_index, row))
    ahead = set()
    for j, (name, row_index, row) in enumerate(stored):
        when = row["rated_at"]
        if when is None:
            continue
        prev = stored[j - 1][2]["rated_at"] if j > 0 else None
        nxt = stored[j + 1][2]["rated_at"] if j + 1 < len(stored) else None
        known = [t for t in (prev, nxt) if t is not None]
        if known and all((when - t).total_seconds() > min_ahead_seconds for t in known):
            ahead.add((
                name, row_index, row["user_id"], row["movie_id"], row["rating"], micros(when),
                micros(prev) if prev else None, micros(nxt) if nxt else None,
            ))
    return ahead


def spark_ahead(df) -> set[tuple]:
    timed = df.select(
        "file_name", "row_index", "user_id", "movie_id", "rating", "ahead_seconds",
        *[F.unix_micros(c).alias(c) for c in ("rated_at", "previous_at", "next_at")],
    )
    found = set()
    for r in timed.collect():
        leads = [(r.rated_at - t) / 1e6 for t in (r.previous_at, r.next_at) if t is not None]
        assert r.ahead_seconds == min(leads)
        found.add((r.file_name, r.row_index, r.user_id, r.movie_id, r.rating, r.rated_at, r.previous_at, r.next_at))
    return found


def spark_late(df) -> set[tuple]:
    timed = df.select(
        "file_name", "row_index", "user_id", "movie_id", "rating",
        F.unix_micros("rated_at").alias("at"), F.unix_micros("latest_before").alias("before"), "late_seconds",
    )
    rows = timed.collect()
    assert all(r.late_seconds == (r.before - r.at) / 1e6 for r in rows)
    return {(r.file_name, r.row_index, r.user_id, r.movie_id, r.rating, r.at, r.before) for r in rows}


def check_bands(df, expected) -> None:
    got = {r.max_delay_seconds: (r.rows, r.kept_share) for r in df.collect()}
    assert set(got) == set(expected)
    for limit, (rows, share) in expected.items():
        assert got[limit][0] == rows
        assert got[limit][1] == pytest.approx(share)


def made_up_feed(folder: str) -> list[str]:
    """Two files of made-up ratings in small row groups: in order, with late, repeated,
    untimed and far-ahead rows."""
    start = dt.datetime(2022, 3, 1, tzinfo=UTC)
    paths = []
    minute = 0
    for part in range(2):
        rows = []
        for i in range(120):
            minute += 7
            when = start + dt.timedelta(minutes=minute)
            if i % 17 == 5:
                when -= dt.timedelta(days=3, seconds=i)
            if i % 29 == 11:
                when = None
            if i % 41 == 40 or i % 53 == 52:
                when = start + dt.timedelta(days=9)
            if i % 53 == 51:
                when = None
            rows.append({"user_id": i % 9, "movie_id": i % 13, "rating": (i % 10) / 2 or None, "rated_at": when})
            if i % 23 == 0:
                rows.append(dict(rows[-1]))
        table = pa.Table.from_pylist(
            rows,
            schema=pa.schema(
                [("user_id", pa.int64()), ("movie_id", pa.int64()), ("rating", pa.float64()), ("rated_at", pa.timestamp("us", tz="UTC"))]
            ),
        )
        path = os.path.join(folder, f"part-{part}.parquet")
        pq.write_table(table, path, row_group_size=16)
        paths.append(path)
    return paths


def with_settings(spark, settings: dict[str, str]):
    """Apply session settings for one test, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_splits(spark):
    """Split files into many small pieces and hand Python small batches."""
    yield from with_settings(spark, {
        "spark.sql.files.maxPartitionBytes": "600",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    })


@pytest.fixture
def medium_splits(spark):
    """Split a table of tens of thousands of rows into tens of pieces and batches."""
    yield from with_settings(spark, {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "400",
    })


def test_late_rows_match_model_across_files_splits_and_batches(spark, scratch, small_splits):
    paths = made_up_feed(scratch)
    ratings = spark.read.parquet(scratch)
    splits = ratings.select("_metadata.file_path", "_metadata.file_block_start").distinct().count()
    assert splits > 4
    for threshold in (0, 3_600, 86_400):
        got = spark_late(movies.late_ratings(ratings, threshold))
        assert got == model_late(paths, threshold)
    assert model_late(paths, 86_400)


def test_lateness_bands_match_model_across_splits(spark, scratch, small_splits):
    paths = made_up_feed(scratch)
    check_bands(movies.rating_lateness(spark.read.parquet(scratch)), model_bands(paths))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rating_report_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    path = f"{root}/ratings.parquet"
    got = spark_late(movies.late_rating_report(spark, root))
    assert got == model_late([path], movies.LATE_RATING_SECONDS)
    check_bands(movies.rating_lateness_bands(spark, root), model_bands([path]))


def test_ahead_rows_match_model_across_files_splits_and_batches(spark, scratch, small_splits):
    paths = made_up_feed(scratch)
    ratings = spark.read.parquet(scratch)
    for threshold in (0, 86_400, 604_800):
        assert spark_ahead(movies.ratings_ahead(ratings, threshold)) == model_ahead(paths, threshold)
    assert model_ahead(paths, 604_800)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_ahead_of_stream_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = spark_ahead(movies.ratings_ahead_of_stream(spark, root))
    assert got == model_ahead([f"{root}/ratings.parquet"], movies.AHEAD_RATING_SECONDS)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Keep Spark from broadcasting small tables on its own statistics."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    yield from with_settings(spark, {key: "-1" for key in keys})


def test_many_splits_join_by_shuffle_with_the_same_results(spark, scratch, small_splits, no_automatic_broadcast):
    paths = made_up_feed(scratch)
    ratings = spark.read.parquet(scratch)
    keep = ["user_id", "movie_id", "rating"]
    late = late_rows(ratings, "rated_at", keep, 86_400, max_broadcast=1)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "Exchange hashpartitioning(_file" in plan
    assert spark_late(late) == model_late(paths, 86_400)
    assert spark_ahead(ahead_rows(ratings, "rated_at", keep, 0, max_broadcast=1)) == model_ahead(paths, 0)
    check_bands(lateness_bands(ratings, "rated_at", max_broadcast=1), model_bands(paths))


def test_real_ratings_in_many_splits_match_model(spark, data_dir, scratch, medium_splits):
    # The sf0.01 ratings rewritten in small row groups, so splits and batches cut real data.
    path = os.path.join(scratch, "ratings.parquet")
    pq.write_table(pq.read_table(f"{data_dir}/sf0.01/ratings.parquet"), path, row_group_size=1500)
    ratings = spark.read.parquet(path)
    assert ratings.select("_metadata.file_block_start").distinct().count() > 10
    assert spark_late(movies.late_ratings(ratings)) == model_late([path], movies.LATE_RATING_SECONDS)
    assert spark_ahead(movies.ratings_ahead(ratings, 0)) == model_ahead([path], 0)
    check_bands(movies.rating_lateness(ratings), model_bands([path]))

"""Dates, weekday totals, ragged video lines and sparse products on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.dates import lenient_date, strict_date, weekday_label
from tallyframe.operators.matrix import sparse_product
from tallyframe.plans import jobs, trips, videos
from tests.helpers import part_files, read_output

TS = dt.datetime(2015, 1, 10)
# Made-up trip reports.
GOOD = [("B001", "1/1/2015", 10, 100), ("B001", "01/08/2015", 20, 150), ("B001", "1/4/2015", 5, 40), ("B002", "1/5/2015", 7, 70)]
BAD = [("B002", "2/30/2015", 1, 2), ("B002", "unknown", 3, 4)]


def _trips(spark, rows):
    return spark.createDataFrame([r + (TS,) for r in rows], "base string, trip_date string, vehicles int, trips int, reported_at timestamp")


def test_strict_totals(spark):
    got = sorted(tuple(r) for r in trips.strict_totals(_trips(spark, GOOD)).collect())
    assert got == [("B001", "SUN", 40, 5), ("B001", "THR", 250, 30), ("B002", "MON", 70, 7)]


@pytest.mark.parametrize("bad", BAD)
def test_strict_totals_fail_on_an_impossible_date(spark, bad):
    with pytest.raises(Exception, match="without a real date"):
        trips.strict_totals(_trips(spark, GOOD + [bad])).collect()


def test_strict_job_writes_nothing_on_failure(spark, scratch):
    root = os.path.join(scratch, "tables")
    _trips(spark, GOOD + BAD).write.parquet(os.path.join(root, "trips.parquet"))
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        jobs.run_weekday_trip_totals(spark, root, out)
    assert part_files(out) == []


def test_lenient_totals_roll_over_and_group_unreadable_dates(spark):
    rows = trips.weekday_totals(trips.lenient_weekdays(_trips(spark, GOOD + BAD))).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("B001", "SUN", 40, 5), ("B001", "THR", 250, 30), ("B002", "", 4, 3), ("B002", "MON", 72, 8),
    ]


def test_validated_totals_set_bad_reports_aside(spark, scratch):
    root = os.path.join(scratch, "tables")
    _trips(spark, GOOD + BAD).write.parquet(os.path.join(root, "trips.parquet"))
    out, rejects = os.path.join(scratch, "out"), os.path.join(scratch, "rejects")
    jobs.run_weekday_trip_totals_validated(spark, root, out, rejects)
    assert read_output(out) == ["B001,SUN\t40,5", "B001,THR\t250,30", "B002,MON\t70,7"]
    assert sorted(r.trip_date for r in spark.read.parquet(rejects).collect()) == ["2/30/2015", "unknown"]


@pytest.mark.parametrize(
    "text, strict, lenient",
    [
        ("1/5/23", dt.date(23, 1, 5), dt.date(23, 1, 5)),
        (" 2/28/2024 ", dt.date(2024, 2, 28), None),
        ("2/29/2023", None, dt.date(2023, 3, 1)),
        ("13/1/2023", None, dt.date(2024, 1, 1)),
        ("6/15/2023 08:00", None, dt.date(2023, 6, 15)),
        ("1//5/2023", dt.date(2023, 1, 5), None),
        ("0/10/2023", None, dt.date(2022, 12, 10)),
        ("", None, None),
        (None, None, None),
    ],
)
def test_date_readings(spark, text, strict, lenient):
    row = spark.createDataFrame([(text,)], "t string").select(
        strict_date("t").alias("s"), lenient_date("t").alias("l"), weekday_label(strict_date("t")).alias("w")
    ).first()
    assert (row.s, row.l) == (strict, lenient)
    assert (row.w == "") == (strict is None)


def test_weekday_labels_spell_thursday_thr(spark):
    days = spark.range(7).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    assert [r.w for r in days.select(weekday_label("d").alias("w")).collect()] == ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]


# Made-up ragged video lines: an empty uploader shifts the category to '75'.
VIDEO_LINES = [
    "v1|u1|100|Music|200|1000|4.5", "v2|u2|101|Music|90|50|3.5", "v3|u3|102|People & Blogs|30|4.75",
    "v4|u4|103|Comedy|60|10|2.0", "v5||104|Comedy|75|20|5.0",
]


def test_video_ranking_in_ascending_order(spark):
    df = spark.createDataFrame([(x,) for x in VIDEO_LINES], "line string")
    got = [(r.category, r.average) for r in videos.strict_best_categories(df, 3).collect()]
    assert got == [("Music", 4.0), ("People & Blogs", 4.75), ("75", 5.0)]


@pytest.mark.parametrize("bad", ["v9|u|1|Music|3|N/A", "v9|u|1|Music|3|4,5", "v9|u|1|Music|3|nan", "", "v9|u|"])
def test_video_ranking_fails_on_unreadable_ratings(spark, bad):
    df = spark.createDataFrame([(x,) for x in VIDEO_LINES + [bad]], "line string")
    with pytest.raises(Exception, match="readable rating"):
        videos.strict_best_categories(df, 3).collect()
    assert [r.line for r in videos.line_rejects(df).collect()] == [bad]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_idx int, col_idx int, value int")


def test_sparse_product_small_case_and_64_bit_values(spark):
    a = _cells(spark, [(0, 0, 1), (0, 1, 2), (1, 1, 3)])
    b = _cells(spark, [(0, 0, 4), (1, 0, 5), (1, 1, 6)])
    assert sorted(tuple(r) for r in sparse_product(a, b).collect()) == [(0, 0, 14), (0, 1, 12), (1, 0, 15), (1, 1, 18)]
    big = _cells(spark, [(0, 0, 100000)])
    assert sparse_product(big, big).first().value == 10_000_000_000


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_sparse_product_equals_dense_product(spark, broadcast_rows):
    rng = np.random.default_rng(7)
    a_rows = [(int(i), int(k), int(v)) for i, k, v in zip(rng.integers(0, 9, 60), rng.integers(0, 6, 60), rng.integers(-20, 99, 60))]
    a_rows += [(1, 2, 5), (1, 2, -5)]  # repeated coordinates add; this cell's terms cancel
    b_rows = [(int(k), int(j), int(v)) for k, j, v in zip(rng.integers(0, 6, 25), rng.integers(0, 7, 25), rng.integers(1, 49, 25))]
    dense_a, dense_b = np.zeros((9, 6), dtype=np.int64), np.zeros((6, 7), dtype=np.int64)
    for i, k, v in a_rows:
        dense_a[i, k] += v
    for k, j, v in b_rows:
        dense_b[k, j] += v
    expected_cells = {(i, j) for i, k, _ in a_rows for k2, j, _ in b_rows if k == k2}
    dense = dense_a @ dense_b
    got = {(r.row_idx, r.col_idx): r.value for r in sparse_product(_cells(spark, a_rows), _cells(spark, b_rows), broadcast_rows).collect()}
    assert set(got) == expected_cells
    assert all(got[c] == dense[c] for c in got)

"""Monthly counts stay the same for any batches, restarts and storage order; streams read folders of part files."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest

from tallyframe.session import checkpoint_root
from tallyframe.streaming import STREAMING_MONTHLY_RATING_COUNTS_SQL, run_monthly_counts, streaming_monthly_rating_counts, streaming_word_count, table_source
from tests.compare import assert_same_rows, duckdb_views


def _folder(spark):
    return f"{checkpoint_root(spark)}/monthly-test-{uuid.uuid4().hex}"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_counting_the_whole_table(spark, data_dir, scale):
    expected = duckdb_views(f"{data_dir}/{scale}").sql(STREAMING_MONTHLY_RATING_COUNTS_SQL).fetchall()
    assert_same_rows(streaming_monthly_rating_counts(spark, f"{data_dir}/{scale}").collect(), expected)
    assert expected


def test_any_order_of_files_and_stops_gives_the_same(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.01/rating_arrivals.parquet")
    expected = duckdb_views(f"{data_dir}/sf0.01").sql(STREAMING_MONTHLY_RATING_COUNTS_SQL).fetchall()
    root, folder = os.path.join(scratch, "tables"), _folder(spark)
    source = table_source(root, "rating_arrivals")
    for part, rows in enumerate(table.randomSplit([1.0] * 4, seed=2)):
        rows.coalesce(1).write.mode("append").parquet(f"{root}/rating_arrivals.parquet")
        found = run_monthly_counts(spark, source, folder, max_files_per_trigger=1 + part % 2)
    assert_same_rows(found.collect(), expected)
    # Each month is published once; the random parts bring ratings of published months, which are reported apart.
    published = spark.read.parquet(f"{folder}/months")
    assert published.count() == published.select("month").distinct().count() == len(expected)
    assert spark.read.parquet(f"{folder}/corrected").count() > 0
    kept = sum(spark.read.parquet(f"{folder}/{kind}").count() for kind in ("late", "misdated"))
    assert kept + spark.read.parquet(f"{folder}/counts").selectExpr("sum(n)").first()[0] == table.count()
    # Another run finds nothing new and publishes nothing twice.
    assert_same_rows(run_monthly_counts(spark, source, folder).collect(), expected)
    assert spark.read.parquet(f"{folder}/months").count() == len(expected)


def test_borders_of_late_and_misdated(spark, scratch):
    # Made-up times: January is final at the start of March 3, 30 days after February begins.
    rows = [
        ("2023-01-31 23:59:59.999999", "2023-03-02 23:59:59.999999"), ("2023-01-05 00:00:00", "2023-03-03 00:00:00"),
        ("2023-01-05 00:00:00.000001", "2023-01-05 00:00:00"), ("2023-01-05 00:00:00", "2023-01-05 00:00:00"), ("2025-01-01 00:00:00", "2023-01-06 00:00:00"),
    ]
    table = spark.createDataFrame(rows, "rated_at string, received_at string").selectExpr("1L AS user_id", "rated_at::timestamp AS rated_at", "received_at::timestamp AS received_at")
    table.coalesce(1).write.parquet(f"{scratch}/rating_arrivals.parquet")
    folder = _folder(spark)
    assert [(str(r.month), r.n) for r in run_monthly_counts(spark, table_source(scratch, "rating_arrivals"), folder).collect()] == [("2023-01-01", 2)]
    assert (spark.read.parquet(f"{folder}/late").count(), spark.read.parquet(f"{folder}/misdated").count()) == (1, 2)


def test_streams_read_files_added_to_a_table(spark, data_dir, scratch):
    table = f"{scratch}/text_lines.parquet"
    os.makedirs(table)
    shutil.copy(f"{data_dir}/sf0.001/text_lines.parquet", f"{table}/part-0.parquet")
    first = {r.word: r.n for r in streaming_word_count(spark, scratch).collect()}
    shutil.copy(f"{data_dir}/sf0.001/text_lines.parquet", f"{table}/part-1.parquet")
    assert {r.word: r.n for r in streaming_word_count(spark, scratch).collect()} == {word: 2 * n for word, n in first.items()}

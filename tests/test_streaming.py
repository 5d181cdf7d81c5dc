"""Streams resume from their checkpoint and end equal to the batch result."""

from __future__ import annotations

import os
import re

from tallyframe.operators.words import word_count
from tallyframe.plans import trips
from tallyframe.streaming import (
    latest_values,
    run_stream,
    snapshot_folder,
    stream_folders,
    trip_totals_stream,
    word_count_stream,
)
from tests.compare import assert_same_rows


def _write_parts(df, folder, parts, start=0):
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch-{start + i:03d}"))


def test_word_count_stream_resumes_without_loss_or_double_counting(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    checkpoint, published = stream_folders(spark, "test_word_count", source)
    _write_parts(first, source, 2)
    # Files land in subfolders; the stream reads them through a recursive pattern.
    run_stream(spark, source + "/*", word_count_stream, checkpoint, published, max_files_per_trigger=1)
    _write_parts(second, source, 2, start=2)
    run_stream(spark, source + "/*", word_count_stream, checkpoint, published, max_files_per_trigger=1)
    run_stream(spark, source + "/*", word_count_stream, checkpoint, published)
    got = latest_values(spark, published, ["word"], ["n"], "word string, n bigint").collect()
    assert_same_rows(got, word_count(lines, "line").collect())


def test_trip_totals_stream_counts_late_reports(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet")
    source = os.path.join(scratch, "source")
    _write_parts(table.orderBy("reported_at"), source, 3)
    checkpoint, published = stream_folders(spark, "test_trip_totals", source)
    run_stream(spark, source + "/*", trip_totals_stream, checkpoint, published, max_files_per_trigger=1)
    got = latest_values(
        spark, published, ["base", "weekday"], ["trips", "vehicles"],
        "base string, weekday string, trips bigint, vehicles bigint",
    ).collect()
    assert_same_rows(got, trips.weekday_totals(trips.lenient_weekdays(table)).collect())


def test_snapshots_bound_the_read_and_keep_the_result(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet")
    first, second = lines.randomSplit([0.8, 0.2], seed=5)
    source = os.path.join(scratch, "source")
    checkpoint, published = stream_folders(spark, "test_snapshots", source)
    _write_parts(first, source, 8)
    run_stream(spark, source + "/*", word_count_stream, checkpoint, published,
               max_files_per_trigger=1, keys=["word"], snapshot_every=3)
    snapshots = snapshot_folder(published)
    assert sorted(os.listdir(snapshots)) == ["upto=2", "upto=5"]
    current = latest_values(spark, published, ["word"], ["n"], "word string, n bigint")
    assert_same_rows(current.collect(), word_count(first, "line").collect())
    # The read starts from the newest snapshot and prunes the older batch folders.
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+\), \(batch_id#\d+ > 5\)\]", plan)
    _write_parts(second, source, 2, start=8)
    run_stream(spark, source + "/*", word_count_stream, checkpoint, published,
               max_files_per_trigger=1, keys=["word"], snapshot_every=3)
    assert sorted(os.listdir(snapshots)) == ["upto=2", "upto=5", "upto=8"]
    got = latest_values(spark, published, ["word"], ["n"], "word string, n bigint").collect()
    assert_same_rows(got, word_count(lines, "line").collect())
    # Snapshot 8 alone equals the counts over the first nine files.
    at_eight = spark.read.parquet(f"{snapshots}/upto=8").drop("batch_id")
    nine = spark.read.parquet(*[os.path.join(source, f"batch-{i:03d}") for i in range(9)])
    assert_same_rows(at_eight.collect(), word_count(nine, "line").collect())

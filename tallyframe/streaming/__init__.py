"""Incrementally maintained counts and totals over appended Parquet files.

Each stream keeps its progress and aggregation state in a checkpoint folder, so a stopped
stream resumes where it left off without losing or double-counting input. After every
micro-batch the updated groups are published as ``<published>/batch_id=<n>``; each batch
overwrites its own folder, so a replayed batch publishes the same rows again. The current
result is, per key, the row of the latest batch that updated it. Every few batches a
snapshot of that result is written beside the batches, so reading it never groups more
than one snapshot and a few batch folders, however long the stream has run.
"""

from tallyframe.streaming.counts import (
    latest_values,
    movie_rating_means_stream,
    run_stream,
    snapshot_folder,
    stream_folders,
    streaming_movie_rating_means,
    streaming_weekday_trip_totals,
    streaming_word_count,
    table_source,
    trip_totals_stream,
    word_count_stream,
)
from tallyframe.streaming.monthly import STREAMING_MONTHLY_RATING_COUNTS_SQL, run_monthly_counts, streaming_monthly_rating_counts

__all__ = [
    "STREAMING_MONTHLY_RATING_COUNTS_SQL",
    "latest_values",
    "movie_rating_means_stream",
    "run_monthly_counts",
    "run_stream",
    "snapshot_folder",
    "stream_folders",
    "streaming_monthly_rating_counts",
    "streaming_movie_rating_means",
    "streaming_weekday_trip_totals",
    "streaming_word_count",
    "table_source",
    "trip_totals_stream",
    "word_count_stream",
]

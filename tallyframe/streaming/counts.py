"""Streaming word counts, weekday trip totals and film rating means.

No watermark is set: late rows count like any other, and state holds one row per key
(word, base and weekday, or film), which the key space bounds. For very many keys,
configure the RocksDB state store provider.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.words import word_count
from tallyframe.plans.trips import lenient_weekdays, weekday_totals
from tallyframe.session import checkpoint_root


# Version of the streams' logic. State kept by one version cannot be resumed by code that
# computes something else, so a change of meaning takes new checkpoint folders.
LOGIC_VERSION = 3
# Files taken per micro-batch, so a large backlog is processed in bounded batches.
DEFAULT_FILES_PER_BATCH = 1000
# Every this many micro-batches the latest value per key is written as a snapshot, so the
# current result is read from one snapshot and fewer than this many batch folders.
SNAPSHOT_EVERY = 10


def stream_folders(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint, published) folders of stream ``name`` over ``source``, under the shared checkpoint root."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/streams/{name}-v{LOGIC_VERSION}-{key}"
    return f"{base}/checkpoint", f"{base}/published"


def snapshot_folder(published: str) -> str:
    """Where snapshots of the published updates go: ``<published>-snapshots/upto=<batch id>``."""
    return f"{published.rstrip('/')}-snapshots"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of its latest update and that update's batch id."""
    latest = [F.max_by(v, "batch_id").alias(v) for v in values]
    return updates.groupBy(*keys).agg(*latest, F.max("batch_id").alias("batch_id"))


def _latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The batch id of the newest snapshot, from the folder listing alone (no data read)."""
    found = _read_or_none(spark, snapshots)
    if found is None:
        return None
    ids = [int(m.group(1)) for path in found.inputFiles() if (m := re.search(r"/upto=([0-9]+)/", path))]
    return max(ids) if ids else None


def _publisher(published: str, keys: Sequence[str], snapshot_every: int) -> Callable[[DataFrame, int], None]:
    snapshots = snapshot_folder(published)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{published}/batch_id={batch_id}")
        if not keys or (batch_id + 1) % snapshot_every:
            return
        # The previous snapshot plus the batches since; without it, every batch so far. A
        # replayed batch rewrites the same snapshot.
        spark = batch.sparkSession
        values = [c for c in batch.columns if c not in keys]
        updates = spark.read.parquet(published).filter(F.col("batch_id") <= batch_id)
        previous = _read_or_none(spark, f"{snapshots}/upto={batch_id - snapshot_every}")
        if previous is not None:
            recent = updates.filter(F.col("batch_id") > batch_id - snapshot_every)
            updates = previous.unionByName(recent.select(*previous.columns))
        _latest_per_key(updates, keys, values).write.mode("overwrite").parquet(f"{snapshots}/upto={batch_id}")

    return publish


def table_source(root: str, name: str) -> str:
    """The source of a stream over one table, stored as a single file or as a folder of part files.

    A pattern that only the table's own name fits: a stream takes a plain path for a folder.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A stream of the rows of Parquet files in ``source``, at most so many files in a micro-batch."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(
    spark: SparkSession,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    published: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
    keys: Sequence[str] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Process every Parquet file now in ``source`` (resuming from ``checkpoint``) and stop.

    ``source`` is a folder, a pattern or a :func:`table_source`. ``build`` turns the stream of source rows into a grouped aggregate; its updated
    groups are published after each micro-batch. With the aggregate's ``keys`` given, a
    snapshot of the latest value per key is also written every ``snapshot_every`` batches.
    """
    query = (
        build(read_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(published, list(keys), snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_values(spark: SparkSession, published: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Per key, the values published by the latest batch that updated it.

    Reads the newest snapshot and only the batch folders after it (a partition filter on
    ``batch_id``), or every batch when there is no snapshot yet.
    """
    updates = _read_or_none(spark, published)
    if updates is None:
        return spark.createDataFrame([], schema)
    upto = _latest_snapshot(spark, snapshot_folder(published))
    if upto is not None:
        base = spark.read.parquet(f"{snapshot_folder(published)}/upto={upto}")
        updates = base.unionByName(updates.filter(F.col("batch_id") > upto).select(*base.columns))
    return updates.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


# --- the streams -----------------------------------------------------------------------------


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``word, n`` over a stream of text lines."""
    return word_count(lines, "line")


def trip_totals_stream(trips: DataFrame) -> DataFrame:
    """Running lenient ``base, weekday, trips, vehicles`` over a stream of trip reports."""
    return weekday_totals(lenient_weekdays(trips))


def movie_rating_means_stream(ratings: DataFrame) -> DataFrame:
    """Running ``movie_id, n, total`` of non-null ratings over a stream of rating events."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over ``text_lines`` kept up to date as files arrive; returns the current counts."""
    source = table_source(root, "text_lines")
    checkpoint, published = stream_folders(spark, "word_count", source)
    run_stream(spark, source, word_count_stream, checkpoint, published, keys=["word"])
    return latest_values(spark, published, ["word"], ["n"], "word string, n bigint")


def streaming_weekday_trip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lenient weekday trip totals over ``trips`` kept up to date; late reports still count."""
    source = table_source(root, "trips")
    checkpoint, published = stream_folders(spark, "weekday_trip_totals", source)
    run_stream(spark, source, trip_totals_stream, checkpoint, published, keys=["base", "weekday"])
    return latest_values(
        spark, published, ["base", "weekday"], ["trips", "vehicles"],
        "base string, weekday string, trips bigint, vehicles bigint",
    )


def streaming_movie_rating_means(spark: SparkSession, root: str) -> DataFrame:
    """Running rating count and mean per film id over ``ratings``."""
    source = table_source(root, "ratings")
    checkpoint, published = stream_folders(spark, "movie_rating_means", source)
    run_stream(spark, source, movie_rating_means_stream, checkpoint, published, keys=["movie_id"])
    state = latest_values(spark, published, ["movie_id"], ["n", "total"], "movie_id bigint, n bigint, total double")
    return state.select("movie_id", "n", (F.col("total") / F.col("n")).alias("average"))

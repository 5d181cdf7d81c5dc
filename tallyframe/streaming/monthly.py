"""Ratings per month, published once a month can no longer change.

Every rating carries the time it was given and the time it came in. A month is final 30 days after
it ends, by the clock of arrivals. Ratings that come in later, and ratings dated after their own
arrival, are written to outputs of their own and counted nowhere.

A rating is judged by its own two times, never by what was read before it. The result is therefore
the same for any order and size of batches. The checkpoint folder holds the stream's progress,
the counts of every micro-batch, the ratings set aside and the published months:

``counts/batch_id=<n>``, ``late/batch_id=<n>``, ``misdated/batch_id=<n>``, ``months/upto=<n>``, ``corrected/upto=<n>``
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.streaming.counts import DEFAULT_FILES_PER_BATCH, read_stream, stream_folders, table_source

FINAL_AFTER_DAYS = 30
DAY_MICROS = 86_400_000_000


def month_of(time: Column) -> Column:
    """The first day of the UTC month, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / DAY_MICROS).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")


def final_micros(month: Column) -> Column:
    """When a month is final, in microseconds since 1970."""
    return F.unix_date(F.date_add(F.add_months(month, 1), FINAL_AFTER_DAYS)).cast("long") * DAY_MICROS


def judged(ratings: DataFrame) -> DataFrame:
    """``ratings`` with their ``month`` and ``set_aside``: 'misdated', 'late' or null for those that count."""
    misdated = F.col("rated_at") > F.col("received_at")
    late = F.unix_micros("received_at") >= final_micros(F.col("month"))
    return ratings.withColumn("month", month_of(F.col("rated_at"))).withColumn("set_aside", F.when(misdated, "misdated").when(late, "late"))


def _save_batch(folder: str):
    def save(batch: DataFrame, batch_id: int) -> None:
        rows = judged(batch)
        for kind in ("late", "misdated"):
            rows.where(F.col("set_aside") == kind).select(batch.columns).write.mode("overwrite").parquet(f"{folder}/{kind}/batch_id={batch_id}")
        counts = rows.groupBy("month").agg(F.count_if(F.col("set_aside").isNull()).alias("n"), F.max(F.unix_micros("received_at")).alias("latest"))
        counts.write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")

    return save


def final_months(spark: SparkSession, folder: str) -> DataFrame:
    """``month, n`` of every month that is final by the latest arrival, from the counts of all batches."""
    counts = spark.read.parquet(f"{folder}/counts")
    latest = counts.agg(F.max("latest")).first()[0]
    totals = counts.groupBy("month").agg(F.sum("n").alias("n")).where("n > 0")
    return totals.where(final_micros(F.col("month")) <= F.lit(latest).cast("long")).select("month", "n")


def publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the months that have become final since the last call, and return all that are final.

    A delivery may bring ratings of a published month that had come in before it was final. The
    published count stays; the month's new count is written to ``corrected``.
    """
    upto = spark.read.parquet(f"{folder}/counts").agg(F.max("batch_id")).first()[0]
    months = final_months(spark, folder)
    try:
        published = spark.read.parquet(f"{folder}/months").where(F.col("upto") < upto).select("month", F.col("n").alias("published"))
    except AnalysisException:  # nothing is published yet
        published = spark.createDataFrame([], "month date, published long")
    known = months.join(published, "month", "left")
    new, corrected = F.col("published").isNull(), F.col("published") != F.col("n")
    known.where(new).select("month", "n").write.mode("overwrite").parquet(f"{folder}/months/upto={upto}")
    known.where(corrected).write.mode("overwrite").parquet(f"{folder}/corrected/upto={upto}")
    return months


def run_monthly_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Count every rating now in ``source``, go on where the last run stopped, and publish what is final.

    Months are published after the last micro-batch, so a batch read early never closes a month
    whose ratings lie in files still to be read.
    """
    stream = read_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(_save_batch(folder))
    stream.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    try:
        return publish(spark, folder)
    except AnalysisException:  # no batch has come in
        return spark.createDataFrame([], "month date, n long")


def streaming_monthly_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per month over ``rating_arrivals``, for the months that are final."""
    source = table_source(root, "rating_arrivals")
    folder, _ = stream_folders(spark, "monthly_rating_counts", source)
    return run_monthly_counts(spark, source, folder)


STREAMING_MONTHLY_RATING_COUNTS_SQL = """
WITH judged AS (
  SELECT date_trunc('month', rated_at)::DATE AS month, rated_at, received_at FROM rating_arrivals
), counted AS (
  SELECT month, count(*) AS n FROM judged
  WHERE rated_at <= received_at AND received_at < month + INTERVAL 1 MONTH + INTERVAL 30 DAY
  GROUP BY month
)
SELECT month, n FROM counted WHERE month + INTERVAL 1 MONTH + INTERVAL 30 DAY <= (SELECT max(received_at) FROM rating_arrivals)
"""

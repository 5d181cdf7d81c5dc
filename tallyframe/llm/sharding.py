"""Assigns records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key, and the highest score wins. A new shard
can therefore only take records to itself, and raising a shard's weight only moves records
towards it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """The score of one shard for a key: -weight / ln(u), with u uniform in (0, 1) from a hash of both."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.lit(float(weight)) / F.log(uniform)


def rendezvous_winner(key: Column, weights: Mapping[int, float]) -> Column:
    """The best (score, shard) for ``key`` among the shards that ``weights`` names. A null key has one, too."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = [F.struct(shard_score(key, k, w).alias("score"), F.lit(k).alias("shard")) for k, w in weights.items()]
    return F.array_max(F.array(*scores))


def slots_in_shards(rows: DataFrame, shard: str = "shard", order: str = "doc_id") -> DataFrame:
    """``rows`` with a ``slot`` counted from 0 without gaps in each shard.

    Rows are numbered within their shard and input partition, after the rows of earlier
    partitions. No task orders a whole shard, and a key that fills a shard by itself is
    still spread over the partitions it came from. ``rows`` is stored first, since slots
    depend on the partitions.
    """
    from pyspark.sql import Window

    parts = stored(rows.withColumn("slot_part", F.spark_partition_id()), "shard-rows")
    before = Window.partitionBy(shard).orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(shard, "slot_part").agg(F.count("*").alias("slot_rows"))
    starts = starts.select(shard, "slot_part", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("slot_start"))
    within = F.row_number().over(Window.partitionBy(shard, "slot_part").orderBy(order)) - 1
    numbered = parts.withColumn("slot_within", within).join(starts, [shard, "slot_part"])
    return numbered.withColumn("slot", F.col("slot_start") + F.col("slot_within")).drop("slot_part", "slot_start", "slot_within")


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard and slot of each document by its ``doc_id``, and its shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's frame; a null text counts as
    empty. Rows that share a ``doc_id``, and all rows without one, share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_winner(F.col("doc_id"), {k: 1.0 for k in range(shards)}).alias("best"),
    )
    grown = F.greatest("best", rendezvous_winner(F.col("doc_id"), {shards: 1.0}))
    rows = rows.select("doc_id", "size", "text_crc32", "law", F.col("best.shard").alias("shard"), grown["shard"].alias("grown_shard"))
    return slots_in_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place among 40 output shards, and where it would go with 41, to plan a resize."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Parquet tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of tables; filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

"""Folders of text files as DataFrames of lines.

``read_lines`` gives one row per stored line with the file's path (relative to the folder
read), its base name and the 1-based line position. Positions are computed without moving
whole files anywhere: each file split is numbered locally, and a small per-split table of
line counts supplies the offset of every split within its file.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import file_name_of
from tallyframe.operators.relational import join_dimension, matched_split

_URI_SCHEME = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?"


def _root_path_part(root: str) -> str:
    """The path component of a folder location, made absolute for local paths."""
    match = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)?$", root)
    if match:
        return (match.group(1) or "/").rstrip("/")
    if root.startswith("file:"):
        return root[len("file:"):].rstrip("/")
    return os.path.abspath(root).rstrip("/")


def read_lines(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Every line of every file below ``root``: ``path, file_name, line_no, value``.

    ``root`` is a folder, one file or a glob pattern. With ``names``, only files with one of
    these base names are opened. It is an error when no file matches.

    Lines are split on ``\\n`` only, so other control characters stay in the text, and
    empty lines are kept. ``path`` is relative to the folder ``root`` or to the part of a
    pattern before its first wildcard; a single file's ``path`` is its name.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if names:
        reader = reader.option("pathGlobFilter", "{" + ",".join(names) + "}")
    raw = reader.text(root)
    if not raw.inputFiles():
        raise FileNotFoundError(f"no input file in {root}" + (f" is named {' or '.join(names)}" if names else ""))
    scanned = raw.select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    # One row per file split: where its numbering starts and how many lines it holds.
    splits = scanned.groupBy("_file", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    folder = re.split(r"[*?\[{]", _root_path_part(root))[0]
    folder = folder if folder == _root_path_part(root) else folder.rpartition("/")[0]
    # File paths are percent-encoded; a plus sign in them is a plus sign.
    whole = F.regexp_replace(F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B"))), _URI_SCHEME, "")
    inside = F.startswith(whole, F.lit(folder + "/"))
    relative = F.when(inside, F.substring(whole, len(folder) + 2, 1 << 30)).when(whole == folder, F.col("file_name")).otherwise(whole)
    # One row per file split: broadcast when proven small, otherwise a shuffle on the split
    # key, which keeps every split's lines together in one task.
    offsets = join_dimension(scanned, splits.select("_file", "_block", "_first", "_offset"), ["_file", "_block"], "left")
    return (
        offsets
        .select(
            relative.alias("path"),
            "file_name",
            matched_split("_offset", F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
            "value",
        )
    )


def lines_of_files(lines: DataFrame, *names: str, path: str = "path") -> DataFrame:
    """Lines whose file base name (the part after the last '/') is one of ``names``."""
    return lines.filter(file_name_of(path).isin(list(names)))


def route_by_name(lines: DataFrame, contains: str, path: str = "path") -> tuple[DataFrame, DataFrame]:
    """Split lines into (files whose base name contains ``contains``, every other file)."""
    hit: Column = file_name_of(path).contains(contains)
    return lines.filter(hit), lines.filter(~hit)

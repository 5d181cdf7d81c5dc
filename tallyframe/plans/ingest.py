"""Takes in a whole delivery of landed files: typed tables, rejected lines and an account of every line.

The output folder holds ``accepted/<kind>``, one typed Parquet table per file kind with the line's
``path`` and ``line_no``, and ``rejected`` with ``kind``, ``path``, ``line_no`` and the line's text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import file_name_of
from tallyframe.operators.aggregates import bag_difference
from tallyframe.plans.landed import landed_lines
from tallyframe.session import run_folder
from tallyframe.sources.delimited import Field, typed_lines
from tallyframe.sources.text import lines_of_files, read_lines


@dataclass(frozen=True)
class Layout:
    """How the lines of a file kind are split and typed; at least ``needed`` pieces must be there."""

    sep: str
    dialect: str
    needed: int
    fields: tuple[Field, ...]


def _number(name: str, kind: str = "int") -> Field:
    return Field(name, kind, strip=True)


CELLS = Layout(",", "fields", 4, (Field("matrix"), Field("row_idx", "int"), Field("col_idx", "int"), Field("value", "int")))
LAYOUTS = {
    "movies.dat": Layout("::", "fields", 2, (Field("movie_id", strip=True), Field("title"), Field("genres", strip=True))),
    "ratings.dat": Layout("::", "fields", 3, (Field("user_id"), Field("movie_id"), Field("rating", "double"), Field("rated_seconds", "bigint"))),
    "relation_a": Layout("|", "tokens", 3, (_number("product_id", "bigint"), _number("price"), Field("code", strip=True))),
    "relation_b": Layout("|", "tokens", 2, (Field("code", strip=True), Field("description", strip=True))),
    "employees.txt": Layout("|", "tokens", 4, (_number("emp_id", "bigint"), Field("dept_id"), _number("salary"), Field("emp_info"))),
    "trips.csv": Layout(",", "tokens", 4, (Field("base", strip=True), Field("trip_date", strip=True), _number("vehicles"), _number("trips"))),
    "matrix_a.csv": CELLS,
    "matrix_b.csv": CELLS,
}


def judged_lines(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """The accepted lines of a file kind as typed rows, and its rejected lines."""
    layout = LAYOUTS[kind]
    return typed_lines(lines_of_files(lines, kind), layout.fields, layout.sep, layout.dialect, min_fields=layout.needed)


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Save all lines of known files below ``output`` and return ``path, kind, lines, accepted, rejected`` per file.

    Each kind is read by itself, so of a folder of files only that kind's are opened at a time. The
    figures come from the written tables. If they don't add up to the lines read, the run fails.
    ``output`` must be new.
    """
    spark, kinds = lines.sparkSession, list(LAYOUTS)
    rejected = []
    for kind in kinds:
        good, bad = judged_lines(lines, kind)
        good.write.parquet(f"{output}/accepted/{kind}")
        rejected.append(bad.select(F.lit(kind).alias("kind"), "path", "line_no", "value"))
    whole = rejected[0]
    for part in rejected[1:]:
        whole = whole.unionByName(part)
    whole.write.parquet(f"{output}/rejected")

    count = lambda rows, column: rows.groupBy("path").agg(F.count(F.lit(1)).alias(column))
    accepted = spark.read.parquet(f"{output}/accepted/{kinds[0]}").select("path")
    for kind in kinds[1:]:
        accepted = accepted.unionByName(spark.read.parquet(f"{output}/accepted/{kind}").select("path"))
    report = count(lines_of_files(lines, *kinds), "lines")
    report = report.join(count(accepted, "accepted"), "path", "left").join(count(spark.read.parquet(f"{output}/rejected"), "rejected"), "path", "left")
    report = report.select("path", file_name_of("path").alias("kind"), "lines", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("accepted", "rejected"))).checkpoint()
    lost = report.where("accepted + rejected <> lines").first()
    if lost:
        raise RuntimeError(f"{lost['path']} has {lost['lines']} lines, but {lost['accepted']} were accepted and {lost['rejected']} rejected")
    return report


def ingest_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Take in the files of all known kinds below the folder ``source``."""
    return ingest_lines(read_lines(spark, source, *LAYOUTS), output)


def landed_folder_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Take in the table of landed lines into a fresh folder and account for every line per file."""
    return ingest_lines(landed_lines(spark, root), run_folder(spark, "ingest"))


def line_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``file_name, line, change``: the copies of each line that a later delivery has more (or fewer) per file name."""
    named = lambda lines: lines.select(file_name_of("path").alias("file_name"), F.col("value").alias("line"))
    return bag_difference(named(earlier), named(later), ["file_name", "line"])


def landed_folder_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the delivery ``clean_landed_lines`` adds to or removes from the files of ``landed_lines``."""
    return line_changes(landed_lines(spark, root), landed_lines(spark, root, "clean_landed_lines"))


LANDED_FOLDER_CHANGES_SQL = """
SELECT file_name, line, sum(copies)::BIGINT AS change FROM (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, line, -1 AS copies FROM landed_lines
  UNION ALL
  SELECT regexp_extract(path, '[^/]*$'), line, 1 FROM clean_landed_lines
) GROUP BY file_name, line HAVING sum(copies) <> 0
"""

"""Text sinks: one output line per row.

``replace=True`` replaces existing output; otherwise the write refuses to run when the
output folder exists. ``single_file`` is meant for small results such as a top-k list,
whose rows are already in one partition.

``complete_first=True`` computes the whole result into the session's checkpoint folder
before touching the output, so a job that fails on bad input leaves existing output as it
was; the result is then written from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tallyframe.session import checkpoint_root


def save_text(
    df: DataFrame,
    line: Column,
    path: str,
    *,
    replace: bool,
    single_file: bool = False,
    complete_first: bool = False,
) -> None:
    """Write the text column ``line`` of ``df`` as lines, keeping the row order of ``df``."""
    out = df.select(line.alias("value"))
    if complete_first:
        checkpoint_root(df.sparkSession)
        out = out.checkpoint(eager=True)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite" if replace else "errorifexists").text(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def write_outputs(parts: Mapping[str, DataFrame], line: Column, prefix: str, *, replace: bool) -> None:
    """Write several results to sibling folders ``prefix + suffix``, one per entry of ``parts``.

    Unless ``replace`` is set, nothing is written when one of the folders exists.
    """
    taken = [] if replace else [prefix + suffix for suffix, df in parts.items() if _exists(df.sparkSession, prefix + suffix)]
    if taken:
        raise FileExistsError(f"output exists: {', '.join(taken)}")
    for suffix, df in parts.items():
        save_text(df, line, prefix + suffix, replace=replace)

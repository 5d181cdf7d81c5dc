"""Column names that do not clash with those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_column(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

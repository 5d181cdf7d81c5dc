"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<root>/<name>.parquet`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(root)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{root}/{file}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=_key)


def assert_same_rows(spark_rows, duck_rows) -> None:
    ours, theirs = canonical(spark_rows), canonical(duck_rows)
    assert len(ours) == len(theirs), f"{len(ours)} rows against {len(theirs)}"
    for a, b in zip(ours, theirs):
        assert a == b, f"{a} != {b}"

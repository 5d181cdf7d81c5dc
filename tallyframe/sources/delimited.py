"""Typing delimited text lines by position.

Two dialects cover delimited files written by JVM programs:

* ``"tokens"``: split on the separator and drop every empty piece, so an empty field makes
  later fields shift left and extra fields are ignored;
* ``"fields"``: split on the separator keeping inner empty fields and dropping trailing ones.

A line is accepted when it has at least ``min_fields`` pieces and every numeric column's
piece is a plain decimal number that fits its type; other lines are set aside unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    java_fields,
    java_strip,
    nonempty_tokens,
    stripped_tokens,
)
from tallyframe.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyframe.sources.text import read_lines

_NUMERIC = {"int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}


@dataclass(frozen=True)
class Field:
    """One positional column: its name, Spark type (string, int, bigint or double) and whether
    its piece is stripped of characters up to U+0020 before use."""

    name: str
    type: str = "string"
    strip: bool = False


def split_line(value: Column, sep: str, dialect: str, strip_all: bool = False) -> Column:
    """The pieces of a line under ``dialect`` (``"tokens"`` or ``"fields"``)."""
    if dialect == "tokens":
        return stripped_tokens(value, sep) if strip_all else nonempty_tokens(value, sep)
    if dialect == "fields":
        pieces = java_fields(value, sep)
        return F.transform(pieces, java_strip) if strip_all else pieces
    raise ValueError(f"unknown dialect {dialect!r}")


def _piece(pieces: Column, i: int, field: Field) -> Column:
    piece = F.get(pieces, i)
    return java_strip(piece) if field.strip else piece


def _readable(piece: Column, field: Field) -> Column:
    pattern = _NUMERIC.get(field.type)
    if pattern is None:
        return F.lit(True)
    return F.coalesce(piece.rlike(pattern) & piece.try_cast(field.type).isNotNull(), F.lit(False))


def _typed(piece: Column, field: Field) -> Column:
    return piece if field.type == "string" else piece.try_cast(field.type)


def typed_lines(
    lines: DataFrame,
    fields: Sequence[Field | None],
    sep: str,
    dialect: str = "tokens",
    strip_all: bool = False,
    min_fields: int | None = None,
    keep: Sequence[str] = ("path", "line_no"),
    value: str = "value",
) -> tuple[DataFrame, DataFrame]:
    """(typed rows, set-aside lines) from a DataFrame of lines.

    ``fields`` names the pieces by position; ``None`` skips a position. Numeric fields
    must hold a plain decimal number of their type (a piece beyond the line is NULL and
    only allowed when ``min_fields`` does not require it). ``min_fields`` defaults to the
    number of positions given.
    """
    pieces = split_line(F.col(value), sep, dialect, strip_all)
    needed = len(fields) if min_fields is None else min_fields
    named = [(i, f) for i, f in enumerate(fields) if f is not None]
    ok = F.size(pieces) >= needed
    for i, f in named:
        if f.type in _NUMERIC and i < needed:
            ok = ok & _readable(_piece(pieces, i, f), f)
    flagged = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.filter(F.col("_ok")).select(*keep, *[_typed(_piece(pieces, i, f), f).alias(f.name) for i, f in named])
    bad = flagged.filter(~F.col("_ok")).select(*keep, value)
    return good, bad


def read_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field | None],
    sep: str,
    dialect: str = "tokens",
    strip_all: bool = False,
    min_fields: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and set-aside lines of every text file below ``path``."""
    return typed_lines(read_lines(spark, path), fields, sep, dialect, strip_all, min_fields)


def ragged_pairs(lines: DataFrame, sep: str, key_index: int = 3, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., key, last`` from variable-width lines: the ``key_index``-th (0-based) non-empty
    token ('' when absent) and the last non-empty token (NULL when there is none)."""
    pieces = nonempty_tokens(F.col(value), sep)
    return lines.select(
        *keep,
        F.coalesce(F.get(pieces, key_index), F.lit("")).alias("key"),
        F.get(pieces, F.size(pieces) - 1).alias("last"),
    )

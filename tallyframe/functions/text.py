"""Splitting, trimming and number-recognition expressions for delimited text.

Two splitting dialects occur in delimited files produced by JVM programs:

* *fields* (``String.split``): every separator cuts, inner empty fields keep their
  position, trailing empty fields are removed, and an empty line is one empty field;
* *tokens* (``StringTokenizer``): every empty piece vanishes, so later pieces shift left.

Both are expressed with Spark's ``split`` plus array functions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM-style trim: every code point from U+0000 to U+0020.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))

# An optional sign, digits, and an optional point followed by digits.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# An optional sign followed by digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_strip(c: Column | str) -> Column:
    """Remove every character up to U+0020 (tabs and control characters too) from both ends."""
    return F.btrim(_col(c), F.lit(JAVA_WHITESPACE))


def java_fields(c: Column | str, sep: str) -> Column:
    """Split like ``String.split(sep)``: inner empties kept, trailing empties removed.

    ``''`` gives ``['']``, ``'a:::'`` split on ``'::'`` gives ``['a', ':']`` and a text made
    only of separators gives an empty array.
    """
    s = _col(c)
    if sep == " ":
        # Trailing spaces only ever produce trailing empty fields, so strip them first.
        trimmed = F.rtrim(s)
        return (
            F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " "))
        )
    parts = F.split(s, re.escape(sep))
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def nonempty_tokens(c: Column | str, sep: str) -> Column:
    """Split on ``sep`` and drop every empty piece (``StringTokenizer`` semantics)."""
    return F.array_remove(F.split(_col(c), re.escape(sep)), "")


def stripped_tokens(c: Column | str, sep: str) -> Column:
    """Non-empty tokens, each then stripped with :func:`java_strip` (blank tokens become '')."""
    return F.transform(nonempty_tokens(c, sep), java_strip)


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-3``, ``4.5`` or ``+0.25``."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer(c: Column | str, type_name: str = "int") -> Column:
    """True when the text is a decimal integer that fits ``type_name`` (``int`` or ``bigint``)."""
    s = _col(c)
    return s.rlike(INTEGER_PATTERN) & s.try_cast(type_name).isNotNull()


def integer_or_null(c: Column | str, type_name: str = "int") -> Column:
    """The integer value of an exact decimal-integer text, else NULL (no implicit trimming)."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))


def decimal_or_null(c: Column | str) -> Column:
    """The double value of a plain decimal text, else NULL."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)

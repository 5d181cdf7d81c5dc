"""Rendering typed columns as delimited output text.

NULL renders as the empty string (``concat_ws`` alone would drop the value *and* its
separator). Doubles render the JVM way: ``4.0`` and ``4.333333333333333``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def render_line(*cols: Column | str, sep: str = "\t") -> Column:
    """Join columns with ``sep``, NULL as empty."""
    return F.concat_ws(sep, *[_text(c) for c in cols])


def render_tuple(*cols: Column | str) -> Column:
    """``(a,b,...)`` with NULL as empty, the layout of a key-value pair printed by a JVM."""
    return F.concat(F.lit("("), render_line(*cols, sep=","), F.lit(")"))

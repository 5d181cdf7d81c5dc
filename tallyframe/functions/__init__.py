"""Column expressions used throughout the library; all are native Spark expressions."""

from tallyframe.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_or_null,
    integer_or_null,
    is_decimal,
    is_integer,
    java_fields,
    java_strip,
    nonempty_tokens,
    stripped_tokens,
    file_name_of,
)
from tallyframe.functions.dates import (
    WEEKDAY_LABELS,
    lenient_date,
    strict_date,
    utc_day,
    weekday_label,
)
from tallyframe.functions.render import render_line, render_tuple

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "WEEKDAY_LABELS",
    "decimal_or_null",
    "file_name_of",
    "integer_or_null",
    "is_decimal",
    "is_integer",
    "java_fields",
    "java_strip",
    "lenient_date",
    "nonempty_tokens",
    "render_line",
    "render_tuple",
    "strict_date",
    "stripped_tokens",
    "utc_day",
    "weekday_label",
]

"""Builders of DuckDB expressions used by the DuckDB SQL that tests compare queries with.

They state the same reading rules as :mod:`tallyframe.functions` in DuckDB's dialect, so
each query can be checked against an independent engine over the same tables.
"""

from __future__ import annotations

# Weekday labels indexed by ISO day of week (1 = Monday).
WEEKDAY_LIST = "['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN']"
INTEGER_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def java_trim(x: str) -> str:
    """Strip every character up to U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def tokens(x: str, sep: str) -> str:
    """Split on ``sep`` and drop empty pieces."""
    return f"list_filter(string_split({x}, '{sep}'), lambda t: t <> '')"


def stripped_tokens(x: str, sep: str) -> str:
    """Non-empty pieces, each stripped."""
    return f"list_transform({tokens(x, sep)}, lambda t: {java_trim('t')})"


def fields(x: str, sep: str) -> str:
    """Split on ``sep`` keeping inner empty fields and dropping trailing ones; '' gives ['']."""
    parts = f"string_split({x}, '{sep}')"
    last = f"(len({parts}) + 1 - list_position(list_reverse(list_transform({parts}, lambda t: t <> '')), true))"
    return f"(CASE WHEN {x} = '' THEN [''] ELSE {parts}[1:coalesce({last}, 0)] END)"


def words(x: str) -> str:
    """Pieces between single spaces: trailing spaces give nothing, '' gives ['']."""
    return (
        f"(CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, ' '), ' ') END)"
    )


def integer_or_null(x: str, type_name: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, {INTEGER_RE}) THEN try_cast({x} AS {type_name}) END)"


def is_decimal(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, {DECIMAL_RE}), false)"


def rolled_date(m: str, d: str, y: str) -> str:
    """Day d-1 after the first of the month m-1 months after January of year y."""
    return (
        f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN -119988 AND 119988 AND {d} BETWEEN -3659634 AND 3659634 "
        f"THEN CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE) END)"
    )


def weekday(day: str) -> str:
    return f"coalesce({WEEKDAY_LIST}[isodow({day})], '')"


def file_name(path: str = "path") -> str:
    return f"regexp_extract({path}, '[^/]*$')"

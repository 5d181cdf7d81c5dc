"""Calendar dates from typed text, and weekday labels.

Dates are read as month/day/year with the year taken literally (``23`` is the year 23)
in Spark's proleptic Gregorian calendar, so results never depend on the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import INTEGER_PATTERN, java_strip, nonempty_tokens

# Weekday labels, Monday first; Thursday is spelt THR.
WEEKDAY_LABELS = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

_MAX_YEAR = 9999
_MAX_MONTH_OFFSET = 12 * _MAX_YEAR
_MAX_DAY_OFFSET = 366 * _MAX_YEAR
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_label(day: Column | str) -> Column:
    """``MON`` .. ``SUN`` for a date, ``''`` when the date is NULL."""
    d = _col(day)
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    # The NULL case is decided before indexing: element_at on a literal array with a NULL
    # index does not reliably give NULL.
    return F.when(d.isNull(), F.lit("")).otherwise(F.element_at(labels, F.weekday(d) + 1))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _rolled_date(month: Column, day: Column, year: Column) -> Column:
    """Day ``day-1`` after the first of the month ``month-1`` months after January of ``year``.

    NULL when a part is NULL or outside the range Spark dates can represent.
    """
    in_range = (
        year.between(1, _MAX_YEAR)
        & month.between(-_MAX_MONTH_OFFSET, _MAX_MONTH_OFFSET)
        & day.between(-_MAX_DAY_OFFSET, _MAX_DAY_OFFSET)
    )
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(in_range, F.date_add(F.add_months(first_of_year, month - 1), day - 1))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), 0)


def strict_date(text: Column | str) -> Column:
    """Strict month/day/year reading; NULL unless the text names a real day.

    The text is stripped, split on '/' with empty pieces dropped, and pieces 1 to 3 (each
    stripped) must be decimal integers giving month, day and literal year. The pieces and
    the candidate day are bound once, so the expression stays small when the optimizer
    copies it into filters.
    """

    def from_pieces(pieces: Column) -> Column:
        parts = [java_strip(F.get(pieces, i)) for i in range(3)]
        numbers = F.array(*[F.when(p.rlike(INTEGER_PATTERN), p.try_cast("int")) for p in parts])

        def from_numbers(v: Column) -> Column:
            month, day, year = F.get(v, 0), F.get(v, 1), F.get(v, 2)

            def check(candidate: Column) -> Column:
                real = (
                    month.between(1, 12)
                    & day.between(1, 31)
                    & (F.month(candidate) == month)
                    & (F.dayofmonth(candidate) == day)
                )
                return F.when(real, candidate)

            return _bind(_rolled_date(month, day, year), check)

        return _bind(numbers, from_numbers)

    return _bind(nonempty_tokens(java_strip(_col(text)), "/"), from_pieces)


def lenient_date(text: Column | str) -> Column:
    """Lenient month/day/year reading of untrimmed text that starts ``digits/digits/digits``.

    Out-of-range parts roll over (``2/30/2023`` is 2 March, ``13/1/2023`` is 1 January 2024)
    and trailing text is ignored. Text not starting that way gives NULL.
    """
    s = _col(text)
    pattern = r"^([0-9]+)/([0-9]+)/([0-9]+)"
    numbers = F.array(*[F.regexp_extract(s, pattern, i).try_cast("int") for i in (1, 2, 3)])
    rolled = _bind(numbers, lambda v: _rolled_date(F.get(v, 0), F.get(v, 1), F.get(v, 2)))
    return F.when(s.rlike(pattern), rolled)


def with_strict_date(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus column ``out``: :func:`strict_date` of column ``text``."""
    return df.withColumn(out, strict_date(text))

"""Ride-hailing trip reports: calendar dates from typed text, weekday totals per base.

Table ``trips(base, trip_date, vehicles, trips, reported_at)``. ``trip_date`` is text as
typed (``M/D/YYYY``, padded or not) and may be dirty. Two readings exist:

* strict: stripped text, '/'-separated pieces, a real Gregorian day or nothing;
* lenient: leading ``digits/digits/digits`` of the untrimmed text, parts rolling over.

One base can hold over 40% of the reports; totals are partial aggregates, so that costs
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import lenient_date, utc_day, weekday_label, with_strict_date
from tallyframe.functions.text import java_strip
from tallyframe.operators.aggregates import measure_totals
from tallyframe.operators.validation import require
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.tables import read_table

TOTAL_COLUMNS = ["base", "weekday", "trips", "vehicles"]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def with_strict_day(trips: DataFrame) -> DataFrame:
    """Adds ``trip_day``: the strictly read date, NULL when the text names no real day."""
    return with_strict_date(trips, "trip_date", "trip_day")


def strict_weekdays(trips: DataFrame) -> DataFrame:
    """Reports with a real date: ``base`` stripped, ``trip_day``, ``weekday`` and stored measures."""
    dated = with_strict_day(trips).filter(F.col("trip_day").isNotNull())
    return dated.select(
        java_strip("base").alias("base"),
        "trip_day",
        weekday_label("trip_day").alias("weekday"),
        "vehicles",
        "trips",
        "reported_at",
    )


def date_rejects(trips: DataFrame) -> DataFrame:
    """Reports whose date the strict reading cannot accept, stored columns unchanged."""
    columns = trips.columns
    return with_strict_day(trips).filter(F.col("trip_day").isNull()).select(*columns)


def lenient_weekdays(trips: DataFrame) -> DataFrame:
    """Every report with ``trip_day`` read leniently and ``weekday`` ('' without a date)."""
    day = lenient_date("trip_date")
    return trips.select("base", "trip_date", day.alias("trip_day"), "vehicles", "trips").select(
        "base", "trip_date", "trip_day", weekday_label("trip_day").alias("weekday"), "vehicles", "trips"
    )


def weekday_totals(rows: DataFrame) -> DataFrame:
    """``base, weekday, trips, vehicles``: sums of non-null measures, NULL when none."""
    return measure_totals(rows, ["base", "weekday"], ["trips", "vehicles"]).select(*TOTAL_COLUMNS)


def strict_totals(trips: DataFrame) -> DataFrame:
    """Weekday totals that fail the job on the first report without a real date."""
    day = F.col("trip_day")
    checked = require(
        day.isNotNull(),
        day,
        F.concat(F.lit("trip report without a real date: "), F.coalesce(F.col("trip_date"), F.lit("NULL"))),
    )
    rows = with_strict_day(trips).select(
        java_strip("base").alias("base"), weekday_label(checked).alias("weekday"), "trips", "vehicles"
    )
    return weekday_totals(rows)


def by_base_and_day(totals: DataFrame) -> DataFrame:
    """Totals in the order of their ``base,DAY`` label text."""
    return totals.orderBy(F.concat_ws(",", "base", "weekday"))


LATE_AFTER_DAYS = 7


def report_delays(trips: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """``base, reports, mean_delay_days, max_delay_days, late_reports`` over reports with a real date.

    The delay is the number of days from the trip day to the UTC day the report arrived;
    a report is late when it arrives more than ``late_after`` days after its trip day.
    """
    dated = strict_weekdays(trips).select(
        "base", F.datediff(utc_day("reported_at"), F.col("trip_day")).alias("delay")
    )
    return dated.groupBy("base").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > late_after, F.lit(1))).alias("late_reports"),
    )


# --- queries over a folder of tables -----------------------------------------------------


def trip_weekdays_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each report with its strictly parsed date and weekday; impossible dates left out."""
    return strict_weekdays(_trips(spark, root))


def trip_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of reports whose date the strict reading cannot accept."""
    return date_rejects(_trips(spark, root))


def trip_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Each report with a leniently read date; unreadable text gives no date."""
    return lenient_weekdays(_trips(spark, root))


def weekday_trip_totals_validated(spark: SparkSession, root: str) -> DataFrame:
    """Strict weekday totals over reports with real dates; the others are set aside."""
    return by_base_and_day(weekday_totals(strict_weekdays(_trips(spark, root))))


def week_trend(trips: DataFrame) -> DataFrame:
    """``base, trip_day, trips, week, week_before``: trips of the seven days up to each reported day, and of the seven before.

    Reports are summed per base and day first, so even a base with half of all reports is one row a day.
    """
    days = strict_weekdays(trips).groupBy("base", "trip_day").agg(F.sum("trips").alias("trips"))
    by_day = Window.partitionBy("base").orderBy(F.unix_date("trip_day"))
    of_days = lambda first, last: F.sum("trips").over(by_day.rangeBetween(first, last))
    return days.select("base", "trip_day", "trips", of_days(-6, 0).alias("week"), of_days(-13, -7).alias("week_before"))


def trip_week_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each base's last seven days against the seven before, for every day it reported, to see demand rise or fall."""
    return week_trend(_trips(spark, root))


def trip_report_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late each base's reports arrive after their trip day, to spot late dispatch feeds."""
    return report_delays(_trips(spark, root))


def weekday_trip_totals_job(spark: SparkSession, root: str, table: str = "clean_trips") -> DataFrame:
    """Strict weekday totals per base; the run fails on any report without a real date."""
    return by_base_and_day(strict_totals(read_table(spark, root, table)))


def weekday_trip_totals_lenient_job(spark: SparkSession, root: str) -> DataFrame:
    """Lenient weekday totals per untrimmed base; unreadable dates group under ''."""
    return weekday_totals(lenient_weekdays(_trips(spark, root)))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_STRICT = f"""pieces AS (
    SELECT *, {_d.tokens(_d.java_trim('trip_date'), '/')} AS toks FROM trips),
parts AS (
    SELECT *, {_d.integer_or_null(_d.java_trim('toks[1]'))} AS m, {_d.integer_or_null(_d.java_trim('toks[2]'))} AS d,
           {_d.integer_or_null(_d.java_trim('toks[3]'))} AS y
    FROM pieces),
candidates AS (
    SELECT *, CASE WHEN m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 THEN {_d.rolled_date('m', 'd', 'y')} END AS cand
    FROM parts),
strict AS (
    SELECT *, CASE WHEN month(cand) = m AND day(cand) = d THEN cand END AS trip_day FROM candidates)"""

_LENIENT = f"""parts AS (
    SELECT *, regexp_matches(trip_date, '^[0-9]+/[0-9]+/[0-9]+') AS ok,
           try_cast(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 1) AS INTEGER) AS m,
           try_cast(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 2) AS INTEGER) AS d,
           try_cast(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 3) AS INTEGER) AS y
    FROM trips),
lenient AS (
    SELECT *, CASE WHEN ok THEN {_d.rolled_date('m', 'd', 'y')} END AS trip_day FROM parts)"""

TRIP_WEEKDAYS_STRICT_SQL = f"""
WITH {_STRICT}
SELECT {_d.java_trim('base')} AS base, trip_day, {_d.weekday('trip_day')} AS weekday, vehicles, trips, reported_at
FROM strict WHERE trip_day IS NOT NULL
"""

TRIP_WEEK_TREND_SQL = f"""
WITH {_STRICT},
days AS (SELECT {_d.java_trim('base')} AS base, trip_day, sum(trips)::BIGINT AS trips FROM strict WHERE trip_day IS NOT NULL GROUP BY ALL)
SELECT a.base, a.trip_day, any_value(a.trips) AS trips,
  sum(b.trips) FILTER (a.trip_day - b.trip_day BETWEEN 0 AND 6)::BIGINT AS week,
  sum(b.trips) FILTER (a.trip_day - b.trip_day BETWEEN 7 AND 13)::BIGINT AS week_before
FROM days a JOIN days b ON a.base = b.base AND a.trip_day - b.trip_day BETWEEN 0 AND 13
GROUP BY a.base, a.trip_day
"""

TRIP_DATE_REJECTS_SQL = f"""
WITH {_STRICT}
SELECT base, trip_date, vehicles, trips, reported_at FROM strict WHERE trip_day IS NULL
"""

TRIP_DATES_LENIENT_SQL = f"""
WITH {_LENIENT}
SELECT base, trip_date, trip_day, {_d.weekday('trip_day')} AS weekday, vehicles, trips FROM lenient
"""

WEEKDAY_TRIP_TOTALS_VALIDATED_SQL = f"""
WITH {_STRICT}
SELECT {_d.java_trim('base')} AS base, {_d.weekday('trip_day')} AS weekday,
       sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM strict WHERE trip_day IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_TRIP_TOTALS_LENIENT_JOB_SQL = f"""
WITH {_LENIENT}
SELECT base, {_d.weekday('trip_day')} AS weekday, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM lenient GROUP BY 1, 2
"""

TRIP_REPORT_DELAYS_SQL = f"""
WITH {_STRICT},
delays AS (
    SELECT {_d.java_trim('base')} AS base,
           (DATE '1970-01-01' + CAST(epoch_us(reported_at) // 86400000000 AS INTEGER)) - trip_day AS delay
    FROM strict WHERE trip_day IS NOT NULL)
SELECT base, count(*)::BIGINT AS reports, avg(delay) AS mean_delay_days, max(delay)::INTEGER AS max_delay_days,
       count(*) FILTER (WHERE delay > 7)::BIGINT AS late_reports
FROM delays GROUP BY base
"""

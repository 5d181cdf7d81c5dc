"""Raw lines of delimited files as landed: routing by file name, typed parsing, quarantine,
and the file-based jobs.

Every function here takes a DataFrame of lines ``(path, line_no, value)``: either the
``landed_lines`` table or a folder read with :func:`tallyframe.sources.read_lines`. The
file's base name (after the last '/') says how a line is read:

================  ==================================  =========================
file              layout                              splitting
================  ==================================  =========================
movies.dat        ``id::title::genres``               fields on '::'
ratings.dat       ``user::movie::stars::seconds``     fields on '::'
relation_a        ``product_id|price|code``           tokens on '|', stripped
relation_b        ``code|description``                tokens on '|', stripped
employees.txt     ``id|dept|salary|info``             tokens on '|'
trips.csv         ``base,date,vehicles,trips``        tokens on ',', stripped
matrix_a/b.csv    ``name,row,col,value``              fields on ','
================  ==================================  =========================

*Fields* keep inner empty fields and drop trailing ones; *tokens* drop every empty piece.
Jobs that must reject bad input wrap their parsed columns with
:func:`tallyframe.operators.validation.require`, so the first bad line fails the job
while it runs, before any output is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import strict_date, weekday_label
from tallyframe.functions.text import (
    decimal_or_null,
    file_name_of,
    integer_or_null,
    is_decimal,
    is_integer,
    java_fields,
    java_strip,
    nonempty_tokens,
    stripped_tokens,
)
from tallyframe.operators.aggregates import distinct_rows, measure_totals
from tallyframe.operators.matrix import matrix_cells, sparse_product
from tallyframe.operators.ranking import top_k
from tallyframe.operators.relational import join_dimension, lookup
from tallyframe.operators.tags import has_tag
from tallyframe.operators.validation import line_context, require
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.delimited import Field, typed_lines
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import lines_of_files, route_by_name

LINE_COLUMNS = ["path", "line_no", "value"]
TOP_FANTASY_K = 10
TOP_PAID_K = 3
# Largest Unix time in seconds that Spark timestamps can hold (9999-12-31T23:59:59Z).
_MAX_EPOCH_SECONDS = 253_402_300_799


def landed_lines(spark: SparkSession, root: str, table: str = "landed_lines") -> DataFrame:
    """A table of landed lines as ``(path, line_no, value)``."""
    return read_table(spark, root, table).select("path", "line_no", F.col("line").alias("value"))


def _v() -> Column:
    return F.col("value")


def _ok(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _colon_fields() -> Column:
    return java_fields(_v(), "::")


# --- what each file kind accepts -----------------------------------------------------------


def _movie_ok() -> Column:
    return F.size(_colon_fields()) >= 2


def _rating_ok() -> Column:
    fields = _colon_fields()
    return (F.size(fields) >= 2) & _ok(is_decimal(F.get(fields, 2)))


def _product_ok() -> Column:
    p = stripped_tokens(_v(), "|")
    return (F.size(p) >= 3) & _ok(is_integer(F.get(p, 0), "bigint")) & _ok(is_integer(F.get(p, 1), "int"))


def _category_ok() -> Column:
    return F.size(nonempty_tokens(_v(), "|")) >= 2


def _employee_ok() -> Column:
    p = nonempty_tokens(_v(), "|")
    return (F.size(p) >= 4) & _ok(is_integer(F.get(p, 0), "bigint")) & _ok(is_integer(F.get(p, 2), "int"))


def _trip_ok() -> Column:
    p = stripped_tokens(_v(), ",")
    return (F.size(p) >= 4) & _ok(is_integer(F.get(p, 2), "int")) & _ok(is_integer(F.get(p, 3), "int"))


def _matrix_ok() -> Column:
    f = java_fields(_v(), ",")
    return (F.size(f) >= 4) & _ok(
        is_integer(F.get(f, 1), "int") & is_integer(F.get(f, 2), "int") & is_integer(F.get(f, 3), "int")
    )


# The typed reader that judges the lines of each file kind.
LINE_RULES: dict[str, Callable[[], Column]] = {
    "movies.dat": _movie_ok,
    "ratings.dat": _rating_ok,
    "relation_a": _product_ok,
    "relation_b": _category_ok,
    "employees.txt": _employee_ok,
    "trips.csv": _trip_ok,
    "matrix_a.csv": _matrix_ok,
    "matrix_b.csv": _matrix_ok,
}


def _split(lines: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    flagged = lines.withColumn("_valid", _ok(valid))
    good = flagged.filter(F.col("_valid")).drop("_valid")
    bad = flagged.filter(~F.col("_valid")).select(*LINE_COLUMNS)
    return good, bad


# --- routing and reading -------------------------------------------------------------------


def route(lines: DataFrame) -> DataFrame:
    """``side, path, line_no, value`` for the lines of files named relation_a or relation_b.

    Side 'a' holds files whose name contains 'relation_a'; every other file is side 'b'.
    """
    folder = lines_of_files(lines, "relation_a", "relation_b")
    side = F.when(file_name_of("path").contains("relation_a"), F.lit("a")).otherwise(F.lit("b"))
    return folder.select(side.alias("side"), *LINE_COLUMNS)


def long_enough(lines: DataFrame) -> DataFrame:
    """Lines of movies.dat and ratings.dat with at least two '::' fields, text unchanged."""
    return lines_of_files(lines, "movies.dat", "ratings.dat").filter(_movie_ok()).select(*LINE_COLUMNS)


def matrix_inputs(lines: DataFrame) -> DataFrame:
    """The bag union of the lines of matrix_a.csv and matrix_b.csv; duplicates stay."""
    return lines_of_files(lines, "matrix_a.csv").unionByName(lines_of_files(lines, "matrix_b.csv"))


def rejects(lines: DataFrame) -> DataFrame:
    """``kind, path, line_no, value`` for every line its file kind's reader cannot accept."""
    name = file_name_of("path")
    valid: Column | None = None
    for kind, rule in LINE_RULES.items():
        valid = F.when(name == kind, rule()) if valid is None else valid.when(name == kind, rule())
    judged = lines.filter(name.isin(list(LINE_RULES)))
    return judged.filter(~_ok(valid)).select(name.alias("kind"), *LINE_COLUMNS)


# --- typed readers: (accepted rows, set-aside lines) ---------------------------------------


def parse_movies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, movie_id, title, genres`` from movies.dat lines of two or more fields.

    The id is stripped text ('01' and '1' differ), the title is kept exactly, and genres
    are stripped, NULL when the line has no third field.
    """
    fields = [Field("movie_id", strip=True), Field("title"), Field("genres", strip=True)]
    return typed_lines(lines_of_files(lines, "movies.dat"), fields, "::", "fields", min_fields=2)


def parse_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, user_id, movie_id, rating, rated_at`` from ratings.dat lines with numeric stars.

    The stars alone decide whether a line is accepted. ``rated_at`` is NULL if the time is absent, no whole
    number, or beyond the year 9999, as one in milliseconds is.
    """
    good, bad = _split(lines_of_files(lines, "ratings.dat"), _rating_ok())
    f = _colon_fields()
    seconds = integer_or_null(F.get(f, 3), "bigint")
    rows = good.select(
        "path",
        "line_no",
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("movie_id"),
        F.get(f, 2).try_cast("double").alias("rating"),
        F.when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds)).alias("rated_at"),
    )
    return rows, bad


def parse_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, product_id, price, code`` from relation_a lines (stripped tokens)."""
    fields = [Field("product_id", "bigint"), Field("price", "int"), Field("code")]
    return typed_lines(lines_of_files(lines, "relation_a"), fields, "|", "tokens", strip_all=True)


def parse_employees(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, emp_id, dept_id, salary, emp_info`` from employees.txt lines (untrimmed tokens)."""
    fields = [Field("emp_id", "bigint"), Field("dept_id"), Field("salary", "int"), Field("emp_info")]
    return typed_lines(lines_of_files(lines, "employees.txt"), fields, "|", "tokens")


def parse_trips(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, base, trip_date, vehicles, trips`` from trips.csv lines (stripped tokens)."""
    fields = [Field("base"), Field("trip_date"), Field("vehicles", "int"), Field("trips", "int")]
    return typed_lines(lines_of_files(lines, "trips.csv"), fields, ",", "tokens", strip_all=True)


def parse_matrices(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, line_no, matrix, row_idx, col_idx, value`` from matrix_a.csv and matrix_b.csv lines."""
    fields = [Field("matrix"), Field("row_idx", "int"), Field("col_idx", "int"), Field("value", "int")]
    return typed_lines(lines_of_files(lines, "matrix_a.csv", "matrix_b.csv"), fields, ",", "fields")


# --- file-based jobs: every line must parse, or the job fails ------------------------------


def checked(ok: Column, what: str, **cols: Column) -> list[Column]:
    """Columns that each fail the job on a line where ``ok`` is false.

    Wrapping every output column means any later filter, join or aggregate that reads
    one of them evaluates the check, whatever order the optimizer gives predicates.
    """
    message = F.concat(F.lit(f"malformed {what} line "), line_context())
    return [require(_ok(ok), c, message).alias(name) for name, c in cols.items()]


def genre_counts_from_lines(lines: DataFrame) -> DataFrame:
    """``genre, n`` over movies.dat lines in genre order; a line without a genres field fails."""
    f = _colon_fields()
    (genres,) = checked(F.size(f) >= 3, "film", genres=F.get(f, 2))
    tags = lines_of_files(lines, "movies.dat").select(F.explode(stripped_tokens(genres, "|")).alias("genre"))
    return tags.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).orderBy("genre")


def weekday_totals_from_lines(lines: DataFrame) -> DataFrame:
    """``base, weekday, trips, vehicles`` over trips.csv lines; any malformed line or date fails."""
    p = stripped_tokens(_v(), ",")
    vehicles = integer_or_null(F.get(p, 2), "int")
    trips = integer_or_null(F.get(p, 3), "int")
    day = strict_date(F.get(p, 1))
    ok = (F.size(p) >= 4) & vehicles.isNotNull() & trips.isNotNull() & day.isNotNull()
    cols = checked(ok, "trip", base=F.get(p, 0), day=day, trips=trips, vehicles=vehicles)
    rows = lines_of_files(lines, "trips.csv").select(*cols)
    rows = rows.select("base", weekday_label("day").alias("weekday"), "trips", "vehicles")
    totals = measure_totals(rows, ["base", "weekday"], ["trips", "vehicles"])
    return totals.select("base", "weekday", "trips", "vehicles").orderBy(F.concat_ws(",", "base", "weekday"))


def lookup_from_lines(lines: DataFrame) -> DataFrame:
    """``product_id, price, description`` for a folder of relation files routed by name."""
    folder = lines_of_files(lines, "relation_a", "relation_b")
    product_lines, category_lines = route_by_name(folder, "relation_a")
    p = stripped_tokens(_v(), "|")
    product_id = integer_or_null(F.get(p, 0), "bigint")
    price = integer_or_null(F.get(p, 1), "int")
    products = product_lines.select(
        *checked(
            (F.size(p) >= 3) & product_id.isNotNull() & price.isNotNull(),
            "product",
            product_id=product_id,
            price=price,
            code=F.get(p, 2),
        )
    )
    categories = category_lines.select(
        *checked(F.size(p) >= 2, "category", code=F.get(p, 0), description=F.get(p, 1))
    )
    return lookup(products, categories, "code", "description", "").select("product_id", "price", "description")


def top_paid_from_lines(lines: DataFrame, k: int = TOP_PAID_K) -> DataFrame:
    """The k best-paid distinct records of employees.txt lines, by ascending salary then id."""
    p = nonempty_tokens(_v(), "|")
    emp_id = integer_or_null(F.get(p, 0), "bigint")
    salary = integer_or_null(F.get(p, 2), "int")
    cols = checked(
        (F.size(p) >= 4) & emp_id.isNotNull() & salary.isNotNull(),
        "employee",
        emp_id=emp_id,
        dept_id=F.get(p, 1),
        salary=salary,
        emp_info=F.get(p, 3),
    )
    records = distinct_rows(lines_of_files(lines, "employees.txt").select(*cols))
    order = [F.col("salary").desc(), F.col("emp_id").asc(), F.col("dept_id").asc(), F.col("emp_info").asc()]
    return top_k(records, k, order).orderBy(F.col("salary").asc(), F.col("emp_id").asc())


def product_from_lines(lines: DataFrame) -> DataFrame:
    """``row_idx, col_idx, value`` of the product of the matrices in matrix_a.csv and matrix_b.csv."""
    f = java_fields(_v(), ",")
    parts = {c: integer_or_null(F.get(f, i), "int") for i, c in ((1, "row_idx"), (2, "col_idx"), (3, "value"))}
    ok = (F.size(f) >= 4) & parts["row_idx"].isNotNull() & parts["col_idx"].isNotNull() & parts["value"].isNotNull()
    cells = matrix_inputs(lines).select(*checked(ok, "matrix", matrix=F.get(f, 0), **parts))
    return sparse_product(matrix_cells(cells, "matrix_a"), matrix_cells(cells, "matrix_b"))


def top_fantasy_from_lines(lines: DataFrame, k: int = TOP_FANTASY_K) -> DataFrame:
    """``movie_id, title, average``: the k best Fantasy films of '::' film and rating files.

    Film ids are stripped text on the film side and compared as untrimmed text on the
    rating side. A rating of a Fantasy film whose stars are not a number fails the job.
    """
    film_lines, _ = route_by_name(lines, "movies.dat")
    rating_lines, _ = route_by_name(lines, "ratings.dat")
    f = _colon_fields()
    films = (
        film_lines.filter(F.size(f) >= 2)
        .select(java_strip(F.get(f, 0)).alias("movie_id"), F.get(f, 1).alias("title"), F.get(f, 2).alias("genres"))
        .filter(has_tag("genres", "Fantasy"))
        .select("movie_id", "title")
        .distinct()
    )
    ratings = rating_lines.filter(F.size(f) >= 2).select(
        "path", "line_no", "value", F.get(f, 1).alias("movie_id"), F.get(f, 2).alias("stars")
    )
    joined = join_dimension(ratings, films, "movie_id")
    stars = require(
        _ok(is_decimal("stars")),
        decimal_or_null("stars"),
        F.concat(F.lit("rating of a Fantasy film without numeric stars "), line_context()),
    )
    # Checked stars are never NULL, so no filter is needed; a filter on them could be
    # pushed below the join and would then judge ratings of other films too.
    rated = joined.select("movie_id", "title", stars.alias("rating"))
    totals = rated.groupBy("movie_id", "title").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    means = totals.filter(F.col("total") != 0).select(
        "movie_id", "title", (F.col("total") / F.col("n")).alias("average")
    )
    best = top_k(means, k, [F.col("average").desc(), F.col("movie_id").asc()])
    return best.orderBy(F.col("average").asc(), F.col("movie_id").asc())


# --- queries over a folder of tables -----------------------------------------------------


def route_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the relation files split into side 'a' (relation_a) and side 'b' (every other)."""
    return route(landed_lines(spark, root))


def drop_short_lines(spark: SparkSession, root: str) -> DataFrame:
    """Film and rating file lines with at least two '::' fields."""
    return long_enough(landed_lines(spark, root))


def union_landed_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The lines of both matrix files as one bag."""
    return matrix_inputs(landed_lines(spark, root))


def landed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line its file kind's typed reader cannot accept."""
    return rejects(landed_lines(spark, root))


def parse_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed film lines."""
    return parse_movies(landed_lines(spark, root))[0]


def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rating lines with numeric stars."""
    return parse_ratings(landed_lines(spark, root))[0]


def parse_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed product lines."""
    return parse_products(landed_lines(spark, root))[0]


def parse_employee_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed employee lines."""
    return parse_employees(landed_lines(spark, root))[0]


def parse_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip report lines."""
    return parse_trips(landed_lines(spark, root))[0]


def parse_matrix_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sparse matrix lines."""
    return parse_matrices(landed_lines(spark, root))[0]


def genre_count_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Genre counts from landed film files; a line without genres fails the run."""
    return genre_counts_from_lines(landed_lines(spark, root, "clean_landed_lines"))


def weekday_trip_totals_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict weekday trip totals from landed trip files; a malformed line fails the run."""
    return weekday_totals_from_lines(landed_lines(spark, root, "clean_landed_lines"))


def product_category_lookup_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Category lookup from the landed relation files, routed by file name."""
    return lookup_from_lines(landed_lines(spark, root, "clean_landed_lines"))


def top_paid_employees_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The three best-paid distinct records of the landed employee files."""
    return top_paid_from_lines(landed_lines(spark, root, "clean_landed_lines"))


def sparse_matrix_multiply_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The product of the matrices in the landed matrix files."""
    return product_from_lines(landed_lines(spark, root, "clean_landed_lines"))


def top_fantasy_movies_from_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best Fantasy films of the landed film and rating files."""
    return top_fantasy_from_lines(landed_lines(spark, root))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_LINES = f"lines AS (SELECT path, {_d.file_name()} AS fname, line_no, line FROM landed_lines)"
_COLON = _d.fields("line", "::")
_MOVIE_OK = f"len({_COLON}) >= 2"
_RATING_OK = f"(len({_COLON}) >= 2 AND {_d.is_decimal(_COLON + '[3]')})"
_P = _d.stripped_tokens("line", "|")
_PRODUCT_OK = (
    f"(len({_P}) >= 3 AND {_d.integer_or_null(_P + '[1]', 'BIGINT')} IS NOT NULL "
    f"AND {_d.integer_or_null(_P + '[2]')} IS NOT NULL)"
)
_T = _d.tokens("line", "|")
_EMPLOYEE_OK = (
    f"(len({_T}) >= 4 AND {_d.integer_or_null(_T + '[1]', 'BIGINT')} IS NOT NULL "
    f"AND {_d.integer_or_null(_T + '[3]')} IS NOT NULL)"
)
_C = _d.stripped_tokens("line", ",")
_TRIP_OK = f"(len({_C}) >= 4 AND {_d.integer_or_null(_C + '[3]')} IS NOT NULL AND {_d.integer_or_null(_C + '[4]')} IS NOT NULL)"
_M = _d.fields("line", ",")
_MATRIX_OK = (
    f"(len({_M}) >= 4 AND {_d.integer_or_null(_M + '[2]')} IS NOT NULL "
    f"AND {_d.integer_or_null(_M + '[3]')} IS NOT NULL AND {_d.integer_or_null(_M + '[4]')} IS NOT NULL)"
)
_CATEGORY_OK = f"len({_T}) >= 2"

ROUTE_LANDED_FILES_SQL = f"""
WITH {_LINES}
SELECT CASE WHEN contains(fname, 'relation_a') THEN 'a' ELSE 'b' END AS side, path, line_no, line AS value
FROM lines WHERE fname IN ('relation_a', 'relation_b')
"""

DROP_SHORT_LINES_SQL = f"""
WITH {_LINES}
SELECT path, line_no, line AS value FROM lines WHERE fname IN ('movies.dat', 'ratings.dat') AND {_MOVIE_OK}
"""

UNION_LANDED_INPUTS_SQL = f"""
WITH {_LINES}
SELECT path, line_no, line AS value FROM lines WHERE fname = 'matrix_a.csv'
UNION ALL
SELECT path, line_no, line AS value FROM lines WHERE fname = 'matrix_b.csv'
"""

LANDED_LINE_REJECTS_SQL = f"""
WITH {_LINES},
judged AS (
    SELECT *, CASE fname
        WHEN 'movies.dat' THEN {_MOVIE_OK}
        WHEN 'ratings.dat' THEN {_RATING_OK}
        WHEN 'relation_a' THEN {_PRODUCT_OK}
        WHEN 'relation_b' THEN {_CATEGORY_OK}
        WHEN 'employees.txt' THEN {_EMPLOYEE_OK}
        WHEN 'trips.csv' THEN {_TRIP_OK}
        WHEN 'matrix_a.csv' THEN {_MATRIX_OK}
        WHEN 'matrix_b.csv' THEN {_MATRIX_OK}
    END AS ok
    FROM lines)
SELECT fname AS kind, path, line_no, line AS value FROM judged WHERE ok IS NOT TRUE AND fname IN
    ('movies.dat', 'ratings.dat', 'relation_a', 'relation_b', 'employees.txt', 'trips.csv', 'matrix_a.csv', 'matrix_b.csv')
"""

PARSE_MOVIE_LINES_SQL = f"""
WITH {_LINES}, f AS (SELECT path, line_no, {_COLON} AS f FROM lines WHERE fname = 'movies.dat')
SELECT path, line_no, {_d.java_trim('f[1]')} AS movie_id, f[2] AS title, {_d.java_trim('f[3]')} AS genres
FROM f WHERE len(f) >= 2
"""

PARSE_RATING_LINES_SQL = f"""
WITH {_LINES}, f AS (SELECT path, line_no, {_COLON} AS f FROM lines WHERE fname = 'ratings.dat'),
s AS (SELECT *, {_d.integer_or_null('f[4]', 'BIGINT')} AS secs FROM f
      WHERE len(f) >= 2 AND {_d.is_decimal('f[3]')})
SELECT path, line_no, f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN abs(secs) <= 253402300799 THEN to_timestamp(secs) END AS rated_at
FROM s
"""

PARSE_PRODUCT_LINES_SQL = f"""
WITH {_LINES}, p AS (SELECT path, line_no, line, {_P} AS p FROM lines WHERE fname = 'relation_a')
SELECT path, line_no, CAST(p[1] AS BIGINT) AS product_id, CAST(p[2] AS INTEGER) AS price, p[3] AS code
FROM p WHERE {_PRODUCT_OK}
"""

PARSE_EMPLOYEE_LINES_SQL = f"""
WITH {_LINES}, p AS (SELECT path, line_no, line, {_T} AS p FROM lines WHERE fname = 'employees.txt')
SELECT path, line_no, CAST(p[1] AS BIGINT) AS emp_id, p[2] AS dept_id, CAST(p[3] AS INTEGER) AS salary,
       p[4] AS emp_info
FROM p WHERE {_EMPLOYEE_OK}
"""

PARSE_TRIP_LINES_SQL = f"""
WITH {_LINES}, p AS (SELECT path, line_no, line, {_C} AS p FROM lines WHERE fname = 'trips.csv')
SELECT path, line_no, p[1] AS base, p[2] AS trip_date, CAST(p[3] AS INTEGER) AS vehicles,
       CAST(p[4] AS INTEGER) AS trips
FROM p WHERE {_TRIP_OK}
"""

PARSE_MATRIX_LINES_SQL = f"""
WITH {_LINES}, p AS (SELECT path, line_no, line, {_M} AS p FROM lines WHERE fname IN ('matrix_a.csv', 'matrix_b.csv'))
SELECT path, line_no, p[1] AS matrix, CAST(p[2] AS INTEGER) AS row_idx, CAST(p[3] AS INTEGER) AS col_idx,
       CAST(p[4] AS INTEGER) AS value
FROM p WHERE {_MATRIX_OK}
"""

TOP_FANTASY_MOVIES_FROM_FILES_JOB_SQL = f"""
WITH {_LINES},
films AS (
    SELECT DISTINCT {_d.java_trim('f[1]')} AS movie_id, f[2] AS title
    FROM (SELECT {_COLON} AS f FROM lines WHERE contains(fname, 'movies.dat'))
    WHERE len(f) >= 2 AND list_contains({_d.tokens(_d.java_trim('f[3]'), '|')}, 'Fantasy')),
rated AS (
    SELECT f[2] AS movie_id, CAST(f[3] AS DOUBLE) AS rating
    FROM (SELECT {_COLON} AS f FROM lines WHERE contains(fname, 'ratings.dat')) WHERE len(f) >= 2),
means AS (
    SELECT movie_id, title, sum(rating) / count(*) AS average
    FROM rated JOIN films USING (movie_id) GROUP BY movie_id, title HAVING sum(rating) <> 0)
SELECT movie_id, title, average FROM means ORDER BY average DESC, movie_id LIMIT 10
"""

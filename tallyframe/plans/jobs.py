"""Whole jobs: read the inputs, compute, and write text output in each job's line layout.

Table jobs take a folder of Parquet tables; file jobs take a folder of landed text files
(read with :func:`tallyframe.sources.read_lines`). Output policy per job:

* replace: existing output is replaced (Spark's overwrite mode);
* refuse: the job refuses to run when the output folder exists;
* single file: small ranked results are written as one file, in order.

Jobs that validate their input compute their whole result before replacing output, so a
bad line fails the job and leaves existing output untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.render import render_line, render_tuple
from tallyframe.operators.words import word_count
from tallyframe.plans import employees, ingest, landed, matrices, movies, named_files, products, trips, videos
from tallyframe.sources.sinks import save_text, write_outputs
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import read_lines

JOIN_SUFFIXES = {"inner": "_join", "left": "_leftOuterJoin", "right": "_rightOuterJoin", "full": "_fullOuterJoin"}


def _base_day(df: DataFrame):
    """``base,DAY<TAB>trips,vehicles`` with NULL sums as empty."""
    return render_line(F.concat_ws(",", "base", "weekday"), render_line("trips", "vehicles", sep=","))


def _key_value(key: str, value):
    return render_line(key, value)


# --- table jobs --------------------------------------------------------------------------


def run_word_count(spark: SparkSession, root: str, output: str) -> None:
    """``(word,n)`` lines for every word of ``text_lines``; refuses existing output."""
    counts = word_count(read_table(spark, root, "text_lines"), "line")
    save_text(counts, render_tuple("word", "n"), output, replace=False)


def run_word_count_over_files(spark: SparkSession, source: str, output: str) -> None:
    """``(word,n)`` lines for every word of every line of the text files below ``source``."""
    counts = word_count(read_lines(spark, source), "value")
    save_text(counts, render_tuple("word", "n"), output, replace=False)


def run_genre_count(spark: SparkSession, root: str, output: str) -> None:
    """``genre<TAB>n`` lines in genre order; replaces output."""
    counts = movies.genre_count_job(spark, root)
    save_text(counts, render_line("genre", "n"), output, replace=True)


def run_genre_count_untrimmed(spark: SparkSession, root: str, output: str) -> None:
    """``genre n`` lines of untrimmed genres, any order; refuses existing output."""
    counts = movies.genre_count_untrimmed_job(spark, root)
    save_text(counts, render_line("genre", "n", sep=" "), output, replace=False)


def run_weekday_trip_totals(spark: SparkSession, root: str, output: str) -> None:
    """Strict ``base,DAY<TAB>trips,vehicles`` lines in label order; fails on any bad date; replaces output."""
    totals = trips.weekday_trip_totals_job(spark, root, "trips")
    save_text(totals, _base_day(totals), output, replace=True, complete_first=True)


def run_weekday_trip_totals_lenient(spark: SparkSession, root: str, output: str) -> None:
    """``(base,DAY,trips,vehicles)`` lines, any order; refuses existing output."""
    totals = trips.weekday_trip_totals_lenient_job(spark, root)
    save_text(totals, render_tuple("base", "weekday", "trips", "vehicles"), output, replace=False)


def run_weekday_trip_totals_validated(spark: SparkSession, root: str, output: str, rejects: str) -> None:
    """Strict totals over reports with real dates; the other reports go to ``rejects`` (Parquet, unchanged)."""
    table = read_table(spark, root, "trips")
    trips.date_rejects(table).write.mode("overwrite").parquet(rejects)
    totals = trips.by_base_and_day(trips.weekday_totals(trips.strict_weekdays(table)))
    save_text(totals, _base_day(totals), output, replace=True)


def run_top_fantasy_movies(spark: SparkSession, root: str, output: str, k: int = movies.TOP_FANTASY_K) -> None:
    """``title<TAB>average`` of the k best Fantasy films, ascending, one file; replaces output."""
    table = read_table(spark, root, "movies"), read_table(spark, root, "ratings")
    best = movies.top_fantasy(*table, k=k).orderBy(F.col("average").asc(), F.col("movie_id").asc())
    save_text(best, render_line("title", "average"), output, replace=True, single_file=True)


def run_top_video_categories(spark: SparkSession, root: str, output: str, k: int = videos.TOP_CATEGORIES_K) -> None:
    """``category<TAB>average`` of the k best categories, ascending, one file; fails on unreadable lines."""
    best = videos.strict_best_categories(read_table(spark, root, "video_lines"), k)
    save_text(best, render_line("category", "average"), output, replace=True, single_file=True, complete_first=True)


def run_product_category_lookup(spark: SparkSession, root: str, output: str) -> None:
    """``product_id<TAB>price description`` for every product; replaces output."""
    described = products.product_category_lookup_job(spark, root)
    save_text(described, _key_value("product_id", render_line("price", "description", sep=" ")), output, replace=True)


def run_product_category_merge(spark: SparkSession, root: str, output: str) -> None:
    """``product_id<TAB>price description`` lines grouped and ordered by code; replaces output."""
    merged = products.product_category_merge_job(spark, root)
    save_text(merged, _key_value("product_id", render_line("price", "description", sep=" ")), output, replace=True)


def run_product_category_joins(spark: SparkSession, root: str, prefix: str) -> None:
    """``(code,product_id,price,description)`` lines of the four joins in sibling folders; refuses existing output."""
    tagged = products.product_category_joins_job(spark, root).persist()
    try:
        parts = {suffix: tagged.filter(F.col("join_type") == kind) for kind, suffix in JOIN_SUFFIXES.items()}
        write_outputs(parts, render_tuple("code", "product_id", "price", "description"), prefix, replace=False)
    finally:
        tagged.unpersist()


def run_top_paid_employees(spark: SparkSession, root: str, output: str, k: int = employees.TOP_PAID_K) -> None:
    """``emp_id|dept_id|salary|emp_info`` of the k best-paid records, ascending, one file."""
    best = employees.best_paid(read_table(spark, root, "employees").select(*employees.COLUMNS), k)
    save_text(best, render_line(*employees.COLUMNS, sep="|"), output, replace=True, single_file=True)


def _matrix_line():
    return render_line(F.concat_ws(",", F.lit("C"), F.col("row_idx").cast("string"), F.col("col_idx").cast("string")), "value")


def run_sparse_matrix_multiply(spark: SparkSession, root: str, output: str) -> None:
    """``C,row,col<TAB>value`` for every nonempty product cell; refuses existing output."""
    save_text(matrices.sparse_matrix_multiply_job(spark, root), _matrix_line(), output, replace=False)


# --- file jobs -----------------------------------------------------------------------------


def run_genre_count_from_files(spark: SparkSession, source: str, output: str) -> None:
    """Genre counts of the movies.dat files below ``source``; a line without genres fails the run."""
    counts = landed.genre_counts_from_lines(read_lines(spark, source, "movies.dat"))
    save_text(counts, render_line("genre", "n"), output, replace=True, complete_first=True)


def run_weekday_trip_totals_from_files(spark: SparkSession, source: str, output: str) -> None:
    """Strict weekday totals of the trips.csv files below ``source``; a bad line fails the run."""
    totals = landed.weekday_totals_from_lines(read_lines(spark, source, "trips.csv"))
    save_text(totals, _base_day(totals), output, replace=True, complete_first=True)


def run_product_category_lookup_from_files(spark: SparkSession, source: str, output: str) -> None:
    """Lookup over relation files routed by name; a bad line fails the run."""
    described = landed.lookup_from_lines(read_lines(spark, source, "relation_a", "relation_b"))
    save_text(described, _key_value("product_id", render_line("price", "description", sep=" ")), output, replace=True, complete_first=True)


def run_top_paid_employees_from_files(spark: SparkSession, source: str, output: str, k: int = landed.TOP_PAID_K) -> None:
    """The k best-paid distinct records of employees.txt files, ascending, one file."""
    best = landed.top_paid_from_lines(read_lines(spark, source, "employees.txt"), k)
    save_text(best, render_line(*employees.COLUMNS, sep="|"), output, replace=True, single_file=True, complete_first=True)


def run_sparse_matrix_multiply_from_files(spark: SparkSession, source: str, output: str) -> None:
    """Product of the matrices in matrix_a.csv and matrix_b.csv below ``source``; refuses existing output."""
    save_text(landed.product_from_lines(read_lines(spark, source, "matrix_a.csv", "matrix_b.csv")), _matrix_line(), output, replace=False)


def run_top_fantasy_movies_from_files(spark: SparkSession, source: str, output: str, k: int = landed.TOP_FANTASY_K) -> None:
    """``title<TAB>average`` of the k best Fantasy films of '::' files, ascending, one file."""
    best = landed.top_fantasy_from_lines(read_lines(spark, source), k)
    save_text(best, render_line("title", "average"), output, replace=True, single_file=True, complete_first=True)


# --- jobs over files of any name: ``source`` is a file, a folder or a pattern ----------------


def run_genre_count_untrimmed_from_files(spark: SparkSession, source: str, output: str) -> None:
    """``genre n`` lines of untrimmed genres of the '::' film files in ``source``; refuses existing output."""
    counts = named_files.untrimmed_genres(read_lines(spark, source))
    save_text(counts, render_line("genre", "n", sep=" "), output, replace=False, complete_first=True)


def run_weekday_trip_totals_lenient_from_files(spark: SparkSession, source: str, output: str) -> None:
    """``(base,DAY,trips,vehicles)`` lines of the comma files in ``source``; refuses existing output."""
    totals = named_files.lenient_trip_totals(read_lines(spark, source))
    save_text(totals, render_tuple("base", "weekday", "trips", "vehicles"), output, replace=False, complete_first=True)


def run_top_video_categories_from_files(spark: SparkSession, source: str, output: str, k: int = videos.TOP_CATEGORIES_K) -> None:
    """``category<TAB>average`` of the k best categories of the listing files in ``source``, ascending, one file."""
    best = named_files.best_video_categories(read_lines(spark, source), k)
    save_text(best, render_line("category", "average"), output, replace=True, single_file=True, complete_first=True)


def run_product_category_merge_from_files(spark: SparkSession, source: str, output: str) -> None:
    """``product_id<TAB>price description`` in order of code; files named like relation_a hold products, all others categories."""
    merged = named_files.merged_products(read_lines(spark, source))
    save_text(merged, _key_value("product_id", render_line("price", "description", sep=" ")), output, replace=True, complete_first=True)


def run_product_category_joins_from_files(spark: SparkSession, source: str, prefix: str, categories: str) -> None:
    """The four joins of the product files in ``source`` with the files in ``categories``, in sibling folders."""
    checkpoint_root(spark)
    # Computed as a whole first, so a bad line leaves no output behind.
    tagged = named_files.joined_products(read_lines(spark, source), read_lines(spark, categories)).checkpoint()
    parts = {suffix: tagged.filter(F.col("join_type") == kind) for kind, suffix in JOIN_SUFFIXES.items()}
    write_outputs(parts, render_tuple("code", "product_id", "price", "description"), prefix, replace=False)


def run_landed_folder_ingest(spark: SparkSession, source: str, output: str) -> None:
    """Typed tables, rejected lines and an account per file (``report``) of the landed folder ``source``; ``output`` must be new."""
    ingest.ingest_folder(spark, source, output).write.parquet(f"{output}/report")

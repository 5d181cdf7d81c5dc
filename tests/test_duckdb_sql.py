"""Every query with DuckDB SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tallyframe.plans import employees, landed, matrices, movies, products, text, trips, videos
from tests.compare import assert_same_rows, duckdb_views

CASES = {
    "genre_mean_ratings": (movies.genre_mean_ratings, movies.GENRE_MEAN_RATINGS_SQL),
    "top_movies_per_genre": (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL),
    "most_rated_movies": (movies.most_rated_movies, movies.MOST_RATED_MOVIES_SQL),
    "most_active_raters": (movies.most_active_raters, movies.MOST_ACTIVE_RATERS_SQL),
    "rating_weekday_counts": (movies.rating_weekday_counts, movies.RATING_WEEKDAY_COUNTS_SQL),
    "unknown_movie_ratings": (movies.unknown_movie_ratings, movies.UNKNOWN_MOVIE_RATINGS_SQL),
    "repeated_rating_rows": (movies.repeated_rating_rows, movies.REPEATED_RATING_ROWS_SQL),
    "distinct_raters_per_movie": (movies.distinct_raters_per_movie, movies.DISTINCT_RATERS_PER_MOVIE_SQL),
    "explode_genres": (movies.explode_genres, movies.EXPLODE_GENRES_SQL),
    "movies_with_genre": (movies.movies_with_genre, movies.MOVIES_WITH_GENRE_SQL),
    "movie_rating_totals": (movies.movie_rating_totals, movies.MOVIE_RATING_TOTALS_SQL),
    "movie_mean_ratings": (movies.movie_mean_ratings, movies.MOVIE_MEAN_RATINGS_SQL),
    "fantasy_movie_means": (movies.fantasy_movie_means, movies.FANTASY_MOVIE_MEANS_SQL),
    "ratings_of_fantasy_movies": (movies.ratings_of_fantasy_movies, movies.RATINGS_OF_FANTASY_MOVIES_SQL),
    "ratings_clustered_by_movie": (movies.ratings_clustered_by_movie, movies.RATINGS_CLUSTERED_BY_MOVIE_SQL),
    "top_fantasy_movies_job": (movies.top_fantasy_movies_job, movies.TOP_FANTASY_MOVIES_JOB_SQL),
    "genre_count_job": (movies.genre_count_job, movies.GENRE_COUNT_JOB_SQL),
    "movie_year_means": (movies.movie_year_means, movies.MOVIE_YEAR_MEANS_SQL),
    "product_code_issues": (products.product_code_issues, products.PRODUCT_CODE_ISSUES_SQL),
    "employee_salary_bands": (employees.employee_salary_bands, employees.EMPLOYEE_SALARY_BANDS_SQL),
    "genre_monthly_ratings": (movies.genre_monthly_ratings, movies.GENRE_MONTHLY_RATINGS_SQL),
    "trip_report_delays": (trips.trip_report_delays, trips.TRIP_REPORT_DELAYS_SQL),
    "genre_count_untrimmed_job": (movies.genre_count_untrimmed_job, movies.GENRE_COUNT_UNTRIMMED_JOB_SQL),
    "trip_week_trend": (trips.trip_week_trend, trips.TRIP_WEEK_TREND_SQL),
    "trip_weekdays_strict": (trips.trip_weekdays_strict, trips.TRIP_WEEKDAYS_STRICT_SQL),
    "trip_date_rejects": (trips.trip_date_rejects, trips.TRIP_DATE_REJECTS_SQL),
    "trip_dates_lenient": (trips.trip_dates_lenient, trips.TRIP_DATES_LENIENT_SQL),
    "weekday_trip_totals_validated": (trips.weekday_trip_totals_validated, trips.WEEKDAY_TRIP_TOTALS_VALIDATED_SQL),
    "weekday_trip_totals_lenient_job": (
        trips.weekday_trip_totals_lenient_job,
        trips.WEEKDAY_TRIP_TOTALS_LENIENT_JOB_SQL,
    ),
    "video_category_ratings": (videos.video_category_ratings, videos.VIDEO_CATEGORY_RATINGS_SQL),
    "video_line_rejects": (videos.video_line_rejects, videos.VIDEO_LINE_REJECTS_SQL),
    "video_category_means": (videos.video_category_means, videos.VIDEO_CATEGORY_MEANS_SQL),
    "top_video_categories": (videos.top_video_categories, videos.TOP_VIDEO_CATEGORIES_SQL),
    "video_category_counts": (videos.video_category_counts, videos.VIDEO_CATEGORY_COUNTS_SQL),
    "product_category_lookup_job": (products.product_category_lookup_job, products.PRODUCT_CATEGORY_LOOKUP_JOB_SQL),
    "category_product_stats": (products.category_product_stats, products.CATEGORY_PRODUCT_STATS_SQL),
    "product_category_merge_job": (products.product_category_merge_job, products.PRODUCT_CATEGORY_MERGE_JOB_SQL),
    "product_category_joins_job": (products.product_category_joins_job, products.PRODUCT_CATEGORY_JOINS_JOB_SQL),
    "distinct_employee_records": (employees.distinct_employee_records, employees.DISTINCT_EMPLOYEE_RECORDS_SQL),
    "department_salary_stats": (employees.department_salary_stats, employees.DEPARTMENT_SALARY_STATS_SQL),
    "top_paid_per_department": (employees.top_paid_per_department, employees.TOP_PAID_PER_DEPARTMENT_SQL),
    "top_paid_employees_job": (employees.top_paid_employees_job, employees.TOP_PAID_EMPLOYEES_JOB_SQL),
    "employees_sorted_within_dept": (
        employees.employees_sorted_within_dept,
        employees.EMPLOYEES_SORTED_WITHIN_DEPT_SQL,
    ),
    "matrix_transpose": (matrices.matrix_transpose, matrices.MATRIX_TRANSPOSE_SQL),
    "sparse_matrix_multiply_job": (matrices.sparse_matrix_multiply_job, matrices.SPARSE_MATRIX_MULTIPLY_JOB_SQL),
    "sparse_matrix_product_ranked_cells": (
        matrices.sparse_matrix_product_ranked_cells,
        matrices.SPARSE_MATRIX_PRODUCT_RANKED_CELLS_SQL,
    ),
    "word_count_job": (text.word_count_job, text.WORD_COUNT_JOB_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "document_word_counts": (text.document_word_counts, text.DOCUMENT_WORD_COUNTS_SQL),
    "explode_words": (text.explode_words, text.EXPLODE_WORDS_SQL),
    "route_landed_files": (landed.route_landed_files, landed.ROUTE_LANDED_FILES_SQL),
    "drop_short_lines": (landed.drop_short_lines, landed.DROP_SHORT_LINES_SQL),
    "union_landed_inputs": (landed.union_landed_inputs, landed.UNION_LANDED_INPUTS_SQL),
    "landed_line_rejects": (landed.landed_line_rejects, landed.LANDED_LINE_REJECTS_SQL),
    "parse_movie_lines": (landed.parse_movie_lines, landed.PARSE_MOVIE_LINES_SQL),
    "parse_rating_lines": (landed.parse_rating_lines, landed.PARSE_RATING_LINES_SQL),
    "parse_product_lines": (landed.parse_product_lines, landed.PARSE_PRODUCT_LINES_SQL),
    "parse_employee_lines": (landed.parse_employee_lines, landed.PARSE_EMPLOYEE_LINES_SQL),
    "parse_trip_lines": (landed.parse_trip_lines, landed.PARSE_TRIP_LINES_SQL),
    "parse_matrix_lines": (landed.parse_matrix_lines, landed.PARSE_MATRIX_LINES_SQL),
    "top_fantasy_movies_from_files_job": (
        landed.top_fantasy_movies_from_files_job,
        landed.TOP_FANTASY_MOVIES_FROM_FILES_JOB_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    ours = query(spark, root).collect()
    theirs = duckdb_views(root).execute(sql).fetchall()
    assert_same_rows(ours, theirs)

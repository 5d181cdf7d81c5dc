"""Every job runner writes one line per result row, in its layout, over the odd tables."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import employees, jobs, matrices, movies, products, trips
from tests.helpers import part_files, read_output

# (runner, query giving the rows it writes, refuses existing output, single file)
TABLE_JOBS = [
    (jobs.run_word_count, None, True, False),
    (jobs.run_genre_count, movies.genre_count_job, False, False),
    (jobs.run_genre_count_untrimmed, movies.genre_count_untrimmed_job, True, False),
    (jobs.run_weekday_trip_totals_lenient, trips.weekday_trip_totals_lenient_job, True, False),
    (jobs.run_top_fantasy_movies, movies.top_fantasy_movies_job, False, True),
    (jobs.run_product_category_lookup, products.product_category_lookup_job, False, False),
    (jobs.run_product_category_merge, products.product_category_merge_job, False, False),
    (jobs.run_top_paid_employees, employees.top_paid_employees_job, False, True),
    (jobs.run_sparse_matrix_multiply, matrices.sparse_matrix_multiply_job, True, False),
]


@pytest.mark.parametrize("run, query, refuses, single", TABLE_JOBS, ids=lambda x: getattr(x, "__name__", str(x)))
def test_table_job_writes_every_row(spark, data_dir, scratch, run, query, refuses, single):
    root = f"{data_dir}/odd"
    out = os.path.join(scratch, "out")
    run(spark, root, out)
    lines = read_output(out)
    if query is not None:
        assert len(lines) == query(spark, root).count()
    if single:
        assert len(part_files(out)) == 1
    if refuses:
        with pytest.raises(Exception):
            run(spark, root, out)
    else:
        run(spark, root, out)
        assert len(read_output(out)) == len(lines)


def test_ordered_outputs_follow_their_sort_keys(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    genres = os.path.join(scratch, "genres")
    jobs.run_genre_count(spark, root, genres)
    names = [line.split("\t")[0] for line in read_output(genres)]
    assert names == sorted(names, key=lambda x: x.encode("utf-8"))
    best = os.path.join(scratch, "best")
    jobs.run_top_fantasy_movies(spark, root, best)
    averages = [float(line.rsplit("\t", 1)[1]) for line in read_output(best)]
    assert averages == sorted(averages) and len(averages) == 10
    staff = os.path.join(scratch, "staff")
    jobs.run_top_paid_employees(spark, root, staff)
    salaries = [int(line.split("|")[2]) for line in read_output(staff)]
    assert salaries == sorted(salaries) and len(salaries) == 3


def test_matrix_lines_and_tuple_lines(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = os.path.join(scratch, "product")
    jobs.run_sparse_matrix_multiply(spark, root, out)
    first = read_output(out)[0]
    label, value = first.split("\t")
    assert label.startswith("C,") and len(label.split(",")) == 3 and int(value) == int(value)
    lenient = os.path.join(scratch, "lenient")
    jobs.run_weekday_trip_totals_lenient(spark, root, lenient)
    assert all(line.startswith("(") and line.endswith(")") and line.count(",") >= 3 for line in read_output(lenient))


def test_strict_table_jobs_fail_on_the_odd_tables_and_write_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    for run in (jobs.run_weekday_trip_totals, jobs.run_top_video_categories):
        out = os.path.join(scratch, run.__name__)
        with pytest.raises(Exception):
            run(spark, root, out)
        assert part_files(out) == []

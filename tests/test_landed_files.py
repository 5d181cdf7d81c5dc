"""Folders of landed text files: line numbering, routing, parsing and the file jobs."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import jobs, landed
from tallyframe.sources.text import read_lines
from tests.helpers import part_files, read_output, write_files

# Made-up landed files.
MOVIES_DAT = [
    "1::Moon Harbor (1995)::Adventure|Fantasy",
    "2::Iron Road: Part II (1998)::Action|Drama",
    "3::Glass Forest, The (2001)::Fantasy",
    "4::Night Owl (2003)::Drama| Fantasy",
    "5::Unseen (2004)::Fantasy",
    "6::Zero Hour (2005)::Fantasy||Drama",
    "7::Ash Crown (2006)::Dark Fantasy",
]
RATINGS_DAT = [
    "10::1::5::1000", "11::1::4::1001", "10::2::5::1002", "10::3::3::1003", "11::3::4::1004", "12::3::4::1005",
    "10::4::5::1006", "10::6::0::1007", "10::7::5::1008", "10::99::5::1009", "junk",
]
EMPLOYEES_TXT = ["1|D1|5000|Ari", "2|D1|7000|Bo", "3|D2|6000|Cy", "4|D2|9000|Di|extra", "4|D2|9000|Di", "5|D3|6000|Ed"]


def test_read_lines_numbers_lines_across_file_splits(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)] + ["", "  ", "tab\there", "cr\rinside"]
    root = write_files(os.path.join(scratch, "in"), {"a/big.txt": lines, "b/small.txt": ["one", "", "three"]})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_lines(spark, root)
        assert df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(r.path, r.line_no): r.value for r in rows}
    assert len(rows) == len(lines) + 3
    assert all(got[("a/big.txt", i + 1)] == line for i, line in enumerate(lines))
    assert [got[("b/small.txt", i)] for i in (1, 2, 3)] == ["one", "", "three"]
    assert {r.file_name for r in rows} == {"big.txt", "small.txt"}


def test_routing_and_short_lines(spark):
    lines = spark.createDataFrame(
        [("x/relation_a", 1, "1|2|K1"), ("x/relation_b", 1, "K1|d"), ("x/movies.dat", 1, "a::b::"),
         ("x/movies.dat", 2, "a:::"), ("x/movies.dat", 3, ""), ("x/ratings.dat", 1, "::"), ("x/other", 1, "z")],
        "path string, line_no long, value string",
    )
    sides = sorted((r.side, r.path) for r in landed.route(lines).collect())
    assert sides == [("a", "x/relation_a"), ("b", "x/relation_b")]
    kept = sorted((r.path, r.line_no) for r in landed.long_enough(lines).collect())
    assert kept == [("x/movies.dat", 1), ("x/movies.dat", 2)]


def test_parsers_set_invalid_lines_aside(spark):
    lines = spark.createDataFrame(
        [("p/relation_a", 1, " 7 | 12 |K1| extra"), ("p/relation_a", 2, "1||5|K1"), ("p/relation_a", 3, "x|1|K1"),
         ("p/employees.txt", 1, "1|D1| 5|n"), ("p/employees.txt", 2, "2|D1|5|n|more"),
         ("p/matrix_a.csv", 1, "matrix_a,1,2,3,,"), ("p/matrix_a.csv", 2, "matrix_a,1, 2,3"),
         ("p/ratings.dat", 1, "1::2::4.5::60"), ("p/ratings.dat", 2, "1::2::N/A::60"), ("p/ratings.dat", 3, "1::2::3")],
        "path string, line_no long, value string",
    )
    products, bad_products = landed.parse_products(lines)
    assert [tuple(r)[2:] for r in products.orderBy("line_no").collect()] == [(7, 12, "K1"), (1, 5, "K1")]
    assert [r.line_no for r in bad_products.collect()] == [3]
    staff, _ = landed.parse_employees(lines)
    assert [r.emp_id for r in staff.collect()] == [2]
    cells, bad_cells = landed.parse_matrices(lines)
    assert [tuple(r)[2:] for r in cells.collect()] == [("matrix_a", 1, 2, 3)]
    assert [r.line_no for r in bad_cells.collect()] == [2]
    rated, _ = landed.parse_ratings(lines)
    assert sorted((r.line_no, r.rating, r.rated_at is None) for r in rated.collect()) == [(1, 4.5, False), (3, 3.0, True)]
    kinds = sorted((r.kind, r.line_no) for r in landed.rejects(lines).collect())
    assert kinds == [("employees.txt", 1), ("matrix_a.csv", 2), ("ratings.dat", 2), ("relation_a", 3)]


def test_top_fantasy_job_from_files(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"movies.dat": MOVIES_DAT, "ratings.dat": RATINGS_DAT})
    out = os.path.join(scratch, "out")
    jobs.run_top_fantasy_movies_from_files(spark, src, out)
    assert part_files(out) == ["part-00000-" + part_files(out)[0][len("part-00000-"):]]
    assert read_output(out) == ["Glass Forest, The (2001)\t3.6666666666666665", "Moon Harbor (1995)\t4.5"]


def test_top_fantasy_job_fails_on_non_numeric_stars_of_a_fantasy_film(spark):
    lines = spark.createDataFrame(
        [("movies.dat", i + 1, x) for i, x in enumerate(MOVIES_DAT)]
        + [("ratings.dat", 1, "10::2::oops::1"), ("ratings.dat", 2, "10::3::4::1")],
        "path string, line_no long, value string",
    )
    assert [r.movie_id for r in landed.top_fantasy_from_lines(lines).collect()] == ["3"]
    bad = lines.union(spark.createDataFrame([("ratings.dat", 3, "10::3::oops::1")], lines.schema))
    with pytest.raises(Exception, match="without numeric stars"):
        landed.top_fantasy_from_lines(bad).collect()


def test_top_paid_job_from_files(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"d/employees.txt": EMPLOYEES_TXT})
    out = os.path.join(scratch, "out")
    jobs.run_top_paid_employees_from_files(spark, src, out)
    assert read_output(out) == ["3|D2|6000|Cy", "2|D1|7000|Bo", "4|D2|9000|Di"]


def test_file_jobs_fail_on_bad_lines_and_write_nothing(spark, scratch):
    src = write_files(
        os.path.join(scratch, "in"),
        {"movies.dat": MOVIES_DAT + ["junk"], "employees.txt": EMPLOYEES_TXT + ["9|D9|l000|Zed"]},
    )
    for run in (jobs.run_genre_count_from_files, jobs.run_top_paid_employees_from_files):
        out = os.path.join(scratch, run.__name__)
        with pytest.raises(Exception, match="malformed"):
            run(spark, src, out)
        assert part_files(out) == []


def test_matrix_job_from_files_reads_both_files_as_one_bag(spark, scratch):
    src = write_files(
        os.path.join(scratch, "in"),
        {"matrix_a.csv": ["matrix_a,0,0,1", "matrix_a,0,1,2", "matrix_b,1,1,6"],
         "matrix_b.csv": ["matrix_b,0,0,4", "matrix_b,1,0,5", "other,0,0,9", "matrix_a,1,1,3"]},
    )
    out = os.path.join(scratch, "out")
    jobs.run_sparse_matrix_multiply_from_files(spark, src, out)
    assert sorted(read_output(out)) == ["C,0,0\t14", "C,0,1\t12", "C,1,0\t15", "C,1,1\t18"]
    with pytest.raises(Exception):
        jobs.run_sparse_matrix_multiply_from_files(spark, src, out)


def test_lookup_job_from_files_routes_by_name(spark, scratch):
    src = write_files(
        os.path.join(scratch, "in"),
        {"relation_a": ["1|100|K1", "2|250|K1", "3|75|K2", "4|40|K9"],
         "relation_b": ["K1|Kitchen tools", "K2|Books, used", "K3|Garden", "K1|Cookware"]},
    )
    out = os.path.join(scratch, "out")
    jobs.run_product_category_lookup_from_files(spark, src, out)
    assert sorted(read_output(out)) == ["1\t100 Kitchen tools", "2\t250 Kitchen tools", "3\t75 Books, used", "4\t40 "]


def test_read_delimited_types_by_position_in_both_dialects(spark, scratch):
    from tallyframe.sources.delimited import Field, read_delimited

    # Made-up product lines: an empty field, an extra field, a bad price and a padded id.
    src = write_files(os.path.join(scratch, "in"), {"relation_a": ["1||5|K1", "2|7|K2|extra", "3|x|K3", " 4 |8|K4"]})
    fields = [Field("product_id", "bigint"), Field("price", "int"), Field("code")]
    good, bad = read_delimited(spark, src, fields, "|", "tokens", strip_all=True)
    assert sorted((r.product_id, r.price, r.code) for r in good.collect()) == [(1, 5, "K1"), (2, 7, "K2"), (4, 8, "K4")]
    assert [r.value for r in bad.collect()] == ["3|x|K3"]
    positional, rest = read_delimited(spark, src, fields, "|", "fields")
    assert sorted(r.product_id for r in positional.collect()) == [2]
    assert len(rest.collect()) == 3


def test_trip_job_from_files_totals_and_fails_on_bad_lines(spark, scratch):
    # Made-up trip report lines, padded and unpadded dates.
    good = ["B001, 1/1/2015 ,10,100", "B001,01/08/2015,20,150", "B001,1/4/2015,5,40", "B002,1/5/2015,7,70"]
    src = write_files(os.path.join(scratch, "in"), {"trips.csv": good})
    out = os.path.join(scratch, "out")
    jobs.run_weekday_trip_totals_from_files(spark, src, out)
    assert read_output(out) == ["B001,SUN\t40,5", "B001,THR\t250,30", "B002,MON\t70,7"]
    for bad in ["B003,2/30/2015,1,2", "B003,1/2/2015,1,2x", "B003,1/2/2015,1"]:
        lines = spark.createDataFrame(
            [("trips.csv", i + 1, x) for i, x in enumerate(good + [bad])], "path string, line_no long, value string"
        )
        with pytest.raises(Exception, match="malformed trip line"):
            landed.weekday_totals_from_lines(lines).collect()


def test_lookup_job_from_files_fails_on_a_short_category_line(spark, scratch):
    src = write_files(
        os.path.join(scratch, "in"),
        {"relation_a": ["1|100|K1"], "relation_b": ["K1|Kitchen tools", "K2"]},
    )
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception, match="malformed category line"):
        jobs.run_product_category_lookup_from_files(spark, src, out)
    assert part_files(out) == []


def test_failed_strict_run_keeps_the_previous_output(spark, scratch):
    good = write_files(os.path.join(scratch, "good"), {"movies.dat": MOVIES_DAT})
    bad = write_files(os.path.join(scratch, "bad"), {"movies.dat": MOVIES_DAT + ["cut line"]})
    out = os.path.join(scratch, "out")
    jobs.run_genre_count_from_files(spark, good, out)
    before = read_output(out)
    assert before == ["Action\t1", "Adventure\t1", "Dark Fantasy\t1", "Drama\t3", "Fantasy\t5"]
    with pytest.raises(Exception, match="malformed film line"):
        jobs.run_genre_count_from_files(spark, bad, out)
    assert read_output(out) == before

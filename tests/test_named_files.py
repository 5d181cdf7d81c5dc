"""Jobs over files of any name: equal to SQL over the landed lines, and nothing written after a bad line."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import jobs, named_files
from tests.compare import assert_same_rows, duckdb_views
from tests.helpers import part_files, read_output, write_files

QUERIES = {
    named_files.genre_count_untrimmed_from_files_job: named_files.GENRE_COUNT_UNTRIMMED_FROM_FILES_SQL,
    named_files.weekday_trip_totals_lenient_from_files_job: named_files.WEEKDAY_TRIP_TOTALS_LENIENT_FROM_FILES_SQL,
    named_files.top_video_categories_from_files_job: named_files.TOP_VIDEO_CATEGORIES_FROM_FILES_SQL,
    named_files.product_category_merge_from_files_job: named_files.PRODUCT_CATEGORY_MERGE_FROM_FILES_SQL,
    named_files.product_category_joins_from_files_job: named_files.PRODUCT_CATEGORY_JOINS_FROM_FILES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_equals_sql(spark, data_dir, query, scale):
    root = f"{data_dir}/{scale}"
    expected = duckdb_views(root).sql(QUERIES[query]).fetchall()
    assert_same_rows(query(spark, root).collect(), expected)
    assert expected


# Made-up input files, a bad line for each, and the lines that the good ones give.
FILES = {
    jobs.run_genre_count_untrimmed_from_files: (["1::A:: Drama|Drama||x", "2::B::Drama"], "3::C", {" Drama 1", "Drama 2", "x 1"}),
    jobs.run_weekday_trip_totals_lenient_from_files: (["B1,2/30/2023,1,2", "B1,3/2/2023 x,1,3", "B1, 3/2/2023,4,5"], "B1,3/2/2023,1", {"(B1,THR,5,2)", "(B1,,5,4)"}),
    jobs.run_top_video_categories_from_files: (["v|u|1|Pets|4.0", "v||1|Pets|9|2"], "v|u|1|Pets|x", {"9\t2.0", "Pets\t4.0"}),
}


@pytest.mark.parametrize("run", FILES, ids=lambda run: run.__name__)
def test_files_of_any_name(spark, scratch, run):
    good, bad, expected = FILES[run]
    write_files(scratch, {"in/my file.txt": good, "in/bad.txt": [bad]})
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        run(spark, f"{scratch}/in", out)
    assert part_files(out) == []
    run(spark, f"{scratch}/in/my file.txt", out)
    assert set(read_output(out)) == expected


def test_relation_files(spark, scratch):
    # Made-up products and categories; one code has two descriptions, one a space before it.
    products, categories = ["1|10|K1", "2||20| K1|x", "3|30|K9"], ["K1|Pets", "K1|Cats", "K2|Cars"]
    write_files(scratch, {"in/relation_a": products, "in/codes": categories, "bad": ["K1"]})
    out = os.path.join(scratch, "merged")
    jobs.run_product_category_merge_from_files(spark, f"{scratch}/in", out)
    assert sorted(read_output(out)) == ["1\t10 Cats", "1\t10 Pets", "2\t20 Cats", "2\t20 Pets"]
    prefix = os.path.join(scratch, "joined")
    with pytest.raises(Exception):
        jobs.run_product_category_joins_from_files(spark, f"{scratch}/in/relation_a", prefix, f"{scratch}/bad")
    jobs.run_product_category_joins_from_files(spark, f"{scratch}/in/relation_a", prefix, f"{scratch}/in/codes")
    inner = ["(K1,1,10,Cats)", "(K1,1,10,Pets)"]
    left, right = ["( K1,2,20,)", "(K9,3,30,)"], ["(K2,,,Cars)"]
    found = {suffix: sorted(read_output(prefix + suffix)) for suffix in jobs.JOIN_SUFFIXES.values()}
    assert found == {"_join": inner, "_leftOuterJoin": sorted(inner + left), "_rightOuterJoin": sorted(inner + right), "_fullOuterJoin": sorted(inner + left + right)}
    with pytest.raises(Exception):
        jobs.run_product_category_joins_from_files(spark, f"{scratch}/in/relation_a", prefix, f"{scratch}/in/codes")

"""Input forms of text readers, and outputs that must not be half written."""

from __future__ import annotations

import pytest

from tallyframe.operators.sketches import approx_heavy_hitters
from tallyframe.plans import jobs
from tallyframe.sources.text import read_lines


def _films(folder):
    folder.mkdir()
    (folder / "movies.dat").write_text("1::Salt Harbor (1962)::Drama|War\n2::Tide, The (1975)::Drama\n")
    (folder / "notes.txt").write_text("not a film\n")
    return folder


@pytest.mark.parametrize("form", ["with space", "plus+sign", "plain/movies.dat", "pla*"])
def test_every_input_form_gives_the_same_counts(spark, tmp_path, form):
    _films(tmp_path / form.partition("/")[0].replace("*", "in"))
    jobs.run_genre_count_from_files(spark, str(tmp_path / form), str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["Drama\t2", "War\t1"]


def test_missing_input_leaves_old_output(spark, tmp_path):
    old = tmp_path / "out"
    spark.createDataFrame([("kept",)], "value string").write.text(str(old))
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "notes.txt").write_text("x\n")
    with pytest.raises(FileNotFoundError):
        jobs.run_genre_count_from_files(spark, str(tmp_path / "empty"), str(old))
    assert [r.value for r in spark.read.text(str(old)).collect()] == ["kept"]


def test_only_named_files_are_opened(spark, tmp_path):
    folder = _films(tmp_path / "in")
    assert {r.path for r in read_lines(spark, str(folder), "movies.dat").collect()} == {"movies.dat"}


def test_four_joins_write_nothing_when_one_folder_exists(spark, tmp_path):
    spark.createDataFrame([(1, 5, "K1")], "product_id long, price int, code string").write.parquet(str(tmp_path / "t/products.parquet"))
    spark.createDataFrame([("K1", "tea")], "code string, description string").write.parquet(str(tmp_path / "t/categories.parquet"))
    (tmp_path / "o_rightOuterJoin").mkdir()
    with pytest.raises(FileExistsError):
        jobs.run_product_category_joins(spark, str(tmp_path / "t"), str(tmp_path / "o"))
    assert sorted(p.name for p in tmp_path.glob("o*")) == ["o_rightOuterJoin"]


def test_flat_counts_still_name_k_items(spark):
    words = spark.range(100_000).selectExpr("concat('w', id % 50000) as word")
    found = approx_heavy_hitters(words, "word", 20).collect()
    assert len({r.word for r in found}) == 20
    assert all(abs(r.n - 2) <= 100 for r in found)

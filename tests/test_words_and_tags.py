"""Word splitting at single spaces and genre tokens, on small made-up rows."""

from __future__ import annotations

import os

import pytest
from tallyframe.operators.words import explode_words, word_count
from tallyframe.plans import jobs, movies
from tests.helpers import read_output, write_files

# Made-up lines: doubled, leading and trailing spaces, an empty line and a blank line.
LINES = ["to be or not to be", "To  be,", "", " be ", "  "]


def test_word_count_keeps_empty_words_case_and_punctuation(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = {(r.word, r.n) for r in word_count(df, "line").collect()}
    assert got == {("to", 2), ("be", 3), ("or", 1), ("not", 1), ("To", 1), ("be,", 1), ("", 3)}


def test_explode_words_positions_rebuild_the_line(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(LINES + ["a\tb  c   "])], "line_no long, line string")
    rows = explode_words(df, "line", keep=["line_no"], pos="pos").collect()
    by_line: dict[int, list[tuple[int, str]]] = {}
    for r in rows:
        by_line.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(LINES + ["a\tb  c   "]):
        words = [w for _, w in sorted(by_line.get(i, []))]
        if line.strip(" ") == "" and line != "":
            assert words == []
        else:
            assert " ".join(words) == line.rstrip(" ")


def test_word_count_job_over_files_writes_tuples(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"words.txt": LINES})
    out = os.path.join(scratch, "out")
    jobs.run_word_count_over_files(spark, src, out)
    assert sorted(read_output(out)) == sorted(["(to,2)", "(be,3)", "(or,1)", "(not,1)", "(To,1)", "(be,,1)", "(,3)"])


# Made-up film rows in the catalogue layout.
FILMS = [
    (1, "Moon Harbor (1995)", "Adventure|Fantasy"),
    (2, "Iron Road: Part II (1998)", "Action|Drama"),
    (3, "Glass Forest, The (2001)", "Fantasy"),
    (4, "Night Owl (2003)", "Drama| Fantasy"),
    (5, "Unseen (2004)", "Fantasy"),
    (6, "Zero Hour (2005)", "Fantasy||Drama"),
    (7, "Ash Crown (2006)", "Dark Fantasy"),
    (8, "No Genres (2007)", None),
]


def _films(spark):
    return spark.createDataFrame(FILMS, "movie_id long, title string, genres string")


def test_genre_counts_trimmed_and_untrimmed(spark):
    trimmed = {(r.genre, r.n) for r in movies.genre_counts(_films(spark), trim=True).collect()}
    assert trimmed == {("Action", 1), ("Adventure", 1), ("Dark Fantasy", 1), ("Drama", 3), ("Fantasy", 5)}
    untrimmed = dict((r.genre, r.n) for r in movies.genre_counts(_films(spark), trim=False).collect())
    assert untrimmed["Fantasy"] == 4 and untrimmed[" Fantasy"] == 1


def test_genre_count_job_writes_sorted_lines(spark, scratch):
    root = os.path.join(scratch, "tables")
    _films(spark).write.parquet(os.path.join(root, "movies.parquet"))
    out = os.path.join(scratch, "out")
    jobs.run_genre_count(spark, root, out)
    assert read_output(out) == ["Action\t1", "Adventure\t1", "Dark Fantasy\t1", "Drama\t3", "Fantasy\t5"]
    jobs.run_genre_count(spark, root, out)  # replaces existing output
    assert len(read_output(out)) == 5


def test_untrimmed_genre_job_refuses_existing_output(spark, scratch):
    root = os.path.join(scratch, "tables")
    _films(spark).write.parquet(os.path.join(root, "movies.parquet"))
    out = os.path.join(scratch, "out")
    jobs.run_genre_count_untrimmed(spark, root, out)
    assert "Fantasy 4" in read_output(out) and " Fantasy 1" in read_output(out)
    with pytest.raises(Exception):
        jobs.run_genre_count_untrimmed(spark, root, out)


def test_command_line_runs_a_job_with_k(spark, scratch):
    from tallyframe.__main__ import JOBS, main

    assert {"top_fantasy_movies", "genre_count_from_files", "product_category_joins"} <= set(JOBS)
    root = os.path.join(scratch, "tables")
    _films(spark).write.parquet(os.path.join(root, "movies.parquet"))
    # Made-up ratings: film 5 averages 5.0, film 3 averages 4.0.
    spark.createDataFrame(
        [(1, 3, 4.0, None), (2, 5, 5.0, None), (3, 1, 1.0, None)],
        "user_id long, movie_id long, rating double, rated_at timestamp",
    ).write.parquet(os.path.join(root, "ratings.parquet"))
    out = os.path.join(scratch, "out")
    main(["top_fantasy_movies", root, out, "--k", "2"])
    assert read_output(out) == ["Glass Forest, The (2001)\t4.0", "Unseen (2004)\t5.0"]

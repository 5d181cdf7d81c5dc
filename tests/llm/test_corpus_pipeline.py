"""The whole pipeline over small made-up tables: which documents each stage drops."""

from __future__ import annotations

import random

import corpus_pipeline


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", "the seven grey boats left the old harbour before the first light of day")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_what_they_should(spark, scratch):
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(n))
    whole, copied = prose(80), prose(60)
    texts = {
        1: whole, 2: copied, 3: copied + " end", 4: copied,  # one of the copies stays
        5: None, 6: "", 7: "too short", 8: "the same five words again " * 20,  # fail the quality rules
        9: f"{prose(30)} THE seven grey boats, left the old harbour before the first light {prose(30)}",  # holds a benchmark passage
        10: prose(3000),
    }
    _tables(spark, scratch, [(k, text, None, "own", k) for k, text in texts.items()] + [(1, whole, None, "own", 1)])
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in packed} == {1, 2, 10}
    # Repeated rows are copies too.
    assert sum(row.length for row in packed if row.doc_id == 1) == next(row.doc_tokens for row in packed if row.doc_id == 1)


def test_an_empty_table_gives_no_sequences(spark, scratch):
    _tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0

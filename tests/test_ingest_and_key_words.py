"""Whole deliveries: every line in exactly one output; changed lines; and key words by counting in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import regex

from tallyframe.operators.aggregates import apply_bag_difference, bag_difference
from tallyframe.operators.words import key_words
from tallyframe.plans import ingest
from tallyframe.plans.text import document_key_words
from tallyframe.session import run_folder
from tests.compare import assert_same_rows, duckdb_views
from tests.helpers import write_files


def _accepted(kind: str, line: str) -> bool:
    """The rules of each file kind in plain Python."""
    def fields(sep):
        found = line.split(sep)
        while found and not found[-1] and line:
            found.pop()
        return found

    pieces = lambda sep: [piece for piece in line.split(sep) if piece]
    blank = "".join(map(chr, range(33)))
    whole = lambda text, bits: bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    if kind in ("movies.dat", "ratings.dat"):
        found = fields("::")
        return len(found) >= 2 if kind == "movies.dat" else len(found) >= 3 and bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", found[2]))
    if kind.startswith("matrix"):
        found = fields(",")
        return len(found) >= 4 and all(whole(text, 32) for text in found[1:4])
    found = pieces("," if kind == "trips.csv" else "|")
    numbers = {"relation_a": ((0, 64), (1, 32)), "relation_b": (), "employees.txt": ((0, 64), (2, 32)), "trips.csv": ((2, 32), (3, 32))}[kind]
    least = {"relation_a": 3, "relation_b": 2}.get(kind, 4)
    return len(found) >= least and all(whole(found[k].strip(blank), bits) for k, bits in numbers)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_every_landed_line_is_accepted_or_rejected(spark, data_dir, scale):
    table = spark.read.parquet(f"{data_dir}/{scale}/landed_lines.parquet").collect()
    expected: dict = {}
    for row in table:
        kind = row.path.rsplit("/", 1)[-1]
        if kind in ingest.LAYOUTS:
            ok = _accepted(kind, row.line)
            n = expected.setdefault(row.path, [kind, 0, 0, 0])
            n[1], n[2], n[3] = n[1] + 1, n[2] + ok, n[3] + (not ok)
    found = ingest.landed_folder_ingest_job(spark, f"{data_dir}/{scale}").collect()
    assert {r.path: [r.kind, r.lines, r.accepted, r.rejected] for r in found} == expected


def test_a_folder_of_files_gives_typed_tables_and_rejects(spark, scratch):
    # Made-up files with spaces around numbers, a cut line, a blank one and a file of no known kind.
    write_files(scratch, {"a/employees.txt": ["7 |D01| 500|Ann|x", "8|D01|9", ""], "b/relation_a": ["1|2|K01", "x|2|K01"], "b/other.txt": ["?"], "b/ratings.dat": ["u::m::4.5::9", "u::m::x"]})
    output = run_folder(spark, "ingest-test")
    found = ingest.ingest_folder(spark, scratch, output).collect()
    assert {(r.kind, r.lines, r.accepted, r.rejected) for r in found} == {("employees.txt", 3, 1, 2), ("relation_a", 2, 1, 1), ("ratings.dat", 2, 1, 1)}
    assert [tuple(r)[1:] for r in spark.read.parquet(f"{output}/accepted/employees.txt").collect()] == [(1, 7, "D01", 500, "Ann")]
    rejected = {(r.kind, r.line_no, r.value) for r in spark.read.parquet(f"{output}/rejected").collect()}
    assert rejected == {("employees.txt", 2, "8|D01|9"), ("employees.txt", 3, ""), ("relation_a", 2, "x|2|K01"), ("ratings.dat", 2, "u::m::x")}


def test_changes_turn_one_delivery_into_the_other(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same_rows(ingest.landed_folder_changes(spark, root).collect(), duckdb_views(root).sql(ingest.LANDED_FOLDER_CHANGES_SQL).fetchall())
    trips, clean = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("trips", "clean_trips"))
    change = bag_difference(trips, clean, trips.columns)
    assert change.count() and bag_difference(apply_bag_difference(trips, change, trips.columns), clean, trips.columns).count() == 0
    assert bag_difference(trips, trips, trips.columns).count() == 0


def _counted(texts, k):
    words = {doc: Counter(word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)) for doc, text in texts.items()}
    spread = Counter(word for counts in words.values() for word in counts)
    rows = []
    for doc, counts in words.items():
        scored = [(-round(n * math.log(len(words) / spread[word]), 6), word, n) for word, n in counts.items() if spread[word] < len(words)]
        rows += [(doc, rank + 1, word, n, -score) for rank, (score, word, n) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


def test_key_words_equal_plain_counting(spark, data_dir):
    texts = {1: "Straße, STRASSE Ὀδυσσεύς ΟΔΟΣ odos² 12 १२", 2: "a-b a_b A b the", 3: "the ΟΔΟΣ. the café café", 4: "", 5: "the 🙂 z z z", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(tuple(r) for r in key_words(docs, "doc_id", "text", 3).collect()) == _counted({k: t for k, t in texts.items() if t is not None}, 3)
    stored = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect() if r.text is not None}
    found = sorted(tuple(r) for r in document_key_words(spark, f"{data_dir}/sf0.001").collect())
    assert found == _counted(stored, 10)


@pytest.mark.parametrize("common", [0, 30, 500_000])
def test_few_words_are_shuffled_to_find_key_words(spark, monkeypatch, common):
    monkeypatch.setattr("tallyframe.operators.words.COMMON_WORDS", common, raising=False)
    rng = random.Random(7)
    texts = {doc: " ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.choice([0, 3, 400]))) + " all" for doc in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = key_words(docs, "doc_id", "text", 5)
    assert sorted(tuple(r) for r in found.collect()) == _counted(texts, 5)
    # Words are counted where the texts are read, not shuffled by document and word.
    assert "hashpartitioning(doc_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\(doc_id#\w+, word", plan)


def test_texts_of_one_document_count_together(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a c"), (None, "d"), (None, "d e"), (2, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.word, r.n) for r in key_words(docs, "doc_id", "text").collect()}
    assert found == {(1, "a", 2), (1, "b", 1), (1, "c", 1), (None, "d", 2), (None, "e", 1), (2, "b", 1)}

"""Fill-in-middle against a plain version that cuts Python strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyframe.llm import fill_in_middle as fim


def _plain_version(key, text, unit, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digits = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text
    if h4 % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "percent"), [("line", 100), ("character", 100), ("line", 40)])
def test_equals_plain_version_and_restores(spark, unit, percent, monkeypatch):
    monkeypatch.setattr(fim, "BLOCK_BYTES", 300)
    rng = random.Random(5)
    # Made-up texts with characters of one to four bytes, line feeds, carriage returns and half marks.
    pieces = ["a", "word ", "é", "漢字", "🙂", "\n", "\n\n", "\r\n", "<", "<S", "P>", " "]
    texts = ["", None, "\n", "x", "x\n", "has <P> inside", "<M>", "🙂" * 500 + "\n" + "y" * 500]
    texts += ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(k, text, "own", k) for k, text in enumerate(texts)] + [(None, "a\nb\nc", None, None), (9, texts[9], "own", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").coalesce(1)
    result = fim.fill_in_middle(docs, unit, percent)
    assert result.columns == ["doc_id", "form", "n", "fim"]
    found = result.select("doc_id", "fim.*", fim.restored_text(result.fim.output, result.fim.form)).collect()
    assert [tuple(row[1:6]) for row in found] == [_plain_version(key, text, unit, percent) for key, text, *_ in rows]
    assert [row[6] for row in found] == [text or "" for _, text, *_ in rows]


def test_empty_table_and_unknown_unit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError, match="unit must be"):
        fim.fill_in_middle(docs, "word")


def test_stored_documents_restore(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {row.doc_id: hashlib.sha256((row.text or "").encode()).hexdigest() for row in docs.collect()}
    found = fim.rearranged_documents(spark, f"{data_dir}/sf0.001").collect()
    assert {row.doc_id: row.restored_sha256 for row in found} == texts
    assert {row.form for row in found} >= {"psm", "spm"}

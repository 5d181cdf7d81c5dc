"""Finds passwords, keys and tokens in texts, all kinds in one pass over the bytes of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.automaton import Rule, Scanner

NAMES = re.sub("[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", "(password|passwd|secret|token|api_?key)")
BASE_RULES = (
    Rule("assign", NAMES + """["']?[ ]*[:=][ ]*["']?[A-Za-z0-9+/_.=-]+""", least_tail=6),
    Rule("access", "AKIA[A-Z0-9]+", least_tail=16),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Formats that services publish for their keys, and keys and passwords in their usual wrapping.
RULES = (
    *BASE_RULES,
    Rule("code_host_token", "gh[pousr]_[A-Za-z0-9]+", least_tail=36),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", least_tail=10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least_tail=20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"


def text_spans(scanner: Scanner, text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each match in ``text``, counted in characters, by start and then rule."""
    data = text.encode()
    found = scanner.spans(data)
    if found and len(data) > len(text):
        places, at, chars = {}, 0, 0
        for place in sorted({place for begin, _, end in found for place in (begin, end)}):
            chars += len(data[at:place].decode())
            places[place], at = chars, place
    else:
        places = {place: place for begin, _, end in found for place in (begin, end)}
    return [(scanner.rules[rule].kind, places[begin], places[end]) for begin, rule, end in found]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, result: str = "secrets", keep_text: bool = True) -> DataFrame:
    """``docs`` with the secrets of column ``text`` in a column ``result``: their ``kind``, ``start`` and ``end``.

    Matches of one kind never overlap and the leftmost wins; those of different kinds may overlap.
    A null text has none. ``result`` must not be a column of ``docs``.
    """
    kept = [name for name in docs.columns if keep_text or name != "text"]
    scanner = Scanner(list(rules))
    schema = docs.select(*kept, F.lit(None).cast(SPANS).alias(result)).schema
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in text_spans(scanner, text.as_py() or "")] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(spans, span_type)], names=[*kept, result])

    return docs.mapInArrow(scan, schema)


def masked_text(text: Column, secrets: Column) -> Column:
    """``text`` with every character of a secret replaced by ``*``; ``secrets`` as ``find_secrets`` returns them."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add(state: Column, span: Column) -> Column:
        begin, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        between = F.substring(text, state["at"] + 1, begin - state["at"])
        return F.struct(F.concat(state["done"], between, F.repeat(F.lit("*"), end - begin)).alias("done"), end.alias("at"))

    return F.aggregate(secrets, start, add, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text))))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of secrets in every document, with counts of the three general kinds, to mask or drop them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    general = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda span: span["kind"].isin(general))
    return find_secrets(docs, keep_text=False).select(
        "doc_id", *(count(kind) for kind in general), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )

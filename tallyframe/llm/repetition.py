"""Quality rules for texts, led by how much of a text repeats itself.

A suffix array over the words of each text puts equal passages next to each other. The longest
common prefixes of neighbours give, for every word, the longest passage that starts there and
occurs again in the text. The union of these passages is the repeated part. A text is rejected
if that part is too large, or if one passage that repeats is too long.

The suffixes of many texts are sorted at once, each text apart from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused_column

FIND_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]").search
SYMBOLS = "#*$%&|<>"
# Texts are sorted together up to about this many words; a longer text is sorted alone.
BATCH_WORDS = 200_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the longest sequence that starts there and also starts elsewhere.

    Lengths under 4 are given as 0. The suffix array is built by prefix doubling: ranks of
    prefixes of 1, 2, 4, ... symbols, where only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _first_of_equal(symbols[order])
    levels, tied, width = [rank.copy()], _tied(order, rank), 1
    while len(tied):
        ahead = tied + width
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        key = rank[tied] * (n + 1) + second + 1
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        # A group of ties keeps its place in the order; within it, ranks count from its start.
        groups = rank[tied]
        rank[tied] = groups + _first_of_equal(key) - _first_of_equal(groups)
        levels.append(rank.copy())
        tied, width = _tied(tied, rank), 2 * width
    longest = np.zeros(n, np.int64)
    if len(levels) < 4:
        return longest
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    alike = np.flatnonzero(levels[2][suffixes[:-1]] == levels[2][suffixes[1:]])
    left, right = suffixes[alike], suffixes[alike + 1]
    common = np.zeros(len(alike), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += same << k
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, the index of the first equal entry."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def _tied(ordered: np.ndarray, rank: np.ndarray) -> np.ndarray:
    ranks = rank[ordered]
    same = ranks[1:] == ranks[:-1]
    return ordered[np.r_[False, same] | np.r_[same, False]]


def measure_texts(texts: list[str], least_words: int = 5) -> dict[str, list[int]]:
    """``MEASURES`` of each text. ``n_repeat_words`` counts the words in passages of ``least_words`` that recur."""
    words = [FIND_WORDS(text) for text in texts]
    counts = np.array([len(found) for found in words], np.int64)
    repeated = longest = np.zeros(len(texts), np.int64)
    if counts.sum():
        codes, distinct = pd.factorize(np.array([word for found in words for word in found], dtype=object))
        owner = np.repeat(np.arange(len(texts)), counts)
        lengths = repeat_lengths(owner * len(distinct) + codes)
        lengths[lengths < least_words] = 0
        at = np.arange(len(lengths))
        covered = np.maximum.accumulate(at + lengths) > at
        repeated = np.bincount(owner, covered, len(texts)).astype(np.int64)
        longest = longest.copy()
        np.maximum.at(longest, owner, lengths)
    lines = [[line for line in text.split("\n") if HAS_WORD(line)] for text in texts]
    return {
        "n_words": counts.tolist(),
        "word_chars": [sum(map(len, found)) for found in words],
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(found) - len(set(found)) for found in lines],
        "n_repeat_words": repeated.tolist(),
        "longest_repeat": longest.tolist(),
    }


def add_repetition(docs: DataFrame, result: str = "repetition", keep_text: bool = True, least_words: int = 5) -> DataFrame:
    """``docs`` with ``MEASURES`` of column ``text`` in a struct column ``result``. A null text has no words."""
    kept = [name for name in docs.columns if keep_text or name != "text"]

    def measure(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, texts = 0, 0, []
            for k, text in enumerate(batch["text"]):
                texts.append(text.as_py() or "")
                size += len(texts[-1]) // 6
                if size > BATCH_WORDS or k + 1 == len(batch):
                    measures = measure_texts(texts, least_words)
                    found = pa.StructArray.from_arrays([pa.array(measures[name], pa.int64()) for name in MEASURES], MEASURES)
                    part = batch.select(kept).slice(start, len(texts))
                    yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*kept, result])
                    start, size, texts = k + 1, 0, []

    schema = docs.select(*kept, F.struct(*(F.lit(0).cast("long").alias(name) for name in MEASURES)).alias(result)).schema
    return docs.mapInArrow(measure, schema)


def base_failed(found: Column) -> Column:
    """Under 10 words, or over a fifth of the words in repeated passages of five words."""
    return (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])


def is_kept(found: Column, most_repeated: float = 0.2, longest: int = 30, most_symbols: float = 0.1) -> Column:
    """The verdict on a text with measures ``found``.

    Rejected are texts that fail the base rules, repeat more than the share ``most_repeated`` of
    their words or one passage of more than ``longest`` words, or have more than the share
    ``most_symbols`` of markup symbols among the characters of their words.
    """
    repeats = (found["n_repeat_words"] > most_repeated * found["n_words"]) | (found["longest_repeat"] > longest)
    return ~(base_failed(found) | repeats | (found["n_symbols"] > most_symbols * found["word_chars"]))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with their columns as they were."""
    result = unused_column(docs, "repetition")
    return add_repetition(docs, result).where(is_kept(F.col(result))).drop(result)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts of words, symbols and repeats, and whether it is fit for training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = F.col("repetition")
    return add_repetition(docs, keep_text=False).select(
        "doc_id", *(found[name].alias(name) for name in MEASURES[:5]), base_failed(found).alias("base_failed"), is_kept(found).alias("kept"), found["longest_repeat"].alias("longest_repeat")
    )

"""Free text: words cut at single spaces, counted exactly or estimated.

Table ``text_lines(doc, line_no, line)``. Very frequent words are combined per task
before the shuffle, and long lines are exploded inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_k
from tallyframe.operators.sketches import approx_heavy_hitters
from tallyframe.operators.words import explode_words as explode_line_words
from tallyframe.operators.words import key_words, word_count
from tallyframe.plans import duckdb_sql as _d
from tallyframe.sources.tables import read_table

TOP_WORDS_K = 20


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def most_frequent(lines: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """``rank, word, n``: the k most frequent words, ties to the smaller word."""
    return top_k(word_count(lines, "line"), k, [F.col("n").desc(), F.col("word").asc()], rank="rank")


def estimated_most_frequent(lines: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """``rank, word, n``: the k most frequent words from a bounded frequent-items summary."""
    hits = approx_heavy_hitters(explode_line_words(lines, "line"), "word", k)
    return top_k(hits, k, [F.col("n").desc(), F.col("word").asc()], rank="rank")


# --- queries over a folder of tables -----------------------------------------------------


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over all lines."""
    return word_count(_lines(spark, root), "line")


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words."""
    return most_frequent(_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words, estimated from a bounded-memory summary."""
    return estimated_most_frequent(_lines(spark, root))


def document_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies per document."""
    return word_count(_lines(spark, root), "line", by=["doc"])


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence of each line, numbered from 1 within its line."""
    return explode_line_words(_lines(spark, root), "line", keep=["doc", "line_no"], pos="pos")


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_WORDS = f"words AS (SELECT doc, unnest({_d.words('line')}) AS word FROM text_lines)"

def document_key_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most characteristic words of every document of ``documents``."""
    return key_words(read_table(spark, root, "documents"), "doc_id", "text")


WORD_COUNT_JOB_SQL = f"WITH {_WORDS} SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"

TOP_WORDS_SQL = f"""
WITH {_WORDS},
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM counts)
SELECT rank::INTEGER AS rank, word, n::BIGINT AS n FROM ranked WHERE rank <= 20
"""

DOCUMENT_WORD_COUNTS_SQL = f"WITH {_WORDS} SELECT doc, word, count(*)::BIGINT AS n FROM words GROUP BY doc, word"

EXPLODE_WORDS_SQL = f"""
SELECT doc, line_no, unnest(generate_series(1, len(ws)))::INTEGER AS pos, unnest(ws) AS word
FROM (SELECT doc, line_no, {_d.words('line')} AS ws FROM text_lines)
"""

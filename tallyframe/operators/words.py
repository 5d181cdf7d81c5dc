"""Words of text lines, split at every single space and counted exactly, and the key words of documents."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.functions.text import java_fields
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.operators.relational import join_dimension
from tallyframe.session import checkpoint_root

# The functions below travel to the workers by value, so executors need no installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most widespread words that every task knows: at most so many, and so many bytes of text.
COMMON_WORDS, COMMON_BYTES = 500_000, 50_000_000
TEXTS_AT_ONCE = 2_000
# More than rounding to six decimals can change a score.
ROUNDING = 1e-5


def explode_words(df: DataFrame, line: str = "line", keep: Sequence[str] = (), pos: str | None = None) -> DataFrame:
    """One row per space-separated piece of ``line``: ``keep..., [pos], word``.

    Leading and doubled spaces yield the empty word ''; trailing spaces yield nothing; an
    empty line yields one ''; a line of only spaces yields none. Case, tabs, punctuation
    and accents stay inside words. ``pos`` numbers pieces from 1 within their line.
    """
    pieces = java_fields(line, " ")
    if pos is None:
        return df.select(*keep, F.explode(pieces).alias("word"))
    exploded = df.select(*keep, F.posexplode(pieces).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).alias(pos), "word")


def word_count(df: DataFrame, line: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every word, optionally per ``by`` columns: ``by..., word, n``.

    Counted with a partial aggregate before the shuffle, so very frequent words cost
    one row per task rather than one row per occurrence.
    """
    words = explode_words(df, line, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def letter_words(text: Column | str) -> Column:
    """The longest runs of letters, combining marks and decimal digits of any alphabet, in lower case."""
    c = F.col(text) if isinstance(text, str) else text
    pieces = lambda c: F.array_remove(F.split(c, r"[^\p{L}\p{M}\p{Nd}]+"), "")
    # Beyond ASCII a letter's lower case can depend on the letters around it, so words are lowered one by one.
    ascii_only = F.octet_length(c) == F.char_length(c)
    return F.when(ascii_only, pieces(F.lower(c))).otherwise(F.transform(pieces(c), F.lower))


def key_words(docs: DataFrame, doc: str, text: str, k: int = 10) -> DataFrame:
    """``doc, rank, word, n, score``: the ``k`` words of each document that are frequent in it and rare in the others.

    The score is ``n * ln(documents / documents with the word)`` in six decimals; ties go to the smaller word.
    Words of all documents and documents without text are left out. Every task knows how rare the most widespread
    words are, so it hands on only the few words of a document that can be among its ``k`` best.
    """
    known = docs.where(F.col(text).isNotNull())
    total, most_rows = known.groupBy(doc).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.max("n")).first()
    words = known.select(doc, letter_words(text).alias("words"))
    checkpoint_root(docs.sparkSession)
    spread = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held_by")).checkpoint()
    if (most_rows or 0) > 1:  # The texts of a document count together, wherever they are stored.
        counts = words.select(doc, F.explode("words").alias("word")).groupBy(doc, "word").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = _likely_key_words(words, doc, spread, total or 0, k)
    rare = spread.where(F.col("held_by") < F.lit(total)).select("word", F.ln(F.lit(float(total or 0)) / F.col("held_by")).alias("rarity"))
    scored = join_dimension(counts, rare, "word").select(doc, "word", "n", F.round(F.col("n") * F.col("rarity"), 6).alias("score"))
    return top_k_per_group(scored, doc, k, [F.col("score").desc(), F.col("word").asc()])


def _likely_key_words(words: DataFrame, doc: str, spread: DataFrame, total: int, k: int) -> DataFrame:
    """``doc, word, n`` of all words that can be among the ``k`` best of their row, and of few others."""
    # Words are taken by the number of binary digits of held_by, the most widespread first, while the list stays small.
    digits = F.length(F.bin("held_by"))
    sizes = spread.groupBy(digits.alias("digits")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("word")).alias("size"))
    least, n, size = total + 1, 0, 0
    for level in sorted(sizes.collect(), reverse=True):
        n, size = n + level.n, size + level.size
        if n > COMMON_WORDS or size > COMMON_BYTES:
            break
        least = 2 ** (level.digits - 1)
    common = spread.where(F.col("held_by") >= least).toArrow()
    common_words, held_by = common["word"].combine_chunks(), common["held_by"].to_numpy()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place is for all other words: held by one document at least and by fewer than ``least``.
        highest = np.log(total / np.append(held_by, 1))
        lowest = np.log(total / np.append(held_by, max(1, least - 1)))
        for whole in batches:
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                found = pc.list_flatten(batch["words"]).dictionary_encode()
                distinct = found.dictionary
                pairs = pc.list_parent_indices(batch["words"]).to_numpy().astype("int64") * len(distinct) + found.indices.to_numpy()
                pairs, n = np.unique(pairs, return_counts=True)
                row, word = np.divmod(pairs, max(1, len(distinct)))
                place = pc.fill_null(pc.index_in(distinct, common_words), len(common_words)).to_numpy()[word]
                # A row's k-th highest of the lowest possible scores is reached by k words at least.
                least_scores = n * lowest[place]
                order = np.lexsort((-least_scores, row))
                sizes = np.bincount(row, minlength=len(batch))
                kth = np.cumsum(sizes) - sizes + k - 1
                bar = np.full(len(batch), -np.inf)
                bar[sizes >= k] = least_scores[order[kth[sizes >= k]]]
                kept = n * highest[place] >= bar[row] - ROUNDING
                columns = [batch[doc].take(pa.array(row[kept])), distinct.take(pa.array(word[kept])), pa.array(n[kept])]
                yield pa.RecordBatch.from_arrays(columns, names=[doc, "word", "n"])

    return words.mapInArrow(likely, StructType([words.schema[doc], StructField("word", StringType()), StructField("n", LongType())]))

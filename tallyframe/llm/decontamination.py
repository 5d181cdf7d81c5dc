"""Finds passages of test sets inside training texts through a positional inverted index.

The index holds where terms occur: text, term and positions. Only terms that decide are indexed,
the two rarest of each window of a test item, so common words cost nothing. Their lists are
shifted by the terms' places in the item and intersected, which leaves the few places where a
window may start. There, every word of the item is compared with the text. Lists that meet only
roughly give the places of edited passages, with words inserted, missing or replaced.

All steps are DataFrame operations. Equal texts share their postings and are checked once.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused_column
from tallyframe.llm.storage import stored

# Candidate texts are marked in this many buckets, which bounds what is broadcast to find them.
BUCKETS = 1 << 20
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text: letters, digits and all beyond ASCII, with A to Z in lower case.

    The first and the last entry are empty if the text starts or ends with something else.
    """
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate(), but also changes letters beyond ASCII.
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(lowered, NOT_WORD)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, not at every use."""
    return F.transform(F.array(value), body)[0]


def count_words(words: Column) -> Column:
    ends = (F.get(words, F.lit(0)) == "").cast("int") + ((F.size(words) > 1) & (F.get(words, F.size(words) - 1) == "")).cast("int")
    return (F.size(words) - ends).cast("long")


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms``: ``term``, ``text_key`` and the ``positions`` of the term in that text."""
    # The key is worked out first: next to the explode it would be hashed once per word.
    words = docs.select(_text_key().alias("text_key"), split_words(F.col("text")).alias("words"))
    words = words.select("text_key", F.posexplode("words").alias("position", "term"))
    return words.join(terms, "term").groupBy("term", "text_key").agg(F.collect_set("position").alias("positions"))


def rarest_terms(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``items`` (``item``, ``words``) with ``pairs``: for each window the places of its two rarest terms."""
    places = items.select("item", F.posexplode("words").alias("place", "term"))
    wanted = stored(places.select("term").distinct(), "test-terms")
    counts = docs.select(F.explode(split_words(F.col("text"))).alias("term")).join(wanted, "term").groupBy("term").count()
    ranked = places.join(counts, "term", "left").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count")))).alias("ranked"))
    by_count = F.transform("ranked", lambda x: F.struct(x["count"], x["place"]))
    width = F.least(F.lit(window), F.size("ranked"))
    rarest = lambda start: F.slice(F.array_sort(F.slice(by_count, start, width)), 1, 2)["place"]
    return items.join(ranked.select("item", F.transform(F.sequence(F.lit(1), F.size("ranked") - width + 1), rarest).alias("pairs")), "item")


def candidate_places(postings: DataFrame, items: DataFrame, near: int = 0) -> DataFrame:
    """``text_key``, ``item`` and ``start``: where an item would begin, given the rarest terms of a window.

    The rarest term fixes the start. The second one may be up to ``near`` words from its place.
    """
    places = items.select("item", "words", F.explode(F.array_distinct(F.flatten("pairs"))).alias("place"))
    places = places.select("item", "place", F.get("words", F.col("place")).alias("term"))
    # Most texts hold one rare term of an item and no second; only the others are looked at more closely.
    hits = postings.join(places, "term").groupBy("text_key", "item").agg(F.collect_list(F.struct("place", "positions")).alias("hits"))
    both = lambda pair: F.forall(pair, lambda place: F.array_contains(F.col("hits")["place"], place))
    hits = hits.join(items.select("item", "pairs"), "item").where(F.exists("pairs", both)).select("text_key", "item", F.inline("hits"))
    shifted = hits.select("text_key", "item", "place", F.explode("positions").alias("position"))
    off = F.explode(F.array(*map(F.lit, range(-near, near + 1)))).alias("off") if near else F.lit(0).alias("off")
    shifted = shifted.select("text_key", "item", "place", (F.col("position") - F.col("place")).alias("start"), off)
    met = shifted.groupBy("text_key", "item", (F.col("start") + F.col("off")).alias("start")).agg(
        F.collect_set("place").alias("met"), F.collect_set(F.when(F.col("off") == 0, F.col("place"))).alias("exact")
    )
    # A pair holds the place of the rarest term first; an item of one word has no second one.
    fits = lambda pair: F.array_contains("exact", pair[0]) & F.forall(pair, lambda place: F.array_contains("met", place))
    return met.join(items.select("item", "pairs"), "item").where(F.exists("pairs", fits)).select("text_key", "item", "start")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def _marked(keys: DataFrame, key: str, bucket: str) -> DataFrame:
    """The buckets of ``keys``, at most ``BUCKETS`` numbers, for a broadcast join."""
    return F.broadcast(keys.select(_bucket(key).alias(bucket)).distinct())


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10, near: int = 0) -> DataFrame:
    """Where windows of the items occur in the texts, one row per distinct text with a match.

    ``items`` has ``item_id`` and ``text``. A window is ``window`` words in a row, or a shorter item
    as a whole. ``matches`` lists, per item and place, its ``item_id``, the ``width`` of its windows, the
    ``starts`` of the windows found, counted in the text's words, and ``near_starts``. These are windows that an
    edited text holds roughly: the two rarest terms are there, at most ``near`` words further apart
    or closer, and all but ``near`` words lie within ``near`` places of their own. Items and texts
    that are null or without words match nothing.
    """
    words = F.filter(split_words(F.col("text")), lambda word: word != "")
    known = items.select(F.col("item_id").cast("string"), words.alias("words")).where(F.size("words") > 0).distinct()
    known = stored(known.withColumn("item", F.monotonically_increasing_id()), "test-items")
    known = stored(rarest_terms(docs, known, window), "rarest-terms")
    terms = known.select(F.explode(F.transform(F.flatten("pairs"), lambda place: F.get("words", place))).alias("term")).distinct()
    postings = stored(index_terms(docs, terms), "postings")

    found = candidate_places(postings, known, near).join(known.select("item", "item_id", "words", "pairs"), "item")
    places = found.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "words", "pairs", "start")).alias("places"))
    places = stored(places, "places")
    # Only texts with a candidate are moved, and of equal texts one from each task.
    texts = docs.select(_text_key().alias("text_key"), "text").withColumn("bucket", _bucket("text_key"))
    texts = texts.join(_marked(places, "text_key", "bucket"), "bucket", "left_semi")
    texts = texts.groupBy("text_key").agg(F.any_value("text").alias("text")).join(places, "text_key")

    def windows(place: Column, text_words: Column) -> Column:
        width = F.least(F.lit(window), F.size(place["words"]))
        starts = F.sequence(F.lit(0), F.size(place["words"]) - width)
        # get() gives null outside the text.
        fits = lambda word, at: F.coalesce(F.get(text_words, at) == word, F.lit(False)).cast("int")
        total = lambda flags, k: F.aggregate(F.slice(flags, k + 1, width), F.lit(0), lambda n, x: n + x)
        equal = F.transform(place["words"], lambda word, k: fits(word, place["start"] + k))
        whole = _let(equal, lambda equal: F.filter(starts, lambda k: total(equal, k) == width))
        roughly = F.array().cast("array<int>")
        if near:
            around = range(-near, near + 1)
            close = F.transform(place["words"], lambda word, k: F.greatest(*(fits(word, place["start"] + k + off) for off in around)))
            # The window's own rarest terms must be there, the first of them in its place.
            led = lambda equal, close, pair: (F.get(equal, pair[0]) == 1) & F.forall(pair, lambda at: F.get(close, at) == 1)
            edited = lambda equal, close: lambda k: (total(equal, k) < width) & (total(close, k) >= width - near) & led(equal, close, F.get(place["pairs"], k))
            roughly = _let(equal, lambda equal: _let(close, lambda close: F.filter(starts, edited(equal, close))))
        placed = lambda found: F.transform(found, lambda k: place["start"] + k)
        return F.struct(place["item_id"].alias("item_id"), width.alias("width"), placed(whole).alias("starts"), placed(roughly).alias("near_starts"))

    found = _let(split_words(F.col("text")), lambda text_words: F.transform("places", lambda place: windows(place, text_words)))
    matches = F.filter(found, lambda match: F.size(match["starts"]) + F.size(match["near_starts"]) > 0)
    return texts.select("text_key", matches.alias("matches")).where(F.size("matches") > 0)


def document_overlap(docs: DataFrame, items: DataFrame, window: int = 10, near: int = 0) -> DataFrame:
    """Per row of ``docs``: its words, those inside test passages, and the items these come from.

    ``near_ids`` are the items that the text holds in edited form only. An item without an id counts
    towards ``n_hit`` only.
    """
    counted = stored(docs.select("doc_id", _text_key().alias("text_key"), count_words(split_words(F.col("text"))).alias("n_words")), "word-counts")
    inside = F.flatten(F.transform("matches", lambda m: F.flatten(F.transform(m["starts"], lambda k: F.sequence(k, k + m["width"] - 1)))))
    ids = lambda starts: F.array_sort(F.array_compact(F.array_distinct(F.transform(F.filter("matches", lambda m: F.size(m[starts]) > 0), lambda m: m["item_id"]))))
    hits = phrase_matches(docs, items, window, near).select(
        "text_key", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), ids("starts").alias("item_ids"),
        F.array_except(ids("near_starts"), ids("starts")).alias("near_ids"),
    )
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return counted.join(hits, "text_key", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), listed("item_ids"), listed("near_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no window of an item, with their columns as they were.

    Only rows whose text shares a bucket with a found one are moved to be compared by key.
    """
    key, bucket = unused_column(docs, "text_key"), unused_column(docs, "text_bucket")
    found = stored(phrase_matches(docs, items, window).select(F.col("text_key").alias(key)), "contaminated")
    keyed = docs.withColumn(key, _text_key()).withColumn(bucket, _bucket(key))
    marked = _marked(found, key, bucket)
    clean = keyed.join(marked, bucket, "left_anti")
    rest = keyed.join(marked, bucket, "left_semi").join(found, key, "left_anti")
    return clean.select(docs.columns).unionByName(rest.select(docs.columns))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark, to keep test answers out of training.

    ``n_near`` counts the items that a document holds with up to two words inserted, missing or replaced.
    """
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return document_overlap(docs, items, near=2).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near"),
    )

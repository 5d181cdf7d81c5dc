"""Finds near-duplicate texts with MinHash signatures and confirms them on whole shingle sets.

One permutation: each shingle is hashed once, the hash names one of 128 bins, and a bin keeps its
smallest value. An empty bin copies a filled one that a fixed random sequence picks (optimal
densification). Groups of five bins are the bands; texts that agree in a band share a bucket.

Equal texts are reduced to one first. In each bucket, texts are compared with one centre, not
with each other, so candidates grow with the bucket's size and not with its square. Texts that
this leaves outside their bucket's largest component are then compared with all others in it, many
at once, so that no link within a bucket is lost and only links leave the task. Two texts at the threshold miss each other in all 25 bands less than
once in 10,000 times.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused_column
from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import stored

FIND_WORDS = re.compile(rb"[^\x20\x09-\x0D]+").findall
BINS, BANDS, ROWS = 128, 25, 5
EMPTY = np.uint64(2**64 - 1)
# Of 128 signature bits, unrelated texts differ in 64 or so, texts at the threshold in about 10.
MOST_DIFFERENT_BITS = 48
# A larger bucket is compared in parts of about this many shingles.
PART_SHINGLES = 300_000
SIGNATURE = "doc_id long, text_key binary, n_shingles long, bands array<long>, bits_a long, bits_b long"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``words`` words of each text: owners, ascending, and 64-bit hashes.

    Only A to Z are lower-cased. A text with fewer words is one shingle, one without words has none.
    """
    found = [FIND_WORDS((text or "").encode().lower()) for text in texts]
    counts = np.array([len(x) for x in found], np.int64)
    if not counts.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes, distinct = pd.factorize(np.array([word for x in found for word in x], dtype=object))
    hashed = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[codes]
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    whole = np.zeros(len(owner), np.uint64)
    for k in range(words):
        inside = left > k
        whole[inside] = _mix(whole[inside] + hashed[np.flatnonzero(inside) + k] + np.uint64(k + 1))
    starts = (left >= words) | (place == 0)
    owner, whole = owner[starts], whole[starts]
    order = np.lexsort((whole, owner))
    owner, whole = owner[order], whole[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    return owner[new], whole[new]


def signatures(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """An (n, BINS) array of the smallest hash per bin, with empty bins filled. Texts without shingles stay empty."""
    filled = np.full((n, BINS), EMPTY)
    np.minimum.at(filled, (owner, (hashes >> np.uint64(57)).astype(np.int64)), hashes & np.uint64(2**57 - 1))
    source, step = filled.copy(), 0
    row, place = np.nonzero((filled == EMPTY) & (filled != EMPTY).any(axis=1, keepdims=True))
    while len(row):
        donor = (_mix(place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step + 1)) % np.uint64(BINS)).astype(np.int64)
        value = source[row, donor]
        filled[row, place] = value
        row, place, step = row[value == EMPTY], place[value == EMPTY], step + 1
    return filled


def _sign(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches):
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                owner, hashes = shingle_hashes(batch["text"].to_pylist(), words)
                found = signatures(owner, hashes, len(batch))
                band = np.zeros((len(batch), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = _mix(band + found[:, k * BANDS : (k + 1) * BANDS] + np.uint64(k + 1))
                bits = np.packbits((_mix(found) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64).ravel()))
                counts = pa.array(np.bincount(owner, minlength=len(batch)).astype(np.int64))
                columns = [batch["doc_id"], batch["text_key"], counts, bands, pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "bands", "bits_a", "bits_b"])

    return docs.select(F.col("doc_id").cast("long"), _text_key(), "text").mapInArrow(sign, SIGNATURE)


def _text_key():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("text_key")


def _plausible(a: str, b: str, percent: int):
    """Whether sizes and signature bits leave room for a link between two texts."""
    differ = F.bit_count(F.col(f"{a}.bits_a").bitwiseXOR(F.col(f"{b}.bits_a"))) + F.bit_count(F.col(f"{a}.bits_b").bitwiseXOR(F.col(f"{b}.bits_b")))
    smaller, larger = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (differ <= MOST_DIFFERENT_BITS) & (100 * smaller >= percent * larger)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are alike enough."""
    def compare(batches):
        for whole in batches:
            for start in range(0, len(whole), 200):
                batch, linked = whole.slice(start, 200), []
                for texts in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True):
                    owner, hashes = shingle_hashes(list(texts), words)
                    both = len(hashes) - len(np.unique(hashes))
                    linked.append(100 * both >= percent * (len(hashes) - both))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left, right = (texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_outside(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) of the texts outside their bucket's largest component, one to each component they touch.

    ``members`` has ``bucket``, ``node``, ``component``, ``outside`` and ``parts``, the number of parts
    its bucket is cut into. Each task compares the outsiders of one part with the texts of another.
    """
    def compare(key, rows):
        part, node, component = (rows[name].to_numpy() for name in ("part", "node", "component"))
        left = np.flatnonzero(rows["outside"].to_numpy() & (part == key[1].as_py()))
        right = part == key[2].as_py()
        owner, hashes = shingle_hashes(rows["text"].to_pylist(), words)
        distinct, codes = np.unique(hashes, return_inverse=True)
        sizes = np.bincount(owner, minlength=len(node))
        starts, links = np.cumsum(sizes) - sizes, []
        for x in left:
            own = np.zeros(len(distinct), np.int32)
            own[codes[starts[x] : starts[x] + sizes[x]]] = 1
            both = np.add.reduceat(own[codes], starts).astype(np.int64)
            linked = np.flatnonzero(right & (component != component[x]) & (100 * both >= percent * (sizes + sizes[x] - both)))
            links += [(node[x], node[y]) for y in linked[np.unique(component[linked], return_index=True)[1]]]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    cell = lambda i, j: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))
    as_right = F.transform(every, lambda i: cell(i, F.col("part")))
    as_left = F.transform(every, lambda j: cell(F.col("part"), j))
    dealt = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(as_right, as_left)).otherwise(as_right)))
    rows = dealt.select("bucket", "cell.i", "cell.j", "node", "component", "outside", "part").join(texts, "node")
    return rows.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, percent: int = 85) -> tuple[DataFrame, DataFrame]:
    """Signed rows, and the distinct texts with their component.

    Texts are linked if ``percent`` of the union of their sets of ``words``-word shingles is common
    to both. The first table has a row per document (``doc_id``, ``text_key``, ``n_shingles``), the
    second per distinct text with shingles: ``text_key``, its smallest ``doc_id``, ``n_rows`` (the
    rows with both) and ``component_id``, the smallest ``doc_id`` of all texts reachable by links.
    Null ids are passed over unless a component has no other. Texts without words are linked
    with nothing.
    """
    signed = stored(_sign(docs, words), "signatures")
    copies = signed.where("n_shingles > 0").groupBy("text_key", "doc_id").agg(F.count("*").alias("n_rows"), F.first(F.struct("n_shingles", "bands", "bits_a", "bits_b")).alias("signature"))
    first = F.min_by(F.struct("doc_id", "n_rows", "signature"), F.coalesce("doc_id", F.lit(2**63 - 1)))
    nodes = copies.groupBy("text_key").agg(first.alias("first")).select("text_key", "first.doc_id", "first.n_rows", "first.signature.*")
    # Nodes are numbered in the order of doc_id, so a component's smallest node has its smallest id.
    nodes = stored(nodes.orderBy(F.col("doc_id").asc_nulls_last()).withColumn("node", F.monotonically_increasing_id()), "texts")

    member = F.struct("node", "n_shingles", "bits_a", "bits_b").alias("member")
    buckets = nodes.select(F.explode("bands").alias("bucket"), member)
    centres = buckets.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(buckets.join(centres, "bucket"), "buckets")
    in_buckets = shared.select(F.col("member.node").alias("node")).distinct().join(nodes.select("node", "text_key"), "node")
    keyed = docs.select(_text_key(), "text")
    texts = stored(keyed.join(in_buckets, "text_key").groupBy("node").agg(F.first("text").alias("text")), "bucket-texts")

    star = shared.where("member.node <> centre.node").where(_plausible("centre", "member", percent))
    star = star.select(F.col("centre.node").alias("a"), F.col("member.node").alias("b")).distinct()
    links = stored(_confirm(star, texts, words, percent), "star-links")
    found = connected_components(links)

    # What is left: buckets that still hold several components. Of buckets with the same texts one is enough.
    labelled = shared.select("bucket", "member.node", "member.n_shingles").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("texts"))
    split = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.bit_xor("texts").alias("texts"))
    split = split.where("components > 1").groupBy("texts", "n", "size").agg(F.min(F.struct("bucket", "largest.component")).alias("one"))
    split = split.select("one.bucket", F.col("one.component").alias("largest"), F.ceil(F.col("size") / PART_SHINGLES).alias("parts"))
    members = labelled.join(split, "bucket").select("bucket", "node", "component", (F.col("component") != F.col("largest")).alias("outside"), "parts")
    found = connected_components(links.unionByName(_links_outside(members, texts, words, percent)))

    smallest = nodes.select(F.col("node").alias("component"), F.col("doc_id").alias("component_id"))
    component = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).join(smallest, "component")
    return signed.select("doc_id", "text_key", "n_shingles"), component.select("text_key", "doc_id", "n_rows", "component_id", (F.col("component") == F.col("node")).alias("is_first"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest ``doc_id``.

    Of repeated rows with that id and text one stays. Rows without words stay.
    """
    _, texts = near_duplicates(docs, words, percent)
    key, chosen = unused_column(docs, "text_key"), texts.where("is_first")
    keyed = docs.withColumn(key, _text_key())
    same = lambda side: (keyed[key] == side["text_key"]) & keyed["doc_id"].eqNullSafe(side["doc_id"])
    once, often = chosen.where("n_rows = 1"), chosen.where("n_rows > 1")
    single = keyed.join(once, same(once), "left_semi")
    repeated = keyed.join(often, same(often), "left_semi").dropDuplicates([key])
    empty = keyed.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return single.unionByName(repeated).unionByName(empty).drop(key)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of each document and whether it is the one to keep."""
    rows, texts = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = rows.join(texts.select("text_key", "component_id"), "text_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

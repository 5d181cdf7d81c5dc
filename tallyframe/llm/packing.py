"""Packs tokenized documents into training sequences of one length.

Documents are dealt at random into groups of about ``group_size``, or fewer if they are long. Within a group, texts are
tokenized, cut into pieces no longer than a sequence, and placed longest first into the
first sequence with room (first-fit decreasing). A tournament tree over the sequences' free
room finds that sequence in logarithmic time. Groups are independent, so the work spreads
over any number of tasks and a task holds one group at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.encoding import encoder, tokenizer_file

GROUP_BYTES = 32_000_000
PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class FreeRoom:
    """A tournament tree over bins; each inner node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Take ``size`` from the first bin that has it; return the bin and its room before."""
        room, node = self.room, 1
        if room[1] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        before, taken = room[node], node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return taken, before


def first_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """For each size, its bin and its offset there. Equal sizes keep their order."""
    sizes = list(sizes)
    order = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    # Two bins filled less than half would have been one, so this many always suffice.
    tree = FreeRoom(2 * sum(sizes) // capacity + 1, capacity)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for k in order:
        taken, room = tree.place(sizes[k])
        placed[k] = (taken, capacity - room)
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool = False, length: int = 2048,
    group_size: int = 2048, seed: int = 17,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    A document is the ids of its whole text followed by ``end_id``; a null text counts as
    empty. ``start`` counts the document's ids before the piece, ``ids`` holds the piece as
    little-endian unsigned 32-bit numbers. Sequences hold at most ``length`` ids and their
    pieces leave no gap, so padding is needed at the end only. Each row of ``docs`` is packed
    by itself, repeated and null ``doc_id`` included. ``tokenizer`` is the path of a
    vocabulary file that every worker can read. ``docs`` should be a stored table: a row's
    group depends on its place there.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-size["rows"] // group_size), -(-size["bytes"] // GROUP_BYTES))

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, keeps_space).encode_all, struct.pack("<I", end_id)
        pieces = []
        for batch in batches:
            for doc, found in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                ids = found.tobytes() + end
                total = len(ids) // 4
                pieces += [(doc, at, min(length, total - at), total, ids[4 * at : 4 * (at + length)]) for at in range(0, total, length)]
        placed = first_fit_decreasing((piece[2] for piece in pieces), length)
        first = key[0].as_py() << 32
        for at in range(0, len(pieces), 2000):
            doc, start, size, total, ids = zip(*pieces[at : at + 2000], strict=True)
            taken, offset = zip(*placed[at : at + 2000], strict=True)
            whole = [pa.array(x, pa.int64()) for x in (doc, start, size, total, [first + k for k in taken], offset)]
            yield pa.RecordBatch.from_arrays([*whole, pa.array(ids, pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    dealt = rows.withColumn("pack_group", F.floor(F.rand(seed) * groups).cast("long"))
    return dealt.groupBy("pack_group").applyInArrow(pack, PIECE_COLUMNS)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 2,048 ids, each piece with a checksum of its ids."""
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences, to lay out training data."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))

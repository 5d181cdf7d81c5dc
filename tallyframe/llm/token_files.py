"""Token ids of documents in flat binary files, with constant-time access by document key.

A shard is two files. ``.ids`` holds nothing but ids, document after document in ascending key
order, as little-endian unsigned numbers of 16 bits, or of 32 bits for vocabularies over 65,536
entries. ``.index`` holds that width, the keys, where each document starts, and a minimal perfect
hash from key to document with a stored fingerprint per key. Readers always return 32-bit ids.

Tasks write files under names of their own attempt. A manifest table names the files of the
attempts that succeeded, so files of a lost or repeated task are never read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.encoding import encoder, tokenizer_file
from tallyframe.llm.storage import new_folder, open_store, stored_batches

MANIFEST_COLUMNS = "task int, part int, file string, first_key long, last_key long, n_docs long, n_keyless long, n_tokens long"
FOUND = "doc_id long, start long, ids binary"
BATCH_IDS = 2_000_000
SHARD_IDS = 250_000_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys (the splitmix64 finisher over a seeded start)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash of distinct integer keys to the positions they were given at.

    Each level hashes the keys that are left into twice as many places. A key alone in its
    place is settled there, the others go on to the next level. A settled key's slot is the
    number of settled places before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, positions: np.ndarray):
        self.levels, self.fingerprints, self.positions = levels, fingerprints, positions
        ends = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - 1 + end for level, end in zip(levels, ends[:-1], strict=True)]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            place = _mix(left, len(levels)) % np.uint64(2 * len(left))
            alone = np.bincount(place.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[place]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slots = index._slots(keys)
        index.fingerprints[slots] = _mix(keys, -1).astype(np.uint32)
        index.positions[slots] = np.arange(len(keys))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            place = _mix(keys[left], seed) % np.uint64(len(level))
            settled = level[place]
            slots[left[settled]] = ranks[place[settled]]
            left = left[~settled]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position, or -1. An absent key passes its fingerprint once in 2^32 times."""
        slots = self._slots(keys)
        if not len(self.positions):
            return slots
        found = (slots >= 0) & (self.fingerprints[slots] == _mix(keys, -1).astype(np.uint32))
        return np.where(found, self.positions[slots], -1)


class TokenShard:
    """Reads one shard: whole documents in order, or one by key."""

    def __init__(self, file: str):
        self.store, self.path = open_store(file)
        with self.store.open_input_stream(f"{self.path}.index") as stream:
            saved = np.load(io.BytesIO(stream.read()))
        self.keys, self.has_key, self.starts = saved["keys"], saved["has_key"], saved["starts"]
        self.width = int(saved["width"])
        self.first = saved["first"]  # the first document of each distinct key
        levels = [np.unpackbits(saved[f"level{k}"])[:n].astype(bool) for k, n in enumerate(saved["sizes"])]
        self.index = KeyIndex(levels, saved["fingerprints"], saved["positions"])

    def documents_of(self, keys: np.ndarray) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, start and ids of every document stored under one of ``keys``; absent keys have none."""
        at = np.unique(self.index.find(keys))
        at = at[at >= 0]
        if not len(at):
            return
        # Keys that follow each other in the file are read in one go.
        ends = np.append(self.first[1:], len(self.keys))
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            yield from self._read(int(self.first[run[0]]), int(ends[run[-1]]))

    def documents_without_key(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Start and ids of each document that was stored without a key. They come first."""
        return self._read(0, int((~self.has_key).sum()))

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, start and ids of each document, a bounded number of ids in memory at once."""
        return self._read(0, len(self.keys))

    def _read(self, first: int, last: int) -> Iterator[tuple[int | None, int, bytes]]:
        with self.store.open_input_file(f"{self.path}.ids") as payload:
            while first < last:
                until = int(np.searchsorted(self.starts, self.starts[first] + BATCH_IDS))
                until = min(last, max(first + 1, until - 1))
                begin = int(self.starts[first])
                block = payload.read_at(self.width * (int(self.starts[until]) - begin), self.width * begin)
                block = np.frombuffer(block, f"<u{self.width}").astype("<u4").tobytes()
                for k in range(first, until):
                    a, b = int(self.starts[k]), int(self.starts[k + 1])
                    yield int(self.keys[k]) if self.has_key[k] else None, a, block[4 * (a - begin) : 4 * (b - begin)]
                first = until


class ShardWriter:
    """Writes the two files of one shard, the ids as they come and the index at the end."""

    def __init__(self, file: str, width: int):
        self.file, self.width = file, width
        self.store, self.path = open_store(file)
        self.payload = self.store.open_output_stream(f"{self.path}.ids")
        self.keys: list[int | None] = []
        self.lengths: list[int] = []
        self.n_tokens = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids))
        self.n_tokens += len(ids)
        self.payload.write(ids.astype(f"<u{self.width}").tobytes())

    def close(self) -> dict:
        """Finish both files and return the manifest's columns about them."""
        self.payload.close()
        has_key = np.array([key is not None for key in self.keys], bool)
        values = np.array([key or 0 for key in self.keys], np.int64)
        distinct, first = np.unique(values[has_key], return_index=True)
        index = KeyIndex.build(distinct)
        levels = {f"level{k}": np.packbits(level) for k, level in enumerate(index.levels)}
        keyless = int((~has_key).sum())
        buffer = io.BytesIO()
        np.savez(
            buffer, width=np.array(self.width), keys=values, has_key=has_key, starts=np.cumsum([0, *self.lengths]), first=first + keyless,
            fingerprints=index.fingerprints, positions=index.positions, sizes=np.array([len(x) for x in index.levels], np.int64), **levels,
        )
        with self.store.open_output_stream(f"{self.path}.index") as stream:
            stream.write(buffer.getvalue())
        ends = (int(distinct[0]), int(distinct[-1])) if len(distinct) else (None, None)
        return {"file": self.file, "first_key": ends[0], "last_key": ends[1], "n_docs": len(self.keys), "n_keyless": keyless, "n_tokens": self.n_tokens}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, keeps_space: bool = True) -> DataFrame:
    """Write the ids of every whole text, each followed by ``end_id``, and return the manifest.

    A null text counts as empty. Shards follow each other in ascending ``doc_id`` order with
    null ids first. Rows that repeat a ``doc_id`` are all kept; many of them are split over
    shards, since a random number orders them. A shard ends with the document that brings it to
    ``SHARD_IDS`` ids. ``folder`` must be new and within reach of every worker, as must the path ``tokenizer``.
    """
    def write(batches):
        vocabulary, task = encoder(tokenizer, keeps_space), TaskContext.get()
        width = 2 if max(end_id + 1, vocabulary.tokenizer.get_vocab_size()) <= 1 << 16 else 4
        types = {"task": pa.int32(), "part": pa.int32(), "file": pa.string()}
        shard, part = None, 0

        def row():
            found = {"task": task.partitionId(), "part": part, **shard.close()}
            return pa.RecordBatch.from_arrays([pa.array([value], types.get(name, pa.int64())) for name, value in found.items()], names=list(found))

        for batch in batches:
            for key, ids in zip(batch["doc_id"].to_pylist(), vocabulary.encode_all(batch["text"]), strict=True):
                shard = shard or ShardWriter(f"{folder}/shard-{task.partitionId():06d}-{part:04d}-{task.taskAttemptId()}", width)
                shard.add(key, np.append(ids, end_id))
                if shard.n_tokens >= SHARD_IDS:
                    yield row()
                    shard, part = None, part + 1
        if shard:
            yield row()

    spark = docs.sparkSession
    store, path = open_store(folder)
    store.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.rand(5).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST_COLUMNS).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard, with ``start``: the ids in all shards before it."""
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{folder}/manifest")
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_shards(rows: DataFrame, wanted) -> DataFrame:
    """The documents that ``wanted`` picks from the shard of each row of ``rows``, by ``file`` and the shard's ``start``."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for key, start, ids in wanted(TokenShard(row["file"]), row):
                    rows.append((key, row["start"] + start, ids))
                    size += len(ids) // 4
                    if size > BATCH_IDS:
                        yield _document_batch(rows)
                        rows, size = [], 0
                yield _document_batch(rows)

    return rows.mapInArrow(read, FOUND)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""
    manifest = read_manifest(spark, folder)
    return _read_shards(manifest.repartition(max(1, manifest.count())), lambda shard, _: shard.documents())


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """The documents of each ``doc_id`` in ``keys``, through the shards' hash indexes; absent keys give no row.

    A null in ``keys`` stands for the documents without a key. A key is sent to the shard whose range of
    keys holds it, or to several where one key fills them. The ranges take one small row per
    shard, and every task reads them from the manifest.
    """
    def route(batches):
        saved = list(stored_batches(f"{folder}/manifest"))
        if not saved:
            return
        shards = pa.Table.from_batches(saved).sort_by([("task", "ascending"), ("part", "ascending")])
        ends = np.cumsum(shards["n_tokens"].to_numpy())
        shards = shards.append_column("start", pa.array(ends - shards["n_tokens"].to_numpy()))
        keyed = shards.filter(pc.is_valid(shards["first_key"]))
        first, last = keyed["first_key"].to_numpy(), keyed["last_key"].to_numpy()
        for batch in batches:
            keys = batch["doc_id"].drop_null().to_numpy()
            begin, end = np.searchsorted(last, keys), np.searchsorted(first, keys, side="right")
            hits = np.maximum(end - begin, 0)
            shard = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits - begin, hits)
            routed = keyed.select(["file", "start"]).take(shard).append_column("doc_id", pa.array(np.repeat(keys, hits), pa.int64()))
            if batch["doc_id"].null_count:
                keyless = shards.filter(pc.greater(shards["n_keyless"], 0)).select(["file", "start"])
                routed = pa.concat_tables([routed, keyless.append_column("doc_id", pa.nulls(len(keyless), pa.int64()))])
            yield from routed.combine_chunks().to_batches()

    def wanted(shard, row):
        if row["keyless"]:
            yield from shard.documents_without_key()
        yield from shard.documents_of(np.array(row["keys"], np.int64))

    routed = keys.select(F.col("doc_id").cast("long")).distinct().mapInArrow(route, "file string, start long, doc_id long")
    per_shard = routed.groupBy("file", "start").agg(F.collect_list("doc_id").alias("keys"), F.max(F.col("doc_id").isNull()).alias("keyless"))
    return _read_shards(per_shard, wanted)


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the written token files, with a checksum, to verify a finished export.

    Every document is looked up by its ``doc_id`` through the files' own indexes.
    """
    folder = new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    ids = F.col("ids")
    return find_documents(docs, folder).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))

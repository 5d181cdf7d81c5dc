"""Finds hard negatives: vectors of another label that are nearly, but not quite, as close as a positive.

The vectors are indexed in search trees of a bounded size, which are stored once in the shared
folder. Each task then takes a block of anchors and reads one tree after the other, first for the
anchors' positives, then for the negatives in the window below each positive. A task keeps only its
anchors and their best rows, so memory is bounded and nothing but the result is passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.plane_tree import BestRows, PlaneTree
from tallyframe.llm.storage import new_folder, stored_batches

RESULT = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long", "negative_score": "long"}
TREE_ROWS = 65_536
ANCHORS_PER_TASK = 1024


def whole_vectors(batches: list[pa.RecordBatch], scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, labels and vectors times ``scale``, rounded down, of the rows that have all of them.

    Rows with a null, infinite or undefined component are left out. Shorter vectors are filled up with zeros.
    """
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 1))
    vectors = rows[0]["embedding"]
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), max(1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    usable = np.isfinite(matrix).all(axis=1)
    keys, labels = (rows[0][name].to_numpy(zero_copy_only=False)[usable].astype(np.int64) for name in ("vec_id", "label"))
    return keys, labels, np.floor(scale * matrix[usable])


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in groups of ``rows`` rows."""
    part, size = [], 0
    for batch in batches:
        at = 0
        while at < len(batch):
            piece = batch.slice(at, rows - size)
            part.append(piece)
            size, at = size + len(piece), at + len(piece)
            if size == rows:
                yield part
                part, size = [], 0
    if part:
        yield part


def build_trees(rows: DataFrame, scale: int) -> str:
    """Index every usable row in trees of up to ``TREE_ROWS`` rows and return the folder that holds them."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, TREE_ROWS):
            keys, labels, vectors = whole_vectors(part, scale)
            # Whole numbers below 2^24 fit single precision.
            small = not len(keys) or np.abs(vectors).max() < 1 << 24
            tree = PlaneTree.build(keys, labels, vectors.astype(np.float32) if small else vectors)
            yield pa.RecordBatch.from_arrays([pa.array([tree.save()], pa.binary())], names=["tree"])

    folder = new_folder(rows.sparkSession, "vector-trees")
    dealt = rows.repartition(max(1, -(-rows.count() // TREE_ROWS)))
    dealt.mapInArrow(build, "tree binary").write.parquet(folder)
    return folder


def stored_trees(folder: str) -> Iterator[PlaneTree]:
    """The trees below ``folder``, one in memory at a time."""
    for batch in stored_batches(folder, rows=1):
        for tree in batch["tree"]:
            yield PlaneTree.load(tree.as_py())


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels whose score lies in a window.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A score is
    the inner product of two vectors after each component was multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` rows of its label with the highest scores, without rows
    of its own ``vec_id``. For each, ``rank`` counts up to ``negatives`` rows of other labels whose scores are at
    least ``least_percent`` and at most ``most_percent`` of the positive's. Equal scores are ordered by
    ``vec_id``. A positive with a negative score has no such window and gives no row. Rows with a null in
    any of the three columns or a component that is null or not finite take no part. Scores are exact
    below 2^53. Every anchor is compared with all rows, in blocks.
    """
    columns = ["vec_id", "label", "embedding"]
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows, anchors = (df.select(columns).where(usable) for df in (rows, anchors))
    folder = build_trees(rows, scale)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, ANCHORS_PER_TASK):
            keys, labels, vectors = whole_vectors(part, scale)
            open_end = np.full((len(keys), 1), np.inf)
            alike = BestRows(keys, labels, vectors, -open_end, open_end, positives, alike=True)
            for tree in stored_trees(folder):
                tree.search(alike)
            score, positive = alike.scores[:, 0], alike.found[:, 0]
            known = np.isfinite(score)
            low = np.where(known, np.ceil(np.where(known, score, 0) * least_percent / 100), np.inf)
            high = np.where(known, np.floor(np.where(known, score, 0) * most_percent / 100), -np.inf)
            others = BestRows(keys, labels, vectors, low, high, negatives, alike=False)
            for tree in stored_trees(folder):
                tree.search(others)
            anchor, window, rank = np.nonzero(np.isfinite(others.scores))
            found = [keys[anchor], positive[anchor, window], rank + 1, others.found[anchor, window, rank], score[anchor, window], others.scores[anchor, window, rank]]
            types = [pa.int32() if kind == "int" else pa.int64() for kind in RESULT.values()]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)).cast(t) for x, t in zip(found, types, strict=True)], names=list(RESULT))

    n = anchors.count()
    # Enough tasks for all cores, but not so many that reading the trees takes longer than searching them.
    tasks = max(1, -(-n // ANCHORS_PER_TASK), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // 32)))
    return anchors.repartition(tasks).mapInArrow(mine, ", ".join(f"{name} {kind}" for name, kind in RESULT.items()))

"""How far behind the stream rows arrive: event-time lateness in storage order.

A table written by a feed stores rows in the order they arrived: files in path order, rows
in file order. A row's lateness is how much older its event time is than the latest event
time among the rows stored before it. A streaming watermark of delay ``d`` drops exactly
the rows late by more than ``d``, so these figures size a watermark before a stream is
built over the feed.

A row stamped far ahead of its neighbours raises the running maximum for every later row,
exactly as it would advance a watermark; the report then shows every row such a watermark
would drop, which is the sign that those rows must be filtered before the stream.

The running maximum is computed without shuffling the rows. One small row per file split
holds its latest event time; a prefix maximum over those (one row per split, a few hundred
thousand at most for a very large table) gives each split the latest event time stored
before it and a number in storage order. That table joins onto the rows (broadcast when
proven small, else a shuffle on the split key, which keeps each split in one task), and a
vectorised pass over each task's rows, ordered by split number and row, carries the running
maximum across Arrow batches.

Rows stamped far ahead of both stored neighbours are found the same way: the split table
also holds the event times at each split's edges, and the pass holds back one Arrow batch
so the last row of a batch can see the first row of the next.
"""

from __future__ import annotations

import sys
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tallyframe.operators.relational import DEFAULT_BROADCAST_ROWS, join_dimension, matched_split
from tallyframe.session import checkpoint_root

# The batch functions below run in Python workers; shipping them by value means executors
# need numpy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Watermark delays the band report measures, in seconds: 1 minute, 1 hour, 1 day,
# 1 week, 30 days.
LATENESS_BANDS = (60, 3_600, 86_400, 604_800, 2_592_000)

_MICROS = 1_000_000
_NO_TIME = np.iinfo(np.int64).min


def _positioned(df: DataFrame, event_time: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus event micros and the stored position of each row."""
    return df.select(
        *keep,
        F.unix_micros(event_time).alias("_event"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _split_table(rows: DataFrame) -> DataFrame:
    """One row per file split: ``_file, _block``, its number ``_split`` in storage order,
    ``_before`` (the latest event time stored in earlier splits), and ``_prev_last`` and
    ``_next_first`` (the event times of the rows stored just before and after it)."""
    checkpoint_root(rows.sparkSession)
    in_order = Window.orderBy("_file", "_block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("_file", "_block")
        .agg(
            F.max("_event").alias("_split_latest"),
            F.min_by("_event", "_row").alias("_first"),
            F.max_by("_event", "_row").alias("_last"),
        )
        .select(
            "_file",
            "_block",
            F.row_number().over(in_order).alias("_split"),
            F.max("_split_latest").over(earlier).alias("_before"),
            # Event times of the rows stored just before and just after this split.
            F.lag("_last").over(in_order).alias("_prev_last"),
            F.lead("_first").over(in_order).alias("_next_first"),
        )
    )
    # Written once to the shared checkpoint folder: the size check and the joins then read
    # the small table instead of scanning the facts again.
    return splits.checkpoint(eager=True)


def _with_split_before(
    rows: DataFrame, splits: DataFrame, extra: Sequence[str] = (), max_broadcast: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows with their split number, ``_before`` and ``extra`` split columns, each task's
    rows in storage order.

    Only numbers go on to Python: the split number stands for the file path. With more
    than ``max_broadcast`` splits the join shuffles on the split key instead, which still
    brings every row of a split to one task.
    """
    wanted = splits.select("_file", "_block", "_split", "_before", *extra)
    joined = join_dimension(rows, wanted, ["_file", "_block"], "left", max_rows=max_broadcast)
    joined = joined.withColumn("_split", matched_split("_split", F.col("_split")))
    return joined.drop("_file", "_block").sortWithinPartitions("_split", "_row")


def _running_latest(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """For batches ordered by split and row: each row's event micros and latest earlier micros.

    Missing event times become ``_NO_TIME``; they never raise the running maximum.
    """
    key = None
    carried = _NO_TIME
    for pdf in batches:
        if pdf.empty:
            continue
        event = _event_micros(pdf)
        before = pdf["_before"].fillna(_NO_TIME).astype(np.int64).to_numpy()
        split = pdf["_split"].to_numpy()
        starts = np.ones(len(pdf), dtype=bool)
        starts[1:] = split[1:] != split[:-1]
        continues = key == split[0]
        starts[0] = not continues
        segment = np.cumsum(starts)
        # Latest time before each segment: earlier splits, or the carried maximum when the
        # batch continues the previous batch's split.
        initial = before.copy()
        if continues:
            initial[segment == segment[0]] = carried
        latest_in = pd.Series(event).groupby(segment).cummax()
        previous = latest_in.groupby(segment).shift(1).fillna(_NO_TIME).astype(np.int64).to_numpy()
        latest_before = np.maximum(previous, initial)
        key = split[-1]
        carried = max(int(latest_before[-1]), int(event[-1]))
        yield pdf, event, latest_before


def _event_micros(pdf: pd.DataFrame) -> np.ndarray:
    return pdf["_event"].fillna(_NO_TIME).astype(np.int64).to_numpy()


def _with_neighbours(held, tail, following) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Event micros of each row of ``held`` and of the rows stored just before and after it.

    ``tail`` is (split, event) of the last row of the batch before, ``following`` the next
    batch; rows at a split's edge take their neighbour from the split table.
    """
    pdf, event, split = held
    n = len(event)
    prev = np.full(n, _NO_TIME, dtype=np.int64)
    nxt = np.full(n, _NO_TIME, dtype=np.int64)
    prev[1:] = event[:-1]
    nxt[:-1] = event[1:]
    same_prev = np.zeros(n, dtype=bool)
    same_next = np.zeros(n, dtype=bool)
    same_prev[1:] = split[1:] == split[:-1]
    same_next[:-1] = split[:-1] == split[1:]
    if tail is not None and tail[0] == split[0]:
        prev[0], same_prev[0] = tail[1], True
    if following is not None and following[2][0] == split[-1]:
        nxt[-1], same_next[-1] = following[1][0], True
    prev_last = pdf["_prev_last"].fillna(_NO_TIME).astype(np.int64).to_numpy()
    next_first = pdf["_next_first"].fillna(_NO_TIME).astype(np.int64).to_numpy()
    return pdf, event, np.where(same_prev, prev, prev_last), np.where(same_next, nxt, next_first)


def _neighbour_times(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """For batches ordered by split and row: each row's event micros and its neighbours'.

    One batch is held back, so the last row of a batch can see the first row of the next.
    """
    held = None
    tail = None
    for pdf in batches:
        if pdf.empty:
            continue
        current = (pdf, _event_micros(pdf), pdf["_split"].to_numpy())
        if held is not None:
            yield _with_neighbours(held, tail, current)
            tail = (held[2][-1], held[1][-1])
        held = current
    if held is not None:
        yield _with_neighbours(held, tail, None)


def ahead_rows(
    df: DataFrame,
    event_time: str,
    keep: Sequence[str],
    min_ahead_seconds: float = 604_800,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of a file-backed table stamped more than ``min_ahead_seconds`` ahead of both the
    rows stored just before and just after them.

    Such rows push a watermark forward and make the rows after them late. A neighbour
    without an event time (or none, at either end of the table) is not compared; a row
    with no timed neighbour is not reported. Returns ``keep...``, ``event_time``,
    ``previous_at``, ``next_at``, ``ahead_seconds`` (the smaller lead over a timed
    neighbour), ``file_name`` and ``row_index``. ``df`` must be read straight from
    Parquet files; as for ``late_rows``, a NaN in a kept floating column comes back as NULL.
    """
    keep = list(keep)
    positioned = _positioned(df, event_time, keep)
    splits = _split_table(positioned)
    rows = _with_split_before(positioned, splits, ["_prev_last", "_next_first"], max_broadcast)
    schema = StructType(
        [df.schema[name] for name in keep]
        + [StructField(name, LongType()) for name in ("_event", "_prev", "_next", "_split", "_row")]
    )
    threshold = int(round(min_ahead_seconds * _MICROS))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, event, prev, nxt in _neighbour_times(batches):
            timed = event != _NO_TIME
            known_prev = timed & (prev != _NO_TIME)
            known_next = timed & (nxt != _NO_TIME)
            lead_prev = np.subtract(event, prev, out=np.zeros_like(event), where=known_prev)
            lead_next = np.subtract(event, nxt, out=np.zeros_like(event), where=known_next)
            ahead = (
                (known_prev | known_next)
                & (~known_prev | (lead_prev > threshold))
                & (~known_next | (lead_next > threshold))
            )
            if not ahead.any():
                continue
            columns = {name: pdf[name].to_numpy()[ahead] for name in keep + ["_split", "_row"]}
            columns["_event"] = event[ahead]
            columns["_prev"] = np.where(prev[ahead] == _NO_TIME, None, prev[ahead])
            columns["_next"] = np.where(nxt[ahead] == _NO_TIME, None, nxt[ahead])
            yield pd.DataFrame({field.name: columns[field.name] for field in schema.fields})

    found = rows.mapInPandas(emit, schema)
    named = join_dimension(found, splits.select("_split", "_file"), "_split", max_rows=max_broadcast)
    leads = [(F.col("_event") - F.col(side)) / F.lit(_MICROS) for side in ("_prev", "_next")]
    return named.select(
        *keep,
        F.timestamp_micros("_event").alias(event_time),
        F.timestamp_micros("_prev").alias("previous_at"),
        F.timestamp_micros("_next").alias("next_at"),
        F.least(*leads).alias("ahead_seconds"),
        F.regexp_extract("_file", r"([^/]*)$", 1).alias("file_name"),
        F.col("_row").alias("row_index"),
    )


def late_rows(
    df: DataFrame,
    event_time: str,
    keep: Sequence[str],
    min_late_seconds: float = 86_400,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of a file-backed table arriving more than ``min_late_seconds`` behind the stream.

    Returns ``keep...``, ``event_time``, ``latest_before`` (the latest event time stored
    before the row), ``late_seconds``, ``file_name`` and ``row_index`` (the row's place in
    its file). ``df`` must be read straight from Parquet files, so each row's stored
    position is known. Rows without an event time are never late. The kept columns pass
    through pandas, so a NaN in a kept floating column comes back as NULL.
    """
    keep = list(keep)
    positioned = _positioned(df, event_time, keep)
    splits = _split_table(positioned)
    rows = _with_split_before(positioned, splits, max_broadcast=max_broadcast)
    kept_fields = [df.schema[name] for name in keep]
    schema = StructType(
        kept_fields
        + [
            StructField("_event", LongType()),
            StructField("_latest", LongType()),
            StructField("_split", LongType()),
            StructField("_row", LongType()),
        ]
    )
    threshold = int(round(min_late_seconds * _MICROS))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, event, latest_before in _running_latest(batches):
            late = (event != _NO_TIME) & (latest_before != _NO_TIME) & (latest_before - event > threshold)
            if not late.any():
                continue
            columns = {name: pdf[name].to_numpy()[late] for name in keep + ["_split", "_row"]}
            columns["_event"] = event[late]
            columns["_latest"] = latest_before[late]
            yield pd.DataFrame({field.name: columns[field.name] for field in schema.fields})

    found = rows.mapInPandas(emit, schema)
    # Split numbers back to file names: the split table is small, the late rows need not be.
    named = join_dimension(found, splits.select("_split", "_file"), "_split", max_rows=max_broadcast)
    return named.select(
        *keep,
        F.timestamp_micros("_event").alias(event_time),
        F.timestamp_micros("_latest").alias("latest_before"),
        ((F.col("_latest") - F.col("_event")) / F.lit(_MICROS)).alias("late_seconds"),
        F.regexp_extract("_file", r"([^/]*)$", 1).alias("file_name"),
        F.col("_row").alias("row_index"),
    )


def lateness_bands(
    df: DataFrame,
    event_time: str,
    bands: Sequence[int] = LATENESS_BANDS,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``max_delay_seconds, rows, kept_share`` for each watermark delay in ``bands``.

    ``rows`` counts rows with an event time late by more than the delay; ``kept_share`` is
    the share of rows with an event time that a watermark of that delay keeps. Each task
    counts its own rows, so only one small row per task and band is shuffled.
    """
    limits = sorted(int(b) for b in bands)
    positioned = _positioned(df, event_time, [])
    rows = _with_split_before(positioned, _split_table(positioned), max_broadcast=max_broadcast)
    schema = StructType(
        [StructField("max_delay_seconds", LongType()), StructField("rows", LongType()), StructField("timed", LongType())]
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        late = np.zeros(len(limits), dtype=np.int64)
        timed = 0
        for _, event, latest_before in _running_latest(batches):
            has_time = event != _NO_TIME
            timed += int(has_time.sum())
            lateness = np.where(has_time & (latest_before != _NO_TIME), latest_before - event, 0)
            for i, limit in enumerate(limits):
                late[i] += int((lateness > limit * _MICROS).sum())
        yield pd.DataFrame({"max_delay_seconds": limits, "rows": late, "timed": [timed] * len(limits)})

    per_task = rows.mapInPandas(count, schema)
    totals = per_task.groupBy("max_delay_seconds").agg(F.sum("rows").alias("rows"), F.sum("timed").alias("timed"))
    return totals.select(
        "max_delay_seconds",
        "rows",
        F.when(F.col("timed") > 0, 1 - F.col("rows") / F.col("timed")).cast(DoubleType()).alias("kept_share"),
    )

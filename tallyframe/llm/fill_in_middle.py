"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut twice, at the ends of lines or of characters, into prefix, middle and suffix. These
are written in another order with a mark before each, so that the middle comes last.

Cuts are found in the UTF-8 bytes of many texts at once. An index of the characters that take
more than one byte converts between places counted in characters and in bytes; everything
between them is plain arithmetic, so texts in ASCII need no index at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"
BLOCK_BYTES = 16_000_000


class WideCharacters:
    """The characters of UTF-8 bytes that take more than one byte: where they are and how much they add."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        first = data[self.byte_at]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.extra_before = np.concatenate([[0], np.cumsum(extra)])
        self.char_at = self.byte_at - self.extra_before[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """The byte at which each character begins."""
        return chars + self.extra_before[np.searchsorted(self.char_at, chars)]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """How many characters lie before each byte; the byte must begin a character."""
        return places - self.extra_before[np.searchsorted(self.byte_at, places)]


class Lines:
    """The texts between ``bounds`` of UTF-8 bytes as units that end with a line feed or with the text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, wide: WideCharacters):
        self.ends = np.flatnonzero(data == 10) + 1
        self.start, self.stop = bounds[:-1], bounds[1:]
        self.first = np.searchsorted(self.ends, self.start, side="right")
        self.fed = np.searchsorted(self.ends, self.stop, side="right") - self.first
        last = np.concatenate([[0], self.ends])[self.first + self.fed]
        self.count = self.fed + (np.maximum(last, self.start) < self.stop)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte after the first ``units`` lines of each text."""
        ends = np.concatenate([[0], self.ends])[self.first + np.minimum(units, self.fed)]
        return np.where(units == 0, self.start, np.where(units > self.fed, self.stop, ends))


class Characters:
    """The texts between ``bounds`` of UTF-8 bytes as single characters."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, wide: WideCharacters):
        self.wide, starts = wide, wide.to_chars(bounds)
        self.start, self.count = starts[:-1], np.diff(starts)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte after the first ``units`` characters of each text."""
        return self.wide.to_bytes(self.start + units)


UNITS = {"line": Lines, "character": Characters}


def _draws(seed: int, key: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12)]


def _rearranged(keys: list[int | None], texts: pa.Array, unit: str, percent: int, spm_percent: int, seed: int) -> pa.StructArray:
    """The ``RESULT`` of each text; ``texts`` has no nulls."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # in a buffer of its own, from its start
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    wide = WideCharacters(data)
    units = UNITS[unit](data, bounds, wide)
    h1, h2, h3, h4 = np.array([_draws(seed, key) for key in keys], np.int64).reshape(-1, 4).T
    cuts = h1 % (units.count + 1), h2 % (units.count + 1)
    first, second = units.cut(np.minimum(*cuts)), units.cut(np.maximum(*cuts))

    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain = marked | (np.diff(bounds) == 0) | (h3 % 100 >= percent)
    suffix_first = h4 % 100 < spm_percent

    raw, (p, s, m) = memoryview(data), (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    outputs = []
    for start, a, b, stop, whole, spm in zip(bounds[:-1].tolist(), first.tolist(), second.tolist(), bounds[1:].tolist(), plain, suffix_first, strict=True):
        if whole:
            outputs.append(bytes(raw[start:stop]))
        elif spm:
            outputs.append(b"".join((s, raw[b:stop], p, raw[start:a], m, raw[a:b])))
        else:
            outputs.append(b"".join((p, raw[start:a], s, raw[b:stop], m, raw[a:b])))

    chars = wide.to_chars(first), wide.to_chars(second)
    columns = {
        "n": pa.array(units.count, pa.int64()),
        "form": pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm")).tolist(), pa.string()),
        "prefix_chars": pa.array(chars[0] - wide.to_chars(bounds[:-1]), pa.int64(), mask=plain),
        "middle_chars": pa.array(chars[1] - chars[0], pa.int64(), mask=plain),
        "output": pa.array(outputs, pa.binary()).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fill_in_middle(
    docs: DataFrame, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7, result: str = "fim",
) -> DataFrame:
    """The rows of ``docs`` without ``text``, and with a struct column ``result`` in its place.

    It holds ``n`` (the text's units), ``form``, ``prefix_chars`` and ``middle_chars``, and the
    ``output``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text left as it is: an empty or null one, one that contains a mark, and those
    beyond ``percent`` of the documents. Places of cuts and forms depend on ``seed`` and
    ``doc_id`` alone, so a repeated run gives the same output; rows without a ``doc_id`` share
    one draw. ``unit`` is ``line`` or ``character``. ``result`` must not be a column of ``docs``.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    kept = [name for name in docs.columns if name != "text"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = pc.fill_null(batch["text"], ""), pc.binary_length(batch["text"]).fill_null(0)
            # A block ends with the text that fills it, so the memory used beside a text is bounded.
            block = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    part = batch.slice(a, b - a)
                    found = _rearranged(part["doc_id"].to_pylist(), texts.slice(a, b - a), unit, percent, spm_percent, seed)
                    yield pa.RecordBatch.from_arrays([*(part[name] for name in kept), found], names=[*kept, result])

    schema = docs.select(*kept, F.lit(None).cast(RESULT).alias(result)).schema
    return docs.mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda k: F.get(parts, F.lit(k))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document was cut and rearranged, with checksums of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    fim = F.col("fim")
    return fill_in_middle(docs).select(
        "doc_id", fim["n"].alias("n"), fim["form"].alias("form"), fim["prefix_chars"].alias("prefix_chars"), fim["middle_chars"].alias("middle_chars"),
        sha256(fim["output"]).alias("output_sha256"), sha256(restored_text(fim["output"], fim["form"])).alias("restored_sha256"),
    )

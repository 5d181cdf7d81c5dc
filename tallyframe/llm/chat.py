"""Formats conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn becomes segments:
the marker that opens it, its text and the marker that closes it, each with a flag that tells
whether a model is trained on it. Control strings inside a text are escaped, so the formatted
text can be read back without loss.

Turns flow through in order, one at a time. A conversation of any length takes one task but
never has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are trained on, and which role may follow which.

    A turn reads ``open``, its role, ``after_role``, its text, ``close``. ``follows`` maps a
    role to those that may come next; None stands for the start. No control string may hold a
    backslash or repeat its first character, so that no text can run into one.
    """

    open: str
    after_role: str
    close: str
    trained: frozenset[str]
    follows: Mapping[str | None, frozenset[str]]

    def __post_init__(self):
        control = (self.open, self.after_role, self.close)
        if any(len(x) < 2 or x[0] in x[1:] or "\\" in x for x in control):
            raise ValueError("control strings need two characters or more, no backslash, and a first character used once")
        starts = "|".join(map(re.escape, control))
        object.__setattr__(self, "_escaped", re.compile(rf"\\|(?={starts}).", re.DOTALL))

    def escape(self, text: str) -> str:
        """``text`` with backslashes doubled and one put after the first character of a control string."""
        return self._escaped.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[dict]:
        marker = self.open + self.escape(role) + self.after_role
        return [{"text": t, "loss": loss} for t, loss in ((marker, False), (self.escape(text), role in self.trained), (self.close, False))]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        at = 0
        while at < len(formatted):
            role_end = formatted.find(self.after_role, at)
            text_end = formatted.find(self.close, role_end)
            if not formatted.startswith(self.open, at) or role_end < 0 or text_end < 0:
                raise ValueError(f"no whole turn at character {at}")
            yield self.unescape(formatted[at + len(self.open) : role_end]), self.unescape(formatted[role_end + len(self.after_role) : text_end])
            at = text_end + len(self.close)


CHAT = ChatTemplate(
    open="<|turn:",
    after_role="|>",
    close="<|end>",
    trained=frozenset({"assistant"}),
    follows={None: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})},
)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per turn with its ``segments``, each conversation in order within one partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null
    text or role counts as empty, and rows without ``conv_id`` form one conversation. Repeated
    turns are all kept, ordered by role and text. ``problem`` tells why a turn breaks the order
    of roles and is null otherwise; such turns are formatted like the rest.
    """
    def write(batches):
        state: tuple = ()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                before = state[1] if state and state[0] == row["conv_id"] else None
                allowed = template.follows.get(before, frozenset())
                row["problem"] = None if row["role"] in allowed else f"{row['role'] or 'no role'} after {before or 'the start'}"
                row["segments"] = template.segments(row["role"], row.pop("text"))
                state = (row["conv_id"], row["role"])
            yield pa.RecordBatch.from_pylist(rows, schema=formatted)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    formatted = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("problem", pa.string()), ("segments", pa.list_(segment))])
    whole = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(write, f"conv_id long, turn long, role string, problem string, segments {SEGMENTS}")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Read formatted turns back and return counts and digests per conversation.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and ``loss_sha256`` all
    text under the loss mask. ``formatted`` must come straight from ``format_conversations``,
    whose order within partitions this reads along.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_problems"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=names)

    def read(batches):
        conversation, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if conversation is None or conversation.conv_id != row["conv_id"]:
                    done += [conversation.row()] if conversation else []
                    conversation = _Digest(row["conv_id"], template)
                conversation.add(row["segments"], row["problem"])
            yield batch_of(done)
            done = []
        yield batch_of([conversation.row()] if conversation else [])

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_problems long")


class _Digest:
    """Running counts and digests of one conversation."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.n_problems = 0

    def add(self, segments: list[dict], problem: str | None) -> None:
        text = "".join(segment["text"] for segment in segments)
        self.formatted_chars += len(text)
        self.n_problems += problem is not None
        for role, said in self.template.parse(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for segment in segments:
            if segment["loss"]:
                trained = self.template.unescape(segment["text"])
                self.loss_chars += len(trained)
                self.loss.update(trained.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars, self.n_problems)

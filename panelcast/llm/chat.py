"""Chat formatting: turns become template segments, and only learned text carries a loss.

A template states the marks around each role's text and a finite-state machine of
the turn order.  Formatting is reversible: control strings inside a text are
broken up by an escape character, which :func:`read_chats` takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.ordered import RANGE, in_ranges, sums_before


_NAME = re.compile(r"(?:\\.|[^\\\n])*", re.S)


@dataclass(frozen=True)
class ChatTemplate:
    """Marks and turn order of a chat format.

    ``marks`` holds what stands before and after a role's text; ``other`` does so for
    every other role, whose name follows the opening mark on a line of its own.
    ``moves`` names the machine's next state for a state and a role; a turn without
    a move is out of place and leaves the state as it is.  The machine starts in
    the first state, and a conversation is complete if it ends in one of ``final``.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str]
    moves: dict[str, dict[str, str]]
    final: frozenset[str]
    learned: frozenset[str]

    def __post_init__(self):
        for control in self.controls:
            if "\\" in control or any(x[0] in control[1:] for x in self.controls):
                raise ValueError(f"the control string {control!r} could arise where a text meets a mark")

    @cached_property
    def controls(self) -> list[str]:
        """The marks without surrounding white space: strings that must not occur in a text."""
        return sorted({m.strip() for pair in [*self.marks.values(), self.other] for m in pair} - {""}, key=len, reverse=True)

    @cached_property
    def _found(self) -> re.Pattern:
        return re.compile(r"\\|(?=" + "|".join(map(re.escape, self.controls)) + r").", re.S)

    def escape(self, text: str) -> str:
        """The text with a backslash after the first character of each control string, and backslashes doubled."""
        return self._found.sub(lambda m: m[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's text in the order of output, each piece with its loss flag."""
        before, after = self.marks.get(role, self.other)
        if role not in self.marks:
            before += self.escape(role).replace("\n", "\\\n") + "\n"
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn of a formatted conversation, or of a part of one that holds whole turns."""
        turns, at = [], 0
        while at < len(formatted):
            role = next((r for r, (before, _) in self.marks.items() if formatted.startswith(before, at)), None)
            before, after = self.marks.get(role, self.other)
            at += len(before)
            if role is None:
                name = _NAME.match(formatted, at)
                role, at = self.unescape(name[0]), name.end() + 1
            end = formatted.index(after, at)
            turns.append((role, self.unescape(formatted[at:end])))
            at = end + len(after)
        return turns


INSTRUCTIONS = ChatTemplate(
    marks={"system": ("[SYS] ", " [/SYS]\n"), "user": ("[INST] ", " [/INST]\n"), "assistant": ("<s> ", " </s>\n")},
    other=("[TURN] ", " [/TURN]\n"),
    moves={"start": {"system": "ready", "user": "asked"}, "ready": {"user": "asked"}, "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    final=frozenset({"answered"}),
    learned=frozenset({"assistant"}),
)

_SCHEMA = "conv_id bigint, position bigint, in_place boolean, complete boolean, segments array<struct<text string, loss boolean>>"


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row for each turn of ``(conv_id, turn, role, text)``: its place, its segments, and the machine's verdict.

    ``position`` counts from 1 within the conversation; joined by it, the segments
    are the formatted conversation.  ``in_place`` tells whether the turn may stand
    there, ``complete`` whether the conversation may end after it.  A missing turn
    number comes first, and turns with equal numbers in a fixed order of their
    contents; repeated rows are turns of their own.  A null role or text counts
    as empty; rows without a conv_id belong to no conversation and are left out.
    """
    states = list(template.moves)
    moves = [{role: states.index(to) for role, to in template.moves[s].items()} for s in states]
    final = [s in template.final for s in states]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = in_ranges(rows.withColumn("content", F.xxhash64(F.lit(1), "role", "text")), "conv_id", "turn", "content")

    def measure(batch: pa.RecordBatch) -> tuple[int, ...]:
        """The number of turns, and where they take the machine from each state."""
        ends = list(range(len(states)))
        for role in batch.column("role").to_pylist():
            ends = [moves[s].get(role, s) for s in ends]
        return (batch.num_rows, *ends)

    def add(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
        return (a[0] + b[0], *(b[1 + s] for s in a[1:]))

    zero = (0, *range(len(states)))
    before = sums_before(rows, "conv_id", ["role"], measure, add, zero)
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, state = None, 0, 0
        fresh = True
        for batch in batches:
            if fresh and batch.num_rows:
                conversation, (position, state, *_) = before[batch.column(RANGE)[0].as_py()]
                fresh = False
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, position, state = conv_id, 0, 0
                position += 1
                fits = role in moves[state]
                state = moves[state].get(role, state)
                out.append((conv_id, position, fits, final[state], [{"text": t, "loss": x} for t, x in template.segments(role, text)]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, schema)], schema=schema)

    return rows.mapInArrow(write, _SCHEMA)


def read_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """``(conv_id, position, role, text, learned, formatted)`` from the output of :func:`format_chats`.

    Role and text are parsed from the joined segments; ``learned`` is the
    unescaped text under the loss flags.
    """
    schema = "conv_id bigint, position bigint, role string, text string, learned string, formatted string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [template.read(x)[0] for x in batch.column("formatted").to_pylist()]
            role, text = (pa.array([t[k] for t in turns], pa.string()) for k in (0, 1))
            under_loss = pa.array([template.unescape(x) for x in batch.column("learned").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), role, text, under_loss, batch.column("formatted")], schema=arrow)

    return formatted.select("conv_id", "position", joined.alias("formatted"), learned.alias("learned")).mapInArrow(read, schema)

"""Conversations as training text, cut into windows of a token budget.

Turns are read in order, so a conversation of any length passes through a task
without being held there. Running sums of turn tokens decide where a window ends,
always between turns. Later windows repeat the system turn and a little history
as context, which the loss mask leaves out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Rows that a task hands over at once.
ROWS_AT_ONCE = 256

_WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("n_context", pa.int64()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where backslashes stand between the two already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def formatted_turn(role: Column, text: Column) -> Column:
    """A turn as windows show it, with its markers and role line. Nulls are empty."""

    def escaped(value: Column) -> Column:
        return F.regexp_replace(value, r"<(\\*)\|", r"<\\$1|")

    line = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(TURN_START), escaped(line), F.lit("\n"), escaped(F.coalesce(text, F.lit(""))), F.lit(TURN_END))


@dataclass(frozen=True)
class Turn:
    index: int
    role: str
    text: str
    before: int  # tokens of all turns before it
    after: int  # and with it


def _render(turns: list[Turn], n_context: int) -> tuple[str, list[dict[str, int]]]:
    """Formatted text, and the places of assistant texts after the first ``n_context`` turns."""
    pieces, spans, at = [], [], 0
    for i, turn in enumerate(turns):
        head, body = f"{TURN_START}{_role_line(turn.role)}\n", escape(turn.text)
        if turn.role == "assistant" and i >= n_context:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += head, body, TURN_END
        at += len(head) + len(body) + len(TURN_END)
    return "".join(pieces), spans


def cut_windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of turns, each with the number of leading turns that only give context.

    A window takes new turns while its tokens stay within ``budget``; it has one at
    least, however long. Context is the system turn that opens the conversation and
    as many of the latest turns as fit into ``history`` tokens. A system turn of more than half the budget
    is shown once, in the first window, as repeating it would leave little room for anything else.
    """
    system: Turn | None = None
    context: list[Turn] = []
    new: list[Turn] = []

    def window() -> tuple[list[Turn], int]:
        recent = context + new
        opening = [system] if system and recent[0].index else []
        return opening + recent, len(opening) + len(context)

    for turn in turns:
        if turn.index == 0 and turn.role == "system" and 2 * turn.after <= budget:
            system = turn
        apart = system.after if system else 0
        recent = context + new
        if new and turn.after - recent[0].before + (apart if recent[0].index else 0) > budget:
            yield window()
            room = min(history, budget - apart - (turn.after - turn.before))
            context, new = [t for t in recent if turn.before - t.before <= room], []
        new.append(turn)
    if new:
        yield window()


def format_conversations(
    turns: DataFrame, budget: int = 2048, history: int = 512,
    conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", tokens: str = "n_tokens",
) -> DataFrame:
    """One row per window of each conversation: conv_id, window (from 0), text, n_tokens, n_context and loss_spans.

    ``tokens`` names a column with the tokens of each :func:`formatted_turn`; every
    turn counts as one at least, so that windows end. ``loss_spans`` has the
    code points of ``text`` to train on: every assistant text, escaped, in one
    window only. A system turn of up to half the budget opens every window. Null roles and texts are empty, null turn numbers come first, and
    repeated turns all stay, ordered by role and text. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
        F.greatest(F.col(tokens).cast("long"), F.lit(1).cast("long")).alias("n_tokens"),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbered(of_one: Iterable[dict]) -> Iterator[Turn]:
            total = 0
            for i, row in enumerate(of_one):
                yield Turn(i, row["role"], row["text"], total, total := total + row["n_tokens"])

        def windows() -> Iterator[dict]:
            for key, of_one in groupby(_rows(batches), lambda row: row["conv_id"]):
                for number, (shown, n_context) in enumerate(cut_windows(numbered(of_one), budget, history)):
                    formatted, spans = _render(shown, n_context)
                    yield {
                        "conv_id": key, "window": number, "text": formatted, "n_tokens": sum(t.after - t.before for t in shown),
                        "n_context": n_context, "loss_spans": spans,
                    }

        yield from _batches(windows(), _WINDOWS)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(
        build, "conv_id long, window long, text string, n_tokens long, n_context long, loss_spans array<struct<start:long,end:long>>"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from batch.slice(at, ROWS_AT_ONCE).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(held, schema)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a window shows."""
    turns = []
    for piece in formatted.split(TURN_START)[1:]:
        role, text = piece[: -len(TURN_END)].split("\n", 1)
        turns.append((_read_role(role), unescape(text)))
    return turns


_SUMMARY = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64()),
])


def summarise_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per conversation, its turns and trained texts as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and
    ``loss_sha256`` the unescaped texts under the loss mask, nothing between them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[dict]:
            for key, of_one in groupby(_rows(batches), lambda row: row["conv_id"]):
                turns, loss = sha256(), sha256()
                n_turns = loss_chars = chars = n_windows = 0
                for row in of_one:
                    n_windows += 1
                    chars += len(row["text"])
                    for role, text in parse_turns(row["text"])[row["n_context"] :]:
                        turns.update(f"{role}\n{text}\n".encode())
                        n_turns += 1
                    for span in row["loss_spans"]:
                        text = unescape(row["text"][span["start"] : span["end"]])
                        loss.update(text.encode())
                        loss_chars += len(text)
                yield {
                    "conv_id": key, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars, "n_windows": n_windows,
                }

        yield from _batches(summaries(), _SUMMARY)

    in_order = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return in_order.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )

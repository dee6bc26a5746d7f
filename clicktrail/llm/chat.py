"""Rebuilds conversations from their event log and formats them for training.

Events are dealt out by conversation and sorted by message and sequence, and
each message is folded from its events as they stream by: deltas add text, an
edit replaces it, a regeneration starts it anew. Every final message is then
written in the chat template. No task holds more than one message at a time,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"

MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def escape(text: str) -> str:
    """Put one more backslash into every "<|", so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A message in the template, and the bounds of what is learned from it (none for other roles)."""
    header, body = f"{START}{_escape_role(role)}\n", escape(text)
    learned = (len(header), len(header) + len(body)) if role == LEARNED_ROLE else (None, None)
    return f"{header}{body}{END}\n", *learned


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a message in the template."""
    role, _, body = formatted.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    return _unescape_role(role), unescape(body)


def as_events(conversations: DataFrame) -> DataFrame:
    """A log with one finished message for each row of a (conv_id, turn, role, text) table."""
    return conversations.select(
        "conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit(MESSAGE).alias("kind"), "role", "text"
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """The final messages of each conversation in the chat template, one row each.

    `events` has conv_id, message (the message's place), seq, kind, role and
    text. A "message" event opens a message, "delta" adds to its text, "edit"
    replaces it, and "regenerate" drops what was written and starts again with
    its own text. Any other first event opens
    its message too. Messages that share a place are kept apart and ordered by role and
    text. Null texts and roles read as empty, a null place comes first, rows
    without conv_id form one conversation, and unknown kinds are an error. Other
    columns are not read, and no events give no rows.

    Returns conv_id, position (from 0), formatted, and learn_from and learn_to,
    the bounds of the learned text in `formatted` (null for other roles). Rows
    of a conversation stay in order within one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, place, role, parts, position = None, None, None, None, 0
        out: list[tuple] = []
        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv, message, kind, event_role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind not in (MESSAGE, DELTA, EDIT, REGENERATE):
                    raise ValueError(f"unknown kind of chat event: {kind!r}")
                same = parts is not None and conv == conversation and message == place
                if not same or kind == MESSAGE:
                    if parts is not None:
                        out.append((conversation, position, *render(role or "", "".join(parts))))
                        position = position + 1 if conv == conversation else 0
                    conversation, place, role, parts = conv, message, event_role, []
                role = event_role if role is None else role
                if kind in (EDIT, REGENERATE):
                    parts = []
                parts.append(text or "")
            yield _rows(out, id_type)
            out = []
        if parts is not None:
            yield _rows([(conversation, position, *render(role or "", "".join(parts)))], id_type)

    kind = events.schema["conv_id"].dataType.simpleString()
    return (
        events.select("conv_id", "message", "kind", "role", "text", "seq")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "seq", "role", "text")
        .select("conv_id", "message", "kind", "role", "text")
        .mapInArrow(run, f"conv_id {kind}, position bigint, formatted string, learn_from bigint, learn_to bigint")
    )


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "position", "formatted", "learn_from", "learn_to"]
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the rows of `format_conversations` say when read back, one row per conversation.

    turns_sha256 covers role, line feed, text and line feed of every turn;
    loss_chars and loss_sha256 cover the learned texts one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None

        def done() -> tuple:
            turns, turn_hash, loss, loss_hash, size = state
            return conversation, turns, turn_hash.hexdigest(), loss, loss_hash.hexdigest(), size

        for batch in batches:
            id_type, out = batch.schema.field(0).type, []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != conversation:
                    if state is not None:
                        out.append(done())
                    conversation, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = parse(text)
                state[0] += 1
                state[1].update(f"{role}\n{body}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield _digest_rows(out, id_type)
        if state is not None:
            yield _digest_rows([done()], id_type)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "learn_from", "learn_to").mapInArrow(
        run,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _digest_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

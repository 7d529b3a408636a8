"""Training examples from chats: one for every assistant turn.

Each example is the conversation up to and including that turn, and only the turn's
own text is trainable.  Turns after the last assistant turn form one more example
with nothing to train on, so no turn is lost.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts, a
``<`` followed by any number of backslashes and ``|`` gets one backslash more, which
``parse`` takes away again; control strings in the data thus stay data.

Rows of a conversation are ordered by turn, then role and text; repeated rows are
turns of their own.  Null roles and texts are empty, and a row with a null key is a
conversation of its own.  An example holds its whole context, so a conversation must fit
into one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
BATCH_CHARACTERS = 4_000_000


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def examples_of(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """Formatted text, and where its trainable part starts and ends, for each example."""
    so_far = ""
    for place, (role, text) in enumerate(turns):
        head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
        start = len(so_far) + len(head)
        so_far += f"{head}{body}<|end|>"
        if role == "assistant":
            yield so_far, start, start + len(body)
        elif place == len(turns) - 1:
            yield so_far, len(so_far), len(so_far)


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 0), ``n_examples`` of the conversation,
    ``formatted``, and the trainable part's ``loss_start`` and ``loss_end`` in code points.
    """
    key = F.col("conv_id").cast("long")
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select(key.alias("conv_id"), row.alias("row"))
    chats = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    chats = chats.unionByName(rows.where("conv_id is null").select("conv_id", F.array("row").alias("turns")))
    chats = chats.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", lambda t: t["text"]).alias("texts"))
    names = ["conv_id", "example", "n_examples", "formatted", "loss_start", "loss_end"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for key, roles, texts in zip(*batch.columns, strict=True):
                turns = list(zip(roles.as_py(), texts.as_py(), strict=True))
                total = sum(role == "assistant" for role, _ in turns) + (turns[-1][0] != "assistant")
                for k, (text, start, end) in enumerate(examples_of(turns)):
                    rows.append((key.as_py(), k, total, text, start, end))
                    size += len(text)
                    if size > BATCH_CHARACTERS:
                        yield _batch(rows, names, types)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, names, types)

    return chats.mapInArrow(run, "conv_id long, example int, n_examples int, formatted string, loss_start int, loss_end int")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def describe_examples(examples: DataFrame) -> DataFrame:
    """What the formatted examples say when read back, for each conversation.

    Turns come from the last example, which holds them all; trainable text from every one.
    Conversations without a key cannot be told apart here and are left out.
    """
    names = ["conv_id", "example", "n_turns", "turns_sha256", "trainable", "characters"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, example, total, text, start, end in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "example", "n_examples", "formatted", "loss_start", "loss_end")), strict=True):
                turns = parse(text) if example == total - 1 else None
                digest = turns and hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                rows.append((key, example, turns and len(turns), digest, unescape(text[start:end]), len(text)))
            if rows:
                yield _batch(rows, names, types)

    read = examples.where("conv_id is not null").mapInArrow(run, "conv_id long, example int, n_turns long, turns_sha256 string, trainable string, characters long")
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trainable"))), lambda e: e["trainable"]), "")
    whole = read.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), loss.alias("loss"), F.sum("characters").alias("formatted_chars"))
    return whole.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"
    )

"""Conversations brought into shape by the cheapest edits.

A sound conversation opens with a system turn or none, and then user and assistant take
turns until an assistant has spoken.  A turn may be kept, given the role that is due
(``R``), or deleted (``D``), and an empty turn of the role that is due may be inserted
anywhere (``I``).  Blank turns and those that repeat an earlier role and text must go, and
to keep a text that breaks off costs extra.  Among equally cheap repairs the one whose
letters come first in ASCII is made.

What a repair still costs depends only on the place and on who spoke last.  Costs are
worked out from the end of a conversation, but kept only at checkpoints about the square
root of its length apart; while the edits are read off from the start, the costs between
two checkpoints are worked out again.  Conversations of more than ``BLOCK_TURNS`` turns are
spread over tasks in blocks: each task first sums up what its block costs from every state
to every other, which gives the costs at all block ends.

Turns are ordered by number, nulls first, then by role and text.  Null roles and texts are
empty.  Repeated rows are turns of their own, so all but the first are duplicates.  Rows
without a conversation's id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.staging import Staging
from vellum.operators.ordering import rank_within_groups

BLOCK_TURNS = 1 << 14
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# Who spoke last: nobody, the system, the user, the assistant.
DUE = "uuau"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_END = (0, inf, inf, 0)
# A turn's kind: the initial of its role and its fault, or "-" for one that must go.
OTHER, GONE = "x", "-"

SPACE = r"\x20\x09-\x0D"


def with_inserts(costs: Sequence[float]) -> tuple[float, ...]:
    """Costs if turns may be inserted first."""
    nobody, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(nobody, INSERT + user), min(system, INSERT + user), user, assistant


AT_END = with_inserts(SOUND_END)


def choices(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take a turn, in ASCII order: letters, price, next state."""
    found = [("D", DELETE, state)]
    if kind != GONE:
        extra = CUT_OFF if kind.isupper() else 0
        if (kept := NEXT.get((state, kind.lower()))) is not None:
            found.append(("K", extra, kept))
        found.append((f"R{DUE[state]}", REROLE + extra, NEXT[state, DUE[state]]))
    return found


CHOICES = {(kind, state): choices(kind, state) for kind in "suaxSUAX-" for state in range(4)}


def costs_before(kind: str, after: Sequence[float]) -> tuple[float, ...]:
    """What is still to pay before a turn, by state, from what is to pay after it."""
    return with_inserts([min(price + after[then] for _, price, then in CHOICES[kind, state]) for state in range(4)])


def costs_across(kinds: str) -> list[float]:
    """The cost of a block from each state (rows) to each state (columns), row by row."""
    columns = []
    for end in range(4):
        costs: Sequence[float] = [0 if state == end else inf for state in range(4)]
        for kind in reversed(kinds):
            costs = costs_before(kind, costs)
        columns.append(costs)
    return [columns[end][state] for state in range(4) for end in range(4)]


def cheapest_edits(kinds: str, after: Sequence[float] | None = None, state: int = 0) -> tuple[list[str], int]:
    """The edits at each turn of a block entered in ``state``, and the state it leaves.

    ``after`` are the costs behind the block, none if the conversation ends there.
    """
    last, after = after is None, after or AT_END
    step = isqrt(len(kinds)) + 1
    kept, costs = {}, after
    for k in reversed(range(len(kinds))):
        if (k + 1) % step == 0 or k == len(kinds) - 1:
            kept[k // step] = costs
        costs = costs_before(kinds[k], costs)
    edits = []
    for begin in range(0, len(kinds), step):
        part = kinds[begin : begin + step]
        costs = [kept[begin // step]]
        for kind in reversed(part):
            costs.append(costs_before(kind, costs[-1]))
        for kind in part:
            now, made = costs.pop(), ""
            while True:
                options = CHOICES[kind, state]
                insert = (f"I{DUE[state]}", INSERT + now[NEXT[state, DUE[state]]], None)
                # Deleting comes before inserting, and inserting before all else.
                tight = [(e, price + costs[-1][then], then) for e, price, then in options]
                letters, _, then = next(x for x in (tight[0], insert, *tight[1:]) if x[1] == now[state])
                made += letters
                if then is not None:
                    state = then
                    break
                state = NEXT[state, DUE[state]]
            edits.append(made)
    while last and SOUND_END[state]:
        edits[-1] += f"I{DUE[state]}"
        state = NEXT[state, DUE[state]]
    return edits, state


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``place`` from 1, whether they are blank, repeat an earlier one or break off, and their ``kind``."""
    chat = F.struct(F.col("conv_id")).alias("chat")  # so that a missing id is equal to itself
    rows = conversations.select(chat, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = rank_within_groups(rows, "chat", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place").withColumn("said", F.sha2("text", 256))
    first = placed.groupBy("chat", "role", "said").agg(F.min("place").alias("first"))
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    fault = F.when(blank, "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault").isNotNull(), F.upper(initial)).otherwise(initial)
    return placed.join(first, ["chat", "role", "said"]).select("chat", "place", "turn", "role", "text", fault.alias("fault"), initial.alias("initial")).withColumn("kind", kind)


def _edits(blocks: DataFrame) -> DataFrame:
    """``edits`` at every place of the blocks, for each state in which a block may be entered, and the state it leaves."""

    def table(chats: pa.Array, made: list[tuple]) -> pa.RecordBatch:
        rows, blocks, enters, leaves, edits = zip(*made, strict=True)
        sizes = [len(e) for e in edits]
        places = np.concatenate([block * BLOCK_TURNS + np.arange(1, n + 1) for block, n in zip(blocks, sizes, strict=True)])
        repeated = [pa.array(np.repeat(np.array(x, np.int32), sizes)) for x in (blocks, enters, leaves)]
        return pa.RecordBatch.from_arrays(
            [chats.take(pa.array(np.repeat(rows, sizes))), *repeated, pa.array(places.astype(np.int32)), pa.array([e for es in edits for e in es])],
            names=["chat", "block", "enter", "leave", "place", "edits"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for row in range(batch.num_rows):
                block, kinds, after = (batch.column(c)[row].as_py() for c in ("block", "kinds", "after"))
                for enter in range(4) if block else (0,):
                    edits, leave = cheapest_edits(kinds, after, enter)
                    made.append((row, block, enter, leave, edits))
                    size += len(edits)
                if size > BLOCK_TURNS:
                    yield table(batch.column("chat"), made)
                    made, size = [], 0
            if made:
                yield table(batch.column("chat"), made)

    kind = blocks.schema["chat"].dataType.simpleString()
    return blocks.select("chat", "block", "kinds", "after").mapInArrow(run, f"chat {kind}, block int, enter int, leave int, place int, edits string")


def _in_order(blocks: DataFrame, value: str, work, name: str, column: str, arrow: pa.DataType) -> DataFrame:
    """``work`` turns the values of a conversation's blocks into others, one for each block."""
    chats = blocks.groupBy("chat").agg(F.sort_array(F.collect_list(F.struct("block", value))).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in enumerate(batch.column(1).to_pylist()):
                same = pa.array(np.zeros(len(found), np.int64))
                made = pa.array(work([b[value] for b in found]), arrow)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1).take(same), pa.array([b["block"] for b in found], pa.int32()), made], names=["chat", "block", name])

    kind = blocks.schema["chat"].dataType.simpleString()
    return chats.mapInArrow(run, f"chat {kind}, block int, {name} {column}")


def _costs_behind(blocks: list[list[float]]) -> list[list[float] | None]:
    """The costs behind each block, from the costs across them; none behind the last."""
    found: list = [None]
    for across in reversed(blocks[1:]):
        after = found[-1] or AT_END
        found.append([min(across[4 * state + end] + after[end] for end in range(4)) for state in range(4)])
    return found[::-1]


def _entered(blocks: list[list[int]]) -> list[int]:
    """The state in which each block is entered, from what each leaves by the state it is entered in."""
    found = [0]
    for leaves in blocks[:-1]:
        found.append(leaves[found[-1]])
    return found


def _long_edits(blocks: DataFrame, stages: Staging) -> DataFrame:
    """The edits of conversations of several blocks."""

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([costs_across(kinds) for kinds in batch.column("kinds").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("chat"), batch.column("block"), made], names=["chat", "block", "across"])

    kind = blocks.schema["chat"].dataType.simpleString()
    costs = blocks.select("chat", "block", "kinds").mapInArrow(across, f"chat {kind}, block int, across array<double>")
    behind = _in_order(costs, "across", _costs_behind, "after", "array<double>", pa.list_(pa.float64()))
    every = stages.save(_edits(blocks.drop("after").join(behind, ["chat", "block"])))
    ways = every.where(F.col("place") == F.col("block") * BLOCK_TURNS + 1).groupBy("chat", "block")
    leaves = ways.agg(F.transform(F.sort_array(F.collect_list(F.struct("enter", "leave"))), lambda w: w["leave"]).alias("leaves"))
    return every.join(_in_order(leaves, "leaves", _entered, "enter", "int", pa.int32()), ["chat", "block", "enter"])


def repaired_turns(role: Column, text: Column, edits: Column) -> Column:
    """What ``edits`` make of a turn: the turns that stand in its place."""

    def turn(edit: Column) -> Column:
        given = F.when(edit == "K", role).when(edit.endswith("u"), "user").otherwise("assistant")
        return F.struct(given.alias("role"), F.when(edit.startswith("I"), "").otherwise(text).alias("text"))

    return F.transform(F.regexp_extract_all(edits, F.lit("(K|[IR][ua])"), F.lit(1)), turn)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with its repair.

    Adds ``place`` in the conversation from 1, ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``edits`` (letters of the edits there), their ``cost``, and
    ``repaired``, the turns that take its place in the repaired conversation.
    """
    stages = Staging(conversations.sparkSession, "chat-repair")
    turns = stages.save(_turns(conversations))
    block = F.floor((F.col("place") - 1) / BLOCK_TURNS).cast("int").alias("block")
    kinds = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "kind"))), lambda t: t["kind"]), "").alias("kinds")
    blocks = turns.groupBy("chat", block).agg(kinds).withColumn("after", F.lit(None).cast("array<double>"))
    long = turns.where(F.col("place") == BLOCK_TURNS + 1).select("chat")
    if long.isEmpty():
        edits = _edits(blocks)
    else:
        blocks = stages.save(blocks)
        columns = ["chat", "place", "edits"]
        edits = _edits(blocks.join(long, "chat", "left_anti")).select(columns).unionByName(_long_edits(blocks.join(long, "chat", "left_semi"), stages).select(columns))
    letters = F.regexp_replace("edits", "[ua]", "")
    kept = F.when((F.col("fault") == "truncated") & ~F.col("edits").contains("D"), CUT_OFF).otherwise(0)
    return turns.join(edits.select("chat", "place", "edits"), ["chat", "place"]).select(
        "chat.conv_id", "place", "turn", "role", "text", "fault", letters.alias("edits"),
        (sum(F.regexp_count(letters, F.lit(letter)) * price for letter, price in (("R", REROLE), ("D", DELETE), ("I", INSERT))) + kept).alias("cost"),
        repaired_turns(F.col("role"), F.col("text"), F.col("edits")).alias("repaired"),
    )

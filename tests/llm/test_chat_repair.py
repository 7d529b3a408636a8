"""Repaired conversations against a search over all edits; the turns are made up for the test."""

import random
import re
from functools import lru_cache

import pytest

import vellum.llm.chat_repair as chat_repair
from vellum.llm.chat_repair import cheapest_edits, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]], list[str | None]]:
    """Cost, letters, repaired turns and faults of a conversation, by comparing whole repairs."""
    faults, seen = [], set()
    for turn in turns:
        end = turn[1].strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)

    @lru_cache(None)
    def best(k: int, last: str, inserted: int) -> tuple:
        found = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[due]

        def add(price, letter, made, rest):
            if rest:
                found.append((price + rest[0], letter + rest[1], made + rest[2]))

        if inserted < 2:
            add(5, "I", ((name, ""),), best(k, due, inserted + 1))
        if k < len(turns):
            role, text = turns[k]
            add(2, "D", (), best(k + 1, last, 0))
            if faults[k] not in ("blank", "duplicate"):
                extra = 5 if faults[k] else 0
                if role[:1] and role[:1] in NEXT[last]:
                    add(extra, "K", ((role, text),), best(k + 1, role[:1], 0))
                add(1 + extra, "R", ((name, text),), best(k + 1, due, 0))
        return min(found, key=lambda f: f[:2], default=())

    return *best(0, "", 0)[:2], list(best(0, "", 0)[2]), faults


def made_up(rng: random.Random, n: int) -> list[tuple[str, str]]:
    return [(rng.choice(["user", "assistant", "system", "user", "assistant", "", "tool"]), rng.choice(["Yes.", "No!", "Why?", "well", " \t", "", f"Number {k}.", f"Number {k}. ", f"cut {k}"])) for k in range(n)]


@pytest.mark.parametrize("block", [1 << 14, 3])
def test_against_all_repairs(spark, monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", block)
    rng = random.Random(block)
    chats = {k: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13])) for k in range(150)} | {None: made_up(rng, 20)}
    rows = [(k, t, role, text, "x") for k, chat in chats.items() for t, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    found: dict = {k: [] for k in chats}
    for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")).collect():
        found[r.conv_id].append(r)
    for key, chat in chats.items():
        cost, letters, repaired, faults = cheapest_repair(chat)
        turns = sorted(found[key], key=lambda r: r.place)
        assert [(r.role, r.text, r.fault) for r in turns] == [(*turn, fault) for turn, fault in zip(chat, faults, strict=True)]
        assert (sum(r.cost for r in turns), "".join(r.edits for r in turns)) == (cost, letters)
        assert [tuple(t) for r in turns for t in r.repaired] == repaired
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for r in turns for t in r.repaired))


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
    long = "so " * 300_000 + "."
    rows = [(1, None, "assistant", "Hi."), (1, 5, "user", long), (1, 5, "user", long), (1, 7, None, None), (2, None, None, "Yes.")]
    found = sorted(repair_conversations(spark.createDataFrame(rows, schema)).collect(), key=lambda r: (r.conv_id, r.place))
    assert [(r.edits, r.fault) for r in found] == [("R", None), ("R", None), ("D", "duplicate"), ("D", "blank"), ("D", None)]


def test_a_long_conversation_is_read_off_from_checkpoints():
    kinds = "ua" * 5000 + "u-A" + "ua" * 5000
    edits, state = cheapest_edits(kinds)
    assert state == 3 and edits == ["K"] * 10_000 + ["D"] * 3 + ["K"] * 10_000

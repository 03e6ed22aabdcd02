"""Conversation repair against a search over all edits in plain Python; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from tillroll.llm import conversation_repair
from tillroll.llm.conversation_repair import repair_conversations
from tillroll.sources.tables import read_table

_SCHEMA = "conv_id long, turn long, role string, text string"
_SOUND = re.compile("(s?(ua)+)?")
_NO_SPACE = re.compile(r"[^\x20\x09-\x0D]")


def _cheapest(turns):
    """Cost, audit and repaired lines: the first of all cheapest ways to edit the turns."""

    @cache
    def ways(initials, at, inserts):
        """Least cost from here on, and every way to reach it."""
        found = []
        if at == len(turns) and _SOUND.fullmatch(initials):
            found.append((0, [("", ())]))
        moves = [(5, "I", role, "", 0) for role in ("user", "assistant") if inserts < 3]
        if at < len(turns):
            role, text, fault = turns[at]
            moves.append((2, "D", None, "", 1))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                moves += [(extra, "K", role, text, 1), (1 + extra, "R", "user", text, 1), (1 + extra, "R", "assistant", text, 1)]
        for price, edit, role, text, used in moves:
            after = initials if role is None else initials + (role[:1] or "x")
            if any(_SOUND.fullmatch(after + rest) for rest in ("", "a", "ua")):
                cost, rest = ways(after, at + used, 0 if used else inserts + 1)
                line = () if role is None else (f"{role}:{text}",)
                found.append((price + cost, [(edit + audit, line + lines) for audit, lines in rest]))
        least = min((cost for cost, _ in found), default=float("inf"))
        return least, [way for cost, some in found if cost == least for way in some]

    cost, found = ways("", 0, 0)
    return cost, *min(found)


def _expected(rows):
    found = []
    for conv_id in sorted({r[0] for r in rows if r[0] is not None}):
        held = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id]
        held.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns, said = [], set()
        for _, role, text in held:
            last = _NO_SPACE.findall(text)[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in said else "sound" if last[0] in ".!?" else "truncated"
            said.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for t, *_ in held if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = _cheapest(turns)
        counts = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
        found.append((conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return found


def _found(turns, conv_ids=None):
    return sorted(tuple(r) for r in repair_conversations(turns, conv_ids).collect())


@pytest.mark.parametrize("bits", [10, 1])
def test_random_conversations(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "_PIECE_BITS", bits)
    draw, rows = random.Random(4), []
    for conv_id in range(150):
        for turn in range(draw.randrange(1, 8)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice([f"Said {draw.randrange(99)}.", "Yes!", "cut of", " \n", "", None, "Ends? \t", f"no {draw.randrange(9)}"])
            rows += [(conv_id, draw.choice([turn, turn, turn + 2, None]), role, text)] * draw.choice([1, 1, 1, 2])
    clashing = spark.createDataFrame(rows, _SCHEMA).withColumns({c: F.lit("x") for c in ("place", "piece", "plan", "said", "cost", "block", "gaps")})
    assert _found(clashing) == _expected(rows)


def test_runs_of_equal_turns(spark):
    """Long runs of one role, and one conversation with more turns than a piece holds."""
    rows = [(1, i, "user", f"Question {i}.") for i in range(9)] + [(1, 9 + i, "assistant", f"cut {i}") for i in range(6)]
    rows += [(2, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    found = _found(spark.createDataFrame(rows, _SCHEMA))
    assert found[:1] == _expected(rows[:15])
    lines = "\n".join(f"{role}:{text}" for *_, role, text in rows[15:])
    assert found[1] == (2, 0, 0, 0, 0, 0, 0, "K" * 5000, hashlib.sha256(lines.encode()).hexdigest())


def test_ids_without_turns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Lost."), (3, None, None, None)], _SCHEMA)
    empty = hashlib.sha256(b"").hexdigest()
    ids = spark.createDataFrame([(3,), (4,), (4,), (None,)], "conv_id long")
    assert _found(turns, ids) == [(3, 0, 1, 0, 0, 0, 2, "D", empty), (4, 0, 0, 0, 0, 0, 0, "", empty)]
    assert _found(turns.limit(0)) == []


def test_real_conversations(spark, small_dir):
    turns = read_table(spark, small_dir, "conversations").select("conv_id", "turn", "role", "text")
    assert _found(turns) == _expected([tuple(r) for r in turns.collect()])

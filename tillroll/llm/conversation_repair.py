"""Finds faults in conversations and the cheapest edits that repair their turn order.

A conversation is sound when a user and an assistant take turns, after a system
turn at most.  The cheapest repair is a shortest path over four states: what the
conversation holds so far.  Equal turns in a row (same role, same fault) form a
run, and a run acts on the costs as a power of one small min-plus matrix.  Binary
powers are kept, so a run of any length takes a few steps.  The choices of each
turn are then unrolled from the costs at the ends of the runs.

A conversation may hold a large share of all turns.  Turns are therefore put in
order across tasks and travel in pieces of bounded size; only one letter for each
turn is ever gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import by_block, stored

# States: nothing yet, after the system, after the user, after the assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND_END = (0, float("inf"), float("inf"), 0)
# State after a fitting turn of the user or the assistant, and after a turn kept with its role.
_FITTING = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {("s", _NOTHING): _SYSTEM, ("u", _NOTHING): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5

# A turn as a letter: its role's initial (s, u, a, or another), in a row for each fault.
_ROLES = "suax"
_SYMBOLS = {"sound": "ABCD", "truncated": "EFGH", "blank": "IJKL", "duplicate": "MNOP"}
_MEANING = {c: (role, fault) for fault, letters in _SYMBOLS.items() for role, c in zip(_ROLES, letters)}

# Edits as letters: D delete, K keep, U and A change the role to user or assistant;
# u and a insert an empty turn of the user or the assistant.
_AUDIT = str.maketrans("UAua", "RRII")
# Turns in a piece of a conversation.
_PIECE_BITS = 10
_SPACE = " \t\n\x0b\x0c\r"


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of what can happen to a turn, in the order of the audit's letters."""
    role, fault = _MEANING[symbol]
    yield "D", _DELETE, state
    if fault in ("sound", "truncated"):
        extra = _TRUNCATED if fault == "truncated" else 0
        if (role, state) in _KEPT:
            yield "K", extra, _KEPT[role, state]
        yield "UA"[_FITTING[state] == _ASSISTANT], _REROLE + extra, _FITTING[state]


def _times(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


def _before(matrix: tuple, after: tuple) -> tuple:
    """Costs from each state on, before the turns of the matrix, given those after them."""
    return tuple(min(x + y for x, y in zip(row, after)) for row in matrix)


def _inserts() -> tuple:
    """Cheapest inserts that lead from state to state; two always suffice."""
    once = tuple(tuple(0 if i == j else _INSERT if _FITTING[i] == j else float("inf") for j in range(4)) for i in range(4))
    return _times(once, once)


_ANY_INSERTS = _inserts()


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple:
    """Costs between states over 2^k equal turns, inserts before each of them included."""
    if k:
        return _times(_power(symbol, k - 1), _power(symbol, k - 1))
    costs = [[float("inf")] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, following in _edits(symbol, state):
            costs[state][following] = min(cost, costs[state][following])
    return _times(_ANY_INSERTS, costs)


def _relative(costs: tuple) -> tuple:
    return tuple(x - min(costs) for x in costs)


@lru_cache(maxsize=1 << 14)
def _choice(symbol: str | None, state: int, after: tuple) -> tuple[str, int]:
    """First of the cheapest edits of one turn (or of the end), with inserts before it, and the next state."""
    before = _before(_power(symbol, 0) if symbol else _ANY_INSERTS, after)
    chosen = ""
    while True:
        options = list(_edits(symbol, state)) if symbol else []
        fitting = _FITTING[state]
        if not symbol and before[state] == after[state]:
            return chosen, state
        # In the audit, an insert comes after a deletion and before all other edits.
        if options and options[0][1] + after[state] == before[state]:
            return chosen + "D", state
        if _INSERT + before[fitting] == before[state]:
            chosen, state = chosen + "ua"[fitting == _ASSISTANT], fitting
            continue
        return next((chosen + edit, following) for edit, cost, following in options if cost + after[following] == before[state])


def cheapest_edits(symbols: str) -> tuple[int, list[str]]:
    """Cost of the repair, and the edits of each turn; inserts at the end belong to the last turn."""
    runs = [(symbol, len(list(turns))) for symbol, turns in groupby(symbols)]
    costs = [_before(_ANY_INSERTS, _SOUND_END)]
    for symbol, length in reversed(runs):
        after = costs[-1]
        for k in range(length.bit_length()):
            if length >> k & 1:
                after = _before(_power(symbol, k), after)
        costs.append(after)
    total, state, edits = costs.pop()[_NOTHING], _NOTHING, []
    for symbol, length in runs:
        inside = [_relative(costs.pop())]
        for _ in range(length - 1):
            inside.append(_relative(_before(_power(symbol, 0), inside[-1])))
        while inside:
            edit, state = _choice(symbol, state, inside.pop())
            edits.append(edit)
    if edits:
        edits[-1] += _choice(None, state, _SOUND_END)[0]
    return total, edits


@lru_cache(maxsize=1 << 12)
def _repaired(pieces: tuple[str, ...]) -> tuple:
    symbols = "".join(pieces)
    roles = symbols.translate({ord(c): role for c, (role, _) in _MEANING.items()})
    faults = [sum(map(symbols.count, _SYMBOLS[f])) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
    cost, edits = cheapest_edits(symbols)
    plans, at = [], 0
    for piece in pieces:
        plans.append(" ".join(edits[at : at + len(piece)]))
        at += len(piece)
    return *faults, illegal, cost, "".join(edits).translate(_AUDIT), plans


def _repair(conversations: pd.Series) -> pd.DataFrame:
    found = [_repaired(tuple(pieces)) for pieces in conversations]
    return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "plans"])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns without their texts, numbered by ``place`` in the order of their conversations."""
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("sound")
    # The last key only deals equal rows to several tasks.
    order = ["conv_id", "turn", "role", "opening", "said", "spread"]
    light = turns.select(
        "conv_id", "turn", "role", F.left("text", F.lit(32)).alias("opening"), "said", F.monotonically_increasing_id().alias("spread"), fault.alias("fault")
    )
    return light.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "said", F.left("role", F.lit(1)).alias("initial"), "fault", F.monotonically_increasing_id().alias("place")
    )


def _marked(ordered: DataFrame) -> DataFrame:
    """``conv_id, piece, place, said, symbol``: the letter of each turn, with repetitions found."""
    first = ordered.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != "blank") & F.col("is_first").isNull(), "duplicate").otherwise(F.col("fault"))
    letters = F.create_map(*[F.lit(x) for pair in _SYMBOLS.items() for x in pair])
    role = F.when(F.col("initial").isin("s", "u", "a"), F.instr(F.lit(_ROLES), F.col("initial"))).otherwise(len(_ROLES))
    return ordered.join(first, "place", "left").select(
        "conv_id", F.shiftright("place", _PIECE_BITS).alias("piece"), "place", "said", F.substring(letters[fault], role, F.lit(1)).alias("symbol")
    )


def _lines(plan: str, role: str, text: str) -> Iterator[str]:
    for edit in plan:
        if edit != "D":
            yield {"u": "user:", "a": "assistant:", "U": f"user:{text}", "A": f"assistant:{text}"}.get(edit, f"{role}:{text}")


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each piece: its repaired lines, or their digest where the piece is the whole conversation."""
    columns = ["conv_id", "piece", "lines", "repaired_sha256"]
    held, lines = None, []

    def finished():
        joined = "\n".join(lines)
        conv_id, piece, whole = held
        return (conv_id, piece, None, hashlib.sha256(joined.encode()).hexdigest()) if whole else (conv_id, piece, joined, None)

    for rows in batches:
        done = []
        for conv_id, piece, whole, plan, role, text in zip(*(rows[c] for c in ("conv_id", "piece", "whole", "plan", "role", "text"))):
            if held != (conv_id, piece, whole):
                if held:
                    done.append(finished())
                held, lines = (conv_id, piece, whole), []
            lines.extend(_lines(plan, role, text))
        yield pd.DataFrame(done, columns=columns)
    if held:
        yield pd.DataFrame([finished()], columns=columns)


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each conversation from its pieces, which come in order and are read one at a time."""
    held, digest = None, None
    for rows in batches:
        done = []
        for conv_id, lines in zip(rows["conv_id"], rows["lines"]):
            if conv_id == held:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((held, digest.hexdigest()))
                held, digest = conv_id, hashlib.sha256()
            digest.update(lines.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(held, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def _repaired_digests(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of every conversation with a line left."""
    # Repetitions are always deleted, so one text for each thing said is enough.
    texts = turns.groupBy("conv_id", "said").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    kept = planned.where("plan != 'D'").join(texts, ["conv_id", "said"])
    blocks = kept.withColumn("block", F.xxhash64("conv_id", "piece"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_pieces = blocks.repartition(tasks, "block").sortWithinPartitions("block", "conv_id", "piece", "place")
    rendered = stored(
        sorted_pieces.select("conv_id", "piece", "whole", "plan", "role", "text").mapInPandas(
            _render, "conv_id long, piece long, lines string, repaired_sha256 string"
        ),
        "repaired-pieces",
    )
    several = rendered.where("lines IS NOT NULL").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "lines")
    whole = rendered.where("lines IS NULL").select("conv_id", "repaired_sha256")
    return whole.unionByName(several.mapInPandas(_joined_digests, "conv_id long, repaired_sha256 string"))


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are taken by
    ``turn``, nulls first, ties by role and text.  The first fault of a turn counts:
    ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated``
    (no ``.``, ``!`` or ``?`` at the end).  ``gaps`` is the number of turns missing
    between the first and the last, and ``illegal`` that of neighbours whose roles
    may not follow each other.

    ``cost`` is the price of the cheapest edits after which a user and an assistant
    take turns, after a system turn at most: keep 0, change the role 1, delete 2,
    insert an empty turn 5, and 5 more for a truncated turn that stays.  Blank and
    repeated turns must go.  ``audit`` names the edits in order (K, R, D, I), the
    first in ASCII order where several cost the same, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.

    Null roles and texts count as one space.  Rows without a conv_id belong to no
    conversation and are left out.  Repeated rows are duplicates.  Very long texts are read whole, and other
    columns are ignored.  Ids that only ``conv_ids`` holds get
    zeros, an empty audit and the digest of nothing.  Empty tables give no rows.
    """
    blank = F.lit(" ")
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    ).withColumn("said", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), F.col("role"), F.col("text")))))
    ordered = stored(_ordered_turns(said), "turn-order")
    marked = stored(_marked(ordered), "turn-symbols")

    pieces = marked.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list(F.struct("place", "symbol", "said"))).alias("turns"))
    letters = pieces.select("conv_id", F.struct("piece", F.array_join("turns.symbol", "").alias("symbols")).alias("part"))
    conversations = letters.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    repair = F.pandas_udf(_repair, "blank long, duplicate long, truncated long, illegal long, cost long, audit string, plans array<string>")
    repaired = stored(conversations.select("conv_id", "parts.piece", repair("parts.symbols").alias("r")).select("conv_id", "piece", "r.*"), "repairs")

    plans = repaired.select("conv_id", (F.size("piece") == 1).alias("whole"), F.inline(F.arrays_zip("piece", "plans")))
    planned = pieces.join(plans, ["conv_id", "piece"]).select(
        "conv_id", "piece", "whole", F.inline(F.arrays_zip("turns", F.split("plans", " ").alias("plan")))
    ).select("conv_id", "piece", "whole", "turns.place", "turns.said", "plan")
    digests = _repaired_digests(said, planned)

    numbers = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    result = repaired.drop("piece", "plans").join(numbers, "conv_id").join(digests, "conv_id", "left")
    if conv_ids is not None:
        result = conv_ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(result, "conv_id", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.sha2(F.lit(""), 256)
    return result.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

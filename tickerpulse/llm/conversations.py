"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that lead there are found by depth-first branch and bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: What each edit costs. A turn that stays although it is cut off costs CUT_OFF more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5
FAULTS = ["blank", "duplicate", "truncated"]
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: Places in a conversation: before all turns, after the system's, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place that a turn leads to, by place and role; missing where the role can't follow.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
BATCH = 1 << 22


@dataclass
class Turn:
    """What decides a turn's fate: the first letter of its role, and its fault if it has one."""
    role: str
    fault: str | None


def choices(turn: Turn | None, place: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a place, in the order of their letters: letter, cost, turns used up and next place."""
    (reply, after), = [(r, p) for r, p in NEXT[place].items() if r != "s"]
    if turn:
        yield "D", COSTS["D"], 1, place
    yield "I", COSTS["I"], 0, after
    if turn and turn.fault not in ("blank", "duplicate"):
        stays = CUT_OFF if turn.fault == "truncated" else 0
        if turn.role in NEXT[place]:
            yield "K", COSTS["K"] + stays, 1, NEXT[place][turn.role]
        if turn.role != reply:
            yield "R", COSTS["R"] + stays, 1, after


def lower_bounds(turns: list[Turn]) -> list[tuple[int, int]]:
    """For every suffix, a cost it can't fall below if a user's or an assistant's turn comes next.

    Relaxed: system turns never stay, and a conversation may end with the system's turn.
    """
    bounds = [(0, COSTS["I"])]
    for turn in reversed(turns):
        ahead, stays = bounds[-1], CUT_OFF if turn.fault == "truncated" else 0
        now = [COSTS["D"] + b for b in ahead]
        if turn.fault not in ("blank", "duplicate"):
            for i, role in enumerate("ua"):
                now[i] = min(now[i], ahead[1 - i] + stays + (COSTS["K"] if turn.role == role else COSTS["R"]))
        bounds.append((min(now[0], COSTS["I"] + now[1]), min(now[1], COSTS["I"] + now[0])))
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits: D delete, I insert, K keep, R change the role.

    Among repairs of equal cost the first in the order of their letters wins. Depth first with an
    explicit stack, edits are tried in that order, so of two prefixes that reach the same node at
    the same cost the earlier one is the better one; each node's table entry drops the other.
    """
    bounds = lower_bounds(turns)

    def bound(i: int, place: int) -> int:
        own = bounds[i][place == USER]
        return own - COSTS["D"] if place == START else own  # a system turn may stay here

    i = place = limit = 0  # the first repair found by following the bounds limits the search
    while i < len(turns) or place in (SYSTEM, USER):
        _, cost, used, place = min(choices(turns[i] if i < len(turns) else None, place),
                                   key=lambda c: c[1] + bounds[i + c[2]][c[3] == USER])
        i, limit = i + used, limit + cost

    best, path = (limit, ""), []
    reached = [[limit + 1] * 4 for _ in bounds]
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, edit, i, place, cost = stack.pop()
        if cost + bound(i, place) > limit or cost >= reached[i][place]:
            continue
        reached[i][place] = cost
        del path[max(0, depth - 1):]
        path.append(edit)
        if i == len(turns) and place in (START, ASSISTANT):
            best, limit = (cost, "".join(path)), cost - 1
            continue
        ahead = choices(turns[i] if i < len(turns) else None, place)
        stack += [(depth + 1, letter, i + used, after, cost + extra) for letter, extra, used, after in ahead][::-1]
    return best


def _edits(plan: Iterable[tuple], rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pair the edits of a conversation with its rows (turn, role, text): the repaired rows in order."""
    turns, seen = [], set()
    for role, text_hash, blank, ends in plan:
        fault = "blank" if blank else "duplicate" if (role, text_hash) in seen else None if ends else "truncated"
        seen.add((role, text_hash))
        turns.append(Turn((role or "")[:1], fault))
    seen.clear()
    place, states = START, iter(turns)
    for edit in cheapest_edits(turns)[1]:
        (reply, after), = [(r, p) for r, p in NEXT[place].items() if r != "s"]
        if edit == "I":
            yield edit, None, None, None, ROLES[reply], "", COSTS["I"]
            place = after
            continue
        state, (turn, role, text) = next(states), next(rows)
        if edit == "D":
            yield edit, state.fault, turn, role, None, None, COSTS["D"]
            continue
        place = NEXT[place][state.role] if edit == "K" else after
        yield (edit, state.fault, turn, role, role if edit == "K" else ROLES[reply], text,
               COSTS[edit] + (CUT_OFF if state.fault == "truncated" else 0))


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Repair each conversation with the cheapest edits; one row per edit, in order.

    Returns ``conv_id``, ``edit`` (D, I, K or R, see ``cheapest_edits``), ``fault`` (``blank``,
    ``duplicate`` of an earlier turn's role and text, ``truncated`` before its closing mark, or
    null), ``turn`` and ``old_role`` as they were, ``role`` and ``text`` as repaired (null if the turn
    goes), and ``cost``. Blank and duplicate turns always go. The rows of a conversation lie
    together in the same partition.

    Turns are taken by number, missing numbers first, equal ones by role and text hash. A missing
    text is blank, a missing role has to change; rows without an id are one conversation.

    Each conversation arrives twice in a row: first a few bytes per turn, from which the edits are
    found, then the texts, which pass through one at a time. So no conversation's texts are held together.
    """
    text, turn_type = F.col(text_col), rows.schema[turn_col].dataType.simpleString()
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    common = [F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
              F.md5(F.coalesce(text, F.lit(""))).alias("text_hash")]
    twice = F.explode(F.array(
        F.struct(F.lit(0).alias("part"), (F.coalesce(last, F.lit("")) == "").alias("blank"),
                 last.isin(".", "!", "?").alias("ends"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("part"), F.lit(None).cast("boolean").alias("blank"),
                 F.lit(None).cast("boolean").alias("ends"), text.alias("text"))))
    order = ["conv_id", "part", "turn", "role", "text_hash"]
    ready = (rows.select(*common, twice.alias("t")).select("conv_id", "t.part", "turn", "role", "text_hash", "t.blank", "t.ends", "t.text")
             .repartition("conv_id").sortWithinPartitions(*order))
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = (f"conv_id {id_type}, edit string, fault string, turn {turn_type}, old_role string, role string, "
              "text string, cost int")
    names = ["conv_id", "edit", "fault", "turn", "old_role", "role", "text", "cost"]

    kinds = [to_arrow_type(rows.schema[id_col].dataType), pa.string(), pa.string(), to_arrow_type(rows.schema[turn_col].dataType),
             pa.string(), pa.string(), pa.string(), pa.int32()]

    def pack(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held, size, plan = [], 0, []
        for (conversation, part), own in groupby(unpacked, itemgetter(0, 1)):
            if part == 0:
                plan = [(role, text_hash, blank, ends) for _, _, _, role, text_hash, blank, ends, _ in own]
                continue
            for edit in _edits(plan, ((r[2], r[3], r[7]) for r in own)):
                held.append((conversation, *edit))
                size += 100 + len(edit[5] or "")
                if size > BATCH:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return ready.mapInArrow(repaired, schema)


def describe_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, read in the order in which it returns them.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (turns
    whose role can't follow the one before) describe it as it was. ``cost``, ``audit`` (the letters of
    the edits) and ``repaired_sha256`` (of its lines ``role:text``) describe the repair.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def describe(own: Iterable[tuple]) -> tuple:
        n, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
        last_turn = last_role = None
        between = b""
        for _, edit, fault, turn, old_role, role, text, cost in own:
            audit.append(edit)
            n["cost"] += cost
            if fault:
                n[fault] += 1
            if turn is not None:
                n["gaps"] += 0 if last_turn in (None, turn) else turn - last_turn - 1
                last_turn = turn
            if edit != "I":
                initial = (old_role or "")[:1]
                n["illegal"] += last_role is not None and last_role + initial not in ("su", "ua", "au")
                last_role = initial
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode("utf-8", "replace"))
                between = b"\n"
        return *n.values(), "".join(audit), digest.hexdigest()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        own = ((conversation, *describe(group)) for conversation, group in groupby(rows, itemgetter(0)))
        while some := list(islice(own, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

    id_type = edits.schema["conv_id"].dataType
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    kinds = [to_arrow_type(id_type), *[pa.int64()] * len(counts), pa.string(), pa.string()]
    return edits.mapInArrow(described, f"conv_id {id_type.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
                            + ", audit string, repaired_sha256 string")

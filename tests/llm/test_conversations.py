"""Conversation repair against a search through all repairs; all turns are made up for the tests."""

import random
import re
import time

import pytest

from tickerpulse.llm import conversations
from tickerpulse.llm.conversations import Turn, cheapest_edits

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


def all_repairs(turns: list[Turn], longest: int) -> tuple[int, str]:
    """The cheapest of all edit sequences up to a length, written out without any bound."""
    found = []

    def go(i, roles, edits, cost):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if len(edits) == longest or not re.fullmatch("s?(ua)*u?", roles):
            return
        for role in "ua":
            go(i, roles + role, edits + "I", cost + 5)
        if i < len(turns):
            turn, stays = turns[i], 5 if turns[i].fault == "truncated" else 0
            go(i + 1, roles, edits + "D", cost + 2)
            if turn.fault not in ("blank", "duplicate"):
                if turn.role:
                    go(i + 1, roles + turn.role, edits + "K", cost + stays)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", cost + 1 + stays)

    go(0, "", "", 0)
    return min(found)


def test_repairs_are_the_cheapest_and_first_of_equals():
    draw = random.Random(4)
    for _ in range(400):
        turns = [Turn(draw.choice("uuuaaasx "), draw.choice(FAULTS)) for _ in range(draw.randint(0, 5))]
        assert cheapest_edits(turns) == all_repairs(turns, len(turns) + 2), turns


def test_long_conversations_take_time_in_proportion():
    draw = random.Random(5)
    turns = [Turn(draw.choice("uas"), draw.choice(FAULTS)) for _ in range(30_000)]
    begin = time.process_time()
    cost, edits = cheapest_edits(turns)
    assert time.process_time() - begin < 20 and len(edits) >= len(turns) and cost > 0


@pytest.mark.parametrize("batch", [1 << 22, 1])
def test_repaired_rows(monkeypatch, spark, batch):
    monkeypatch.setattr(conversations, "BATCH", batch)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes."),
            (2, None, "user", "Hi."), (2, 0, None, "Hello."), (2, 1, "user", None), (3, 5, "assistant", "Alone."),
            (3, 5, "assistant", "Alone."), (None, 1, "user", "Cut off"), (None, 2, "assistant", " \n"),
            (4, 1, "user", "x" * 100_000 + "."), (4, 2, "assistant", "Long!\r\n\x0b")]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id int, turn long, role string, text string, part string, edit int")
    got = {}
    for r in conversations.repair_conversations(table.repartition(3)).collect():
        got.setdefault(r.conv_id, []).append((r.edit, r.fault, r.turn, r.role, r.text, r.cost))
    assert got == {
        1: [("K", None, 0, "system", "Be kind.", 0), ("K", None, 1, "user", "Hello?", 0), ("D", "duplicate", 2, None, None, 2),
            ("K", None, 3, "assistant", "Yes.", 0)],
        2: [("K", None, None, "user", "Hi.", 0), ("R", None, 0, "assistant", "Hello.", 1), ("D", "blank", 1, None, None, 2)],
        3: [("D", None, 5, None, None, 2), ("D", "duplicate", 5, None, None, 2)],
        None: [("D", "truncated", 1, None, None, 2), ("D", "blank", 2, None, None, 2)],
        4: [("K", None, 1, "user", "x" * 100_000 + ".", 0), ("K", None, 2, "assistant", "Long!\r\n\x0b", 0)]}
    assert conversations.repair_conversations(table.limit(0)).collect() == []

"""Conversation repair against a search over all edits."""

import heapq
import random
import re

import pytest

from placeyard.llm import conversation_repair
from placeyard.llm.conversation_repair import Repair

# All conversations here are made up for the test.


def cheapest(turns):
    """(cost, edit letters, repaired turns) by trying all edits in order of cost, then of letters."""
    waiting = [(0, "", 0, ())]
    while True:
        cost, letters, read, out = heapq.heappop(waiting)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(out)
        steps = [(3, "I", read, (role, "")) for role in ("user", "assistant")]
        if read < len(turns):
            role, text, fault = turns[read]
            waiting_turn = 3 if fault == "truncated" else 0
            steps.append((4, "D", read + 1, None))
            if fault not in ("blank", "duplicate"):
                steps.append((waiting_turn, "K", read + 1, (role, text)))
                steps += [(3 + waiting_turn, "R", read + 1, (new, text)) for new in ("user", "assistant")]
        for price, letter, after, turn in steps:
            longer = out + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(role[:1] or "?" for role, _ in longer)):
                heapq.heappush(waiting, (cost + price, letters + letter, after, longer))


def test_edits_are_the_cheapest_and_ties_go_to_the_least_letters():
    chance = random.Random(3)
    for _ in range(600):
        turns = [
            (chance.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), f"t{i}", chance.choice([None] * 4 + ["blank", "duplicate", "truncated"]))
            for i in range(chance.randint(0, 5))
        ]
        repair, edits = Repair(), []
        for number, turn in enumerate(turns):
            edits += repair.add(number, *turn)
        cost, rest = repair.finish()
        edits += rest
        got = cost, "".join(e[0] for e in edits), [(role, text) for letter, _, role, text in edits if letter != "D"]
        assert got == cheapest(turns), turns


def test_settled_edits_are_forgotten():
    repair, longest = Repair(), 0
    for number in range(5000):
        repair.add(number, ("user", "assistant")[number % 2] if number % 50 else "user", "text", None)
        open_edits = sum(1 for _ in ancestors(repair))
        longest = max(longest, open_edits)
    assert longest < 50


def ancestors(repair):
    seen = set()
    for _, _, node in repair.survivors.values():
        while node is not repair.settled and id(node) not in seen:
            seen.add(id(node))
            yield node
            node = node.before


def test_report_and_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Be brief."), (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 5, "assistant", "no end"),
        (3, 0, None, None), (3, 2, "assistant", " \t"),
        (None, 0, "assistant", "Who?"),
    ]
    # The extra columns bear names used inside.
    frame = spark.createDataFrame([(*row, 9, "x") for row in rows], "conv_id long, turn long, role string, text string, copy int, fault string")
    report = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair_report(frame).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 1, 1, 7, "KKDK"),
        3: (1, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    turns = conversation_repair.repaired_turns(frame).where("conv_id = 2").orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in turns] == [
        ("keep", None, "system", "Be brief."), ("keep", 1, "user", "One?"), ("delete", 1, "user", "One?"), ("keep", 5, "assistant", "no end"),
    ]


@pytest.mark.parametrize("job", [conversation_repair.repaired_turns, conversation_repair.repair_report])
def test_no_conversations(spark, job):
    assert job(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []

"""Repairs of damaged conversations against a plain search over all edits.

All turns are made up for the test.
"""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopscope.llm.conversation_repair import RepairPlan, span_cell

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """(cost, edits, turns) of the cheapest repair of (role, text, fault), edit by edit."""
    best = {"": (0, "", ())}
    for turn in [None, *turns]:
        if turn:
            role, text, fault = turn
            after = defaultdict(list)
            for state, (cost, edits, kept) in best.items():
                after[state].append((cost + 4, edits + "D", kept))
                if fault in ("blank", "duplicate"):
                    continue
                extra = 3 * (fault == "truncated")
                if role[:1] in NEXT[state]:
                    after[NEXT[state][role[:1]]].append((cost + extra, edits + "K", (*kept, (role, text))))
                for to in "ua":
                    if to in NEXT[state]:
                        after[to].append((cost + extra + 3, edits + "R", (*kept, (NAMES[to], text))))
            best = {state: min(ways) for state, ways in after.items()}
        for _ in range(3):  # three insertions lead anywhere
            for state, (cost, edits, kept) in list(best.items()):
                for to in "ua":
                    if to in NEXT[state]:
                        way = (cost + 3, edits + "I", (*kept, (NAMES[to], "")))
                        best[to] = min(best.get(to, way), way)
    return min(way for state, way in best.items() if state in ("", "a"))


def plain_summary(rows):
    """What a summary holds for the (turn, role, text) rows of one conversation."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = (" " if value is None else value for value in (role, text))
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, *_ in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(turn[2] == name for turn in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, kept = plain_repair(turns)
    return gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def made_up_conversations():
    rng = random.Random(8)
    for conversation in range(120):
        length = rng.randrange(1, 14)
        for turn in range(length):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?", "so then", "", " \t", None, f"Number {turn}.", "Ünïcode? \n"])
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                yield conversation, turn * rng.choice([1, 1, 1, 3]) if length < 3 else turn, role, text
    yield None, None, "assistant", "No number."
    yield None, 4, "user", "Later."


@pytest.fixture(scope="module")
def turns(spark):
    rows = list(made_up_conversations())
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, edits string")


@pytest.mark.parametrize("block_turns", [1000, 3])
def test_repairs_equal_a_plain_search(turns, block_turns):
    conversations = defaultdict(list)
    for row in turns.collect():
        conversations[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    # Different rows at one place have no order of their own.
    clear = {c for c, rows in conversations.items() if len(set(rows)) == len({turn for turn, *_ in rows})}
    found = {row["conv_id"]: tuple(row)[1:] for row in RepairPlan(turns, block_turns=block_turns).summary().collect()}
    assert found.keys() == conversations.keys() and len(clear) > 100
    assert {c: found[c] for c in clear} == {c: plain_summary(conversations[c]) for c in clear}


def test_spans_of_any_length_hold_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "a", "x"]), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randrange(9))]
        cell = span_cell(turns)
        start, assistant = 0, 3
        assert min(cell[start, to] for to in (start, assistant) if (start, to) in cell) == plain_repair([(r, "", f) for r, f in turns])[:2]


def test_repaired_turns_follow_the_legal_order(turns):
    rows = RepairPlan(turns, block_turns=3).repaired().orderBy("conversation", "block", "place").collect()
    roles = defaultdict(str)
    for row in rows:
        roles[row["conversation"]] += row["role"][0]
    for order in roles.values():
        pairs = order.removeprefix("s")
        assert pairs and pairs == "ua" * (len(pairs) // 2)


def test_no_turns_give_no_conversations(turns):
    assert RepairPlan(turns.where(F.lit(False))).summary().count() == 0

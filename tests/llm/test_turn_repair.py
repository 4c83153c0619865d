"""Conversation repair against trying out all edits."""

import hashlib
import itertools
import random
import re

import pytest

from pyspark.sql import functions as F

from skytrack.llm.queries import repair_report
from skytrack.llm.turn_repair import Repair, message_fault, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def plain_repair(messages):
    """Least (cost, initials of the edits) and the repaired messages, by trying all edits of (role, text) pairs."""
    seen, choices = set(), []
    inserts = [("I" * n, [(r, "") for r in roles], 3 * n) for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    for role, text in messages:
        fault = message_fault(text, (role, text) in seen)
        seen.add((role, text))
        own = [("D", [], 4)]
        if fault not in ("blank", "duplicate"):
            flaw = 3 if fault else 0
            own += [("K", [(role, text)], flaw)] + [("R", [(r, text)], 3 + flaw) for r in ("user", "assistant")]
        choices.append([(a + b, x + y, c + d) for a, x, c in inserts for b, y, d in own])
    best = None
    for parts in itertools.product(*choices, inserts):
        result = [m for _, some, _ in parts for m in some]
        if LEGAL.fullmatch("".join((r or " ")[0] for r, _ in result)):
            found = sum(c for _, _, c in parts), "".join(e for e, _, _ in parts), result
            best = min(best or found, found, key=lambda f: f[:2])
    return best


def made_up_talks():
    """Invented conversations with faults; the texts are made up for the test."""
    pick = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?  ", "cut off", "", " \n", None]
    talks = {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.choice([1, 2, 2, 3]))] for i in range(60)}
    talks[60] = [("system", "Be kind.")]
    return talks


def test_repairs_equal_trying_out_all_edits(spark):
    talks = made_up_talks()
    rows = [(i, turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, edit string")
    reports = {r.conv_id: r for r in repair_report(messages).collect()}
    assert set(reports) == set(talks)
    for i, talk in talks.items():
        cost, audit, result = plain_repair(talk)
        text = "\n".join(f"{r}:{t}" for r, t in result)
        assert (reports[i].cost, reports[i].audit, reports[i].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), talk


def full_table(kinds):
    """Least (cost, edits) of longer conversations, keeping whole strings for each end."""
    from skytrack.llm.turn_repair import INSERTS_TO_END, steps
    best = {"": (0, "")}
    for initial, delete, truncated in kinds:
        found = {}
        for end, (cost, edits) in best.items():
            for more, added, after in steps(end, initial, delete, truncated):
                found.setdefault(after, []).append((cost + more, edits + added))
        best = {end: min(options) for end, options in found.items()}
    return min((cost + 3 * INSERTS_TO_END[end], edits + "I" * INSERTS_TO_END[end]) for end, (cost, edits) in best.items())


@pytest.mark.parametrize("initials", ["uuaas", "uas", "ua", "t"])
def test_long_conversations_settle_early(initials):
    pick = random.Random(len(initials))
    for _ in range(60):
        kinds = [(pick.choice(initials), pick.random() < 0.1, pick.random() < 0.1) for _ in range(pick.randrange(1, 80))]
        repair, settled = Repair(), []
        for kind in kinds:
            settled += repair.add(*kind)
        assert "".join(settled + repair.finish()) == full_table(kinds)[1]
    # A conversation without faults is settled as it is read.
    repair, waiting = Repair(), 0
    for i in range(20_000):
        waiting += 1 - len(list(repair.add("ua"[i % 2], False, False)))
        assert waiting <= 8


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 9, "user", "x" * 200_000),
            (None, 1, None, None), (None, 1, None, None), (2, None, "user", "A."), (2, None, "assistant", "B.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in repair_report(messages).collect()}
    assert tuple(found[1])[1:8] == (5, 0, 2, 1, 2, 12, "KKDDD")
    assert tuple(found[None])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 6, "IKKI")
    # Columns that are never null still have nulls where messages are inserted.
    never_null = messages.where("conv_id = 2").withColumns({c: F.coalesce(c, F.lit("-")) for c in ("role", "text")})
    assert [r.role for r in repair_conversations(never_null).collect()] == [None, "assistant", "user", None]
    edits = repair_conversations(messages.where("conv_id = 1")).collect()
    assert [r.place for r in edits] == list(range(5)) and sum(r.cost for r in edits) == 12
    assert repair_conversations(messages.limit(0)).count() == 0 and repair_report(messages.limit(0)).count() == 0

"""Conversation repair against a search through all edits."""

import random
import re

import pytest

from shelfline.llm import edit_audit
from shelfline.llm.conversation_repair import repair

LEGAL = re.compile(r"(s?(ua)+)?")


def _cheapest(turns):
    """The least (cost, letters) of all edits; at most two turns are inserted in one place."""
    found = [(1000, "")]

    def go(i, letters, roles, cost):
        if cost > found[0][0]:
            return
        if i == len(turns):
            if LEGAL.fullmatch(roles):
                found[0] = min(found[0], (cost, letters))
        else:
            role, must_go, cut_off = turns[i]
            go(i + 1, letters + "D", roles, cost + 4)
            if not must_go:
                go(i + 1, letters + "K", roles + role, cost + 3 * cut_off)
                for due in "ua":
                    go(i + 1, letters + "R", roles + due, cost + 3 + 3 * cut_off)
        if not letters.endswith("II"):
            for due in "ua":
                go(i, letters + "I", roles + due, cost + 3)

    go(0, "", "", 0)
    return found[0]


def _random_turns(draw, size):
    return [(draw.choice("suax"), draw.random() < 0.2, draw.random() < 0.25) for _ in range(size)]


def test_edits_are_the_cheapest_and_sort_first():
    draw = random.Random(5)
    for _ in range(400):
        turns = _random_turns(draw, draw.randrange(6))
        assert edit_audit.cheapest_edits(turns) == _cheapest(turns), turns


@pytest.mark.parametrize("modulus", [1, 3])
def test_colliding_hashes_change_nothing(monkeypatch, modulus):
    draw = random.Random(6)
    cases = [_random_turns(draw, draw.randrange(40)) for _ in range(100)]
    expected = [edit_audit.cheapest_edits(turns) for turns in cases]
    monkeypatch.setattr(edit_audit, "MODULUS", modulus)
    assert [edit_audit.cheapest_edits(turns) for turns in cases] == expected


def test_conversations_with_faults(spark):
    # Made-up chat turns: (conversation, turn, role, text).
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 3, "system", "Be kind."), (2, 5, "assistant", "Yes?"), (2, 5, "assistant", "Yes?"), (2, None, "user", " \n"),
        (3, 1, None, "Lost"), (3, 2, "user", None),
        (4, None, "user", "So"), (4, None, "assistant", "Well.\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS cost")
    audits, mended = repair(rows)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 0, 3, 11, "DKIKD"),
                     3: (0, 1, 0, 1, 1, 8, "DD"), 4: (0, 0, 0, 1, 0, 7, "IKD")}
    texts = {}
    for r in mended.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[1] == [("user", "Hi."), ("assistant", "Hello!")]
    assert texts[2] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes?")]
    assert 3 not in texts


def test_no_conversations(spark):
    audits, mended = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.collect() == mended.collect() == []

"""Repairs compared with a search through all edits. Conversations are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from eventtally.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Best (cost, letters, repaired turns) over all sequences of edits, with up
    to two inserted turns before each turn and at the end."""
    found = faults(rows)
    best = None
    for deletes in product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(deletes, found)):
            continue
        for inserts in product(range(3), repeat=len(rows) + 1):
            letters = "".join("I" * i + e for i, e in zip(inserts, (*deletes, "")))
            cost = sum(map(COSTS.get, letters)) + sum(e != "D" and f == "truncated" for e, f in zip(deletes, found))
            if best and (cost, letters) >= best[:2]:
                continue
            turns, left = [], iter(rows)
            for letter in letters:
                role, text = next(left) if letter != "I" else ("", "")
                wanted = "assistant" if turns and turns[-1][0][:1] == "u" else "user"
                if letter != "D":
                    turns.append((role if letter == "K" else wanted, text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
                best = cost, letters, turns
    return best


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(3)
    texts = ["Fine.", "Well?", "cut off", " ", "", "ok! \n", "Other."]
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    return {k: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 5))] for k in range(150)}


def test_edits_are_the_cheapest(spark, conversations):
    rows = [(k, n, *turn) for k, turns in conversations.items() for n, turn in enumerate(turns)]
    found = {r.conv_id: r for r in repair.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(conversations)
    for k, turns in conversations.items():
        cost, letters, repaired = cheapest(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (found[k].cost, found[k].audit, found[k].repaired_sha256) == (cost, letters, digest), turns
        assert [found[k][f] for f in repair.FAULTS] == [faults(turns).count(f) for f in repair.FAULTS]
        assert found[k].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_rows(spark):
    high = 2**62 + 1
    rows = [
        (high, 4, "assistant", "Yes."), (high, None, "user", "So?"), (high, 1, "assistant", "No."), (high, 4, "assistant", "Yes."),
        (None, 1, None, None), (None, 3, "user", "word " * 200_000),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", edit string").withColumnRenamed("text", "step")
    found = {r.conv_id: r for r in repair.report(docs, text="step").collect()}
    assert set(found) == {high, None}
    assert (found[high].gaps, found[high].duplicate, found[high].audit) == (2, 1, "KKIKD")
    assert (found[None].gaps, found[None].blank, found[None].truncated, found[None].audit) == (1, 1, 1, "DD")
    assert repair.report(docs.limit(0), text="step").collect() == []


def test_a_long_conversation_leaves_its_trail_on_disk(monkeypatch):
    turns = [("u", repair.NO_FAULT), ("a", repair.NO_FAULT), ("s", repair.NO_FAULT), ("a", repair.BLANK), ("u", repair.TRUNCATED)] * 200

    def letters():
        edits = repair.Edits()
        for turn in turns:
            edits.add(*turn)
        return list(edits)

    whole = letters()
    monkeypatch.setattr(repair, "BLOCK_TURNS", 64)
    monkeypatch.setattr(repair, "MEMORY_BYTES", 100)
    assert letters() == whole and len(whole) == len(turns) + 1


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", ""), (1, None, "user", "Hi.")]
    edits = repair.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("step").drop("conv_id", "step", "fault")
    assert [tuple(r) for r in edits.collect()] == [
        ("K", None, "user", "user", "Hi.", 0), ("D", 0, "system", None, "Be kind.", 3),
        ("K", 1, "assistant", "assistant", "Hello.", 0), ("D", 2, "user", None, "", 3),
    ]

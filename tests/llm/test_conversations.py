"""Conversation repair against a search of all edits, and its repaired turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from skiffle.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, position string, same int"


def search(turns):
    """The cheapest edits by trying all in order of cost and letters; ``turns`` are (initial, fault) pairs."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if last == "end":
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            heapq.heappush(heap, (cost, letters, at, "end"))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, due))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if fault != "must go":
                extra = fault == "truncated"
                if initial == due or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, initial))
                heapq.heappush(heap, (cost + 2 + extra, letters + "R", at + 1, due))
    raise AssertionError("no way found")


@pytest.mark.parametrize("block", [1, 3, 32])
def test_auction_finds_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(cv, "BLOCK", block)
    draw = random.Random(block)
    for size in [0, 1, 2, 3] * 20 + [4, 5, 6, 7, 8, 9] * 60 + [40, 100]:
        turns = "".join(draw.choice("suauauaxSUAX0126") for _ in range(size))
        faults = ["must go" if t.isdigit() else "truncated" if t.isupper() else "" for t in turns]
        assert cv.cheapest_edits(turns) == search(list(zip(turns.lower(), faults))), turns


def test_long_conversation_of_one_role():
    assert cv.cheapest_edits("u" * 20_001) == (20_002, "KI" + "KR" * 10_000)


def test_faults_repairs_and_odd_rows(spark):
    # Made-up conversations for the test, with clashing column names.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi there"), (1, 5, "user", "Hello?"), (1, 6, "user", "\t\x0b "),
        (2, None, "user", "First!"), (2, None, "user", "First!"), (2, 7, "assistant", "Second."),
        (3, 0, None, None),
        (4, 0, "tool", "Result."), (4, 1, "", "Ok."),
        (None, 3, "user", "Who?"), (None, 4, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in cv.repair_report(turns).collect()}
    plain = {k: tuple(r)[1:8] for k, r in got.items()}
    assert plain == {
        1: (2, 1, 1, 1, 1, 7, "KKKDD"),
        2: (0, 0, 1, 0, 1, 3, "KDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 4, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    plans = cv.repair_plans(turns)
    repaired = {}
    for r in sorted(cv.repaired_turns(turns, plans).collect(), key=lambda r: r.position):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi there"]
    assert repaired[4] == ["user:Result.", "assistant:Ok."] and 3 not in repaired
    for k, r in got.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(k, [])).encode()).hexdigest()
    assert cv.repair_report(turns.limit(0)).count() == 0


def test_inserted_turns_are_written(spark):
    # A made-up conversation for the test that lacks answers.
    rows = [(1, 0, "user", "A."), (1, 1, "user", "B."), (1, 2, "user", "C."), (1, 3, "assistant", "D."), (1, 4, "user", "E.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    plans = cv.repair_plans(turns)
    plan = plans.first()
    got = [(r.role, r.text) for r in cv.repaired_turns(turns, plans).orderBy("position").collect()]
    assert [role for role, _ in got] == ["user", "assistant"] * (len(got) // 2)
    assert sum(text == "" for _, text in got) == plan.audit.count("I") > 0

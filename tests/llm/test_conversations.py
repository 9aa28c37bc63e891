"""Repaired conversations against the best of all edits, row by row. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from clinicflow.llm import conversations

WHITE = " \t\n\x0b\x0c\r"


def best_edits(rows):
    """(cost, letters, repaired lines) of the cheapest edits; the least letters win ties."""
    seen, judged = set(), []
    for role, text in rows:
        fault = "B" if not text.strip(WHITE) else "D" if (role, text) in seen else "" if text.strip(WHITE)[-1] in ".!?" else "T"
        seen.add((role, text))
        judged.append((role, text, fault))
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    due = {"": "user", "s": "user", "a": "user", "u": "assistant"}

    @cache
    def best(i, state, inserted):
        found = [(0, "", ())] if i == len(judged) and state in ("", "a") else []

        def step(cost, letter, line, then):
            found.append((cost + then[0], letter + then[1], (line, *then[2]) if line is not None else then[2]))

        if inserted < 3:
            step(2, "I", due[state] + ":", best(i, due[state][0], inserted + 1))
        if i < len(judged):
            role, text, fault = judged[i]
            step(3, "D", None, best(i + 1, state, 0))
            if fault in ("", "T"):
                if (state, role[:1]) in after:
                    step(len(fault), "K", f"{role}:{text}", best(i + 1, after[state, role[:1]], 0))
                step(2 + len(fault), "R", f"{due[state]}:{text}", best(i + 1, due[state][0], 0))
        return min(found, default=(10**9, "", ()))

    faults = [f for *_, f in judged]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:])]
    for i in range(len(judged), -1, -50):  # from the end, so that no call goes deep
        for state in ("", "s", "u", "a"):
            best(i, state, 0)
    return faults, sum(p not in ("su", "ua", "au") for p in pairs), best(0, "", 0)


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(3)
    rows = []
    for i in range(120):
        for t in range(rng.choice([1, 2, 4, 7, 30])):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "and then", " \n", "", None, f"turn {t}.", f"turn {t}. \t", "é"])
            rows.append((i, rng.choice([t, t, t, t + 3, None]), role, text))
    for t in range(300):  # a conversation much longer than a span
        rows.append((10**17 + 1, t, ["user", "assistant"][t % 2 if t % 11 else rng.randrange(2)], f"turn {t}" + rng.choice("...x")))
    return rows + [(None, 5, "user", "Hi."), (None, 9, "assistant", "Hi.")]


@pytest.mark.parametrize("span,bits", [(64, 11), (4, 4)])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, chats, span, bits):
    """Also when conversations are cut in many spans."""
    monkeypatch.setattr(conversations, "SPAN", span)
    monkeypatch.setattr(conversations, "GROUP_BITS", bits)
    df = spark.createDataFrame([(*r, 1, "x") for r in chats], "conv long, turn int, role string, text string, place int, edits string")
    got = {r["conversation"]: r for r in conversations.summarize(conversations.repair(df, "conv", "turn", "role", "text")).collect()}
    groups = defaultdict(list)
    for conv, turn, role, text in chats:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert got.keys() == groups.keys()
    for conv, rows in groups.items():
        rows.sort()
        turns = {t for known, t, *_ in rows if known}
        faults, illegal, (cost, letters, lines) = best_edits([r[2:] for r in rows])
        want = (conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in "BDT"), illegal, cost, letters,
                hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(got[conv]) == want


def test_edits_carry_the_repaired_turns(spark):
    df = spark.createDataFrame([("c", 1, "user", "Hi."), ("c", 2, "user", "Hello."), ("c", 3, "user", "Hi.")], "c string, t int, r string, x string")
    got = conversations.repair(df, "c", "t", "r", "x")
    assert [(r["edit"], r["turn"], r["role"], r["text"]) for r in got.collect()] == [
        ("K", 1, "user", "Hi."), ("R", 2, "assistant", "Hello."), ("D", 3, None, None)]
    assert conversations.summarize(conversations.repair(df.where("false"), "c", "t", "r", "x")).count() == 0

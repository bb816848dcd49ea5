"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
from functools import cache

import pytest

from shoplytics.llm import conversation_repair as repair

SPACE = " \t\n\x0b\f\r"


@cache
def cheapest(rows):
    """Least cost and ASCII-least edits of rows given as letters, by a search of cheapest paths."""
    paths = [(0, "", 0, repair.START)]
    seen = set()
    while paths:
        cost, edits, i, state = heapq.heappop(paths)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(rows) and state in (repair.START, repair.ASSISTANT):
            return cost, edits
        answer = repair.ASSISTANT if state == repair.USER else repair.USER
        heapq.heappush(paths, (cost + 5, edits + "I", i, answer))
        if i < len(rows):
            heapq.heappush(paths, (cost + 2, edits + "D", i + 1, state))
            if rows[i] != "x":
                stay = cost + 5 * rows[i].isupper()
                heapq.heappush(paths, (stay + 1, edits + "R", i + 1, answer))
                own = {"s": repair.SYSTEM, "u": repair.USER, "a": repair.ASSISTANT}.get(rows[i].lower())
                if own == answer or own == repair.SYSTEM and state == repair.START:
                    heapq.heappush(paths, (stay, edits + "K", i + 1, own))


def edits_of(rows):
    steps = [repair.STEPS[r] for r in rows + repair.END]
    after = repair.crossings(steps, repair.START, repair.START)
    ways = [step[a][b] for step, a, b in zip(steps, [repair.START, *after], after, strict=False)]
    return sum(w[0] for w in ways), "".join(w[1] for w in ways)


def test_all_short_conversations():
    for n in range(1, 5):
        for rows in map("".join, itertools.product("suaoSUAOx", repeat=n)):
            assert edits_of(rows) == cheapest(rows), rows


def test_long_conversations():
    rng = random.Random(4)
    for n in (30, 77, 200):
        rows = "".join(rng.choice("ssuuuaaaoUAx") for _ in range(n))
        assert edits_of(rows) == cheapest(rows)


def slow_summary(rows):
    """What should be said of one conversation's ``(turn, role, text)`` rows, in order."""
    out, letters, said = dict.fromkeys(repair.COUNTS, 0), "", set()
    for _, role, text in rows:
        kind = role[0] if role[:1] in ("s", "u", "a") else "o"
        if not text.strip(SPACE):
            out["blank"], kind = out["blank"] + 1, "x"
        elif (role, text) in said:
            out["duplicate"], kind = out["duplicate"] + 1, "x"
        elif text.strip(SPACE)[-1] not in ".!?":
            out["truncated"], kind = out["truncated"] + 1, kind.upper()
        said.add((role, text))
        letters += kind
    turns = {t for t, _, _ in rows if t is not None}
    out["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    out["illegal"] = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    out["cost"], out["audit"] = cheapest(letters)
    left, kept = iter(rows), []
    for edit in out["audit"]:
        row = None if edit == "I" else next(left)
        answer = "assistant" if kept and kept[-1][0][:1] == "u" else "user"
        if edit != "D":
            kept.append((row[1] if edit == "K" else answer, row[2] if row else ""))
    out["repaired_sha256"] = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return out


def made_up(rng, n):
    """Turns with gaps, repeats and faults, in the order that the repair gives them."""
    rows = []
    for i in range(n):
        text = rng.choice(["Yes.", "No", " ", "", "Ok!\n", f"Text {i}.", f"Cut {i}", "Ünd?"])
        rows += [(i + rng.choice([0, 0, 0, 3]) * (i == n - 1), rng.choice(["user", "assistant", "system", "tool", " "]), text)]
        rows += rows[-1:] * (rng.random() < 0.1)
    return rows


@pytest.mark.parametrize("bits", [12, 2])
def test_equals_slow_version(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)  # 2: many segments in each conversation
    rng = random.Random(bits)
    chats = {i: made_up(rng, i) for i in range(1, 30)} | {None: made_up(rng, 9), 90: [(None, "user", "Hm?")] * 3}
    rows = [(conv, *row, 1) for conv, own in chats.items() for row in own]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    found = {r.conv_id: r.asDict() for r in repair.summarize(repair.repair(messages.repartition(5))).collect()}
    assert found == {conv: {"conv_id": conv, **slow_summary(own)} for conv, own in chats.items()}


def test_null_roles_and_texts_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = repair.repair(spark.createDataFrame([(1, 0, None, "Hi."), (1, 1, "assistant", "Yes."), (1, 2, "user", None)], schema))
    found = rows.orderBy("place", "step").collect()
    assert [(r.edit, r.role, r.text) for r in found] == [("R", "user", "Hi."), ("K", "assistant", "Yes."), ("D", "user", " ")]
    assert repair.summarize(repair.repair(spark.createDataFrame([], schema))).count() == 0

"""Repaired conversations against a search over all edits.

The turns are made up for the test, and damaged on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import tracemalloc

import numpy as np
import pytest

from budgetmart.llm.conversations import Repair, Turn, find_fault, repair_conversations, report_repairs

_random = np.random.default_rng(11)
ROLES = ["user", "assistant", "system", "tool", " "]
TEXTS = ["Hi.", "Yes!", "Why? \n", "and then", "", " \t", "No.", "Fine."]


def conversation(length: int) -> list[tuple[str, str]]:
    return [(str(_random.choice(ROLES, p=[0.4, 0.35, 0.1, 0.1, 0.05])), str(_random.choice(TEXTS))) for _ in range(length)]


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for at, (role, text) in enumerate(rows):
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in rows[:at]
                   else None if visible[-1] in ".!?" else "truncated")
    return out


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and lines of the best repair: ways are tried from the cheapest, then by their letters."""
    wrong, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:]) in done and (at, roles[-1:], cost, audit) not in done:
            continue
        done |= {(at, roles[-1:]), (at, roles[-1:], cost, audit)}
        fits = [r for r in "ua" if re.fullmatch("s?(ua)*u?", roles + r)]
        for r in fits:
            name = "user" if r == "u" else "assistant"
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + r, (*lines, f"{name}:")))
        if at < len(rows):
            (role, text), more = rows[at], 5 * (wrong[at] == "truncated")
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if wrong[at] in (None, "truncated"):
                if re.fullmatch("s?(ua)*u?", roles + role[0]):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for r in fits:
                    name = "user" if r == "u" else "assistant"
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, roles + r, (*lines, f"{name}:{text}")))
    raise AssertionError("no repair")


def test_repairs_are_the_cheapest_and_first_in_ascii_order(spark):
    told = {k: conversation(int(_random.integers(1, 9))) for k in range(400)}
    rows = [(k, turn, role, text, "x", 9) for k, own in told.items() for turn, (role, text) in enumerate(own)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, step int").repartition(7)
    found = {row["conv_id"]: row for row in report_repairs(frame).collect()}
    assert found.keys() == told.keys()
    for k, own in told.items():
        cost, audit, lines = cheapest(own)
        assert (found[k]["cost"], found[k]["audit"]) == (cost, audit), own
        assert found[k]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        wrong, initials = faults(own), [role[0] for role, _ in own]
        assert [found[k][name] for name in ("blank", "duplicate", "truncated")] == [
            wrong.count(name) for name in ("blank", "duplicate", "truncated")]
        assert found[k]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    edits = repair_conversations(frame).toPandas().sort_values(["conv_id", "step"])
    for k, own in edits.groupby("conv_id"):
        kept = own[own["edit"] != "D"]
        lines = "\n".join(kept["role"] + ":" + kept["text"])
        assert "".join(own["edit"]) == found[k]["audit"] and own["cost"].sum() == found[k]["cost"]
        assert hashlib.sha256(lines.encode()).hexdigest() == found[k]["repaired_sha256"]


def test_turns_may_be_null_missing_or_repeated(spark):
    rows = [(1, None, "user", "a."), (1, 3, None, None), (1, 3, "assistant", "b."), (1, 7, "user", "a."),
            (2, None, "user", None), (None, 5, "user", "c.")]
    found = {row["conv_id"]: row for row in report_repairs(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["audit"]) == (3, 1, 1, "KDKD")
    assert (found[2]["gaps"], found[2]["cost"], found[2]["audit"]) == (0, 2, "D")
    assert found[None]["audit"] == "D"
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert not report_repairs(empty).collect() and not repair_conversations(empty).collect()


@pytest.mark.parametrize("faulty", [0.0, 0.3, 1.0])
def test_memory_stays_bounded_in_a_long_conversation(faulty):
    repair, seen, open_rows, peak = Repair(), set(), 0, 0
    tracemalloc.start()
    for turn in range(20_000):
        role = ["user", "assistant"][turn % 2] if _random.random() >= faulty else str(_random.choice(ROLES))
        text = f"{turn} " * 50 + str(_random.choice([".", ""]))
        open_rows += 1 - sum(node.row is not None for node in repair.add(Turn(turn, role, text, find_fault(role, text, turn, seen))))
        peak = max(peak, open_rows)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1000 and used < 5 << 20

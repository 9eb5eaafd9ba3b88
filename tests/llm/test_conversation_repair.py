"""Conversation repair against a plain search (all messages are made up for the tests)."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from basketflow.llm.conversation_repair import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
ALTERNATES = {"": "us", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _plain(messages: list[tuple[int | None, str, str]]) -> dict:
    """Faults, and the cheapest repair by trying every edit at every place."""
    rows = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None
        faults.append(fault or ("truncated" if visible[-1] not in ".!?" else None))
        seen.add((role, text))

    @cache
    def best(i: int, state: str, added: int) -> tuple[int, str, tuple[str, ...]]:
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if added < 3:
            new = "a" if state == "u" else "u"
            cost, audit, lines = best(i, new, added + 1)
            options.append((cost + 2, "I" + audit, (f"{NAMES[new]}:", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, state, 0)
            options.append((cost + 3, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                ways = [("R", n, NAMES[n]) for n in "ua"] + [("K", role[:1], role)]
                for edit, new, name in ways:
                    if new and new in ALTERNATES[state]:
                        cost, audit, lines = best(i + 1, new, 0)
                        options.append((cost + extra + 2 * (edit == "R"), edit + audit, (f"{name}:{text}", *lines)))
        return min(options) if options else (1 << 40, "", ())

    cost, audit, lines = best(0, "", 0)
    turns = sorted({t for t, _, _ in rows if t is not None})
    initials = [role[:1] for _, role, _ in rows]
    return {
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "gaps": turns[-1] - turns[0] + 1 - len(turns) if turns else 0,
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def _conversations(count: int, longest: int) -> dict[int, list]:
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "cut", "", " \n", "Why?", *(f"Answer {i}." for i in range(40))]
    return {
        c: [
            (rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(1, longest))
        ]
        for c in range(count)
    }


@pytest.mark.parametrize(("part_bytes", "count", "longest"), [(1 << 24, 300, 12), (2000, 12, 150)])
def test_repairs_are_the_cheapest_in_whole_and_in_cut_conversations(spark, part_bytes, count, longest):
    made = _conversations(count, longest)
    rows = [(c, *m) for c, messages in made.items() for m in messages]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    frame = frame.withColumns({"part": F.lit("x"), "position": F.lit(1), "edit": F.lit(None).cast("int")})
    found = summarise_repairs(repair_conversations(frame, part_bytes=part_bytes)).collect()
    assert {r["conv_id"]: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in found} == {
        c: _plain(messages) for c, messages in made.items()
    }


def test_edits_name_faults_and_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Are you there"), (1, 1, "user", "Are you there"), (None, None, None, None)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], r["fault"], r["edit"], r["role"], r["text"]) for r in found] == [
        (None, "blank", "Delete", "", ""),
        (1, None, "Keep", "user", "Hi."),
        (1, "truncated", "Rerole", "assistant", "Are you there"),
        (1, "duplicate", "Delete", "user", "Are you there"),
    ]
    assert [r["illegal"] for r in found] == [False, False, True, True]


def test_long_runs_and_long_texts(spark):
    long = "word " * 200_000 + "."
    rows = [(1, 0, "user", long), (1, 1, "assistant", long), *((1, 2, "user", "same.") for _ in range(5000))]
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA), part_bytes=100_000)).first()
    assert found["audit"] == "KKK" + "D" * 4999 + "I"
    assert (found["duplicate"], found["cost"]) == (4999, 3 * 4999 + 2)


def test_no_messages(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0

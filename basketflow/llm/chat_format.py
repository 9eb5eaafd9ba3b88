"""Chat formatting with minimum-cost repair of roles.

A training conversation must follow an automaton: an optional system turn,
then user and assistant in turn.  Real ones repeat roles, name unknown ones
or skip a side.  Dynamic programming over the automaton finds the cheapest
repair: merge a message into the turn before, give it another role, or insert
an empty turn.  The repaired sequence is rendered with turn markers.

Costs over a stretch of messages form a small table from state to state, and
tables of neighbouring stretches combine.  So a conversation of any length is
cut into stretches that fit in memory, solved between the cuts first and then
inside each stretch.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import Workspace

ROLES = ("system", "user", "assistant")
# The open turn's role leads to the roles that may follow; "" is the start.
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(FOLLOWS)
ENDS = ("user", "assistant")
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 2, 3, 1, 5
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
STRETCH_BYTES = 16 << 20
INFINITE = 1 << 60


def _steps(state: str, role: str | None) -> list[tuple[int, str, str]]:
    """Cost, role and action of the ways to take a message of ``role`` in ``state``."""
    out = []
    for new in ROLES:
        named = 0 if new == role else RELABEL if role in ROLES else NAME_UNKNOWN
        if new in FOLLOWS[state]:
            out.append((named, new, "turn"))
        if new == state:
            out.append((named + MERGE, new, "merge"))
        for between in FOLLOWS[state]:
            if new in FOLLOWS[between]:
                out.append((named + INSERT, new, between))
    return out


_STEPS = {(s, r): _steps(s, r) for s in STATES for r in (*ROLES, None)}


def _forward(roles: list[str | None], start: str) -> list[dict[str, tuple[int, str, str]]]:
    """After each message, for each state the least cost, the state before and the action."""
    costs, trace = {start: 0}, []
    for role in roles:
        best: dict[str, tuple[int, str, str]] = {}
        for state, cost in costs.items():
            for more, new, action in _STEPS[state, role if role in ROLES else None]:
                if new not in best or cost + more < best[new][0]:
                    best[new] = (cost + more, state, action)
        trace.append(best)
        costs = {s: b[0] for s, b in best.items()}
    return trace


def repair(roles: list[str | None], start: str = "", end: str | None = None) -> list[tuple[str, str]]:
    """The role and action of each message in a cheapest legal sequence.

    The action is ``turn``, ``merge``, or the role of an empty turn inserted before.
    """
    trace = _forward(roles, start)
    if not trace:
        return []
    state = end or min((s for s in trace[-1] if s in ENDS), key=lambda s: trace[-1][s][0])
    out = []
    for best in reversed(trace):
        _, before, action = best[state]
        out.append((state, action))
        state = before
    return out[::-1]


def _runs(conversations: list) -> list[tuple[int, int]]:
    edges = [i for i in range(1, len(conversations)) if conversations[i] != conversations[i - 1]]
    return list(zip([0, *edges], [*edges, len(conversations)])) if conversations else []


def _tables(stretch: pa.Table) -> pa.Table:
    """Cost from state to state over the first and the last conversation of a stretch."""
    stretch = stretch.sort_by("pos")
    part, names = stretch["part"][0].as_py(), stretch["conversation"].to_pylist()
    runs = _runs(names)
    rows = []
    for a, b in dict.fromkeys([runs[0], runs[-1]]):
        roles = stretch["role"].slice(a, b - a).to_pylist()
        ends = {s: _forward(roles, s)[-1] for s in STATES}
        costs = [ends[s][e][0] if e in ends[s] else INFINITE for s in STATES for e in STATES]
        rows.append({"conversation": names[a], "part": part, "costs": costs})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("conversation", stretch.schema.field("conversation").type), ("part", pa.int32()), ("costs", pa.list_(pa.int64())),
    ]))


def _cuts(tables: pa.Table) -> pa.Table:
    """The states at the cuts of one conversation, for each of its stretches."""
    rows = tables.sort_by("part").to_pylist()
    n, best, trace = len(STATES), {"": 0}, []
    for row in rows:
        after: dict[str, tuple[int, str]] = {}
        for state, cost in best.items():
            for i, end in enumerate(STATES):
                total = cost + row["costs"][STATES.index(state) * n + i]
                if total < INFINITE and (end not in after or total < after[end][0]):
                    after[end] = (total, state)
        trace.append(after)
        best = {s: c for s, (c, _) in after.items()}
    state = min((s for s in best if s in ENDS), key=best.get)
    for row, after in zip(reversed(rows), reversed(trace)):
        row["end"], state = state, after[state][1]
        row["start"] = state
    return pa.table({
        "part": pa.array([r["part"] for r in rows], pa.int32()),
        "first": pa.array([i == 0 for i in range(len(rows))]),
        "last": pa.array([i == len(rows) - 1 for i in range(len(rows))]),
        "start": [r["start"] for r in rows],
        "end": [r["end"] for r in rows],
    })


def _render(stretch: pa.Table, cuts: pa.Table) -> pa.Table:
    stretch = stretch.sort_by("pos")
    names, roles, texts = (stretch[c].to_pylist() for c in ("conversation", "role", "text"))
    runs = _runs(names)
    cut = {(not c["first"], not c["last"]): c for c in cuts.to_pylist()}
    role_out, action_out, rendered = [], [], []
    for k, (a, b) in enumerate(runs):
        start, end, last = "", None, True
        for (before, beyond), c in cut.items():
            if (before and k == 0) or (beyond and k == len(runs) - 1):
                start, end, last = c["start"], c["end"], not beyond
        for i, (role, action) in enumerate(repair(roles[a:b], start, end), a):
            text = (texts[i] or "").replace("<|", "< |")  # markers in the text are no markers
            if action == "merge":
                piece = f"\n{text}"
            else:
                piece = f"{CLOSE}\n" if i > a or start else ""
                if action != "turn":
                    piece += f"{OPEN}{action}\n{CLOSE}\n"
                piece += f"{OPEN}{role}\n{text}"
            rendered.append(piece + (f"{CLOSE}\n" if last and i == b - 1 else ""))
            role_out.append(role)
            action_out.append(action if action in ("turn", "merge") else f"insert {action}")
    return pa.table([stretch["conversation"], stretch["pos"], stretch["turn"], pa.array(role_out, pa.string()),
                     pa.array(action_out, pa.string()), pa.array(rendered, pa.string())],
                    names=["conversation", "position", "turn", "role", "action", "rendered"])


def format_chats(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """One row per message: conversation, ``position``, turn, ``role``, ``action`` and ``rendered``.

    The ``rendered`` pieces of a conversation in order of ``position`` are its
    training text.  Messages are taken in order of turn, null last, then role
    and text; repeated rows are messages of their own.  A null or unknown role
    is given one, a null text is empty, and messages without a conversation
    form one.  Other columns are not read.
    """
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.lower(role_col).alias("role"), F.col(text_col).alias("text"),
    )
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64)).first()[0] or 0
    order = ["conversation", F.col("turn").asc_nulls_last(), "role", "text", "tie"]
    dealt = rows.withColumn("tie", F.monotonically_increasing_id())
    dealt = dealt.repartitionByRange(int(total // stretch_bytes + 1), *order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("part", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id())
    dealt = Workspace(messages.sparkSession).store(dealt.drop("tie"), "stretches")

    kind = dealt.schema["conversation"].dataType.simpleString()
    edges = dealt.select("part", "pos", "conversation", "role").groupBy("part").applyInArrow(
        _tables, f"conversation {kind}, part int, costs array<long>"
    )
    cuts = edges.groupBy("conversation").applyInArrow(_cuts, "part int, first boolean, last boolean, start string, end string")
    cuts = cuts.where("not (first and last)")
    out = dealt.groupBy("part").cogroup(cuts.groupBy("part")).applyInArrow(
        _render, f"conversation {kind}, position long, turn long, role string, action string, rendered string"
    )
    return out.withColumnsRenamed({"conversation": conversation_col, "turn": turn_col})

"""Cheapest repair of conversations with missing, repeated, empty or cut-off messages.

A sound conversation is an optional system message, then user and assistant in
turn, the assistant last.  Messages are kept, given another role, deleted, or
added empty, at the least total cost; of equally cheap repairs the one whose
edits spell the alphabetically first word is taken.

What a message costs depends only on its role's initial and its fault, so
equal neighbours form runs.  A table of costs from state to state describes
one message of a run, and its powers of two describe the whole run; the edits
of single messages are read off afterwards.  The same tables link the parts of
a conversation that is too long for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketflow.llm.storage import Workspace

PART_BYTES = 16 << 20
WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
EDITS = {"D": "Delete", "I": "Insert", "K": "Keep", "R": "Rerole"}

# States of the repaired conversation: nothing yet, or the role of its last message.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
TURN = (USER, USER, ASSISTANT, USER)  # who speaks next in each state
CLOSING = (0, 2 * INSERT, INSERT, 0)  # cost of a sound end from each state
NEVER = 1 << 50
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _moves(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of the ways to take a message, in alphabetical order."""
    if symbol == "x":  # empty or repeated: it must go
        return [("D", DELETE, state)]
    extra = CUT_OFF if symbol.isupper() else 0
    role = INITIALS.get(symbol.lower())
    moves = [("D", DELETE, state)]
    if role == TURN[state] or (role == SYSTEM and state == START):
        moves.append(("K", extra, role))
    return [*moves, ("R", REROLE + extra, TURN[state])]


class Automaton:
    """Costs and choices for runs of equal symbols, each worked out once.

    A symbol is the initial of a message's role (``o`` for others), in upper
    case if the message is cut off, or ``x`` if it has to be deleted.
    """

    def __init__(self) -> None:
        self._powers: dict[tuple[str, int], list[list[int]]] = {}
        self._choices: dict[tuple, tuple] = {}

    def _power(self, symbol: str, exponent: int) -> list[list[int]]:
        """Least costs from state to state over ``2 ** exponent`` messages."""
        if (symbol, exponent) not in self._powers:
            table = [[NEVER] * 4 for _ in range(4)]
            if exponent:
                half = self._power(symbol, exponent - 1)
                table = [[min(row[m] + half[m][end] for m in range(4)) for end in range(4)] for row in half]
            else:
                for start in range(4):
                    state = start
                    for added in range(3):  # more than two added messages only repeat a state
                        for _, cost, end in _moves(symbol, state):
                            table[start][end] = min(table[start][end], added * INSERT + cost)
                        state = TURN[state]
            self._powers[symbol, exponent] = table
        return self._powers[symbol, exponent]

    def before(self, symbol: str, count: int, after: tuple[int, ...]) -> tuple[int, ...]:
        """Least costs to the end from each state before a run, given those after it."""
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                table = self._power(symbol, exponent)
                after = tuple(min(row[m] + after[m] for m in range(4)) for row in table)
        return after

    def table(self, symbols: str) -> list[int]:
        """Least costs from state to state over some messages, row after row."""
        columns = [tuple(0 if state == end else NEVER for state in range(4)) for end in range(4)]
        for symbol, run in reversed([(s, len(list(g))) for s, g in groupby(symbols)]):
            columns = [self.before(symbol, run, column) for column in columns]
        return [min(columns[end][start], NEVER) for start in range(4) for end in range(4)]

    def _choose(self, symbol: str, state: int, after: tuple[int, ...]) -> tuple[tuple[str, int, int], ...]:
        """Edit, cost and next state of what is done up to and with one message."""
        least = min(after)
        after = tuple(min(cost - least, NEVER) for cost in after)
        key = symbol, state, after
        if key not in self._choices:
            here, chosen = self.before(symbol, 1, after), []
            while not chosen or chosen[-1][0] == "I":
                options = [*_moves(symbol, state), ("I", INSERT, TURN[state])]
                ends = {e: cost + (here if e == "I" else after)[end] for e, cost, end in options}
                edit = min(options, key=lambda o: (ends[o[0]], o[0]))
                chosen.append(edit)
                state = edit[2]
            self._choices[key] = tuple(chosen)
        return self._choices[key]

    def _unroll(self, symbol: str, count: int, state: int, after: tuple[int, ...]) -> list[tuple]:
        if count == 1:
            return [self._choose(symbol, state, after)]
        later = count // 2
        first = self._unroll(symbol, count - later, state, self.before(symbol, later, after))
        return first + self._unroll(symbol, later, first[-1][-1][2], after)

    def edits(self, symbols: str, state: int = START, after: tuple[int, ...] = CLOSING) -> list[tuple]:
        """For each message, the messages added before it and what happens to it."""
        runs = [(s, len(list(g))) for s, g in groupby(symbols)]
        ends = [after]
        for symbol, count in reversed(runs[1:]):
            ends.append(self.before(symbol, count, ends[-1]))
        out: list[tuple] = []
        for (symbol, count), end in zip(runs, reversed(ends)):
            out += self._unroll(symbol, count, state, end)
            state = out[-1][-1][2]
        return out


def closing_edits(state: int) -> list[tuple[str, int, int]]:
    """Messages that are added at the end so that the assistant speaks last."""
    out = []
    while state in (SYSTEM, USER):
        state = TURN[state]
        out.append(("I", INSERT, state))
    return out


def _symbols(initials: list[str], states: list[str | None], keys: list[str], seen: set[str]) -> tuple[str, list[str | None]]:
    """Symbols and faults of messages in order; ``seen`` has the keys of those before."""
    symbols, faults = [], []
    for initial, fault, key in zip(initials, states, keys):
        if fault != "blank" and key in seen:
            fault = "duplicate"
        seen.add(key)
        known = initial if initial in INITIALS else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        faults.append(fault)
    return "".join(symbols), faults


def repair_conversations(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row per edit: conversation, ``position``, turn, ``fault``, ``illegal``, ``edit``, ``cost``, role and text.

    The rows that are not of edit ``Delete``, in order of ``position``, are the repaired
    conversation.  Messages are taken by turn, null first, then role and text.  ``fault`` is
    the first that holds: ``blank`` without visible characters, ``duplicate`` if role and text
    occurred before in the conversation, ``truncated`` if the last visible character is not
    one of ``.!?``.  ``illegal`` marks a message whose role cannot follow the one before it in
    the input.  Null roles and texts are empty, repeated rows are duplicates, and
    messages without a conversation form one.  Other columns are not read.

    Neighbouring conversations share a part of about ``part_bytes``; a longer one is cut.
    """
    work = Workspace(messages.sparkSession)
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    last = F.substring(F.btrim(text, F.lit(WHITE_SPACE)), -1, 1)
    state = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"), text.alias("text"), F.substring(role, 1, 1).alias("initial"), state.alias("state"),
        F.md5(F.concat(role, F.lit("\0"), text).cast("binary")).alias("key"),
    )
    total = rows.agg(F.sum(F.octet_length("text").cast("long") + 128)).first()[0] or 0
    order = ["conversation", F.col("turn").asc_nulls_first(), "role", "text", "tie"]
    dealt = rows.withColumn("tie", F.monotonically_increasing_id())
    dealt = dealt.repartitionByRange(int(total // part_bytes + 1), *order).sortWithinPartitions(*order).drop("tie")
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()})
    dealt = work.store(dealt, "parts")

    kind = dealt.schema["conversation"].dataType.simpleString()
    cuts = _link_parts(dealt, kind, work)
    schema = (
        f"conversation {kind}, position long, turn long, fault string, illegal boolean, "
        "edit string, cost int, role string, text string"
    )
    edits = dealt.groupBy("part").cogroup(cuts.groupBy("part")).applyInArrow(_repair_part, schema)
    return edits.withColumnRenamed("conversation", conversation_col)


def _link_parts(dealt: DataFrame, kind: str, work: Workspace) -> DataFrame:
    """What the parts of conversations that are cut need to know of the others, one row for each.

    A part has two of them at most, its first and its last.  Columns: ``start``, the state
    before the part; ``after``, the costs to the end from each state after it (null in the
    last part); ``previous``, the initial before it; ``seen``, keys of its messages that occurred before.
    """
    spans = dealt.groupBy("conversation").agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
    spans = work.store(spans.where("first_part < last_part"), "spans")
    same = F.col("d.conversation").eqNullSafe(F.col("s.conversation"))
    narrow = dealt.select("conversation", "part", "position", "initial", "state", "key").alias("d")
    # Fewer conversations are cut than there are parts.
    cut = narrow.join(F.broadcast(spans.alias("s")), same).select("d.*")
    held = cut.select("conversation", "key", "part").distinct()
    first = held.groupBy("conversation", "key").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    again = first.where("size(parts) > 1").select(
        "conversation", "key", F.explode(F.slice("parts", F.lit(2), F.size("parts") - 1)).alias("part")
    )
    seen = work.store(again.groupBy("conversation", "part").agg(F.collect_list("key").alias("seen")), "seen")

    def measure(key, rows: pa.Table, seen: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        known = set(seen["seen"][0].as_py()) if seen.num_rows else set()
        initials = rows["initial"].to_pylist()
        symbols, _ = _symbols(initials, rows["state"].to_pylist(), rows["key"].to_pylist(), set(known))
        return pa.table(
            [rows["conversation"][:1], rows["part"][:1], pa.array([symbols]), pa.array([initials[-1]]),
             pa.array([Automaton().table(symbols)]), pa.array([list(known)], pa.list_(pa.string()))],
            names=["conversation", "part", "symbols", "last", "costs", "seen"],
        )

    by = ["conversation", "part"]
    pieces = cut.groupBy(*by).cogroup(seen.groupBy(*by)).applyInArrow(
        measure, f"conversation {kind}, part int, symbols string, last string, costs array<long>, seen array<string>"
    )
    pieces = work.store(pieces, "pieces")

    def look_back(rows: pa.Table) -> pa.Table:
        """Costs to the end, from the last part to the first."""
        rows = rows.sort_by([("part", "descending")])
        after, out, previous = CLOSING, [], [*rows["last"].to_pylist()[1:], None]
        for costs in rows["costs"].to_pylist():
            out.append(list(after))
            after = tuple(min(costs[4 * s + e] + after[e] for e in range(4)) for s in range(4))
        return pa.table([rows["conversation"], rows["part"], pa.array(out), pa.array(previous, pa.string())],
                        names=["conversation", "part", "after", "previous"])

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state after a part for each state before it."""
        machine = Automaton()
        for batch in batches:
            found = [
                [machine.edits(symbols, state, tuple(after))[-1][-1][2] for state in range(4)]
                for symbols, after in zip(batch["symbols"].to_pylist(), batch["after"].to_pylist())
            ]
            columns = [batch[c] for c in ("conversation", "part", "after", "previous", "seen")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.int32()))],
                names=["conversation", "part", "after", "previous", "seen", "exits"],
            )

    def walk(rows: pa.Table) -> pa.Table:
        """The state before each part, from the first to the last."""
        rows = rows.sort_by("part")
        starts = [START]
        for step in rows["exits"].to_pylist():
            starts.append(step[starts[-1]])
        final = [False] * (rows.num_rows - 1) + [True]
        return pa.table([rows["conversation"], rows["part"], pa.array(starts[:-1], pa.int32()), pa.array(final)],
                        names=["conversation", "part", "start", "final"])

    costs = pieces.select("conversation", "part", "last", "costs").groupBy("conversation").applyInArrow(
        look_back, f"conversation {kind}, part int, after array<long>, previous string"
    )

    def joined(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        same = (F.col("l.part") == F.col("r.part")) & F.col("l.conversation").eqNullSafe(F.col("r.conversation"))
        return left.alias("l").join(right.alias("r"), same).select("l.*", *columns)

    told = joined(pieces.select("conversation", "part", "symbols", "seen"), costs, "after", "previous")
    told = work.store(told.mapInArrow(
        exits, f"conversation {kind}, part int, after array<long>, previous string, seen array<string>, exits array<int>"
    ), "exits")
    starts = told.select("conversation", "part", "exits").groupBy("conversation").applyInArrow(
        walk, f"conversation {kind}, part int, start int, final boolean"
    )
    return joined(told.drop("exits"), starts, "start", "final")


def _repair_part(rows: pa.Table, cuts: pa.Table) -> pa.Table:
    """The edits of all conversations of a part."""
    rows = rows.sort_by("position")
    names, initials, states, keys, roles = (
        rows[c].to_pylist() for c in ("conversation", "initial", "state", "key", "role")
    )
    linked = {cut["conversation"]: cut for cut in cuts.to_pylist()}
    whole = {"start": START, "after": CLOSING, "previous": None, "seen": (), "final": True}
    machine, end = Automaton(), 0
    out: list[tuple] = []  # row of the conversation, row of the message, fault, illegal, edit, cost, role
    for name, group in groupby(names):
        begin, end = end, end + sum(1 for _ in group)
        cut = linked.get(name, whole)
        symbols, faults = _symbols(initials[begin:end], states[begin:end], keys[begin:end], set(cut["seen"]))
        previous, state = cut["previous"], cut["start"]
        for i, steps in enumerate(machine.edits(symbols, state, tuple(cut["after"])), begin):
            for edit, cost, state in steps:
                if edit == "I":
                    out.append((begin, None, None, False, edit, cost, NAMES[state]))
            illegal = previous is not None and (previous, initials[i]) not in LEGAL
            role = NAMES[state] if edit == "R" else roles[i]
            out.append((begin, i, faults[i - begin], illegal, edit, cost, role))
            previous = initials[i]
        if cut["final"]:
            out += [(begin, None, None, False, edit, cost, NAMES[new]) for edit, cost, new in closing_edits(state)]
    owner, source, faults, illegal, edits, costs, new_roles = zip(*out) if out else [()] * 7
    source = pa.array(source, pa.int64())
    part = rows["part"][0].as_py() if out else 0
    return pa.table({
        "conversation": rows["conversation"].take(pa.array(owner, pa.int64())),
        "position": pa.array([(part << 33) + i for i in range(len(out))], pa.int64()),
        "turn": rows["turn"].take(source),
        "fault": pa.array(faults, pa.string()),
        "illegal": pa.array(illegal, pa.bool_()),
        "edit": pa.array([EDITS[e] for e in edits], pa.string()),
        "cost": pa.array(costs, pa.int32()),
        "role": pa.array(new_roles, pa.string()),
        "text": rows["text"].take(source).fill_null(""),
    })


def summarise_repairs(edits: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, missing turns, cost, audit and a digest.

    ``gaps`` is how many whole turns are missing between the first and the last; ``audit`` the
    edits' initials in order; ``repaired_sha256`` the digest of the repaired lines ``role:text``.
    A digest needs a conversation's texts one after the other, so they pass
    through one task, which holds one batch of them at a time.
    """
    columns = ["conversation", "position", "turn", "fault", "illegal", "edit", "cost", "role", "text"]
    rows = edits.withColumnRenamed(conversation_col, "conversation").select(columns)
    dealt = rows.repartition("conversation").sortWithinPartitions("conversation", "position")
    counts = ("blank", "duplicate", "truncated", "illegal", "gaps", "cost")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if total is None or row["conversation"] != name:
                    done += [_closed(name, total)] if total else []
                    name = row["conversation"]
                    total = dict.fromkeys(counts, 0) | {"turn": None, "audit": bytearray(), "digest": None}
                if row["fault"]:
                    total[row["fault"]] += 1
                total["illegal"] += row["illegal"]
                total["cost"] += row["cost"]
                total["audit"] += row["edit"][0].encode()
                if row["turn"] is not None:
                    total["gaps"] += max(row["turn"] - total["turn"] - 1, 0) if total["turn"] is not None else 0
                    total["turn"] = row["turn"]
                if row["edit"] != "Delete":
                    line = f"{row['role']}:{row['text']}".encode()
                    if total["digest"] is None:
                        total["digest"] = hashlib.sha256(line)
                    else:
                        total["digest"].update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if total:
            yield pa.RecordBatch.from_pylist([_closed(name, total)], schema)

    kind = rows.schema["conversation"].dataType
    schema = to_arrow_schema(
        StructType([StructField("conversation", kind), *(StructField(c, LongType()) for c in counts),
                    StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    )
    longs = ", ".join(f"{c} long" for c in counts)
    out = dealt.mapInArrow(
        summarise, f"conversation {kind.simpleString()}, {longs}, audit string, repaired_sha256 string"
    )
    return out.withColumnRenamed("conversation", conversation_col)


def _closed(name, total: dict) -> dict:
    digest = (total["digest"] or hashlib.sha256()).hexdigest()
    return total | {"conversation": name, "audit": total["audit"].decode(), "repaired_sha256": digest}

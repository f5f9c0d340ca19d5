"""Repair the structure of conversations at the least cost.

A repaired conversation is an optional system turn and then user and assistant turns
in alternation, ending with the assistant (or it has no turns at all).  Turns are
read in order of ``turn``, nulls first, then of role and text.  A turn has at most one
fault: it is blank, it repeats an earlier role and text, or its text stops without
``.``, ``!`` or ``?``.

Each turn is kept (K, free), given the role user or assistant (R, 2) or deleted
(D, 3; blank and repeated turns always are), and turns without text may be inserted
(I, 2).  A turn that stops short and is not deleted costs 1 more.  Of the cheapest
ways, the one whose letters come first in the alphabet is taken.  Costs from the start
and costs to the end, one for each of four states, meet in the middle of the
conversation; the best crossing splits it into halves that are solved alike, so no
table of all turns and states is kept.

A null role or text is read as one space.  Rows with a null ``conv_id`` form one
conversation, exact copies of a row are repeated turns, and other columns are left
out.  Of a conversation, one task holds a letter per turn, as the result does; texts
are only streamed.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feeledger.llm.common import stored

#: Characters that are not part of a word.
WHITE = " \t\n\x0b\f\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Turns whose letters are gathered at a time.
BLOCK_TURNS = 65_536

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the next user or assistant turn that may follow.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost and letters of the turns to insert at the end.
CLOSING = {START: (0, ""), SYSTEM: (4, "II"), USER: (2, "I"), ASSISTANT: (0, "")}
FAR = 1 << 20


def _moves(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest cost and letters from state to state over one turn.  A turn is the
    first letter of its role (``o`` for others), upper case if its text stops short,
    or a digit if it has to go."""
    found = {}
    for start in range(4):
        state, inserted = start, 0
        while inserted < 3:
            ways = [(state, 3, "D")]
            if turn.isalpha():
                short = turn.isupper()
                role = {"s": SYSTEM if state == START else None, "u": USER, "a": ASSISTANT}.get(turn.lower())
                if role is not None and role in (SYSTEM, FOLLOWING[state]):
                    ways.append((role, short, "K"))
                ways.append((FOLLOWING[state], 2 + short, "R"))
            for end, cost, letter in ways:
                way = (2 * inserted + cost, "I" * inserted + letter)
                found[start, end] = min(found.get((start, end), way), way)
            state, inserted = FOLLOWING[state], inserted + 1
    return found


#: Turns that have to go, by the first letter of their role.
GONE = {"s": "1", "u": "2", "a": "3", "o": "4"}
ROLES = str.maketrans({gone: role for role, gone in GONE.items()})
MOVES = {turn: _moves(turn) for turn in "suaoSUAO1234"}


@lru_cache(maxsize=100_000)
def _forward(vector: tuple, turn: str) -> tuple[tuple, int]:
    """Costs and alphabetical order of the best letters that lead to each state, after
    one more turn; the least cost is taken out and returned.

    Letters that lead to different states always differ before either ends, so their
    order never changes again."""
    ways = {}
    for (start, end), (cost, letters) in MOVES[turn].items():
        before, order = vector[start]
        if before < FAR:
            way = (before + cost, order, letters)
            ways[end] = min(ways.get(end, way), way)
    order = sorted(ways, key=lambda end: ways[end][1:])
    least = min(way[0] for way in ways.values())
    return tuple((ways[end][0] - least, order.index(end)) if end in ways else (FAR, 4) for end in range(4)), least


@lru_cache(maxsize=100_000)
def _backward(vector: tuple, turn: str) -> tuple:
    """Least costs from each state to the end, with one more turn before."""
    costs = [FAR] * 4
    for (start, end), (cost, _) in MOVES[turn].items():
        costs[start] = min(costs[start], cost + vector[end])
    least = min(costs)
    return tuple(min(cost - least, FAR) for cost in costs)


def _from(state: int) -> tuple:
    return tuple((0, 0) if k == state else (FAR, 4) for k in range(4))


def _crossing(before: tuple, after: tuple) -> int:
    """The state with the least total cost; of several, the one whose letters come first."""
    return min(range(4), key=lambda state: (before[state][0] + after[state], before[state][1]))


def _solve(turns: str, start: int, end: int) -> str:
    """The letters that lead from one state to the other."""
    if len(turns) == 1:
        return MOVES[turns][start, end][1]
    middle = len(turns) // 2
    before, after = _from(start), tuple(0 if k == end else FAR for k in range(4))
    for turn in turns[:middle]:
        before, _ = _forward(before, turn)
    for turn in reversed(turns[middle:]):
        after = _backward(after, turn)
    state = _crossing(before, after)
    return _solve(turns[:middle], start, state) + _solve(turns[middle:], state, end)


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, one character a turn."""
    vector, total = _from(START), 0
    for turn in turns:
        vector, more = _forward(vector, turn)
        total += more
    end = _crossing(vector, tuple(cost for cost, _ in CLOSING.values()))
    cost, closing = CLOSING[end]
    return total + vector[end][0] + cost, (_solve(turns, START, end) if turns else "") + closing


@lru_cache(maxsize=100_000)
def short_repair(turns: str) -> tuple[int, str]:
    """:func:`cheapest`, remembered: most short conversations look like others."""
    return cheapest(turns)


# --- turns in order, and their faults -------------------------------------------

def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of all conversations.  One
    conversation may take up many files."""
    told = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", told("role"), told("text"))
    rows = rows.repartitionByRange("conv_id", "turn", F.left("role", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _letter(fault: Column) -> Column:
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), F.translate(initial, "".join(GONE), "".join(GONE.values()))).when(
        fault == "truncated", F.upper(initial)).otherwise(initial)


def turn_letters(ordered: DataFrame) -> DataFrame:
    """Per conversation: its turns as letters, and how many have each fault.

    The first turn of each text is found by its digest, and every turn then looks for
    its own place, so no group of equal turns comes together."""
    visible = F.rtrim("text", F.lit(WHITE))
    rows = ordered.select("conv_id", "place", "role", (visible == "").alias("blank"), F.substring(visible, -1, 1).isin(".", "!", "?").alias("ended"),
                          F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256)).alias("digest"))
    first = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    told = rows.drop("digest").join(first, "place", "left").withColumn("fault", fault)
    joined = lambda order, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda one: one[value]), "").alias("turns")
    faults = ["blank", "duplicate", "truncated"]
    blocks = told.select("conv_id", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), "fault", _letter(F.col("fault")).alias("letter")).groupBy(
        "conv_id", "block").agg(joined("place", "letter"), *[F.count_if(F.col("fault") == name).alias(name) for name in faults])
    return blocks.groupBy("conv_id").agg(joined("block", "turns"), *[F.sum(name).alias(name) for name in faults])


def repair_plans(ordered: DataFrame) -> DataFrame:
    """Per conversation: missing turns (``gaps``), faults, neighbours whose roles do
    not follow each other (``illegal``), and cost and letters (``audit``) of its repair."""
    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            roles = [one.lower().translate(ROLES) for one in turns]
            illegal = [len(one) - 1 - sum(map(one.count, ("su", "ua", "au"))) for one in roles]
            costs, audits = zip(*(short_repair(one) if len(one) < 100 else cheapest(one) for one in turns))
            kept = batch.drop_columns("turns")
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(illegal), pa.array(costs), pa.array(audits)], [*kept.schema.names, *COUNTS[4:], "audit"])

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))
    rows = turn_letters(ordered).alias("l").join(gaps.alias("g"), F.col("l.conv_id").eqNullSafe(F.col("g.conv_id"))).select("l.conv_id", "turns", *COUNTS[:4])
    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    return rows.mapInArrow(planned, f"conv_id {_kind(ordered)}, {columns}, audit string")


# --- applying the repair ---------------------------------------------------------

def _kind(rows: DataFrame) -> str:
    return rows.schema["conv_id"].dataType.simpleString()


def _with_plans(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The plan of each conversation followed by its turns in order."""
    plan = plans.select("conv_id", F.lit(-1).cast("bigint").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"),
                        F.struct(*COUNTS, "audit").alias("plan"))
    turns = ordered.select("conv_id", "place", "role", "text", F.lit(None).cast(plan.schema["plan"].dataType).alias("plan"))
    return turns.unionByName(plan).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, letter, role and text of each turn after its edit; a plan comes
    first, with the letter None and the plan as its text."""
    conv, audit, at, role = None, "", 0, ""

    def inserted():
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            at, role = at + 1, "user" if role[:1] != "u" else "assistant"
            yield conv, "I", role, ""

    for batch in batches:
        plans = batch.column("plan")
        for row, (key, own, text) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")))):
            if plans[row].is_valid:
                yield from inserted()
                plan = plans[row].as_py()
                conv, audit, at, role = key, plan["audit"], 0, ""
                yield conv, None, None, plan
                continue
            yield from inserted()
            letter, at = audit[at], at + 1
            if letter == "R":
                own = "user" if role[:1] != "u" else "assistant"
            if letter != "D":
                role = own
            yield conv, letter, own, text
    yield from inserted()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 1, ``role``, ``text``
    and the ``edit`` that each turn comes from (K, R or I)."""
    ordered = ordered_turns(turns)
    schema = f"conv_id {_kind(ordered)}, position bigint, role string, text string, edit string"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def written(batches):
        position, rows = 0, []
        for conv, letter, role, text in _edits(batches):
            position = 0 if letter is None else position + (letter != "D")
            if letter not in (None, "D"):
                rows.append((conv, position, role, text, letter))
            if len(rows) == 1000:
                yield _batch(rows, fields)
                rows = []
        yield _batch(rows, fields)

    return _with_plans(ordered, repair_plans(ordered)).mapInArrow(written, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: faults, cost and letters of its repair, and the SHA-256 of the
    repaired turns written as ``role:text``, one a line."""
    ordered = ordered_turns(turns)
    schema = f"conv_id {_kind(ordered)}, {', '.join(f'{name} bigint' for name in COUNTS)}, audit string, repaired_sha256 string"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def reported(batches):
        rows = []
        for _, edits in groupby(_numbered(_edits(batches)), key=lambda one: one[0]):
            digest, line_break = hashlib.sha256(), b""
            for _, (conv, letter, role, text) in edits:
                if letter is None:
                    plan = text
                elif letter != "D":
                    digest.update(line_break + f"{role}:{text}".encode())
                    line_break = b"\n"
            rows.append((conv, *[plan[name] for name in COUNTS], plan["audit"], digest.hexdigest()))
            if len(rows) == 1000:
                yield _batch(rows, fields)
                rows = []
        yield _batch(rows, fields)

    return _with_plans(ordered, repair_plans(ordered)).mapInArrow(reported, schema)


def _numbered(edits: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
    """Each edit with the number of its conversation."""
    number = 0
    for edit in edits:
        number += edit[1] is None
        yield number, edit


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], field.type) for k, field in enumerate(fields)], schema=fields)

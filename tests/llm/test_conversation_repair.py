"""Conversation repair against a table of all cheapest letters.  The chat turns are made
up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from feeledger.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def all_ways(turns: str) -> tuple[int, str]:
    """The cheapest letters, keeping the best for every last role."""
    best = {"": [(0, "")]}
    for turn in turns:
        ways = {}
        for last, found in best.items():
            cost, letters = min(found)
            for inserted in range(4):
                before, so_far = cost + 2 * inserted, letters + "I" * inserted
                ways.setdefault(last, []).append((before + 3, so_far + "D"))
                if turn.isalpha():
                    role, short = turn.lower(), turn.isupper()
                    if role == FOLLOWING[last] or (role == "s" and not last):
                        ways.setdefault(role, []).append((before + short, so_far + "K"))
                    ways.setdefault(FOLLOWING[last], []).append((before + 2 + short, so_far + "R"))
                last = FOLLOWING[last]
        best = ways
    closing = {"": "", "s": "II", "u": "I", "a": ""}
    return min((cost + 2 * len(closing[last]), letters + closing[last]) for last, found in best.items() for cost, letters in [min(found)])


def test_cheapest_matches_all_ways():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choices("suaoSUAO1234uauaua", k=rng.randrange(16)))
        assert cr.cheapest(turns) == all_ways(turns), turns
    turns = "".join(rng.choices("suaoSUAO1234uauaua", k=3000))
    assert cr.cheapest(turns) == all_ways(turns)


TURNS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hello!"), (1, 3, "assistant", "Hi."),
    (2, 1, "user", "Where?"), (2, 2, "user", "Where?"), (2, 5, "assistant", "There"),
    (3, None, None, None), (3, 4, "assistant", "So.\n"), (3, 4, "assistant", "So.\n"),
    (4, 1, "tool", "x" * 200_000 + "."), (5, 1, "system", "Only this."), (None, 1, "user", "Lost?"), (6, 2, "user", ""),
]
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello!\nassistant:Hi."),
    2: (2, 0, 1, 1, 1, 4, "KDK", "user:Where?\nassistant:There"),
    3: (0, 1, 1, 0, 2, 8, "DIKD", "user:\nassistant:So.\n"),
    4: (0, 0, 0, 0, 0, 3, "D", ""),
    5: (0, 0, 0, 0, 0, 3, "D", ""),
    None: (0, 0, 0, 0, 0, 2, "KI", "user:Lost?\nassistant:"),
    6: (0, 1, 0, 0, 0, 3, "D", ""),
}


@pytest.mark.parametrize("block", [65_536, 2])
def test_report(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    table = spark.createDataFrame([(*row, "clash") for row in TURNS], SCHEMA).repartition(4)
    found = {row.conv_id: tuple(row)[1:] for row in cr.repair_report(table).collect()}
    assert found == {key: (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest()) for key, row in EXPECTED.items()}


def test_repaired_turns(spark):
    table = spark.createDataFrame([(*row, "clash") for row in TURNS], SCHEMA)
    found = {}
    for row in sorted(cr.repaired_turns(table).collect(), key=lambda row: (row.conv_id or 0, row.position)):
        found.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert {key: "\n".join(lines) for key, lines in found.items()} == {key: row[-1] for key, row in EXPECTED.items() if row[-1]}


def test_one_conversation_over_many_files(spark):
    rng = random.Random(8)
    turns = [(1, k, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(900)}" + rng.choice(".!?,")) for k in range(2000)]
    row = cr.repair_report(spark.createDataFrame([(*turn, "") for turn in turns], SCHEMA).repartition(8)).first()
    seen, letters = set(), ""
    for _, _, role, text in turns:
        letters += cr.GONE[role[0]] if (role, text) in seen else role[0].upper() if text[-1] == "," else role[0]
        seen.add((role, text))
    assert (row.cost, row.audit) == cr.cheapest(letters)


def test_empty_table(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

"""The prefix trie against one built by brute force from all openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pricewise.llm import prefix_trie as trie
from pricewise.llm.prefix_trie import conversation_paths, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    children = {p: sum(q[:-1] == p for q in members if q) for p in members}
    rows = set()
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(p))
        rows.add((convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), children[p], sum(not children[q] for q in below),
                  sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [40, 1_000_000])
def test_equal_to_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "TRIE_SIZE", size)  # the smaller one writes several tries a task
    monkeypatch.setattr(trie, "RUN", 4)
    r = random.Random(3)
    made = {c: [(r.choice(["user", "assistant"]), r.choice(["é", "yes", ""])) for _ in range(r.choice([0, 1, 2, 5, 9, 40]))] for c in range(60)}
    for c in range(60, 90):  # openings shared over many turns, and copies
        made[c] = made[c % 7][:r.randint(0, 40)] + made[c % 5]
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert {tuple(n) for n in prefix_trie(conversation_paths(turns, ids)).collect()} == expected(made)


def test_odd_tables(spark):
    rows = [(None, 1, "user", "lost", ""), (1, 1, None, None, ""), (2, 1, "", "", ""), (2, 1, "", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {(n["conv_id"], n["depth"]): n["n_convs"] for n in prefix_trie(conversation_paths(turns)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (2, 2): 1}
    assert prefix_trie(conversation_paths(turns.filter("false"))).count() == 0

"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import numpy as np

from textgate.llm import conversations
from textgate.llm.conversations import CUT_OFF, DELETE, GONE, INITIALS, INSERT, REROLE, repair, repair_conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}


def may_follow(before: str, role: str) -> bool:
    return before + role in ("s", "u", "su", "ua", "au")


def cheapest(kinds: list[int]) -> tuple[int, str]:
    """Dijkstra over (turns used, last role); the queue orders equal costs by their edits."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(kinds) and last in ("", "a"):
            return cost, edits
        new = [r for r in "ua" if may_follow(last, r)]
        steps = [(INSERT, "I", i, r) for r in new]
        if i < len(kinds):
            steps.append((DELETE, "D", i + 1, last))
            if kinds[i] != GONE:
                stays, own = CUT_OFF * (kinds[i] % 2), INITIALS[kinds[i] // 2]
                steps += [(REROLE + stays, "R", i + 1, r) for r in new]
                steps += [(stays, "K", i + 1, own)] if may_follow(last, own) else []
        for more, edit, j, role in steps:
            heapq.heappush(queue, (cost + more, edits + edit, j, role))


def test_all_short_conversations():
    for n in range(4):
        for kinds in itertools.product(range(GONE + 1), repeat=n):
            assert repair(np.array(kinds, np.int64)) == cheapest(list(kinds))


def test_long_conversations():
    rng = random.Random(2)
    for _ in range(300):
        kinds = [rng.choice((2, 4, 2, 4, rng.randrange(GONE + 1))) for _ in range(rng.randint(4, 60))]
        assert repair(np.array(kinds)) == cheapest(kinds)


def by_id(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repaired_text(spark, monkeypatch):
    # All turns are made up for this test.
    rows = [
        (1, 3, "assistant", "Hello."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"),
        (2, None, None, "Who?"), (2, 5, "assistant", "Me"),
        (3, 0, "tool", None),
        (4, 0, "user", "cut off"),
        (None, 0, "user", "Nobody."),
    ]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, said string")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, 9, None)], "conv_id long")
    got = by_id(repair_conversations(turns, every))
    assert got == {
        1: (1, 0, 1, 0, 1, 4, "KKDK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (0, 0, 0, 1, 1, 6, "RK", sha("user:Who?\nassistant:Me")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 1, 0, 4, "D", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert by_id(repair_conversations(turns)) == {k: v for k, v in got.items() if k != 9}


def test_conversation_over_many_batches(spark):
    n = 3000
    roles = ["user" if i % 2 == 0 else "assistant" for i in range(n)]
    turns = spark.createDataFrame([(7, i, r, f"{i}.") for i, r in enumerate(roles)] + [(8, 0, "user", "Hm.")],
                                  "conv_id long, turn long, role string, text string").repartition(5)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "70")
    try:
        got = by_id(repair_conversations(turns))
    finally:
        spark.conf.set(size, before)
    assert got[7] == (0, 0, 0, 0, 0, 0, "K" * n, sha("\n".join(f"{r}:{i}." for i, r in enumerate(roles))))
    assert got[8][-2:] == ("KI", sha("user:Hm.\nassistant:"))


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).isEmpty()


def test_cost_vectors_are_few():
    assert len(conversations.tables().vectors) < 100

"""Cheapest repair of conversations whose turns are missing, blank, repeated, cut off or given to the wrong role.

A repaired conversation has an optional system turn first and then user and assistant turns in alternation, the assistant
last. Costs: Keep 0, Rerole to user or assistant 3, Delete 4, Insert an empty user or assistant turn 3, and 3 for each cut-off
turn that stays. Blank and repeated turns must go. Of equally cheap repairs the one whose edit initials are least in ASCII
order is taken.

The cost of repairing the rest of a conversation depends only on the last role written, so it is a vector of four costs.
Less its minimum, it takes few values. For each of them and each block of BLOCK turns, tables hold the vector before the block
and the cost that it adds. A conversation is walked from its end, one lookup a block. Then each block is expanded backward
from the vector after it, and edits are chosen forward, the least initial that keeps the total.

Memory: the first pass sees no texts, only some bytes a turn, and holds one conversation at a time. The second pass writes the
repaired texts in order into a digest and holds one batch.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.llm.tables import saved

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role written
#: Where a role may follow.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What can be written next, whatever stands there: the only role that an inserted or reroled turn can have.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Kinds of turns: twice the place of the role's initial here, one more if cut off; then turns that must go, and no turn.
INITIALS = "sua?"
GONE, NONE = 8, 9
KINDS = 10
BLANK, REPEATED, CUT = 1, 2, 3
MEASURES = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_inserts(cost: list[float]) -> tuple[float, ...]:
    for _ in range(2):
        cost = [min(c, INSERT + cost[NEXT[q]]) for q, c in enumerate(cost)]
    return tuple(cost)


def _edits(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn after ``state``: (initial, cost, next state), initials in ASCII order."""
    if kind == NONE:
        return
    yield "D", DELETE, state
    if kind == GONE:
        return
    stays = CUT_OFF * (kind % 2)
    follows = FOLLOWS.get(INITIALS[kind // 2], {})
    if state in follows:
        yield "K", stays, follows[state]
    yield "R", REROLE + stays, NEXT[state]


def _before(kind: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs of all that follows for each last role, with one more turn in front."""
    if kind == NONE:
        return after
    return _with_inserts([min(c + after[q] for _, c, q in _edits(kind, state)) for state in range(4)])


class Tables:
    """All cost vectors less their minimum, and how one turn and one block of turns change them."""

    def __init__(self) -> None:
        last = _with_inserts([0, float("inf"), float("inf"), 0])
        self.vectors, steps, known = [last], [], {last: 0}
        for vector in self.vectors:  # grows while it is walked
            step = []
            for kind in range(KINDS):
                found = _before(kind, vector)
                least = min(found)
                normal = tuple(x - least for x in found)
                if normal not in known:
                    known[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step.append((known[normal], int(least)))
            steps.append(step)
        self.step = np.array(steps)  # vector after the turn, kind -> vector before it, cost added
        to, added = np.arange(len(steps))[:, None], np.zeros((len(steps), 1), np.int64)
        for _ in range(BLOCK):  # the block's last turn is its highest digit, and it is taken first
            to, added = (self.step[to[:, :, None], np.arange(KINDS), 0].reshape(len(steps), -1),
                         (added[:, :, None] + self.step[to[:, :, None], np.arange(KINDS), 1]).reshape(len(steps), -1))
        self.block, self.added = to, added


@functools.cache
def tables() -> Tables:
    return Tables()


def repair(kinds: np.ndarray) -> tuple[int, str]:
    """Cost and edit initials of the cheapest repair of turns of these ``kinds``."""
    t, n = tables(), len(kinds)
    padded = np.full(-(-n // BLOCK) * BLOCK, NONE)
    padded[:n] = kinds
    digits = padded.reshape(-1, BLOCK)
    codes = digits @ KINDS ** np.arange(BLOCK)
    after, cost = [0] * (len(codes) + 1), 0  # the vector after each block
    for b in range(len(codes) - 1, -1, -1):
        cost += int(t.added[after[b + 1], codes[b]])
        after[b] = int(t.block[after[b + 1], codes[b]])
    cost += int(t.vectors[after[0]][START])

    edits, state = [], START
    for b, block in enumerate(digits.tolist()):
        inner = [(after[b + 1], 0)]  # the vector after each turn of the block and the cost up to the block's end
        for kind in reversed(block):
            vector, added = t.step[inner[-1][0], kind]
            inner.append((int(vector), inner[-1][1] + int(added)))
        togo = [tuple(x + base for x in t.vectors[v]) for v, base in reversed(inner)]
        for k, kind in enumerate(block):
            while kind != NONE:
                options = list(_edits(kind, state))
                options.insert(1, ("I", INSERT, NEXT[state]))
                initial, state = next((e, q) for e, c, q in options
                                      if c + togo[k + (e != "I")][q] == togo[k][state])
                edits.append(initial)
                if initial != "I":
                    break
    while state not in (START, ASSISTANT):
        edits.append("I")
        state = NEXT[state]
    return cost, "".join(edits)


def _measured(conv: int, turns: np.ndarray, initials: list[str], faults: np.ndarray, said: list[bytes]) -> tuple:
    """The measures of a conversation from its turns in order; ``turns`` has the numbers that are not null."""
    first_seen: set[bytes] = set()
    faults = faults.copy()
    for i, x in enumerate(said):
        if x in first_seen and faults[i] != BLANK:
            faults[i] = REPEATED
        first_seen.add(x)
    known = np.unique(turns)
    gaps = int(known[-1]) - int(known[0]) + 1 - len(known) if len(known) else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    kinds = np.array([2 * (INITIALS.find(x) if x in ("s", "u", "a") else 3) for x in initials], np.int64)
    kinds = np.where((faults == BLANK) | (faults == REPEATED), GONE, kinds + (faults == CUT))
    cost, audit = repair(kinds)
    return (conv, gaps, *[int((faults == x).sum()) for x in (BLANK, REPEATED, CUT)], illegal, cost, audit)


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Measures of conversations whose turns arrive in order, without their texts."""
    names = ["conv_id", *[x.split()[0] for x in MEASURES.split(", ")]]

    def done(parts: list[pd.DataFrame]) -> tuple:
        conv = pd.concat(parts) if len(parts) > 1 else parts[0]
        return _measured(int(conv["conv_id"].iloc[0]), conv["number"][conv["numbered"]].to_numpy(),
                         conv["initial"].tolist(), conv["fault"].to_numpy(), conv["said"].tolist())

    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = []
        ids = batch["conv_id"].to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[0]["conv_id"].iloc[0] != ids[a]:
                rows.append(done(held))
                held = []
            held.append(batch.iloc[a:b])
        yield pd.DataFrame(rows, columns=names)
    if held:
        yield pd.DataFrame([done(held)], columns=names)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of repaired conversations; each one's audit arrives before its turns."""
    conv, audit, at, state, digest, lines = None, "", 0, START, hashlib.sha256(), 0

    def write(line: str) -> None:
        nonlocal lines
        digest.update((b"\n" if lines else b"") + line.encode("utf-8", "surrogatepass"))
        lines += 1

    def inserted() -> None:
        nonlocal at, state
        while audit[at: at + 1] == "I":
            at, state = at + 1, NEXT[state]
            write("user:" if state == USER else "assistant:")

    for batch in batches:
        rows = []
        for key, edits, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"], strict=True):
            if edits is not None:
                if conv is not None:
                    inserted()
                    rows.append((conv, digest.hexdigest()))
                conv, audit, at, state, digest, lines = key, edits, 0, START, hashlib.sha256(), 0
                continue
            inserted()
            edit, at = audit[at], at + 1
            if edit == "R":
                state = NEXT[state]
                write(f"{'user' if state == USER else 'assistant'}:{text}")
            elif edit == "K":
                state = FOLLOWS[role[0]][state]
                write(f"{role}:{text}")
        yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
    if conv is not None:
        inserted()
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """One row for each ``conv_id`` in ``turns`` (``conv_id, turn, role, text``): its faults, cheapest repair and digest.

    Turns are taken by ``turn``, nulls first; several rows of one turn by role, then by a hash of role and text. A null role or
    text is one space, and a role that starts with none of s, u and a is changed or deleted. Each turn counts for
    its first fault: blank; duplicate (an earlier turn has the same role and text); truncated (it ends without ``.``, ``!`` or
    ``?``). ``gaps`` counts the numbers missing between the smallest and the largest turn, ``illegal`` the neighbours whose
    roles can't follow each other. ``audit`` holds the initials of the edits in order. ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text``, joined by line feeds. Rows with a null ``conv_id`` are left out.

    ``every`` (``conv_id``) names conversations that get a row even if ``turns`` has nothing of them: zeros, an empty audit
    and the digest of nothing.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                                     role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.unhex(F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"))))
    spoken = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(spoken == "", BLANK).when(~spoken.rlike(r"[.!?]\z"), CUT).otherwise(0)
    order = ["conv_id", "turn", "role", "said"]
    audits = saved(
        rows.select(*order, fault.alias("fault")).repartition("conv_id").sortWithinPartitions(*order)
        .select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("number"),
                F.col("turn").isNotNull().alias("numbered"), F.substring("role", 1, 1).alias("initial"), "fault", "said")
        .mapInPandas(_audits, "conv_id long, " + MEASURES), "audits")

    heads = audits.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]])
    lines = heads.unionByName(rows.withColumn("audit", F.lit(None).cast("string")))
    digests = (lines.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:])
               .select("conv_id", "audit", "role", "text").mapInPandas(_digests, "conv_id long, repaired_sha256 string"))
    repaired = audits.join(digests, "conv_id")
    if every is None:
        return repaired
    counts = [c for c in audits.columns if c not in ("conv_id", "audit")]
    return (every.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(repaired, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))

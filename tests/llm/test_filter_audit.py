"""The filter audit against applying the filters document by document in every order, over made-up documents."""

from __future__ import annotations

import collections
import itertools
import random
import re

from pyspark.sql import functions as F

from textgate.llm.filter_audit import audit, shares, text_filters

FILTERS = "ABCDE"


def made_up(n: int) -> list[tuple]:
    rng = random.Random(5)
    pool = ["word" * 3, "Loud WORDS", "#", " ".join(f"w{i}" for i in range(250)), " ".join(["x y"] * 150), "", None,
            " ".join(f"W{i} $" for i in range(210))]
    return [(i, rng.choice(["de", "en", None]), rng.choice(pool)) for i in range(n)]


def test_every_order_equals_filtering_step_by_step(spark):
    rows = [*made_up(60), (70, "de", None), (70, "en", None)]
    label_rows = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, 60, 2)] + [(4, True, None), (99, True, True)]
    labels = spark.createDataFrame(label_rows, "doc_id long, good_lost boolean, toxic_lost boolean")
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, part string, text string, bits int, docs int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit(docs, text_filters(F.coalesce("text", F.lit(""))), labels).collect()}

    marked = [{r[0] for r in label_rows if r[k]} for k in (1, 2)]
    first = {}
    for i, _, text in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = collections.defaultdict(list)
    for i, part, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, first[text] < i)
        parts[part or ""].append((i, {x for x, f in zip(FILTERS, fails, strict=True) if f}))
    want = {}
    for part, members in parts.items():
        removed = collections.Counter()
        for order in itertools.permutations(FILTERS):
            left = members
            for step, x in enumerate(order, 1):
                gone, left = [m for m in left if x in m[1]], [m for m in left if x not in m[1]]
                removed[x] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(x in f for _, f in members) - len(gone), sum(f == {x} for _, f in members),
                    *[sum(i in m for i, _ in gone) for m in marked]]
        for order, step in [k[1:] for k in want if k[0] == part]:
            want[part, order, step].append(removed[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_shares_add_up_to_all_removals():
    for n in (2, 3, 5):
        total = [sum(row[c] for row in shares(n)) for c in range(1 << n)]
        assert total == [0] * ((1 << n) - 1) + [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, part string, text string")
    labels = spark.createDataFrame([], "doc_id long, good_lost boolean")
    assert audit(docs, text_filters(F.col("text")), labels).isEmpty()

"""How document filters interact: what each removes at every place of every order, and its fair share of all removals.

Each document gets one bit for each filter that it fails. Documents are counted by part and bits, so at most 2**n rows a part
are left for n filters, whatever the size of the corpus. From these counts:

* what a coalition of filters removes is tabulated for all 2**n coalitions. A filter at some place of an order removes what
  the coalition up to it removes, less what the coalition before it removes;
* the Shapley value of a filter is the solution of a least-squares fit: additive shares for the filters that come closest to
  the removals of all coalitions, weighted by the Shapley kernel, under the constraint that they add up to what all filters
  remove. The normal equations are solved in rationals, so the values are exact.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 200
MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 3
GAP = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that need only a document's own text: short, repetitive, shouting, with symbols."""
    words = F.array_remove(F.split(text, GAP), "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


@functools.cache
def shares(n: int) -> list[list[Fraction]]:
    """For each of ``n`` filters, the factor of every coalition's removals in its Shapley value.

    Solves the normal equations of the weighted fit with one right-hand side for each coalition.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]  # shares, multiplier | coalitions
    for coalition in range(1, everyone):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        for i in members:
            rows[i][n + 1 + coalition] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                factor = rows[r][k]
                rows[r] = [a - factor * b for a, b in zip(rows[r], rows[k], strict=True)]
    return [row[n + 1:] for row in rows[:n]]


def removals(counts: dict[int, int], n: int) -> list[int]:
    """For each coalition of ``n`` filters, how many of the documents counted by failure bits it removes."""
    return [sum(c for bits, c in counts.items() if bits & coalition) for coalition in range(1 << n)]


def _report(names: str, lost: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    n = len(names)

    def report(part: pd.DataFrame) -> pd.DataFrame:
        counted = {c: dict(zip(part["bits"].tolist(), part[c].tolist(), strict=True)) for c in ("docs", *lost)}
        docs, total = counted["docs"], int(part["docs"].sum())
        removed = {c: removals(x, n) for c, x in counted.items()}
        failing = [sum(c for bits, c in docs.items() if bits >> i & 1) for i in range(n)]
        value = [int(math.factorial(n) * sum(a * b for a, b in zip(row, removed["docs"], strict=True)))
                 for row in shares(n)]
        rows = []
        for order in itertools.permutations(range(n)):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                here = {c: x[after] - x[before] for c, x in removed.items()}
                rows.append((part["part"].iloc[0], "".join(names[k] for k in order), step, total - removed["docs"][after],
                             here["docs"], failing[i] - here["docs"], docs.get(1 << i, 0), *[here[c] for c in lost],
                             value[i]))
                before = after
        return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                           *lost, "shapley"])

    return report


def audit(docs: DataFrame, fails: dict[str, Column], labels: DataFrame, copies: str = "E") -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``docs`` has ``doc_id``, ``part`` and ``text``; ``fails`` maps one-letter names to failure conditions over its columns.
    ``labels`` has ``doc_id`` and boolean columns; those of them that hold for a removed document in any of its label rows
    are counted apart. One more filter, ``copies``, fails documents whose text a smaller ``doc_id`` has anywhere in the
    table. A null part or text counts as an empty one, a null condition as false. Rows that share the smallest ``doc_id`` of
    a text are no copies. An empty table gives no rows.

    Columns: ``part, filter_order, step, kept, removed, redundant, unique_fails``, the counts named as the columns of
    ``labels``, and ``shapley``, the documents that the step's filter removes, summed over all orders.
    """
    names, lost = "".join(fails) + copies, [c for c in labels.columns if c != "doc_id"]
    true = lambda c: F.coalesce(c, F.lit(False)).cast("long")
    bits = functools.reduce(lambda a, b: a + b, [true(c) * (1 << i) for i, c in enumerate(fails.values())], F.lit(0))
    narrow = docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), bits.cast("long").alias("bits"),
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    held = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in lost])
    rows = narrow.join(held, "doc_id", "left").withColumns({c: true(F.col(c)) for c in lost})
    sums = ("docs", *lost)
    # Each text's first document is found by an aggregate that combines within every task, so copies never gather. All
    # documents less the first ones are the copies: they fail one filter more, and no document is joined with another.
    per_id = rows.groupBy("doc_id", "digest", "bits", "part").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(c).alias(c) for c in lost])
    same = per_id.groupBy("doc_id", "digest", "bits").agg(F.collect_list(F.struct("part", *sums)).alias("parts"))
    first = same.groupBy("digest").agg(F.min(F.struct("doc_id", "bits", "parts")).alias("x")).select(
        "x.bits", F.inline("x.parts"))
    copied = 1 << len(fails)
    negative = [(-F.col(c)).alias(c) for c in sums]
    every = per_id.select("part", "bits", *sums)
    counts = (first.select("part", "bits", *sums)
              .unionByName(every.withColumn("bits", F.col("bits") + copied))
              .unionByName(first.select("part", (F.col("bits") + copied).alias("bits"), *negative))
              .groupBy("part", "bits").agg(*[F.sum(c).alias(c) for c in sums]))
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              + "".join(f"`{c}` long, " for c in lost) + "shapley long")
    return counts.groupBy("part").applyInPandas(_report(names, list(lost)), schema)


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit of five filters over all documents, by language, with the good and toxic documents that each step loses.

    A document is good or toxic if any of its labels says so.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", F.col("lang").alias("part"), "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").select(
        "doc_id", (F.col("quality") == 1).alias("good_lost"), (F.col("toxic") == 1).alias("toxic_lost"))
    return audit(docs, text_filters(F.coalesce("text", F.lit(""))), labels)

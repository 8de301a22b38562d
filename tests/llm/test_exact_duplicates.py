"""Exact duplicates against a plain grouping of the texts, over small made-up tables."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from textgate.llm.exact_duplicates import exact_duplicates, sha256

TEXTS = ["a b\nc", "abc", "a\tbc ", "ab c", None, "", " \n", " ", "abd", "x" * 300_000, "x" * 300_000 + " ", "ab\x0bc", "A b c"]


def write(spark, path: str, rows: list[tuple]) -> None:
    schema = "doc_id long, text string, digest string, keep string"
    spark.createDataFrame([(*r, "own", "own") for r in rows], schema).repartition(2).write.mode("append").parquet(path)


def expected(rows: list[tuple]) -> collections.Counter:
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return collections.Counter((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)


def found(df) -> collections.Counter:
    rows = df.collect()
    assert sum(r["kept"] for r in rows) == len({(r["keep_file"], r["keep_row"]) for r in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in rows if r["kept"])
    return collections.Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows)


def test_groups_equal_those_of_the_texts(spark, tmp_dir):
    rows = [*enumerate(TEXTS), (1, "abc"), (1, "abc"), (20, "abc")]
    write(spark, f"{tmp_dir}/docs", rows)
    assert found(exact_duplicates(spark, f"{tmp_dir}/docs")) == expected(rows)


def test_texts_under_one_digest_are_told_apart(spark, tmp_dir):
    rows = [*enumerate(TEXTS), (1, "abc")]
    write(spark, f"{tmp_dir}/docs", rows)
    weak = lambda text: F.substring(sha256(text), 1, 0)  # the same for all texts
    assert found(exact_duplicates(spark, f"{tmp_dir}/docs", digest=weak)) == expected(rows)


def test_later_files_meet_the_digests_of_earlier_ones(spark, tmp_dir):
    rows = list(enumerate(TEXTS))
    write(spark, f"{tmp_dir}/docs", rows[:6])
    first = exact_duplicates(spark, f"{tmp_dir}/docs", f"{tmp_dir}/run")
    assert found(first) == expected(rows[:6])
    write(spark, f"{tmp_dir}/docs", rows[6:])
    assert found(exact_duplicates(spark, f"{tmp_dir}/docs", f"{tmp_dir}/run")) == expected(rows)


def test_empty_table(spark, tmp_dir):
    write(spark, f"{tmp_dir}/docs", [(1, "a")])
    spark.read.parquet(f"{tmp_dir}/docs").where("doc_id = 2").write.parquet(f"{tmp_dir}/none")
    assert exact_duplicates(spark, f"{tmp_dir}/none").isEmpty()

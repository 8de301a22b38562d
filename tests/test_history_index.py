"""The index of past requests: built day by day as at once, exact for terms of any length, safe against cut additions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from compare import diff, rows_of
from textgate.functions.match import BroadcastLimits
from textgate.operators.history_index import add_requests, search

SCHEMA = "request_id bigint, received_at timestamp, args map<string, string>"
TEXTS = ["the agenda", "c++", "a", "", None, "aaaa", "x\U0001d400y \U0001d400", "line\nbreak \\E", "i̇", "AGENDA ab"]
TERMS = ["a", "aa", "nda", "agenda", "c++", "\U0001d400", "\U0001d400y ", "e\nb", "\\e", "i̇", "zzz", "zz", "end nda", "ab"]


def requests(spark):
    start = dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(hours=i), {"text": t, "copy": t}) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (99, start, None)], SCHEMA)


def found(spark, index, folder):
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    return rows_of(search(spark, index, terms, folder))


def test_every_term_is_found(spark, tmp_dir):
    add_requests(spark, f"{tmp_dir}/index", requests(spark))
    got = {(r[0], r[2], r[3]): r[4] for r in found(spark, f"{tmp_dir}/index", f"{tmp_dir}/found")}
    want = {}
    for i, text in enumerate(TEXTS):
        low = (text or "").lower()
        for t in TERMS:
            if t in low:
                want |= {(i, f, t): sum(low.startswith(t, k) for k in range(len(low))) for f in ("text", "copy")}
    assert got == want


def test_built_bit_by_bit(spark, tmp_dir):
    rows = requests(spark)
    assert not found(spark, f"{tmp_dir}/bits", f"{tmp_dir}/found-0")  # nothing was added yet
    add_requests(spark, f"{tmp_dir}/once", rows)
    for part in ("request_id < 1", "request_id < 5", "request_id < 5", "true"):  # each addition repeats earlier rows
        add_requests(spark, f"{tmp_dir}/bits", rows.where(part))
    os.makedirs(f"{tmp_dir}/bits/texts/batch=cut/day=2024-01-01/part=0")  # left by an addition that was cut short
    spark.createDataFrame([(1, 1, "text", "agenda")], "text_id bigint, request_id bigint, field string, text string").write.mode(
        "append").parquet(f"{tmp_dir}/bits/texts/batch=cut/day=2024-01-01/part=0")
    want, got = found(spark, f"{tmp_dir}/once", f"{tmp_dir}/found-1"), found(spark, f"{tmp_dir}/bits", f"{tmp_dir}/found-2")
    assert got == want, diff(got, want)


def test_index_grows_with_words_not_characters(spark, tmp_dir):
    texts = [" ".join(f"word-number-{i}-{k}" for k in range(50)) for i in range(20)]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    add_requests(spark, f"{tmp_dir}/index", spark.createDataFrame([(i, start, {"text": t}) for i, t in enumerate(texts)], SCHEMA))
    stored = sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{tmp_dir}/index/**/*.parquet", recursive=True))
    assert stored <= 2 * 20 * 51 + 20 + 1  # words and their sizes, the texts, the name of the addition


def test_white_space_and_lists_beyond_the_bound(spark, tmp_dir):
    add_requests(spark, f"{tmp_dir}/index", requests(spark))
    terms = spark.createDataFrame([(t,) for t in [*TERMS, " ", "\n", "the ", " a"]], "term string")
    want = rows_of(search(spark, f"{tmp_dir}/index", terms, f"{tmp_dir}/found-0"))
    got = rows_of(search(spark, f"{tmp_dir}/index", terms, f"{tmp_dir}/found-1", BroadcastLimits(max_terms=2)))
    assert got == want, diff(got, want)
    assert {(r[0], r[3]) for r in want} >= {(0, "the "), (0, " a"), (0, " "), (6, " "), (7, "\n"), (7, " "), (9, " a")}

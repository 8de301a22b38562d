"""Lists over the broadcast bound are matched by the distributed join, with the same result."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from compare import diff, rows_of
from textgate.functions.match import BroadcastLimits
from textgate.operators.large_lists import flag_by_join
from textgate.plans import requests, tools

TINY = BroadcastLimits(max_terms=5, max_chars=50)


@pytest.mark.parametrize("job", [requests.flag_large_list, tools.flag_large_list_tools])
@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_join_equals_broadcast(spark, request, job, folder):
    base = request.getfixturevalue(folder)
    by_join = rows_of(job(spark, base, limits=TINY))
    by_broadcast = rows_of(job(spark, base))
    assert by_join == by_broadcast, diff(by_join, by_broadcast)


_alphabet = st.sampled_from(list("abcAB Σİ"))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st.lists(st.text(_alphabet, min_size=1, max_size=6), min_size=1, max_size=8),
       texts=st.lists(st.lists(st.one_of(st.none(), st.text(_alphabet, max_size=15)), max_size=3),
                      min_size=1, max_size=6))
def test_join_matches_model(spark, terms, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, strings array<string>")
    tdf = (spark.createDataFrame([(t,) for t in terms], "term string")
           .select(F.lit("l").alias("list_name"), F.lower("term").alias("term")).distinct())
    lowered = [r[0] for r in tdf.select("term").collect()]
    got = {r["id"]: r["blocked"] for r in flag_by_join(df, ["id"], F.col("strings"), tdf, gram=3).collect()}
    want = {i: model.hits(t, lowered) for i, t in rows}
    assert got == want


def test_policy_walk_with_oversized_lists(spark, odd):
    from textgate.plans import policies

    cols = ["request_id", "blocked_by", "permissive_hits", "continue_processing"]
    by_join = rows_of(policies.gateway_verdicts(spark, odd, limits=TINY).select(*cols))
    by_broadcast = rows_of(policies.gateway_verdicts(spark, odd).select(*cols))
    assert by_join == by_broadcast, diff(by_join, by_broadcast)
    cols = ["invocation_id", "blocked_by", "permissive_hits", "continue_processing"]
    by_join = rows_of(policies.tool_verdicts(spark, odd, limits=TINY).select(*cols))
    by_broadcast = rows_of(policies.tool_verdicts(spark, odd).select(*cols))
    assert by_join == by_broadcast, diff(by_join, by_broadcast)


def test_all_list_jobs_with_oversized_lists(spark, odd):
    from textgate.plans import policies

    by_join = rows_of(policies.multi_list_matrix(spark, odd, limits=TINY))
    by_broadcast = rows_of(policies.multi_list_matrix(spark, odd))
    assert by_join == by_broadcast, diff(by_join, by_broadcast)


def test_join_finds_terms_in_long_texts(spark):
    terms = spark.createDataFrame([("l", "needle in a haystack"), ("l", "pin")], "list_name string, term string")
    hay = "needle in a hayfield, " * 5000
    df = spark.createDataFrame([(0, [hay]), (1, [hay + "needle in a haystack"]), (2, [hay, "PIN"])],
                               "id int, strings array<string>")
    got = flag_by_join(df, ["id"], F.col("strings"), terms).orderBy("id").collect()
    assert [r["blocked"] for r in got] == [False, True, True]


def test_empty_list_hits_nothing(spark):
    none = spark.createDataFrame([], "list_name string, term string")
    df = spark.createDataFrame([(0, ["a"])], "id int, strings array<string>")
    assert [r["blocked"] for r in flag_by_join(df, ["id"], F.col("strings"), none).collect()] == [False]

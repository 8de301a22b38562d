"""Laws that tie jobs together, checked on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from textgate.functions.match import Matcher, WordList
from textgate.operators.screen import request_strings
from textgate.plans import policies, requests, tools
from textgate.sources.plugins import load_list
from textgate.sources.tables import read_table


def test_flat_implies_deep(spark, odd):
    df = tools.flag_tool_arguments_flat(spark, odd)
    assert df.where(F.col("blocked_flat") & ~F.col("blocked_deep")).count() == 0
    assert df.where(F.col("blocked_flat").isNull() | F.col("blocked_deep").isNull()).count() == 0


def test_adding_a_term_never_unblocks(spark, odd):
    core = load_list(spark, odd, "wordlist_core")
    more = WordList("more", core.terms + ("fi", "zz"), False)
    rows = read_table(spark, odd, "prompt_requests").select(
        Matcher(spark, [core]).hit(request_strings()).alias("a"),
        Matcher(spark, [more]).hit(request_strings()).alias("b"))
    assert rows.where(F.col("a") & ~F.col("b")).count() == 0
    assert rows.where(F.col("b") & ~F.col("a")).count() > 0


def test_first_field_null_exactly_when_accepted(spark, odd):
    firsts = requests.first_blocked_field(spark, odd)
    screened = (requests.screened_requests(spark, odd).select("request_id", "continue_processing")
                .dropDuplicates(["request_id"]))
    bad = firsts.join(screened, "request_id").where(
        F.col("first_blocked_field").isNull() != F.col("continue_processing"))
    assert bad.count() == 0


def test_mode_and_walk_agree_on_continue(spark, odd):
    mode = policies.policy_mode(spark, odd).select("request_id", F.col("continue_processing").alias("m"))
    walk = (policies.enforce_gateway_plugins(spark, odd)
            .select("request_id", F.col("continue_processing").alias("w")).dropDuplicates(["request_id"]))
    assert mode.join(walk, "request_id").where(F.col("m") != F.col("w")).count() == 0


def test_report_sums(spark, odd):
    counts = {r["list_name"]: r["hits"] for r in policies.policy_scope_counts(spark, odd).collect()}
    per_tenant = {r["list_name"]: r["h"] for r in policies.tenant_plugin_hits(spark, odd)
                  .groupBy("list_name").agg(F.sum("hits").alias("h")).collect()}
    assert {k: v for k, v in counts.items() if v} == per_tenant
    distinct = read_table(spark, odd, "prompt_requests").select("request_id").distinct().count()
    assert policies.rejection_rate_by_prompt(spark, odd).agg(F.sum("requests")).first()[0] == distinct
    lists = policies.list_hit_counts(spark, odd).count()
    assert policies.multi_list_matrix(spark, odd).count() == distinct * lists


def test_every_permissive_name_is_permissive(spark, odd):
    perm = {s.name for s in policies.prompt_policy(spark, odd).specs if s.permissive}
    names = policies.permissive_violation_report(spark, odd).select(F.explode("permissive_hits")).distinct()
    assert {r[0] for r in names.collect()} <= perm

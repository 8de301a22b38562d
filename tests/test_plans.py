"""Physical plans: screens are one stage, scans read only what they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from textgate.functions.match import Matcher, WordList
from textgate.operators.screen import request_strings, screen, tool_strings
from textgate.plans import policies, requests, tools
from textgate.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_native_screen_has_no_shuffle_and_no_python(spark, sf0001):
    m = Matcher(spark, [WordList.of("l", ["skimmer", "doxx"])], strategy="native")
    plan = _plan(screen(read_table(spark, sf0001, "prompt_requests"), request_strings(), m))
    assert not _shuffles(plan)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_automaton_screen_has_no_shuffle(spark, sf0001):
    plan = _plan(requests.screened_requests(spark, sf0001, strategy="automaton"))
    assert not _shuffles(plan)
    assert "ArrowEvalPython" in plan


def test_policy_walk_has_no_shuffle(spark, sf0001):
    assert not _shuffles(_plan(policies.gateway_verdicts(spark, sf0001)))
    assert not _shuffles(_plan(policies.tool_verdicts(spark, sf0001)))


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(requests.flag_text(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<request_id:bigint,args:map<string,string>>" in scan
    plan = _plan(tools.tool_rejections_by_tool(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "invocation_id" not in scan and "called_at" not in scan


def test_tool_strings_skip_numbers(spark, sf0001):
    df = read_table(spark, sf0001, "tool_invocations")
    expr = str(tool_strings(deep=True)._jc.toString())
    assert "max_results" not in expr and "safe_mode" not in expr and "size_bytes" not in expr
    assert df.select(F.size(tool_strings(deep=True))).count() == df.count()


def test_reports_reduce_before_grouping(spark, sf0001):
    plan = _plan(policies.rejection_rate_by_prompt(spark, sf0001))
    assert "partial_" in plan


def test_match_text_is_built_once(spark, sf0001):
    plan = _plan(requests.flag_text(spark, sf0001))
    assert plan.count("array_join(") == 1
    plan = _plan(requests.screened_requests(spark, sf0001, strategy="native"))
    assert plan.count("array_join(") == 1


def test_gate_filters_partition_the_input(spark, odd):
    from textgate.operators.screen import accepted, rejected

    screened = requests.screened_requests(spark, odd)
    n = read_table(spark, odd, "prompt_requests").count()
    a, r = accepted(screened).count(), rejected(screened).count()
    assert a + r == n and r == requests.rejected_prompt_requests(spark, odd).count() > 0

"""Jobs over tool calls: flat and deep screens of their nested ``arguments``.

A flat screen tests only the top-level string argument (``query``); a deep screen tests every
string at any depth: filter values (never keys), options.lang, each options.tags element, each
message role and content, each attachment file_name, mime_type and excerpt. Numbers and
booleans such as ``max_results`` or ``safe_mode`` are never turned into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.operators.delivery import per_request
from textgate.operators.screen import request_strings, screen, tool_strings
from textgate.functions.match import BroadcastLimits
from textgate.plans.requests import BULK, CORE, flag_list, list_matcher, requests
from textgate.session import fresh_dir
from textgate.sources.gated import read_gated, write_gated
from textgate.sources.tables import read_table


def tools(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tool_invocations")


def flag_tool_arguments_flat(spark: SparkSession, base: str) -> DataFrame:
    """Per call: the flat verdict (top-level strings) beside the deep one (every string)."""
    m = list_matcher(spark, base, CORE)
    return tools(spark, base).select(
        "invocation_id",
        m.hit(tool_strings(deep=False)).alias("blocked_flat"),
        m.hit(tool_strings(deep=True)).alias("blocked_deep"),
    )


def flag_large_list_tools(spark: SparkSession, base: str, strategy: str = "auto",
                          limits: BroadcastLimits | None = None) -> DataFrame:
    """Deep screen of every call against the bulk list of thousands of terms."""
    rows = tools(spark, base).select("invocation_id", "tool_name", "arguments")
    flagged = flag_list(spark, base, rows, ["invocation_id"], tool_strings(deep=True), BULK,
                        strategy, limits)
    return flagged.select("invocation_id", "tool_name", "blocked")


def screened_tools(spark: SparkSession, base: str) -> DataFrame:
    """Every call, columns unchanged, with its deep verdict against the core list."""
    return screen(tools(spark, base), tool_strings(deep=True), list_matcher(spark, base, CORE))


def screen_tool_invocations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Deep screen of every call; accepted and rejected calls are written apart with their
    arguments unchanged. Returns the verdict columns of the written rows."""
    screened = screened_tools(spark, base)
    out = out or fresh_dir(spark, "screen_tool_invocations")
    write_gated(screened, out)
    return read_gated(spark, out, screened.schema).select(
        "invocation_id", "request_id", "continue_processing", "violation", "decision")


def tool_rejections_by_tool(spark: SparkSession, base: str) -> DataFrame:
    """Per tool name: calls, deep-screen rejections and their share."""
    m = list_matcher(spark, base, CORE)
    rows = tools(spark, base).select("tool_name", m.hit(tool_strings(deep=True)).alias("rejected"))
    return (rows.groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if("rejected").alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("calls")))


def request_tool_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Per request id found in the tool calls: the request's own verdict next to how many of its
    calls the core list rejects. Both sides are reduced per request before the join."""
    m = list_matcher(spark, base, CORE)
    calls = (tools(spark, base).where(F.col("request_id").isNotNull())
             .select("request_id", m.hit(tool_strings(deep=True)).alias("rejected"))
             .groupBy("request_id")
             .agg(F.count(F.lit(1)).alias("tool_calls"),
                  F.count_if("rejected").alias("tool_calls_rejected")))
    verdicts = per_request(
        requests(spark, base).select("request_id",
                                     m.hit(request_strings()).alias("prompt_rejected")),
        "request_id", {"prompt_rejected": F.max})
    return (calls.join(verdicts, "request_id", "left")
            .select("request_id", "prompt_rejected", "tool_calls", "tool_calls_rejected"))

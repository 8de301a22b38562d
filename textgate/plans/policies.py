"""Jobs that apply the gateway's plugin configuration: scope, mode, priority walk and reports.

The configuration (plugin entries and route bindings) is small and is turned into Column
expressions at plan time; the data side is one projection per delivered row. Reports over
distinct requests first reduce the narrow verdict columns per ``request_id`` (partial aggregation,
so a prompt holding a tenth of all requests never lands in one task), then group.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgate.functions.match import BroadcastLimits
from textgate.functions.verdict import ACCEPTED, REJECTED
from textgate.operators.delivery import per_request, utc_day
from textgate.operators.policy import Policy, mode_hits, request_condition, scoped_hits, walk
from textgate.operators.screen import request_strings, tool_strings
from textgate.session import fresh_dir
from textgate.sources.gated import read_gated, write_gated
from textgate.sources.plugins import (
    PROMPT_HOOK,
    TOOL_HOOK,
    active_specs,
    invalid_plugins,
    plugin_config,
    plugin_terms,
    read_plugins,
    read_routes,
    routes_config,
    terms_validation_report as _terms_report,
)
from textgate.sources.tables import read_table

log = logging.getLogger(__name__)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prompt_requests")


def _tools(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tool_invocations")


def prompt_policy(spark: SparkSession, base: str, include_disabled: bool = False,
                  limits: BroadcastLimits | None = None) -> Policy:
    """Active prompt-hook plugins with their lists and route bindings (refused ones logged)."""
    return Policy.from_config(plugin_config(spark, base, limits), routes_config(spark, base),
                              PROMPT_HOOK, include_disabled=include_disabled,
                              plugins=read_plugins(spark, base))


def _with_request_hits(spark: SparkSession, policy: Policy, df: DataFrame):
    """Scope and hit columns of every plugin for prompt requests: the argument values are all
    top level, so one matcher serves every list."""
    return policy.with_columns(spark, df, request_strings(), route=F.col("route"),
                               key=["request_id"])


def gateway_verdicts(spark: SparkSession, base: str, df: DataFrame | None = None,
                     limits: BroadcastLimits | None = None,
                     policy: Policy | None = None) -> DataFrame:
    """Every delivered request, columns unchanged, with blocked_by, permissive_hits and
    continue_processing from the priority walk of the active prompt-hook plugins (or of
    ``policy``, when one was loaded earlier)."""
    policy = policy or prompt_policy(spark, base, limits=limits)
    src = _requests(spark, base) if df is None else df
    with_hits, scope, hit = _with_request_hits(spark, policy, src)
    blocked_by, permissive = walk(policy.specs, scope, hit)
    return with_hits.withColumns({
        "blocked_by": blocked_by,
        "permissive_hits": permissive,
    }).withColumn("continue_processing", F.col("blocked_by").isNull()).drop(*policy.temp_columns())


def _with_decision(df: DataFrame) -> DataFrame:
    return df.withColumn("decision", F.when(F.col("continue_processing"), F.lit(ACCEPTED))
                         .otherwise(F.lit(REJECTED)))


def enforce_gateway_plugins(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Walk every active prompt-hook plugin for each delivery and write accepted and rejected
    requests apart with their payload (``out/requests``), with the plugins refused for null or
    empty terms in ``out/refused``; returns the walk result of every delivered row."""
    gated = _with_decision(gateway_verdicts(spark, base))
    out = out or fresh_dir(spark, "enforce_gateway_plugins")
    refused = invalid_plugins(read_plugins(spark, base))
    refused.write.parquet(f"{out}/refused")
    for r in spark.read.parquet(f"{out}/refused").toLocalIterator():
        log.warning("plugin %s refused: %s", r["list_name"], r["reason"])
    write_gated(gated, f"{out}/requests")
    return read_gated(spark, f"{out}/requests", gated.schema).select(
        "request_id", "blocked_by", "permissive_hits", "continue_processing")


def _distinct_verdicts(spark: SparkSession, base: str) -> DataFrame:
    v = gateway_verdicts(spark, base).select(
        "request_id", "received_at", "tenant_id", "prompt_id", "route", "blocked_by",
        "permissive_hits", (~F.col("continue_processing")).alias("rejected"))
    return per_request(v, "request_id", {
        "received_at": F.min, "tenant_id": F.min, "prompt_id": F.min, "route": F.min,
        "blocked_by": F.min, "permissive_hits": F.min, "rejected": F.max})


def _rate(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("rejected").alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("requests")))


def rejection_rate_by_tenant(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant (null its own group): distinct requests, rejected ones and their share."""
    return _rate(_distinct_verdicts(spark, base), ["tenant_id"])


def rejection_rate_by_prompt(spark: SparkSession, base: str) -> DataFrame:
    """Per prompt name, compared exactly: distinct requests, rejected ones and their share."""
    return _rate(_distinct_verdicts(spark, base), ["prompt_id"])


def daily_rejections_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of receipt and route: distinct requests and rejected ones."""
    v = _distinct_verdicts(spark, base).withColumn("day", utc_day(F.col("received_at")))
    return (v.groupBy("day", "route")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("rejected").alias("rejected")))


def top_blocked_prompts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` prompt names with the most distinct rejected requests, ranked 1..k."""
    per_prompt = (_distinct_verdicts(spark, base).where(F.col("rejected"))
                  .groupBy("prompt_id").agg(F.count(F.lit(1)).alias("rejected")))
    top = per_prompt.orderBy(F.col("rejected").desc(), F.col("prompt_id").asc()).limit(k)
    order = Window.orderBy(F.col("rejected").desc(), F.col("prompt_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "prompt_id", "rejected")


def blocked_by_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per plugin that was the first enforcing hit: distinct requests and the earliest receipt."""
    v = _distinct_verdicts(spark, base).where(F.col("blocked_by").isNotNull())
    return (v.groupBy(F.col("blocked_by").alias("list_name"))
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.min("received_at").alias("first_received_at")))


def permissive_violation_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests let through although permissive plugins recorded a violation."""
    v = _distinct_verdicts(spark, base)
    return (v.where(~F.col("rejected") & (F.size("permissive_hits") > 0))
            .select("request_id", "received_at", "tenant_id", "prompt_id", "permissive_hits"))


def tool_calls_after_rejection(spark: SparkSession, base: str) -> DataFrame:
    """Tool calls made under requests the gateway rejected, with the seconds since receipt."""
    rejected = (_distinct_verdicts(spark, base).where(F.col("blocked_by").isNotNull())
                .select("request_id", "blocked_by", F.col("received_at").alias("request_received_at")))
    calls = _tools(spark, base).where(F.col("request_id").isNotNull()).select(
        "invocation_id", "request_id", "tool_name", "called_at")
    delta_us = F.unix_micros(F.col("called_at")) - F.unix_micros(F.col("request_received_at"))
    return (calls.join(rejected, "request_id", "inner")
            .select("invocation_id", "request_id", "tool_name", "called_at", "blocked_by",
                    F.floor(delta_us / F.lit(1_000_000)).cast("bigint").alias("seconds_after")))


def _scoped_per_request(spark: SparkSession, base: str) -> DataFrame:
    policy = prompt_policy(spark, base)
    with_hits, scope, hit = _with_request_hits(spark, policy, _requests(spark, base))
    rows = with_hits.select("request_id", "tenant_id",
                            scoped_hits(policy.specs, scope, hit).alias("scoped"))
    return rows.dropDuplicates(["request_id"])


def policy_scope(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct request and active prompt-hook plugin in its scope: does the plugin hit?"""
    one = _scoped_per_request(spark, base)
    return one.select("request_id", F.inline("scoped"))


def screen_request_fields_by_plugin(spark: SparkSession, base: str, limits: BroadcastLimits | None = None) -> DataFrame:
    """Per distinct request and active prompt-hook plugin in its scope: the first argument that the plugin's list hits, in
    sent order, or null. All lists are tested in one pass over the arguments, whatever other plugins hit."""
    policy = prompt_policy(spark, base, limits=limits)
    rows = policy.first_fields(spark, _requests(spark, base), "request_id", route=F.col("route"))
    return rows.dropDuplicates(["request_id"]).select("request_id", F.inline("fields"))


def policy_scope_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per active prompt-hook plugin, zero counts included: distinct requests in scope and hits."""
    rows = policy_scope(spark, base)
    counts = rows.groupBy("list_name").agg(F.count(F.lit(1)).alias("in_scope"),
                                           F.count_if("hit").alias("hits"))
    names = [s.name for s in prompt_policy(spark, base).specs]
    active = read_plugins(spark, base).where(F.col("name").isin(names)).select(
        F.col("name").alias("list_name"))
    return (active.join(counts, "list_name", "left")
            .select("list_name", F.coalesce("in_scope", F.lit(0)).cast("bigint").alias("in_scope"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def tenant_plugin_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and plugin: distinct in-scope requests the plugin hits, whatever its mode."""
    one = _scoped_per_request(spark, base)
    hits = one.select("tenant_id", F.inline("scoped")).where(F.col("hit"))
    return hits.groupBy("tenant_id", "list_name").agg(F.count(F.lit(1)).alias("hits"))


def policy_mode(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct request: in-scope plugins that hit, split by mode, with no early stop."""
    policy = prompt_policy(spark, base)
    with_hits, scope, hit = _with_request_hits(spark, policy, _requests(spark, base))
    enforce, permissive = mode_hits(policy.specs, scope, hit)
    rows = with_hits.select(
        "request_id", enforce.alias("enforce_hits"), permissive.alias("permissive_hits"))
    one = rows.dropDuplicates(["request_id"])
    return one.withColumn("continue_processing", F.size("enforce_hits") == 0)


def _all_lists(spark: SparkSession, base: str, limits: BroadcastLimits | None = None) -> Policy:
    """Every loadable list, whatever its mode, hooks, conditions or routes, with its kind's rules,
    as a policy applied everywhere (lists over the broadcast bound are matched by the join)."""
    config = plugin_config(spark, base, limits)
    specs = sorted((replace(s, conditions=()) for s in config.specs if s.valid),
                   key=lambda s: s.name)
    lists = config.fitting([s.name for s in specs])
    large = [s.name for s in specs if s.name not in lists]
    large_terms = (plugin_terms(read_plugins(spark, base)).where(F.col("list_name").isin(large))
                   if large else None)
    return Policy(specs, lists, None, request_condition, large_terms, config.limits)


def _list_array(specs, hits: dict) -> F.Column:
    return F.array(*[F.struct(F.lit(s.name).alias("list_name"), hits[s.name].alias("blocked"))
                     for s in specs])


def multi_list_matrix(spark: SparkSession, base: str,
                      limits: BroadcastLimits | None = None) -> DataFrame:
    """An independent hit or miss for every distinct request and every loadable list."""
    policy = _all_lists(spark, base, limits)
    with_hits, _, hit = policy.with_columns(spark, _requests(spark, base), request_strings(),
                                            key=["request_id"])
    rows = with_hits.select("request_id", _list_array(policy.specs, hit).alias("lists"))
    return rows.dropDuplicates(["request_id"]).select("request_id", F.inline("lists"))


def list_hit_counts(spark: SparkSession, base: str,
                    limits: BroadcastLimits | None = None) -> DataFrame:
    """Per loadable list, zero counts included: distinct requests and tool calls it would hit
    if applied everywhere (tool calls scanned flat or deep by the list's kind)."""
    policy = _all_lists(spark, base, limits)

    def totals(rows: DataFrame, name: str) -> DataFrame:
        counts = [F.struct(F.lit(s.name).alias("list_name"), F.count_if(f"hit_{i}").alias(name))
                  for i, s in enumerate(policy.specs)]
        return rows.agg(F.array(*counts).alias("lists")).select(F.inline("lists"))

    def flags(hits: dict) -> list[F.Column]:
        return [hits[s.name].alias(f"hit_{i}") for i, s in enumerate(policy.specs)]

    reqs, _, req_hit = policy.with_columns(spark, _requests(spark, base), request_strings(),
                                           key=["request_id"])
    per_req = totals(reqs.select("request_id", *flags(req_hit)).dropDuplicates(["request_id"]), "request_hits")
    calls, _, tool_hit = policy.with_columns(spark, _tools(spark, base), tool_strings(deep=False),
                                             tool_strings(deep=True), key=["invocation_id"])
    per_tool = totals(calls.select(*flags(tool_hit)), "tool_hits")
    loadable = read_plugins(spark, base).where(F.col("name").isin([s.name for s in policy.specs]))
    return (loadable.select(F.col("name").alias("list_name"))
            .join(per_req, "list_name", "left").join(per_tool, "list_name", "left")
            .select("list_name",
                    F.coalesce("request_hits", F.lit(0)).cast("bigint").alias("request_hits"),
                    F.coalesce("tool_hits", F.lit(0)).cast("bigint").alias("tool_hits")))


def tool_policy(spark: SparkSession, base: str, limits: BroadcastLimits | None = None) -> Policy:
    return Policy.from_config(plugin_config(spark, base, limits), None, TOOL_HOOK,
                              plugins=read_plugins(spark, base))


def tool_verdicts(spark: SparkSession, base: str, df: DataFrame | None = None,
                  limits: BroadcastLimits | None = None, policy: Policy | None = None) -> DataFrame:
    """Every tool call, columns unchanged, with the walk of the active tool-hook plugins: flat
    kinds scan the query only, the others every string of the arguments."""
    policy = policy or tool_policy(spark, base, limits)
    src = _tools(spark, base) if df is None else df
    with_hits, scope, hit = policy.with_columns(spark, src, tool_strings(deep=False),
                                                tool_strings(deep=True), key=["invocation_id"])
    blocked_by, permissive = walk(policy.specs, scope, hit)
    return with_hits.withColumns({
        "blocked_by": blocked_by,
        "permissive_hits": permissive,
    }).withColumn("continue_processing", F.col("blocked_by").isNull()).drop(*policy.temp_columns())


def enforce_tool_plugins(spark: SparkSession, base: str) -> DataFrame:
    """Per tool call: first enforcing tool-hook plugin that hits and the permissive hits before."""
    return tool_verdicts(spark, base).select(
        "invocation_id", "blocked_by", "permissive_hits", "continue_processing")


def route_plugin_bindings(spark: SparkSession, base: str) -> DataFrame:
    """Per configured route: the ordered walk of candidate prompt-hook plugins that may run on
    it, and the listed names that match no plugin. Conditions are not considered here."""
    specs = plugin_config(spark, base).specs
    known = sorted({s.name for s in specs})
    candidates = active_specs(specs, PROMPT_HOOK)
    routes = read_routes(spark, base)
    bound = {n for names in routes_config(spark, base).values() for n in names}
    plugins_col = F.coalesce(F.col("plugins"), F.array().cast("array<string>"))
    if candidates:
        cand = F.array(*[F.struct(F.lit(s.name).alias("name"), F.lit(s.name in bound).alias("bound"))
                         for s in candidates])
        walk_col = F.transform(
            F.filter(cand, lambda c: ~c["bound"] | F.array_contains(plugins_col, c["name"])),
            lambda c: c["name"])
    else:
        walk_col = F.array().cast("array<string>")
    unknown = F.array_sort(F.array_distinct(
        F.filter(plugins_col, lambda n: ~F.coalesce(n.isin(known), F.lit(False)))))
    return routes.select("path", walk_col.alias("walk"), unknown.alias("unknown"))


def terms_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per plugin: raw, null, empty and distinct normalised terms, and whether it can load."""
    return _terms_report(read_plugins(spark, base))


def load_plugin_terms(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validated terms table, one row per valid plugin and distinct normalised term, written to
    ``out/terms`` with the refused plugins and their reason in ``out/refused``."""
    plugins = read_plugins(spark, base)
    out = out or fresh_dir(spark, "load_plugin_terms")
    refused = invalid_plugins(plugins)
    refused.write.parquet(f"{out}/refused")
    for r in spark.read.parquet(f"{out}/refused").collect():
        log.warning("plugin %s refused: %s", r["list_name"], r["reason"])
    plugin_terms(plugins).write.parquet(f"{out}/terms")
    return spark.read.parquet(f"{out}/terms")

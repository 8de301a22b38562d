"""Apply several plugin lists to each row under conditions, routes, modes and priorities.

Every plugin becomes two boolean Columns built at plan time: ``scope`` (its conditions and route
bindings admit the row) and ``hit`` (some string of the row hits its list under its case rule and
scan depth). The walk over plugins in priority order is then an ordinary projection:

* ``blocked_by`` is the first in-scope, non-permissive plugin that hits (a ``coalesce`` in walk
  order, which also stops evaluating at the first enforcing hit);
* ``permissive_hits`` are the in-scope permissive plugins that hit before that point.

There is no shuffle: the plugin configuration is small and lives in the plan, not in the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.match import BroadcastLimits, Matcher, WordList
from textgate.sources.plugins import (
    Condition,
    PluginConfig,
    PluginSpec,
    active_specs,
    plugin_paths,
    route_bindings,
)

def _true() -> Column:
    return F.lit(True)


def _false() -> Column:
    return F.lit(False)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else _false()


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols) if cols else _true()


def _member(col: Column, ids: tuple[str, ...]) -> Column:
    return F.coalesce(col.isin(list(ids)), _false())


def request_condition(cond: Condition) -> Column:
    """Each non-empty id list must contain the request's value exactly; a null value fails."""
    parts = []
    if cond.prompts:
        parts.append(_member(F.col("prompt_id"), cond.prompts))
    if cond.server_ids:
        parts.append(_member(F.col("server_id"), cond.server_ids))
    if cond.tenant_ids:
        parts.append(_member(F.col("tenant_id"), cond.tenant_ids))
    return _all(parts)


def tool_condition(cond: Condition) -> Column:
    """Tool calls carry only a server id: a condition naming prompts or tenants never holds."""
    if cond.prompts or cond.tenant_ids:
        return _false()
    if cond.server_ids:
        return _member(F.col("server_id"), cond.server_ids)
    return _true()


def scope_column(spec: PluginSpec, condition: Callable[[Condition], Column],
                 paths: dict[str, set[str]] | None = None,
                 route: Column | None = None) -> Column:
    """Conditions null or empty, or some condition holds; and the route rule when bound."""
    scope = _true() if not spec.conditions else _any([condition(c) for c in spec.conditions])
    if paths is not None and route is not None and spec.name in paths:
        scope = scope & _member(route, tuple(sorted(paths[spec.name])))
    return scope


@dataclass
class Policy:
    """Active plugins of one hook, their compiled lists and (for prompts) route bindings.

    Lists over the broadcast bound are not compiled: ``large_terms`` holds their terms as a
    DataFrame and their hits come from the distributed join (``operators.large_lists``)."""

    specs: list[PluginSpec]
    lists: dict[str, WordList]
    paths: dict[str, set[str]] | None
    condition: Callable[[Condition], Column]
    large_terms: DataFrame | None = None
    limits: BroadcastLimits | None = None

    @staticmethod
    def from_config(config: PluginConfig, bindings: dict[str, list[str]] | None, hook: str,
                    include_disabled: bool = False,
                    plugins: DataFrame | None = None) -> "Policy":
        """The plugins of ``hook`` (active ones unless ``include_disabled``), with their lists;
        ``bindings`` (path -> plugin names) apply the route rule when given. ``plugins`` (the
        plugin table) is needed only when some list is over the broadcast bound."""
        from textgate.sources.plugins import PROMPT_HOOK, plugin_terms

        if include_disabled:
            specs = [s for s in config.specs if hook in s.hooks and s.valid]
        else:
            specs = active_specs(config.specs, hook)
        lists = config.fitting([s.name for s in specs])
        large = [s.name for s in specs if s.name not in lists]
        large_terms = None
        if large:
            if plugins is None:
                raise ValueError(f"lists {large} exceed the broadcast bound; pass the plugin table")
            large_terms = plugin_terms(plugins).where(F.col("list_name").isin(large))
        paths = plugin_paths(bindings) if bindings is not None else None
        condition = request_condition if hook == PROMPT_HOOK else tool_condition
        return Policy(specs, lists, paths, condition, large_terms, config.limits)

    @staticmethod
    def load(spark: SparkSession, plugins: DataFrame, routes: DataFrame | None, hook: str,
             include_disabled: bool = False,
             limits: BroadcastLimits | None = None) -> "Policy":
        """As ``from_config``, reading the plugin and route tables given as DataFrames."""
        bindings = route_bindings(routes) if routes is not None else None
        return Policy.from_config(PluginConfig.load(plugins, limits), bindings, hook,
                                  include_disabled)

    def scopes(self, route: Column | None = None) -> dict[str, Column]:
        return {s.name: scope_column(s, self.condition, self.paths, route) for s in self.specs}

    def hits(self, spark: SparkSession, flat: Column, deep: Column | None = None,
             strategy: str = "auto") -> dict[str, Column]:
        """One hit Column per plugin: flat-kind lists see ``flat``, the others ``deep``.

        Without ``deep`` (a payload whose strings are all top level, such as a map of
        arguments) every list sees ``flat`` and one matcher serves them all: one pass over the
        text per case mode."""
        limits = self.limits or BroadcastLimits()
        if deep is None:
            lists = [self.lists[s.name] for s in self.specs if s.name in self.lists]
            return Matcher(spark, lists, strategy=strategy, limits=limits).hits(flat) if lists else {}
        out: dict[str, Column] = {}
        for is_deep, strings in ((False, flat), (True, deep)):
            group = [self.lists[s.name] for s in self.specs
                     if s.deep == is_deep and s.name in self.lists]
            if group:
                out.update(Matcher(spark, group, strategy=strategy, limits=limits).hits(strings))
        return out

    def _large_hits(self, df: DataFrame, key: list[str], flat: Column,
                    deep: Column | None) -> tuple[DataFrame, dict[str, Column]]:
        """``df`` joined with the names of its oversized lists that hit, per row key."""
        from textgate.operators.large_lists import matching_keys

        large = [s for s in self.specs if s.name not in self.lists]
        parts = []
        for is_deep, strings in ((False, flat), (True, deep if deep is not None else flat)):
            for cs in (False, True):
                names = [s.name for s in large if s.deep == is_deep and s.case_sensitive == cs]
                if names:
                    terms = self.large_terms.where(F.col("list_name").isin(names))
                    parts.append(matching_keys(df, key, strings, terms, case_sensitive=cs))
        hits = reduce(lambda a, b: a.unionByName(b), parts)
        per_key = hits.groupBy(*key).agg(F.collect_set("list_name").alias("_large_hits"))
        joined = df.join(per_key, key, "left")
        found = F.coalesce(F.col("_large_hits"), F.array().cast("array<string>"))
        return joined, {s.name: F.array_contains(found, F.lit(s.name)) for s in large}

    def with_columns(self, spark: SparkSession, df: DataFrame, flat: Column,
                     deep: Column | None = None, route: Column | None = None,
                     strategy: str = "auto",
                     key: list[str] | None = None) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
        """``df`` with each plugin's scope and hit computed once into columns, and references to
        them. Walks and reports then reuse these columns instead of re-evaluating a match
        inside every branch that mentions it. ``key`` identifies rows for oversized lists."""
        scope = self.scopes(route)
        hit = self.hits(spark, flat, deep, strategy)
        if any(s.name not in self.lists for s in self.specs):
            if not key:
                raise ValueError("lists over the broadcast bound need a row key")
            df, large = self._large_hits(df, key, flat, deep)
            hit.update(large)
        cols, scope_refs, hit_refs = {}, {}, {}
        for i, s in enumerate(self.specs):
            cols[f"_scope{i}"], cols[f"_hit{i}"] = scope[s.name], hit[s.name]
            scope_refs[s.name], hit_refs[s.name] = F.col(f"_scope{i}"), F.col(f"_hit{i}")
        return (df.withColumns(cols) if cols else df), scope_refs, hit_refs

    def first_fields(self, spark: SparkSession, df: DataFrame, key: str, args: str = "args",
                     route: Column | None = None) -> DataFrame:
        """(``key``, fields) per row of ``df``: for each plugin in scope its name and the first key of the map ``args``, in
        stored order, whose value hits its list (null when none does)."""
        from textgate.functions.match import first_hits
        from textgate.operators.large_lists import matching_keys

        values = F.coalesce(F.map_values(args), F.array().cast("array<string>"))
        limits = self.limits or BroadcastLimits()
        first = first_hits(Matcher(spark, list(self.lists.values()), limits=limits), values)
        large = [s for s in self.specs if s.name not in self.lists]
        if large:
            places = df.select(key, F.posexplode(values).alias("at", "value"))
            found = reduce(DataFrame.unionByName, [
                matching_keys(places, [key, "at"], F.array("value"), self.large_terms.where(F.col("list_name").isin(
                    [s.name for s in large if s.case_sensitive == cs])), cs) for cs in (False, True)])
            per_key = (found.groupBy(key, "list_name").agg((F.min("at") + 1).alias("at"))
                       .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("list_name", "at"))).alias("_large_hits")))
            df = df.join(per_key, key, "left")
            first |= {s.name: F.coalesce(F.try_element_at("_large_hits", F.lit(s.name)), F.lit(0)) for s in large}
        scope = self.scopes(route)
        keys = F.map_keys(args)
        fields = F.array(*[
            F.when(scope[s.name], F.struct(F.lit(s.name).alias("list_name"), F.get(keys, first[s.name] - 1)
                                           .alias("first_blocked_field"))) for s in self.specs])
        return df.select(key, F.filter(fields, lambda x: x.isNotNull()).alias("fields"))

    def temp_columns(self) -> list[str]:
        cols = [c for i in range(len(self.specs)) for c in (f"_scope{i}", f"_hit{i}")]
        return cols + (["_large_hits"] if self.large_terms is not None else [])


def walk(specs: list[PluginSpec], scope: dict[str, Column],
         hit: dict[str, Column]) -> tuple[Column, Column]:
    """(blocked_by, permissive_hits) of a walk in ``specs`` order that stops at the first
    in-scope non-permissive hit and records in-scope permissive hits before it."""
    enforce_hits: list[Column] = []
    blocked_terms: list[Column] = []
    permissive: list[Column] = []
    for s in specs:
        h = scope[s.name] & hit[s.name]
        if s.permissive:
            permissive.append(F.when(h & ~_any(enforce_hits), F.lit(s.name)))
        else:
            blocked_terms.append(F.when(h, F.lit(s.name)))
            enforce_hits.append(h)
    blocked_by = F.coalesce(*blocked_terms, F.lit(None).cast("string")) if blocked_terms \
        else F.lit(None).cast("string")
    perm = (F.filter(F.array(*permissive), lambda x: x.isNotNull()) if permissive
            else F.array().cast("array<string>"))
    return blocked_by, perm


def scoped_hits(specs: list[PluginSpec], scope: dict[str, Column],
                hit: dict[str, Column]) -> Column:
    """``array<struct<list_name, hit>>`` of the in-scope plugins, in walk order."""
    if not specs:
        return F.array().cast("array<struct<list_name:string,hit:boolean>>")
    items = F.array(*[
        F.struct(F.lit(s.name).alias("list_name"), hit[s.name].alias("hit"),
                 scope[s.name].alias("in_scope"))
        for s in specs
    ])
    return F.transform(F.filter(items, lambda x: x["in_scope"]),
                       lambda x: F.struct(x["list_name"].alias("list_name"),
                                          x["hit"].alias("hit")))


def mode_hits(specs: list[PluginSpec], scope: dict[str, Column],
              hit: dict[str, Column]) -> tuple[Column, Column]:
    """(enforce_hits, permissive_hits): names of in-scope plugins that hit, by mode, sorted by
    name, evaluating every plugin with no early stop. Disabled plugins are never evaluated."""
    def names(group: list[PluginSpec]) -> Column:
        if not group:
            return F.array().cast("array<string>")
        arr = F.array(*[F.when(scope[s.name] & hit[s.name], F.lit(s.name)) for s in group])
        return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))

    live = [s for s in specs if not s.disabled]
    return (names([s for s in live if not s.permissive]),
            names([s for s in live if s.permissive]))

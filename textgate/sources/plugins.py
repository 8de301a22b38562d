"""Gateway plugin entries and route bindings: validated terms tables and compiled lists.

A plugin entry carries a raw word list. Its ``kind`` decides the match rule:

* kinds ending ``ExactGuard`` compare exact case and scan top-level fields only;
* kinds ending ``FoldFlatGuard`` ignore case and scan top-level fields only;
* every other kind ignores case and scans strings at any depth.

Words are normalised in Spark (``lower`` for lists that ignore case; nothing is trimmed or
normalised), deduplicated per plugin keeping the first position, and a list holding a null or
empty word is refused as a whole. Plugin metadata and route bindings are configuration: they are
collected to the driver only after their size is checked.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.match import BroadcastLimits, WordList
from textgate.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

EXACT_SUFFIX = "ExactGuard"
FLAT_SUFFIX = "FoldFlatGuard"
PROMPT_HOOK = "prompt_pre_fetch"
TOOL_HOOK = "tool_pre_invoke"
DEFAULT_PRIORITY = 100
MAX_CONFIG_ROWS = 100_000


def case_sensitive_kind(kind: Column) -> Column:
    return F.coalesce(kind.endswith(EXACT_SUFFIX), F.lit(False))


def deep_kind(kind: Column) -> Column:
    return ~F.coalesce(kind.endswith(EXACT_SUFFIX) | kind.endswith(FLAT_SUFFIX), F.lit(False))


def read_plugins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "guard_plugins")


def read_routes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "guard_routes")


def _words(plugins: DataFrame) -> DataFrame:
    """One row per plugin and raw word position, nulls included."""
    return plugins.select(
        F.col("name").alias("list_name"),
        case_sensitive_kind(F.col("kind")).alias("case_sensitive"),
        deep_kind(F.col("kind")).alias("deep"),
        F.posexplode(F.col("config.words")).alias("term_pos", "word"),
    )


def _normalised(word: Column, case_sensitive: Column) -> Column:
    return F.when(case_sensitive, word).otherwise(F.lower(word))


def terms_validation_report(plugins: DataFrame) -> DataFrame:
    """Per plugin: raw, null, empty and distinct normalised terms, and whether it can load."""
    words = _words(plugins)
    term = _normalised(F.col("word"), F.col("case_sensitive"))
    per_list = words.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("raw_terms"),
        F.count_if(F.col("word").isNull()).alias("null_terms"),
        F.count_if(F.col("word") == "").alias("empty_terms"),
        F.count_distinct(F.when(F.col("word") != "", term)).alias("distinct_terms"),
    )
    return (plugins.select(F.col("name").alias("list_name"), "kind")
            .join(per_list, "list_name", "left")
            .select(
                "list_name", "kind",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("raw_terms", "null_terms", "empty_terms", "distinct_terms")],
            )
            .withColumn("valid", (F.col("null_terms") == 0) & (F.col("empty_terms") == 0)))


def invalid_plugins(plugins: DataFrame) -> DataFrame:
    """Plugins refused because their words hold a null or empty term, with the reason."""
    bad = F.exists(F.coalesce(F.col("config.words"), F.array().cast("array<string>")),
                   lambda w: w.isNull() | (w == ""))
    return plugins.where(bad).select(
        F.col("name").alias("list_name"),
        F.lit("Invalid patterns: the word list holds a null or empty term").alias("reason"),
    )


def plugin_terms(plugins: DataFrame, case_sensitive: bool | None = None) -> DataFrame:
    """Validated terms table: one row per valid plugin and distinct normalised term.

    Columns: list_name, term_pos (first raw position normalising to the term), term,
    case_sensitive, deep. Refused plugins yield no rows (see ``invalid_plugins``). By default
    each list follows its kind's case rule; ``case_sensitive`` overrides it for every list.
    """
    refused = invalid_plugins(plugins).select("list_name")
    words = _words(plugins).join(refused, "list_name", "left_anti")
    if case_sensitive is not None:
        words = words.withColumn("case_sensitive", F.lit(case_sensitive))
    return (words
            .withColumn("term", _normalised(F.col("word"), F.col("case_sensitive")))
            .groupBy("list_name", "term")
            .agg(F.min("term_pos").cast("int").alias("term_pos"),
                 F.first("case_sensitive").alias("case_sensitive"),
                 F.first("deep").alias("deep"))
            .select("list_name", "term_pos", "term", "case_sensitive", "deep"))


@dataclass(frozen=True)
class Condition:
    prompts: tuple[str, ...]
    server_ids: tuple[str, ...]
    tenant_ids: tuple[str, ...]


@dataclass(frozen=True)
class PluginSpec:
    """Everything about a plugin but its words, which stay in the terms table."""

    name: str
    kind: str
    mode: str
    priority: int
    hooks: tuple[str, ...]
    conditions: tuple[Condition, ...]
    case_sensitive: bool
    deep: bool
    valid: bool

    @property
    def permissive(self) -> bool:
        return self.mode == "permissive"

    @property
    def disabled(self) -> bool:
        return self.mode == "disabled"


def _bounded_collect(df: DataFrame, what: str, limit: int = MAX_CONFIG_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is configuration, not data")
    return rows


def _first_seen(words) -> tuple[str, ...]:
    seen: dict[str, None] = {}
    for w in words:
        seen.setdefault(w, None)
    return tuple(seen)


@dataclass
class PluginConfig:
    """Plugin entries on the driver: metadata of every plugin and the normalised words of the
    loadable lists within the broadcast bound, read in one pass over the plugin table.

    Words are lowercased by Spark (the same ``lower`` that is applied to the text) before they
    are collected, and only for lists whose size is within the bound; larger lists are named in
    ``large`` and stay in the terms table.
    """

    specs: list[PluginSpec]
    raw_words: dict[str, tuple[str, ...]]
    lower_words: dict[str, tuple[str, ...]]
    large: set[str]
    limits: BroadcastLimits = field(default_factory=BroadcastLimits)

    @staticmethod
    def load(plugins: DataFrame, limits: BroadcastLimits | None = None) -> "PluginConfig":
        limits = limits or BroadcastLimits()
        words = F.coalesce(F.col("config.words"), F.array().cast("array<string>"))
        n_terms = F.size(words)
        n_chars = F.aggregate(words, F.lit(0).cast("bigint"),
                              lambda acc, w: acc + F.coalesce(F.length(w), F.lit(0)))
        valid = ~F.exists(words, lambda w: w.isNull() | (w == ""))
        admitted = valid & (n_terms <= limits.max_terms) & (n_chars <= limits.max_chars)
        meta = plugins.select(
            "name", "kind", "mode", "priority", "hooks", "conditions",
            case_sensitive_kind(F.col("kind")).alias("cs"),
            deep_kind(F.col("kind")).alias("deep"),
            valid.alias("valid"),
            F.when(admitted, words).alias("words"),
            F.when(admitted, F.transform(words, lambda w: F.lower(w))).alias("lower_words"),
        )
        specs, raw, low, large = [], {}, {}, set()
        for r in _bounded_collect(meta, "guard_plugins"):
            conds = tuple(
                Condition(tuple(c["prompts"] or ()), tuple(c["server_ids"] or ()),
                          tuple(c["tenant_ids"] or ()))
                for c in (r["conditions"] or ()) if c is not None
            )
            prio = DEFAULT_PRIORITY if r["priority"] is None else int(r["priority"])
            specs.append(PluginSpec(r["name"], r["kind"], r["mode"], prio,
                                    tuple(r["hooks"] or ()), conds, bool(r["cs"]),
                                    bool(r["deep"]), bool(r["valid"])))
            if r["valid"] and r["words"] is None:
                large.add(r["name"])
            elif r["valid"]:
                raw[r["name"]] = _first_seen(r["words"])
                low[r["name"]] = _first_seen(r["lower_words"])
        specs.sort(key=lambda s: (s.priority, s.name))
        for s in specs:
            if not s.valid:
                log.warning("plugin %s refused: its word list holds a null or empty term", s.name)
        return PluginConfig(specs, raw, low, large, limits)

    def spec(self, name: str) -> PluginSpec:
        for s in self.specs:
            if s.name == name:
                return s
        raise KeyError(f"no plugin named {name!r}")

    def fitting(self, names: list[str]) -> dict[str, WordList]:
        """The lists of ``names`` that are within the broadcast bound together, smallest first: each case mode has one
        automaton for all its lists. The others have to be matched with the distributed join."""
        lists = sorted((self.word_list(n) for n in names if n not in self.large), key=lambda x: (len(x.terms), x.name))
        pools, fit = {False: set(), True: set()}, {}
        for words in lists:
            pool = pools[words.case_sensitive] | set(words.terms)
            if self.limits.admits(len(pool), sum(map(len, pool))):
                pools[words.case_sensitive] = pool
                fit[words.name] = words
        return fit

    def word_list(self, name: str, case_sensitive: bool | None = None) -> WordList:
        """The normalised list of plugin ``name``; the kind's case rule unless overridden."""
        from textgate.functions.match import InvalidTermsError

        s = self.spec(name)
        if not s.valid:
            raise InvalidTermsError(f"Invalid patterns: list {name!r} holds a null or empty term")
        if name in self.large:
            raise ValueError(f"list {name!r} exceeds the broadcast bound; use the distributed join")
        cs = s.case_sensitive if case_sensitive is None else case_sensitive
        terms = self.raw_words[name] if cs else self.lower_words[name]
        return WordList(name, terms, cs, s.deep)


_CONFIG_CACHE: dict[tuple, object] = {}


def _stamp(spark: SparkSession, path: str) -> tuple:
    """Modification time, size and file count of a table file or folder (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (fs.getFileStatus(hpath).getModificationTime(), summary.getLength(),
            summary.getFileCount())


def _cached(spark: SparkSession, base: str, table: str, extra, load):
    """``load()``, memoised per application, table path and table stamp: a changed table is
    read again, an unchanged one is not."""
    path = table_path(base, table)
    key = (spark.sparkContext.applicationId, path, _stamp(spark, path), extra)
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = load()
    return _CONFIG_CACHE[key]


def plugin_config(spark: SparkSession, base: str,
                  limits: BroadcastLimits | None = None) -> PluginConfig:
    """The plugin configuration of ``base``, read once per version of the plugin table."""
    limits = limits or BroadcastLimits()
    return _cached(spark, base, "guard_plugins", limits,
                   lambda: PluginConfig.load(read_plugins(spark, base), limits))


def routes_config(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """path -> listed plugin names of ``base``, read once per version of the routes table."""
    return _cached(spark, base, "guard_routes", None,
                   lambda: route_bindings(read_routes(spark, base)))


def plugin_specs(plugins: DataFrame) -> list[PluginSpec]:
    """Plugin metadata on the driver; ordered by priority (null as 100), then name."""
    return PluginConfig.load(plugins).specs


def active_specs(specs: list[PluginSpec], hook: str) -> list[PluginSpec]:
    """Plugins bound to ``hook``, not disabled and with a loadable list, in walk order."""
    return [s for s in specs if hook in s.hooks and not s.disabled and s.valid]


def route_bindings(routes: DataFrame) -> dict[str, list[str]]:
    """path -> plugin names listed on it, in listed order (repeats kept)."""
    return {r["path"]: list(r["plugins"] or ())
            for r in _bounded_collect(routes.select("path", "plugins"), "guard_routes")}


def plugin_paths(bindings: dict[str, list[str]]) -> dict[str, set[str]]:
    """plugin name -> paths that list it."""
    out: dict[str, set[str]] = {}
    for path, names in bindings.items():
        for n in names:
            out.setdefault(n, set()).add(path)
    return out


def load_list(spark: SparkSession, base: str, name: str, case_sensitive: bool | None = None,
              limits: BroadcastLimits | None = None) -> WordList:
    """The word list of plugin ``name``, validated and normalised.

    By default the plugin's kind sets the case rule; ``case_sensitive=True`` keeps the words as
    given and ``False`` lowercases them, whatever the kind. Raises ``InvalidTermsError`` when the
    list holds a null or empty term, ``KeyError`` when no plugin has that name.
    """
    return plugin_config(spark, base, limits).word_list(name, case_sensitive)

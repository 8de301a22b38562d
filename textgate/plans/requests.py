"""Jobs over the prompt requests the gateway received, screened against one plugin's list.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the gateway tables.
Re-delivered requests repeat the whole row, so per-request results are computed on the
delivered rows first (a map-only projection) and only the small result columns are then reduced
to one row per ``request_id``; the wide ``args`` map is never shuffled for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.match import BroadcastLimits, Matcher
from textgate.functions.verdict import VIOLATION_CODE, verdict_columns
from textgate.operators.delivery import late_arrivals, per_request, redeliveries
from textgate.operators.large_lists import flag_by_join
from textgate.operators.merge import merge_verdicts, read_verdicts
from textgate.operators.screen import (
    first_blocked_arg,
    rejected,
    request_strings,
    request_text,
    screen,
)
from textgate.session import fresh_dir
from textgate.sources.gated import read_gated, write_gated
from textgate.sources.plugins import load_list, plugin_config, plugin_terms, read_plugins
from textgate.sources.tables import read_table

CORE = "wordlist_core"
LEGAL = "wordlist_legal"
BULK = "wordlist_bulk"
FRAUD = "wordlist_fraud"
UNICODE = "wordlist_unicode"


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prompt_requests")


def list_matcher(spark: SparkSession, base: str, name: str,
                 case_sensitive: bool = False, strategy: str = "auto") -> Matcher:
    return Matcher(spark, [load_list(spark, base, name, case_sensitive)], strategy=strategy)


def flag_text(spark: SparkSession, base: str, case_sensitive: bool = False) -> DataFrame:
    """Per distinct request: does the value under the ``text`` key hold a term of the legal list?

    Both sides are lowercased unless ``case_sensitive``; other keys never count.
    """
    m = list_matcher(spark, base, LEGAL, case_sensitive=case_sensitive)
    flagged = requests(spark, base).select("request_id", m.hit(request_text("text")).alias("blocked"))
    return per_request(flagged, "request_id", {"blocked": F.max})


def flag_text_case_sensitive(spark: SparkSession, base: str) -> DataFrame:
    """As ``flag_text`` but comparing code point for code point, with the words as given."""
    return flag_text(spark, base, case_sensitive=True)


def first_blocked_field(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct request: the first ``args`` key, in sent order, whose value hits the core list."""
    m = list_matcher(spark, base, CORE)
    firsts = requests(spark, base).select(
        "request_id", first_blocked_arg(m).alias("first_blocked_field"))
    return per_request(firsts, "request_id", {"first_blocked_field": F.min})


def first_blocked_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per argument key: distinct requests whose first blocked argument is that key."""
    firsts = first_blocked_field(spark, base).where(F.col("first_blocked_field").isNotNull())
    return (firsts.groupBy(F.col("first_blocked_field").alias("field"))
            .agg(F.count(F.lit(1)).alias("requests")))


def screened_requests(spark: SparkSession, base: str, strategy: str = "auto") -> DataFrame:
    """Every delivered request with its verdict against the core list, columns unchanged."""
    m = list_matcher(spark, base, CORE, strategy=strategy)
    return screen(requests(spark, base), request_strings(), m)


def screen_prompt_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Screen every delivery against the core list and write accepted and rejected rows to
    separate outputs with the payload intact; returns the written rows."""
    screened = screened_requests(spark, base)
    out = out or fresh_dir(spark, "screen_prompt_requests")
    write_gated(screened, out)
    return read_gated(spark, out, screened.schema)


def rejected_prompt_requests(spark: SparkSession, base: str) -> DataFrame:
    """Only the deliveries the core list rejects, every column unchanged (the accepted ones are
    ``accepted(screened_requests(...))``; together the two partition the input)."""
    return rejected(screened_requests(spark, base))


def screen_exact_case_fields(spark: SparkSession, base: str) -> DataFrame:
    """Exact-case screen of every top-level argument with the legal list taken as given,
    reporting the first blocked key as the exact-case plugin kind does."""
    m = list_matcher(spark, base, LEGAL, case_sensitive=True)
    firsts = requests(spark, base).select("request_id", first_blocked_arg(m).alias("first_blocked_field"))
    one = per_request(firsts, "request_id", {"first_blocked_field": F.min})
    blocked = F.col("first_blocked_field").isNotNull()
    return one.select(
        "request_id",
        blocked.alias("blocked"),
        "first_blocked_field",
        (~blocked).alias("continue_processing"),
        F.when(blocked, F.lit(VIOLATION_CODE)).alias("code"),
    )


def flag_list(spark: SparkSession, base: str, df: DataFrame, key: list[str], strings: Column,
              name: str, strategy: str = "auto",
              limits: BroadcastLimits | None = None) -> DataFrame:
    """``df`` with ``blocked``: does some string hit plugin ``name``'s list, ignoring case?

    A list within the broadcast bound is matched in the scan (native expressions or the
    automaton); a larger one stays a DataFrame and is matched with the distributed join, which
    needs ``key`` to tell rows apart."""
    config = plugin_config(spark, base, limits)
    if name in config.large:
        plugins = read_plugins(spark, base).where(F.col("name") == name)
        return flag_by_join(df, key, strings, plugin_terms(plugins, case_sensitive=False))
    m = Matcher(spark, [config.word_list(name, case_sensitive=False)], strategy=strategy, limits=limits or BroadcastLimits())
    return df.withColumn("blocked", m.hit(strings))


def flag_large_list(spark: SparkSession, base: str, strategy: str = "auto",
                    limits: BroadcastLimits | None = None) -> DataFrame:
    """Screen every request against the bulk list (thousands of terms), reading each value once."""
    rows = requests(spark, base).select("request_id", "args")
    flagged = flag_list(spark, base, rows, ["request_id"], request_strings(), BULK, strategy, limits)
    return per_request(flagged.select("request_id", "blocked"), "request_id", {"blocked": F.max})


def retro_screen_added_terms(spark: SparkSession, base: str) -> DataFrame:
    """What adding the fraud terms to the core list would have changed: past requests that the core
    list accepts and an added term hits, with the first such argument and the number of tool calls
    made under the request."""
    old, added = list_matcher(spark, base, CORE), list_matcher(spark, base, FRAUD)
    rows = requests(spark, base).select(
        "request_id", "received_at", "tenant_id", old.hit(request_strings()).alias("rejected_before"),
        first_blocked_arg(added).alias("first_blocked_field"))
    changed = (rows.where(~F.col("rejected_before") & F.col("first_blocked_field").isNotNull())
               .drop("rejected_before").dropDuplicates(["request_id"]))
    calls = (read_table(spark, base, "tool_invocations").where(F.col("request_id").isNotNull())
             .groupBy("request_id").agg(F.count(F.lit(1)).alias("tool_calls")))
    return changed.join(calls, "request_id", "left").withColumn(
        "tool_calls", F.coalesce("tool_calls", F.lit(0).cast("bigint")))


def case_mode_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose verdict under the non-ASCII list differs between exact and ignored case."""
    exact = list_matcher(spark, base, UNICODE, case_sensitive=True)
    fold = list_matcher(spark, base, UNICODE, case_sensitive=False)
    strings = request_strings()
    both = requests(spark, base).select(
        "request_id", exact.hit(strings).alias("exact_hit"), fold.hit(strings).alias("fold_hit"))
    one = per_request(both, "request_id", {"exact_hit": F.max, "fold_hit": F.max})
    return one.where(F.col("exact_hit") != F.col("fold_hit"))


def late_arrival_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of receipt: deliveries, those over an hour late, late rejections, max delay."""
    m = list_matcher(spark, base, CORE)
    rows = requests(spark, base).select(
        "received_at", "ingested_at", m.hit(request_strings()).alias("rejected"))
    return late_arrivals(rows)


def redelivery_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of receipt: deliveries, distinct requests and requests delivered twice or more."""
    return redeliveries(requests(spark, base))


def request_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered row: request_id, received_at, ingested_at, prompt_id, tenant_id and the
    verdict against the core list (continue_processing, code)."""
    m = list_matcher(spark, base, CORE)
    blocked = m.hit(request_strings())
    v = verdict_columns(blocked)
    return requests(spark, base).select(
        "request_id", "received_at", "ingested_at", "prompt_id", "tenant_id",
        v["continue_processing"].alias("continue_processing"),
        F.when(blocked, F.lit(VIOLATION_CODE)).alias("code"),
    )


def merge_request_verdicts(spark: SparkSession, base: str, run_dir: str | None = None,
                           batch_days: int = 7) -> DataFrame:
    """Screen every delivery against the core list and upsert the verdicts into a verdict table
    keyed by request, one batch per ``batch_days`` of ingest time, in arrival order (as a
    periodic ingest job would). Returns the final table: one row per request.

    The screened deliveries are written once, partitioned by batch, so each merge reads only its
    own batch; each merge rewrites only the receipt days its batch touches.
    """
    root = run_dir or fresh_dir(spark, "merge_request_verdicts")
    width = batch_days * 86_400_000_000
    screened = request_verdicts(spark, base).withColumn(
        "batch", F.floor(F.unix_micros(F.col("ingested_at")) / F.lit(width)))
    screened.write.partitionBy("batch").parquet(f"{root}/screened")
    deliveries = spark.read.parquet(f"{root}/screened")
    batches = sorted(r["batch"] for r in deliveries.select("batch").distinct().collect())
    table = f"{root}/verdicts"
    for b in batches:
        merge_verdicts(spark, table, deliveries.where(F.col("batch") == b).drop("batch"),
                       f"{root}/staging/{b}")
    return read_verdicts(spark, table)

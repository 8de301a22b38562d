"""One screen over all traffic: requests, tool calls and raw payloads gathered in one log.

The log has one VARIANT column for the bodies, whatever their shape, so one list is applied by one rule to all of them and a
new source only has to be added to the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.json import json_invalid
from textgate.functions.strings import variant_strings
from textgate.functions.verdict import ACCEPTED, INVALID, REJECTED
from textgate.plans.requests import CORE, list_matcher
from textgate.session import fresh_dir
from textgate.sources.gated import read_gated, write_gated
from textgate.sources.tables import read_table


def traffic_log(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered record as source_table, record_id, body (VARIANT) and invalid_text, the original of what is no
    valid JSON (its body is null)."""
    def part(table: str, key: str, body, invalid_text=None) -> DataFrame:
        text = F.lit(None).cast("string") if invalid_text is None else invalid_text
        return read_table(spark, base, table).select(
            F.lit(table).alias("source_table"), F.col(key).alias("record_id"), body.alias("body"), text.alias("invalid_text"))

    payload = F.col("payload")
    invalid = json_invalid(payload)
    return (part("prompt_requests", "request_id", F.to_variant_object("args"))
            .unionByName(part("tool_invocations", "invocation_id", F.to_variant_object("arguments")))
            .unionByName(part("payload_log", "log_id", F.when(~invalid, F.try_parse_json(payload)), F.when(invalid, payload))))


def screen_traffic_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Screen every record of the log, at any depth of its body, against the core list: one row per table and id.

    Accepted, rejected and invalid records are written apart with their bodies, invalid ones with their original text."""
    m = list_matcher(spark, base, CORE)
    log = traffic_log(spark, base).withColumn("strings", variant_strings(F.col("body")))
    decision = (F.when(F.col("invalid_text").isNotNull(), INVALID)
                .when(m.hit(F.coalesce("strings", F.array().cast("array<string>"))), REJECTED).otherwise(ACCEPTED))
    screened = log.withColumn("decision", decision).drop("strings")
    out = out or fresh_dir(spark, "screen_traffic_log")
    write_gated(screened, out)
    return (read_gated(spark, out, screened.schema).select("source_table", "record_id", "decision")
            .dropDuplicates(["source_table", "record_id"]))

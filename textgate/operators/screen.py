"""Screening of rows against word lists: flags, verdicts, first blocked field and gated output.

Each payload shape has one function giving the strings a screen tests:

* prompt requests: the values of the ``args`` map in stored order (keys are never scanned);
* tool calls: the strings of ``arguments``, only the top-level ones for flat screens or every
  string at any depth (struct fields, map values, array elements) for deep screens;
* raw JSON payloads: the decoded string values inside the top-level member ``args``.

Screening is one projection per row: no explode, join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.json import args_members, args_strings, json_invalid, value_strings
from textgate.functions.match import Matcher
from textgate.functions.strings import empty_strings, string_leaves
from textgate.functions.verdict import (
    ACCEPTED,
    INVALID,
    INVALID_PAYLOAD_CODE,
    REJECTED,
    VIOLATION_CODE,
    verdict_columns,
)
from textgate.sources.tables import TOOL_ARGUMENTS


def request_strings(args: str = "args") -> Column:
    """Values of a ``map<string,string>`` column in stored order; empty for a null map."""
    return F.coalesce(F.map_values(F.col(args)), empty_strings())


def request_text(key: str = "text", args: str = "args") -> Column:
    """The single value stored under ``key`` (null when the map is null or lacks the key)."""
    return F.array(F.try_element_at(F.col(args), F.lit(key)))


def tool_strings(deep: bool = True, arguments: str = "arguments") -> Column:
    """Strings of a tool call's arguments: every string when ``deep``, else top-level ones."""
    return string_leaves(F.col(arguments), TOOL_ARGUMENTS, deep=deep)


def flag(df: DataFrame, strings: Column, matcher: Matcher, name: str = "blocked") -> DataFrame:
    """Add a never-null boolean column: does some string hit some list of ``matcher``?"""
    return df.withColumn(name, matcher.hit(strings))


def screen(df: DataFrame, strings: Column, matcher: Matcher) -> DataFrame:
    """Keep every input column unchanged and add continue_processing, violation, decision."""
    blocked = F.col("_blocked")
    out = df.withColumn("_blocked", matcher.hit(strings))
    return out.withColumns(verdict_columns(blocked)).drop("_blocked")


def accepted(screened: DataFrame) -> DataFrame:
    """Rows a screen let through. Together with ``rejected`` this partitions the input."""
    return screened.where(F.col("decision") == ACCEPTED)


def rejected(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("decision") == REJECTED)


def first_blocked_key(keys: Column, values: Column, matcher: Matcher) -> Column:
    """Key of the first entry whose value hits the single list of ``matcher``, else null."""
    idx = matcher.first_hit(values)
    return F.when(idx > 0, F.element_at(keys, F.greatest(idx, F.lit(1))))


def first_blocked_arg(matcher: Matcher, args: str = "args") -> Column:
    """First key of the ``args`` map, in stored order, whose value hits the list."""
    m = F.col(args)
    return first_blocked_key(F.coalesce(F.map_keys(m), empty_strings()), request_strings(args),
                             matcher)


def with_payload_verdict(df: DataFrame, matcher: Matcher, payload: str = "payload",
                         whole: bool = False) -> DataFrame:
    """``df`` with decision ('accepted', 'rejected', 'invalid'), continue_processing and code.

    The strings inside the top-level member ``args`` are tested, or all strings when ``whole``.

    Validity and the match are computed once per row into columns that the verdict columns
    then reuse, and strings are extracted only from payloads known to be valid."""
    p = F.col(payload)
    staged = df.withColumn("_invalid", json_invalid(p))
    strings = F.when(~F.col("_invalid") & p.isNotNull(), value_strings(p) if whole else args_strings(p, checked=False))
    staged = staged.withColumn(
        "_blocked", F.coalesce(matcher.hit(F.coalesce(strings, empty_strings())), F.lit(False)))
    invalid, blocked = F.col("_invalid"), F.col("_blocked")
    decision = (F.when(invalid, F.lit(INVALID)).when(blocked, F.lit(REJECTED))
                .otherwise(F.lit(ACCEPTED)))
    code = F.when(invalid, F.lit(INVALID_PAYLOAD_CODE)).when(blocked, F.lit(VIOLATION_CODE))
    return (staged.withColumns({"decision": decision, "code": code})
            .withColumn("continue_processing", F.col("decision") == ACCEPTED)
            .select(*df.columns, "decision", "continue_processing", "code"))


def payload_flat(payload: Column, matcher: Matcher) -> dict[str, Column]:
    """invalid, blocked (top-level string members of args only) and the first blocked key."""
    invalid = json_invalid(payload)
    members = F.coalesce(args_members(payload),
                         F.array().cast("array<struct<key:string,value:string>>"))
    keys = F.transform(members, lambda m: m["key"])
    values = F.transform(members, lambda m: m["value"])
    first = first_blocked_key(keys, values, matcher)
    return {
        "invalid": invalid,
        "blocked": F.when(~invalid, first.isNotNull()),
        "first_blocked_key": F.when(~invalid, first),
    }

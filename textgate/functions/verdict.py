"""The verdict a screen attaches to each row, batch or stream alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the violation reported for a blocked prompt, as the gateway reports them.
VIOLATION_REASON = "Prompt not allowed"
VIOLATION_DESCRIPTION = "A deny word was found in the prompt"
VIOLATION_CODE = "deny"
# Code for a payload refused because it is not valid JSON.
INVALID_PAYLOAD_CODE = "invalid_payload"

ACCEPTED = "accepted"
REJECTED = "rejected"
INVALID = "invalid"

VIOLATION_TYPE = "struct<reason:string,description:string,code:string,details:map<string,string>>"


def violation(blocked: Column) -> Column:
    """The violation struct for a blocked row, null for a clean one."""
    v = F.struct(
        F.lit(VIOLATION_REASON).alias("reason"),
        F.lit(VIOLATION_DESCRIPTION).alias("description"),
        F.lit(VIOLATION_CODE).alias("code"),
        F.create_map().cast("map<string,string>").alias("details"),
    )
    return F.when(blocked, v).cast(VIOLATION_TYPE)


def decision(blocked: Column) -> Column:
    return F.when(blocked, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED))


def verdict_columns(blocked: Column) -> dict[str, Column]:
    """``continue_processing``, ``violation`` and ``decision`` for a never-null ``blocked``."""
    return {
        "continue_processing": ~blocked,
        "violation": violation(blocked),
        "decision": decision(blocked),
    }

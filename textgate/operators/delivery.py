"""Delivery-level reports: one row per request, calendar buckets, late and repeated deliveries.

Calendar buckets are computed from the instant itself (microseconds since the epoch), so a UTC
day or hour does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_SECOND = 1_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_US_PER_HOUR)) * F.lit(_US_PER_HOUR))


def per_request(df: DataFrame, key: str, aggs: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per ``key``: the listed columns reduced with their aggregate.

    Re-deliveries repeat the whole row, so any order-insensitive aggregate returns the shared
    value. The reduction is partial per map task, so a hot key never gathers its rows in one task.
    """
    return df.groupBy(key).agg(*[fn(F.col(c)).alias(c) for c, fn in aggs.items()])


def late_arrivals(rows: DataFrame, late_after_us: int = _US_PER_HOUR) -> DataFrame:
    """Per UTC day of receipt: deliveries, late ones (delay above ``late_after_us``), late
    rejected ones and the largest delay in whole seconds.

    ``rows`` has received_at, ingested_at and a boolean ``rejected``.
    """
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("received_at"))
    late = delay > F.lit(late_after_us)
    return (rows.select(utc_day(F.col("received_at")).alias("day"), delay.alias("delay_us"),
                        late.alias("late"), F.col("rejected"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("late")).alias("late"),
                 F.count_if(F.col("late") & F.col("rejected")).alias("late_rejected"),
                 F.floor(F.max("delay_us") / F.lit(_US_PER_SECOND)).cast("bigint")
                 .alias("max_delay_seconds")))


def redeliveries(requests: DataFrame) -> DataFrame:
    """Per UTC day of receipt: deliveries, distinct requests, requests delivered more than once
    and the extra rows. All deliveries of a request share its received_at."""
    per_req = (requests.groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at")))
    return (per_req.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.sum("n").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("n") > 1).alias("redelivered"))
            .withColumn("extra_rows", F.col("deliveries") - F.col("requests")))

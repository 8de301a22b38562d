"""Verdict upserts: idempotent under replays and independent of batch order."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from compare import diff, rows_of
from textgate.operators.merge import merge_verdicts, read_verdicts
from textgate.plans.requests import request_verdicts


def test_any_order_and_replays_give_one_row_per_request(spark, odd, tmp_dir):
    rows = request_verdicts(spark, odd).withColumn("part", F.abs(F.hash("ingested_at")) % 5)
    rows.write.parquet(os.path.join(tmp_dir, "rows"))
    rows = spark.read.parquet(os.path.join(tmp_dir, "rows"))
    parts = list(range(5))
    random.Random(3).shuffle(parts)
    parts = parts + parts[:2]
    table = os.path.join(tmp_dir, "table")
    for i, p in enumerate(parts):
        merge_verdicts(spark, table, rows.where(F.col("part") == p).drop("part"),
                       os.path.join(tmp_dir, f"staging{i}"))
    got = read_verdicts(spark, table)
    want = (rows.groupBy("request_id")
            .agg(F.min("received_at").alias("received_at"), F.min("prompt_id").alias("prompt_id"),
                 F.min("tenant_id").alias("tenant_id"),
                 F.min("continue_processing").alias("continue_processing"),
                 F.max("code").alias("code"), F.min("ingested_at").alias("first_ingested_at")))
    a, b = rows_of(got), rows_of(want)
    assert a == b, diff(a, b)
    assert got.count() == got.select("request_id").distinct().count()

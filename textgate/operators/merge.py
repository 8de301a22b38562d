"""Upsert screening verdicts into a Parquet verdict table keyed by request.

The table is partitioned by the UTC day of receipt. A request keeps its receipt time across
re-deliveries, so its row always lives in the same day partition, and a merge only reads and
rewrites the days its batch touches:

1. the batch is reduced to one row per request (earliest ingest time, verdict);
2. the table's rows of those days are read (partition pruning) and full-outer-joined with it;
3. the merged days are staged, then written over the table with dynamic partition overwrite,
   which replaces exactly those day partitions.

The merge is idempotent and order-independent: identifying fields are taken from either side,
``first_ingested_at`` is the earliest seen, and the batch's verdict replaces the stored one (the
latest screening wins; replaying a batch gives the same row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.operators.delivery import utc_day

VERDICT_COLUMNS = ["request_id", "received_at", "prompt_id", "tenant_id", "continue_processing",
                   "code", "first_ingested_at"]


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def batch_verdicts(rows: DataFrame) -> DataFrame:
    """One row per request of a batch of delivered, screened rows (with ingested_at)."""
    return (rows.groupBy("request_id")
            .agg(F.min("received_at").alias("received_at"), F.min("prompt_id").alias("prompt_id"),
                 F.min("tenant_id").alias("tenant_id"),
                 F.min("continue_processing").alias("continue_processing"),
                 F.max("code").alias("code"),
                 F.min("ingested_at").alias("first_ingested_at"))
            .withColumn("day", utc_day(F.col("received_at"))))


def merge_verdicts(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> None:
    """Merge a batch of screened deliveries into the verdict table at ``table``.

    ``staging`` is a fresh folder for the merged partitions of this merge.
    """
    new = batch_verdicts(batch)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    if not days:
        return
    if _table_exists(spark, table):
        old = spark.read.parquet(table).where(F.col("day").isin(days))
        n, o = new.alias("n"), old.alias("o")
        merged = n.join(o, F.col("n.request_id") == F.col("o.request_id"), "full_outer").select(
            F.coalesce("n.request_id", "o.request_id").alias("request_id"),
            F.coalesce("n.received_at", "o.received_at").alias("received_at"),
            F.coalesce("n.prompt_id", "o.prompt_id").alias("prompt_id"),
            F.coalesce("n.tenant_id", "o.tenant_id").alias("tenant_id"),
            F.when(F.col("n.request_id").isNotNull(), F.col("n.continue_processing"))
            .otherwise(F.col("o.continue_processing")).alias("continue_processing"),
            F.when(F.col("n.request_id").isNotNull(), F.col("n.code"))
            .otherwise(F.col("o.code")).alias("code"),
            F.least("n.first_ingested_at", "o.first_ingested_at").alias("first_ingested_at"),
            F.coalesce("n.day", "o.day").alias("day"),
        )
    else:
        merged = new.select(*VERDICT_COLUMNS, "day")
    merged.write.partitionBy("day").parquet(staging)
    (spark.read.parquet(staging).select(*VERDICT_COLUMNS, "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def read_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """The current verdict table: one row per request."""
    return spark.read.parquet(table).select(*VERDICT_COLUMNS)

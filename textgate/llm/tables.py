"""Intermediate tables: written to the session's shared checkpoint folder, so lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgate.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back; cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

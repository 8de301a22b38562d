"""A stored history of latency: one small summary per run, check file and variant, merged when quantiles are asked for.

A summary holds the exact count and extremes and a KLL sketch. Sketches can be merged in any order and grouping, and the rank
error stays below 1 % of the merged calls (about 0.3 % is usual at the size kept here).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 1000
SUMMARY = "run_id string, config_file string, plugin_name string, calls bigint, min_us double, max_us double, sketch binary"


def summaries(timings: DataFrame) -> DataFrame:
    """One summary per run, check file and variant; calls are combined in every task before anything is shuffled."""
    return timings.groupBy("run_id", "config_file", "plugin_name").agg(
        F.count(F.lit(1)).alias("calls"), F.min("elapsed_us").alias("min_us"), F.max("elapsed_us").alias("max_us"),
        F.kll_sketch_agg_double("elapsed_us", F.lit(SKETCH_SIZE)).alias("sketch"))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries in ``store``; none if nothing was written yet."""
    try:
        return spark.read.schema(SUMMARY).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def add_runs(spark: SparkSession, store: str, timings: DataFrame, runs: list[str] | None = None) -> None:
    """Append the summaries of the runs in ``timings`` that ``store`` doesn't have. With ``runs``, only these are looked at,
    and the filter reaches the scan, so timings of other runs aren't read."""
    wanted = timings if runs is None else timings.where(F.col("run_id").isin(runs))
    known = stored_summaries(spark, store).select("run_id").distinct()
    summaries(wanted.join(known, "run_id", "left_anti")).write.mode("append").parquet(store)


def merged(stored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: runs, calls, exact extremes, and the estimated median and 99th percentile."""
    at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    within = lambda x: F.least("max_us", F.greatest("min_us", x))
    return stored.groupBy(*by).agg(
        F.count_distinct("run_id").alias("runs"), F.sum("calls").alias("calls"), F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"), F.kll_merge_agg_double("sketch").alias("sketch")
    ).select(*by, "runs", "calls", "min_us", "max_us", within(at(0.5)).alias("median_us"), within(at(0.99)).alias("p99_us"))

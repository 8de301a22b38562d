"""Jobs over labelled check files: load, validate, profile and score lists against labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.operators.evaluate import (
    assert_no_mismatches,
    pair_results,
    per_list_counts,
    profile,
    validation,
)
from textgate.session import fresh_dir
from textgate.sources.checks import read_check_configs, refused_lists, samples, terms

log = logging.getLogger(__name__)


def _report_refused(configs: DataFrame, out: str) -> None:
    refused_lists(configs).write.parquet(f"{out}/refused_lists")
    for r in configs.sparkSession.read.parquet(f"{out}/refused_lists").toLocalIterator():
        log.warning("%s list %s (%s) refused: %s", r["config_file"], r["list_index"],
                    r["list_name"], r["reason"])


def load_check_configs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Explode check files into a samples table (returned) and a terms table, both written
    under ``out``, with refused lists reported."""
    configs = read_check_configs(spark, base)
    out = out or fresh_dir(spark, "load_check_configs")
    _report_refused(configs, out)
    terms(configs).write.parquet(f"{out}/terms")
    samples(configs).write.parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


def check_config_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lists that cannot load, missing labels, repeated sample names, empty texts."""
    v = validation(read_check_configs(spark, base))
    for r in v.where(~F.col("valid")).toLocalIterator():
        log.warning("check file %s is invalid: %d of %d lists cannot load, %d empty texts",
                    r["config_file"], r["invalid_lists"], r["lists"], r["empty_texts"])
    return v


def evaluate_check_configs(spark: SparkSession, base: str, check: bool = False,
                           out: str | None = None) -> DataFrame:
    """Score every loadable list of every file against that file's texts. Per-pair results and
    per-list mismatch counts are written under ``out``; with ``check=True`` the job fails
    naming each file and list with a mismatch. Returns the per-pair results."""
    configs = read_check_configs(spark, base)
    out = out or fresh_dir(spark, "evaluate_check_configs")
    _report_refused(configs, out)
    pair_results(configs).write.parquet(f"{out}/pairs")
    per_list_counts(configs).write.parquet(f"{out}/mismatches")
    if check:
        assert_no_mismatches(spark.read.parquet(f"{out}/mismatches"))
    return spark.read.parquet(f"{out}/pairs")


def eval_mismatches(spark: SparkSession, base: str, check: bool = False) -> DataFrame:
    """Per file and loadable list: labelled texts and those whose screening result disagrees."""
    counts = per_list_counts(read_check_configs(spark, base)).select(
        "config_file", "list_index", "list_name", "samples", "mismatches")
    if check:
        assert_no_mismatches(counts)
    return counts


def eval_confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per file and loadable list: true and false positives and negatives against the labels."""
    return per_list_counts(read_check_configs(spark, base)).select(
        "config_file", "list_index", "list_name", "tp", "fp", "fn", "tn")


def corpus_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file: words before deduplication, list-by-text combinations, text length range and
    floored mean length."""
    return profile(read_check_configs(spark, base))

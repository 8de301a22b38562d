"""Check mode: evaluation fails, naming each file and list whose results disagree with labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textgate.operators.evaluate import MismatchError, assert_no_mismatches
from textgate.plans import checks


def test_check_mode_names_every_mismatching_list(spark, odd):
    counts = checks.eval_mismatches(spark, odd)
    bad = counts.where(F.col("mismatches") > 0).collect()
    assert bad
    with pytest.raises(MismatchError) as err:
        checks.evaluate_check_configs(spark, odd, check=True)
    for r in bad:
        assert f"{r['config_file']} list {r['list_index']}" in str(err.value)
    with pytest.raises(MismatchError):
        checks.eval_mismatches(spark, odd, check=True)


def test_without_check_mode_results_are_returned(spark, odd):
    pairs = checks.evaluate_check_configs(spark, odd)
    counts = checks.eval_mismatches(spark, odd)
    assert pairs.count() == counts.agg(F.sum("samples")).first()[0]
    assert pairs.where(~F.col("matches_expected")).count() == counts.agg(F.sum("mismatches")).first()[0]


def test_every_mismatching_list_is_named(spark):
    counts = spark.range(1500).selectExpr("concat('file', id) config_file", "0 list_index", "'words' list_name",
                                          "1L mismatches")
    with pytest.raises(MismatchError) as error:
        assert_no_mismatches(counts)
    assert str(error.value).startswith("1500 list(s)") and "file1499 list 0" in str(error.value)

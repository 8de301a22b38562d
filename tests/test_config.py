"""Plugin configuration: validation, normalisation and reloading when the table changes."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from textgate.functions.match import InvalidTermsError
from textgate.sources.plugins import load_list, plugin_config, read_plugins
from textgate.sources.tables import GUARD_PLUGINS


def _write_plugins(spark, path, words):
    row = ("p", "guards.wordlist.AutomatonGuard", "d", "1", ["prompt_pre_fetch"], [], "enforce", None,
           None, {"words": words})
    spark.createDataFrame([row], GUARD_PLUGINS).write.mode("overwrite").parquet(path)


def test_reload_after_change(spark, tmp_dir):
    path = os.path.join(tmp_dir, "guard_plugins.parquet")
    _write_plugins(spark, path, ["Alpha", "alpha", "  Beta"])
    assert load_list(spark, tmp_dir, "p").terms == ("alpha", "  beta")
    time.sleep(1.1)
    _write_plugins(spark, path, ["Gamma"])
    assert load_list(spark, tmp_dir, "p").terms == ("gamma",)
    assert load_list(spark, tmp_dir, "p", case_sensitive=True).terms == ("Gamma",)


def test_invalid_list_refused(spark, tmp_dir):
    path = os.path.join(tmp_dir, "guard_plugins.parquet")
    _write_plugins(spark, path, ["ok", None])
    with pytest.raises(InvalidTermsError, match="Invalid patterns"):
        load_list(spark, tmp_dir, "p")
    assert not plugin_config(spark, tmp_dir).spec("p").valid


def test_default_priority_and_order(spark, sf0001):
    specs = plugin_config(spark, sf0001).specs
    keys = [(s.priority, s.name) for s in specs]
    assert keys == sorted(keys)
    nulls = read_plugins(spark, sf0001).where(F.col("priority").isNull()).select("name").collect()
    for r in nulls:
        assert plugin_config(spark, sf0001).spec(r["name"]).priority == 100

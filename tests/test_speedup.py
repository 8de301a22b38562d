"""Speedup intervals against draws made text by text."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from model import round2
from textgate.operators import speedup


def ratio(pairs) -> float:
    above, below = (statistics.median(p[i] for p in pairs) for i in (0, 1))
    return above / below if below > 0 else 0.0


def check(row, pairs, draws=3000) -> None:
    rng = random.Random(7)
    drawn = sorted(ratio(rng.choices(pairs, k=len(pairs))) for _ in range(draws))
    assert row["texts"] == len(pairs)
    assert row["speedup"] == pytest.approx(ratio(pairs), abs=1e-9)
    near = 1e-9
    assert drawn[int(0.01 * draws)] - near <= row["lower"] <= drawn[int(0.04 * draws)] + near
    assert drawn[int(0.96 * draws)] - near <= row["upper"] <= drawn[int(0.99 * draws)] + near


def test_large_groups_draw_from_few_rows(spark):
    rng = random.Random(3)
    pairs = [(round(rng.lognormvariate(3, 1), 2), round(rng.lognormvariate(1, 1), 2)) for _ in range(12_000)]
    df = spark.createDataFrame([("a", *p) for p in pairs], "run string, baseline double, figure double")
    assert len(pairs) > (4 / speedup.HALF_WIDTHS[0]) ** 2
    check(speedup.speedup_intervals(df, ["run"]).first(), pairs, 1000)


def test_no_positive_divisor(spark):
    df = spark.createDataFrame([("a", 2.0, 0.0), ("a", 3.0, 0.0)], "run string, baseline double, figure double")
    assert tuple(speedup.speedup_intervals(df, ["run"]).first()) == ("a", 2, 0.0, 0.0, 0.0)
    assert speedup.speedup_intervals(df.limit(0), ["run"]).isEmpty()

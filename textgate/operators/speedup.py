"""How sure a measured speedup is: bootstrap intervals for the ratio of two medians.

The same texts are timed with a baseline and a variant. The speedup is the median of the baseline figures divided by the median
of the variant's. Its interval comes from drawing as many texts at random, with replacement, thousands of times.

A median depends only on the order of the figures, and the medians of all draws lie close to the middle of a large group. So
figures outside a bracket around the middle may be moved to its ends without changing any result. Equal pairs of figures then
count as one row with a weight, which leaves about the square root of a large group's rows to draw from. Draws are split over
tasks, and their seeds depend on the group alone, so the same input gives the same interval.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
#: Tasks per group that share the draws.
BLOCKS = 8
#: Half widths of the bracket, as shares of a group. The middle of a draw of n texts strays by 0.5 / sqrt(n) of the group, and
#: a half width serves groups in which it is at least eight times that.
HALF_WIDTHS = (0.04, 0.012, 0.004, 0.0012)
#: Weights held in memory at a time.
CELLS = 2_000_000


def _clamped(value: str, points: str) -> Column:
    """``value`` moved into the bracket that suits the size of its group; groups too small for one stay as they are."""
    out = F.col(value)
    for i, half in enumerate(HALF_WIDTHS):
        low, high = F.get(points, F.lit(2 * i)), F.get(points, F.lit(2 * i + 1))
        out = F.when(F.col("texts") >= (4 / half) ** 2, F.greatest(low, F.least(high, F.col(value)))).otherwise(out)
    return out


def _medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The median of ``values`` under each row of ``weights``, whose sums are equal."""
    order = np.argsort(values, kind="stable")
    ranked, running = values[order], weights[:, order].cumsum(axis=1)
    n = int(running[0, -1])
    low, high = (ranked[(running < rank).sum(axis=1)] for rank in ((n + 1) // 2, n // 2 + 1))
    return (low + high) / 2


def _ratios(rows: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    above, below = (_medians(rows[c].to_numpy(), weights) for c in ("baseline", "figure"))
    return np.divide(above, below, out=np.zeros(len(above)), where=below > 0)


def _draws(keys: list[str]):
    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["baseline", "figure"])
        weights = rows["weight"].to_numpy()
        n, block = int(weights.sum()), int(key[-1])
        rng = np.random.default_rng([zlib.crc32(repr(key[:-1]).encode()), block])
        left, ratios = DRAWS // BLOCKS, []
        while left:
            size = min(left, max(1, CELLS // len(rows)))
            ratios.append(_ratios(rows, rng.multinomial(n, weights / n, size)))
            left -= size
        out = pd.DataFrame({"drawn": np.concatenate(ratios)})
        return out.assign(**dict(zip(keys, key, strict=False)), texts=n, speedup=_ratios(rows, weights[None, :])[0])

    return draw


def speedup_intervals(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of the string columns ``keys``: texts, speedup, and the ends of its 95 % interval.

    ``pairs`` has one row per text with its figures ``baseline`` and ``figure``, neither null. The speedup is 0 when the
    variant's median is not positive."""
    points = [0.5 + side * half for half in HALF_WIDTHS for side in (-1, 1)]
    middles = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("texts"), F.percentile("baseline", points).alias("_baseline"),
                                       F.percentile("figure", points).alias("_figure"))
    weighted = (pairs.join(middles, keys)
                .select(*keys, _clamped("baseline", "_baseline").alias("baseline"), _clamped("figure", "_figure").alias("figure"))
                .groupBy(*keys, "baseline", "figure").agg(F.count(F.lit(1)).alias("weight")))
    types = ", ".join(f"{k} string" for k in keys)
    drawn = (weighted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
             .groupBy(*keys, "block").applyInPandas(_draws(keys), f"{types}, texts bigint, speedup double, drawn double"))
    return (drawn.groupBy(*keys, "texts", "speedup").agg(F.percentile("drawn", [0.025, 0.975]).alias("ends"))
            .select(*keys, "texts", "speedup", F.col("ends")[0].alias("lower"), F.col("ends")[1].alias("upper")))


# Executors need numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Exact matching against term lists too large to broadcast, as a distributed join.

A broadcast automaton ships the whole list to every executor, which stops working once a list
has tens of millions of terms. Here the list stays a DataFrame. Every term has a key, the hash of
its first ``gram`` characters (of the whole term when it is shorter):

1. The keys of all terms go into a Bloom filter of a bounded size, the only thing broadcast.
2. One pass over each text hashes the window at every position and keeps those the filter admits,
   each with a slice as long as the longest term. Time grows in proportion to the text.
3. The slices are joined with the terms on the key; a hit is a slice that starts with the term.

A false positive of the filter costs a row in the join, never a wrong result. The result is the set
of (row key, list) pairs with a hit: the same pairs the automaton or the native expressions give. Hot
keys on either side are split by AQE's skew join handling.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
#: The filter has at most two to this power bits (16 MB), whatever the length of the list.
FILTER_BITS = 27
_FACTOR = 0x9E3779B97F4A7C15


def _window_hashes(text: str, width: int) -> np.ndarray:
    """A hash of the ``width`` characters at every position of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = max(0, len(codes) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out ^ codes[k: k + n]) * np.uint64(_FACTOR)
        out ^= out >> np.uint64(32)
    return out


def _term_key(gram: int):
    @F.pandas_udf("bigint")
    def key(terms: pd.Series) -> pd.Series:
        hashes = [_window_hashes(t[:gram], min(len(t), gram))[0] for t in terms]
        return pd.Series(np.array(hashes, np.uint64).view(np.int64))

    return key


def _key_filter(keys: DataFrame, n_terms: int) -> np.ndarray:
    """Bloom filter of ``piece`` with two places per key, packed into 64-bit words."""
    bits = min(FILTER_BITS, max(10, (16 * n_terms).bit_length()))
    mask = F.lit((1 << bits) - 1).cast("bigint")
    places = F.array(F.col("piece").bitwiseAND(mask), F.shiftrightunsigned("piece", 32).bitwiseAND(mask))
    words = (keys.select(F.explode(places).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _slices_udf(shipped, widths: list[int], gram: int, longest: int):
    @F.pandas_udf("array<struct<piece: bigint, slice: string>>")
    def slices(texts: pd.Series) -> pd.Series:
        table = shipped.value
        mask = np.uint64(64 * len(table) - 1)

        def admitted(places: np.ndarray) -> np.ndarray:
            return (table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0

        def one(text: str) -> list[dict]:
            found = set()
            for width in widths:
                hashes = _window_hashes(text, width)
                at = np.flatnonzero(admitted(hashes & mask) & admitted((hashes >> np.uint64(32)) & mask))
                size = longest if width == gram else width
                found.update((key, text[p: p + size]) for p, key in
                             zip(at.tolist(), hashes[at].view(np.int64).tolist(), strict=True))
            return [{"piece": key, "slice": piece} for key, piece in found]

        return pd.Series([one(t) for t in texts])

    return slices


def matching_keys(df: DataFrame, key: list[str], strings: Column, terms: DataFrame,
                  case_sensitive: bool = False, gram: int = GRAM, report: str = "list_name") -> DataFrame:
    """Distinct (``key``..., list_name) pairs where some string of the row contains some term
    of that list. ``terms`` has columns list_name and term, already normalised (lowercase when
    the lists ignore case); ``strings`` is an ``array<string>`` of ``df``. With ``report="term"``
    the pairs name the terms themselves."""
    s = (df.select(*key, F.explode(strings).alias("s"))
         .where(F.col("s").isNotNull() & (F.col("s") != "")))
    if not case_sensitive:
        s = s.withColumn("s", F.lower("s"))
    keyed = terms.select(*dict.fromkeys((report, "term")), _term_key(gram)("term").alias("piece"))
    size = terms.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("term")).alias("longest"),
                     F.collect_set(F.least(F.length("term"), F.lit(gram))).alias("widths")).first()
    shipped = df.sparkSession.sparkContext.broadcast(_key_filter(keyed, size["n"]))
    slices = _slices_udf(shipped, sorted(size["widths"]), gram, size["longest"] or 0)
    found = s.select(*key, F.explode(slices("s")).alias("found")).select(*key, "found.*")
    return (found.join(keyed, "piece").where(F.col("slice").startswith(F.col("term")))
            .select(*key, report).distinct())


def flag_by_join(df: DataFrame, key: list[str], strings: Column, terms: DataFrame,
                 case_sensitive: bool = False, name: str = "blocked",
                 gram: int = GRAM) -> DataFrame:
    """``df`` with a never-null boolean column: does some string of the row hit some term?

    ``df`` rows with equal ``key`` must carry equal strings (re-deliveries of one request)."""
    hits = (matching_keys(df, key, strings, terms, case_sensitive, gram)
            .select(*key).distinct().withColumn(name, F.lit(True)))
    return (df.join(hits, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


# As in the matching module: executors need numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of five-word shingles, minima of it in bands of 5 (25 bands at 85 %, more for a lower
   threshold) and the low two bits of 125 minima, packed. Documents with equal sets collapse to the one with the smallest id.
2. Documents that agree on a whole band share a bucket. Each is held against the bucket's smallest id: packed bits
   estimate the similarity, corrected for chance agreement, and what may reach the threshold is confirmed on the sets.
3. Links within a component cannot change it. So only buckets that still span several components are searched further. Their
   packed bits show which components may hold a pair at the threshold; sets of components that nothing of the kind connects
   are never compared. Within such a set only pairs across components are, in blocks. Each link found joins two components
   at once, so a group of copies gives about as many links as it has members, never all its pairs.

A pair at the threshold shares no band with a probability below 5e-7. Null texts and texts without words are
linked with nothing. Rows that share an id count as one document; a row with a null id is kept and linked with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from textgate.llm.hashing import BASE, U, mix, shingles
from textgate.llm.tables import saved

WORDS, PERCENT = 5, 85
ROWS = 5
#: Minima whose low bits are packed for the estimate.
HASHES = 125
#: Documents compared at a time by their shingle sets, and by their packed bits.
BLOCK, BITS_BLOCK = 1000, 4000
#: The largest probability that a pair at the threshold shares no band.
MISSED = 5e-7
#: Pairs whose estimate is so many standard errors below the threshold are not compared.
ERRORS = 4.78


def bands_for(percent: int) -> int:
    """Bands that find a pair at ``percent`` similarity but for the probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** ROWS))


def least_estimate(percent: int) -> float:
    """The lowest estimate at which a pair may still be ``percent`` alike."""
    agree = 0.25 + 0.75 * percent / 100
    return percent / 100 - ERRORS * math.sqrt(agree * (1 - agree) / HASHES) / 0.75


def minima(items: np.ndarray, count: int = HASHES) -> np.ndarray:
    seeds = mix(np.arange(1, count + 1, dtype=U) * BASE)
    factors, least = seeds | U(1), np.full(count, ~U(0), U)
    for at in range(0, len(items), 512):
        np.minimum(least, ((items[at: at + 512, None] ^ seeds) * factors).min(axis=0), out=least)
    return mix(least)


def packed(least: np.ndarray) -> bytes:
    """The low two bits of the first minima."""
    low = (least[:HASHES] & U(3)).astype(np.uint8)
    return np.packbits(np.stack([low >> 1, low & 1], axis=1).ravel()).tobytes().ljust(32, b"\0")


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (last axis: four 64-bit words) from their differing bit pairs."""
    differ = a ^ b
    pairs = (differ | (differ >> U(1))) & U(0x5555555555555555)
    agree = 1 - np.bitwise_count(pairs).sum(axis=-1) / HASHES
    return (agree - 0.25) / 0.75


def _sketch(count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sketches of all texts with ``count`` bands."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                items = shingles(text, WORDS)
                if not len(items):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                least = minima(items, max(HASHES, count * ROWS))
                bands = least[: count * ROWS].reshape(count, ROWS)
                keys = np.arange(count, dtype=U)
                for k in range(ROWS):
                    keys = mix(keys * BASE + bands[:, k])
                rows.append((doc_id, len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(), packed(least),
                             keys.view(np.int64).tolist()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "bits", "bands"])
            yield out.astype({"doc_id": "Int64"})

    return run


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "items": [shingles(x, WORDS).tobytes() for x in batch["text"]]})


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether the packed bits in two columns leave it open that their documents are ``percent`` alike."""
    @F.pandas_udf(BooleanType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        words = lambda s: np.frombuffer(b"".join(s), U).reshape(-1, 4)
        return pd.Series(estimated(words(a), words(b)) >= least_estimate(percent))

    return alike(a, b)


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct items are at least ``percent`` alike."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _linked(a: str, b: str, percent: int) -> Column:
    """Whether the sets in two columns are at least ``percent`` alike."""
    @F.pandas_udf(BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, U), np.frombuffer(y, U), percent) for x, y in zip(a, b, strict=True)],
                         dtype=bool)

    return similar(a, b)


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is the smallest id that can be reached.

    First each id passes its smaller neighbours on to the smallest of them. That keeps what is connected, and the many links of
    a group of copies to the same few documents become one each. Then every turn takes the smallest neighbouring label and
    that label's own label, so paths halve.
    """
    ends = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    least = ends.groupBy("high").agg(F.min("low").alias("least"))
    stars = (ends.join(least, "high").select("least", F.col("low").alias("id")).distinct()
             .union(least.select("least", "high")))
    both = saved(stars.select(F.col("least").alias("a"), F.col("id").alias("b"))
                 .union(stars.select("id", "least")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("far"))
        step = saved(lower.join(jump, "to").select("id", "old", F.least("to", "far").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            return labels


def _possible(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of components from two blocks of one bucket, enough to connect all whose packed bits may be ``percent`` alike."""
    bits = np.frombuffer(b"".join(members["bits"]), U).reshape(-1, 4)
    component, side = members["component"].to_numpy(), members["block"].to_numpy()
    own, right, found = component.copy(), np.flatnonzero(side == side.max()), []
    for i in np.flatnonzero(side == side.min()):
        near = right[own[right] != own[i]]
        near = near[estimated(bits[near], bits[i]) >= least_estimate(percent)]
        if len(near):
            joined, at = np.unique(own[near], return_index=True)
            found += [(component[i], other) for other in component[near[at]]]
            own[np.isin(own, joined)] = own[i]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """``members`` dealt into as many blocks as ``blocks`` says, each once for every pair of blocks (low, high) it is in."""
    return (members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _across(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between two blocks of documents that join different components."""
    bits = np.frombuffer(b"".join(members["bits"]), U).reshape(-1, 4)
    items = [np.frombuffer(x, U) for x in members["items"]]
    ids, own, side = (members[c].to_numpy().copy() for c in ("doc_id", "component", "block"))
    right, found = np.flatnonzero(side == side.max()), []
    for i in np.flatnonzero(side == side.min()):
        near = right[own[right] != own[i]]
        likely = estimated(bits[near], bits[i])
        order = np.argsort(-likely, kind="stable")
        for j in near[order[: np.count_nonzero(likely >= least_estimate(percent))]]:
            if own[j] != own[i] and linked(items[i], items[j], percent):
                found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                own[own == own[j]] = own[i]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their shingle sets are at least ``percent`` alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.mapInPandas(
        _sketch(bands_for(percent)), "doc_id long, n_shingles long, same binary, bits binary, bands array<long>"), "sketches")
    full = sketches.where("same is not null and doc_id is not null")
    classes = full.groupBy("same").agg(F.min("doc_id").alias("first"))
    one = saved(full.join(classes, "same").where("doc_id = first").dropDuplicates(["same"])
                .select("doc_id", "bits", "bands"), "distinct")
    buckets = one.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    members = saved(buckets.join(shared.where("first < last"), "bucket").select("bucket", "doc_id", "first"), "buckets")

    wanted = members.select("doc_id").distinct().hint("merge")  # both sides may be large
    sets = saved(docs.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, items binary")
                 .join(one.select("doc_id", "bits"), "doc_id").dropDuplicates(["doc_id"]), "shingle-sets")

    bits = one.select("doc_id", "bits")
    firsts = bits.select(F.col("doc_id").alias("first"), F.col("bits").alias("first_bits"))
    pairs = members.where("doc_id > first").select("doc_id", "first").distinct()
    pairs = saved(pairs.join(bits, "doc_id").join(firsts, "first").where(_alike("bits", "first_bits", percent))
                  .select("first", "doc_id"), "near-pairs")
    first_sets = sets.select(F.col("doc_id").alias("first"), F.col("items").alias("first_items"))
    links = saved(pairs.join(sets, "doc_id").join(first_sets, "first").where(_linked("items", "first_items", percent))
                  .select(F.col("first").alias("a"), F.col("doc_id").alias("b")), "near-links")
    labels = components(links)

    placed = members.join(labels, F.col("doc_id") == labels["id"], "left").select(
        "bucket", "doc_id", "first", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.ceil(F.count("*") / BITS_BLOCK).cast("int").alias("blocks"))
    left = saved(placed.join(mixed.where("low < high").select("bucket", "blocks"), "bucket").join(bits, "doc_id")
                 .select("bucket", "blocks", "doc_id", "component", "bits"), "mixed")
    possible = saved(_in_block_pairs(left).groupBy("bucket", "low", "high").applyInPandas(
        lambda members: _possible(members, percent), "a long, b long").distinct(), "possible")
    groups = components(possible).select(F.col("id").alias("component"), F.col("component").alias("group"))
    grouped = saved(left.select("doc_id", "component").distinct().join(groups, "component"), "grouped")
    sizes = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = _in_block_pairs(grouped.join(sizes, "group").join(sets, "doc_id"))
    more = saved(dealt.groupBy("group", "low", "high").applyInPandas(
        lambda members: _across(members, percent), "a long, b long"), "more-links")
    labels = components(links.union(more))

    joined = classes.join(labels, F.col("first") == labels["id"], "left").select(
        "same", F.coalesce("component", "first").alias("found"))
    return sketches.join(joined, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))

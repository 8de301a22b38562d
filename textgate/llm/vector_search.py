"""Exact top-k search by inner product over an impact-ordered index.

Vectors are held as whole numbers, floor(256 x) of each component. The impact of a component is the quantised size of
its value. Every block of vectors is searched by posting segments of descending impact, for many queries at a time.
What later segments can still add to a score is bounded by the lengths of what they hold. A query ends when that bound proves that only a
few vectors may be among its best; these are scored again exactly.

Vectors that are null or hold null or non-finite components take no part; only vectors of equal length are compared.
Ties go to the smaller id. Rows that share an id with the query are not its results; other repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Impacts are quantised by the number of binary digits: ``STEP`` digits more make the next impact.
SCALE, STEP = 256, 3
BLOCK, QUERY_BLOCK = 16_384, 2048
#: Queries that are searched together, and how many vectors may be left for exact scoring.
TURN, POSSIBLE = 256, 512
#: A block's best scores are first estimated from the best of this many groups of its vectors.
GROUPS = 256


class ImpactIndex:
    """Posting segments of a block of whole-number vectors: one for each quantised size of a component's value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)  # whole numbers stay exact below 2**53
        bits = np.frexp(np.abs(self.vectors))[1]
        impacts = np.maximum(bits - 1, 0) // STEP
        #: Each segment with the greatest length that a vector has in the segments after it.
        self.segments: list[tuple[np.ndarray, float]] = []
        for impact in np.unique(impacts)[::-1]:
            rest = np.where(impacts < impact, self.vectors, 0.0)
            length = float(np.sqrt(np.square(rest).sum(axis=1).max()))
            self.segments.append((np.where(impacts == impact, self.vectors, 0.0), length))
        self._narrow = [(part.astype(np.float32), length) for part, length in self.segments]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, vector id, score) of the ``k`` best of this block for each query."""
        queries = queries.astype(np.float64)
        length, k = np.sqrt(np.square(queries).sum(axis=1)), min(k, len(self.ids))
        most = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(self.vectors).max(initial=0)
        # sums and bounds below 2**24 are exact in half the width
        kind, segments = (np.float32, self._narrow) if most < 2**21 else (np.float64, self.segments)
        scores = np.where(query_ids[:, None] == self.ids, kind(-np.inf), kind(0))
        starts = np.arange(0, len(self.ids), max(1, len(self.ids) // max(GROUPS, k)))
        active = np.arange(len(queries))
        for segment, rest in segments or [(self.vectors, 0.0)]:
            scores += queries[active].astype(kind) @ segment.T.astype(kind, copy=False)
            left = np.ceil(length[active] * rest * (1 + 1e-9))  # the most that is still missing from any score
            # k groups of vectors have a score of at least this, so the k best have it too
            bar = np.partition(np.maximum.reduceat(scores, starts, axis=1), -k, axis=1)[:, -k] - 2 * left
            possible = scores >= np.maximum(bar, np.finfo(kind).min).astype(kind)[:, None]
            proved = (np.count_nonzero(possible, axis=1) <= POSSIBLE) | (rest == 0)
            for row in np.flatnonzero(proved):
                near, query = np.flatnonzero(possible[row]), active[row]
                exact = self.vectors[near] @ queries[query]
                for i in np.lexsort((self.ids[near], -exact))[:k]:
                    yield int(query_ids[query]), int(self.ids[near[i]]), int(exact[i])
            active, scores = active[~proved], scores[~proved]
            if not len(active):
                return


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """How many blocks of about ``size`` the vectors of each length fill: (dim, blocks)."""
    return vectors.groupBy("dim").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of about ``size`` vectors of one length: (dim, name, name_ids, name_values)."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["v"].to_numpy()).astype("<i8") if key[0] else np.zeros((len(rows), 0), "<i8")
        return pd.DataFrame({"dim": [key[0]], name: [key[1]], f"{name}_ids": [rows["id"].to_numpy("<i8").tobytes()],
                             f"{name}_values": [values.tobytes()]})

    return (vectors.join(F.broadcast(_blocks(vectors, size)), "dim")
            .withColumn(name, F.pmod(F.xxhash64("id", "v"), F.col("blocks")).cast("int"))
            .groupBy("dim", name)
            .applyInPandas(pack, f"dim int, {name} int, {name}_ids binary, {name}_values binary"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for each of ``queries`` (``vec_id, embedding``).

    Every block of queries is sent to every block of vectors, which stays in one place; each pair of blocks gives at
    most ``k`` rows a query.
    """
    def whole(df: DataFrame) -> DataFrame:
        value = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
                .select(F.col("vec_id").cast("long").alias("id"), value.alias("v"), F.size("embedding").alias("dim")))

    held = _packed(whole(vectors), BLOCK, "block")
    asked = (_packed(whole(queries), QUERY_BLOCK, "query").join(F.broadcast(_blocks(whole(vectors), BLOCK)), "dim")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def search(_key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        for row in rows.itertuples():
            ids, query_ids = (np.frombuffer(x, "<i8") for x in (row.block_ids, row.query_ids))
            index = ImpactIndex(ids, np.frombuffer(row.block_values, "<i8").reshape(len(ids), row.dim))
            queries = np.frombuffer(row.query_values, "<i8").reshape(len(query_ids), row.dim)
            for at in range(0, len(queries), TURN):
                out += index.search(query_ids[at: at + TURN], queries[at: at + TURN], k)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = asked.join(held, ["dim", "block"]).groupBy("dim", "query", "block").applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))

"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that are whole vocabulary entries; the others are merged with a heap over
linked bytes. A null text is an empty one. Very long pre-tokens take time in proportion to n log n.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No pre-token reaches from a visible character into white space, so a text is encoded by these units.
UNIT = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
KEPT_UNITS, KEPT_LENGTH = 800_000, 64


class PerfectHash:
    """A minimal perfect hash of byte strings: every key has its own slot in range(len(keys)).

    Keys are grouped by one hash. Groups of several keys get the first seed that puts all of them into free slots;
    then single keys take the slots that are left.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = max(1, len(keys))
        groups: list[list[int]] = [[] for _ in range(self.size)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.size].append(h)
        self.seeds, free = [0] * self.size, bytearray(b"\1" * self.size)
        order = sorted(range(self.size), key=lambda g: -len(groups[g]))
        for g in order:
            if len(groups[g]) < 2:
                break
            seed = 1
            while True:
                slots = {self._slot(h, seed) for h in groups[g]}
                if len(slots) == len(groups[g]) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[g] = seed
            for s in slots:
                free[s] = 0
        left = (s for s, f in enumerate(free) if f)
        for g in order:
            if len(groups[g]) == 1:
                self.seeds[g] = -next(left) - 1

    def _slot(self, h: int, seed: int) -> int:
        x = (h ^ (seed * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF
        return ((x * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 20) % self.size

    def slot(self, key: bytes) -> int:
        """The slot of ``key``; a string that is no key gets any slot, so callers compare what it holds."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.size]
        return -seed - 1 if seed < 0 else self._slot(h, seed)


class BytePairs(dict):
    """Encoder and decoder for a vocabulary of ranked byte strings; keeps the ids of recent units as bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks, self._hash = ranks, PerfectHash(list(ranks))
        self._entries: list[tuple[bytes, int]] = [(b"", -1)] * self._hash.size
        for token, rank in ranks.items():
            self._entries[self._hash.slot(token)] = (token, rank)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(PATTERN).findall

    def merged(self, piece: bytes) -> list[int]:
        """Ids after joining, again and again, the leftmost adjacent pair of the lowest rank."""
        ranks, n = self._ranks, len(piece)
        ends, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i: i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, middle, end = heapq.heappop(heap)
            if not alive[i] or ends[i] != middle or middle >= n or ends[middle] != end:
                continue
            alive[middle], ends[i] = False, end
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i: ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, end, ends[end]))
            if (j := before[i]) >= 0 and (r := ranks.get(piece[j:end])) is not None:
                heapq.heappush(heap, (r, j, i, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i: ends[i]]])
            i = ends[i]
        return out

    def __missing__(self, unit: str) -> bytes:
        ids: list[int] = []
        for part in self._split(unit):
            piece = part.encode("utf-8", "replace")
            token, rank = self._entries[self._hash.slot(piece)]
            if token == piece:
                ids.append(rank)
            else:
                ids.extend(self.merged(piece))
        out = np.array(ids, "<u4").tobytes()
        if len(unit) <= KEPT_LENGTH:
            if len(self) >= KEPT_UNITS:
                self.clear()
            self[unit] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, UNIT.findall(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def ranks_at(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """A rank file of ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_WORKER: dict[int, BytePairs] = {}


def worker_codec(ranks: dict[bytes, int]) -> BytePairs:
    """The worker's codec for a vocabulary; it serves all tasks of the worker."""
    key = hash(frozenset(ranks.items()))
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = BytePairs(ranks)
    return _WORKER[key]


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, decoded`` (both binary) for every row; ``ranks`` is broadcast (a vocabulary, of a few MB)."""
    return _each(docs, ranks, "doc_id long, ids binary, decoded binary", lambda ids, text: (ids, text))


def _each(docs: DataFrame, ranks: dict[bytes, int], schema: str, result) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(shipped.value)
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at: at + 500]
                rows = [(i, *result(ids := codec.encode(text), codec.decode(ids)))
                        for i, text in zip(part["doc_id"], part["text"], strict=True)]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, schema)


def _digests(ids: bytes, decoded: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def round_trip_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encodes and decodes every document; returns the digests of its ids and of the decoded bytes."""
    return _each(spark.read.parquet(f"{base}/documents.parquet"), ranks_at(),
                 "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)

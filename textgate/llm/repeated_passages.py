"""Removal of passages that repeat anywhere in a corpus, found by suffix sorting.

A byte is removed when a string of LENGTH bytes covers it that also starts at another place, in the same text or another.

1. Every window of LENGTH bytes has an anchor: the smallest hash among its runs of RUN bytes. Equal windows have equal
   anchors at equal distances, so they meet in one bucket. An anchor that occurs once ends the matter for its windows.
   An anchor whose whole surroundings occur again settles all its windows at once, and copies are never compared.
2. What is left are the borders of repeated passages. Their windows are keyed by all bytes that windows at similar
   distances share, and the few bytes around that core are sorted by suffix. Neighbours in suffix order that agree on a
   whole window are repeats. A core with many surroundings is first extended by half of the bytes around it, to the
   side where a window has them, until few enough pieces share it to be sorted at once. Equal windows stay together.
   When a crowded core has grown to the whole window, all who share it are repeats and nothing is left to sort.
3. Each text gets its repeated windows back, which are merged into spans and cut out.

Null and short texts stay as they are. Rows are known by a hash of id and text; equal rows are copies of each other.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from textgate.llm.hashing import BASE, Prefix, U, mix
from textgate.llm.suffixes import suffix_order
from textgate.llm.tables import partitions, saved

LENGTH, RUN = 200, 128
REACH = LENGTH - RUN  # the largest distance from a window's start to its anchor
#: Distances handled under one key: (first, last).
CHUNKS = ((0, 24), (25, 48), (49, REACH))
#: The most pieces that are sorted together; a piece has up to 49 bytes, and each takes about 200 bytes in the sort.
CROWD = 2000
#: Anchors that a task holds before it hands them on.
LOT = 400_000
CORE, BREAK = b"\xff", b"\xfe"  # no UTF-8 text holds these bytes

ANCHOR = np.dtype([("run", "<u8"), ("around", "<u8"), ("row", "<i8"), ("low", "<u4"), ("ahead", "u1"), ("more", "u1")])


def anchors(data: np.ndarray, hashes: Prefix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: first start, last start, anchor position. Ties go to the left."""
    value = hashes.windows(RUN)
    at, span = np.arange(len(value), dtype=np.int32), 1
    while span <= REACH:
        step = min(span, REACH + 1 - span)
        left, right = value[:-step], value[step:]
        take = right < left
        at, value = np.where(take, at[step:], at[:-step]), np.where(take, right, left)
        span += step
    cut = np.flatnonzero(at[1:] != at[:-1]) + 1
    low = np.concatenate([[0], cut])
    return low, np.concatenate([cut, [len(at)]]) - 1, at[low].astype(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(row: int, text: str | None) -> np.ndarray:
    data = np.frombuffer(_bytes(text), np.uint8)
    if len(data) < LENGTH:
        return np.zeros(0, ANCHOR)
    hashes = Prefix(data)
    low, high, at = anchors(data, hashes)
    out = np.empty(len(low), ANCHOR)
    out["run"] = hashes.of(at, at + RUN)
    out["around"] = mix(hashes.of(low, high + LENGTH) * BASE + (at - low).astype(U))
    out["row"], out["low"], out["ahead"], out["more"] = row, low, at - low, high - low
    return out


def _judged(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a bucket that repeat, whether their surroundings do, and whether to compare their borders."""
    found = found[np.lexsort((found["around"], found["run"]))]
    new_run = np.r_[True, found["run"][1:] != found["run"][:-1]]
    run = np.cumsum(new_run) - 1
    found, run = found[keep := np.bincount(run)[run] > 1], run[keep]
    if not len(found):
        return found, np.zeros(0, bool), np.zeros(0, bool)
    new = np.r_[True, (found["around"][1:] != found["around"][:-1]) | (run[1:] != run[:-1])]
    around = np.cumsum(new) - 1
    alone = np.bincount(around)[around] == 1
    kinds = np.bincount(run, weights=new)[run]
    return found, ~alone, new & (kinds > 1)  # of equal surroundings one is enough to compare with


def _cut(data: bytes, starts: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """Removed spans and the bytes left; ``starts`` holds (first, last) starts of repeated windows."""
    spans: list[tuple[int, int]] = []
    for first, last in starts[np.argsort(starts[:, 0])].tolist() if len(starts) else ():
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + LENGTH))
        else:
            spans.append((first, last + LENGTH))
    edges = [0, *(x for span in spans for x in span), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _borders(row: int, data: bytes, low: int, ahead: int, more: int) -> Iterator[tuple]:
    """Records of an anchor's windows: key, row, start of the first window, bytes before and after the common core."""
    at = low + ahead
    for near, far in CHUNKS:
        a, b = max(near, ahead - more), min(far, ahead)
        if a > b:
            continue
        core = data[at - near: at + LENGTH - far]
        key = int.from_bytes(hashlib.blake2b(core, digest_size=8, salt=bytes([near])).digest(), "little", signed=True)
        yield key, row, at - b, far - near + 1, data[at - b: at - near] + CORE + data[at + LENGTH - far: at + LENGTH - a]


def _halves(key: int, row: int, first: int, size: int, piece: bytes) -> Iterator[tuple]:
    """The record's windows under longer cores: those with the nearer half before the core, then those with it after."""
    at, half = piece.index(CORE), size // 2
    windows = len(piece) - size + 1
    for side, longest, shortest, grown in ((0, at, max(half, at - windows + 1), half),
                                           (1, min(at, half - 1), at - windows + 1, size - half)):
        if longest < shortest:  # bytes before the core in the first and the last window
            continue
        before, after = piece[at - longest: at], piece[at + 1: at + size - shortest]
        before, added, after = ((before[:-grown], before[-grown:], after) if side == 0 else
                                (before, after[:grown], after[grown:]))
        longer = hashlib.blake2b(key.to_bytes(8, "little", signed=True) + added, digest_size=8, salt=bytes([side, size]))
        yield (int.from_bytes(longer.digest(), "little", signed=True), row, first + at - longest, size - grown,
               before + CORE + after)


def _grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        columns = [batch[c].tolist() for c in RECORD]
        yield pd.DataFrame([x for record in zip(*columns, strict=True) for x in _halves(*record)], columns=RECORD)


def spread(borders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of which at most CROWD share a key, and the (row, start) of windows already known to repeat."""
    few, known = [], []
    while True:
        crowded = saved(borders.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded")
        if crowded.isEmpty():
            break
        few.append(borders.join(crowded, "key", "left_anti"))
        shared = borders.join(crowded, "key", "left_semi")
        known.append(shared.where("size = 1").select("row", F.col("first").alias("start")))
        borders = saved(shared.where("size > 1").mapInPandas(_grown, borders.schema), "borders")
    none = borders.select("row", F.col("first").alias("start")).where(F.lit(False))
    return functools.reduce(DataFrame.unionByName, few, borders), functools.reduce(DataFrame.unionByName, known, none)


def _repeated(pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` symbols that occur twice or more: the number of their piece and their start in it."""
    text = BREAK.join(pieces) + BREAK
    lengths = np.array([len(x) + 1 for x in pieces])
    begin = np.cumsum(lengths) - lengths
    is_start = np.zeros(len(text) + 1, bool)
    for a, n in zip(begin.tolist(), lengths.tolist(), strict=True):
        is_start[a: a + n - size] = True
    order = np.array(suffix_order(text))
    order = order[is_start[order]].tolist()
    again = {x for a, b in itertools.pairwise(order) if text[a: a + size] == text[b: b + size] for x in (a, b)}
    hit = np.array(sorted(again), np.int64)
    owner = np.searchsorted(begin, hit, "right") - 1
    return owner, hit - begin[owner]


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Starts of windows that occur again among the records of their key, for all keys of a bucket."""
    key = rows["key"].to_numpy()
    order = np.argsort(key, kind="stable")
    row, first, size = (rows[c].to_numpy()[order] for c in ("row", "first", "size"))
    piece = rows["piece"].to_numpy()[order]
    cuts = np.r_[0, np.flatnonzero(np.diff(key[order])) + 1, len(rows)]
    found = [np.zeros((2, 0), np.int64)]
    for at in np.flatnonzero(np.diff(cuts) > 1).tolist():
        a, b = int(cuts[at]), int(cuts[at + 1])
        owner, start = _repeated([bytes(x) for x in piece[a:b]], int(size[a]))
        found.append(np.stack([row[a + owner], first[a + owner] + start]))
    rows, starts = np.concatenate(found, axis=1)
    return pd.DataFrame({"row": rows, "start": starts})


#: What is known of a text once its spans are cut out.
MEASURES = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
RECORD = ["key", "row", "first", "size", "piece"]
BORDER = pa.struct([("key", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("size", pa.int32()),
                    ("piece", pa.binary())])


def _find(buckets: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Anchors of all texts, packed by bucket."""
    def dealt(lot: list[np.ndarray]) -> pd.DataFrame:
        found = np.concatenate(lot)
        bucket = (found["run"] % U(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, bucket = found[order], bucket[order]
        parts = np.split(found, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1) if len(found) else []
        return pd.DataFrame({"bucket": [int(x["run"][0]) % buckets for x in parts],
                             "found": [b"".join(x[c].tobytes() for c in ANCHOR.names) for x in parts]},
                            columns=["bucket", "found"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lot, held = [np.zeros(0, ANCHOR)], 0
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                lot.append(_anchor_rows(row, text))
                held += len(lot[-1])
                if held > LOT:
                    yield dealt(lot)
                    lot, held = [np.zeros(0, ANCHOR)], 0
        yield dealt(lot)

    return run


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated anchors of a bucket as (row, code); the code packs places, distances and what is known."""
    parts = []
    for packed in rows["found"]:
        part, at = np.empty(len(packed) // ANCHOR.itemsize, ANCHOR), 0
        for name in ANCHOR.names:
            part[name] = np.frombuffer(packed, ANCHOR[name], len(part), at)
            at += len(part) * ANCHOR[name].itemsize
        parts.append(part)
    found, again, compare = _judged(np.concatenate(parts))
    code = found["low"].astype(np.int64) << 16
    for name, shift in (("ahead", 9), ("more", 2)):
        code |= found[name].astype(np.int64) << shift
    return pd.DataFrame({"row": found["row"], "code": code | again.astype(np.int64) << 1 | compare})


def _cut_out(with_text: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts texts whose repeats are all known; on the first pass, others keep their text and get their borders."""
    def one(row: int, text: str | None, codes: np.ndarray, more: np.ndarray) -> tuple:
        data = _bytes(text)
        low, size = codes >> 16, codes >> 2 & 127
        again, compare = (codes & 2) > 0, (codes & 1) > 0
        borders = [] if last else [
            dict(zip(RECORD, x, strict=True))
            for a, b, c in zip(low[compare].tolist(), (codes >> 9 & 127)[compare].tolist(), size[compare].tolist(),
                               strict=True) for x in _borders(row, data, a, b, c)]
        if not last and (compare & ~again).any():
            return text, None, None, None, None, borders
        starts = np.concatenate([np.stack([low, low + size], axis=1)[again], np.stack([more, more], axis=1)])
        spans, kept = _cut(data, starts)
        text = (text if not spans else kept.decode("utf-8", "ignore")) if with_text else None
        return text, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), borders

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                none = np.zeros(0, np.int64)
                columns = {c: batch.column(c) for c in batch.schema.names if c not in MEASURES}
                codes, starts = (
                    [none if x.values is None else x.values.to_numpy(zero_copy_only=False) for x in columns.pop(c)]
                    if c in columns else [none] * len(batch) for c in ("_codes", "_starts"))
                if last:
                    codes = [np.frombuffer(x.as_py() or b"", np.int64) for x in columns.pop("_known")]
                found = [one(*x) for x in zip(columns["_row"].to_pylist(), columns["text"].to_pylist(), codes, starts,
                                              strict=True)]
                texts, *measures, borders = zip(*found, strict=True)
                columns["text"] = pa.array(texts, pa.string())
                columns |= {c: pa.array(x, t) for (c, t), x in zip(MEASURES.items(), measures, strict=True)}
                if not last:
                    open_text = [x is None for x in measures[0]]
                    columns["_known"] = pa.array([c.tobytes() if o else None for c, o in zip(codes, open_text, strict=True)],
                                                 pa.binary())
                    columns["_borders"] = pa.array(borders, pa.list_(BORDER))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def without_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with ``text`` replaced by what is left of it.

    Added columns: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the digest of the bytes left. A character
    that was cut in two is left out of ``text``. Without ``with_text``, ``text`` is null.
    """
    buckets = 2 * partitions(docs.sparkSession)
    own = [c for c in docs.columns if c not in MEASURES]
    # All columns but the text travel in one, so none can clash with those added on the way.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text",
                       F.struct(*[F.col(f"`{c}`") for c in own if c != "text"]).alias("own"))
    repeated = (docs.select(F.col("_row").alias("row"), "text").mapInPandas(_find(buckets), "bucket long, found binary")
                .groupBy("bucket").applyInPandas(_settle, "row long, code long")
                .groupBy(F.col("row").alias("_row")).agg(F.collect_list("code").alias("_codes")))
    plain = docs.schema
    measured = T.StructType([*plain, *(T.StructField(c, from_arrow_type(t)) for c, t in MEASURES.items())])
    first = measured.add("_known", "binary").add("_borders", T.ArrayType(from_arrow_type(BORDER)))
    done = saved(docs.join(repeated, "_row", "left").select(*plain.names, "_codes")
                 .mapInArrow(_cut_out(with_text, last=False), first), "passages")

    borders = done.select(F.explode("_borders").alias("b")).select("b.*")
    few, known = spread(borders)
    starts = (few.groupBy(F.pmod("key", F.lit(buckets))).applyInPandas(_repeats, "row long, start long").unionByName(known)
              .groupBy(F.col("row").alias("_row")).agg(F.collect_list("start").alias("_starts")))
    unsettled = done.where("n_bytes is null").select(*plain.names, "_known")
    rest = unsettled.join(starts, "_row", "left").select(*plain.names, "_known", "_starts").mapInArrow(
        _cut_out(with_text, last=True), T.StructType(measured.fields[: len(plain) + len(MEASURES)]))
    return done.where("n_bytes is not null").select(*plain.names, *MEASURES).unionByName(rest).select(
        *["text" if c == "text" else F.col(f"own.`{c}`") for c in own], *MEASURES)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What repeated passages leave of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, with_text=False).drop("text")

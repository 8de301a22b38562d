"""Order-preserving packing of tokenised documents into training sequences of a fixed length.

Each partition is packed by itself, in the order of its rows. Documents stay in order; a sequence may end at a document
end (free), a sentence end or, at a higher penalty, inside a sentence. Dynamic programming over these places finds the
cuts with the least padding plus penalties; a monotone queue holds the best earlier cut within reach, so the work is
linear. A null or empty text is one piece with the end id alone. Repeated rows are packed each time they occur.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm.hashing import LOWER

LENGTH = 2048
END_ID = 1
SENTENCE_PENALTY, WORD_PENALTY = 8, 32
#: Tokens that are packed at a time; the tail after the last cut goes on to the next lot.
LOT = 1 << 18
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
#: A mark after an ASCII letter is a token of its own, so the word before it is looked up without it.
MARKS = b".,;:!?"
#: Words whose ids a worker keeps at most.
KEPT_WORDS = 800_000


class WordIds(dict):
    """Little-endian 32-bit ids of words, as bytes; white space never joins two words in this kind of vocabulary."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True

    def ids(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(x or "").encode("utf-8", "surrogatepass").translate(LOWER).split() for x in texts]
        if len(self) > KEPT_WORDS:
            self.clear()
        seen = set(filterfalse(self.__contains__, chain.from_iterable(split)))
        marked = {w for w in seen if w[-1] in MARKS and w[-2:-1].isalpha()}
        parts = {w[:-1] for w in marked} | {w[-1:] for w in marked}
        new = [*(seen - marked), *(w for w in parts - seen | parts & marked if w not in self)]
        for at in range(0, len(new), 10_000):
            part = new[at: at + 10_000]
            found = self.ids([w.decode("utf-8", "replace") for w in part])
            flat = np.fromiter((i for ids in found for i in ids), "<u4").tobytes()
            end = 0
            for word, ids in zip(part, found, strict=True):
                start, end = end, end + 4 * len(ids)
                self[word] = flat[start:end]
        for word in marked:
            self[word] = self[word[:-1]] + self[word[-1:]]
        return [b"".join(map(self.__getitem__, words)) for words in split]


def best_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Positions among ``places`` (ascending, gaps of ``length`` at most) where sequences end, the last place included.

    Minimises the padding of all sequences plus the penalties of their ends.
    """
    cost, back = [0.0], [0]
    places, penalties = [0, *places], [0, *penalties]
    reach: deque[int] = deque([0])
    for i in range(1, len(places)):
        at = places[i]
        while places[reach[0]] < at - length:
            reach.popleft()
        best = reach[0]
        cost.append(cost[best] + length - (at - places[best]) + penalties[i])
        back.append(best)
        key = cost[i] + at
        while reach and cost[reach[-1]] + places[reach[-1]] >= key:
            reach.pop()
        reach.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = back[i]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, marks: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Where a lot of tokens may be cut, and at what penalty."""
    penalty = np.full(len(ids) + 1, WORD_PENALTY, np.int64)
    allowed = np.zeros(len(ids) + 1, bool)
    allowed[length // 8:: length // 8] = True
    sentence = np.flatnonzero(np.isin(ids, marks)) + 1
    allowed[sentence], penalty[sentence] = True, SENTENCE_PENALTY
    allowed[ends], penalty[ends] = True, 0
    at = np.flatnonzero(allowed[1:]) + 1
    return at.tolist(), penalty[at].tolist()


def pack(docs: DataFrame, definition: str, length: int = LENGTH) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` ids.

    ``definition`` is the JSON of the tokenizer; it is broadcast (a vocabulary file, of a few MB).
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = worker_words(shipped.value)
        marks = np.array(sorted({ids[0] for ids in words.ids([".", "!", "?", "…", "。"]) if len(ids) == 1}), np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, ids, first token not packed yet)
        size = 0

        def packed(last: bool) -> pd.DataFrame:
            nonlocal sequence, waiting, size
            ids = np.concatenate([ids[start:] for _, ids, start in waiting])
            ends = np.cumsum([len(ids) - start for _, ids, start in waiting])
            cuts = best_cuts(*_places(ids, ends, marks, length), length)
            if not last:
                cuts = cuts[:-1]
            rows, doc, begun, at = [], 0, 0, 0
            for cut in cuts:
                offset = 0
                while at < cut:
                    doc_id, own, start = waiting[doc]
                    size_here = min(cut, int(ends[doc])) - at
                    first = start + at - begun
                    rows.append((doc_id, first, size_here, zlib.crc32(own[first: first + size_here].tobytes()),
                                 len(own), sequence, offset))
                    at, offset = at + size_here, offset + size_here
                    if at == ends[doc]:
                        doc, begun = doc + 1, at
                sequence += 1
            rest = waiting[doc:]
            if rest:
                rest[0] = (rest[0][0], rest[0][1], rest[0][2] + at - begun)
            waiting, size = rest, len(ids) - at
            out = pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for begin in range(0, len(batch), 200):
                part = batch.iloc[begin: begin + 200]
                for doc_id, ids in zip(part["doc_id"], words.encode(part["text"].tolist()), strict=True):
                    waiting.append((doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(END_ID)), 0))
                    size += len(waiting[-1][1])
                    if size >= LOT:
                        yield packed(last=False)
        if waiting:
            yield packed(last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, PIECES)


_WORDS: dict[int, WordIds] = {}


def worker_words(definition: str) -> WordIds:
    """The worker's word table; it serves all tasks of the worker that use the same vocabulary."""
    key = zlib.crc32(definition.encode())
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(definition)
    return _WORDS[key]


def definition_at(folder: str | None = None) -> str:
    """The lower-casing word vocabulary in ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{base}/documents.parquet"), definition_at())

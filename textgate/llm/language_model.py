"""Subword lattice language model: the probability of a text summed over all its segmentations.

The pieces are those of an existing vocabulary. Their scores there order them by frequency; they weight the
segmentations of every distinct training word once, and the expected piece counts of all training words give the
model's probabilities. A text's words never share a piece, so its probability is the product of its words' marginals,
each from a forward recursion in log space, and of the end of the text.

Next to it stands a plain word model with add-a-half smoothing. Word counts are kept in a table that grows with the
corpus. The most frequent words are broadcast (at most FREQUENT of them, none longer than LONGEST bytes), the others
are joined.

A null text is an empty one: only its end is scored. Texts whose id has crc32 modulo FOLDS equal to HELD_OUT, of any
number of rows, are held out; a null id hashes as an empty string.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm.hashing import BASE, LOWER, U, mix
from textgate.llm.tables import saved

FOLDS, HELD_OUT = 5, 1
FREQUENT, LONGEST = 100_000, 64
HELD_WORDS = 400_000
END = b""  # no word is empty
SMOOTHING = 0.5
_LOG10 = math.log(10)


def pieces_at(folder: str | None = None) -> dict[str, float]:
    """Initial log probabilities of the pieces in ``folder`` (default: TOKENIZER_DIR), from their scores.

    The scores number the pieces by falling frequency, so a piece of score -n gets a probability in proportion to
    1 / (n + 10). Bytes, for characters that are no piece, come last.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    last = model.get_piece_size()
    rank = {}
    for i in range(last):
        if not (model.is_control(i) or model.is_unknown(i)):
            rank[model.id_to_piece(i)] = last if model.is_byte(i) else min(last, -model.get_score(i))
    total = math.log(sum(1 / (r + 10) for r in rank.values()))
    return {piece: -math.log(r + 10) - total for piece, r in rank.items()}


class Lattice:
    """All segmentations of a word into pieces with log probabilities."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._p = {piece: math.exp(score) for piece, score in scores.items()}
        self._longest = max(map(len, scores))

    def _arcs(self, text: str) -> list[list[tuple[int, float, list[str]]]]:
        """For each end: (start, probability, pieces) of what may stand there."""
        arcs: list[list[tuple[int, float, list[str]]]] = [[]]
        p = self._p
        for end in range(1, len(text) + 1):
            here = [(start, p[part], [part]) for start in range(max(0, end - self._longest), end)
                    if (part := text[start:end]) in p]
            if text[end - 1] not in p:
                own = [f"<0x{b:02X}>" for b in text[end - 1].encode("utf-8", "replace")]
                here.append((end - 1, math.prod(p[x] for x in own), own))
            arcs.append(here)
        return arcs

    def _forward(self, arcs: list[list[tuple[int, float, list[str]]]]) -> tuple[list[float], list[float]]:
        """Probabilities of all prefixes, scaled at each step; and the log of the scale up to each end."""
        alpha, log = [1.0], [0.0]
        for here in arcs[1:]:
            top = max(log[start] for start, _, _ in here)
            total = sum(alpha[start] * math.exp(log[start] - top) * p for start, p, _ in here)
            alpha.append(1.0)
            log.append(top + math.log(total))
        return alpha, log

    def log_probability(self, text: str) -> float:
        """Forward recursion in log space over every end inside the word."""
        return self._forward(self._arcs(text))[1][-1]

    def expected(self, text: str) -> Iterator[tuple[str, float]]:
        """Pieces with their expected number of uses over all segmentations."""
        arcs = self._arcs(text)
        _, log = self._forward(arcs)
        after = [-math.inf] * len(text) + [0.0]
        for end in range(len(text), 0, -1):
            if after[end] == -math.inf:
                continue
            for start, p, own in arcs[end]:
                here = math.log(p) + after[end]
                use = math.exp(log[start] + here - log[-1])
                for piece in own:
                    yield piece, use
                a, b = max(after[start], here), min(after[start], here)
                after[start] = a + math.log1p(math.exp(b - a)) if b > -math.inf else a


class WordLattices:
    """``Lattice`` over many words at once: words of one length share every step of the recursions.

    Substrings are looked up by a 64-bit hash of their characters. A length that few words have is left to ``Lattice``, so one
    very long word costs no array operation for each of its characters.
    """

    FEW = 12
    _SLOTS = 1 << 20

    def __init__(self, scores: dict[str, float]) -> None:
        self.pieces = list(scores)
        self._one = Lattice(scores)
        self._place = {piece: i for i, piece in enumerate(self.pieces)}
        sizes = np.array([len(x) for x in self.pieces])
        hashes = np.zeros(len(sizes), U)
        for size in set(sizes.tolist()):
            of_size = np.flatnonzero(sizes == size)
            hashes[of_size] = list(self._hashes(self._codes([self.pieces[i] for i in of_size])))[-1][:, 0]
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._maybe = np.zeros(self._SLOTS, bool)
        self._maybe[hashes % U(self._SLOTS)] = True
        self._longest = int(sizes.max())
        #: Log probabilities of the pieces, then of characters that are spelt in bytes.
        self._scores = np.array([*scores.values()])
        self._spelt: dict[int, tuple[int, list[int]]] = {}

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(U)

    def _hashes(self, codes: np.ndarray, longest: int | None = None) -> Iterator[np.ndarray]:
        """For each size from 1: the hashes of all substrings, by word and start."""
        found = np.zeros((len(codes), codes.shape[1] + 1), U)
        for size in range(1, min(codes.shape[1], longest or codes.shape[1]) + 1):
            found = mix(found[:, :-1] * BASE + codes[:, size - 1:] + U(size))
            yield found

    def _arcs(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each size from 1: the piece (-1: none) and its log probability, by start and word."""
        arcs = []
        for hashes in self._hashes(codes, self._longest):
            hashes = hashes.T
            piece = np.full(hashes.shape, -1)
            likely = self._maybe[hashes % U(self._SLOTS)]
            wanted = hashes[likely]
            at = np.minimum(np.searchsorted(self._sorted, wanted), len(self._sorted) - 1)
            piece[likely] = np.where(self._sorted[at] == wanted, self._order[at], -1)
            if not arcs and (piece < 0).any():
                own = codes.T[piece < 0]
                chars, place = np.unique(own, return_inverse=True)
                piece[piece < 0] = np.array([self._spell(c) for c in chars.tolist()])[place]
            arcs.append((piece, np.where(piece < 0, -np.inf, self._scores[piece])))
        return arcs

    def _spell(self, char: int) -> int:
        if char not in self._spelt:
            parts = [self._place[f"<0x{b:02X}>"] for b in chr(char).encode("utf-8", "replace")]
            self._spelt[char] = len(self._scores), parts
            self._scores = np.append(self._scores, self._scores[parts].sum())
        return self._spelt[char][0]

    def _by_length(self, words: list[str]) -> Iterator[np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        yield from np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else ()

    @staticmethod
    def _total(logs: list[np.ndarray]) -> np.ndarray:
        """Log of the sum of probabilities, word by word; an end that nothing reaches has probability 0."""
        logs = np.stack(logs)
        top = logs.max(axis=0)
        base = np.where(np.isinf(top), 0, top)
        with np.errstate(divide="ignore"):
            return base + np.log(np.exp(logs - base).sum(axis=0))

    def _forward(self, arcs: list[tuple[np.ndarray, np.ndarray]], length: int) -> list[np.ndarray]:
        log = [np.zeros(arcs[0][0].shape[1])]
        for end in range(1, length + 1):
            log.append(self._total([log[end - k] + arcs[k - 1][1][end - k] for k in range(1, min(end, len(arcs)) + 1)]))
        return log

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for group in self._by_length(words):
            same = [words[i] for i in group]
            if len(same) <= self.FEW:
                out[group] = [self._one.log_probability(x) for x in same]
            else:
                codes = self._codes(same)
                out[group] = self._forward(self._arcs(codes), codes.shape[1])[-1]
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """The expected number of uses of each piece in all ``words``, each taken as often as ``counts`` says."""
        uses = np.zeros(len(self.pieces))
        for group in self._by_length(words):
            same, often = [words[i] for i in group], counts[group].astype(float)
            if len(same) <= self.FEW:
                for word, n in zip(same, often, strict=True):
                    for piece, use in self._one.expected(word):
                        uses[self._place[piece]] += n * use
                continue
            codes = self._codes(same)
            length, arcs = codes.shape[1], self._arcs(codes)
            before = self._forward(arcs, length)
            after = [np.zeros(len(same))]  # from the end
            for start in range(length - 1, -1, -1):
                after.append(self._total([arcs[k - 1][1][start] + after[length - start - k]
                                          for k in range(1, min(length - start, len(arcs)) + 1)]))
            found = np.zeros(len(self._scores))
            for size, (piece, log) in enumerate(arcs, 1):
                for start in range(length - size + 1):
                    real = piece[start] >= 0
                    use = np.exp((before[start] + log[start] + after[length - start - size] - before[-1])[real])
                    found += np.bincount(piece[start][real], use * often[real], len(found))
            uses += found[: len(uses)]
            for place, parts in self._spelt.values():
                if place < len(found) and found[place]:
                    np.add.at(uses, parts, found[place])
        return uses


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def _spoken(words: pd.Series) -> list[str]:
    """Words as the pieces spell them, with the mark of a word's start."""
    return ["▁" + bytes(w).decode("utf-8", "replace") for w in words]


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words with their counts in the training texts and over all texts, summed within a task in bounded steps."""
    known: Counter[bytes] = Counter()
    other: set[bytes] = set()

    def out() -> pd.DataFrame:
        words = [*known, *other.difference(known)]
        frame = pd.DataFrame({"word": words, "n": [known[w] for w in words]}, columns=["word", "n"])
        known.clear(), other.clear()
        return frame.astype({"n": "int64"})

    for batch in batches:
        for text, held in zip(batch["text"], batch["held_out"], strict=True):
            words = _words(text)
            if held:
                other.update(words)
            else:
                known.update(words)
                known[END] += 1
            if len(known) + len(other) > HELD_WORDS:
                yield out()
    if known or other:
        yield out()


def score_texts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) under both models, fitted on the rows not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    counts = saved(docs.mapInPandas(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    first = spark.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = WordLattices(first.value)
        uses = np.zeros(len(lattices.pieces))
        for batch in batches:
            uses += lattices.expected(_spoken(batch["word"]), batch["n"].to_numpy())
        used = np.flatnonzero(uses)
        if len(used):
            yield pd.DataFrame({"piece": [lattices.pieces[i] for i in used], "uses": uses[used]})

    trained = counts.where((F.col("n") > 0) & (F.length("word") > 0))
    uses = {r["piece"]: r["uses"] for r in  # a row for each piece of the vocabulary at most
            trained.mapInPandas(expect, "piece string, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
            .collect()}
    ends = trained_ends(counts) + SMOOTHING
    mass = math.log(sum(uses.values()) + SMOOTHING * len(pieces) + ends)
    model = spark.sparkContext.broadcast({x: math.log(uses.get(x, 0.0) + SMOOTHING) - mass for x in pieces})
    end_score = (math.log(ends) - mass) / _LOG10
    floor = total + SMOOTHING * (distinct + 1)

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattices = WordLattices(model.value)
        for batch in batches:
            marginal = lattices.log_probabilities(_spoken(batch["word"])) / _LOG10
            marginal[batch["word"].map(len).to_numpy() == 0] = end_score
            yield batch.assign(base=np.log10((batch["n"] + SMOOTHING) / floor), lattice=marginal)

    values = saved(counts.mapInPandas(value, "word binary, n long, base double, lattice double"), "word-scores")
    often = values.where(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(FREQUENT)
    common = spark.sparkContext.broadcast(
        {bytes(r["word"]): (int(r["n"] > 0), r["base"], r["lattice"]) for r in often.collect()})
    end_values = (int(total > 0), math.log10((trained_ends(counts) + SMOOTHING) / floor), end_score)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each text with what its frequent words give, and one for each of its other words."""
        known = {**common.value, END: end_values}
        for batch in batches:
            rows = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                words = Counter(_words(text))
                words[END] += 1
                sums, rest = [0, 0.0, 0.0], []
                for word, n in words.items():
                    if (found := known.get(word)) is None:
                        rest.append((row, word, n, 0, 0.0, 0.0, 0))
                    else:
                        for k in range(3):
                            sums[k] += n * found[k]
                rows.append((row, None, 0, *sums, sum(words.values())))
                rows += rest
            yield pd.DataFrame(rows, columns=["row", "word", "times", "n_known", "base_score", "score", "n_tokens"])

    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    parts = saved(keyed.select("row", "text").mapInPandas(
        add, "row long, word binary, times long, n_known long, base_score double, score double, n_tokens long"), "parts")
    sums = ("n_known", "base_score", "score", "n_tokens")
    rare = parts.where("word is not null").join(values, "word").select(
        "row", (F.col("times") * (F.col("n") > 0).cast("long")).alias("n_known"),
        (F.col("times") * F.col("base")).alias("base_score"), (F.col("times") * F.col("lattice")).alias("score"),
        F.lit(0).cast("long").alias("n_tokens"))
    scored = parts.where("word is null").select("row", *sums).unionByName(rare).groupBy("row").agg(
        F.count_if(F.col("n_tokens") > 0).alias("copies"), *[F.sum(c).alias(c) for c in sums])
    return keyed.select("doc_id", "held_out", "row").join(scored, "row").select(
        "doc_id", "held_out", *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(total).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")])


def trained_ends(counts: DataFrame) -> int:
    """How many texts the models were fitted on."""
    row = counts.where(F.length("word") == 0).first()
    return row["n"] if row else 0


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Word-model and lattice-model scores of every document."""
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"), pieces_at())

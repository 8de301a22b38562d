"""The lattice model against a sum over all segmentations, with a small made-up vocabulary."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from textgate.llm.language_model import SMOOTHING, Lattice, WordLattices, score_texts

PIECES = {x: math.log(p) for x, p in {"▁": 0.2, "▁a": 0.1, "a": 0.2, "b": 0.1, "ab": 0.15, "ba": 0.05, "bab": 0.02}.items()}
PIECES |= {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}
TEXTS = ["abab ba", "b AB aab", "é ab", None, "", "abba bab bab", "aaa b c"]


def segmentations(word: str) -> list[list[str]]:
    """Every way to write ``word`` in pieces; a character that is no piece is spelt in bytes."""
    found = []
    for cuts in itertools.product((False, True), repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        parts = [word[a:b] for a, b in itertools.pairwise(edges)]
        spelt = [[x] if x in PIECES else [f"<0x{b:02X}>" for b in x.encode()] if len(x) == 1 else None for x in parts]
        if None not in spelt:
            found.append([p for x in spelt for p in x])
    return found


def probability(pieces: list[str], model: dict[str, float]) -> float:
    return math.exp(sum(model[x] for x in pieces))


def spoken(text: str | None) -> list[str]:
    return ["▁" + x for x in (text or "").lower().split()]


def test_scores_are_sums_over_all_segmentations(spark):
    train = [i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 5 != 1]
    words = Counter(x for i in train for x in spoken(TEXTS[i]))
    uses = Counter()
    for word, n in words.items():
        ways = segmentations(word)
        total = sum(probability(x, PIECES) for x in ways)
        for way in ways:
            for piece in way:
                uses[piece] += n * probability(way, PIECES) / total
    mass = sum(uses.values()) + SMOOTHING * (len(PIECES) + 1) + len(train)
    model = {x: math.log((uses[x] + SMOOTHING) / mass) for x in PIECES}
    end = math.log10((len(train) + SMOOTHING) / mass)

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_texts(docs, PIECES).collect()}
    for i, text in enumerate(TEXTS):
        want = end + sum(math.log10(sum(probability(x, model) for x in segmentations(w))) for w in spoken(text))
        assert found[i] == pytest.approx(want)


def test_many_words_at_once_equal_single_ones(monkeypatch):
    monkeypatch.setattr(WordLattices, "FEW", 0)
    words = ["▁" + "".join(x) for n in range(5) for x in itertools.product("abé", repeat=n)] + ["▁漢" + "ab" * 40]
    one, many = Lattice(PIECES), WordLattices(PIECES)
    assert many.log_probabilities(words) == pytest.approx([one.log_probability(x) for x in words])
    want = Counter()
    for n, word in enumerate(words):
        for piece, use in one.expected(word):
            want[piece] += n * use
    assert many.expected(words, np.arange(len(words))) == pytest.approx([want[x] for x in many.pieces])
    assert not len(many.log_probabilities([]))

"""The corpus operators against plain Python versions, over small made-up texts with nulls, ties and repeats."""

from __future__ import annotations

import collections
import hashlib
import html
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from textgate.llm import (
    byte_pairs,
    html_text,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_counts,
    vector_search,
)
from textgate.llm.suffixes import suffix_order
from textgate.llm.tables import saved

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near and exact copies, odd characters, empty and null texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    shared = prose(60)
    texts = [prose(rng.randint(30, 200)) for _ in range(40)]
    texts += [prose(20) + "\n" + shared + " " + prose(15) for _ in range(6)]
    near = texts[0].split()
    texts += [" ".join([*near[:20], "changed", *near[21:]]), texts[1], texts[1], texts[2].upper()]
    return [*texts, None, "", " \n\t ", "one", "ab" * 400, "\x1c 12 , don't <|endoftext|> 漢字 İ", "#" * 30, "a b c d e f g h " * 9]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, "other") for i, x in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_measures(docs, texts):
    found = by_id(quality.assess(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        repeated = {k + d for k in range(len(words) - 7) if windows[tuple(words[k: k + 8])] > 1 for d in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in quality.MEASURES[:5]) == want
        assert found[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found[i]["base_failed"] and found[i]["kept"])
    assert all(found[i]["kept"] for i in range(40))


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in sets):
            break
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


def test_near_duplicates_in_small_blocks(spark, monkeypatch):
    """Links that no bucket's first document shows are found, whatever the sizes of blocks."""
    rng = random.Random(5)
    text = [str(rng.random()) for _ in range(300)]
    rows = []
    for i in range(40):  # each differs from the next in one word, and from far ones in many
        text[(7 * i) % 300] = f"other{i}"
        rows.append((100 - i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BITS_BLOCK", 5)
    assert whole == {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {61}


def test_suffix_order():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40)))
        assert suffix_order(text) == sorted(range(len(text) + 1), key=lambda i: text[i:])


def test_repeated_passages_equal_all_windows(docs, texts):
    size = repeated_passages.LENGTH
    data = {i: (x or "").encode() for i, x in texts.items()}
    count = collections.Counter(x[k: k + size] for x in data.values() for k in range(len(x) - size + 1))
    found = by_id(repeated_passages.without_repeats(docs))
    for i, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for k in range(len(x) - size + 1):
            if count[x[k: k + size]] > 1:
                gone[k: k + size] = True
        kept = bytes(b for b, g in zip(x, gone, strict=False) if not g)
        spans = int(np.count_nonzero(gone[:-1] & ~np.r_[False, gone[:-2]])) if len(x) else 0
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(x), len(x) - len(kept), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert (row["text"] or "") == kept.decode("utf-8", "ignore")


def test_crowded_passages_are_sorted_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 8)
    rng = random.Random(11)
    core = bytes(rng.choice(b"abcdefgh") for _ in range(176))
    # Made-up surroundings: few letters, so that some windows are equal and some only begin alike.
    texts = [bytes(rng.choice(b"xy") for _ in range(24)) + core + bytes(rng.choice(b"xy") for _ in range(24))
             for _ in range(150)] + [b"x" * 24 + core + b"y" * 24] * 12
    records = [x for row, text in enumerate(texts) for x in repeated_passages._borders(row, text, 0, 24, 24)]
    assert len({x[0] for x in records}) == 1
    borders = spark.createDataFrame([(*x[:4], bytearray(x[4])) for x in records],
                                    "key long, row long, first long, size int, piece binary")
    few, known = repeated_passages.spread(borders)
    few = few.toPandas()
    assert few.groupby("key").size().max() <= 8
    found = {tuple(x) for x in repeated_passages._repeats(few).itertuples(index=False)} | {tuple(x) for x in known.collect()}
    windows = collections.Counter(x[k: k + 200] for x in texts for k in range(25))
    assert known.count() and found == {(i, k) for i, x in enumerate(texts) for k in range(25) if windows[x[k: k + 200]] > 1}


def test_packing_covers_every_id_once(docs, texts):
    words = packing.WordIds(packing.definition_at())
    rows = packing.pack(docs, packing.definition_at(), 64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        size = len(words.ids([text or ""])[0]) + 1
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == size
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_best_cuts_are_cheapest():
    rng = random.Random(5)
    for _ in range(100):
        places = sorted(rng.sample(range(1, 40), 9))
        penalties = [rng.randint(0, 5) for _ in places]
        length = max(8, *(b - a for a, b in zip([0, *places], places, strict=False)))

        def cost(cuts):
            return sum(length - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts, strict=False))

        options = [[p for k, p in enumerate(places[:-1]) if mask >> k & 1] + [places[-1]] for mask in range(256)]
        fit = [c for c in options if all(b - a <= length for a, b in zip([0, *c], c, strict=False))]
        assert cost(packing.best_cuts(places, penalties, length)) == min(map(cost, fit))


def test_byte_pairs_equal_the_library(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.ranks_at()
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.encoded(docs, ranks))
    for i, text in texts.items():
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == own.encode_ordinary(text or "")
        assert found[i]["decoded"] == (text or "").encode()


def test_lattice_sums_all_segmentations():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "ba": -3.0, "aba": -4.0}
    lattice = language_model.Lattice(scores)

    def total(text):
        return sum(math.exp(s) * total(text[len(p):]) for p, s in scores.items() if text.startswith(p)) if text else 1.0

    for text in ("a", "ab", "abab", "babaab"):
        assert math.isclose(lattice.log_probability(text), math.log(total(text)))
        uses = list(lattice.expected(text))
        assert math.isclose(sum(len(p) * n for p, n in uses), len(text))


def test_word_model_scores(docs, texts):
    found = by_id(language_model.score_texts(docs, language_model.pieces_at()))
    words = {i: [*WORD.findall((x or "").translate(LOWER)), None] for i, x in texts.items()}
    count = collections.Counter(w for i, own in words.items() if not found[i]["held_out"] for w in own)
    total = sum(count.values())
    for i, own in words.items():
        want = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert math.isclose(found[i]["base_score"], want, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
        assert found[i]["score"] < 0


def test_license_labels(spark):
    rows = [(1, "Released under the MIT License. Released under the MIT License."), (2, None), (3, "No terms here."),
            (4, "GNU General Public License, version 3 or later"), (5, "Apache License, Version 2.0; CC BY-NC 4.0")]
    found = by_id(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 1, 6, "mit")
    assert (found[2]["n_words"], found[2]["first_word"], found[2]["labels"]) == (0, None, "")
    assert found[3]["labels"] == "" and found[4]["labels"] == "gpl-3+"
    assert found[5]["base_labels"] == "apache-2,cc-by-nc"


def test_every_license_rule_passes_its_keywords():
    rules = licenses.by_keyword(licenses.signature_rules())
    versions = [(f"{name} version {v}", f"{label}-{v.replace(' ', '.')}") for label, names, vs in licenses.FAMILIES
                for name in spelled(names) for v in vs]
    singles = [(name, label) for label, names in licenses.SINGLE for name in spelled(names)]
    commons = [(f"{name} 4 0", f"cc-{short.replace(' ', '-')}-4.0") for short, long in licenses.CREATIVE_COMMONS
               for name in spelled(f"cc {short}|creative commons {long}")]
    for text, label in versions + singles + commons:
        assert [x[2] for x in licenses.detections(f"under {text}", rules)] == [label], text


@pytest.mark.parametrize(("text", "label"), [
    ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
     "(at your option) any later version.", "gpl-3+"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; version 2.1 of the License.", "lgpl-2.1"),
    ("GNU General Public License as published by the Free Software Foundation; either version 2, or (at your option) any "
     "later version", "gpl-2+"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
     "bsd-3"),
    ("see http://www.apache.org/licenses/LICENSE-2.0", "apache-2"),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa-4.0"),
    ("https://creativecommons.org/licenses/by/3.0/", "cc-by-3.0")])
def test_license_notices(text, label):
    words = " ".join(licenses.WORD.findall(text.lower()))
    assert [x[2] for x in licenses.detections(words, licenses.by_keyword(licenses.signature_rules()))] == [label]


def spelled(pattern: str) -> list[str]:
    """A text for each alternative of a license's names."""
    plain = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", pattern).replace("[cs]", "s").replace("?", "")
    return plain.split("|")


def test_page_text():
    body = "<h1>Tit&eacute;l</h1><p>First, long, paragraph with\n text that is, well, long enough.<p>Second <a href=x>link</a> one, and more."
    page = ("<body><header><p>Site, with, a, long, header, line</p></header><div class='cookie-notice'><p>We, use, cookies, ok?"
            f"</p></div><div id=content>{body}<ul><li>one<li>two</ul></div><div class=comments><p>I, a reader, think so, too."
            "</p></div><form><p>your, name, please</p></form><script>var t='</p>';</script></body>")
    assert html_text.main_text(page) == (
        "Titél\n\nFirst, long, paragraph with text that is, well, long enough.\n\nSecond link one, and more.\n\none\n\ntwo")
    for odd in (None, "", "<", "<p", "</p></div>", "<table><td>x", "<!-- open"):
        assert html.unescape(html_text.main_text(odd)) in ("", "x", "<", "<p")


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div><div>{}</div></div>", "{}"])
def test_page_text_keeps_short_sections(around):
    # Made-up paragraphs: the first section has six times as many as the second.
    long, short = ([f"{name} {i}, " + "some words, " * 30 + "end." for i in range(n)] for name, n in (("Long", 30), ("Short", 5)))
    section = lambda texts: "<div>" + "".join(f"<p>{x}</p>" for x in texts) + "</div>"
    article = "Some <i>loose</i> words." + section(long) + "<h3>More</h3>" + section(short) + "<ul><li>one<li>two</ul><table><tr><td>cell</table>"
    menu = "<div><a href=a>Home page</a> <a href=b>All the other pages</a></div>"
    page = f"<body>{menu}{around.format(article)}{menu}</body>"
    assert html_text.main_text(page).split("\n\n") == ["Some loose words.", *long, "More", *short, "one", "two", "cell"]


@pytest.mark.parametrize("wrapper", ["<div class='content has-sidebar'>", "<div class='page no-comments'>", "<form>",
                                     "<div id=overlay>", "<form><div class='widget'>", "<div class='comments'>"])
def test_page_text_in_a_wrapper(wrapper):
    # Made-up page: what is around the article is named like a part to leave out.
    texts = [f"Paragraph {i}, with, some, words, that, are, long, enough." for i in range(6)]
    article = "".join(f"<p>{x}</p>" for x in texts)
    page = f"<body>{wrapper}{article}<div class=sidebar><p>About me, and my other pages.</p></div>"
    assert html_text.main_text(page).split("\n\n") == texts


def test_page_text_leaves_out_long_comments():
    # Made-up page with more comments than article.
    article, comment = "<p>A short article, but, still, one.</p>" * 2, "<p>I, a reader, have a lot to say.</p>" * 20
    page = f"<body><div class='post has-comments'>{article}</div><div class=comments>{comment}</div></body>"
    assert html_text.main_text(page) == "\n\n".join(["A short article, but, still, one."] * 2)


@pytest.mark.parametrize("block", [vector_search.BLOCK, 20])
def test_nearest_vectors_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 4, 6) / 10).tolist()) for i in range(120)]
    rows += [(200, None), (201, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(256 * np.float32(x).astype(float)).astype(int) for i, x in rows[:120]}
    want = set()
    for q in range(0, 120, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.nearest(vectors, vectors.where(F.expr("vec_id % 50 = 0"))).collect()} == want


def test_token_counts_across_blocks(spark):
    ids = lambda *x: bytearray(np.array(x, "<u2").tobytes())
    files = spark.createDataFrame([("a", ids(5, 0, 0, 7, 8, 9, 9, 9, 0, 4)), ("b", ids()), ("c", ids(1, 0) + b"\5")],
                                  "path string, content binary")
    found = {(r["path"], r["document"], r["start"], r["n_tokens"], r["ended"])
             for r in token_counts.document_lengths(files, 0, 3).collect()}
    assert found == {("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 5, True), ("a", 3, 9, 1, False),
                     ("c", 0, 0, 1, True)}


@pytest.mark.parametrize("job", [
    lambda d: quality.assess(d), lambda d: near_duplicates.near_duplicates(d), lambda d: packing.pack(d, packing.definition_at()),
    lambda d: repeated_passages.without_repeats(d), lambda d: licenses.scan(d),
    lambda d: language_model.score_texts(d, language_model.pieces_at()), lambda d: byte_pairs.encoded(d, byte_pairs.ranks_at())])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, kept string")).count() == 0


def test_pipeline_keeps_one_copy(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after


def test_pipeline_drops_documents_four_fifths_alike(spark):
    import corpus_pipeline

    words = [f"word{i}" for i in range(204)]
    changed = [*words[:100], *(f"other{i}" for i in range(14)), *words[114:]]  # 182 of 218 shingles are shared: 0.83
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 2


def test_pipeline_keeps_one_of_repeated_rows(spark):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en"), (2, None, "en"), (2, None, "en")],
                                 "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = saved(stage(spark, docs, ""), "stage")
    assert sorted(tuple(r) for r in docs.select("doc_id", "text").collect()) == [(1, text), (2, None)]


@pytest.mark.parametrize("job", [quality.assess, repeated_passages.without_repeats])
def test_columns_named_as_working_columns_stay(spark, job):
    names = ["_q", "_full", "_h", "_w", "_good", "_all", "own", "_row", "_known", "_codes", "_starts", "_borders", "a.b"]
    docs = spark.createDataFrame([(1, "One two. " * 40, *names)], ["doc_id", "text", *names])
    row = job(docs).collect()[0]
    assert [row[c] for c in names] == names


def brute_places(text: str) -> list[tuple[int, int, str]]:
    words = text.split(" ")
    return sorted((i, i + len(p) - 1, label) for phrase, label in licenses.BASE_PHRASES.items() for p in [phrase.split(" ")]
                  for i in range(len(words)) if words[i: i + len(p)] == p)


def test_phrase_places_equal_all_word_positions():
    rng = random.Random(4)
    pool = " ".join(licenses.BASE_PHRASES).split(" ")
    for _ in range(200):
        text = " ".join(rng.choice([*pool, *licenses.BASE_PHRASES, "x"]) for _ in range(rng.randint(0, 40)))
        assert sorted(licenses.phrase_places(text)) == brute_places(text)
    text = " ".join(["under the mit license"] * 80_000)
    assert len(licenses.phrase_places(text)) == 80_000


@pytest.mark.parametrize(("line", "bad"), [
    # Made-up lines, one or two for each rule.
    ("A plain sentence, nothing else.", False), ("#$%# * <a> | &&", True), ("words " * 60, True), ("words. " * 60, False),
    ("ALL OF THIS LINE IS LOUD", True), ("TOO SHORT", False), ("Home | News | Sport | Mail", True),
    ("One | two", True), ("Long entries, " * 12 + "» more » and » more.", False),
    ("Please accept cookies to go on.", True), ("He did not subscribe to our view.", True), ("A signing in the town.", False)])
def test_line_rules(spark, line, bad):
    docs = spark.createDataFrame([(line,)], "line string")
    assert docs.select(quality.bad_line(F.col("line"))).first()[0] is bad


def test_documents_that_lose_too_much_are_rejected(spark):
    good, menu = " ".join(f"word{i}" for i in range(24)) + ".", "Home | News | Sport | Mail"
    texts = [good + "\n" + menu, "\n".join([good, *[f"{menu} {i}" for i in range(12)]])]
    found = by_id(quality.assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert (found[0]["kept"], found[0]["clean_text"], found[0]["lost_chars"]) == (True, good, len(menu))
    assert not found[1]["base_failed"] and not found[1]["kept"]

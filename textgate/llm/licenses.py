"""License detection by ordered signature rules over normalised words.

Rules are regular expressions over a text's words, joined by single blanks. A rule is tried only on texts that hold one
of its keywords, which are taken from its own expression. Overlapping detections are settled in order: a match inside a
longer one is dropped, and of two matches of the same words the rule of higher priority stays. Null and empty texts have
no words and no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm.hashing import LOWER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases whose every occurrence is counted and whose label always stays.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Families of numbered licenses: label, names in running text (regular expressions), versions.
FAMILIES = (
    ("gpl", r"gnu general public licen[cs]e|gnu gpl|gpl", ("1", "2", "3")),
    ("lgpl", r"gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl", ("2", "2 1", "3")),
    ("agpl", r"gnu affero general public licen[cs]e|gnu agpl|agpl", ("1", "3")),
    ("gfdl", r"gnu free documentation licen[cs]e|gfdl", ("1 1", "1 2", "1 3")),
    ("apache", r"apache(?: software)? licen[cs]e", ("1", "1 1", "2")),
    ("mpl", r"mozilla public licen[cs]e|mpl", ("1", "1 1", "2")),
    ("epl", r"eclipse public licen[cs]e|epl", ("1", "2")),
    ("cpl", r"common public licen[cs]e", ("0 5", "1")),
    ("eupl", r"european union public licen[cs]e|eupl", ("1", "1 1", "1 2")),
    ("cddl", r"common development and distribution licen[cs]e|cddl", ("1", "1 1")),
    ("artistic", r"artistic licen[cs]e", ("1", "2")),
    ("afl", r"academic free licen[cs]e", ("1 1", "1 2", "2", "2 1", "3")),
    ("osl", r"open software licen[cs]e", ("1", "1 1", "2", "2 1", "3")),
    ("bsl", r"boost software licen[cs]e", ("1",)),
    ("lppl", r"latex project public licen[cs]e|lppl", ("1", "1 1", "1 2", "1 3")),
    ("ofl", r"sil open font licen[cs]e", ("1", "1 1")),
    ("zpl", r"zope public licen[cs]e", ("1 1", "2", "2 1")),
    ("python", r"python software foundation licen[cs]e|psf licen[cs]e", ("2",)),
    ("php", r"php licen[cs]e", ("3", "3 01")),
    ("cecill", r"cecill", ("1", "1 1", "2", "2 1")),
    ("busl", r"business source licen[cs]e", ("1", "1 1")),
    ("sspl", r"server side public licen[cs]e|sspl", ("1",)),
    ("odbl", r"open database licen[cs]e|odbl", ("1",)),
)
#: Licenses without versions.
SINGLE = (
    ("mit", r"mit licen[cs]e|licen[cs]ed under mit|permission is hereby granted free of charge to any person obtaining"),
    ("bsd-2", r"(?:2|two) clause bsd|bsd 2(?: clause)?|simplified bsd licen[cs]e"),
    ("bsd-3", r"(?:3|three) clause bsd|bsd 3(?: clause)?|(?:new|revised|modified) bsd licen[cs]e"),
    ("bsd-4", r"(?:4|four) clause bsd|bsd 4 clause|original bsd licen[cs]e"),
    ("bsd", r"bsd licen[cs]e|redistribution and use in source and binary forms with or without modification"),
    ("isc", r"isc licen[cs]e|permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", r"zlib licen[cs]e|zlib libpng licen[cs]e"), ("unlicense", r"the unlicense"),
    ("wtfpl", r"do what the fuck you want to public licen[cs]e|wtfpl"), ("beerware", r"beer ware licen[cs]e"),
    ("openssl", r"openssl licen[cs]e"), ("json", r"the software shall be used for good not evil"),
    ("cc0", r"cc0|cc zero|creative commons zero"), ("ms-pl", r"microsoft public licen[cs]e"),
    ("ms-rl", r"microsoft reciprocal licen[cs]e"), ("public-domain", r"(?:in|into|to) the public domain"),
    ("all-rights-reserved", r"all rights reserved"), ("proprietary", r"proprietary and confidential"),
)
#: Sentences of license texts and file headers, and addresses, that stand for one license.
NOTICES = (
    ("bsd-3", r"neither the names? of .{1,200}? (?:may|nor the names of its contributors may) be used to endorse or promote"),
    ("bsd-4", r"all advertising materials mentioning features or use of this software must display"),
    ("zlib", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("bsl-1", r"obtaining a copy of the software and accompanying documentation covered by this licen[cs]e"),
    ("mpl-2", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public licen[cs]e version 1 1"),
    ("openssl", r"this product includes software developed by the openssl project"),
    ("apache-2", r"apache org licen[cs]es licen[cs]e 2 0"), ("mit", r"opensource org licen[cs]es? mit"),
    ("isc", r"opensource org licen[cs]es? isc"), ("cc0", r"creativecommons org publicdomain zero 1 0"),
)
#: What stands between the name of a GNU license and its version in the usual notice, and after the version.
PUBLISHED = r" as published by the free software foundation(?: either| only)?"
LATER = r" or (?:at your option )?(?:any )?later(?: version)?"
#: Creative Commons terms in their official order, with their names in running text.
CREATIVE_COMMONS = (
    ("by", "attribution"), ("by nc", "attribution non ?commercial"), ("by nd", "attribution no ?deriv(?:ative)?s"),
    ("by sa", "attribution share ?alike"), ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
    ("by nc sa", "attribution non ?commercial share ?alike"),
)
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern[str]
    keywords: tuple[str, ...]  # every match holds one of them
    priority: int


def keywords(text: str) -> tuple[str, ...]:
    """The longest fixed part of each alternative of a pattern, whose groups hold no further groups."""
    flat = re.sub(r"\(\?[:!][^()]*\)\??|\[[^]]*\]\??|.\?", "\0", text)
    return tuple(dict.fromkeys(max(x.split("\0"), key=len) for x in flat.split("|")))


def signature_rules() -> list[Rule]:
    """All rules in order of priority: exact versions, then families and names, then general notices."""
    exact, named = [], []
    for family, names, versions in FAMILIES:
        for version in versions:
            tail = rf"(?: v| version)? ?v?{version}" + (r"(?: 0)?" if " " not in version else "") + r"(?! \d)"
            exact.append((f"{family}-{version.replace(' ', '.')}", rf"(?:{names}){tail}", names))
            exact.append((f"{family}-{version.replace(' ', '.')}+", rf"(?:{names}){tail}{LATER}", names))
            if family in ("gpl", "lgpl", "agpl"):
                notice = rf"(?:{names}){PUBLISHED}{tail}(?: of the licen[cs]e)?"
                exact.append((f"{family}-{version.replace(' ', '.')}", notice, names))
                exact.append((f"{family}-{version.replace(' ', '.')}+", notice + LATER, names))
        named.append((family, names, names))
    for short, long in CREATIVE_COMMONS:
        names = f"cc {short}|creative commons {long}"
        name, text = f"cc-{short.replace(' ', '-')}", rf"(?:{names})(?! (?:nc|nd|sa)\b)"
        exact += [(f"{name}-{v.replace(' ', '.')}", rf"{text}(?: licen[cs]e)? {v}", names) for v in
                  CREATIVE_COMMONS_VERSIONS]
        address = f"creativecommons org licenses {short}"
        exact += [(f"{name}-{v.replace(' ', '.')}", f"{address} {v}", address) for v in CREATIVE_COMMONS_VERSIONS]
        named.append((name, text, names))
    named += [(label, text, text) for label, text in NOTICES + SINGLE]
    return [Rule(label, re.compile(rf"(?<!\S)(?:{text})(?!\S)"), keywords(names), i)
            for i, (label, text, names) in enumerate(exact + named)]


def by_keyword(rules: list[Rule]) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        for keyword in rule.keywords:
            grouped.setdefault(keyword, []).append(rule)
    return grouped


def detections(words: str, rules: dict[str, list[Rule]]) -> list[tuple[int, int, str]]:
    """(start, end, label) of the matches left after suppression, by place; ``words`` are joined by blanks."""
    likely = {rule for keyword, own in rules.items() if keyword in words for rule in own}
    found = [(m.start(), -m.end(), rule.priority, rule.label) for rule in likely for m in rule.pattern.finditer(words)]
    kept, reach = [], -1
    for start, end, _, label in sorted(found):  # a match inside another one starts later or ends earlier
        if -end > reach:
            kept.append((start, -end, label))
            reach = -end
    return kept


def phrase_places(words: str) -> list[tuple[int, int, str]]:
    """(first word, last word, label) of every place of a base phrase, counted in words from 0."""
    padded, out = f" {words} ", []
    for phrase, label in BASE_PHRASES.items():
        at, before, first = padded.find(f" {phrase} "), 0, 0
        while at >= 0:
            first += padded.count(" ", before, at)
            before = at
            out.append((first, first + phrase.count(" "), label))
            at = padded.find(f" {phrase} ", at + 1)
    return out


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<start:int,end:int,label:string>>")


def scan(docs: DataFrame) -> DataFrame:
    """License places and labels of every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are character offsets in the normalised words. ``score`` is the share of distinct labels that name a
    version or a base phrase, 0 without labels.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = by_keyword(signature_rules())
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "replace"))
                words = " ".join(found)
                base, spans = phrase_places(words), detections(words, rules)
                starts, sure = [x[0] for x in base], {x[2] for x in base}
                labels = sure | {x[2] for x in spans}
                clear = sum(label in sure or label[-1].isdigit() for label in labels)
                rows.append((doc_id, len(found), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(sure)), ",".join(sorted(labels)), clear / max(1, len(labels)),
                             [{"start": a, "end": b, "label": x} for a, b, x in spans]))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                              "labels", "score", "spans"])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, RESULT)


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """License labels of every document."""
    return scan(spark.read.parquet(f"{base}/documents.parquet")).drop("spans")

"""Literal substring matching of strings against word lists.

A string hits a list when it contains one of the list's terms as a literal substring. Lists that
ignore case compare the Unicode lowercase of both sides (Spark's ``lower``, which applies the full
default mapping: 'İ' becomes 'i' plus U+0307, a final 'Σ' becomes 'ς'); there is no case folding,
trimming or normalisation, and no word boundaries or regex.

Strings are tested one by one, yet the work is done on a single string per row: the strings are
joined with a separator character that occurs in no term (chosen at plan time), so no match can
cross from one string into the next, and the joined text is lowercased once. The separator is a
control character, which is neither cased nor case-ignorable, so lowercasing the joined text
gives the same characters as lowercasing each string alone (a final sigma stays final).

Two strategies compute the same booleans:

* ``native``: ``contains`` of each term on the joined text, ORed, with the text computed once
  per row; the fastest choice for short lists.
* ``automaton``: a single Aho-Corasick pass over the joined text in an Arrow-batched
  ``pandas_udf``. The term set is shipped once per executor as a broadcast variable, so the cost
  per row does not grow with the number of terms. All lists of one case mode share one automaton
  whose outputs name the lists each term belongs to, so several lists cost one pass.

``strategy="auto"`` picks native up to ``native_max_terms`` terms per case mode and the automaton
above that. Term sets are bounded before they are broadcast (see ``BroadcastLimits``); lists over
the bound go through the distributed join in :mod:`textgate.operators.large_lists` instead.
"""

from __future__ import annotations

import logging
import sys
import types
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from os.path import commonprefix

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

try:  # the automaton strategy needs pyahocorasick on the executors
    import ahocorasick

    HAVE_AUTOMATON = True
except ImportError:
    ahocorasick = None
    HAVE_AUTOMATON = False

log = logging.getLogger(__name__)

NATIVE_MAX_TERMS = 32
#: How many first characters of each term an automaton holds.
HEAD = 6


class InvalidTermsError(ValueError):
    """A word list holds a null or empty term and cannot be loaded."""


@dataclass(frozen=True)
class WordList:
    """A named list of normalised, distinct terms with its case rule.

    ``terms`` are already normalised: lowercased when the list ignores case, as given otherwise.
    """

    name: str
    terms: tuple[str, ...]
    case_sensitive: bool = False
    deep: bool = True

    @staticmethod
    def of(name: str, words: Iterable[str | None], case_sensitive: bool = False,
           deep: bool = True) -> "WordList":
        """Build a list from raw words: reject null or empty words, normalise and deduplicate."""
        words = list(words)
        bad = [w for w in words if w is None or w == ""]
        if bad:
            raise InvalidTermsError(f"Invalid patterns: list {name!r} holds a null or empty term")
        seen: dict[str, None] = {}
        for w in words:
            seen.setdefault(w if case_sensitive else w.lower(), None)
        return WordList(name, tuple(seen), case_sensitive, deep)


@dataclass(frozen=True)
class BroadcastLimits:
    """Upper bound on the term set a single automaton may ship to every executor.

    Every Python worker of an executor holds the broadcast terms and its own automaton of their
    first characters, so the bound is set by worker memory, not by the broadcast itself.
    """

    max_terms: int = 500_000
    max_chars: int = 16 * 1024 * 1024

    def admits(self, n_terms: int, n_chars: int) -> bool:
        return n_terms <= self.max_terms and n_chars <= self.max_chars


def lowered(strings: Column) -> Column:
    """The Unicode lowercase of every element of an ``array<string>``."""
    return F.transform(strings, lambda s: F.lower(s))


# Candidate separators: control characters, never cased and never case-ignorable.
_SEPARATORS = [chr(c) for c in range(0x00, 0x20)]


def separator_for(terms: Iterable[str]) -> str | None:
    """A separator character that occurs in none of ``terms`` (None if every candidate does)."""
    used = set()
    for t in terms:
        used.update(ch for ch in t if ch < " ")
    for sep in _SEPARATORS:
        if sep not in used:
            return sep
    return None


def joined(strings: Column, sep: str, case_sensitive: bool) -> Column:
    """The strings joined by ``sep`` (nulls skipped), lowercased unless ``case_sensitive``."""
    text = F.array_join(strings, sep)
    return text if case_sensitive else F.lower(text)


def native_contains(text: Column, terms: Sequence[str]) -> Column:
    """True when ``text`` contains some term; never null.

    The text is bound once as the single element of an array, so however many terms are
    tested, the expression producing it (which may parse JSON) is evaluated once per row.
    """
    if not terms:
        return F.lit(False)
    if len(terms) == 1:
        return F.coalesce(text.contains(F.lit(terms[0])), F.lit(False))
    return F.coalesce(F.exists(F.array(text), lambda t: _any_term(t, terms)), F.lit(False))


def _any_term(s: Column, terms: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [s.contains(F.lit(t)) for t in terms])


def native_any(strings: Column, terms: Sequence[str]) -> Column:
    """True when some element of ``strings`` contains some term; never null."""
    if not terms:
        return F.lit(False)
    return F.coalesce(F.exists(strings, lambda s: _any_term(s, terms)), F.lit(False))


def native_first(strings: Column, terms: Sequence[str]) -> Column:
    """1-based index of the first element of ``strings`` that contains a term, or 0."""
    if not terms:
        return F.lit(0)
    flags = F.transform(strings, lambda s: F.coalesce(_any_term(s, terms), F.lit(False)))
    return F.coalesce(F.array_position(flags, F.lit(True)), F.lit(0)).cast("int")


# --- automaton strategy ---------------------------------------------------------------------

_CACHE_MODULE = "_textgate_worker_cache"


def _worker_automata() -> dict:
    """Automata already built in this Python worker, keyed by term-table token.

    The UDF code is shipped by value (see the end of this module), so the cache lives in a small
    registry module of the worker process and survives from one task to the next.
    """
    mod = sys.modules.get(_CACHE_MODULE)
    if mod is None:
        mod = types.ModuleType(_CACHE_MODULE)
        mod.automata = {}
        sys.modules[_CACHE_MODULE] = mod
    return mod.automata


class TermFinder:
    """Finds every term in a text.

    The automaton only knows how terms begin, which takes little memory however many and long they are. Where a term
    may begin, the text is compared with the sorted terms."""

    def __init__(self, terms: Sequence[str], reports: Sequence[object]) -> None:
        import ahocorasick as aho

        self.terms, self.reports = terms, reports
        self.longest = max(map(len, terms), default=0)
        self.heads = aho.Automaton(aho.STORE_LENGTH)
        for term in terms:
            self.heads.add_word(term[:HEAD])
        self.heads.make_automaton()

    def iter(self, text: str) -> Iterator[object]:
        """What each match in ``text`` reports."""
        for end, size in self.heads.iter(text):
            at = end - size + 1
            rest = text[at: at + self.longest] if size == HEAD else text[at: end + 1]
            while len(rest) >= size:
                # every term that ``rest`` begins with is also a beginning of the last term up to ``rest``
                last = bisect_right(self.terms, rest) - 1
                if last < 0:
                    break
                term = self.terms[last]
                if rest.startswith(term):
                    yield self.reports[last]
                    rest = term[:-1]
                else:
                    rest = commonprefix((rest, term))


def _automaton(bc, token: str) -> TermFinder:
    """Build, once per Python worker, the automaton for the broadcast term table ``token``."""
    cache = _worker_automata()
    if token not in cache:
        cache[token] = TermFinder(*bc.value)
    return cache[token]


def _lists_hit(auto, text, n_lists: int) -> list[int]:
    found: set[int] = set()
    if not text:
        return []
    for owners in auto.iter(text):
        found.update(owners)
        if len(found) == n_lists:
            break
    return sorted(found)


def _first_hit(auto, arr) -> int:
    if arr is None:
        return 0
    for i, s in enumerate(arr):
        if s and next(auto.iter(s), None) is not None:
            return i + 1
    return 0


def _lists_udf(bc, token: str, n_lists: int):
    @F.pandas_udf("array<int>")
    def lists_hit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        auto = _automaton(bc, token)
        for texts in batches:
            yield texts.map(lambda text: _lists_hit(auto, text, n_lists))

    return lists_hit


def _first_udf(bc, token: str):
    @F.pandas_udf("int")
    def first_hit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        auto = _automaton(bc, token)
        for arrays in batches:
            yield arrays.map(lambda arr: _first_hit(auto, arr)).astype("int32")

    return first_hit


def _firsts_udf(bc, token: str, n_lists: int):
    @F.pandas_udf("array<int>")
    def firsts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        auto = _automaton(bc, token)

        def one(strings) -> list[int]:
            found = [0] * n_lists
            for i, s in enumerate(strings if strings is not None else (), 1):
                for owner in _lists_hit(auto, s, n_lists):
                    found[owner] = found[owner] or i
                if all(found):
                    break
            return found

        for arrays in batches:
            yield arrays.map(one)

    return firsts


def _terms_udf(bc, token: str):
    @F.pandas_udf("array<string>")
    def terms_found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        auto = _automaton(bc, token)
        for texts in batches:
            yield texts.map(lambda text: sorted(set(auto.iter(text))) if text else [])

    # a deterministic function would run again, in a worker of its own, for each filter on its result
    return terms_found.asNondeterministic()


def ship(spark: SparkSession, table: dict[str, object]) -> tuple:
    """``table`` (term -> what its matches report) as a broadcast with the token of its automaton."""
    key = (spark.sparkContext.applicationId, tuple((t, o if isinstance(o, str) else tuple(o)) for t, o in table.items()))
    if key not in _SHIPPED:
        terms, shared = sorted(table), {}
        reports = [shared.setdefault(r, r) for r in (o if isinstance(o, str) else tuple(o) for o in map(table.get, terms))]
        _SHIPPED[key] = (spark.sparkContext.broadcast((terms, reports)), uuid.uuid4().hex)
    return _SHIPPED[key]


def terms_in(spark: SparkSession, strings: Column, terms: Sequence[str], case_sensitive: bool) -> Column:
    """Every one of ``terms`` that some string contains, as a sorted ``array<string>``; never null.

    Overlapping terms and terms inside others are all found. ``terms`` are normalised already and were checked against
    ``BroadcastLimits``."""
    if not terms:
        return F.array().cast("array<string>")
    sep = separator_for(terms)
    if sep is None or not HAVE_AUTOMATON:
        arr = strings if case_sensitive else lowered(strings)
        return F.array_sort(F.filter(F.lit(list(terms)), lambda t: F.coalesce(
            F.exists(arr, lambda s: s.contains(t)), F.lit(False))))
    return _terms_udf(*ship(spark, {t: t for t in terms}))(joined(strings, sep, case_sensitive))


# --- compiled matcher -----------------------------------------------------------------------

# Term tables already broadcast in this application: the same lists reuse one broadcast, so
# executors receive them once and each Python worker builds their automaton once.
_SHIPPED: dict[tuple, tuple] = {}


@dataclass
class Matcher:
    """Word lists compiled for one Spark session.

    ``hits(strings)`` gives one boolean Column per list name for an ``array<string>`` of raw
    strings; lists that ignore case see the lowercase of those strings, computed once per row.
    """

    spark: SparkSession
    lists: list[WordList]
    strategy: str = "auto"
    native_max_terms: int = NATIVE_MAX_TERMS
    limits: BroadcastLimits = field(default_factory=BroadcastLimits)

    def __post_init__(self) -> None:
        if self.strategy not in ("auto", "native", "automaton"):
            raise ValueError(f"unknown strategy {self.strategy!r}")
        names = [wl.name for wl in self.lists]
        if len(set(names)) != len(names):
            raise ValueError("list names must be unique")
        self._broadcasts: dict[bool, object] = {}

    def _mode_lists(self, case_sensitive: bool) -> list[WordList]:
        return [wl for wl in self.lists if wl.case_sensitive == case_sensitive]

    def uses_automaton(self, case_sensitive: bool) -> bool:
        group = self._mode_lists(case_sensitive)
        n_terms = sum(len(wl.terms) for wl in group)
        if n_terms == 0 or self.strategy == "native":
            return False
        if not HAVE_AUTOMATON:
            log.warning("pyahocorasick is not installed; matching %d terms natively", n_terms)
            return False
        if self.strategy == "automaton":
            return True
        return n_terms > self.native_max_terms

    def _broadcast(self, case_sensitive: bool):
        bc = self._broadcasts.get(case_sensitive)
        if bc is None:
            group = self._mode_lists(case_sensitive)
            owners: dict[str, list[int]] = {}
            for i, wl in enumerate(group):
                for t in wl.terms:
                    owners.setdefault(t, []).append(i)
            n_chars = sum(len(t) for t in owners)
            if not self.limits.admits(len(owners), n_chars):
                raise ValueError(
                    f"{len(owners)} terms ({n_chars} characters) exceed the broadcast bound; "
                    "use textgate.operators.large_lists for lists of this size")
            bc = self._broadcasts[case_sensitive] = ship(self.spark, owners)
        return bc

    def hits(self, strings: Column) -> dict[str, Column]:
        """One never-null boolean Column per list: does some string hit that list?"""
        out: dict[str, Column] = {}
        for case_sensitive in (False, True):
            group = self._mode_lists(case_sensitive)
            if not group:
                continue
            sep = separator_for(t for wl in group for t in wl.terms)
            if sep is None:
                arr = strings if case_sensitive else lowered(strings)
                for wl in group:
                    out[wl.name] = native_any(arr, wl.terms)
                continue
            text = joined(strings, sep, case_sensitive)
            if self.uses_automaton(case_sensitive):
                found = _lists_udf(*self._broadcast(case_sensitive), len(group))(text)
                for i, wl in enumerate(group):
                    out[wl.name] = F.array_contains(found, F.lit(i)) if wl.terms else F.lit(False)
            else:
                for wl in group:
                    out[wl.name] = native_contains(text, wl.terms)
        return {wl.name: out[wl.name] for wl in self.lists}

    def hit(self, strings: Column) -> Column:
        """True when some string hits some list."""
        cols = list(self.hits(strings).values())
        if not cols:
            return F.lit(False)
        return reduce(lambda a, b: a | b, cols)

    def first_hit(self, strings: Column) -> Column:
        """1-based index of the first string that hits the (single) list, 0 when none does."""
        if len(self.lists) != 1:
            raise ValueError("first_hit needs exactly one list")
        wl = self.lists[0]
        arr = strings if wl.case_sensitive else lowered(strings)
        if self.uses_automaton(wl.case_sensitive):
            return _first_udf(*self._broadcast(wl.case_sensitive))(arr)
        return native_first(arr, wl.terms)


def first_hits(matcher: Matcher, strings: Column) -> dict[str, Column]:
    """For each list of ``matcher``, the 1-based index of the first string that hits it, or 0: one pass for all lists."""
    out: dict[str, Column] = {}
    for case_sensitive in (False, True):
        group = [wl for wl in matcher.lists if wl.case_sensitive == case_sensitive]
        arr = strings if case_sensitive else lowered(strings)
        if matcher.uses_automaton(case_sensitive):
            firsts = _firsts_udf(*matcher._broadcast(case_sensitive), len(group))(arr)
            out.update({wl.name: F.get(firsts, F.lit(i)) for i, wl in enumerate(group)})
        else:
            out.update({wl.name: native_first(arr, wl.terms) for wl in group})
    return out


def any_match(strings: Column, terms: Sequence[str], case_sensitive: bool = False) -> Column:
    """Native test of an ``array<string>`` against a short Python list of raw words."""
    wl = WordList.of("terms", terms, case_sensitive)
    arr = strings if case_sensitive else lowered(strings)
    return native_any(arr, wl.terms)


# Ship this module's UDF helpers by value, so executors need pandas and pyahocorasick but not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

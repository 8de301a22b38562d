"""Single terms give the same results by the distributed join as by the broadcast automaton."""

from __future__ import annotations

import pytest

from compare import diff, rows_of
from textgate.functions.match import BroadcastLimits
from textgate.functions.disguise import undisguised
from textgate.plans import policies


@pytest.mark.parametrize("job", [
                                 policies.screen_request_fields_by_plugin,
                                 policies.list_hit_counts])
@pytest.mark.parametrize("max_terms", [5, 60])  # beyond the bound: every list, and only the lists together
def test_lists_beyond_the_bound(spark, sf0001, job, max_terms):
    want = rows_of(job(spark, sf0001))
    got = rows_of(job(spark, sf0001, limits=BroadcastLimits(max_terms=max_terms)))
    assert got == want, diff(got, want)


def test_disguises_are_dropped():
    # made-up spellings of one word
    for text in ("\uff44\uff4f\uff58\uff58", "d\u00f3xx", "do\u200bxx", "DOXX"):
        assert undisguised(text) == "doxx"
    assert undisguised("a\u00a0 \u2003b\x1cc") == "a b\x1cc"
    assert undisguised("\u00adStra\u00dfe") == "strasse"

"""Page texts against the articles of the given pages, and on long broken markup."""

from __future__ import annotations

import html
import re
import time

import pytest

from textgate.llm.html_text import main_text, page_texts

ARTICLE = re.compile(r"<article>(.*?)(?:</article>|<footer|$)", re.S)


def letters(text: str) -> str:
    return "".join(text.split())


def test_given_pages_give_their_articles(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = {r["page_id"]: r["text"] for r in page_texts(spark, sf001).collect()}
    assert found.keys() == pages.keys()
    for page_id, page in pages.items():
        article = ARTICLE.search(page or "")
        assert article is None or letters(found[page_id]) == letters(html.unescape(re.sub("<[^>]*>", " ", article[1])))


@pytest.mark.parametrize("name", ["ad", "ads top", "sponsored", "cookie-notice"])
def test_notices_longer_than_the_article_are_left_out(name):
    # Made-up page: what stands beside the article is named as an advert or notice, and longer.
    page = f"<body><div class='{name}'><p>{'Buy, this, now. ' * 20}</p></div><article><h1>News</h1><p>Short.</p></article></body>"
    assert main_text(page) == "News\n\nShort."


@pytest.mark.parametrize("markup", [
    "<a " * 330_000, '<a "' * 250_000, "<!x" * 330_000, "<textarea>" * 100_000, "<nav>" + "<b>" * 100_000 + "</i>" * 100_000,
    "<b>" * 50_000 + "<p></p>" * 50_000, "<div>" * 100_000 + "</b>" * 100_000])
def test_long_broken_markup_takes_seconds(markup):
    began = time.process_time()
    assert main_text("<p>Text.</p>" + markup) == "Text."
    assert time.process_time() - began < 30  # minutes or hours if anything were read again and again

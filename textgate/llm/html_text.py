"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to its ancestors: all to the parent, half to the grandparent, a
third to the next and so on. A container's points are discounted by the share of its text that stands in links. The
best container leads to the article: all text of the enclosing article or main element is kept, and what stands beside
the container or beside one of its ancestors, unless it is mostly links. Menus, headers, footers, sidebars, notices, adverts,
forms and comments are left out by their tag, role, class or id. A form, role, class or id does not count where the element
is wrapped around the article: where it holds more text than all that is beyond doubt, and has an article element or a heading
if the rest has one. Adverts are always left out.

A null or empty page has an empty text. Markup that is never closed ends with its container; a tag that is never closed takes the
rest of the page, as in browsers. Time grows in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Quotes count only after an equals sign. Nothing is read twice, however broken the tags are.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|"
                   r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|([^\s=/\"']+)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg math object canvas".split())
DROPPED = frozenset("nav header footer aside button select dialog menu head".split())
FORMS = frozenset(("form", "fieldset"))
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3
    h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"} | DROPPED
ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "td": ("tr", "table"), "th": ("tr", "table"),
         "tr": ("table",), "option": ("select",)}
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:promo|banner|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|"
    r"recommended|share|sharing|social|comments?|disqus|replies|respond|pagination|pager|login|signup|search|toolbar|"
    r"hidden|skip)(?:$|[\s_-]|\d)", re.I)
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?)(?:$|[\s_-]|\d)", re.I)
#: Text of its own beside an article, often longer than it.
SEPARATE = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond|related|recommended)(?:$|[\s_-]|\d)", re.I)
#: Names that tell what an element has or lacks, not what it is.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|ad-free|comments?[_-](?:open|closed))(?!\S)", re.I)
UNLIKELY_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu".split())
SPACE = re.compile(r"\s+")
#: Points reach this many ancestors.
FAR = 50


class Node:
    __slots__ = ("children", "doubt", "parent", "points", "tag")

    def __init__(self, tag: str, parent: Node | None, doubt: int = 0) -> None:
        self.tag, self.parent, self.children, self.points, self.doubt = tag, parent, [], 0.0, doubt


#: Doubts about an element: none, left out unless it holds most text, left out unless nothing else has text, left out.
NONE, ASIDE, APART, NEVER = range(4)


def _doubt(tag: str, attributes: str) -> int:
    if tag in DROPPED:
        return NEVER
    form = ASIDE if tag in FORMS else NONE
    if not attributes.strip() or tag in ("html", "body", "article", "main"):
        return form
    found = {(m[1] or m[5]).lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if ("hidden" in found or found.get("aria-hidden") == "true"
            or "display:none" in found.get("style", "").replace(" ", "").lower()):
        return NEVER
    names = [STATES.sub(" ", found.get(x, "")) for x in ("class", "id")]
    if any(map(ADVERT.search, names)):
        return NEVER
    if any(map(SEPARATE.search, names)):
        return APART
    return ASIDE if found.get("role", "").lower() in UNLIKELY_ROLES or any(map(UNLIKELY.search, names)) else form


def _without_asides(root: Node) -> Node:
    """The tree without its doubtful elements, except those that are wrapped around the page's text."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.children if isinstance(x, Node)]
    if not any(x.doubt for x in nodes):
        return root
    signs: dict[int, int] = {}  # 2 for an article, 1 for a heading, as far as it is beyond doubt
    within: dict[int, int] = {}  # the same with all that the element holds
    for node in reversed(nodes):
        own = 2 if node.tag in ("article", "main") else int(node.tag in HEADINGS)
        below = [x for x in node.children if isinstance(x, Node)]
        signs[id(node)] = max([own, *(signs[id(x)] for x in below if not x.doubt)])
        within[id(node)] = max([own, *(within[id(x)] for x in below)])
    for least in (APART, NEVER):  # doubts from here on count as no text
        held: dict[int, int] = {}
        for node in reversed(nodes):
            held[id(node)] = 0 if node.tag == "a" or node.doubt >= least else sum(
                len(x.strip()) if isinstance(x, str) else held[id(x)] for x in node.children)
        plain, sign, opened = 0, 0, [root]
        while opened:
            doubtful = []
            for node in opened:
                node.doubt = NONE
                sign = max(sign, signs[id(node)])
                for x in node.children if node.tag != "a" else ():
                    if isinstance(x, str):
                        plain += len(x.strip())
                    else:
                        (doubtful if x.doubt else opened).append(x)
            most = max((held[id(x)] for x in doubtful), default=0)
            opened = [x for x in doubtful if held[id(x)] > plain and 2 * held[id(x)] >= most and within[id(x)] >= sign]
        if plain:
            break
    for node in nodes:
        node.children = [x for x in node.children if isinstance(x, str) or not x.doubt]
    return root


def parse(page: str) -> Node:
    """The page as a tree of nodes and strings, without the parts that are never article text."""
    root = at = Node("html", None)
    skipped: list[str] = []  # open elements from the dropped one on
    opened: Counter[str] = Counter()  # open elements of the tree, by tag
    inside: Counter[str] = Counter()  # open elements of the dropped part
    unclosed: set[str] = set()  # raw elements that have no end from here on
    end = 0

    def leave(node: Node) -> None:
        nonlocal at
        while at is not node.parent:
            opened[at.tag] -= 1
            at = at.parent

    while True:
        m = TOKEN.search(page, end)
        text = page[end: m.start() if m else len(page)]
        if text and not skipped:
            at.children.append(text)
        if not m:
            return root
        end = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0].startswith("<![CDATA[") and not skipped:
                at.children.append(html.escape(m[0][9:].removesuffix("]]>")))
            continue
        if m[1]:
            if skipped:
                while inside[tag]:
                    inside[last := skipped.pop()] -= 1
                    if last == tag:
                        break
                continue
            if not opened[tag]:
                continue
            node = at
            while node is not None and node.tag != tag:
                node = node.parent if node.tag not in ("table", "article") or tag in BLOCKS else None
            if node is not None and node.parent is not None:
                leave(node)
            continue
        if tag in RAW:
            close = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, end)
            if not close:
                unclosed.add(tag)
            end = close.end() if close else len(page) if tag in ("script", "style") else end
            continue
        if tag in VOID:
            if not skipped:
                at.children.append(Node(tag, at) if tag == "hr" else " ")
            continue
        if skipped:
            if not m[3].endswith("/"):
                skipped.append(tag)
                inside[tag] += 1
            continue
        if tag in ENDS_PARAGRAPH and opened["p"]:
            node = at
            while node.parent is not None and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == "p":
                leave(node)
        if tag in ITEMS and opened[tag]:
            node = at
            while node.parent is not None and node.tag != tag and node.tag not in ITEMS[tag]:
                node = node.parent
            if node.tag == tag:
                leave(node)
        if (doubt := _doubt(tag, m[3])) == NEVER:
            skipped.append(tag)
            inside = Counter((tag,))
            continue
        node = Node(tag, at, doubt)
        at.children.append(node)
        opened[tag] += 1
        at = node


def _measure(root: Node) -> dict[int, tuple[int, int]]:
    """Characters of text and of link text below each node; paragraphs give their points on the way up."""
    sizes: dict[int, tuple[int, int]] = {}
    stack = [(root, False)]
    while stack:
        node, done = stack.pop()
        if not done:
            stack.append((node, True))
            stack += [(x, False) for x in node.children if isinstance(x, Node)]
            continue
        own = [x for x in node.children if isinstance(x, str)]
        below = [sizes[id(x)] for x in node.children if isinstance(x, Node)]
        size = sum(len(x.strip()) for x in own) + sum(x[0] for x in below)
        sizes[id(node)] = (size, size if node.tag == "a" else sum(x[1] for x in below))
        direct = any(x.strip() for x in own)
        if size >= 25 and (node.tag in ("p", "pre", "blockquote", "td") or node.tag in BLOCKS and direct):
            points = 1 + sum(x.count(",") for x in own) + min(size / 100, 3)
            above, share = node.parent, 1
            while above is not None and share <= FAR:
                above.points += points / share
                above, share = above.parent, share + 1
    return sizes


def main_nodes(root: Node) -> list[Node | str]:
    """The best container and all that belongs to the article with it, in page order."""
    sizes = _measure(root)
    density = lambda node: sizes[id(node)][1] / max(1, sizes[id(node)][0])
    best, top, stack = root, -1.0, [root]
    while stack:
        node = stack.pop()
        if (score := node.points * (1 - density(node))) > top:
            best, top = node, score
        stack += [x for x in reversed(node.children) if isinstance(x, Node)]
    while best.parent is not None and best.tag not in BLOCKS:
        best = best.parent

    whole = best
    while whole is not None and whole.tag not in ("article", "main"):
        whole = whole.parent
    inside = whole is not None and whole is not best
    is_loose = lambda x: isinstance(x, str) or x.tag not in BLOCKS  # text between blocks and its inline elements

    def belongs(x: Node | str) -> bool:
        if is_loose(x):
            return inside or prose
        if x.tag in HEADINGS:
            return inside or density(x) < 0.25
        return sizes[id(x)][0] > 0 and density(x) < (0.5 if inside else 0.25)

    before: list[Node | str] = []  # from the container outwards
    after: list[Node | str] = []
    container = best
    while best.parent is not None:
        around = best.parent.children
        at = next(i for i, x in enumerate(around) if x is best)
        loose = [(len(x.strip()), 0) if isinstance(x, str) else sizes[id(x)] for x in around if is_loose(x)]
        prose = sum(x[1] for x in loose) < 0.25 * sum(x[0] for x in loose)
        before += reversed([*filter(belongs, around[:at])])
        after += filter(belongs, around[at + 1:])
        best = best.parent
        inside = inside and best is not whole
    return [*reversed(before), container, *after]


def _blocks(nodes: list[Node | str]) -> Iterator[str]:
    part: list[str] = []
    stack: list[Node | str | None] = list(reversed(nodes))
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            part.append(x)
            continue
        if x is None or x.tag in BLOCKS:
            yield "".join(part)
            part = []
        if x is not None:
            if x.tag in BLOCKS:
                stack.append(None)
            stack += reversed(x.children)
    yield "".join(part)


def main_text(page: str | None) -> str:
    """The article's blocks, each on one line, joined by an empty line."""
    if not page:
        return ""
    blocks = (SPACE.sub(" ", html.unescape(x)).strip() for x in _blocks(main_nodes(_without_asides(parse(page)))))
    return "\n\n".join(x for x in blocks if x)


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text of each page; a column of that name is replaced."""
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", text(F.col(page)))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

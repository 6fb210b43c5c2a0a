"""Main text of web pages by composite text density.

The density of a DOM node is its characters per tag, adjusted by how much of
its text lies in links.  Content has dense nodes side by side, so the subtree
with the largest sum of its children's densities holds the article, or the
largest part of one that is split over several blocks.  Blocks of prose beside
that subtree belong to the article too.  They are told from menus and teasers
by their share of link text and not by density, which grows with a block's
length and would cost an article its short sections.

Elements that are never part of an article (menus, forms, adverts, reader comments,
...) are left out before any density is computed, unless they are wrapped around the
page's main article.  Classes and ids name them: one word of a compound name is
enough ("site-footer", "cookie-banner"), unless another says that the name describes
a state of the page ("has-sidebar", "ad-free"); then the element loses its text only
if most of it is links.  An article inside the comments is a comment.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as part of a page.
SILENT = frozenset("head script style noscript template iframe object svg canvas button select textarea audio video".split())
#: Elements without article text, unless they hold the article itself.
DROPPED = frozenset("nav footer aside form dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Words of classes and ids that mark page furniture.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar widget menu nav "
                          "navbar navigation breadcrumb breadcrumbs masthead header footer cookie cookies consent notice notices alert alerts "
                          "newsletter subscribe subscription signup popup modal comment comments disqus respond replies share "
                          "sharing social related recommended pagination".split())
COMMENT_NAMES = frozenset("comment comments disqus".split())
#: Words that turn a name into the state of a page.
STATE_NAMES = frozenset("has no not with without is open closed free enabled disabled".split())
#: A header with one of these belongs to the article.
ARTICLE_NAMES = frozenset("article entry post story content section".split())
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open element of the second set, up to the nearest of the third.
_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})), "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
}
_PARAGRAPH_KEPT_OPEN_BY = frozenset({"button", "td", "th", "table", "html", "body"})
_PARAGRAPH_ENDERS = BLOCKS - {"html", "body", "tbody", "td", "tfoot", "th", "thead", "tr", "li", "dd", "dt"} | {"li", "dd", "dt"}
#: Text of an article has at most this share in links.
LINKED_SHARE = 0.25
_NAME = re.compile(r"[a-z]+")
#: How surely an element is page furniture.
_NOT, _PERHAPS, _BY_NAME, _BY_KIND, _ALWAYS = range(5)
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


def _named(names: str, in_article: bool) -> int:
    """What the classes and ids of an element say about it; a header inside an article is part of it."""
    found = _NOT
    for name in names.split():
        words = set(_NAME.findall(name))
        marks = words & DROPPED_NAMES
        if marks and not (marks == {"header"} and (in_article or words & ARTICLE_NAMES)):
            found = max(found, _PERHAPS if words & STATE_NAMES else _BY_NAME)
    return found


class _Page(HTMLParser):
    """The page as parallel lists in page order; a node's parent always comes before it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.furniture, self.dropped, self.comment = ["html"], [0], [_NOT], [False], [False]
        self.texts: list[tuple[int, str]] = []
        self.open = [0]
        self.n_open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html",):
            return
        if tag in _PARAGRAPH_ENDERS:
            self._end({"p"}, _PARAGRAPH_KEPT_OPEN_BY)
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        names = " ".join((value or "").lower() for key, value in attrs if key in ("class", "id"))
        in_article = bool(self.n_open["article"] or self.n_open["main"])
        found = _named(names, in_article)
        self.comment.append(self.comment[parent] or (found == _BY_NAME and tag != "body" and not COMMENT_NAMES.isdisjoint(_NAME.findall(names))))
        self.furniture.append(self._furniture(tag, dict(attrs), found, in_article))
        self.dropped.append(self.dropped[parent] or self.furniture[-1] == _ALWAYS)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.n_open[tag] += 1
        elif tag in ("br", "hr"):
            self.handle_data(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash has no meaning in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset({"table"}) if tag != "table" and tag not in ("body", "html") else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.texts.append((self.open[-1], data))

    def _end(self, tags, within) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.n_open.subtract(self.tags[i] for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in within:
                return

    def _furniture(self, tag: str, attrs: dict[str, str | None], by_name: int, in_article: bool) -> int:
        if tag == "body":
            return _NOT
        if self.comment[-1]:
            return _BY_KIND
        if tag in ("article", "main"):
            return _NOT
        if tag in SILENT or "hidden" in attrs:
            return _ALWAYS
        if tag == "form":
            return _BY_NAME
        if tag in DROPPED or (attrs.get("role") or "").lower() in DROPPED_ROLES:
            return _BY_KIND
        if tag == "header":
            return _NOT if in_article else _BY_KIND
        return by_name

    def drop_furniture(self) -> None:
        """Drop page furniture, but nothing that holds the main article or, if only its name speaks against it, most of the text."""
        n = len(self.tags)
        linked, plain, links = [False] * n, [0] * n, [0] * n
        for i, parent in enumerate(self.parents):
            linked[i] = self.tags[i] == "a" or linked[parent]
        for node, text in self.texts:
            (links if linked[node] else plain)[node] += len(" ".join(text.split()))
        for i in range(n - 1, 0, -1):
            plain[self.parents[i]] += plain[i]
            links[self.parents[i]] += links[i]
        articles = [i for i, t in enumerate(self.tags) if t in ("article", "main") and plain[i] and not self.comment[i]]
        holder = max(articles, key=plain.__getitem__, default=0)
        around = {0}
        while holder:
            around.add(holder)
            holder = self.parents[holder]
        for i in range(1, n):
            sure = self.furniture[i]
            if sure and i not in around and (sure >= _BY_KIND or 2 * plain[i] <= plain[0]):
                self.dropped[i] |= sure > _PERHAPS or links[i] > plain[i]
            self.dropped[i] |= self.dropped[self.parents[i]]
        self.texts = [(node, text) for node, text in self.texts if not self.dropped[node]]


def _content_nodes(page: _Page, block: list[int]) -> tuple[set[int], set[int]]:
    """The nodes whose subtrees are the article, and those of which only the text outside inner blocks is."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.texts:
        chars[node] += len(" ".join(text.split()))
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        if page.dropped[i]:
            continue
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
        chars[parent] += chars[i]
        tags[parent] += tags[i] + 1
        link_chars[parent] += link_chars[i]
        link_tags[parent] += link_tags[i]
    body = next((i for i, t in enumerate(page.tags) if t == "body"), 0)
    share = link_chars[body] / max(1, chars[body])

    def density(i: int) -> float:
        c, t, lc, lt = chars[i], max(1, tags[i]), link_chars[i], max(1, link_tags[i])
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        # One more in the divisor keeps pages without links finite.
        return c / t * math.log(max(1.0, c / max(1, lc) * t / lt)) / (1 + math.log(base))

    dense = [0.0 if page.dropped[i] else density(i) for i in range(n)]
    sums, best = [0.0] * n, list(range(n))
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        sums[parent] += dense[i]
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        if sums[best[i]] > sums[best[parent]]:
            best[parent] = best[i]
    found = best[body]
    children: dict[int, list[int]] = {}
    for i in range(1, n):
        children.setdefault(page.parents[i], []).append(i)
    # A heading beside the densest part belongs to the same article.
    above = page.parents[found]
    if above not in (0, body) and any(page.tags[i] in ("h1", "h2") for i in children[above]):
        found = above
    above = found
    while above:
        if page.tags[above] in ("article", "main"):
            found = above
        above = page.parents[above]
    if found in (0, body) or page.tags[found] in ("article", "main"):
        return {found}, set()
    return _with_prose_beside(page, block, found, body, children, chars, link_chars)


def _with_prose_beside(page: _Page, block: list[int], found: int, body: int, children: dict[int, list[int]],
                       chars: list[int], link_chars: list[int]) -> tuple[set[int], set[int]]:
    """``found`` and the prose in other branches of the body, as ``_content_nodes`` returns them."""
    loose, loose_links = Counter(), Counter()
    linked = [False] * len(page.tags)
    for i in range(1, len(page.tags)):
        linked[i] = page.tags[i] == "a" or linked[page.parents[i]]
    for node, text in page.texts:
        size = len(" ".join(text.split()))
        loose[block[node]] += size
        loose_links[block[node]] += size * linked[node]
    holds_block = [t in BLOCKS for t in page.tags]
    for i in range(len(page.tags) - 1, 0, -1):
        holds_block[page.parents[i]] |= holds_block[i]

    path, at = {body}, found
    while at not in (0, body):
        at = page.parents[at]
        path.add(at)
    whole, own, waiting = {found}, set(), [body]
    while waiting:
        parent = waiting.pop()
        if loose_links[parent] <= LINKED_SHARE * loose[parent]:
            own.add(parent)
        for i in children.get(parent, []):
            if chars[i] and holds_block[i]:
                if i in path or (i != found and link_chars[i] > LINKED_SHARE * chars[i]):
                    waiting.append(i)
                else:
                    whole.add(i)
    return whole, own


def main_text(html: str | None) -> str:
    """Text of the article: blocks in page order, joined by an empty line."""
    if not html:
        return ""
    page = _Page()
    page.feed(_CUT_TAG.sub("", html))
    page.close()
    page.drop_furniture()
    block = [0] * len(page.tags)
    for i, tag in enumerate(page.tags):
        block[i] = i if tag in BLOCKS else block[page.parents[i]]
    whole, own = _content_nodes(page, block)
    inside = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        inside[i] = i in whole or inside[parent]
    parts: list[list[str]] = []
    last = None
    for node, text in page.texts:
        if inside[node] or block[node] in own:
            if block[node] != last:
                parts.append([])
                last = block[node]
            parts[-1].append(text)
    blocks = (" ".join("".join(p).split()) for p in parts)
    return "\n\n".join(b for b in blocks if b)


def extract_text(html: Column) -> Column:
    """Main text of each whole page; null and pages without text give the empty string."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in pages], dtype=object)

    return extract(html)

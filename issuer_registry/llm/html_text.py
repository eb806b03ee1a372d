"""Main text of web pages by scoring their element trees.

Every paragraph passes points for its length and its commas to the elements around
it, less the further away they are.  An element's points are discounted by the share
of its text that stands in links.  The article is the whole ``article`` or ``main``
element around the best element; on pages without one, it is the best element and those
of its siblings that look like it.  Menus, adverts, comments and the like inside it go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A tag: a quoted value may hold any sign.  Where the quotes of a page do not match up, a tag ends at the next sign that can end it.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not part of any article.
_NOT_TEXT = frozenset("head title script style noscript template textarea select option button form nav footer aside menu dialog iframe object svg canvas audio video math".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
_CLOSE = {tag: re.compile(rf"</{tag}\b[^>]*+>", re.I) for tag in _RAW}
#: Elements that end when another of the listed elements begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_PARAGRAPHS = frozenset("p li td th dd dt pre blockquote h1 h2 h3 h4 h5 h6 figcaption".split())
#: Words in a class, id or role that mark parts around an article.
_AROUND = frozenset("""
    ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside widget widgets footer header masthead
    comment comments commentlist reply replies respond disqus discussion notice notices cookie cookies consent gdpr alert
    newsletter subscribe subscription signup login share sharing social related recommended recommendations popup modal overlay
    search contentinfo complementary
""".split())
#: Those of them that are no part of an article either, and words that add nothing to them.
_WITHIN = frozenset("""
    ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside footer header masthead
    comment comments commentlist reply replies respond disqus notice notices cookie cookies consent gdpr newsletter
""".split())
_FILLERS = frozenset("a area article bar block body box container content form inner item list page post reader section site slot top unit user wrap wrapper".split())


def _tokens(html: str) -> Iterator[tuple[str | None, str, str, str]]:
    """Text, or the slash, name and attributes of each tag; comments and the content of scripts and the like are left out.

    The page is read once from the beginning to the end.  A tag that the end of the page cuts off is dropped.
    """
    at, last, tags = 0, html.rfind(">"), _TAG
    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if start > at:
            yield html[at:start], "", "", ""
        after = html[start + 1:start + 3].lstrip("/")[:1]
        if html.startswith(("<!", "<?"), start):
            sign = "-->" if html.startswith("<!--", start) else ">"
            end = html.find(sign, start + 2)
            at = end + len(sign) if end >= 0 else len(html)
        elif after.isascii() and after.isalpha():
            if start > last:
                return
            found = tags.match(html, start)
            if found is None:
                tags = _PLAIN_TAG
                found = tags.match(html, start)
            end, tag, attributes = found.groups()
            tag, at = tag.lower(), found.end()
            yield None, end, tag, attributes
            if tag in _RAW and not end:
                close = _CLOSE[tag].search(html, at)
                at = close.end() if close else len(html)
        elif start < len(html):
            yield "<", "", "", ""
            at = start + 1
        else:
            at = start


def _marks(attributes: str) -> tuple[bool, bool]:
    """Whether classes, ids and roles mark a part around an article, and one that is foreign even within it."""
    around = within = False
    for found in _ATTRIBUTE.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            around |= bool(words & _AROUND)
            # Within an article, "related-work" or "notice-period" is a heading's name, not a notice.
            within |= bool(words & _WITHIN) and words <= _WITHIN | _FILLERS
    return around, within


class _Tree:
    """Elements in page order, and blocks of text with the element they stand in."""

    def __init__(self, html: str):
        self.parent, self.tag, self.around, self.within = [-1], ["html"], [False], [False]
        #: Element, text, characters, characters in links.
        self.blocks: list[tuple[int, str, int, int]] = []
        open_elements, pieces, linked, links = [0], [], 0, 0

        def close_block() -> None:
            nonlocal pieces, linked
            if pieces:
                text = " ".join(unescape("".join(pieces)).split())
                if text:
                    self.blocks.append((open_block[-1], text, len(text), min(linked, len(text))))
                pieces, linked = [], 0

        open_block = [0]
        for text, end, tag, attributes in _tokens(html):
            if text is not None:
                pieces.append(text)
                linked += len(text) if links else 0
                continue
            if tag == "br":
                pieces.append(" ")
                continue
            # A button within a sentence is part of it.
            if tag in _INLINE or tag == "button" and (
                    tag not in [self.tag[x] for x in open_elements[-2:]] if end else self.tag[open_elements[-1]] in _PARAGRAPHS and "".join(pieces).strip()):
                if tag == "a":
                    links = max(0, links + (-1 if end else 1))
                continue
            close_block()
            links = 0
            if end:
                if tag in [self.tag[x] for x in open_elements[1:]]:
                    while self.tag[open_elements.pop()] != tag:
                        pass
                open_block = open_elements
                continue
            if "p" == self.tag[open_elements[-1]]:
                open_elements.pop()
            if tag in _ENDS:
                while self.tag[open_elements[-1]] in _ENDS[tag]:
                    open_elements.pop()
            if tag in _RAW:
                continue
            if tag in _VOID or attributes.endswith("/") and tag not in _PARAGRAPHS:
                continue
            self.parent.append(open_elements[-1])
            self.tag.append(tag)
            around, within = _marks(attributes) if attributes else (False, False)
            self.around.append(around)
            self.within.append(within)
            open_elements.append(len(self.tag) - 1)
            open_block = open_elements
        close_block()


def main_text(html: str) -> str:
    """The article of one page: its blocks of text in page order, one per line."""
    tree = _Tree(html)
    count = len(tree.tag)
    size, in_links, holds_article = [0.0] * count, [0.0] * count, [t in ("article", "main", "h1") for t in tree.tag]
    for element, _, length, linked in tree.blocks:
        size[element] += length
        in_links[element] += linked
    for i in range(count - 1, 0, -1):
        size[tree.parent[i]] += size[i]
        in_links[tree.parent[i]] += in_links[i]
        holds_article[tree.parent[i]] |= holds_article[i]
    #: The outermost article around each element, else the outermost main element, else 0.
    out, whole = [False] * count, [0] * count
    for i in range(1, count):
        parent, tag = tree.parent[i], tree.tag[i]
        whole[i] = whole[parent]
        if tag == "article" and tree.tag[whole[i]] != "article" or tag == "main" and not whole[i]:
            whole[i] = i
        # A page-wide wrapper may carry such a word too; it is kept for the article in it.
        reply = tag == "article" and whole[i] != i and size[i] < 0.5 * size[whole[i]]
        wrapper = not reply and (tag in ("body", "article", "main") or holds_article[i]) or size[i] > 0.6 * size[0] and tag not in ("header", "footer")
        out[i] = out[parent] or tag in _NOT_TEXT and not (tag == "form" and holds_article[i]) or (
            tag == "header" and not whole[i]) or (tree.within[i] if whole[i] else tree.around[i]) and not wrapper or (
            tag in ("ul", "ol", "dl", "table") and not whole[i] and in_links[i] > 0.6 * size[i])
    points = [0.0] * count
    for element, text, length, linked in tree.blocks:
        if not out[element]:
            own = (1 + text.count(",") + length / 100) * (1 - linked / length)
            share, at = 1.0, tree.parent[element] if tree.tag[element] in _PARAGRAPHS else element
            while at >= 0:
                points[at] += own * share
                share, at = share / 2, tree.parent[at]
    scores = [p * (1 - l / s) if s else 0.0 for p, l, s in zip(points, in_links, size)]
    best = max(range(count), key=scores.__getitem__)
    if scores[best] <= 0:
        return ""
    best = whole[best] or best
    alone = whole[best] > 0
    kept = [False] * count
    for i in range(count):
        kept[i] = i == best or i > 0 and (kept[tree.parent[i]] or tree.parent[i] == tree.parent[best] and best > 0 and not alone and (
            scores[i] >= 0.3 * scores[best] or (tree.tag[i] in _PARAGRAPHS or tree.tag[i] == "section") and in_links[i] < 0.3 * size[i]))
    return "\n".join(text for element, text, _, _ in tree.blocks if kept[element] and not out[element])


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every whole page; it is empty for null and empty pages and those without an article.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed.  Other columns are kept.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html) if html else "")

    return pages.withColumn(text_column, F.pandas_udf(run, StringType())(F.col(html_column)))

"""The main text of web pages, by scoring the tree of elements.

Every paragraph earns points for its length and its commas, discounted by the
share of its text that is links, and passes them to its ancestors, the nearer
the more.  The element with the most points is the article, or all of the article
or main element that it lies in; neighbours of the article that read like text
are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|)|["'])*+)>|<[!?][^>]*+>""", re.S)
# Elements that never hold the article's text.
LEFT_OUT = frozenset("""
head title script style noscript template iframe object svg canvas audio video
nav header footer aside menu dialog button select textarea label
""".split())
# These belong to the page or a form, but may also hold an article's title or a word of it.
ONLY_OUTSIDE_ARTICLES, ONLY_IN_FORMS = "header", "label"
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike
strong sub sup time tt u var wbr
script style template noscript svg canvas iframe object audio video button select textarea label
""".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th".split())
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}, "option": {"option"}}
# Words in an element's class or id that mark page furniture.
WORDS = r"""(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|
    header|footer|masthead|comments?|disqus|respond|cookies?|consent|notice|popup|modal|overlay|
    share|sharing|social|related|recommended|newsletter|subscribe|signup|login|toolbar|pagination|pager)"""
FURNITURE = re.compile(rf"""(?<![\w-])(?!(?:no|has|with|without)[-_])(?:\w+[-_])*?{WORDS}(?![^\s"'_-])""", re.I | re.X)
# Such a word by itself, not as part of a name like header-fixed.
PLAINLY = re.compile(rf"""(?<![^\s"']){WORDS}(?![^\s"'])""", re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
COMMENTS = re.compile(r"comment|disqus|respond", re.I)
# A box with more of its text in links than this is a menu.
MOSTLY_LINKS = 0.5
# How far up a paragraph's points are passed.
NEAREST = 64
WHOLE_PAGE = frozenset(("html", "body", "main", "article"))
ARTICLES = frozenset(("main", "article"))


class Block:
    """A run of text without block elements inside: its element, text and link characters."""

    __slots__ = ("element", "parts", "links")

    def __init__(self, element: int):
        self.element, self.parts, self.links = element, [], 0


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(text))}


def _is_left_out(tag: str, attributes: dict[str, str], is_open: Counter) -> bool:
    if tag == ONLY_OUTSIDE_ARTICLES and any(is_open[t] for t in ARTICLES) or tag == ONLY_IN_FORMS and not is_open["form"]:
        return False
    hidden = "hidden" in attributes or INVISIBLE.search(attributes.get("style", ""))
    return tag in LEFT_OUT or tag not in WHOLE_PAGE and bool(hidden)


def _wrapping_share(tag: str, attributes: dict[str, str]) -> float:
    """The share of the page's points above which an element that looks like furniture wraps the page instead.

    0 for elements that don't look like furniture.  Long comments outweigh many
    an article, so an element named plainly has to hold nearly everything.  The
    id of a heading is made from its words and says nothing.
    """
    if tag in WHOLE_PAGE:
        return 0
    names = [attributes[name] for name in ("class", "id", "role")
             if name in attributes and not (name == "id" and tag in HEADINGS)]
    if any(FURNITURE.search(name) for name in names):
        return 0.9 if any(PLAINLY.search(name) for name in names) else 0.5
    return 0.5 if tag == "form" else 0


def _named_by_heading(tag: str, attributes: dict[str, str]) -> bool:
    """Whether only the id of a section tells of furniture: it may be made from the section's heading."""
    own = " ".join(attributes.get(name, "") for name in ("class", "role"))
    return tag == "section" and not FURNITURE.search(own) and not COMMENTS.search(attributes.get("id", ""))


def _end_before(tag: str, stack: list[int], tags: list[str], is_open: Counter) -> None:
    """Take from ``stack`` the open elements that end where a ``tag`` begins."""
    ended = ["p", *(other for other, ends in ENDED_BY.items() if tag in ends)]
    place = len(stack) - 1
    while any(is_open[other] for other in ended) and tags[stack[place]] not in ("ul", "ol", "dl", "table"):
        if tags[stack[place]] in ended:
            is_open.subtract(tags[element] for element in stack[place:])
            del stack[place:]
        place -= 1


def read_page(html: str) -> tuple[list[Block], list[int], list[str], dict[int, float], set[int]]:
    """The text blocks in page order, each element's parent and tag, and what looks like furniture.

    The last result holds the elements that count as furniture only if they are mostly links.
    Unclosed elements end as browsers end them.  Elements that never hold the
    article are skipped whole.
    """
    parents, tags, blocks, doubtful, if_links = [-1], ["html"], [], {}, set()
    stack, is_open, skipped_from, link_depth = [0], Counter(), None, 0
    block, at, end = None, 0, len(html)
    while at <= end:
        token = TOKEN.search(html, at)
        start = token.start() if token else end
        if start > at and skipped_from is None:
            text = unescape(html[at:start])
            if block is None and not text.isspace():
                element = next(e for e in reversed(stack) if tags[e] not in INLINE)
                block = Block(element)
                blocks.append(block)
            if block is not None:
                block.parts.append(text)
                block.links += len(text) if link_depth else 0
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if is_open[tag]:
                ended = None
                while ended != tag:
                    ended = tags[stack.pop()]
                    is_open[ended] -= 1
        elif tag in EMPTY:
            if tag == "br" and block is not None:
                block.parts.append(" ")
            elif tag == "hr":
                block = None
            continue
        else:
            if tag not in INLINE:
                _end_before(tag, stack, tags, is_open)
            if skipped_from is not None and len(stack) <= skipped_from:
                skipped_from = None
            parents.append(stack[-1])
            tags.append(tag)
            if skipped_from is None:
                given = _attributes(attributes) if attributes else {}
                if _is_left_out(tag, given, is_open):
                    skipped_from = len(stack)
                elif share := _wrapping_share(tag, given):
                    doubtful[len(tags) - 1] = share
                    if _named_by_heading(tag, given):
                        if_links.add(len(tags) - 1)
            stack.append(len(tags) - 1)
            is_open[tag] += 1
            if tag in RAW:
                close = re.compile(rf"</{tag}\b", re.I).search(html, at)
                at = close.start() if close else end
        if skipped_from is not None and len(stack) <= skipped_from:
            skipped_from = None
        if tag not in INLINE:
            block = None
        link_depth = is_open["a"]
    return blocks, parents, tags, doubtful, if_links


def _held(parents: list[int], values: list[tuple[int, float]]) -> list[float]:
    """The sum of ``values`` (element, value) within every element."""
    held = [0.0] * len(parents)
    for element, value in values:
        held[element] += value
    # Parents come before their children.
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    return held


def _inside(element: int, elements: Container[int], parents: list[int]) -> bool:
    while element >= 0 and element not in elements:
        element = parents[element]
    return element >= 0


def _furniture(points: list[tuple[int, float]], parents: list[int], tags: list[str],
               doubtful: dict[int, float]) -> set[int]:
    """The elements of ``doubtful`` that don't wrap the article.

    ``points`` has each block's element and points.  The article is the main or
    article element with the most points.  Pages without one, or with more text
    in the clear than in an article that may be a comment, are judged by the
    share of all points.
    """
    held = _held(parents, points)
    clear = sum(value for element, value in points if not _inside(element, doubtful, parents))
    article = max((e for e, tag in enumerate(tags) if tag in ARTICLES), key=lambda e: (held[e], -e), default=-1)
    if article < 0 or _inside(article, doubtful, parents) and held[article] < clear:
        return {e for e, share in doubtful.items() if held[e] <= share * held[0]}
    around = set()
    while article >= 0:
        around.add(article)
        article = parents[article]
    return doubtful.keys() - around


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, white space and joints as single spaces.

    Pages without text, null and empty ones give an empty string.
    """
    if not html:
        return ""
    blocks, parents, tags, doubtful, if_links = read_page(html)
    texts = [" ".join("".join(block.parts).split()) for block in blocks]
    if if_links:
        size, links = (_held(parents, [(b.element, n) for b, n in zip(blocks, counts)])
                       for counts in ([len(text) for text in texts], [block.links for block in blocks]))
        doubtful = {e: share for e, share in doubtful.items()
                    if e not in if_links or links[e] > MOSTLY_LINKS * size[e]}
    worth = [(1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(block.links / max(len(text), 1), 1))
             for block, text in zip(blocks, texts)]
    if doubtful:
        furniture = _furniture([(b.element, points) for b, points in zip(blocks, worth)], parents, tags, doubtful)
        kept_blocks = [i for i, block in enumerate(blocks) if not _inside(block.element, furniture, parents)]
        blocks, texts, worth = ([column[i] for i in kept_blocks] for column in (blocks, texts, worth))
    score = {}
    size = _held(parents, [(block.element, len(text)) for block, text in zip(blocks, texts)])
    links = _held(parents, [(block.element, block.links) for block in blocks])
    for block, text, points in zip(blocks, texts, worth):
        element, share = block.element, 0
        if tags[element] not in PARAGRAPHS:
            share = 1
        while element >= 0 and share <= NEAREST:
            if share:
                score[element] = score.get(element, 0) + points / share
            element, share = parents[element], share + 1
    if not score:
        return ""

    def link_density(element: int) -> float:
        return links[element] / max(size[element], 1)

    best = max(score, key=lambda e: (score[e] * (1 - link_density(e)) * (1.5 if tags[e] in WHOLE_PAGE
                                                                        and tags[e][0] in "am" else 1), -e))
    threshold = 0.2 * score[best]
    # An article or main element around the best one is kept whole.
    around = best
    while around >= 0 and tags[around] not in ARTICLES:
        around = parents[around]
    best = around if around >= 0 else best
    kept: dict[int, bool] = {best: True}

    def belongs(element: int) -> bool:
        """Inside the article, or inside a sibling of it that reads like text."""
        path = []
        while element >= 0 and element not in kept:
            path.append(element)
            if parents[element] == parents[best]:
                kept[element] = link_density(element) < 0.3 and (
                    tags[element] in PARAGRAPHS or score.get(element, 0) >= threshold)
                break
            element = parents[element]
        result = element >= 0 and kept[element]
        for passed in path:
            kept[passed] = result
        return result

    return " ".join(text for block, text in zip(blocks, texts) if text and belongs(block.element))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` of ``pages`` by ``text``, the page's main text.

    Every row stays, with all other columns except one already called text.
    """
    others = [name for name in pages.columns if name not in (html, "text")]
    chosen = pages.select(*others, F.col(html).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return chosen.mapInArrow(run, chosen.schema)

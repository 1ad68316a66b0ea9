"""Main text of web pages, as a maximum-scoring run of tokens.

A page is a row of tokens: tags and words. Words speak for the main text and
tags against it, and the contiguous run with the highest sum is the main text;
one scan finds it. What a tag costs is fitted on pages that label their own
content by an ``article`` or ``main`` element, and then serves for all pages.
Linked words count as far as their block has other words too, as menus are all
links, and in full inside the page's own article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose text is never shown or is no text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object canvas math select "
                   "textarea button form".split())
#: Elements around the main text rather than in it.
ASIDE = frozenset("nav aside menu dialog".split())
#: Elements that stand around the main text, but inside an article belong to it.
EDGES = frozenset(["header", "footer"])
#: Words in a class, id or role that mark an element as no part of the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies menu nav navigation navbar newsletter notice popup promo related share "
    "sidebar social sponsor sponsored sponsors subscribe widget".split())
#: Names that begin or end with these tell how a page looks, such as ``has-sidebar``.
STATES = frozenset("has no not with without is show hide open closed disabled enabled active".split())
#: An ``entry-header`` holds the headline, unlike the header of the site.
OWN_EDGES = frozenset("article content entry post story".split())
#: Elements around everything, whatever they are called.
WHOLE = frozenset(["html", "body", "main"])
#: Elements that stand in a line of text; any other ends the block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
                   .split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title noscript iframe template".split())
# No part of the pattern runs past the next "<", so reading a page takes linear time.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^<\"]*\"|'[^<']*')*|[^<>]*)>"
                  r"|<[!?][^<>]*>|<(?:/?[a-zA-Z]|[!?])[^<>]*\Z", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@lru_cache(4096)
def named_kind(names: str) -> str:
    """What the class, id and role of an element make of it: "aside", "edge" or "text"."""
    kinds = set()
    for name in names.lower().split():
        parts = re.split("[-_]+", name)
        if parts[0] in STATES or parts[-1] in STATES:
            continue
        if not ASIDE_NAMES.isdisjoint(parts):
            kinds.add("aside")
        elif not EDGES.isdisjoint(parts) and parts[0] not in OWN_EDGES:
            kinds.add("edge")
    return min(kinds, default="text")


class Home:
    """An ``article``, or a ``main`` element, with the numbers of the elements around it."""

    __slots__ = ("name", "around")

    def __init__(self, name: str, around: frozenset[int]):
        self.name, self.around = name, around


class Piece:
    """Text between two tags, or a tag: ``kind`` is what its weight depends on."""

    __slots__ = ("kind", "text", "block", "home", "words")

    def __init__(self, kind: str, text: str | None, block: int, home: Home | None):
        self.kind, self.text, self.block, self.home = kind, text, block, home
        self.words = 0 if text is None else len(text.split())


def pieces(html: str, spared: frozenset[int] = frozenset()) -> Iterator[Piece]:
    """Read a page from start to end; broken markup costs nothing but its own tags.

    The names of ``spared`` elements, by their number, don't set them aside.
    """
    opened: list[tuple[str, str, int, Home | None]] = []  # with the home of what stands around
    within: Counter[str] = Counter()  # how many open elements have a name or a kind
    home: Home | None = None
    block, at, end, number = 0, 0, len(html), 0

    def here() -> str:
        return "hidden" if within[":hidden"] else "aside" if within[":aside"] else "text"

    def words_here() -> str:
        return "link" if within["a"] and here() == "text" else here()

    while at < end:
        tag = _TAG.search(html, at)
        start = tag.start() if tag else end
        if start > at:
            yield Piece(words_here(), html[at:start], block, home)
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            yield Piece(words_here(), "\n", block, home)
        elif name not in INLINE:
            block += 1
        closes = within[name] if tag[1] else (
            name in SELF_CLOSING and bool(opened) and opened[-1][0] == name)
        while closes:
            last, kind, _, home = opened.pop()
            within[last] -= 1
            within[f":{kind}"] -= 1
            closes = last != name
        if not tag[1] and name not in VOID and not tag[3].endswith("/"):
            number += 1
            if name in HIDDEN and not (name == "form" and number in spared):
                kind = "hidden"
            elif name in ASIDE:
                kind = "aside"
            elif name in WHOLE or number in spared:
                kind = "text"
            else:
                kind = named_kind(" ".join("".join(m) for m in _NAMED.findall(tag[3])))
                if kind == "edge" or kind == "text" and name in EDGES:
                    kind = "text" if within["article"] else "aside"
            opened.append((name, kind, number, home))
            within[name] += 1
            within[f":{kind}"] += 1
            if name == "article" and not within["article"] > 1 or name == "main" and not home:
                home = Home(name, frozenset(e[2] for e in opened))
            if name in RAW:
                ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = ending.start() if ending else end
        yield Piece(f"{here()}:{'inline' if name in INLINE else 'block'}", None, block, home)


def read_page(html: str) -> tuple[list[Piece], Home | None]:
    """The pieces of a page, and the article that it labels as its content, if any.

    Of several articles it is the one with the most words that stands in the text.
    If all stand in elements set aside by their names, or in a form, those are
    taken for wrappers of the page and count as text.
    """
    listed = list(pieces(html))
    shown: Counter[Home] = Counter()
    others: Counter[Home] = Counter()
    for p in listed:
        if p.home and p.words:
            (shown if p.kind in ("text", "link") else others)[p.home] += p.words
    most = lambda sizes: max(sizes, key=lambda h: (h.name == "article", sizes[h]), default=None)
    if shown or not others:
        return listed, most(shown)
    listed = list(pieces(html, most(others).around))
    return listed, most(Counter(p.home for p in listed
                                if p.home and p.words and p.kind in ("text", "link")))


#: A word counts for the text and a tag against it. Words and tags that stand aside weigh nothing,
#: so that a box amid an article doesn't cut it in two, however long it is. These are the weights
#: where no page labels its content.
START = {"text": 1.0, "link": 0.0, "aside": 0.0, "hidden": 0.0, "text:inline": -0.05,
         "text:block": -0.4, "aside:inline": 0.0, "aside:block": 0.0, "hidden:inline": 0.0,
         "hidden:block": 0.0}
#: What :func:`learn_weights` chooses from, the start first: costs of a block's tag and of others.
CHOICES = [START, *({**START, "text:block": -block, "text:inline": -inline}
                    for block in (0.2, 0.4, 0.8, 1.6, 3.2, 6.4) for inline in (0.05, 0.4))]


def scores(listed: list[Piece], content: Home | None, weights: dict[str, float]) -> list[float]:
    """The weight of each piece, with all its words."""
    plain, linked = Counter(), Counter()
    for p in listed:
        if p.words and p.kind in ("text", "link"):
            (linked if p.kind == "link" else plain)[p.block] += p.words

    def score(p: Piece) -> float:
        if p.text is None:
            return weights[p.kind]
        if p.kind != "link" or not p.words:
            return weights[p.kind] * p.words
        share = (1.0 if content and p.home is content else
                 plain[p.block] / (plain[p.block] + linked[p.block]))
        return p.words * (share * weights["text"] + (1 - share) * weights["link"])

    return [score(p) for p in listed]


def best_run(values: list[float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum above zero, the first such; else ``(0, 0)``."""
    best = total = 0.0
    start = first = last = 0
    for k, value in enumerate(values):
        total += value
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, first, last = total, start, k + 1
    return first, last


def wrong_words(html: str) -> list[int] | None:
    """How many words each of :data:`CHOICES` gets wrong on a page that labels its content.

    The label is held back from the scan: it only tells which words are right.
    """
    listed, content = read_page(html)
    if not content:
        return None
    shown = [p.words if p.kind in ("text", "link") else 0 for p in listed]
    inside = [n if p.home is content else 0 for n, p in zip(shown, listed)]
    all_words, right = [0, *accumulate(shown)], [0, *accumulate(inside)]
    found = []
    for weights in CHOICES:
        first, last = best_run(scores(listed, None, weights))
        hits = right[last] - right[first]
        found.append(all_words[last] - all_words[first] - hits + right[-1] - hits)
    return found


def learn_weights(pages: DataFrame, most_pages: int = 2000) -> dict[str, float]:
    """The weights that get the fewest words wrong on pages that label their content.

    They are fitted on the first ``most_pages`` pages with an ``article`` or
    ``main`` element. Of equally good weights the first of :data:`CHOICES` is taken.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0):
                if wrong := wrong_words(html.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([wrong], pa.list_(pa.int64()))],
                                                     names=["wrong"])

    labelled = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Only counts leave the executors, and no more partitions are read than it takes.
    wrong = [r["wrong"] for r in labelled.mapInArrow(count, "wrong array<long>").take(most_pages)]
    sums = [sum(column) for column in zip(*wrong)] or [0]
    return dict(CHOICES[sums.index(min(sums))])


def main_text(html: str, weights: dict[str, float]) -> str:
    """The blocks of the best run of tokens, without what stands aside within it."""
    listed, content = read_page(html)
    first, last = best_run(scores(listed, content, weights))
    blocks: dict[int, list[str]] = {}
    for p in listed[first:last]:
        if p.text is not None and p.kind in ("text", "link"):
            blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Extract the main text of ``html``: ``page_id``, ``url`` and ``text`` for every row.

    The text's blocks are joined by an empty line; white space inside a block is
    one space, and character references are decoded. Null and empty pages, and
    pages without main text, give an empty text. Other columns are left out.
    """
    weights = weights or learn_weights(pages)
    schema = StructType([pages.schema["page_id"], pages.schema["url"],
                         StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(texts, pa.string())], names=schema.names)

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(extract, schema)

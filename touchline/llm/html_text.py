"""Main text of web pages by text-to-tag ratios.

The standard library's streaming parser reports tags and text. Block elements cut the text
into lines, and each line has a ratio of characters to tags. Smoothed with a Gaussian, the
ratios form two clusters: content is dense in text, menus and teasers are dense in tags.
A threshold at the ratios' standard deviation separates them. The region that holds
nearly all dense lines is the article, and all its blocks are returned, short ones
too. If no tag says that the region is the article, text beside it is also returned, other than links.

Menus, scripts and the like never count. Forms, and containers that a class, id or role calls a notice, an
advert or a comment section, may as well be wrappers around the article. They count if they hold nearly
all the running text that is not in other such elements. Headings and paragraphs always count, whatever they are called.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary
table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold no article text.
LEFT_OUT = frozenset("""aside audio button canvas datalist dialog footer head header iframe menu nav noscript
object script search select style svg template textarea title video""".split())
# Containers that hold none, or wrap the whole article, say so by a class, id or role. A name counts if it consists of these
# words, with or without general ones: site-header and comments-area do, related-work and has-sidebar don't.
LEFT_OUT_NAMES = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb
breadcrumbs comment comments commentlist complementary consent contentinfo cookie cookies disqus footer gdpr header
masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())
GENERAL_NAMES = frozenset("""area bar block bottom box container inner left list main page panel post reader right section
site top user wrapper""".split())
# These are left out for their id too. Another single word as id may come from a heading, so inside an article running text
# outweighs it.
COMMENT_NAMES = frozenset("comment comments commentlist disqus".split())
CONTAINERS = frozenset("article center dd details div dl dt fieldset li main ol section table tbody td tr ul".split())
REGIONS = frozenset("article body div html main section table tbody td tr".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*$")
SIGMA = 1.0
SHARE = 0.9
# The share of running text that makes a marked element a wrapper, and the least share of the whole page.
WRAPPER_SHARE = 0.8
LEAST_SHARE = 0.1


def _left_out_names(value: str) -> set[str]:
    """The words for which one of the names in a class, id or role marks its element."""
    found = set()
    for name in value.split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name) if not p.isdigit()}
        if name.lower() in LEFT_OUT_NAMES:
            found.add(name.lower())
        elif parts <= LEFT_OUT_NAMES | GENERAL_NAMES:
            found |= parts & LEFT_OUT_NAMES
    return found


class _Mark:
    """An element that may hold no article text: its running text with and without that of marked elements
    inside, and signs of an article."""

    def __init__(self, parent: _Mark | None, is_article: bool, is_doubtful: bool = False):
        self.parent, self.inside, self.is_doubtful = parent, [], is_doubtful
        self.own = self.whole = self.linked = 0
        self.has_title, self.is_article, self.counts = False, is_article, parent is None
        if parent is not None:
            parent.inside.append(self)


def _judge(marks: list[_Mark]) -> None:
    """Set ``counts`` on wrappers of the article. ``marks`` has the page first and parents before what they hold."""
    for mark in reversed(marks):
        mark.whole += mark.own
        if mark.parent is not None:
            mark.parent.whole += mark.whole
            mark.parent.linked += mark.linked
            mark.parent.has_title |= mark.has_title
    page = marks[0]
    plain, order = page.own, {id(m): i for i, m in enumerate(marks)}

    def waiting(mark: _Mark) -> list[tuple]:
        return [(not m.has_title, not m.is_article, -m.whole, order[id(m)]) for m in mark.inside]

    heap = waiting(page)
    heapq.heapify(heap)
    while heap:
        mark = marks[heapq.heappop(heap)[-1]]
        if mark.is_doubtful and mark.whole > 2 * mark.linked or (
                mark.whole >= max(1, LEAST_SHARE * page.whole, mark.linked)
                and mark.whole >= WRAPPER_SHARE * (mark.whole + plain)):
            mark.counts = True
            plain += mark.own
            for x in waiting(mark):
                heapq.heappush(heap, x)


class _Lines(HTMLParser):
    """Collects ``[text parts, tags, region, title]`` per line. A part is ``(text, mark, in a link)``, a region
    ``[parent, tag]``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.region = [None, "html"]
        self.open: list[tuple[str, list, bool, _Mark]] = []
        self.hidden = self.links = self.titles = 0
        self.mark = _Mark(None, False)
        self.marks = [self.mark]
        self.lines: list[list] = [[[], 1, self.region, False]]

    def _break(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 1, self.region, False])
        else:
            self.lines[-1][2] = self.region

    def handle_starttag(self, tag, attrs):
        line = self.lines[-1]
        if tag in VOID:
            line[1] += 1
            if tag == "hr":
                self._break()
            elif tag == "br":
                line[0].append((" ", self.mark, False))
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self._close()
        if tag in BLOCKS and any(t == "button" for t, *_ in self.open):
            self.handle_endtag("button")  # never closed, as no block stands in a button
        out = tag in LEFT_OUT
        in_article = any(t in ("article", "main") for t, *_ in self.open)
        names = {name: _left_out_names(value) for name, value in attrs if value and name in ("class", "id", "role")
                 } if tag in CONTAINERS or tag == "form" else {}
        marked = tag == "form" or any(names.values())
        by_id = names.get("id", set())
        doubtful = (in_article and tag != "form" and not names.get("class") and not names.get("role")
                    and len(by_id) == 1 and by_id.isdisjoint(COMMENT_NAMES))
        if tag == "header" and not self.hidden and any(t == "article" for t, *_ in self.open):
            out = marked = False  # an article's own header holds its title
        self.open.append((tag, self.region, out, self.mark))
        self.hidden += out
        self.links += tag == "a"
        self.titles += tag == "h1"
        if marked and not self.hidden:
            self.mark = _Mark(self.mark, tag in ("article", "main"), doubtful)
            self.marks.append(self.mark)
        if tag in REGIONS:
            self.region = [self.region, tag]
        if tag in BLOCKS:
            self._break()
        self.lines[-1][1] += 1

    def _close(self) -> None:
        tag, self.region, out, self.mark = self.open.pop()
        self.hidden -= out
        self.links -= tag == "a"
        self.titles -= tag == "h1"
        if tag in BLOCKS:
            self._break()

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._close()
                return

    def handle_data(self, data):
        if self.hidden:
            return
        self.lines[-1][0].append((data, self.mark, self.links > 0))
        if size := len(data.strip()):
            if self.links:
                self.mark.linked += size
            else:
                self.mark.own += size
            if self.titles:
                self.mark.has_title = self.lines[-1][3] = True


def smoothed(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian smoothing; the ends are weighted by what lies inside."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        low, high = max(0, i - reach), min(len(values), i + reach + 1)
        near = weights[low - i + reach:high - i + reach]
        out.append(sum(map(float.__mul__, near, values[low:high])) / sum(near))
    return out


def main_text(html: str | None) -> str:
    """Blocks of a page's article, separated by an empty line."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(_UNFINISHED_TAG.sub("", html) if html.rfind("<") > html.rfind(">") else html)
    parser.close()
    _judge(parser.marks)
    lines, beside = [], []
    for parts, tags, region, title in parser.lines:
        parts = [(t, linked) for t, mark, linked in parts if mark.counts]
        if text := " ".join("".join(t for t, _ in parts).split()):
            lines.append((text, tags, region))
            beside.append((title, title or 2 * sum(len(t.strip()) for t, linked in parts if linked) <= len(text)))
    if not lines:
        return ""
    ratios = smoothed([len(t) / tags for t, tags, _ in lines])
    mean = sum(ratios) / len(ratios)
    threshold = min(math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)), max(ratios))
    mass: dict[int, int] = {}
    regions: dict[int, list] = {}
    inner: dict[int, set[int]] = {}
    total = 0
    for (text, _, region), ratio in zip(lines, ratios):
        weight = len(text) if ratio >= threshold else 0
        total += weight
        child = None
        while region is not None:
            key = id(region)
            regions[key] = region
            mass[key] = mass.get(key, 0) + weight
            inner.setdefault(key, set())
            if child is not None:
                inner[key].add(child)
            child, region = key, region[0]
    best = child  # the page; go down while one region holds nearly all dense text
    while regions[best][1] not in ("article", "main"):
        heavy = [k for k in inner[best] if mass[k] >= SHARE * total]
        if len(heavy) != 1:
            break
        best = heavy[0]
    within = []
    for _, _, region in lines:
        while region is not None and id(region) != best:
            region = region[0]
        within.append(region is not None)
    # Beside an article that a tag names, only its title can stand, if it has none inside.
    named = regions[best][1] in ("article", "main")
    titled = any(inside and title for inside, (title, _) in zip(within, beside))
    chosen = [text for (text, _, _), inside, (title, prose) in zip(lines, within, beside)
              if inside or (title and not titled if named else prose)]
    return "\n\n".join(chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    A null or empty page, and one without article text, gives an empty text. Repeated rows
    and rows without an id give a result each; an empty table gives an empty one. Other columns
    are ignored.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(extracted, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))

"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that each block element gives one line.  Lines that
belong to menus, notices and the like count as empty.  Sums of text length over
a sliding window of lines surge where the article starts and dive to nothing
where it ends.  The text between shows which element holds the article, and what
else stands in that element is kept with it, such as short lines beyond a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_LINES = 3
SURGE_CHARS = 80

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new line of text.
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose content is never article text.
ASIDE = set(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
# Words of class, id or role attributes that mark such content in other elements.
MARKED = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header masthead menu nav navbar navigation newsletter notice pagination popup promo promoted"
    " related replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Those of content that is often longer than the article.
LONG = set("comment comments consent cookie cookies disqus replies respond".split())
# Those of lists of links.
LINKS = set("breadcrumb breadcrumbs menu nav navbar navigation pagination related share sharing social".split())
# Words of names that tell what a page or post has or allows, such as has-sidebar or comments-open.
STATES = set("closed disabled enabled has no open with without".split())


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The listed words in an element's names."""
    found = set()
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            for name in value.lower().split():
                words = name.replace("_", "-").split("-")
                if STATES.isdisjoint(words):
                    # Page builders call any piece of content their widget, as in elementor-widget.
                    found.update(w for i, w in enumerate(words) if w in MARKED and (w != "widget" or i == 0))
    return found


class _Element:
    """An element, the lines from `first` up to `end` that stand in it, and which of article, main and h1 it holds."""

    __slots__ = ("tag", "aside", "article", "link", "first", "end", "holds", "marks")

    def __init__(self, tag: str, aside: bool, article: bool, link: bool, first: int) -> None:
        self.tag, self.aside, self.article, self.link, self.first, self.end = tag, aside, article, link, first, first
        self.holds: frozenset[str] = frozenset()
        self.marks: set[str] = set()


class _Page(HTMLParser):
    """Collects the text of each block, and the elements that a name or a form marks as no article text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.aside: list[bool] = []
        self.article: list[bool] = []
        self.prose: list[int] = []  # characters outside links
        self.marked: list[tuple[_Element, bool]] = []  # in page order; whether it is often longer than the article
        self.open = [_Element("", False, False, False, 0)]
        self.elements = self.open[:]
        self.held: list[str] = []
        self.held_prose = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.lines.append(text)
            self.aside.append(self.open[-1].aside)
            self.article.append(self.open[-1].article)
            self.prose.append(self.held_prose)
        self.held, self.held_prose = [], 0

    def _close_from(self, at: int) -> None:
        for element in self.open[at:]:
            element.end = len(self.lines)
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK or tag in ASIDE:
            self._end_line()
        elif tag in ("br", "td", "th"):
            self.held.append(" ")
        if tag in VOID:
            return
        if self.open[-1].tag == tag and tag in ("li", "tr", "dt", "dd"):  # its end tag may be left out
            self._close_from(-1)
        elif tag in BLOCK:  # which ends a paragraph, as that holds no blocks
            at = len(self.open) - 1
            while at and self.open[at].tag not in BLOCK:
                at -= 1
            if self.open[at].tag == "p":
                self._close_from(at)
        outer = self.open[-1]
        # The header of an article holds its title; any other is the page's.
        aside = outer.aside or tag in ASIDE or (tag == "header" and not outer.article)
        link = outer.link or (tag == "a" and any(key == "href" for key, _ in attrs))
        element = _Element(tag, aside, outer.article or tag in ("article", "main"), link, len(self.lines))
        self.open.append(element)
        self.elements.append(element)
        marks = _marks(attrs) if attrs and not aside and tag not in ("html", "body") else set()
        if element.article:
            marks.discard("header")
        if marks or (tag == "form" and not aside):
            element.marks = marks
            self.marked.append((element, not marks.isdisjoint(LONG)))
        if tag in ("article", "main", "h1"):
            for around in reversed(self.open):
                if tag in around.holds:
                    break
                around.holds |= {tag}

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK or tag in ASIDE:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close_from(at)
                break

    def handle_data(self, data: str) -> None:
        self.held.append(data)
        if not self.open[-1].link:
            self.held_prose += len(data.strip())

    def finish(self) -> None:
        self.close()
        self._end_line()
        self._close_from(0)

    def counted(self) -> list[bool]:
        """Which lines may be article text: those outside menus and the like and outside marked elements.

        A mark does not hold for an element around the page's main element, nor
        for one with most of the page's prose if an article is inside or the
        prose is long enough for one.  Comments may be longer than the article;
        their mark falls only if the page's main element or title is inside.
        Within an article, a name for a list of links does not hold for text
        that is mostly no links, such as the menu of a restaurant.
        """
        counts = [not aside for aside in self.aside]

        def leave_out(elements: list[_Element]) -> None:
            done = 0
            for element in elements:
                if element.end > done:
                    start = max(element.first, done)
                    counts[start : element.end] = [False] * (element.end - start)
                    done = element.end

        leave_out([e for e, long in self.marked if long and e.holds.isdisjoint(("main", "h1"))])
        before = [0, *accumulate(n if c else 0 for n, c in zip(self.prose, counts))]

        def around_article(e: _Element) -> bool:
            prose = before[e.end] - before[e.first]
            return "main" in e.holds or (2 * prose > before[-1] and ("article" in e.holds or prose >= SURGE_CHARS))

        def is_told(e: _Element) -> bool:
            span = slice(e.first, e.end)
            return e.article and bool(e.marks) and e.marks <= LINKS and 2 * sum(self.prose[span]) > sum(map(len, self.lines[span]))

        leave_out([e for e, long in self.marked if not long and not around_article(e) and not is_told(e)])
        return counts

    def container(self, first: int, last: int) -> range:
        """The lines of the element around both lines that holds the article.

        That is the outermost article or main element, or else the smallest element with more than one line.
        """
        around = [e for e in self.elements if e.first <= first and last < e.end and e.end - e.first > 1]
        named = [e for e in around if e.tag in ("article", "main")]
        best = max(named, key=lambda e: e.end - e.first) if named else min(around, key=lambda e: e.end - e.first, default=None)
        return range(best.first, best.end) if best else range(first, last + 1)


def between_surge_and_dive(lengths: list[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> list[bool]:
    """Which lines lie between a surge of text and the next dive to none.

    A page whose fullest window stays below `surge` surges there.
    """
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    least, keep, at = min(surge, max(sums, default=0)), [False] * len(lengths), 0
    while least and at < len(sums):
        if sums[at] < least:
            at += 1
            continue
        while at and lengths[at - 1] and not keep[at - 1]:  # the surge may come after a few short first lines
            at -= 1
        while at < len(sums) and sums[at]:
            keep[at] = lengths[at] > 0
            at += 1
    return keep


def main_text(html: str | None) -> str:
    """Blocks of the page's article, one to a line; empty if there are none."""
    page = _Page()
    page.feed(html or "")
    page.finish()
    counts = page.counted()
    told = [c and article for c, article in zip(counts, page.article)]
    is_told = any(told)
    if is_told:  # the page itself says where to look
        counts = told
    lengths = [len(text) if c else 0 for text, c in zip(page.lines, counts)]
    keep = between_surge_and_dive(lengths)
    dense = [i for i, kept in enumerate(keep) if kept]
    dense = [i for i in dense if lengths[i] >= SURGE_CHARS] or dense
    if dense:
        around = page.container(dense[0], dense[-1])
        keep = [c if i in around else kept and not is_told for i, (c, kept) in enumerate(zip(counts, keep))]
    return "\n".join(text for text, kept in zip(page.lines, keep) if kept)


def extract_main_text(pages: DataFrame, html: str = "html", keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """(keys, text, n_chars) for every page: its article without menus, notices, forms, comments and markup.

    White space within a block becomes one space and blocks are joined by line
    ends.  A null or empty page has an empty text.  Repeated rows each get a
    result; other columns are not read.
    """
    rows = pages.select(*keys, F.col(html).alias("_html"))
    out = T.StructType(rows.schema.fields[:-1]).add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.columns[-1]]
            found = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], out.names)

    return rows.mapInArrow(run, out)

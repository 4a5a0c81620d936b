"""Main text of web pages.

A streaming parser turns a page into lines, one per text block, and notes which elements around them are no
content by tag, role and class (menus, forms, scripts, ...).  Those go, unless one turns out to wrap the page's
text or was never closed.  Each line has a text-to-tag ratio; the ratios are smoothed with a Gaussian, and lines
whose ratio reaches the standard deviation of all ratios are surely content.  If nearly all of them stand in
<article> or <main> elements, those are the content.  Otherwise the whole page is, but for the runs of short
links before the first and after the last of them.  All other lines of the content are kept, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.batches import slices, texts

# Elements that never hold an article's text.
SKIPPED = {
    "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select",
    "textarea", "menu", "dialog", "title", "object", "canvas", "video", "audio",
}
# Words in a class, id or role that mark such an element.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "cookie", "cookies", "consent", "notice", "newsletter", "subscribe",
    "popup", "modal", "comment", "comments", "footer", "header", "masthead", "share", "social", "related", "widget", "search",
    "complementary", "contentinfo", "alert", "toolbar", "pagination", "login", "signup",
}
# Inside an article these are its own: its heading, and boxes with remarks.
ARTICLE_MARKS = MARKS - {"header", "masthead", "notice", "alert"}
# Words that say nothing of an element's content: "related-posts" names a list of links, "related-work" may be a chapter.
PARTS = {
    "area", "bar", "block", "box", "button", "buttons", "container", "form", "links", "list", "posts", "section", "slot", "unit", "wrapper",
}
# Words for an element's place on the page.
PLACES = {
    "site", "page", "main", "global", "top", "bottom", "left", "right", "primary", "secondary", "upper", "lower", "inner", "outer", "wrap",
    "post", "article", "user", "reader", "widgets", "items", "item", "text", "google", "mobile", "desktop", "sticky", "fixed",
}
# With one of these words, a header is that of the text and not of the site.
TEXT_WORDS = {"article", "content", "entry", "page", "post", "section", "story"}
# Their ids are made from the text's headings.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
# Elements that begin and end a block of text.
BLOCKS = {
    "p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "td",
    "th", "caption", "blockquote", "pre", "section", "article", "main", "header", "figure", "figcaption", "hr", "address",
    "details", "summary", "fieldset", "center", "body", "html",
} | SKIPPED
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be missing, each with those that it ends when it begins; lists and tables stay open.
OPEN_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "menu", "table", "nav", "aside", "article", "main"}
# What only a form, or an element with a misleading name, can do: hold this share of the page's text, and so many characters.
WRAPPED_SHARE, WRAPPED_CHARS = 0.9, 200
# A menu: so many links or more, of fewer characters each on average.
MENU_LINKS, MENU_CHARS = 3, 25

PAGE_SCHEMA = "page_id long, url string, text string, n_chars long"
_words = re.compile(r"[a-z]+").findall
_opens_tag = re.compile(r"<[a-zA-Z/!?]").match


@dataclass(slots=True)
class Element:
    """An open element: whether an article is around it, and the innermost element around it that is no content (0: none)."""

    tag: str
    article: bool
    mark: int


@dataclass(slots=True)
class Line:
    """A block's text in pieces (mark, text), the page's tags up to its end, its links and their characters."""

    pieces: list[tuple[int, str]]
    article: bool
    tags: int
    links: int
    linked: int
    text: str = ""

    @property
    def is_linked(self) -> bool:
        return 3 * self.linked >= 2 * sum(len(text) for _, text in self.pieces)  # the rest may be signs between links


class Page(HTMLParser):
    """Collects a page's lines, and its marks: elements that are no content, each with the one around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.around, self.firm, self.unclosed = [0], [True], set[int]()
        self.has_article = False
        self._open, self._opened = [Element("", False, 0)], defaultdict[str, int](int)
        self._pieces: list[tuple[int, str]] = []
        self._tags = self._links = self._linked = 0
        self._in_link = False

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def end_line(self) -> None:
        if any(not text.isspace() for _, text in self._pieces):
            marks = {mark for mark, _ in self._pieces}
            pieces = self._pieces if len(marks) > 1 else [(marks.pop(), " ".join("".join(t for _, t in self._pieces).split()))]
            self.lines.append(Line(pieces, self._open[-1].article, self._tags, self._links, self._linked))
        self._pieces, self._links, self._linked = [], 0, 0

    def _end(self, tags: set[str], holders: set[str]) -> None:
        """Ends the innermost open element of these tags, with all inside it, unless one of ``holders`` is in between."""
        if not any(self._opened[tag] for tag in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                break
            if self._open[at].tag in holders:
                return
        for inner in range(at, len(self._open)):
            element = self._open[inner]
            self._opened[element.tag] -= 1
            if inner > at and element.mark != self._open[inner - 1].mark and element.tag not in OPEN_ENDED:
                self.unclosed.add(element.mark)
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self._opened["p"]:
                self._end({"p"}, BLOCKS)
            if tag in OPEN_ENDED and tag != "p":
                self._end(OPEN_ENDED[tag], HOLDERS)
        elif tag in ("br", "img"):
            self._pieces.append((self._open[-1].mark, " "))
        elif tag == "a":
            self._in_link = True
            self._links += 1
        if tag in VOID:
            return
        outer = self._open[-1]
        mark, article = outer.mark, outer.article or tag in ("article", "main")
        if (attrs or tag in SKIPPED or tag == "header") and (kind := kind_of_mark(tag, attrs, outer.article)):
            self.around.append(mark)
            self.firm.append(kind == "firm")
            mark = len(self.firm) - 1
        self.has_article |= article and not mark
        if tag in BLOCKS or mark != outer.mark or self._opened[tag]:
            self._open.append(Element(tag, article, mark))
            self._opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self._in_link = False
        self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag not in ("script", "style"):
            self._pieces.append((element.mark, data))
            if self._in_link:
                self._linked += len(data.strip())


def kind_of_mark(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> str:
    """Whether an element is no content: "firm" if surely, "named" if it may yet wrap the page's text, or "" if it is content."""
    if tag in SKIPPED:
        return "named" if tag == "form" else "firm"
    if tag in ("html", "body", "article", "main"):
        return ""
    if tag == "header":  # a page's, not an article's own
        return "" if in_article else "firm"
    for name, value in attributes:
        if value and (name in ("class", "role") or name == "id" and tag not in TITLED and not in_article):
            for token in value.lower().split():
                words = set(_words(token))
                if names_other(words, in_article):
                    return "firm" if words & {"comment", "comments"} else "named"
        if name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return "firm"
    return ""


def names_other(words: set[str], in_article: bool) -> bool:
    """Whether the words of a class, id or role name an element that is not content: all of them must fit."""
    if in_article:
        return not words.isdisjoint(ARTICLE_MARKS) and words <= ARTICLE_MARKS | PARTS
    marks = words & MARKS
    return bool(marks) and words <= MARKS | PARTS | PLACES and (marks != {"header"} or words.isdisjoint(TEXT_WORDS))


def wrapping_marks(page: Page) -> set[int]:
    """Marked elements that hold nearly all of the page's text outside links, and so are content after all."""
    own, wrapping = Counter[int](), set[int]()
    for line in page.lines:
        for mark, text in line.pieces:
            own[mark] += 0 if line.is_linked else len(text)
    at = max(own, key=own.__getitem__, default=0)
    while at and not page.has_article and not page.firm[at] and own[at] >= max(WRAPPED_CHARS, WRAPPED_SHARE * (own[0] + own[at])):
        wrapping.add(at)
        own[page.around[at]] += own[at]
        at = page.around[at]
    return wrapping


def unmarked_lines(page: Page) -> list[Line]:
    """The lines without the text of marked elements; of one that was never closed, only its first line and the links after it go."""
    wrapping = wrapping_marks(page) if len(page.firm) > 1 else set()
    gone, loose = [False], [0]
    for mark in range(1, len(page.firm)):  # an element comes after those around it
        around = page.around[mark]
        gone.append(gone[around] or mark not in wrapping and mark not in page.unclosed)
        loose.append(mark if mark in page.unclosed and mark not in wrapping else loose[around])
    begun, ended, kept = set[int](), {0}, []
    for line in page.lines:
        within = {loose[mark] for mark, _ in line.pieces} - ended
        if not line.is_linked:
            ended |= within & begun
        begun |= within
        line.text = " ".join("".join(text for mark, text in line.pieces if not gone[mark] and loose[mark] in ended).split())
        if line.text:
            kept.append(line)
    return kept


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios, each averaged with its neighbours by a Gaussian."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total, weight = (np.convolve(x, weights)[reach:-reach] for x in (ratios, np.ones(len(ratios))))
    return total / weight


def content(lines: list[Line]) -> list[Line]:
    """The lines of articles if those hold nine tenths of the surely-content text, or else all lines but those of menus."""
    lengths = np.array([len(line.text) for line in lines], float)
    tags = np.diff([line.tags for line in lines], prepend=0)
    ratios = smoothed(lengths / np.maximum(tags, 1))
    sure = ratios >= ratios.std()
    inside = np.array([line.article for line in lines])
    if lengths[sure & inside].sum() >= 0.9 * lengths[sure].sum():
        return [line for line in lines if line.article]
    linked = np.array([line.is_linked for line in lines])
    prose = np.flatnonzero(sure & ~linked)
    if not len(prose):
        return lines
    kept: list[Line] = []
    linked[prose[0] : prose[-1]] = False  # a list of links between paragraphs belongs to them
    for is_linked, group in groupby(zip(linked.tolist(), lines, strict=True), lambda pair: pair[0]):
        run = [line for _, line in group]
        links = sum(line.links for line in run)
        if not (is_linked and links >= MENU_LINKS and sum(len(line.text) for line in run) < MENU_CHARS * links):
            kept += run
    return kept


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between two."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and _opens_tag(html, cut):
        html = html[:cut]  # the page breaks off inside a tag
    page = Page()
    page.feed(html)
    page.close()
    page.end_line()
    lines = unmarked_lines(page)
    return "\n\n".join(line.text for line in content(lines)) if lines else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page's html; one row per row.

    Returns page_id, url, text and n_chars (its code points).  NULL or empty html gives an
    empty text.  Very long pages are read whole, one at a time.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [main_text(html) for html in texts(part, "html")]
                sizes = pa.array(map(len, found), pa.int64())
                columns = [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), sizes]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, PAGE_SCHEMA)


def extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))

"""Main text of web pages from flat text blocks.

A page is read as a flat list of text blocks. Each block is described by its
word count and link density, those of its two neighbours, and whether marked-up
page furniture or a marked main part surrounds it. A decision tree, grown from
a small labelled table, tells the article's blocks from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.block_labels import ROWS
from ridgeline.llm.tables import scan

#: Elements that flow within a block; all others part blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees as such.
UNSEEN = set(
    "script style noscript template head title svg annotation annotation-xml iframe object canvas textarea select button".split()
)
#: Elements whose end tag may be left out: they end where one of the first names
#: begins, unless one of the second names has been opened since.
LEFT_OPEN = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
#: Elements that are page furniture, and words that mark it. A name in class, id or
#: role counts if it has such a word and no others than these and ``PLAIN`` ones:
#: "cookie-banner" and "main-menu" do, "social-effects" and "has-sidebar" do not.
FURNITURE = set("nav aside footer dialog menu".split())
FURNITURE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN = set(
    "area article articles bar block bottom box button buttons container first fixed global icon icons inner item items "
    "left link links list main mobile outer page post posts primary right secondary section signup site slot sticky "
    "stories story top unit".split()
)
#: The same, except within a main part, where these hold the title.
TOP = {"header", "masthead", "topbar"}
MAIN = {"article", "main"}
#: Marks of reader comments, which may well be longer than the article.
COMMENTS = {"comment", "comments", "disqus", "respond"}
#: Words that also name the layout of a whole page. What they mark is no furniture
#: if the page's heading or main part lies in it. A form is none either if the
#: page's menu, header or footer does.
LAYOUT = {"form", "menu", "nav", "navbar", "navigation", "sidebar", "widget", *TOP}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

Block = tuple[str, int, int, bool, bool]


def _marking(tag: str, attrs: list[tuple[str, str | None]], main: bool) -> set[str]:
    """The words that mark an element as furniture."""
    found = {tag} & FURNITURE_WORDS
    for kind, value in attrs:
        if kind in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = set(re.split("[_-]+", name))
                marking = words & (FURNITURE_WORDS | TOP)
                if kind == "id" and (tag in HEADINGS or main and tag == "section"):
                    # made from the wording of a heading
                    marking = words & COMMENTS if tag == "section" and len(words) == 1 else set()
                if words <= FURNITURE_WORDS | TOP | PLAIN:
                    found |= marking
    return found


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, in furniture, in a main part) and the mark around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Number of the innermost mark around each block, and of the one around each mark; 0 is none.
        self.marked: list[int] = []
        self.marks = [0]
        #: Marks that may stand for the layout of the page, with the elements that show it.
        self.layouts: dict[int, set[str]] = {}
        self.wrappers = {0}
        #: Open elements: tag, unseen, furniture, main, link, mark.
        self.open: list[tuple[str, bool, bool, bool, bool, int]] = [("", False, False, False, False, 0)]
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, furniture, main, _, mark = self.open[-1]
            self.blocks.append((text, text.count(" ") + 1, self.linked, furniture, main))
            self.marked.append(mark)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if self._parts(tag):
            self.end_block()
            self._end_left_open(tag)
        if tag in VOID:
            return
        _, unseen, furniture, main, link, mark = self.open[-1]
        if tag not in ("html", "body"):
            words = _marking(tag, attrs, main)
            if not furniture and not (tag == "article" and words):
                self._wrap(mark, tag)
            furniture = furniture or tag in FURNITURE or tag == "header" and not main
            # reader comments are often articles of their own
            furniture = furniture or tag != "main" and bool(words & (COMMENTS if tag != "article" else {"comment", "comments"}))
            if tag == "main":
                mark = 0
            elif tag != "article" and words - (TOP if main else set()):
                self.marks.append(mark)
                mark = len(self.marks) - 1
                if words <= LAYOUT:
                    self.layouts[mark] = {"main", "article", "h1"} | ({"nav", "header", "footer"} if tag == "form" else set())
        self.open.append((tag, unseen or tag in UNSEEN, furniture, main or tag in MAIN, link or tag == "a", mark))

    def _parts(self, tag: str) -> bool:
        """Whether a tag begins a new block: not within a line, and not within what is unseen."""
        return not (tag in INLINE or tag in UNSEEN or self.open[-1][1])

    def _end_left_open(self, tag: str) -> None:
        """Ends elements without an end tag where browsers do."""
        for ended, within in ({"p"}, None), LEFT_OPEN.get(tag, (set(), set())):
            for place in range(len(self.open) - 1, 0, -1):
                name = self.open[place][0]
                if name in ended:
                    del self.open[place:]
                    break
                if name not in INLINE if within is None else name in within:
                    break

    def _wrap(self, mark: int, tag: str) -> None:
        """Notes which layouts an element shows to be no furniture."""
        while tag in self.layouts.get(mark, ()):
            self.wrappers.add(mark)
            mark = self.marks[mark]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # outside of void elements, browsers read <p/> as <p>
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._parts(tag):
            self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break
            if tag in INLINE and self.open[place][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.open[-1][4]:
                self.linked += len(data.split())

    def judged(self) -> list[Block]:
        """All blocks, with those in furniture that is marked by words or is a form."""
        marked = [False]
        for mark in range(1, len(self.marks)):
            marked.append(marked[self.marks[mark]] or mark not in self.wrappers)
        return [(*block[:3], block[3] or marked[mark], block[4]) for block, mark in zip(self.blocks, self.marked)]


def blocks_of(html: str | None) -> list[Block]:
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.judged()


def _measures(blocks: list[Block]) -> np.ndarray:
    own = np.array([[f, m, words, min(1.0, linked / words)] for _, words, linked, f, m in blocks], float)
    around = np.vstack([np.zeros((1, 2)), own[:, 2:], np.zeros((1, 2))])
    return np.hstack([own, around[:-2], around[2:]])


def grow(rows: np.ndarray, labels: np.ndarray) -> float | tuple:
    """Decision tree by Gini impurity: a class, or (column, limit, below, above)."""
    if len(set(labels)) < 2:
        return float(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, column] < limit
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (below, ~below))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(limit)
    if best is None:
        return float(labels.mean() >= 0.5)
    _, column, limit = best
    below = rows[:, column] < limit
    return column, limit, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


def classify(tree: float | tuple, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        column, limit, below, above = tree
        tree = below if row[column] < limit else above
    return tree


@cache
def _tree() -> float | tuple:
    table = np.array(ROWS, float)
    return grow(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    return "\n".join(b[0] for b, row in zip(blocks, _measures(blocks)) if classify(_tree(), row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` of column ``html`` in its place.

    White space within a block becomes one space and blocks are lines, in page
    order. Null or empty pages, and pages without an article, have an empty
    text. All other columns and all rows stay; an old ``text`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    pages = pages.drop("text")
    kept = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(scan(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""Visible text of web pages, laid out as a browser would.

A tree is built first, with the end tags that HTML lets authors leave out (a new
list item closes the last one, a block closes an open paragraph, and so on). The tree
is then written out: blocks on lines of their own with a blank line around
paragraphs, list items with their marker and indent, table rows on one line with
their cells aligned. Nothing a reader would not see is written: scripts, styles,
head, comments and hidden elements.

Defined results: null and empty pages give an empty text; broken markup is read as
far as its tags go; tables nested more than ``NESTED`` deep are written as plain blocks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object svg math audio video canvas select datalist".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article nav header footer main aside address form fieldset hr li dt dd tr "
    "thead tbody tfoot caption details summary figcaption legend center".split()
)
# A start tag ends the open elements on the left of the slash, but none outside those on its right.
IMPLIED_ENDS = {
    tag: (frozenset(ends.split()), frozenset(within.split()))
    for tag, ends, within in (
        ("li", "li", "ul ol"),
        ("dt", "dt dd", "dl"),
        ("dd", "dt dd", "dl"),
        ("td", "td th", "tr table"),
        ("th", "td th", "tr table"),
        ("tr", "tr caption", "table"),
        ("thead", "tbody thead tfoot caption", "table"),
        ("tbody", "tbody thead tfoot caption", "table"),
        ("tfoot", "tbody thead tfoot caption", "table"),
        ("body", "head", "html"),
    )
}
IN_HEAD = frozenset("title meta link base style script noscript template".split())  # any other tag ends an open head
PARAGRAPH_END = (frozenset(["p"]), frozenset("td th table li button".split()))
INSIDE_TABLE = frozenset("td th tr tbody thead tfoot table".split())
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
NESTED = 20
WIDEST = 40  # cells wider than this don't widen their column


class Element:
    __slots__ = ("tag", "hidden", "start", "items")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1):
        self.tag, self.hidden, self.start, self.items = tag, hidden, start, []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # depths of the open elements of each tag

    def close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.places[element.tag].pop()
        del self.open[depth:]

    def innermost(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def end_implied(self, ends: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost element that ``ends`` here and lies inside every one of ``within``."""
        limit = self.innermost(within)
        depths = [held[at] for tag in ends if (held := self.places.get(tag)) and (at := bisect_right(held, limit)) < len(held)]
        if depths:
            self.close_to(min(depths))

    def end_head(self) -> None:
        """Content of the page ends a head that was left open."""
        if self.open[-1].tag == "head":
            self.close_to(len(self.open) - 1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # HTML has no marked sections

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.end_implied(*PARAGRAPH_END)
        if tag in IMPLIED_ENDS:
            self.end_implied(*IMPLIED_ENDS[tag])
        given = dict(attrs)
        hidden = tag in UNSEEN or "hidden" in given or bool(HIDING_STYLE.search(given.get("style") or ""))
        start = given.get("start") or ""
        element = Element(tag, hidden, int(start) if re.fullmatch(r"[0-9]{1,9}", start) else 1)
        self.open[-1].items.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        depth = self.innermost([tag])
        # An end tag in a cell closes nothing outside it.
        if depth and (tag in INSIDE_TABLE or self.innermost(("td", "th", "table")) < depth):
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.open[-1].items.append(data)


class Page:
    """Text written so far, with the line breaks and blanks that are due before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.blank, self.indent, self.marker = 0, False, 0, ""

    def line(self, breaks: int = 1) -> None:
        self.breaks, self.blank = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.blank)
        if self.breaks or not self.parts:
            self.parts.append("  " * self.indent + self.marker)
            self.marker = ""
        self.parts.append(text)
        self.breaks, self.blank = 0, False

    def flow(self, data: str) -> None:
        words = data.split()
        self.blank |= data[:1].isspace()
        if words:
            self.write(" ".join(words))
            self.blank = data[-1].isspace()


def _rows(table: Element) -> Iterator[Element]:
    """A table's own rows and captions in order."""
    for item in table.items:
        if isinstance(item, Element) and not item.hidden:
            if item.tag in ("thead", "tbody", "tfoot"):
                yield from (x for x in item.items if isinstance(x, Element) and not x.hidden)
            else:
                yield item


def _outside_cells(part: Element) -> Iterator[str]:
    """Text that stands in a table but in none of its cells; browsers show it before the table."""
    for item in part.items:
        if isinstance(item, str):
            yield from item.split()
        elif item.tag in ("thead", "tbody", "tfoot", "tr") and not item.hidden:
            yield from _outside_cells(item)


def _write_table(page: Page, table: Element, depth: int) -> None:
    if stray := " ".join(_outside_cells(table)):
        page.write(stray)
    lines: list[list[str]] = []
    for row in _rows(table):
        cells = [x for x in row.items if isinstance(x, Element) and not x.hidden] if row.tag == "tr" else [row]
        lines.append([" ".join(render(cell, depth + 1).split()) for cell in cells])
    widths: dict[int, int] = {}
    for cells in lines:
        for column, cell in enumerate(cells if len(cells) > 1 else ()):
            if len(cell) <= WIDEST:
                widths[column] = max(widths.get(column, 0), len(cell))
    for cells in lines:
        text = "  ".join(cell.ljust(widths.get(column, 0)) for column, cell in enumerate(cells)).rstrip()
        if text:
            page.line()
            page.write(text)


def render(root: Element, depth: int = 0) -> str:
    """The visible text below an element."""
    page = Page()
    lists: list[list] = []  # [is numbered, next number] of each open list
    stack: list[tuple[Element | str, bool, bool]] = [(item, False, False) for item in reversed(root.items)]
    while stack:
        item, leaving, exact = stack.pop()
        if isinstance(item, str):
            if not exact:
                page.flow(item)
            else:
                for number, line in enumerate(item.split("\n")):
                    if number:
                        page.line(page.breaks + 1)
                    if line.strip():
                        page.write(line.rstrip())
            continue
        tag = item.tag
        if item.hidden:
            continue
        if tag in BLOCKS:
            page.line(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
        if leaving:
            if tag in ("ul", "ol"):
                lists.pop()
                page.indent = max(0, len(lists) - 1)
            elif tag == "li":
                page.marker = ""
            continue
        if tag == "br":
            page.line(page.breaks + 1)
        elif tag == "table" and depth < NESTED:
            _write_table(page, item, depth)
            page.line(2)
            continue
        elif tag in ("ul", "ol"):
            lists.append([tag == "ol", item.start])
            page.indent = len(lists) - 1
        elif tag == "li":
            numbered = bool(lists) and lists[-1][0]
            page.marker = f"{lists[-1][1]}. " if numbered else "- "
            if numbered:
                lists[-1][1] += 1
        elif tag in ("td", "th"):
            page.blank = True
        stack.append((item, True, exact))
        stack.extend((x, False, exact or tag == "pre") for x in reversed(item.items))
    return "".join(page.parts)


def page_text(html: str | None) -> str:
    """The visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(html: Column | str) -> Column:
    """The visible text of each page."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(page_text)

    return F.pandas_udf(run, "string")(html)

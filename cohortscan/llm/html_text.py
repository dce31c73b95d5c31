"""Visible text of HTML pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that HTML lets authors leave
out. Rendering drops what is not displayed, puts blocks on lines of their own,
marks list items, keeps preformatted text and aligns the cells of tables.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.session import ship

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object audio video canvas datalist".split())
#: What is not displayed within a drawing or formula.
HIDDEN_PARTS = frozenset("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml mphantom".split())
#: Drawings and formulas, where any tag may close itself, and their parts that hold HTML again.
FOREIGN, INTEGRATION = frozenset(["svg", "math"]), frozenset("foreignobject mi mo mn ms mtext".split())
#: Elements that may stand in a head; any other start tag ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks, by whether a blank line sets them off from what is around them.
SPACED = frozenset("p ul ol dl table pre blockquote h1 h2 h3 h4 h5 h6 figure hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside nav header footer main address form fieldset details summary figcaption li dt dd tr caption center legend".split())
#: Start tags that end an open element: the elements they end, and those that shield an outer one.
LIST_ITEM, CELL = frozenset(["li"]), frozenset(["td", "th"])
ENDS = {
    "li": (LIST_ITEM, frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (CELL, frozenset(["table"])),
    "th": (CELL, frozenset(["table"])),
    "tr": (frozenset(["tr", "caption", "colgroup"]), frozenset(["table"])),
    "tbody": (frozenset(["thead", "tbody", "tfoot", "caption", "colgroup"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
} | {tag: (frozenset(["p"]), frozenset(["table", "td", "th", "li", "div", "article", "section", "blockquote", "button"])) for tag in BLOCKS - frozenset("html body li dt dd tr caption".split())}
ENDS |= {"thead": ENDS["tbody"], "tfoot": ENDS["tbody"]}

_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Rows that ``visibility: collapse`` takes out of a table; elsewhere it hides like ``hidden``.
COLLAPSIBLE = frozenset("tr thead tbody tfoot".split())
#: The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element. ``hidden`` takes all of it out of the page; ``visible`` is its own visibility, None if inherited."""

    __slots__ = ("children", "hidden", "span", "start", "tag", "visible")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, visible: bool | None = None, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.start, self.visible, self.span = tag, hidden, start, visible, span
        self.children: list[Node | str] = []


def _span(given: dict[str, str | None]) -> tuple[int, int]:
    """Columns and rows of a cell. No rows mean all that are left."""
    columns, rows = (re.match(r"\s*([0-9]{1,9})", given.get(name) or "") for name in ("colspan", "rowspan"))
    return min(MOST_COLUMNS, int(columns[1]) if columns else 1) or 1, min(MOST_ROWS, int(rows[1]) if rows else 1) or MOST_ROWS


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page; unclosed and stray tags never fail."""

    # Tags in a text area are text. Character references in it are read in handle_data, for all versions of the parser.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.count: dict[str, int] = {}
        # Of the open select: whether it lists all options, and else the one it shows.
        self.lists = False
        self.shown: Node | None = None

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.count[node.tag] -= 1
        del self.open[depth:]

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def _in_foreign(self) -> bool:
        if not any(self.count.get(x) for x in FOREIGN):
            return False
        return next(node.tag in FOREIGN for node in reversed(self.open) if node.tag in FOREIGN or node.tag in INTEGRATION)

    def _add_option(self, node: Node, given: dict[str, str | None]) -> None:
        """A list shows every option on a line of its own, a closed menu the last selected or else the first enabled one."""
        if self.lists:
            self.open[-1].children.append(Node("br"))
        elif "selected" in given or (self.shown is None and "disabled" not in given):
            if self.shown:
                self.shown.hidden = True
            self.shown = node
        else:
            node.hidden = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or (tag == "head" and len(self.open) > 1):
            return
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in ("select", "input", "textarea") and self.count.get("select"):
            self.handle_endtag("select")
            if tag == "select":
                return
        ended, shields = ENDS.get(tag, (frozenset(), frozenset()))
        if any(self.count.get(x) for x in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ended:
                    self._close(depth)
                    break
                if self.open[depth].tag in shields:
                    break
        given = dict(attrs)
        foreign = self._in_foreign()
        style = given.get("style") or ""
        visibility = (_VISIBILITY.findall(style) or [""])[-1].lower()
        hidden = tag in HIDDEN or (foreign and tag in HIDDEN_PARTS) or "hidden" in given or bool(_NOT_DISPLAYED.search(style))
        hidden = hidden or (visibility == "collapse" and tag in COLLAPSIBLE)
        start = given.get("start") or ""
        number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        node = Node(tag, hidden, number, visibility == "visible" if visibility else None, _span(given) if tag in CELL else (1, 1))
        if tag == "select":
            size = (given.get("size") or "").strip()
            self.lists, self.shown = "multiple" in given or (size.isdecimal() and int(size) > 1), None
        elif tag == "option" and self.count.get("select"):
            self._add_option(node, given)
        elif foreign and (tag in ("text", "mtd", "mtr") or self.open[-1].tag == "mfrac"):
            # Labels, cells and the parts of a fraction stand apart.
            self.open[-1].children.append(" ")
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closed = tag in FOREIGN or self._in_foreign()
        self.handle_starttag(tag, attrs)
        if closed and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)
        elif tag == "textarea":
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif self.count.get(tag):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    self._close(depth)
                    break
                if self.open[depth].tag == "table" and tag not in ("table", "body"):
                    break

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self._leave_head()
        if self.open[-1].tag == "textarea":
            data = unescape(data)
            if not self.open[-1].children:
                data = data.removeprefix("\r").removeprefix("\n")
        self.open[-1].children.append(data)

    def unknown_decl(self, data: str) -> None:
        if data.startswith("CDATA[") and self._in_foreign():
            self.handle_data(data.removeprefix("CDATA["))

    def close(self) -> None:
        super().close()
        if self.cdata_elem == "textarea" and self.rawdata:  # never closed: all that follows is in it
            self.handle_data(self.rawdata)


class Layout:
    """Lines of text under construction; ``gap`` is the number of line ends due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0
        self.blank = False
        self.mark = ""

    def text(self, text: str, pre: bool) -> None:
        if not pre:
            text = _SPACE.sub(" ", text)
            if text[:1] == " " and (self.gap or not self.parts or self.blank):
                text = text[1:]
            if not text:
                return
        elif not text:
            return
        if self.parts:
            self.parts.append("\n" * self.gap)
        self.parts += [self.mark, text]
        self.gap, self.mark, self.blank = 0, "", text[-1] in " \n"

    def line(self, lines: int) -> None:
        self.gap = max(self.gap, lines)

    def result(self) -> str:
        return "\n".join(line.rstrip(" \t") for line in "".join(self.parts).split("\n")).strip("\n")


def _width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


@dataclass
class Cell:
    text: str
    columns: int = 1
    rows: int = 1
    start: int = 0


def _place(rows: list[list[Cell]]) -> None:
    """Gives each cell the first column that no cell before it or reaching down from above takes."""
    above: list[tuple[int, int, int]] = []
    for cells in rows:
        taken, at, column = sorted(above), 0, 0
        for cell in cells:
            while at < len(taken) and taken[at][0] <= column:
                column = max(column, taken[at][1])
                at += 1
            cell.start, column = column, column + cell.columns
        above = [(start, end, left - 1) for start, end, left in above if left > 1]
        above += [(cell.start, cell.start + cell.columns, cell.rows - 1) for cell in cells if cell.rows > 1]


def _aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells in columns two blanks apart; a cell may have several lines and span columns and rows."""
    _place(rows)
    # Only columns in which a cell starts matter, however many are spanned.
    starts = sorted({cell.start for cells in rows for cell in cells})
    widths = [0] * len(starts)
    # A cell needs room only if another one follows in its row. Narrow cells come first, wider ones widen their last column.
    followed = [(bisect_left(starts, c.start), bisect_left(starts, c.start + c.columns), c) for cells in rows for c in cells[:-1]]
    for first, end, cell in sorted(followed, key=lambda x: x[1] - x[0]):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(0, max(map(_width, cell.text.split("\n"))) - room)
    offsets = dict(zip(starts, accumulate((width + 2 for width in widths), initial=0), strict=False))
    lines = []
    for cells in rows:
        split = [(offsets[cell.start], cell.text.split("\n")) for cell in cells]
        for n in range(max((len(parts) for _, parts in split), default=0)):
            line, width = [], 0
            for offset, parts in split:
                if n < len(parts) and parts[n]:
                    line += [" " * (offset - width), parts[n]]
                    width = offset + _width(parts[n])
            lines.append("".join(line).rstrip())
    return "\n".join(lines)


def render(html: str | None) -> str:
    """The visible text of a page; an empty text for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    # Each frame: node, next child, its layout, rows of the enclosing table, list items so far, preformatted?, visible?
    layout = Layout()
    stack: list[list] = [[builder.root, 0, layout, None, 0, False, True]]
    depth = 0
    while stack:
        frame = stack[-1]
        node, at, layout, rows, _, pre, shown = frame
        if at == len(node.children):
            stack.pop()
            if node.tag in ("td", "th") and rows is not None:
                rows[-1].append(Cell(layout.result(), *node.span))
            elif node.tag == "table":
                outer = stack[-1][2] if stack else layout
                outer.text(_aligned(rows), True)
                outer.line(2)
            elif node.tag in BLOCKS:
                layout.line(2 if node.tag in SPACED and not (depth > 1 and node.tag in ("ul", "ol")) else 1)
            depth -= node.tag in ("ul", "ol")
            continue
        frame[1] += 1
        child = node.children[at]
        if isinstance(child, str):
            if shown:
                layout.text(child, pre)
            continue
        if child.hidden:
            continue
        tag = child.tag
        shown = shown if child.visible is None else child.visible
        if tag == "br":
            layout.line(min(2, layout.gap + 1))
            continue
        if tag == "table":
            layout.line(2)
            stack.append([child, 0, Layout(), [[]], 0, False, shown])
            # Text outside of cells, such as a caption, comes before the rows.
            stack[-1][2] = layout
            continue
        if tag == "tr" and rows is not None:
            rows.append([])
        if tag in ("td", "th") and rows is not None:
            stack.append([child, 0, Layout(), rows, 0, pre, shown])
            continue
        if tag in BLOCKS:
            layout.line(2 if tag in SPACED and not (depth and tag in ("ul", "ol")) else 1)
        depth += tag in ("ul", "ol")
        if tag == "li":
            mark = f"{node.start + frame[4]}. " if node.tag == "ol" else "- "
            frame[4] += 1
            layout.mark = "  " * max(0, depth - 1) + mark if shown else ""
        stack.append([child, 0, layout, rows, 0, pre or tag in ("pre", "textarea"), shown])
    return layout.result()


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html = batch["html"]
        texts = [render(html[i].as_py()) for i in range(len(html))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of each page, in place of its HTML.

    A null or empty page has an empty text. Other columns and repeated rows
    stay, a column named ``text`` is replaced, and an empty table gives an
    empty one.
    """
    ship(pages.sparkSession)
    others = pages.drop(html, "text", "html")
    rows = pages.select(*[F.col(f"`{c}`") for c in others.columns], F.col(html).cast("string").alias("html"))
    schema = T.StructType([*others.schema.fields, T.StructField("text", T.StringType())])
    return rows.mapInArrow(_render_batches, schema)

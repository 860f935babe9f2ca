"""The visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp noembed noframes".split())
UNSEEN = frozenset(
    "head title script style template noscript noembed noframes iframe object audio video canvas datalist".split()
)
# Parts of formulas and drawings that aren't shown, and those that hold ordinary page content.
UNSEEN_IN_DRAWINGS = frozenset(
    "annotation annotation-xml mphantom defs desc metadata symbol clippath mask marker pattern".split()
)
PAGE_IN_DRAWINGS = frozenset("foreignobject annotation-xml mtext".split())
# A closing slash after an attribute value without quotes belongs to the value.
SELF_CLOSED = re.compile(r"(?<!=)(?:\A|[\s\"'])/\Z|(?:\A|\s)[^\s=\"']+/\Z")
# A cell with a row span of 0 reaches to the end of its part of the table.
LAST_ROW = 10**9
# A cell takes this many columns at most, and later ones of a row aren't moved aside for cells above.
MOST_COLUMNS = 1000
# Elements on lines of their own, and those with a blank line around them.
BLOCKS = frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup hr html legend"
    " li main nav option search section summary caption".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
LINED = BLOCKS | {"text", "foreignobject"}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
# What an opening tag closes first, and what it doesn't look beyond.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
# Inputs that don't show their value as text.
UNREAD_INPUTS = frozenset("hidden password checkbox radio file image range color".split())
# Cells are filled up to the width of their column, but not beyond this.
WIDEST_COLUMN = 60


class Flow:
    """Lines of text that grow downwards: a page or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.gap = 0
        self.indents: list[str] = []
        self.mark = ""

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *others = text.split("\n")
            self.line.append(first)
            for other in others:
                self.end_line(1, keep=True)
                self.line.append(other)
            return
        words = SPACES.sub(" ", text)
        if words[0] == " ":
            self.space = True
            words = words[1:]
        if not words:
            return
        if self.space and self.line:
            self.line.append(" ")
        self.space = words[-1] == " "
        self.line.append(words[:-1] if self.space else words)

    def end_line(self, gap: int, keep: bool = False) -> None:
        """End the line, if it has text or is to be kept; the next one stands ``gap`` lines further down."""
        text = "".join(self.line)
        if text or keep:
            self.put(text)
        self.line, self.space = [], False
        self.gap = max(self.gap, gap)

    def put(self, text: str) -> None:
        if self.lines:
            self.lines.extend([""] * (self.gap - 1))
        indent = "".join(self.indents)
        if self.mark:
            indent, self.mark = indent[: len(indent) - len(self.mark)] + self.mark, ""
        self.lines.append((indent + text).rstrip())
        self.gap = 0


def laid_out(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines, each column starting at the same place."""
    columns = max((len(row) for row in rows), default=0)
    widths = [
        min(WIDEST_COLUMN, max((len(line) for row in rows if c < len(row) for line in row[c]), default=0)) for c in range(columns)
    ]
    return [
        "  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths, strict=False)).rstrip()
        for row in rows
        for k in range(max((len(cell) for cell in row), default=0))
    ]


class Page:
    """Builds the element tree from tags as they come, with those that authors left out, and writes what is seen.

    Only the open elements are held; an element's text is written when it is read.
    """

    def __init__(self) -> None:
        self.open: list[tuple[str, bool]] = []
        self.count: Counter[str] = Counter()
        self.unseen = 0
        self.as_is = 0
        self.flows = [Flow()]
        self.tables: list[list[list[list[str]]]] = []
        self.spans: list[tuple[int, int]] = []
        self.covered: list[list[int]] = []  # for each open table and column, the last row that a cell above reaches into
        self.lists: list[int | None] = []

    def close_down_to(self, tags: set[str], limits: set[str]) -> None:
        """Close the last open element of ``tags``, unless one of ``limits`` was opened after it."""
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.pop()
                return
            if self.open[i][0] in limits:
                return

    def in_drawing(self) -> bool:
        """Whether the next tag is part of a formula or drawing, not of page content in it."""
        if self.count["svg"] or self.count["math"]:
            for name, _ in reversed(self.open):
                if name in ("svg", "math") or name in PAGE_IN_DRAWINGS:
                    return name not in PAGE_IN_DRAWINGS
        return False

    def start(self, tag: str, rest: str) -> bool:
        """Open an element; true if it has no content because its tag closes itself."""
        if tag in SPACED or tag in BLOCKS:
            if self.in_drawing():  # never part of one, so its end tag was left out
                self.close_down_to({"svg", "math"}, set(PAGE_IN_DRAWINGS))
            self.close_down_to({"p"}, {"td", "th", "caption", "button", "foreignobject"})
        drawing = self.in_drawing()
        if tag in ("thead", "tbody", "tfoot"):
            self.close_down_to({"tr"}, {"table"})
        if tag in IMPLIED:
            self.close_down_to(*IMPLIED[tag])
        if tag in ("td", "th") and self.tables and not self.inside("tr"):
            self.push("tr", {}, False)
        if tag in ("td", "th", "tr") and not self.tables:
            tag = "div"  # table parts outside a table
        attributes = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(rest)} if rest else {}
        hidden = tag in UNSEEN or "hidden" in attributes or bool(UNSEEN_STYLE.search(attributes.get("style", "")))
        if tag == "dialog" and "open" not in attributes:
            hidden = True
        if drawing and tag in UNSEEN_IN_DRAWINGS:
            hidden = True
        if (drawing or tag in ("svg", "math")) and SELF_CLOSED.search(rest):
            return True
        if tag not in VOID:
            self.push(tag, attributes, hidden)
        elif not (hidden or self.unseen):
            if tag == "br":
                self.flows[-1].end_line(1, keep=True)
            elif tag == "hr":
                self.flows[-1].end_line(1)
            elif tag == "input" and attributes.get("type", "").lower() not in UNREAD_INPUTS:
                self.text(attributes.get("value", ""))
        return False

    def inside(self, tag: str) -> bool:
        """Whether ``tag`` is open in the innermost table."""
        for name, _ in reversed(self.open):
            if name in (tag, "table"):
                return name == tag
        return False

    def push(self, tag: str, attributes: dict[str, str], hidden: bool) -> None:
        self.open.append((tag, hidden))
        self.count[tag] += 1
        self.unseen += hidden
        if self.unseen:
            return
        flow = self.flows[-1]
        if tag in SPACED:
            flow.end_line(1 if tag in ("ul", "ol", "menu") and self.lists else 2)
        elif tag in LINED:
            flow.end_line(1)
        if tag in ("ul", "ol", "menu"):
            start = attributes.get("start", "1")
            self.lists.append((int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
            flow.indents.append(" " * len(flow.mark))
        elif tag in ("blockquote", "dd"):
            flow.indents.append("  ")
        elif tag == "pre":
            self.as_is += 1
        elif tag == "table":
            self.tables.append([])
            self.covered.append([])
        elif tag in ("thead", "tbody", "tfoot") and self.tables:
            self.covered[-1].clear()
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            across, down = attributes.get("colspan", "1"), attributes.get("rowspan", "1")
            columns = min(MOST_COLUMNS, int(across)) if re.fullmatch(r"[1-9]\d{0,8}", across) else 1
            rows = int(down) or LAST_ROW if re.fullmatch(r"\d{1,9}", down) else 1
            self.spans.append((columns, rows))
            self.flows.append(Flow())

    def pop(self) -> None:
        tag, hidden = self.open.pop()
        self.count[tag] -= 1
        if self.unseen:
            self.unseen -= hidden
            return
        if tag in ("td", "th"):
            cell = self.flows.pop()
            cell.end_line(0)
            self.place(cell.lines, *self.spans.pop())
            return
        flow = self.flows[-1]
        if tag == "table":
            flow.end_line(2)
            self.covered.pop()
            for line in laid_out(self.tables.pop()):
                flow.put(line)
                flow.gap = 1
        if tag in SPACED:
            flow.end_line(1 if tag in ("ul", "ol", "menu") and len(self.lists) > 1 else 2)
        elif tag in LINED:
            flow.end_line(1)
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag in ("li", "blockquote", "dd"):
            flow.indents.pop()
            flow.mark = ""
        elif tag == "pre":
            self.as_is -= 1

    def place(self, cell: list[str], columns: int, rows: int) -> None:
        """Put a cell into the first column of the last row that no cell above reaches into."""
        table, covered = self.tables[-1], self.covered[-1]
        row, number = table[-1], len(table)
        while len(row) < min(len(covered), MOST_COLUMNS) and covered[len(row)] >= number:
            row.append([])
        if rows > 1:
            covered.extend([0] * (len(row) + columns - len(covered)))
            covered[len(row) : len(row) + columns] = [number + rows - 1] * columns
        row += [cell, *([[]] * (columns - 1))]

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        elif self.count[tag]:
            self.close_down_to_nearest(tag)

    def close_down_to_nearest(self, tag: str) -> None:
        """An end tag closes the last such element, but never a table cell around it."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                while len(self.open) > i:
                    self.pop()
                return
            if name == "table" or name in ("td", "th", "caption") and tag not in TABLE_PARTS:
                return

    def text(self, text: str) -> None:
        if not self.unseen and text:
            between_cells = self.open and self.open[-1][0] in ("table", "thead", "tbody", "tfoot", "tr")
            if not (between_cells and text.isspace()):
                self.flows[-1].write(text, bool(self.as_is))

    def finish(self) -> str:
        while self.open:
            self.pop()
        self.flows[0].end_line(0)
        return "\n".join(self.flows[0].lines).strip("\n")


def render(source: str) -> str:
    """The visible text of a page; broken or cut-off markup is read as far as it goes."""
    page, at = Page(), 0
    while at < len(source):
        token = TOKEN.match(source, at)
        at = token.end()
        tag = token["tag"]
        if token["text"]:
            page.text(html.unescape(token["text"]))
        elif tag and token["end"]:
            page.end(tag.lower())
        elif tag:
            tag = tag.lower()
            closed = page.start(tag, token["rest"])
            if tag in RAW and not closed:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
                stop = end.start() if end else len(source)
                page.text(source[at:stop] if tag not in ("textarea", "title") else html.unescape(source[at:stop]))
                at = stop
    return page.finish()


def page_text(source: Column) -> Column:
    """The visible text of an HTML column; null for null."""

    @F.arrow_udf("string")
    def rendered(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([None if p is None else render(p) for p in batch.to_pylist()], pa.string())

    return rendered(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``, in place of ``html``.

    Headings, paragraphs, lists and tables stand apart by blank lines, other
    blocks by line breaks; list items have their mark or number, and table
    cells line up in columns.  Elements that are hidden by their kind, their
    ``hidden`` attribute or their own style are left out, and so are dialogs that
    aren't open; style sheets are not applied.  Inputs show their value.  An empty page gives an empty text and a null one null.
    """
    return pages.withColumn("text", page_text(F.col("html"))).drop("html")


def pages_text(spark, data_dir: str) -> DataFrame:
    """The visible text of the table ``pages``."""
    return extract_pages(read_table(spark, data_dir, "pages"))

"""Text of web pages as a browser lays it out.

The parser keeps the open elements of the tree, adds the end tags that HTML
leaves out, and skips what is never shown. Blocks start on lines of their own,
with blank lines where a browser leaves a margin; list items have bullets or
numbers and are indented by depth; the cells of a table row stand side by side in aligned columns.
Of form fields and drawings, the text in a text box, the chosen option and the labels are shown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object audio video canvas datalist title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCK = SPACED | frozenset("address article aside body caption dd details dialog div dt fieldset figcaption footer form header "
                           "html legend li main nav section summary tr".split())
# A start tag ends these open elements, up to the given ancestors.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
          "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
ENDS_PARAGRAPH = ({"p"}, {"td", "th", "table", "button"})  # what any other block does
UNDRAWN = frozenset("defs symbol desc metadata clippath mask pattern marker".split())  # within a drawing
LABELS = frozenset(("text", "foreignobject"))
# These start tags end an open drawing.
NOT_IN_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu "
                       "meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
TABLE_PARTS = frozenset("caption table tbody tfoot thead tr td th".split())
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template head".split())
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WIDEST_PADDING = 60
DEEPEST = 512  # elements nested deeper become siblings, as in browsers
NUMBERED = re.compile("&#0*([0-9]+)")


class Lines:
    """Lines of text with collapsed white space, and the margins between them."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.prefix = ""
        self.margin = False

    def text(self, data: str, indent: str, exact: bool = False) -> None:
        if exact:
            first, *more = data.replace("\r\n", "\n").split("\n")
            self._put(first, indent)
            for line in more:
                self.end(force=True)
                self._put(line, indent)
            return
        words = data.split()
        if not words:
            if data and self.now and not self.now[-1].endswith(" "):
                self.now.append(" ")
            return
        if data[0].isspace() and self.now and not self.now[-1].endswith(" "):
            self.now.append(" ")
        self._put(" ".join(words) + " " * data[-1].isspace(), indent)

    def _put(self, data: str, indent: str) -> None:
        if data:
            if not self.now:
                self.now.append(indent + self.prefix)
                self.prefix = ""
            self.now.append(data)

    def end(self, margin: bool = False, force: bool = False) -> None:
        """Ends the line; ``margin`` asks for a blank line before the next one."""
        line = "".join(self.now).rstrip()
        self.now = []
        if line or force:
            if self.margin and self.done and self.done[-1]:
                self.done.append("")
            self.margin = False
            self.done.append(line)
        self.margin |= margin

    def result(self) -> list[str]:
        self.end()
        return self.done


class Table:
    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []

    def render(self) -> Iterator[str]:
        columns = max(map(len, self.rows), default=0)
        widths = [0] * columns
        for row in self.rows:
            for k, cell in enumerate(row):
                widths[k] = max([widths[k], *(len(line) for line in cell if len(line) <= WIDEST_PADDING)])
        for row in self.rows:
            for k in range(max(map(len, row), default=0)):
                yield "  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip()


class Select:
    """The options of a selection field, of which a drop-down field shows one and a list box all."""

    def __init__(self, given: dict[str, str | None]) -> None:
        self.all = "multiple" in given or (given.get("size") or "1").strip() not in ("0", "1")
        self.options: list[tuple[dict[str, str | None], list[str]]] = []
        self.inside = False  # whether an option is open

    def start(self, tag: str, given: dict[str, str | None]) -> None:
        self.inside = tag == "option"
        if self.inside or self.all:
            self.options.append((given, []))

    def shown(self) -> list[str]:
        options = self.options
        if not self.all:
            chosen = [o for o in options if "selected" in o[0]][-1:]
            options = chosen or [o for o in options if "disabled" not in o[0]][:1]
        return [given.get("label") or "".join(text) for given, text in options]


class Renderer(HTMLParser):
    """Builds the open part of the tree and writes visible text as it goes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden = 0  # depth of the outermost element that is not shown, or 0
        self.out = [Lines()]  # the page, then one per open table cell
        self.tables: list[tuple[Table, int]] = []
        self.lists: list[int | None] = []  # number of the last item, None for bullets
        self.preformatted = 0
        self.drawing = 0  # depth of the outermost open svg that is shown, or 0
        self.select: Select | None = None  # the open selection field, if it is shown

    @property
    def indent(self) -> str:
        return "  " * (len(self.lists) - 1) if self.lists else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(attrs)
        if self.select:
            if tag in ("option", "optgroup"):
                self.select.start(tag, given)
                return
            if tag in ("select", "input", "textarea") or tag in TABLE_PARTS and self.tables:
                self.handle_endtag("select")
                if tag == "select":
                    return
            elif tag not in ("script", "template"):
                return
        if tag not in IN_HEAD:
            self._end_head()
        if self.drawing and tag in NOT_IN_SVG and not self._in_label("foreignobject"):
            self._close_to(self.drawing - 1)
        if tag in CLOSES or tag in BLOCK:
            ends, limit = CLOSES.get(tag, ENDS_PARAGRAPH)
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at] in ends:
                    self._close_to(at)
                    break
                if self.open[at] in limit:
                    break
        if tag in ("td", "th") and self.tables and (not self.open or "tr" not in self.open[self.tables[-1][1]:]):
            self.handle_starttag("tr", [])
        if tag == "textarea":
            self.set_cdata_mode(tag)  # tags in it are text
        if tag not in VOID:
            self._close_to(DEEPEST - 1)
            self.open.append(tag)
            if not self.hidden and (tag in HIDDEN or self.drawing and tag in UNDRAWN or "hidden" in given or INVISIBLE.search(given.get("style") or "")):
                self.hidden = len(self.open)
        if self.hidden:
            return
        if tag in BLOCK:
            nested = tag in ("ul", "ol") and self.lists
            self.out[-1].end(margin=tag in SPACED and not nested)
        if tag == "br":
            self.out[-1].end(force=True)
        elif tag in ("ul", "ol"):
            start = given.get("start") or "1"
            self.lists.append(None if tag == "ul" else int(start) - 1 if re.fullmatch("[0-9]{1,9}", start) else 0)
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            self.out[-1].prefix = "* " if not self.lists or self.lists[-1] is None else f"{self.lists[-1]}. "
        elif tag == "pre":
            self.preformatted += 1
        elif tag == "table":
            self.tables.append((Table(), len(self.open)))
        elif tag == "tr" and self.tables:
            self.tables[-1][0].rows.append([])
        elif tag in ("td", "th") and self.tables:
            self.out.append(Lines())
        elif tag in ("textarea", "select"):
            self.out[-1].text(" ", self.indent)
            if tag == "select":
                self.select = Select(given)
        elif tag == "svg":
            self.drawing = self.drawing or len(self.open)
        elif self.drawing and (tag == "text" or tag == "tspan" and given.keys() & {"x", "y", "dy"}):
            self.out[-1].end()
        elif tag == "img" and given.get("alt"):
            self.out[-1].text(given["alt"], self.indent)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if (tag == "svg" or self.drawing and tag not in NOT_IN_SVG) and self.open and self.open[-1] == tag:
            self._close_to(len(self.open) - 1)  # the slash counts in drawings only

    def _in_label(self, *tags: str) -> bool:
        return any(tag in tags for tag in self.open[self.drawing:])

    def handle_endtag(self, tag: str) -> None:
        if self.select:
            if tag in ("option", "optgroup"):
                self.select.inside = False
            if tag not in ("select", "script", "template") and not (tag in TABLE_PARTS and self.tables):
                return
        if tag in VOID or tag not in self.open:
            return
        at = len(self.open) - 1 - self.open[::-1].index(tag)
        if self.tables and at < self.tables[-1][1] - 1 and tag not in ("table", "body", "html"):
            return  # an end tag inside a table does not end what stands around the table
        self._close_to(at)

    def _end_head(self) -> None:
        """Both the end tag of the head and the start tag of the body can be left out."""
        while self.open and self.open[-1] == "head":
            self._close_to(len(self.open) - 1)

    def _close_to(self, at: int) -> None:
        while len(self.open) > at:
            depth, tag = len(self.open), self.open.pop()
            if self.hidden:
                if self.hidden == depth:
                    self.hidden = 0
                continue
            if tag in ("td", "th") and len(self.out) > 1 and self.tables:
                self.tables[-1][0].rows[-1].append(self.out.pop().result())
            elif tag == "table" and self.tables:
                for line in self.tables.pop()[0].render():
                    self.out[-1].text(line, "", exact=True)
                    self.out[-1].end(force=True)
            elif tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            elif tag == "pre":
                self.preformatted -= 1
            elif tag == "textarea":
                self.out[-1].text(" ", self.indent)
            elif tag == "select" and self.select:
                field, self.select = self.select, None
                for label in field.shown():
                    if field.all:
                        self.out[-1].end()
                    self.out[-1].text(f"{label} ", self.indent)
                if field.all:
                    self.out[-1].end()
            elif depth == self.drawing:
                self.drawing = 0
            elif tag == "text" and self.drawing:
                self.out[-1].end()
            if tag in BLOCK:
                self.out[-1].end(margin=tag in SPACED and not (tag in ("ul", "ol") and self.lists))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` starts a comment that ends at the next ``>``, whatever it holds."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\r\n\f"):
            self._end_head()
        if self.hidden:
            return
        if self.select:
            if self.select.inside:
                self.select.options[-1][1].append(data)
        elif self.open and self.open[-1] == "textarea":
            data = unescape(data).replace("\r\n", "\n").removeprefix("\n")
            self.out[-1].text(data, self.indent, exact=True)
        elif not self.drawing or self._in_label(*LABELS):
            self.out[-1].text(data, self.indent, exact=self.preformatted > 0)

    def result(self) -> str:
        self.close()
        if self.cdata_elem == "textarea":  # it has no end tag
            self.handle_data(self.rawdata)
        self._close_to(0)
        return "\n".join(self.out[0].result()).strip("\n")


def visible_text(html: str) -> str:
    """The text that a page shows, laid out in lines."""
    renderer = Renderer()
    # A character number beyond the last one, however long, stands for the replacement character.
    renderer.feed(NUMBERED.sub(lambda m: f"&#{m[1] if len(m[1]) < 8 else 0x110000}", html))
    return renderer.result()


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per page: the id and its visible text. Null html gives an empty text; repeated rows give equal results."""
    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(html or "") for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)

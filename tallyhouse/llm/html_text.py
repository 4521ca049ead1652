"""Layout-preserving rendering of web pages as plain text."""

import re
from collections.abc import Iterator
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes
from tallyhouse.llm.html_tree import (
    LIST_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_visible_tree,
)

_COLLAPSIBLE_WHITESPACE_RE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_INTEGER_RE = re.compile(r"\s*([-+]?[0-9]{1,9})")
_NBSP = "\xa0"
_INDENTS = {"blockquote": "  ", "dd": "  "}
# Roman numerals and their values.
_ROMAN_SYMBOLS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = 1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1
# Render the table header first and the footer last, regardless of source order.
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_COLUMN_GAP = 2
# These widths only limit alignment padding; text is never truncated.
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 400


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the visible ``text`` of each ``html``, without a shuffle.

    Blocks start new lines, paragraphs and headings are separated by a blank line, list items get
    indented markers, table cells are aligned in columns and preformatted text keeps its whitespace.
    Navigation, footers and button labels are kept because they are visible. Scripts, comments, the
    head and anything hidden by an attribute, inline style or embedded style sheet are dropped.

    Each input row produces one output row, including duplicates and rows with null ids or URLs.
    Null or empty HTML produces empty text, malformed markup is repaired as in a browser, pages are
    never truncated, and other columns are ignored.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            yield page_id, url, render(html.decode(errors="replace"))

    inputs = pages.select(to_long_id("page_id"), "url", to_utf8_bytes("html"))
    return map_rows(inputs, render_partition, "page_id long, url string, text string")


def render(html: str) -> str:
    """Return the visible text of one page."""
    return "\n".join(_render_lines(parse_visible_tree(html))).strip("\n")


class _TextLayout:
    """Lays out lines from top to bottom, collapsing adjacent margins into one blank line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._has_margin = False

    def add_children(self, parent: Element) -> None:
        markers = _iter_list_markers(parent)
        for index, child in enumerate(parent.children):
            if isinstance(child, Element):
                self._add_element(child, parent, markers)
            elif parent.keeps_spaces:
                follows_start_tag = index == 0 and parent.tag in ("pre", "textarea")
                self._add_preformatted(
                    child.removeprefix("\n") if follows_start_tag else child
                )
            else:
                self._pieces.append(child)

    def end_line(self, even_if_empty: bool = False) -> None:
        line = _COLLAPSIBLE_WHITESPACE_RE.sub(" ", "".join(self._pieces)).strip(" ")
        self._pieces.clear()
        if line or even_if_empty:
            self._place([line.replace(_NBSP, " ").rstrip(" ")])

    def _add_element(
        self, element: Element, parent: Element, markers: Iterator[str]
    ) -> None:
        if element.tag == "br":
            self.end_line(even_if_empty=True)
        elif not element.is_block and element.tag != "table":
            self.add_children(element)
        else:
            is_sublist = element.tag in LIST_TAGS and (
                parent.tag == "li" or parent.tag in LIST_TAGS
            )
            has_margin = element.tag in SPACED_BLOCK_TAGS and not is_sublist
            self._break(has_margin)
            if element.tag == "table":
                self._place(_render_table(element))
            elif element.tag == "li":
                self._place(
                    _apply_hanging_indent(next(markers), _render_lines(element))
                )
            elif element.tag in _INDENTS:
                self._place(
                    _apply_hanging_indent(_INDENTS[element.tag], _render_lines(element))
                )
            else:
                self.add_children(element)
            self._break(has_margin)

    def _add_preformatted(self, text: str) -> None:
        for index, line in enumerate(text.expandtabs().split("\n")):
            if index:
                self.end_line(even_if_empty=True)
            self._pieces.append(line.replace(" ", _NBSP))

    def _break(self, has_margin: bool) -> None:
        self.end_line()
        self._has_margin |= has_margin

    def _place(self, lines: list[str]) -> None:
        if lines:
            if self._has_margin and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self._has_margin = False


def _render_lines(element: Element) -> list[str]:
    layout = _TextLayout()
    layout.add_children(element)
    layout.end_line()
    return layout.lines


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        ((indent if index else marker) + line).rstrip(" ")
        for index, line in enumerate(lines)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_RE.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per ``list_type``, falling back to digits."""
    numeral = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter) + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in zip(_ROMAN_SYMBOLS, _ROMAN_VALUES, strict=True):
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


def _iter_list_markers(parent: Element) -> Iterator[str]:
    """Yield the bullet or number for each list item among an element's children."""
    elements = (child for child in parent.children if isinstance(child, Element))
    items = [child for child in elements if child.tag == "li" and child.is_block]
    step = -1 if "reversed" in parent.attributes else 1
    number = _parse_int_attribute(parent, "start", 1 if step > 0 else len(items))
    list_type = parent.attributes.get("type", "1")
    for item in items:
        number = _parse_int_attribute(item, "value", number)
        yield f"{_format_numeral(number, list_type)}. " if parent.tag == "ol" else "- "
        number += step


def _display_width(line: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in line
    )


def _get_tag(node: Element | str) -> str | None:
    return node.tag if isinstance(node, Element) else None


def _collect_rows(
    element: Element, rows: list[list[Element]], preamble: Element
) -> None:
    """Collect table cells into ``rows``, and captions and misplaced content into ``preamble``."""
    for child in sorted(
        element.children, key=lambda node: _ROW_GROUP_ORDER.get(_get_tag(node), 0)
    ):
        tag = _get_tag(child)
        if tag in ("td", "th") and element.tag == "tr":
            rows[-1].append(child)
        elif tag in ("thead", "tbody", "tfoot", "tr"):
            if tag == "tr":
                rows.append([])
            _collect_rows(child, rows, preamble)
        else:
            preamble.children.append(child)


def _place_cells(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, exclusive end column, rendered lines)."""
    spans: dict[int, tuple[int, int]] = {}
    for row_number, row in enumerate(rows):
        column, placed_cells = 0, []
        for cell in row:
            while column in spans and spans[column][1] > row_number:
                column = spans[column][0]
            end = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
            spans[column] = end, row_number + (
                _parse_int_attribute(cell, "rowspan", 1) or len(rows)
            )
            placed_cells.append((column, end, _render_lines(cell)))
            column = end
        yield placed_cells


def _compute_column_offsets(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Compute the minimum offset of each column that fits all cells to its left."""
    cells_by_end: dict[int, list[tuple[int, int]]] = {0: []}
    for start, end, lines in cells:
        width = min(max(map(_display_width, lines), default=0), _MAX_COLUMN_WIDTH)
        cells_by_end.setdefault(end, []).append(
            (start, width + _COLUMN_GAP if width else 0)
        )
    offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        offset = max(
            [offset, *(offsets[start] + width for start, width in cells_by_end[column])]
        )
        offsets[column] = min(offset, _MAX_TABLE_WIDTH)
    return offsets


def _render_table(table: Element) -> list[str]:
    rows, preamble = [], Element("div")
    _collect_rows(table, rows, preamble)
    grid = list(_place_cells(rows))
    offsets = _compute_column_offsets([cell for row in grid for cell in row])
    lines = _render_lines(preamble)
    for row in grid:
        height = max((len(content) for _, _, content in row), default=0)
        fragments, widths = [[] for _ in range(height)], [0] * height
        for start, _, content in row:
            for line_index, text in enumerate(content):
                padding = max(
                    offsets[start] - widths[line_index],
                    _COLUMN_GAP if widths[line_index] else 0,
                )
                fragments[line_index].append(" " * padding + text)
                widths[line_index] += padding + _display_width(text)
        lines += ["".join(line).rstrip(" ") for line in fragments]
    return lines

"""Parse HTML into a tree of its visible content, inferring omitted tags."""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from tallyhouse.llm.html_style import (
    DECLARATION_RE,
    SelectorNames,
    StyleSheet,
    get_selector_names,
)

# Element categories from the parsing and rendering sections of the HTML standard.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_RAW_TEXT_TAGS = {
    *"iframe noembed noframes noscript script style textarea title xmp".split()
}
_FALLBACK_CONTENT_TAGS = {"audio", "canvas", "datalist", "rp", "video"}
_NON_RENDERED_TAGS = (
    _RAW_TEXT_TAGS - {"textarea", "xmp"} | _FALLBACK_CONTENT_TAGS | {"template"}
)
_NON_RENDERED_FOREIGN_TAGS = {"annotation", "defs", "desc", "metadata", "symbol"}
_TEXT_INPUT_TYPES = {*"button email number reset search submit tel text url".split()}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_CELL_TAGS = {"td", "th", "caption"}
_TABLE_STRUCTURE_TAGS = {"table", "tr"} | _ROW_GROUP_TAGS
_TABLE_PART_TAGS = {"tr"} | _ROW_GROUP_TAGS | _CELL_TAGS
_SCOPE_BOUNDARY_TAGS = {"table", "template", "object"} | _CELL_TAGS
LIST_TAGS = {"ul", "ol", "menu", "dir"}
SPACED_BLOCK_TAGS = (
    _HEADING_TAGS | LIST_TAGS | {*"blockquote dl figure hr p pre table xmp".split()}
)
BLOCK_TAGS = (SPACED_BLOCK_TAGS | _TABLE_PART_TAGS).union(
    "address article aside body center dd details dialog div dt fieldset figcaption".split(),
    "footer form header hgroup legend li main nav option search section summary".split(),
)

# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
_LIST_ITEM_BOUNDARY_TAGS = (BLOCK_TAGS | _SCOPE_BOUNDARY_TAGS) - {"address", "div", "p"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_BOUNDARY_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS),
    "option": ({"option"}, BLOCK_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "a": ({"a"}, BLOCK_TAGS),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
} | dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, BLOCK_TAGS))

# As in browsers, the content of elements nested deeper than this is attached to their parent.
_MAX_DEPTH = 128

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML tree node whose children are elements and text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = True
    is_displayed: bool = True
    is_visible: bool = True
    keeps_spaces: bool = False
    is_foreign: bool = False
    names: SelectorNames = frozenset()

    def shows(self, child_tag: str | None) -> bool:
        """Return whether a child is laid out. A collapsed ``<details>`` shows only its summary."""
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.is_displayed and (not is_collapsed or child_tag == "summary")


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag, content) for each text run, start tag and end tag, skipping comments."""
    position = 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            yield "text", "", _decode_entities(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        yield "end" if markup["end"] else "start", tag, markup["attributes"]
        is_empty_title = tag == "title" and markup["attributes"].endswith("/")
        if tag in _RAW_TEXT_TAGS and not markup["end"] and not is_empty_title:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content = html[markup.end() : position]
            yield "text", "", (
                _decode_entities(content) if tag == "textarea" else content
            )
    yield "text", "", _decode_entities(html[position:])


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(raw_attrs))
    }


def _extract_style_sheets(tokens: Sequence[tuple[str, str, str]]) -> Iterator[str]:
    """Yield the CSS of each ``<style>`` outside templates, wrapped in ``@media`` where needed."""
    template_depth = 0
    for (kind, tag, raw_attrs), (_, _, css) in pairwise(tokens):
        if tag == "template":
            template_depth = (
                template_depth + 1 if kind == "start" else max(template_depth - 1, 0)
            )
        elif tag == "style" and kind == "start" and not template_depth:
            media = _parse_attributes(raw_attrs).get("media", "").strip().lower()
            yield css if media in ("", "all", "screen") else f"@media {media} {{{css}}}"


def _build_styled_element(
    tag: str, raw_attrs: str, ancestors: Sequence[Element], sheet: StyleSheet
) -> Element:
    """Build an element, resolving its visibility from its tag, attributes, styles and parent."""
    attributes = _parse_attributes(raw_attrs)
    parent = ancestors[-1]
    inline_declarations = DECLARATION_RE.findall(attributes.get("style", "").lower())
    style = {name: value for name, value, _ in inline_declarations}
    selector_names = get_selector_names(tag, attributes) if sheet else frozenset()
    # Ignore style sheet rules on <body>: pages hide it only until a script has run.
    if sheet and tag != "body":
        style = (
            sheet.style([*(ancestor.names for ancestor in ancestors), selector_names])
            | style
        )
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = style.get(
        "display", "none" if is_hidden else "block" if tag in BLOCK_TAGS else "inline"
    )
    visibility = style.get("visibility", "inherit")
    is_preformatted = parent.keeps_spaces or tag in ("pre", "textarea", "xmp")
    is_non_rendered = tag in _NON_RENDERED_TAGS or (
        parent.is_foreign and tag in _NON_RENDERED_FOREIGN_TAGS
    )
    return Element(
        tag,
        attributes,
        is_block=not display.startswith(("inline", "contents")),
        is_displayed=parent.shows(tag) and display != "none" and not is_non_rendered,
        is_visible=(
            parent.is_visible
            if visibility in ("inherit", "unset")
            else visibility not in ("hidden", "collapse")
        ),
        keeps_spaces=style.get(
            "white-space", "pre" if is_preformatted else ""
        ).startswith("pre"),
        is_foreign=parent.is_foreign or tag in ("svg", "math"),
        names=selector_names,
    )


def _get_input_text(attributes: dict[str, str]) -> list[str]:
    """Return a button's or text field's value, space-padded to separate it from adjacent text."""
    has_text = attributes.get("type", "text").lower() in _TEXT_INPUT_TYPES
    return (
        [f" {_decode_entities(attributes['value'])} "]
        if has_text and "value" in attributes
        else []
    )


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet
        self.open = [Element("#root", names=frozenset({"html", "body"}))]

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if text and parent.shows(None) and parent.is_visible:
            parent.children.append(text)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag == "html" and self._sheet:
            self.open[0].names = get_selector_names(
                tag, _parse_attributes(raw_attrs)
            ) | {"body"}
        if tag in ("html", "head", "colgroup"):
            return
        if tag in _TABLE_PART_TAGS:
            if not self._make_room_in_table(tag):
                return
        elif tag in BLOCK_TAGS and tag != "option":
            self._close({"p"}, _SCOPE_BOUNDARY_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self.open[-1]
        element = _build_styled_element(tag, raw_attrs, self.open, self._sheet)
        if element.is_displayed:
            parent.children.append(element)
        if tag == "input" and element.is_visible:
            element.children += _get_input_text(element.attributes)
        is_empty = tag in _VOID_TAGS or (raw_attrs.endswith("/") and element.is_foreign)
        starts_hidden_subtree = parent.is_displayed and not element.is_displayed
        if not is_empty and (len(self.open) < _MAX_DEPTH or starts_hidden_subtree):
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({tag}, _SCOPE_BOUNDARY_TAGS):
                self.start(tag)
                self._close({tag}, _SCOPE_BOUNDARY_TAGS)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in _NON_RENDERED_TAGS or tag in ("select", "object"):
            self._close({tag}, ())
        elif tag not in BLOCK_TAGS:
            self._end_inline(tag)
        elif tag != "body":
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else {tag}, _SCOPE_BOUNDARY_TAGS
            )

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return depth > 0

    def _end_inline(self, tag: str) -> None:
        """Close an inline element without closing block elements opened inside it."""
        if not self._close({tag}, BLOCK_TAGS) and (
            depth := self._find({tag}, _SCOPE_BOUNDARY_TAGS)
        ):
            del self.open[depth]

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the open cell, row or row group as needed. Return False if no table is open."""
        is_cell = tag in ("td", "th")
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if is_cell
            else _TABLE_STRUCTURE_TAGS - {"tr"} if tag == "tr" else {"table"}
        )
        if depth := self._find(parent_tags, {"template"}):
            del self.open[depth + 1 :]
            if is_cell and self.open[-1].tag != "tr":
                self.start("tr")
        return depth > 0


def parse_visible_tree(html: str) -> Element:
    """Parse any string as HTML, omitting content that a browser would not render."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokenize(html))
    builder = _TreeBuilder(StyleSheet("\n".join(_extract_style_sheets(tokens))))
    for kind, tag, content in tokens:
        if kind == "text":
            builder.text(content)
        elif kind == "start":
            builder.start(tag, content)
        else:
            builder.end(tag)
    return builder.open[0]

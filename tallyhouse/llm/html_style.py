"""Detection of elements hidden by a page's embedded style sheets.

Selectors made of tags, classes, ids and descendant combinators are matched exactly and ranked by
the CSS cascade. Any other rule, such as one in a screen-width media query, is handled
conservatively: it can make text visible, but never hides it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

# An element's tag, ".class" and "#id" names, in selector syntax.
SelectorNames = frozenset[str]

DECLARATION_RE = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_COMMENT_OR_STRING_RE = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'""", re.DOTALL
)
_UP_TO_BRACE_RE = re.compile(r"([^{}]*+)([{}]|\Z)")
_PRINT_MEDIA_RE = re.compile(r"@media\s+(?:only\s+)?print", re.IGNORECASE)
_BRACKETED_RE = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_SELECTOR_NAME_RE = re.compile(r"[.#:]?(?:[\w-]|\\.)++")
_PLAIN_SELECTOR_RE = re.compile(r"(?:[.#]?(?:[\w-]|\\.)++|[\s*])++")
_COMBINATOR_RE = re.compile(r"[\s>+~]+")
# Pseudo-classes and pseudo-elements that need user interaction or don't affect an element's own text.
_IGNORED_PSEUDO_SELECTORS = {
    *":hover :focus :focus-within :focus-visible :active :before :after".split()
}


def get_selector_names(tag: str, attributes: Mapping[str, str]) -> SelectorNames:
    """Return the universal, tag, id and class selectors that match an element."""
    classes = (f".{name}" for name in attributes.get("class", "").split())
    return frozenset(["*", tag, f"#{attributes.get('id', '')}", *classes])


class StyleSheet:
    """CSS rules that hide or show elements, indexed by one simple selector of their subject."""

    def __init__(self, css: str):
        self._rules: dict[tuple[str, bool, str], list[tuple]] = defaultdict(list)
        for source_order, (selector, declaration, is_exact) in enumerate(
            _parse_declarations(css)
        ):
            prop, value, important = declaration
            hides = value in _HIDDEN_VALUES[prop]
            subject, *ancestor_selectors = compounds = _parse_selector(selector)
            if is_exact:
                priority = bool(important), *_specificity(compounds), source_order
            elif hides:
                continue
            else:
                priority = (bool(important), math.inf)
                ancestor_selectors = []
            self._rules[prop, hides, min(subject, default="*")].append(
                (priority, subject, ancestor_selectors)
            )

    def __bool__(self) -> bool:
        return bool(self._rules)

    def style(self, path: Sequence[SelectorNames]) -> dict[str, str]:
        """Resolve ``visibility`` and ``display: none`` for the last element of a DOM ``path``."""
        style = {}
        hide_priority = self._strongest("display", True, path)
        if hide_priority and hide_priority > self._strongest("display", False, path):
            style["display"] = "none"
        hide_priority, show_priority = (
            self._strongest("visibility", hides, path) for hides in (True, False)
        )
        if hide_priority != show_priority:
            style["visibility"] = (
                "hidden" if hide_priority > show_priority else "visible"
            )
        return style

    def _strongest(
        self, prop: str, hides: bool, path: Sequence[SelectorNames]
    ) -> tuple:
        priorities = (
            priority
            for key in path[-1]
            for priority, subject, ancestor_selectors in self._rules.get(
                (prop, hides, key), ()
            )
            if subject <= path[-1]
            and _matches_ancestors(ancestor_selectors, reversed(path[:-1]))
        )
        return max(priorities, default=())


def _parse_declarations(css: str) -> Iterator[tuple[str, tuple[str, str, str], bool]]:
    """Yield each selector and declaration, and whether the rule can be matched exactly."""
    preludes: list[str] = []
    for text, brace in _UP_TO_BRACE_RE.findall(_COMMENT_OR_STRING_RE.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes:
            selectors = _BRACKETED_RE.sub(":test", preludes.pop())
            declarations = [
                match
                for match in DECLARATION_RE.findall(text.lower())
                if match[0] in _HIDDEN_VALUES
            ]
            if not declarations or (
                preludes and _PRINT_MEDIA_RE.fullmatch(preludes[0])
            ):
                continue
            always_applies = not preludes and "(" not in selectors
            for selector in map(str.strip, selectors.split(",")):
                if selector and _IGNORED_PSEUDO_SELECTORS.isdisjoint(
                    _SELECTOR_NAME_RE.findall(selector)
                ):
                    is_exact = always_applies and bool(
                        _PLAIN_SELECTOR_RE.fullmatch(selector)
                    )
                    yield from (
                        (selector, declaration, is_exact)
                        for declaration in declarations
                    )


def _parse_selector(selector: str) -> list[SelectorNames]:
    """Split a selector into compound selectors, ordered right to left from its subject."""
    return [
        frozenset(
            name.replace("\\", "") if name[0] in ".#" else name.lower()
            for name in _SELECTOR_NAME_RE.findall(compound)
            if name[0] != ":"
        )
        for compound in reversed(_COMBINATOR_RE.split(selector))
    ]


def _specificity(compounds: Sequence[SelectorNames]) -> tuple[int, int, int]:
    prefixes = [name[0] for compound in compounds for name in compound]
    return prefixes.count("#"), prefixes.count("."), len(prefixes)


def _matches_ancestors(
    compounds: Sequence[SelectorNames], ancestors: Iterator[SelectorNames]
) -> bool:
    """Check whether the compound selectors match a subsequence of ancestors, innermost first."""
    return all(any(compound <= names for names in ancestors) for compound in compounds)

"""Extract elements and text from possibly malformed HTML, one page at a time.

This step runs in Python because tracking nesting needs a stack, which column expressions lack. An
end tag closes every element opened since its start tag; an unclosed element extends to the end of
the page. Selectors have the form ``tag.class``.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from html import unescape

# Matches all non-text markup. Group 2 is the tag name (prefixed with "/" for end tags) and group 3
# is its attributes. The pattern behaves the same in Python and Spark.
MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\Z)"
    r"|(script|style)[\s/>].*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
    r"|[!?/][^>]*+(?:>|\Z)"
    r"|[a-z].*)"
)

_MARKUP_RE = re.compile(MARKUP_PATTERN, re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

ROOT_ELEMENT_INDEX = -1


class HtmlPage:
    """A parsed HTML page whose elements are identified by the token index of their start tag."""

    def __init__(self, html: str | None):
        parts = _MARKUP_RE.split(html or "")
        self._texts = parts[0::4]
        tags = parts[2::4]
        self._attributes = parts[3::4]
        self._ends = [len(tags)] * (len(tags) + 1)
        self._matches: dict[str, list[int]] = {}
        self.elements: dict[str, list[int]] = defaultdict(list)
        stack: list[tuple[str, int]] = []
        open_count: dict[str, int] = defaultdict(int)
        for position, tag in enumerate(tags):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] != "/":
                self.elements[tag].append(position)
                stack.append((tag, position))
                open_count[tag] += 1
            elif open_count[closing_tag := tag[1:]]:
                while tag != closing_tag:
                    tag, element = stack.pop()
                    open_count[tag] -= 1
                    self._ends[element] = position

    def find(
        self, selectors: Sequence[str], parent: int = ROOT_ELEMENT_INDEX
    ) -> int | None:
        """Try the selectors in order and return the first matching descendant, or None."""
        for selector in selectors:
            matches = self._matching(selector)
            index = bisect_right(matches, parent)
            if index < len(matches) and matches[index] < self._ends[parent]:
                return matches[index]
        return None

    def text(self, element: int, separator: str = "") -> str:
        """Join the element's text nodes with ``separator``, decoding HTML entities."""
        nodes = self._texts[element + 1 : self._ends[element] + 1]
        return separator.join([unescape(node) for node in nodes if node])

    def attribute(self, element: int, name: str) -> str:
        """Return an attribute's value with entities decoded, or an empty string if missing."""
        attributes = _ATTRIBUTE_RE.findall(self._attributes[element])
        for key, double_quoted, single_quoted, unquoted in attributes:
            if key.lower() == name:
                return unescape(double_quoted or single_quoted or unquoted)
        return ""

    def _matching(self, selector: str) -> list[int]:
        if selector not in self._matches:
            tag, _, class_name = selector.partition(".")
            self._matches[selector] = [
                element
                for element in self.elements[tag]
                if class_name in self._attributes[element]
                and class_name in self.attribute(element, "class").split()
            ]
        return self._matches[selector]


def read_items(
    html: str | None, tag: str, link: Sequence[str], texts: Mapping[str, Sequence[str]]
) -> list[dict[str, str]]:
    """Extract the link ``href`` and text fields of each ``tag`` element, including nested ones."""
    page = HtmlPage(html)
    items = []
    for element in page.elements[tag]:
        item = {}
        if (anchor := page.find(link, element)) is not None:
            item["href"] = page.attribute(anchor, "href")
            for name, selectors in texts.items():
                if (match := page.find(selectors, element)) is not None:
                    item[name] = page.text(match)
        items.append(item)
    return items


def read_text(html: str | None, selectors: Sequence[str]) -> str:
    """Return the selected element's text nodes, one per line, falling back to the whole page."""
    page = HtmlPage(html)
    element = page.find(selectors)
    return page.text(ROOT_ELEMENT_INDEX if element is None else element, "\n")

"""Parse a web page into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags by role in text extraction: blocks, form controls and elements never shown as prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")


@dataclass
class Node:
    """A text node or branching element, merged with its single-child wrapper elements.

    Counts cover the whole subtree. ``end`` is the subtree's exclusive end index.
    """

    tags: list[str]
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    texts: int = 0
    controls: int = 0
    parent: int = 0
    depth: int = 0
    end: int = 0


class Page(NamedTuple):
    """A page's title and its text-containing nodes in document order. Node 0 is the root."""

    title: str
    nodes: list[Node]


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML, ignoring stray end tags and closing open elements with their parents.

    Inline markup is dropped, character references are decoded and whitespace is collapsed. A single
    ``<br>`` counts as whitespace; two in a row start a new text node.
    """
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and on overlong numeric character references.
    builder.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html or "").replace("<![", "<! [")
    )
    builder.close()
    builder.end_text()
    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.texts += node.texts
    return Page(builder.title, _merge_wrappers(builder.nodes))


def _merge_wrappers(nodes: list[Node]) -> list[Node]:
    """Merge each only child into its parent, since both always have the same content label."""
    merged, new_indices = nodes[:1], [0]
    for node in nodes[1:]:
        node.parent = new_indices[node.parent]
        parent = merged[node.parent]
        if node.texts == parent.texts:
            parent.tags += node.tags
            parent.names += f" {node.names}" if node.names else ""
            parent.text = node.text
        else:
            node.depth = parent.depth + 1
            merged.append(node)
        new_indices.append(len(merged) - 1)
    for index, node in reversed(list(enumerate(merged))):
        node.end = node.end or index + 1
        merged[node.parent].end = merged[node.parent].end or node.end
    return merged


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.nodes = [Node(["html"])]
        self._open = list(self.nodes)
        # Node indices of the open elements that contain text so far; only those become nodes.
        self._numbers = [0]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = self._link_depth = 0
        self._skipping = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipping:
            return
        self._open[-1].controls += tag in _CONTROL_TAGS
        if tag in _BLOCK_TAGS:
            self.end_text()
            tags_to_close = _CLOSED_BY.get(tag, HEADING_TAGS)
            while (
                self._open[-1].tags[0] == "p" or self._open[-1].tags[0] in tags_to_close
            ):
                self._close()
            self._open.append(Node([tag], _get_element_names(attrs) if attrs else ""))
            self._open_tags[tag] += 1
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in dict(attrs) else 0
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_text()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _HIDDEN_TAGS or tag == "title":
            self._skipping = tag

    def handle_endtag(self, tag: str) -> None:
        if self._skipping:
            self._skipping = None if tag == self._skipping else self._skipping
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p" or self._open_tags.get(tag):
            self.end_text()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._skipping == "title":
            self.title += " ".join(data.split())
        elif not self._skipping:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0
            self._after_break = self._after_break and data.isspace()

    def end_text(self) -> None:
        """Flush any buffered text into a new leaf node."""
        if text := " ".join("".join(self._parts).split()):
            for element in self._open[len(self._numbers) :]:
                element.parent = self._numbers[-1]
                self._numbers.append(len(self.nodes))
                self.nodes.append(element)
            counts = len(text), min(self._link_chars, len(text)), 1
            self.nodes.append(Node([], "", text, *counts, parent=self._numbers[-1]))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close(self) -> str:
        element = self._open.pop()
        del self._numbers[len(self._open) :]
        self._open[-1].controls += element.controls
        self._open_tags[element.tags[0]] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return element.tags[0]


def _get_element_names(attrs: list[tuple[str, str | None]]) -> str:
    """Join an element's class, id, role and itemprop values, adding 'hidden' if it is hidden."""
    names = [
        value or ""
        for name, value in attrs
        if name in ("class", "id", "role", "itemprop")
    ]
    style = (dict(attrs).get("style") or "").replace(" ", "")
    return " ".join(
        names + ["hidden"] * ("hidden" in dict(attrs) or "display:none" in style)
    )

"""Parse possibly malformed HTML into a tree of block elements whose leaves are the visible text blocks."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_NODE_TAG = "#text"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open blocks it implicitly closes. Every block tag also closes an open paragraph.
_IMPLICIT_END_TAGS = {
    "li": "li",
    "dt": "dd dt",
    "dd": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element with its class, id and role in ``names``, or a text leaf with its count of link characters."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. A truncated tag or comment at the end is dropped."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    if not re.match("<[!/?A-Za-z]", builder.rawdata):
        builder.close()
    builder.end_text()
    return builder.nodes


def _is_block(tag: str) -> bool:
    """Check whether a tag is block-level. Custom elements (hyphenated names) are treated as blocks."""
    return tag in _BLOCK_TAGS or "-" in tag


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    block: int
    is_hidden: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", "body", 0, False, False)]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY_TAGS:
            return self.handle_endtag("title" if tag == "body" else tag)
        if tag in _BLOCK_TAGS:
            for tag_to_close in ("p", *_IMPLICIT_END_TAGS.get(tag, "").split()):
                if self._open[-1].block_tag == tag_to_close:
                    self.handle_endtag(tag_to_close)
        attr_map, parent = dict(attrs), self._open[-1]
        hides_content = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        )
        block = parent.block
        is_hidden = parent.is_hidden or bool(hides_content)
        if _is_block(tag) and not is_hidden:
            self.end_text()
            names = " ".join(
                filter(None, map(attr_map.get, ("class", "id", "role", "itemprop")))
            )
            block = len(self.nodes)
            self.nodes.append(Node(tag, parent.block, names))
        self._depths_of[tag].append(len(self._open))
        is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        self._open.append(
            _OpenElement(
                tag,
                tag if _is_block(tag) else parent.block_tag,
                block,
                is_hidden,
                is_link,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        current = self._open[-1]
        depths = self._depths_of[tag]
        is_block = _is_block(tag)
        if (
            (is_block and depths) or tag in ("p", "br", "hr")
        ) and not current.is_hidden:
            self.end_text()
        # An inline end tag cannot close a block that was opened inside that element.
        if depths and (is_block or self._open[depths[-1]].block == current.block):
            for _ in range(len(self._open) - depths[-1]):
                self._depths_of[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base implementation raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.nodes.append(
                Node(
                    TEXT_NODE_TAG,
                    self._open[-1].block,
                    "",
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

"""A lenient, linear-time parser for the block structure of an HTML page."""

import html
import re
from collections import Counter
from dataclasses import dataclass

TEXT = "#text"

# Standard HTML elements by category: block-level, void and non-prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(script|style|title|textarea|iframe|noscript)(?=[\s/>]) [^>]*+ (?: (?<=/)> | .*?(?:</\1[^>]*+>?|\Z) )
      | <(/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long numeric entities to avoid Python's int conversion limit. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element, or a text node (tag :data:`TEXT`) holding the text between two block boundaries."""

    parent: int
    tag: str
    attributes: dict[str, str]
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(page: str) -> list[Node]:
    """Parse ``page`` into nodes in document order. The first is the root, and ``parent`` is an index into the list.

    Scripts, styles, comments, form controls and hidden elements are skipped. Character references are decoded, and
    whitespace is trimmed and collapsed. A single ``<br>`` is whitespace; two in a row start a new block.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(page)
    builder.add_text(parts[0])
    for raw_text_tag, slash, tag, attributes, text in zip(
        *(parts[start::5] for start in range(1, 6))
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif raw_text_tag:
            builder.count_control(raw_text_tag.lower())
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body", {})]
        self._path, self._open = [0], Counter()
        self._pieces, self._link_chars = [], 0
        self._in_link = self._after_break = False
        # Stack and per-tag counts of the open elements in a skipped (hidden or non-prose) subtree.
        self._unseen, self._unseen_open = [], Counter()

    def start(self, tag: str, raw_attrs: str) -> None:
        if (
            self._unseen
            and tag == self._unseen[-1]
            and (tag == "p" or tag in _IMPLIED_END_TAGS)
        ):
            self.end(tag)
        needs_attrs = raw_attrs and (
            tag in _BLOCK_TAGS or "hidden" in raw_attrs or "none" in raw_attrs
        )
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if needs_attrs
            else {}
        )
        self.count_control(tag)
        if (
            self._unseen
            or tag in _NON_PROSE_TAGS
            or (attributes and tag not in ("html", "body") and _is_hidden(attributes))
        ):
            if tag not in _VOID_TAGS and not raw_attrs.endswith("/"):
                self._unseen.append(tag)
                self._unseen_open[tag] += 1
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.nodes[self._path[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self.nodes.append(Node(self._path[-1], tag, attributes))
            self._path.append(len(self.nodes) - 1)
            self._open[tag] += 1
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        if self._unseen and self._unseen_open[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._unseen.pop()
                self._unseen_open[closed_tag] -= 1
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[tag]:
                self._unseen.clear()
                self._unseen_open.clear()
                while self._close() != tag:
                    pass

    def count_control(self, tag: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._path[-1]].controls += 1

    def add_text(self, text: str) -> None:
        if self._unseen:
            return
        if "&" in text:
            text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        self._path[-1], TEXT, {}, text, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )

"""Per-node DOM features for the content extraction model."""

import math
import re
from collections import Counter

from kerbflow.llm.dom import TEXT, Node

# Keywords commonly used in the class, id and role attributes of each page section.
SECTION_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toolbar topbar",
    "header": "banner branding head header logo masthead",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist comments discussion feedback kommentare replies reply respond responses thread",
    "article": "article body content entry main post prose story text",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
# Boilerplate phrases typical of notices, footers, ads and comment sections.
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|rights reserved|privacy policy|subscribe|newsletter|sign in|sign up|log in|advertisement|sponsored"
    r"|read more|share this|comments?\b|reply|says:|wrote:"
)
_TEXT_WRAPPER_TAGS = frozenset(
    {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"}
)
_SECTION_BY_TAG = {
    "nav": "menu",
    "menu": "menu",
    "aside": "sidebar",
    "dialog": "notice",
    "main": "article",
}
_SECTION_BY_TAG |= {tag: tag for tag in ("header", "footer", "form", "article")}


def extract_node_features(nodes: list[Node]) -> list[list[tuple]]:
    """Return the feature keys for each node, derived from its markup, subtree text and position in the page."""
    stats = _PageStats(nodes)
    return [
        stats.text_features(i) if node.tag == TEXT else stats.element_features(i)
        for i, node in enumerate(nodes)
    ]


class _PageStats:
    """Subtree totals for each node, plus the reference nodes used for positional features.

    The *densest* element directly contains the most non-link text, and the *title* is the nearest ``h1`` before it.
    The *core* is the article element enclosing the title, falling back to the lowest common ancestor of the two.
    """

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars = [len(node.text) for node in nodes]
        self.links = [node.link_chars for node in nodes]
        self.blocks = [int(node.tag == TEXT) for node in nodes]
        self.controls = [node.controls for node in nodes]
        direct_prose_chars = [0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            for totals in (self.chars, self.links, self.blocks, self.controls):
                totals[nodes[i].parent] += totals[i]
            if nodes[i].tag == TEXT or nodes[i].tag in _TEXT_WRAPPER_TAGS:
                direct_prose_chars[nodes[i].parent] += self._prose(i)

        self.parts = [_get_section_hints(node) for node in nodes]
        in_boilerplate = [False]
        for node, sections in zip(nodes[1:], self.parts[1:]):
            in_boilerplate.append(
                in_boilerplate[node.parent] or bool(sections - {"article"})
            )
        self.densest = max(
            range(len(nodes)),
            key=lambda i: direct_prose_chars[i] / (8 if in_boilerplate[i] else 1),
        )
        titles = [
            i for i, node in enumerate(nodes) if node.tag == "h1" and self._prose(i)
        ]
        self.title = max(
            (i for i in titles if i <= self.densest + 2),
            default=titles[0] if titles else None,
        )
        self.above_densest, self.above_title = self._ancestors(
            self.densest
        ), self._ancestors(self.title)
        articles = [i for i in self.above_title if nodes[i].tag == "article"]
        articles = articles or [
            i for i in self.above_densest if nodes[i].tag == "article"
        ]
        core = max(
            articles or self.above_densest & self.above_title, default=self.densest
        )
        self.core_basis = (
            "markup" if articles else "prose" if self.title is None else "title"
        )

        self.zones, core_ancestors = [], self._ancestors(core)
        for i, node in enumerate(nodes):
            in_core = i > core and self.zones[node.parent] in ("core", "within")
            outer_zone = "above" if i in core_ancestors else "beside"
            self.zones.append(
                "core" if i == core else "within" if in_core else outer_zone
            )
        # Propagate section hints to descendants; otherwise many long comments would outweigh their section's hint.
        self.sidelined = [False]
        for i, node in enumerate(nodes[1:], start=1):
            is_boilerplate = (
                bool(self.parts[i] - {"article"})
                and i not in core_ancestors
                and i not in self.above_title
            )
            self.sidelined.append(self.sidelined[node.parent] or is_boilerplate)
        self.forms = [
            (node.parent, node.tag, node.attributes.get("class"), n)
            for node, n in zip(nodes, self.blocks)
        ]
        self.lookalikes = Counter(self.forms)
        self.threads = {
            parent
            for (parent, _, name, n), count in self.lookalikes.items()
            if name and min(n, count) > 1
        }

    def text_features(self, idx: int) -> list[tuple]:
        node = self.nodes[idx]
        return [
            ("text in", self.nodes[node.parent].tag),
            ("text length", min(len(node.text).bit_length(), 9)),
            ("text links", self._link_quarters(idx)),
            ("text side", self._side(idx)),
            ("text zone", self.zones[idx], self.core_basis, self.sidelined[idx]),
            (
                "stock phrase",
                len(node.text) < 300
                and bool(_BOILERPLATE_PHRASE.search(node.text.lower())),
            ),
        ]

    def element_features(self, idx: int) -> list[tuple]:
        """Return an element's features. Elements with non-article section hints use a separate feature set."""
        node = self.nodes[idx]
        zone = self.zones[idx]
        hints = sorted(self.parts[idx] - {"article"})
        ancestor_flags = idx in self.above_title, idx in self.above_densest
        if hints:
            hint_features = [("named", section) for section in hints] + [
                ("named", section, zone) for section in hints
            ]
            return [
                *hint_features,
                ("other part", zone),
                ("other part", *ancestor_flags),
                ("other part", node.tag in _SECTION_BY_TAG),
            ]
        if node.tag in _TEXT_WRAPPER_TAGS:
            return [("tag", node.tag), ("styled", bool(node.attributes))]
        return [
            ("tag", node.tag, self.sidelined[idx]),
            ("named article", bool(self.parts[idx]), bool(node.attributes), zone),
            ("zone", zone, self.core_basis),
            ("links", self._link_quarters(idx)),
            ("side", self._side(idx)),
            (
                "densest",
                idx == self.densest,
                node.parent == self.densest,
                *ancestor_flags,
            ),
            (
                "share of prose",
                (32 * self._prose(idx) // max(self._prose(0), 1)).bit_length(),
            ),
            (
                "block length",
                min((self.chars[idx] // max(self.blocks[idx], 1)).bit_length(), 9),
            ),
            ("opens with", self.nodes[idx + 1].tag if self.blocks[idx] else None),
            (
                "lookalikes",
                min(self.lookalikes[self.forms[idx]], 3),
                min(self.blocks[idx], 4),
            ),
            ("thread", idx in self.threads),
            ("controls", self.controls[idx] > 0, self.blocks[idx] < 4),
        ]

    def _prose(self, idx: int) -> int:
        return self.chars[idx] - self.links[idx]

    def _link_quarters(self, idx: int) -> int:
        return math.ceil(4 * self.links[idx] / max(self.chars[idx], 1))

    def _side(self, idx: int) -> str:
        if self.title is None:
            return "no title"
        return (
            "around"
            if idx in self.above_title
            else "before" if idx < self.title else "after"
        )

    def _ancestors(self, idx: int | None) -> set[int]:
        ancestors = set()
        while idx is not None and idx >= 0:
            ancestors.add(idx)
            idx = self.nodes[idx].parent
        return ancestors


def _get_section_hints(node: Node) -> set[str]:
    """Return the page sections suggested by the node's tag, class, id and role."""
    sections = {_SECTION_BY_TAG.get(node.tag)}
    if node.attributes:
        names = " ".join(
            node.attributes.get(attr, "") for attr in ("class", "id", "role")
        )
        sections.update(
            _SECTION_BY_KEYWORD.get(word.lower())
            for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
        )
    return sections - {None}

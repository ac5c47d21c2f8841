"""Parse possibly malformed HTML into block-level DOM trees stored as flat arrays."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

# Training pages label elements with data-main="1" or "0"; descendants inherit the label.
LABEL_ATTRIBUTE = "data-main"

# HTML tags for each node kind. A text run between block tags is also a node, of kind "text".
TAGS_BY_KIND = {
    "text": "",
    "paragraph": "p pre blockquote figcaption caption address summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr figure",
    "item": "li dt dd td th",
    "box": "div section center details hgroup",
    "article": "article main",
    "furniture": "header footer nav menu aside dialog form fieldset button label legend",
}
# Keywords matched against an element's tag name, class, id or role. Every cue except "content" suggests boilerplate.
KEYWORDS_BY_CUE = {
    "content": "article content main post entry story body text prose headline",
    "header": "header masthead banner logo brand topbar top head hdr",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar tabs skip",
    "footer": "footer foot ftr bottom copyright legal contentinfo colophon imprint",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser tags",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup overlay disclaimer paywall notification",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adunit sponsor sponsored promo promotion",
    "form": "form fieldset button btn label legend newsletter subscribe signup login search",
    "social": "share sharing social follow",
    "comments": "comment comments cmt reply replies respond response responses discussion disqus thread feedback",
    "hidden": "hidden hide sr offscreen",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(TAGS_BY_KIND)}
CUE_BITS = {name: 1 << bit_index for bit_index, name in enumerate(KEYWORDS_BY_CUE)}

_KIND_ID_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_CUE_BIT_BY_KEYWORD = {
    word: CUE_BITS[name]
    for name, words in KEYWORDS_BY_CUE.items()
    for word in words.split()
}
_NON_RENDERED_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe select svg video audio canvas object".split()
}
_BREAKS = {"br", "hr"}
_EMPTY = set("img input meta link wbr source embed area col base html head".split())
_PHRASING_ONLY_TAGS = set("p h1 h2 h3 h4 h5 h6 label button".split())
_IMPLIED_END_TAGS = {
    **dict.fromkeys(["dt", "dd"], ("dt", "dd")),
    **dict.fromkeys(["td", "th"], ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of a batch of pages in document order. Node i's subtree is the index range [i, `ends[i]`)."""

    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    cues: np.ndarray
    styles: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    marks: np.ndarray
    texts: dict[int, bytes]

    @classmethod
    def of(cls, pages: Iterable[str]) -> DomForest:
        nodes: list[list[int]] = []
        texts: dict[int, bytes] = {}
        for html in pages:
            _PageParser(nodes, texts).read(html)
        return cls(*np.array(nodes, np.int64).T.copy(), texts)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parents < 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


def _extract_element_features(
    tag: str, attributes: str, label: int
) -> tuple[int, int, int]:
    """Return an element's cue bitmask, a hash of its tag and class, and its training label."""
    cues = _CUE_BIT_BY_KEYWORD.get(tag, 0)
    style_key = tag
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_WORD.findall(value):
                cues |= _CUE_BIT_BY_KEYWORD.get(word.lower(), 0)
            style_key += value * (name == "class")
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or _HIDDEN_STYLE.search(value)
        ):
            cues |= CUE_BITS["hidden"]
        elif name == LABEL_ATTRIBUTE:
            label = int(value == "1")
    return cues, zlib.crc32(style_key.encode()), label


class _PageParser:
    """Parses one page and appends its nodes as lists in `DomForest` field order. Missing end tags are inferred."""

    def __init__(self, nodes: list[list[int]], texts: dict[int, bytes]):
        self.nodes, self.texts = nodes, texts
        self.open: list[tuple[str, int, int]] = [("", -1, 0)]
        self.open_counts: dict[str, int] = defaultdict(int)
        self.run: list[str] = []
        self.linked = self.inline_tags = self.link_depth = 0
        self.muted_by = ""

    def read(self, html: str) -> None:
        self._push("body", KIND_IDS["box"], 0, 0, 0)
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _NON_RENDERED_END_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _NON_RENDERED_END_TAGS[tag].search(html, pos).end()
        self._add_text(html[pos:])
        while len(self.open) > 1:
            self._pop()

    def _add_text(self, text: str) -> None:
        if not self.muted_by and (self.run or text.strip(" \t\n\r\f\v")):
            self.run.append(
                unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
            )
            self.linked += len(text) if self.link_depth else 0

    def _end_run(self) -> None:
        if self.run and (text := b" ".join("".join(self.run).encode().split())):
            node_id, (_, parent_id, label), num_chars = (
                len(self.nodes),
                self.open[-1],
                len(text.decode()),
            )
            self.texts[node_id] = text
            self.nodes.append(
                [
                    parent_id,
                    node_id + 1,
                    0,
                    0,
                    0,
                    num_chars,
                    min(self.linked, num_chars),
                    self.inline_tags,
                    label,
                ]
            )
        self.run, self.linked, self.inline_tags, self.muted_by = [], 0, 0, ""

    def _push(
        self, tag: str, kind: int, cues: int, style_hash: int, label: int
    ) -> None:
        self._end_run()
        self.nodes.append([self.open[-1][1], 0, kind, cues, style_hash, 0, 0, 1, label])
        self.open.append((tag, len(self.nodes) - 1, label))
        self.open_counts[tag] += 1

    def _pop(self) -> str:
        self._end_run()
        tag, node_id, _ = self.open.pop()
        self.open_counts[tag] -= 1
        self.nodes[node_id][1] = len(self.nodes)
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_ID_BY_TAG:
            while self.open[-1][0] in _PHRASING_ONLY_TAGS or self.open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(
                tag,
                _KIND_ID_BY_TAG[tag],
                *_extract_element_features(tag, attributes, self.open[-1][2]),
            )
        elif tag in _BREAKS:
            self._end_run()
        elif tag == "body":
            self.open[1] = (
                *self.open[1][:2],
                _extract_element_features(tag, attributes, 0)[2],
            )
        elif tag not in _EMPTY:
            cues, style_hash, label = _extract_element_features(
                tag, attributes, self.open[-1][2]
            )
            if (
                cues > CUE_BITS["content"]
                and not self.run
                and _KIND_ID_BY_TAG.get(self.open[-1][0]) != KIND_IDS["paragraph"]
            ):
                self._push(tag, KIND_IDS["box"], cues, style_hash, label)
            elif cues & CUE_BITS["hidden"]:
                self.muted_by = tag
            self.inline_tags += 1
            if tag == "a" and "href" in attributes.lower():
                self.link_depth = len(self.open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if tag == self.muted_by:
            self.muted_by = ""
        elif self.open_counts.get(tag) and tag != "body":
            while self._pop() != tag:
                pass
        elif tag in _KIND_ID_BY_TAG:
            self._end_run()

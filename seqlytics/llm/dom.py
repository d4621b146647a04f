"""Parse HTML pages into trees of block elements whose leaves hold the visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

TEXT_RUN = "#text"

# Block elements grouped by role. A text run is the inline content between the blocks of a container.
TAG_GROUPS = {
    "paragraph": ("p",),
    "headline": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "run": (TEXT_RUN,),
    "item": ("li", "dt", "dd"),
    "list": ("ul", "ol", "dl", "menu"),
    "table": ("table", "caption", "thead", "tbody", "tfoot", "tr", "th", "td"),
    "inset": ("blockquote", "pre", "figure", "figcaption", "details", "summary"),
    "article": ("article",),
    "section": ("main", "section"),
    "landmark": (
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "fieldset",
        "legend",
        "address",
        "dialog",
    ),
    "division": ("div", "center", "hgroup"),
}

# Keywords in tag names, classes, ids and roles, grouped by hint category.
HINT_WORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip toolbar",
    "edge": "bottom colophon contentinfo copyright foot footer head header legal masthead top topbar",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comment": "comment comments discussion disqus feedback replies reply respond responses thread",
    "action": "fieldset form login newsletter search share sharing signup social subscribe tags",
}

# Ambiguous hint words that also occur within articles, such as the section "side-effects" or the class "margin-top".
COMMON_NAME_WORDS = (
    "advertising bottom cookie cookies copyright dialog discussion feedback foot form head legal links more navigation "
    "popular rail recommended related respond responses search share sharing side social thread top"
).split()

NAME_BUCKETS = 12
TAG_GROUP_IDS = {name: group_id for group_id, name in enumerate(TAG_GROUPS)}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}

_TAG_TO_GROUP_ID = {
    tag: TAG_GROUP_IDS[name] for name, tags in TAG_GROUPS.items() for tag in tags
}
_WORD_TO_HINT_BIT = {
    word: HINT_BITS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
# Long keywords are distinctive enough to match as substrings, as in "commentlist".
_HINT_SUBSTRING_PATTERN = re.compile(
    "comment(?!ar|at)|sidebar|footer|advert|sponsor|breadcrumb|newsletter|widget|navbar|menu"
)
_HEADING_TAGS = TAG_GROUPS["headline"] + TAG_GROUPS["heading"]
_TEXT_BLOCK_TAGS = frozenset(("p", *_HEADING_TAGS))
_ARTICLE_PART_TAGS = frozenset(("section", *_TEXT_BLOCK_TAGS))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# A start tag implicitly closes an open element from the first tuple, unless one from the second was opened after it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class AttributeHints(NamedTuple):
    """Features from an element's attributes. ``hints`` is a bitmask of hint categories, ``words`` of hashed words.

    Sections, headings and paragraphs are often named after their topic or styling. Their ambiguous words,
    and all words in a heading's id, therefore only set ``loose_hints``.
    """

    hints: int = 0
    loose_hints: int = 0
    words: int = 0
    classes: str = ""
    is_hidden: bool = False


def _parse_attribute_hints(tag: str, attributes: str) -> AttributeHints:
    attrs = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes)
    }
    hint_attrs = {
        name: attrs[name]
        for name in attrs.keys() & {"class", "id", "role", "itemprop", "aria-label"}
    }
    hints, words = [0, 0], 0
    for name, value in (
        hint_attrs | {"tag": tag} if "-" in tag else hint_attrs
    ).items():
        for word in map(str.lower, _NAME_WORD.findall(value)):
            is_loose = (tag in _ARTICLE_PART_TAGS and word in COMMON_NAME_WORDS) or (
                tag in _HEADING_TAGS and name == "id"
            )
            substring_match = _HINT_SUBSTRING_PATTERN.search(word)
            hints[is_loose] |= _WORD_TO_HINT_BIT.get(
                substring_match[0] if substring_match else word, 0
            )
            words |= 1 << crc32(word.encode()) % NAME_BUCKETS
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return AttributeHints(*hints, words, attrs.get("class", ""), bool(hidden))


class DomForest:
    """Columnar storage for the nodes of several pages in document order, with one list per property.

    ``roots`` holds each page's first node, which is its own parent. A node's descendants extend up to its ``end``.
    ``text`` is a leaf's text with character references decoded and whitespace collapsed, and is empty for other nodes.
    ``style`` is a hash of tag and classes. Similar parts of a template share it, even if their names carry no hints.
    ``hints``, ``loose_hints`` and ``words`` are as in ``AttributeHints``.
    """

    def __init__(self, pages: Iterable[str]):
        self.roots = []
        self.parent = []
        self.end = []
        self.depth = []
        self.group = []
        self.hints = []
        self.style = []
        self.text = []
        self.link_chars = []
        self.loose_hints = []
        self.words = []
        parse_hints = lru_cache(4096)(_parse_attribute_hints)
        for html in pages:
            self.roots.append(len(self.parent))
            _PageParser(self, parse_hints).read(html)

    def add(
        self,
        tag: str,
        parent: int | None,
        attr_hints: AttributeHints = AttributeHints(),
        inherited: int = 0,
    ) -> int:
        node = len(self.parent)
        self.parent.append(node if parent is None else parent)
        self.end.append(node + 1)
        self.depth.append(0 if parent is None else self.depth[parent] + 1)
        self.group.append(_TAG_TO_GROUP_ID.get(tag, TAG_GROUP_IDS["division"]))
        self.hints.append(attr_hints.hints | inherited | _WORD_TO_HINT_BIT.get(tag, 0))
        self.loose_hints.append(attr_hints.loose_hints)
        self.words.append(attr_hints.words)
        self.style.append(crc32(f"{tag} {attr_hints.classes}".encode()))
        self.text.append("")
        self.link_chars.append(0)
        return node


class _PageParser:
    """Parses one page into a forest. Like a browser, it infers missing end tags and ignores unmatched ones."""

    def __init__(
        self, forest: DomForest, parse_hints: Callable[[str, str], AttributeHints]
    ):
        self.forest, self.read_names = forest, parse_hints
        self.root = forest.add("div", None)
        # Open elements as (tag, nearest block node, hints of the inline elements inside that node, hidden).
        self.stack = [("", self.root, 0, False)]
        self.places = defaultdict(list)
        self.leaf, self.pieces = None, []

    def read(self, html: str) -> None:
        leading_text, *tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.add_text(leading_text)
        for closing, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if closing:
                self.end_tag(tag.lower())
            elif tag:
                self.start_tag(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.close_from(1)
        self.end_block(self.root)

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element with one of the tags, or 0 if there is none."""
        return max(
            [self.places[tag][-1] for tag in tags if self.places[tag]], default=0
        )

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _TAG_TO_GROUP_ID
        if is_block and self.places["p"]:
            self.close_from(self.places["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = map(self.innermost, _IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self.close_from(close_index)
        if tag == "br":
            self.add_text(" ")
        elif is_block or tag == "hr":
            self.end_leaf()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return

        _, node, inline_hints, parent_hidden = self.stack[-1]
        attr_hints = self.read_names(tag, attributes)
        # Custom elements are blocks unless they appear within running text. Inline ads are excluded from that text.
        is_block = is_block or ("-" in tag and self.leaf is None)
        is_inline_ad = (
            not is_block
            and self.leaf is not None
            and attr_hints.hints & HINT_BITS["advert"]
        )
        hidden = (
            attr_hints.is_hidden
            or parent_hidden
            or tag in _NON_TEXT_TAGS
            or is_inline_ad
        )
        self.places[tag].append(len(self.stack))
        if is_block and not hidden:
            self.stack.append(
                (tag, self.forest.add(tag, node, attr_hints, inline_hints), 0, False)
            )
            self.leaf = self.stack[-1][1] if tag in _TEXT_BLOCK_TAGS else None
        else:
            self.stack.append((tag, node, attr_hints.hints | inline_hints, hidden))

    def end_tag(self, tag: str) -> None:
        if self.places[tag]:
            self.close_from(self.places[tag][-1])
        elif tag in _HEADING_TAGS and (stack_index := self.innermost(_HEADING_TAGS)):
            self.close_from(stack_index)

    def add_text(self, text: str) -> None:
        _, node, inline_hints, hidden = self.stack[-1]
        if hidden or (self.leaf is None and not text.strip()):
            return
        if self.leaf is None:
            self.leaf = self.forest.add(TEXT_RUN, node, inherited=inline_hints)
        self.pieces.append(
            unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        )
        if self.places["a"]:
            self.forest.link_chars[self.leaf] += len(self.pieces[-1].strip())

    def end_leaf(self) -> None:
        if self.pieces:
            self.forest.text[self.leaf] = " ".join("".join(self.pieces).split())
        self.leaf, self.pieces = None, []

    def end_block(self, node: int) -> None:
        self.end_leaf()
        self.forest.end[node] = len(self.forest.parent)

    def close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            tag, node, _, _ = self.stack.pop()
            self.places[tag].pop()
            if tag in _TAG_TO_GROUP_ID or node != self.stack[-1][1]:
                self.end_block(node)

"""A lenient HTML parser and minimal DOM for use in UDFs.

Spark has no HTML functions, and its XML functions reject pages that browsers accept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seqlytics.functions.numeric import ColumnLike

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CODE_TAGS = frozenset({"script", "style"})

# Start tags that implicitly close an open <p> element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section table ul".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["tbody", "tfoot"], (["thead", "tbody"], ["table"])),
    "option": (["option"], ["select"]),
}
_TRUNCATED_TAG = re.compile(r"<[A-Za-z!/?][^>]*")
_WHITESPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []

    def get(self, attribute: str) -> str:
        return self.attributes.get(attribute) or ""

    def _descendants(self) -> Iterator[Element | str]:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if not isinstance(node, str) and node.tag not in CODE_TAGS:
                stack.extend(reversed(node.children))

    def find_all(
        self,
        tag: str | None = None,
        css_class: str | None = None,
        element_id: str | None = None,
    ) -> Iterator[Element]:
        """Iterate over the descendant elements that match all given filters, in document order."""
        return (
            node
            for node in self._descendants()
            if not isinstance(node, str)
            and tag in (None, node.tag)
            and (css_class is None or css_class in _WHITESPACE.split(node.get("class")))
            and (element_id is None or element_id == node.get("id"))
        )

    def find(
        self,
        tag: str | None = None,
        css_class: str | None = None,
        element_id: str | None = None,
    ) -> Element | None:
        return next(self.find_all(tag, css_class, element_id), None)

    def raw_text(self) -> str:
        return "".join(node for node in self._descendants() if isinstance(node, str))


def extract_text(element: Element | None) -> str:
    """Return an element's visible text with whitespace normalised, or an empty string if ``element`` is None."""
    return _WHITESPACE.sub(" ", element.raw_text()).strip(" ") if element else ""


def get_body(page: Element) -> Element:
    """Return the page's body element. If the tag is missing, build one from all content except the title."""
    if body := page.find("body"):
        return body
    body = Element("body", {})
    stack = page.children[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str) or node.tag not in ("html", "head", "title"):
            body.children.append(node)
        elif node.tag != "title":
            stack.extend(reversed(node.children))
    return body


class _TreeBuilder(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.open_elements = [Element("", {})]
        self.depths = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element matching ``tags``, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self.open_elements) > depth:
                self.depths[self.open_elements.pop().tag].pop()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(reversed(attrs)))
        self.open_elements[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.depths[tag].append(len(self.open_elements))
            self.open_elements.append(element)

    def handle_endtag(self, tag):
        if self.depths[tag]:
            self._end([tag])

    def handle_data(self, data):
        self.open_elements[-1].children.append(data)


def parse_page(html: str) -> Element:
    """Parse an HTML page into an element tree.

    Optional end tags are inferred, unmatched end tags are ignored, and unclosed elements close with their parent.
    """
    builder = _TreeBuilder()
    # Some Python versions raise on a malformed declaration; keep whatever was parsed before it.
    with suppress(AssertionError, ValueError):
        builder.feed(html)
        if not _TRUNCATED_TAG.fullmatch(builder.rawdata):
            builder.close()
    return builder.open_elements[0]


def extract_meta_tags(page: Element) -> dict[str, str]:
    """Map each lower-cased meta name or property to the content of its first occurrence."""
    meta_tags = {}
    for meta in page.find_all("meta"):
        for key in ("name", "property"):
            meta_tags.setdefault(meta.get(key).lower(), meta.get("content"))
    return meta_tags


def extract(
    html: ColumnLike, extractor: Callable[[Element], Any], result_type: str
) -> Column:
    """Parse each page once and apply ``extractor``, which must return a value of DDL type ``result_type``."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extractor(parse_page(page.as_py() or "")) for page in pages], arrow_type
        )

    # Mark the UDF nondeterministic so that filtering on an extracted field does not make Spark parse the page twice.
    return F.arrow_udf(extract_batch, spark_type).asNondeterministic()(html)

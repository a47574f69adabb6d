"""Reads text out of HTML as real sites write it.

Closing an unclosed element takes a stack, which no built-in function has, so this runs in Python
on Arrow batches. Only the HTML column crosses over; every other step stays in the JVM.
"""

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.text import WHITE_SPACE

# Elements whose content a reader of the posting does not see as part of it.
BOILERPLATE_TAGS = frozenset({"script", "style", "nav", "footer", "header"})

# Elements that have no content and no end tag in HTML.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A piece of markup that is cut off runs to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(frozen=True)
class Selector:
    """An element, of any tag if `tag` is None, that has an attribute containing a text.

    With `any_case` the attribute is lower-cased first, so give the text in lower case.
    """

    tag: str | None
    contains: str = ""
    attribute: str = "class"
    any_case: bool = False


@dataclass(frozen=True)
class Field:
    """A value taken from the first element that the earliest matching selector finds.

    It is the element's `attribute` if one is named, else its text nodes joined by `separator`.
    """

    name: str
    selectors: tuple[Selector, ...]
    default: str = ""
    attribute: str | None = None
    separator: str = ""


@dataclass
class _Element:
    """Its descendants and its text are ranges of the page's lists of elements and texts.

    The ends are None for an element that stays open to the end of the page.
    """

    tag: str
    source: str
    first_child: int
    first_text: int
    end_child: int | None = None
    end_text: int | None = None

    def attribute(self, wanted: str) -> str | None:
        for name, double, single, bare in reversed(_ATTRIBUTE.findall(self.source)):
            if name.lower() == wanted:
                return _decode_entities(double or single or bare)
        return None


def visible_text(page: Column | str) -> Column:
    """The page's text nodes outside site furniture, stripped and joined by spaces; '' for null."""

    @F.arrow_udf("string")
    def read_visible_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (parse_page_text(each.as_py() or "") for each in pages), pa.string()
        )

    return read_visible_text(page)


def visible_text_nodes(page: Column | str) -> Column:
    """The text nodes that `visible_text` joins, as an array."""

    @F.arrow_udf("array<string>")
    def read_visible_nodes(pages: pa.Array) -> pa.Array:
        return pa.array(
            (parse_page_text_nodes(each.as_py() or "") for each in pages),
            pa.list_(pa.string()),
        )

    return read_visible_nodes(page)


def extract_records(
    page: Column | str, layouts: Sequence[Selector], fields: Sequence[Field]
) -> Column:
    """One struct of `fields` for each element of the first layout that occurs on the page."""
    arrow_type = pa.list_(pa.struct([(field.name, pa.string()) for field in fields]))
    columns = ", ".join(f"{field.name}: string" for field in fields)

    @F.arrow_udf(f"array<struct<{columns}>>")
    def read_records(pages: pa.Array) -> pa.Array:
        found = [
            parse_page_records(each.as_py() or "", layouts, fields) for each in pages
        ]
        return pa.array(found, arrow_type)

    return read_records(page)


def parse_page_text(page: str) -> str:
    """`visible_text` of one page."""
    return " ".join(parse_page_text_nodes(page))


def parse_page_text_nodes(page: str) -> list[str]:
    """`visible_nodes` of one page."""
    texts, furniture = _scan(page, BOILERPLATE_TAGS)
    shown, start = [], 0
    for element in furniture:
        shown += texts[start : element.first_text]
        start = len(texts) if element.end_text is None else max(start, element.end_text)
    return shown + texts[start:]


def parse_page_records(
    page: str, layouts: Sequence[Selector], fields: Sequence[Field]
) -> list[tuple]:
    """`records` of one page."""
    texts, elements = _scan(page)

    @cache
    def places(selector: Selector) -> list[int]:
        return list(_find_matching_indices(elements, selector))

    def value_of(field: Field, record: _Element) -> str:
        end = len(elements) if record.end_child is None else record.end_child
        for matches in map(places, field.selectors):
            first = bisect_left(matches, record.first_child)
            if first < len(matches) and matches[first] < end:
                found = elements[matches[first]]
                if field.attribute:
                    return found.attribute(field.attribute) or field.default
                return field.separator.join(texts[found.first_text : found.end_text])
        return field.default

    found = next(filter(None, map(places, layouts)), [])
    return [
        tuple(value_of(field, elements[place]) for field in fields) for place in found
    ]


def _scan(
    page: str, tags: Container[str] | None = None
) -> tuple[list[str], list[_Element]]:
    """The non-empty text nodes, and the elements of those `tags` or else all with attributes.

    An end tag also closes all that is still open inside its element; a stray one closes nothing.
    """
    texts = []
    elements = []
    stack = []
    depth = defaultdict(int)
    pieces = iter([None] * _MARKUP.groups + _MARKUP.split(page))
    for _, closes, tag, source, text in zip(*[pieces] * (_MARKUP.groups + 1)):
        if tag:
            tag = tag.lower()
            if not closes:
                element = None
                if tag in tags if tags else source:
                    element = _Element(tag, source, len(elements) + 1, len(texts))
                    elements.append(element)
                stack.append((tag, element))
                depth[tag] += 1
                closes = tag in _VOID_TAGS or (source and _is_self_closing(source))
            while closes and depth[tag]:
                innermost, element = stack.pop()
                depth[innermost] -= 1
                if element:
                    element.end_child, element.end_text = len(elements), len(texts)
                closes = innermost != tag
        if text and (
            text := (_decode_entities(text) if "&" in text else text).strip(WHITE_SPACE)
        ):
            texts.append(text)
    return texts, elements


def _decode_entities(text: str) -> str:
    """Python refuses a character number of thousands of digits, which must not fail a job."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _is_self_closing(source: str) -> bool:
    """A final slash closes the tag unless it ends an unquoted value, as in <a href=/jobs/>."""
    return source.endswith("/") and not re.search(r"""=[^\s"'=]*/\Z""", source)


def _find_matching_indices(
    elements: list[_Element], selector: Selector
) -> Iterator[int]:
    """The places of the matches. Attributes are parsed only if the source can hold the text."""
    tag = selector.tag
    wanted = selector.contains
    any_case = selector.any_case
    for place, element in enumerate(elements):
        if tag and element.tag != tag:
            continue
        source = element.source.lower() if any_case else element.source
        if wanted in source or "&" in source:
            value = element.attribute(selector.attribute)
            if value is not None and wanted in (value.lower() if any_case else value):
                yield place

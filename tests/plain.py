"""Naive reference implementations of HTML extraction, using the stdlib parser and a full tree."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

_TEXT_TAG = "#text"
_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("#page")]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        self.path += [] if tag in _VOID_TAGS else [element]
        self.in_text = False

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path = self.path[: depths[-1]] if depths else self.path
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_comment

    def handle_data(self, data):
        if not self.in_text:
            SubElement(self.path[-1], _TEXT_TAG).text = ""
        self.path[-1][-1].text += data
        self.in_text = True


def _parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _extract_texts(element: Element, excluded_tags=("script", "style")) -> list[str]:
    if element.tag == _TEXT_TAG:
        return [element.text.strip()] if element.text.strip() else []
    children = [child for child in element if child.tag not in excluded_tags]
    return [text for child in children for text in _extract_texts(child, excluded_tags)]


def _find_descendants(root: Element, *patterns: str) -> list[Element]:
    """Return descendants whose 'tag attribute=value' matches the first pattern with any matches."""
    matches = (
        [
            element
            for element in list(root.iter())[1:]
            if any(
                re.match(pattern, f"{element.tag} {k}={v}", re.S)
                for k, v in element.items()
            )
        ]
        for pattern in patterns
    )
    return next(filter(None, matches), [])


def extract_visible_texts(html: str | None) -> list[str]:
    return _extract_texts(
        _parse_html(html), ("script", "style", "nav", "footer", "header")
    )


def visible_text(html: str | None) -> str:
    return " ".join(extract_visible_texts(html))


def cards(html: str | None) -> list[dict]:
    def parse_card(card: Element) -> dict:
        def get_text(*patterns: str, default: str = "", separator: str = "") -> str:
            matches = _find_descendants(card, *patterns)
            return separator.join(_extract_texts(matches[0])) if matches else default

        link_patterns = ("a class=.*title", "a title=")
        company_patterns = (
            "a class=.*comp-name",
            "span class=.*comp-name",
            "(?i)a class=.*company",
        )
        return {
            "title": get_text(*link_patterns),
            "url": next(
                (
                    link.get("href", "")
                    for link in _find_descendants(card, *link_patterns)
                ),
                "",
            ),
            "company": get_text(*company_patterns, default="Unknown"),
            "experience_raw": get_text(r"(?i)\S+ class=.*exp"),
            "salary_raw": get_text(r"(?i)\S+ class=.*sal", default="Not Disclosed"),
            "skills_raw": get_text("(?i)ul class=.*tag", separator=", "),
            "description_raw": get_text(r"(?i)\S+ class=.*job-desc"),
        }

    card_patterns = (
        "article class=.*jobTuple",
        "div class=.*jobTuple",
        "div data-job-id=",
    )
    return [
        parse_card(card)
        for card in _find_descendants(_parse_html(html), *card_patterns)
    ]

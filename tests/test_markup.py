import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.functions.markup import parse_page_records, parse_page_text
from jobsieve.operators.listing_cards import CARD_FIELDS, CARD_LAYOUTS
from tests import plain

# Synthetic HTML fragments that property tests combine in any order to build malformed pages.
HTML_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            *(
                "<div>",
                "</div>",
                "<p>",
                "</P>",
                "<li>",
                "</ul>",
                "</a>",
                "</span>",
                "</article>",
            ),
            *(
                "<NAV>",
                "</nav>",
                "<footer>",
                "</footer>",
                "<header/>",
                "<br>",
                "<img src='>'/>",
            ),
            *(
                "<script>a<b;'</p>'</script>",
                "<style>p>b{}</style>",
                "<!-- <p>x -->",
                "<!DOCTYPE a>",
            ),
            *("text", " two  words ", "&amp;amp;", "&nbsp;", "\n", " < ", ">", "é📊"),
            *(
                '<article class="a jobTuple">',
                "<div class=jobTupleHeader>",
                "<div data-job-id>",
            ),
            *(
                '<A Class="title" HREF="/x?a=1&amp;b=2">',
                "<a title='a > b'>",
                "<a class=Company>",
            ),
            *(
                "<span class=comp-name>",
                "<p class='minExp'>",
                "<b class=SALARY>",
                "<ul class=tags>",
            ),
            '<div class="Job-Description">',
        ]
    ),
    max_size=30,
).map("".join)


def extract_cards(page):
    names = [field.name for field in CARD_FIELDS]
    return [
        dict(zip(names, card))
        for card in parse_page_records(page, CARD_LAYOUTS, CARD_FIELDS)
    ]


@settings(max_examples=1500, deadline=None)
@given(HTML_FRAGMENTS)
def test_matches_reference_parser_on_generated_html(page):
    assert parse_page_text(page) == plain.visible_text(page)
    assert extract_cards(page) == plain.cards(page)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<title>T</title><p>a  b</p>", "T a  b"),
        ("<nav>a<nav>b</nav>c</nav>d", "d"),
        ("<div><nav>unclosed</div>shown", "shown"),
        ("<p>&nbsp;&amp;lt;&nbsp;</p>", "&lt;"),
        ("a<script src='x'/>b", "a b"),
        ("a<scripted>b</scripted>", "a b"),
        ("a<script>never closed<p>b", "a"),
        ("a<!-- never closed<p>b", "a"),
        ("a<p class='cut off", "a"),
        pytest.param(
            f"&#{'9' * 5000};&amp;", "\N{REPLACEMENT CHARACTER}&", id="huge entity"
        ),
    ],
)
def test_visible_text(page, text):
    assert parse_page_text(page) == text


def test_uses_only_highest_priority_matching_layout():
    page = "<div data-job-id=1><a title>A</a></div><article class=jobTuple><a title>B</a></article>"
    assert [card["title"] for card in extract_cards(page)] == ["B"]


def test_trailing_slash_in_unquoted_href_does_not_self_close_tag():
    (card,) = extract_cards(
        "<div data-job-id><a class=title href=/jobs/>Analyst</a></div>"
    )
    assert (card["title"], card["url"]) == ("Analyst", "/jobs/")


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "<div>", "</b><i>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_page_text(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_parses_unclosed_cards_in_linear_time():
    start_time = time.process_time()
    assert (
        len(extract_cards("<div data-job-id><a title>Analyst</a>" * 20_000)) == 20_000
    )
    assert time.process_time() - start_time < 10

"""Tests for HTML tag and attribute parsing on synthetic pages, many deliberately malformed."""

import random
from html.parser import HTMLParser

from replaylake.functions import html
from tests.builders import make_df
from tests.compare import collect_sorted_rows

HREFS = f"transform({html.find_tags('page', ['a'])}, tag -> {html.get_attribute('tag', 'href')})"


def evaluate(spark, expression, pages):
    pages_df = make_df(spark, "page string", [(page,) for page in pages])
    return dict(collect_sorted_rows(pages_df.selectExpr("page", expression)))


def test_extracts_href_syntax_variants_from_anchor_tags_only(spark):
    expected = {
        "<a href=\"/1\"><A HREF='/2'><a href=/3><a\nhref = '/4'/>": [
            "/1",
            "/2",
            "/3",
            "/4",
        ],
        '<a title="a > b" href="/x">': ["/x"],
        '<a title=\'href="/no"\' data-href="/no" href="/x" href="/no">': ["/x"],
        '<a name="top"><a href><a href=""><a href=" x ">': [None, "", "", " x "],
        '<!-- <a href="/no"> --><abbr href="/no"><a href="/x">': ["/x"],
        '<script>"<a href=/no></p>"</script><STYLE><a href=/no></STYLE><a href=/x>': [
            "/x"
        ],
        '<div title="<a href=/no>"><p title="<!--"><a href=/x><p title="-->">': ["/x"],
        "1 < 2 <a href=/x> <!-- never closed <a href=/no>": ["/x"],
        '<a href="/cut off': [],
        "": [],
        None: None,
    }
    assert evaluate(spark, HREFS, expected) == expected


def test_entities_are_decoded_once(spark):
    expected = {
        "a&amp;b": "a&b",
        "&amp;amp;&lt;": "&amp;<",
        "caf&eacute;&#233;&#xE9;&#x1F600;": "cafééé😀",
        "&#0;&#xD800;&#99999999999;&#128;": "���€",
        "?a=1&copy=2&copy&unknown;&": "?a=1&copy=2©&unknown;&",
    }
    assert evaluate(spark, html.decode_entities("page"), expected) == expected


def test_single_class_matches_token_and_multiple_classes_match_full_attribute(spark):
    expected = {
        '<a class="x box" id=1><a class=" go  now " id=2>': ["1", "2"],
        '<a class="boxes" id=1><a class="now go" id=2><a class="go now x" id=3>': [
            None,
            None,
        ],
        '<a class="Box" id=1><p class="box" id=2><a class=box id=3><a class=box id=4>': [
            "3",
            None,
        ],
        '<a class="&#98;ox" id=1><a class="go&#32;now" id=2>': ["1", "2"],
        "<style>.box {}</style>": [None, None],
    }
    id_exprs = (
        html.get_attribute(html.find_first_with_class("page", "a", class_name), "id")
        for class_name in ("box", "go now")
    )
    assert evaluate(spark, f"array({', '.join(id_exprs)})", expected) == expected


def test_finds_link_at_end_of_large_page(spark):
    filler = (
        f"<!--{'-x' * 500_000}--><p {'a=b ' * 100_000}><script>{'<' * 500_000}</script>"
    )
    assert list(evaluate(spark, HREFS, [filler + "<a href=/last>"]).values()) == [
        ["/last"]
    ]


def test_matches_stdlib_parser_on_random_pages(spark):
    class LinkParser(HTMLParser):
        def __init__(self, page):
            super().__init__()
            self.found = []
            self.feed(page)

        def handle_starttag(self, tag, attrs):
            if tag == "a":
                self.found.append(dict(reversed(attrs)).get("href"))

    rng = random.Random(2)
    attributes = [
        'href="/a&amp;b"',
        "HREF='>'",
        "href=/c",
        'x="<a href=/no>"',
        "x",
        "hreflang=en",
    ]
    noise = [
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<style>",
        "</style>",
        "</a>",
        " < ",
        "text",
    ]

    def generate_fragment():
        if rng.random() < 0.4:
            return rng.choice(noise)
        tag_name = rng.choice(["a", "A", "article", "p"])
        return f"<{' '.join([tag_name, *rng.choices(attributes, k=rng.randrange(3))])}>"

    pages = {" ".join(generate_fragment() for _ in range(10)) for _ in range(500)}
    assert evaluate(spark, HREFS, pages) == {
        page: LinkParser(page).found for page in pages
    }

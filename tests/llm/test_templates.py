"""Tests that text extraction removes per-host boilerplate and preserves articles. All pages are synthetic."""

import html
import re

from replaylake.llm.queries import page_texts, read_corpus
from replaylake.llm.templates import extract_text
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Standalone HTML pages mapped to their expected main text.
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "bare   text\n&amp; more": "bare text & more",
    "<p>a<b>b</b> <i>c</p><p>d<br>e<P CLASS=x>f": "ab c\nd\ne\nf",
    "<b><p>one</b> block</p></div></span>": "one block",
    "<p title='a>b'>&lt;p&gt; &#233;&#x1F642; &amp;amp; 1 < 2</p>": "<p> é🙂 &amp; 1 < 2",
    "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c --><p>kept": "kept",
    "<![unknown[x]]><?php y ?><svg><text>z</text><path/></svg><p>in<svg><g/></svg>line": "inline",
    "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<header>site</header><nav>menu</nav><main><header><h1>Title</h1></header><p>body</main>"
    "<aside>side</aside><footer>end</footer>": "Title\nbody",
    "<article><h1>T</h1><p>a<span class='ad'>buy</span></p><div id=readerComments><article>"
    "first!</article></div><form><label>mail</label></form><p hidden>x<p>b</article>": "T\na\nb",
    "<form><div class='has-sidebar'><article><h1>Own</h1><p>text</p></article>"
    "<article><p>a much longer teaser</p></article></div></form>": "Own\ntext",
    "<div><a href=a>Home</a> <a href=b>About</a></div><p>See <a>this</a> now": "See this now",
    "<div>" * 5000 + "deep": "deep",
}


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row[1]
        for row in collect_sorted_rows(
            extract_text(with_conflicting_columns(pages_df)), "page_id", "text"
        )
    ]


def make_non_semantic_html(*blocks: str) -> str:
    return "".join(
        f"<div class='c{i}'><p>{block}</p></div>" for i, block in enumerate(blocks)
    )


def test_extracts_main_text_from_standalone_pages(spark):
    assert extract_page_texts(
        spark, [(None, page) for page in EXPECTED_TEXT_BY_HTML]
    ) == list(EXPECTED_TEXT_BY_HTML.values())


def test_removes_non_semantic_boilerplate_per_host(spark):
    header = "Welcome to our site"
    footer = "All rights reserved"
    same_host_urls = [
        "http://a.test/",
        "https://A.test:8080?q",
        "//user@a.test#",
        "a.test/",
    ]
    pages = [
        (url, make_non_semantic_html(header, generate_text(url, 30), footer))
        for url in same_host_urls
    ]
    other_urls = ["b.test", None, None, None]
    pages += [
        (url, make_non_semantic_html(header, f"page {i}"))
        for i, url in enumerate(other_urls)
    ]
    assert extract_page_texts(spark, pages) == [
        *(generate_text(url, 30) for url in same_host_urls),
        *(f"{header}\npage {i}" for i in range(4)),
    ]


def test_duplicate_pages_and_rare_or_inline_repeats_are_not_boilerplate(spark):
    duplicate_pages = [make_non_semantic_html("the same article")] * 30
    distinct_pages = [
        make_non_semantic_html(f"<b>Acme</b> story {i}", *["a quote"] * (i < 3))
        for i in range(10)
    ]
    assert extract_page_texts(
        spark, [("a.test", page) for page in duplicate_pages + distinct_pages]
    ) == [
        *["the same article"] * 30,
        *(f"Acme story {i}" + "\na quote" * (i < 3) for i in range(10)),
    ]


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_body(page_id: int) -> list[str]:
        return [generate_text(page_id, 20), *["a popular saying"] * (page_id % 2)]

    pages = [
        ("a.test", f"<article>{make_non_semantic_html(*make_body(i), 'Tell a friend')}")
        for i in range(12)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join(make_body(i)) for i in range(12)
    ]


def test_handles_long_page_and_empty_input(spark):
    blocks = [generate_text(seed, 20) for seed in range(5000)]
    assert extract_page_texts(spark, [("a.test", make_non_semantic_html(*blocks))]) == [
        "\n".join(blocks)
    ]
    assert extract_page_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_sorted_rows(read_corpus(spark, large_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, large_dir)) == expected

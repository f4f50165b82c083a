"""Extract the main text of web pages by removing each site's template.

The first pass hashes the element subtrees of every page and counts the pages per host that contain
each one. The second pass removes the frequent subtrees. Frequency cannot detect boilerplate that
varies between pages, such as comments and rotating ads, or the template of a single-page host,
so elements that the markup identifies as boilerplate are also removed.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from replaylake.functions.sql import literal, aliased_columns
from replaylake.llm.batches import Columns, with_computed_columns
from replaylake.llm.html_tree import Element, Page, parse_page
from replaylake.llm.tables import pack_and_join, save, unpack
from replaylake.operators.joins import lookup_join

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_HOST = f"nullif(regexp_extract(lower(url), {literal(_HOST_PATTERN)}), '')"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must occur on at least ``min_pages`` and ``min_share`` of its host's distinct pages.
    Inside an article, the stricter ``article_pages`` and ``article_share`` apply. Outside an
    article, a block with a link density of at least ``link_share`` is treated as navigation.
    """

    min_pages: int = 3
    min_share: float = 0.4
    article_pages: int = 10
    article_share: float = 0.8
    link_share: float = 0.8


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return each host's template subtrees as ``host``, ``digest``, ``n_pages`` and ``share``.

    Pages are deduplicated by content, so an article served at many URLs is not a template.
    """
    pages_with_host = pages.selectExpr(f"{_HOST} AS host", "html").filter(
        "host IS NOT NULL"
    )
    page_digests = with_computed_columns(
        pages_with_host, _compute_subtree_digests, "digests array<long>", "html"
    ).drop("html")
    # Append a null sentinel to every page to count the total pages per host.
    counts = save(
        page_digests.distinct()
        .selectExpr("host", "explode(array_append(digests, NULL)) AS digest")
        .groupBy("host", "digest")
        .agg(*aliased_columns(n_pages="count(*)"))
        .filter(f"n_pages >= {rule.min_pages}")
    )
    host_totals = counts.filter("digest IS NULL").selectExpr(
        "host", "n_pages AS host_pages"
    )
    return (
        lookup_join(
            counts.filter("digest IS NOT NULL"),
            host_totals,
            ["host"],
            spread_by="digest",
        )
        .selectExpr("host", "digest", "n_pages", "n_pages / host_pages AS share")
        .filter(f"share >= {rule.min_share}d")
    )


def extract_text(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Add or replace ``text``, the main text of each row's ``html`` given its ``url``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines. Null, empty and template-only pages yield an empty string. A page whose URL has
    no host has no template. All rows, including duplicates, and other columns are preserved.
    """
    # The per-host lists stay small: each entry must occur on a minimum share of the host's pages,
    # and each page has a limited number of subtrees.
    is_high_confidence = (
        f"n_pages >= {rule.article_pages} AND share >= {rule.article_share}d"
    )
    templates = (
        find_templates(pages, rule)
        .groupBy(*aliased_columns(key="host"))
        .agg(
            *aliased_columns(
                likely="collect_list(digest)",
                certain=f"collect_list(digest) FILTER (WHERE {is_high_confidence})",
            )
        )
    )
    joined = pack_and_join(pages, templates, _HOST)
    input_cols = ["row.html", "likely", "certain"]
    extracted = with_computed_columns(
        joined, partial(_extract_main_texts, rule), "text string", *input_cols
    )
    return unpack(extracted, text="text")


def _compute_subtree_digests(htmls: pa.Array) -> Columns:
    def compute_digests(html: str | None) -> list[int]:
        content = _remove_boilerplate(parse_page(html))
        return sorted(
            {element.digest for element in content if _can_be_template(element)}
        )

    return {"digests": list(map(compute_digests, htmls.to_pylist()))}


def _extract_main_texts(rule: TemplateRule, *columns: pa.Array) -> Columns:
    return {
        "text": [
            _extract_main_text(
                parse_page(html),
                set(likely_digests or ()),
                set(certain_digests or ()),
                rule,
            )
            for html, likely_digests, certain_digests in zip(
                *(column.to_pylist() for column in columns)
            )
        ]
    }


def _extract_main_text(
    page: Page, likely_digests: set[int], certain_digests: set[int], rule: TemplateRule
) -> str:
    content = _remove_boilerplate(page)
    content_root = _find_content_root(content, certain_digests)
    template_digests = certain_digests if content_root.is_article else likely_digests
    retained = {content_root}
    for element in content:
        is_template = element.digest in template_digests and _can_be_template(element)
        if element.parent in retained and not is_template:
            retained.add(element)

    lines = []
    for fragments, link_chars in page.blocks:
        line = " ".join(
            "".join(text for element, text in fragments if element in retained).split()
        )
        if line and (
            content_root.is_article or link_chars < rule.link_share * len(line)
        ):
            lines.append(line)
    return "\n".join(lines)


def _can_be_template(element: Element) -> bool:
    """Return whether the element is a non-empty block.

    Inline elements are excluded so that frequently linked names are not removed from sentences.
    """
    return element.is_block and element.n_chars > 0


def _remove_boilerplate(page: Page) -> list[Element]:
    """Return the elements outside boilerplate subtrees, parents first."""
    root = page.elements[0]
    content = {root: None}
    for element in page.elements:
        wraps_article = element.has_headline and (
            element.has_content_mark or 2 * element.n_chars > root.n_chars
        )
        is_boilerplate = element.is_furniture or (
            element.looks_like_furniture and not wraps_article
        )
        if element.parent in content and not is_boilerplate:
            content[element] = None
    return list(content)


def _find_content_root(content: list[Element], certain_digests: set[int]) -> Element:
    """Return the primary article, falling back to the main element and then the page root.

    Small articles that look like teasers are skipped.
    """
    main_elements = (
        element for element in content if element.is_main and element.n_chars
    )
    main = next(main_elements, content[0])
    articles = [
        element
        for element in content
        if element.is_article
        and element.digest not in certain_digests
        and (
            element.has_headline
            or not main.has_headline
            or 2 * element.n_chars > main.n_chars
        )
        and element.n_chars
    ]
    return max(
        articles,
        key=lambda element: (element.has_headline, element.n_chars),
        default=main,
    )

"""Resolve links from the daily index page to each match's stats page, match page and download.

A run is one site on one date. Every step joins against the latest response for each URL.
Links are extracted before the join, so page bodies are never shuffled.
A link that cannot be resolved keeps its row and gets an ``error``: ``no_page``, ``bad_status``
or ``no_link``. Use :func:`fail_on_error` to fail the job on those rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.dates import ALL_DATES, DateRange
from replaylake.functions import html
from replaylake.functions.paths import INDEX_PATH, index_url, last_segment, origin
from replaylake.functions.sql import literal, aliased_columns, is_in, all_not_null
from replaylake.operators.conform import fail_where
from replaylake.operators.joins import ValueSet, hint_skew_join
from replaylake.operators.keyed import first_per_key
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Warehouse
from replaylake.tasks import DEMO_LINK_TASK, DOWNLOAD_TASK, INDEX_TASK, MATCH_PAGE_TASK

RUN_KEY = ["site", "ds"]
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# HTML classes and attributes that locate the links, in crawl order.
MATCH_ROW_CLASS = r"group-\d+ first"
DATE_CELL_CLASS = "date-col"
MATCH_LINK_CLASS = "match-page-link button"
DEMO_BOX_CLASS = "stream-box"
DEMO_LINK_ATTRIBUTE = "data-demo-link"

# Tags that end an open row or cell of the same table, whether or not it has a closing tag.
_ROW_END_TAGS = (
    "tr",
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "/table",
)
_CELL_END_TAGS = ("td", "/td", "th", *_ROW_END_TAGS)

_FETCH_ERROR = f"""
    CASE WHEN fetch_id IS NULL THEN 'no_page'
         WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'bad_status' END"""


def get_runs(responses: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the distinct site and date pairs that have a response within ``dates``."""
    return responses.filter(dates.covers()).select(*RUN_KEY).distinct()


def follow_index(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """List each run's matches with a 1-based ``pos`` in page order, and ``stats_url`` or ``error``.

    A run whose index page is missing or has a non-200 status gets a single row with ``pos`` 0.
    """
    index_pages = responses.filter(
        f"contains(url, {literal(INDEX_PATH.partition('%')[0])})"
    )
    hrefs = f"if(status = {HTTP_OK}, {_match_links_expr('html')}, NULL) AS hrefs"
    return (
        _lookup_responses(runs, index_url(), index_pages, hrefs)
        .selectExpr(
            *RUN_KEY,
            f"{_FETCH_ERROR} AS page_error",
            "posexplode_outer(hrefs) AS (at, href)",
        )
        .filter("at IS NOT NULL OR page_error IS NOT NULL")
        .selectExpr(
            *RUN_KEY,
            "coalesce(at + 1, 0) AS pos",
            "concat(site, href) AS stats_url",
            "coalesce(page_error, nvl2(href, NULL, 'no_link')) AS error",
        )
    )


def follow_stats_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``match_url``, the URL that each ``stats_url`` page links to."""
    button = html.find_first_with_class("html", "a", MATCH_LINK_CLASS)
    pages = _lookup_responses(
        links, "stats_url", responses, f"{html.get_attribute(button, 'href')} AS href"
    )
    return _resolve_links(links, pages, "match_url", link_expected="true")


def follow_match_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``demo_url``. A match without a recording gets a null URL and no error."""
    demo_box = html.find_first_with_class("html", "a", DEMO_BOX_CLASS)
    pages = _lookup_responses(
        links, "match_url", responses, f"{demo_box} AS box"
    ).selectExpr("*", f"{html.get_attribute('box', DEMO_LINK_ATTRIBUTE)} AS href")
    return _resolve_links(links, pages, "demo_url", link_expected="box IS NOT NULL")


def demo_links(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Follow the index, stats and match pages in one query plan, keeping rows for failed links."""
    stats_links = follow_index(runs, responses)
    return follow_match_links(follow_stats_links(stats_links, responses), responses)


def follow_demo_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` and ``status`` of each ``demo_url``'s download."""
    downloads = _lookup_responses(links, "demo_url", responses).drop("url")
    return downloads.withColumn(
        "error", F.expr(f"nvl2(demo_url, {_FETCH_ERROR}, error)")
    )


def get_latest_responses(
    links: DataFrame, url_expr: str, responses: DataFrame
) -> DataFrame:
    """Filter ``responses`` to the latest one for each link's ``url_expr``, across all dates.

    The latest fetch IDs are computed from metadata columns and then used to prune the scan of
    response bodies, so a daily run does not load or parse the full history.
    """
    linked_responses = ValueSet(links.selectExpr(f"{url_expr} AS url")).narrow(
        responses
    )
    latest = linked_responses.groupBy("url").agg(
        *aliased_columns(fetch_id="max(fetch_id)")
    )
    return ValueSet(latest.select("fetch_id")).narrow(responses)


def trace_links(
    runs: DataFrame, responses: DataFrame, few_runs: bool = False
) -> DataFrame:
    """Resolve each listed match's links as far as possible, up to and including the download.

    For rows with an ``error``, ``failed_step`` and ``failed_url`` identify the failing task and
    URL. With ``few_runs``, each step prefilters its input using :func:`get_latest_responses`.
    """
    steps = (
        (index_url(), follow_index),
        ("stats_url", follow_stats_links),
        ("match_url", follow_match_links),
        ("demo_url", follow_demo_links),
    )
    links, pages = runs, responses
    for url_expr, follow in steps:
        if few_runs:
            links = materialize(links)
            pages = get_latest_responses(links, url_expr, responses)
        links = follow(links, pages)
    return links.selectExpr(
        "*",
        f"""CASE WHEN error IS NULL THEN NULL
                WHEN stats_url IS NULL THEN '{INDEX_TASK}'
                WHEN match_url IS NULL THEN '{MATCH_PAGE_TASK}'
                WHEN demo_url IS NULL THEN '{DEMO_LINK_TASK}'
                ELSE '{DOWNLOAD_TASK}' END AS failed_step""",
        f"nvl2(error, coalesce(demo_url, match_url, stats_url, {index_url()}), NULL) AS failed_url",
    )


def fail_on_error(trace: DataFrame) -> DataFrame:
    """Add a check that fails the job on the first link with an ``error``."""
    message = "concat(failed_step, ': ', error, ' for ', failed_url)"
    return fail_where(trace, "error IS NOT NULL", message)


def _lookup_responses(
    links: DataFrame, url_expr: str, responses: DataFrame, *select_exprs: str
) -> DataFrame:
    """Left join each link to its latest response, with ``select_exprs`` evaluated on the response."""
    projected = responses.selectExpr("url", "fetch_id", "status", *select_exprs)
    latest = first_per_key(projected, ["url"], ["fetch_id DESC"])
    # Many links have a null URL by this step. A per-run placeholder key avoids null-key skew.
    join_key = f"coalesce({url_expr}, concat(site, ds))"
    join_condition = F.expr(f"{join_key} = url AND {all_not_null(url_expr)}")
    return links.join(hint_skew_join(latest, "url"), join_condition, "left")


def _resolve_links(
    links: DataFrame, pages: DataFrame, output_column: str, link_expected: str
) -> DataFrame:
    """Resolve each page's ``href`` to an absolute URL in ``output_column``, or set ``error``."""
    no_link_error = f"CASE WHEN href IS NULL AND {link_expected} THEN 'no_link' END"
    return pages.selectExpr(
        *(column for column in links.columns if column != "error"),
        f"if(status = {HTTP_OK}, concat(site, href), NULL) AS {output_column}",
        f"coalesce(error, {_FETCH_ERROR}, {no_link_error}) AS error",
    )


def _match_links_expr(html_expr: str) -> str:
    """Build SQL for the ``href`` of the first link in each match row's first date cell, or null.

    Tags are aggregated in reverse, so the accumulator holds the next link and the end positions of
    the current cell and row. End positions use a stack with one entry per table to support nesting.
    """
    tag_names = ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "a")
    tags = f"""transform({html.find_tags(html_expr, tag_names, closing=True)},
        (text, at) -> struct(at AS at, {html.tag_name("text")} AS name, text AS text))"""
    null_link = "CAST(NULL AS STRUCT<at: INT, href: STRING>)"
    initial_state = f"""struct(
        CAST(array() AS ARRAY<STRUCT<cell: INT, row: INT>>) AS ends, {null_link} AS anchor,
        {null_link} AS date_cell, CAST(array() AS ARRAY<STRING>) AS hrefs)"""

    current_ends = "get(ahead.ends, 0)"
    outer_ends = "slice(ahead.ends, 2, size(ahead.ends))"
    row_end = f"if({is_in('tag.name', _ROW_END_TAGS)}, tag.at, {current_ends}.row)"
    merge_expr = f"""struct(
        CASE WHEN tag.name = 'table' THEN {outer_ends}
             WHEN {is_in("tag.name", _CELL_END_TAGS)} THEN array_prepend(
                 if(tag.name = '/table', ahead.ends, {outer_ends}),
                 struct(tag.at AS cell, {row_end} AS row))
             ELSE ahead.ends END AS ends,
        if(tag.name = 'a',
           struct(tag.at AS at, {html.get_attribute("tag.text", "href")} AS href),
           ahead.anchor) AS anchor,
        if(tag.name = 'td' AND {html.has_class("tag.text", DATE_CELL_CLASS)},
           struct(tag.at AS at, if({current_ends}.cell < ahead.anchor.at, NULL, ahead.anchor.href) AS href),
           ahead.date_cell) AS date_cell,
        if(tag.name = 'tr' AND {html.class_matches("tag.text", MATCH_ROW_CLASS)},
           array_prepend(
               ahead.hrefs, if({current_ends}.row < ahead.date_cell.at, NULL, ahead.date_cell.href)),
           ahead.hrefs) AS hrefs)"""
    return f"aggregate(reverse({tags}), {initial_state}, (ahead, tag) -> {merge_expr}).hrefs"


@dataclass(frozen=True)
class LinkStages:
    """Run the link resolution stages individually for a date range.

    Each stage publishes its links per run to the warehouse and returns those in the date range.
    The next stage reads from the warehouse, so it can run independently at any later time.
    """

    warehouse: Warehouse
    responses: DataFrame
    dates: DateRange = ALL_DATES

    def match_lists(self) -> DataFrame:
        """Publish the stats links on each index page as ``match_lists``."""
        runs = get_runs(self.responses, self.dates)
        return self._publish(
            "match_lists", follow_index(runs, self._pages(runs, index_url()))
        )

    def match_pages(self) -> DataFrame:
        """Follow the links in ``match_lists``, and publish ``match_pages``."""
        stats_links = self.published("match_lists")
        links = follow_stats_links(stats_links, self._pages(stats_links, "stats_url"))
        return self._publish("match_pages", links)

    def demo_links(self) -> DataFrame:
        """Follow the links in ``match_pages``, and publish ``demo_links``."""
        match_links = self.published("match_pages")
        links = follow_match_links(match_links, self._pages(match_links, "match_url"))
        demos_and_errors = links.filter(
            "demo_url IS NOT NULL OR error IS NOT NULL"
        ).drop("stats_url")
        return self._publish("demo_links", demos_and_errors)

    def published(self, table_name: str) -> DataFrame:
        """Read a stage's published links for the date range, excluding error and placeholder rows."""
        links = self.warehouse.read(table_name).filter(self.dates.covers())
        return links.filter("pos IS NOT NULL AND error IS NULL")

    def _pages(self, links: DataFrame, url_expr: str) -> DataFrame:
        if self.dates.is_everything:
            return self.responses
        return get_latest_responses(links, url_expr, self.responses)

    def _publish(self, table_name: str, links: DataFrame) -> DataFrame:
        """Overwrite each run's links, and return those in the date range.

        Every run gets a placeholder row with a null ``pos``, so an empty result replaces old rows.
        """
        table = self.warehouse.create(table_name, links.schema, replace_on=RUN_KEY)
        runs = get_runs(self.responses, self.dates)
        table.write(links.unionByName(runs, allowMissingColumns=True))
        return table.read().filter(f"{self.dates.covers()} AND pos IS NOT NULL")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract every ``href`` of each page in document order, prefixed with the page's origin."""
    hrefs = f"transform({html.find_tags('html', ['a'])}, anchor -> {html.get_attribute('anchor', 'href')})"
    return (
        pages.selectExpr("page_id", f"{origin('url')} AS origin", "html")
        .selectExpr(
            "page_id", "origin", f"posexplode(array_compact({hrefs})) AS (at, href)"
        )
        .selectExpr(
            "page_id",
            "at + 1 AS pos",
            "href",
            "concat(origin, href) AS link_url",
            f"{last_segment('href')} AS file_name",
        )
    )


def _create_stages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dates: DateRange
) -> LinkStages:
    responses = read_input(spark, data_dir, "web_responses")
    return LinkStages(Warehouse(spark, warehouse_dir), responses, dates)


def list_day_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish the stats link of every match on each day's index page."""
    stages = _create_stages(spark, data_dir, warehouse_dir, dates)
    return stages.match_lists()


def resolve_match_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    alone: bool = False,
) -> DataFrame:
    """Resolve and publish each listed match's page URL. Set ``alone`` to skip the upstream stage."""
    stages = _create_stages(spark, data_dir, warehouse_dir, dates)
    if not alone:
        stages.match_lists()
    return stages.match_pages()


def resolve_demo_links(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    alone: bool = False,
) -> DataFrame:
    """Resolve and publish each match's download URL, if any. Set ``alone`` to skip upstream stages."""
    stages = _create_stages(spark, data_dir, warehouse_dir, dates)
    if not alone:
        stages.match_lists()
        stages.match_pages()
    return stages.demo_links()


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from a table of raw pages."""
    return extract_page_links(read_input(spark, data_dir, "pages"))

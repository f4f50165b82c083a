"""Link resolution in DuckDB SQL. Supports only non-nested HTML tables and the most common entities."""

_ATTRIBUTES_PATTERN = r"""(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>"""
_VISIBLE_HTML = r"""regexp_replace(coalesce(html, ''),
    '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)|<style\b.*?(?:</style>|$)', '', 'g')"""


def _attribute_sql(tag: str, name: str) -> str:
    attributes = rf"""regexp_extract_all({tag}, '\s[^\s=>]+(?:=(?:"[^"]*"|''[^'']*''|[^\s>]*))?')"""
    attribute = f"list_filter({attributes}, lambda p: lower(split_part(p[2:], '=', 1)) = '{name}')[1]"
    value = rf"""regexp_replace({attribute}, '(?s)^[^=]*=?(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3')"""
    return (
        f"replace(replace(replace({value}, '&lt;', '<'), '&quot;', '\"'), '&amp;', '&')"
    )


def _classes_sql(tag: str) -> str:
    return rf"regexp_extract_all({_attribute_sql(tag, 'class')}, '\S+')"


def _anchors_sql(html_expr: str) -> str:
    return f"regexp_extract_all({html_expr}, '(?i)<a{_ATTRIBUTES_PATTERN}')"


def _elements_sql(html_expr: str, tag_name: str) -> str:
    """Build SQL that splits HTML into fragments, each from one opening ``tag_name`` tag to the next."""
    delimited = (
        rf"regexp_replace({html_expr}, '(?i)<{tag_name}\b', chr(1) || '\0', 'g')"
    )
    return f"string_split({delimited}, chr(1))[2:]"


def _opening_tag_sql(element: str) -> str:
    return f"regexp_extract({element}, '^<[a-zA-Z]+{_ATTRIBUTES_PATTERN}')"


_PAGE_ERROR = "CASE WHEN url IS NULL THEN 'no_page' WHEN NOT ok THEN 'bad_status' END"

CRAWL_CTES = rf"""
runs AS (SELECT DISTINCT site, ds FROM web_responses),
newest AS (
    SELECT url, coalesce(status = 200, false) AS ok, {_VISIBLE_HTML} AS page, archive_bytes
    FROM web_responses QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)),
indexes AS (
    SELECT site, ds, page, {_PAGE_ERROR} AS error FROM runs LEFT JOIN newest
    ON url = site || '/stats/matches?startDate=' || ds || '&endDate=' || ds
             || '&rankingFilter=Top50'),
match_rows AS (
    SELECT site, ds, list_filter({_elements_sql("page", "tr")}, lambda tr: regexp_matches(
        array_to_string({_classes_sql(_opening_tag_sql("tr"))}, ' '), 'group-\d+ first')) AS trs
    FROM indexes WHERE error IS NULL),
date_cells AS (
    SELECT site, ds, pos, list_filter({_elements_sql("tr", "td")},
        lambda td: list_contains({_classes_sql(_opening_tag_sql("td"))}, 'date-col'))[1] AS cell
    FROM (SELECT site, ds, unnest(trs) AS tr, generate_subscripts(trs, 1) AS pos FROM match_rows)),
listed AS (
    SELECT site, ds, pos::INT AS pos, site || {_attribute_sql("a", "href")} AS stats_url,
           CASE WHEN stats_url IS NULL THEN 'no_link' END AS error
    FROM (SELECT *, {_anchors_sql("cell")}[1] AS a FROM date_cells)
    UNION ALL SELECT site, ds, 0, NULL, error FROM indexes WHERE error IS NOT NULL),
buttons AS (
    SELECT site, ds, pos, stats_url, {_PAGE_ERROR} AS page_error, list_filter({_anchors_sql("page")},
        lambda a: ok AND {_classes_sql("a")} = ['match-page-link', 'button'])[1] AS a
    FROM listed LEFT JOIN newest ON url = stats_url WHERE error IS NULL),
matches AS (
    SELECT site, ds, pos, stats_url, site || {_attribute_sql("a", "href")} AS match_url,
           CASE WHEN match_url IS NULL THEN coalesce(page_error, 'no_link') END AS error
    FROM buttons),
boxes AS (
    SELECT site, ds, pos, match_url, {_PAGE_ERROR} AS page_error, list_filter({_anchors_sql("page")},
        lambda a: ok AND list_contains({_classes_sql("a")}, 'stream-box'))[1] AS a
    FROM matches LEFT JOIN newest ON url = match_url WHERE error IS NULL),
demos AS (
    SELECT site, ds, pos, match_url, site || {_attribute_sql("a", "data-demo-link")} AS demo_url,
           CASE WHEN demo_url IS NULL THEN coalesce(page_error, 'no_link') END AS error
    FROM boxes WHERE a IS NOT NULL OR page_error IS NOT NULL),
downloads AS (
    SELECT site, ds, pos, demo_url, {_PAGE_ERROR} AS error,
           coalesce(archive_bytes, ''::BLOB) AS bytes,
           '/landing/' || ds || '/' || split_part(demo_url, '/', -1) || '.rar' AS archive_path
    FROM demos LEFT JOIN newest ON url = demo_url WHERE demos.error IS NULL),
steps AS (
    SELECT site, ds, pos, error, 1 AS stage FROM listed
    UNION ALL SELECT site, ds, pos, error, 2 FROM matches
    UNION ALL SELECT site, ds, pos, error, 3 FROM demos
    UNION ALL SELECT site, ds, pos, error, 4 FROM downloads)"""

LIST_DAY_MATCHES = f"WITH {CRAWL_CTES} SELECT * FROM listed"
RESOLVE_MATCH_PAGES = f"WITH {CRAWL_CTES} SELECT * FROM matches"
RESOLVE_DEMO_LINKS = f"WITH {CRAWL_CTES} SELECT * FROM demos"

PAGE_LINKS = f"""
WITH lists AS (
    SELECT page_id, url, list_filter(
        list_transform({_anchors_sql(_VISIBLE_HTML)}, lambda a: {_attribute_sql("a", "href")}),
        lambda href: href IS NOT NULL) AS hrefs
    FROM pages)
SELECT page_id, pos::INT AS pos, href,
       nullif(regexp_extract(url, '(?s)^.*?://[^/?#]*'), '') || href AS link_url,
       split_part(href, '/', -1) AS file_name
FROM (SELECT *, unnest(hrefs) AS href, generate_subscripts(hrefs, 1) AS pos FROM lists)"""

"""Crawl funnel, retry queue and rate limit audit in DuckDB SQL."""

from replaylake.plans.crawl.links_sql import CRAWL_CTES

CRAWL_FUNNEL = f"""
WITH {CRAWL_CTES}
SELECT site, ds,
       count(*) FILTER (stage = 1 AND error IS NULL) AS n_listed,
       count(*) FILTER (stage = 2 AND error IS NULL) AS n_match_pages,
       count(*) FILTER (stage = 3 AND error IS NULL) AS n_demo_links,
       count(*) FILTER (stage = 4 AND error IS NULL) AS n_downloads,
       count(error) AS n_errors,
       ['retrieve_match_list', 'retrieve_match_more_info', 'retrieve_match_demo_url',
        'download_demos'][min(stage) FILTER (error IS NOT NULL)] AS failed_step,
       first(pos ORDER BY stage, pos) FILTER (error IS NOT NULL) AS failed_pos
FROM runs LEFT JOIN steps USING (site, ds) GROUP BY site, ds"""

REFETCH_QUEUE = """
WITH marked AS (
    SELECT *, max(fetch_id) FILTER (status = 200) OVER (PARTITION BY url) AS good_id
    FROM web_responses),
failing AS (
    SELECT url, site, ds, status AS last_status, count(*) OVER address AS n_failures,
           min(fetched_at) OVER address AS failing_since, good_id IS NOT NULL AS ever_good
    FROM marked WHERE good_id IS NULL OR fetch_id > good_id
    WINDOW address AS (PARTITION BY url) QUALIFY fetch_id = max(fetch_id) OVER address)
SELECT *, 'Error ' || coalesce(last_status::TEXT, 'None') || ' for ' || url AS message,
       (row_number() OVER (PARTITION BY site ORDER BY failing_since, url))::INT AS queue_pos
FROM failing"""

FETCH_PACING_AUDIT = """
SELECT site, fetched_at::DATE AS fetch_date, count(*) AS n_requests,
       count(*) FILTER (hasty) AS n_hasty, count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (hasty AND status = 429) AS n_hasty_throttled
FROM (SELECT *, fetched_at - lag(fetched_at) OVER in_order < INTERVAL 5 SECOND AS hasty
      FROM web_responses WINDOW in_order AS (PARTITION BY site ORDER BY fetched_at, fetch_id))
GROUP BY ALL"""

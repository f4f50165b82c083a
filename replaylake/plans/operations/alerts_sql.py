"""DuckDB SQL queries for the alert messages."""

from replaylake.plans.crawl.links_sql import CRAWL_CTES

FAILURE_ALERTS = """
SELECT DISTINCT attempt_id, dag_id, task_id,
       strftime(execution_date, '%b-%d %H:%M:%S') AS execution_time,
       concat_ws(chr(10), ':x: Task Failed.', '*Task*: ' || task_id, '*Dag*: ' || dag_id,
                 '*Execution Time*: ' || execution_time,
                 '<' || coalesce(log_url, 'None') || '|*Logs*>') AS message
FROM task_attempts WHERE task_state = 'failed'"""

SUCCESS_ALERTS = f"""
WITH {CRAWL_CTES},
lists AS (SELECT site, ds, list(demo_url ORDER BY pos) AS urls FROM downloads GROUP BY ALL)
SELECT DISTINCT attempt_id, dag_id, ds, coalesce(urls, []) AS demo_urls,
       len(demo_urls)::INT AS n_demos,
       concat_ws(chr(10), ':bell: Task Success.', '*Task*: ' || task_id, '*Dag*: ' || dag_id,
                 concat('*Demo Urls*: ', array_to_string(urls, ' '))) AS message
FROM (SELECT *, execution_date::DATE AS ds FROM task_attempts) LEFT JOIN lists USING (site, ds)
WHERE task_id = 'download_demos' AND task_state = 'success'"""

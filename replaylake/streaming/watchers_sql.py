"""DuckDB reference queries for the final state of the monitoring streams."""

from replaylake.game_sql import ARCHIVES, DS, FOLDER, MATCH_ID

FETCH_ERRORS = """
SELECT site, window_start, count(*) AS n_responses,
       count(*) FILTER (status IS NULL OR status != 200) AS n_errors,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status IS NULL) AS n_timeouts,
       n_errors / n_responses AS error_rate, n_errors >= 3 AND error_rate >= 0.25 AS alarm
FROM (SELECT site, status, time_bucket(INTERVAL 5 MINUTE, fetched_at)
             - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start FROM web_responses)
GROUP BY site, window_start"""

TASK_STATUS = """
SELECT dag_id, execution_date, task_id, attempt_id, try_number, task_state, ended_at,
       count(*) FILTER (task_state = 'failed') OVER task > 0 AS ever_failed
FROM task_attempts WINDOW task AS (PARTITION BY dag_id, execution_date, task_id)
QUALIFY row_number() OVER (task ORDER BY try_number DESC, attempt_id DESC) = 1"""

READY_RECORDINGS = f"""
SELECT file_path, {DS} AS ds, {MATCH_ID} AS match_id, greatest(modified_at, earliest) AS ready_at,
       ready_at > modified_at AS waited_for_archive
FROM landed_files
JOIN (SELECT folder, min(modified_at) AS earliest FROM {ARCHIVES} GROUP BY folder)
  ON folder = {FOLDER}
WHERE ends_with(file_path, '.dem')"""

"""DuckDB SQL queries for the backfill plan, run health and task concurrency."""

CATCH_UP_PLAN = """
WITH calendar AS (
    SELECT site, unnest(generate_series(DATE '2022-01-01', newest, INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT DISTINCT site, max(execution_date::DATE) OVER () AS newest FROM task_attempts))
SELECT site, ds, if(count(attempt_id) = 0, 'never_run', 'unfinished') AS reason,
       count(DISTINCT attempt_id) AS n_attempts,
       site || '/stats/matches?startDate=' || ds || '&endDate=' || ds || '&rankingFilter=Top50'
           AS index_url
FROM calendar LEFT JOIN (SELECT *, execution_date::DATE AS ds FROM task_attempts) USING (site, ds)
GROUP BY site, ds HAVING count(*) FILTER (task_id = 'clean_up' AND task_state = 'success') = 0"""

RUN_HEALTH_REPORT = """
WITH attempts AS (
    SELECT *, row_number() OVER (task ORDER BY try_number DESC, attempt_id DESC) = 1 AS is_last,
           sum(epoch_us(ended_at) - epoch_us(started_at)) OVER task AS task_time
    FROM (SELECT DISTINCT *, execution_date::DATE AS ds FROM task_attempts)
    WINDOW task AS (PARTITION BY dag_id, ds, task_id))
SELECT dag_id, ds,
       CASE WHEN bool_or(is_last AND task_id = 'clean_up' AND task_state = 'success') THEN 'success'
            WHEN bool_or(is_last AND task_state = 'failed') THEN 'failed'
            ELSE 'open' END AS run_state,
       count(*) AS n_attempts, count(*) FILTER (task_state = 'up_for_retry') AS n_retries,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS run_seconds,
       coalesce(run_seconds > 14400, false) AS over_limit,
       first(task_id ORDER BY task_time DESC, task_id) FILTER (task_time IS NOT NULL)
           AS slowest_task
FROM attempts GROUP BY dag_id, ds"""

TASK_CONCURRENCY_REPORT = """
WITH timed AS (SELECT DISTINCT * FROM task_attempts WHERE started_at < ended_at),
starts AS (
    SELECT dag_id, a.started_at, count(*) AS running FROM timed a JOIN timed b USING (dag_id)
    WHERE b.started_at <= a.started_at AND a.started_at < b.ended_at
    GROUP BY dag_id, a.attempt_id, a.started_at)
SELECT dag_id, started_at::DATE AS start_date, count(*) AS n_attempts, max(running) AS peak_tasks,
       first(started_at ORDER BY running DESC, started_at) AS peak_at,
       max(running) > 4 AS over_limit
FROM starts GROUP BY ALL"""

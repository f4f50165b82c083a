"""DuckDB SQL for the daily and catch-up ingestion reports."""

from replaylake.game_sql import FOLDER
from replaylake.plans.crawl.links_sql import CRAWL_CTES
from replaylake.plans.ingest.load_sql import KEYS, stored
from replaylake.plans.operations.schedule_sql import CATCH_UP_PLAN

_STORED_COUNTS_BY_DATE = ", ".join(
    f"(SELECT count(*) FROM {stored(name, 'landed')} s WHERE s.ds = days.ds::TEXT) AS n_{name}"
    for name in KEYS
)

DAILY_MATCH_INGEST = f"""
WITH {CRAWL_CTES},
failed AS (SELECT DISTINCT site, ds, true AS has_failed FROM steps WHERE error IS NOT NULL),
landed AS MATERIALIZED (
    SELECT DISTINCT ds, archive_path, replace(archive_path, '.rar', '') AS folder
    FROM downloads ANTI JOIN failed USING (site, ds)),
days AS (
    SELECT ds, count(*) AS n_runs, count(has_failed) AS n_failed_runs
    FROM runs LEFT JOIN failed USING (site, ds) GROUP BY ds)
SELECT *, (SELECT count(*) FROM landed WHERE landed.ds = days.ds) AS n_archives,
       {_STORED_COUNTS_BY_DATE}
FROM days"""

_STORED_COUNTS_BY_RUN = ", ".join(
    f"""(SELECT count(*) FROM {stored(name, "landed")} WHERE {FOLDER} IN (
            SELECT folder FROM landed l WHERE l.site = due.site AND l.ds = due.ds)) AS n_{name}"""
    for name in KEYS
)

CATCH_UP_INGEST = f"""
WITH {CRAWL_CTES},
due AS MATERIALIZED ({CATCH_UP_PLAN}),
failed AS (
    SELECT site, ds, ['retrieve_match_list', 'retrieve_match_more_info', 'retrieve_match_demo_url',
                      'download_demos'][min(stage)] AS failed_step
    FROM (SELECT site, ds, stage FROM steps WHERE error IS NOT NULL
          UNION ALL SELECT site, ds, 1 FROM due ANTI JOIN runs USING (site, ds))
    GROUP BY site, ds),
landed AS MATERIALIZED (
    SELECT DISTINCT site, ds, archive_path, replace(archive_path, '.rar', '') AS folder
    FROM downloads SEMI JOIN due USING (site, ds) ANTI JOIN failed USING (site, ds))
SELECT site, ds, reason, failed_step,
       (SELECT count(*) FROM landed l WHERE l.site = due.site AND l.ds = due.ds) AS n_archives,
       {_STORED_COUNTS_BY_RUN}
FROM due LEFT JOIN failed USING (site, ds)"""

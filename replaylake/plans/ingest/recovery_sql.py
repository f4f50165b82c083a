"""DuckDB SQL for the expected results of the recovery drills."""

from replaylake.plans.crawl.links_sql import CRAWL_CTES
from replaylake.plans.ingest.load_sql import (
    KEYS,
    deduplicate_sql,
    has_null_sql,
    is_valid_sql,
    staged_rows_sql,
    stored,
)

# If an odd date inserted no rows, all of its keys already exist, so reloading it is a no-op.
CATCH_UP_LOAD = f"""
SELECT ds, match_id, map_name, tick, round_num, attacker_steam_id, victim_steam_id, weapon,
       file_path, row_num, 2 - ds[-1]::INT % 2 AS load_no
FROM {staged_rows_sql("kills")} {deduplicate_sql(KEYS["kills"], "load_no, file_path, row_num")}"""

_TABLES_WRITTEN_BEFORE_INTERRUPT = ("bomb_events", "damages", "flashes", "grenades")

RESUME_INTERRUPTED_LOAD = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name,
           count(*) FILTER ({name in _TABLES_WRITTEN_BEFORE_INTERRUPT}) AS n_before,
           count(*) FILTER ({name not in _TABLES_WRITTEN_BEFORE_INTERRUPT} OR {has_null_sql(key)}) AS n_added,
           n_before + n_added AS n_after,
           count(*) FILTER (NOT {has_null_sql(key)}) AS n_complete_keys
    FROM {stored(name)}""" for name, key in KEYS.items())


def _successful_run_folders_sql(responses_table: str) -> str:
    return f"""(
        WITH {CRAWL_CTES.replace("web_responses", responses_table)}
        SELECT DISTINCT replace(archive_path, '.rar', '') AS folder
        FROM downloads ANTI JOIN (FROM steps WHERE error IS NOT NULL) USING (site, ds))"""


_KEYS_BY_PASS = " UNION ALL ".join(
    f"""(
    SELECT ds::DATE AS ds, '{name}' AS table_name, pass FROM (
        SELECT *, 1 AS pass FROM {staged_rows_sql(name, "early_folders")} WHERE round_num <= 4
        UNION ALL SELECT *, 2 FROM {staged_rows_sql(name, "all_folders")})
    WHERE {is_valid_sql(name)} AND NOT {has_null_sql(key)}
    {deduplicate_sql(key, "pass, file_path, row_num")})""" for name, key in KEYS.items()
)

INGEST_LATE_CONTENT = f"""
WITH oldest AS (FROM web_responses QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)),
early_folders AS MATERIALIZED {_successful_run_folders_sql("oldest")},
all_folders AS MATERIALIZED {_successful_run_folders_sql("web_responses")}
SELECT ds, table_name, count(*) FILTER (pass = 1) AS n_first, count(*) FILTER (pass = 2) AS n_added
FROM (SELECT DISTINCT ds, unnest({list(KEYS)}) AS table_name FROM web_responses)
LEFT JOIN ({_KEYS_BY_PASS}) USING (ds, table_name) GROUP BY ds, table_name"""

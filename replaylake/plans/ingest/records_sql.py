"""DuckDB SQL for routing exported JSON lines by event kind."""

from replaylake.game_sql import DS, MATCH_ID
from replaylake.plans.ingest.load_sql import KEYS

LINES = f"""(
    SELECT *, CASE WHEN json_type(line, '$.kind') = 'VARCHAR' THEN line ->> '$.kind' END AS kind,
           CASE WHEN line IS NULL THEN 'malformed'
                WHEN kind IN {tuple(KEYS)} THEN kind ELSE 'other' END AS route
    FROM (SELECT DISTINCT file_path, row_num,
                 CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text END AS line
          FROM parser_records))"""

SPLIT_PARSER_RECORDS = f"""
SELECT file_path, if(broken, 'unreadable', route) AS kind, {DS} AS ds, {MATCH_ID} AS match_id,
       count(*) AS n_records, min(row_num) AS first_row, max(row_num) AS last_row
FROM (SELECT *, bool_or(line IS NULL) OVER (PARTITION BY file_path) AS broken FROM {LINES})
GROUP BY ALL"""

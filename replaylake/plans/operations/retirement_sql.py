"""DuckDB SQL query for the processing state of landed files."""

from replaylake.game_sql import DS

RETIRE_PROCESSED_FILES = rf"""
SELECT file_path, {DS} AS ds, if(file_path LIKE '%.rar', 'archive', 'recording') AS file_kind,
       size_bytes, loaded_at, coalesce(modified_at <= loaded_at, false) AS processed
FROM landed_files LEFT JOIN (
    SELECT execution_date::DATE::TEXT AS run_date, max(ended_at) AS loaded_at FROM task_attempts
    WHERE task_id = 'save_to_db' AND task_state = 'success' GROUP BY ALL) ON run_date = {DS}
WHERE regexp_full_match(file_path, '(?s)/landing/[^/]+/([^/]*\.rar|.*\.dem)')"""

"""DuckDB SQL for selecting the recordings to load."""

from replaylake.game_sql import ARCHIVES, DS, FOLDER, MATCH_ID

RECORDINGS_TO_LOAD = f"""
SELECT file_path, {DS} AS ds, {MATCH_ID} AS match_id, archive_path, size_bytes,
       (row_number() OVER (PARTITION BY {DS} ORDER BY file_path))::INT AS load_order
FROM landed_files
JOIN (SELECT folder, min(file_path) AS archive_path FROM {ARCHIVES} GROUP BY folder)
  ON folder = {FOLDER}
WHERE ends_with(file_path, '.dem')"""

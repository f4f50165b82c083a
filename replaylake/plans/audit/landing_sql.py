"""DuckDB SQL for the landing folder audits."""

from replaylake.game_sql import ARCHIVES, DAMAGES, DS, FOLDER, MATCH_ID
from replaylake.plans.crawl.archives_sql import LAND_ARCHIVES

LANDING_AUDIT = f"""
WITH attached AS (
    SELECT file_path, {FOLDER} AS folder FROM landed_files
    WHERE ends_with(file_path, '.dem') AND {FOLDER} IN (SELECT folder FROM {ARCHIVES})),
states AS (
    SELECT *, CASE
        WHEN file_path IN (SELECT file_path FROM {ARCHIVES} SEMI JOIN attached USING (folder))
             THEN 'archive'
        WHEN file_path IN (SELECT file_path FROM {ARCHIVES}) THEN 'empty_archive'
        WHEN NOT ends_with(file_path, '.dem') THEN 'other'
        WHEN file_path NOT IN (SELECT file_path FROM attached) THEN 'orphan'
        WHEN file_path IN (SELECT file_path FROM raw_rounds) THEN 'parsed'
        ELSE 'unreadable' END AS file_state
    FROM landed_files)
SELECT {DS} AS ds, file_state, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM states GROUP BY ALL"""

DELIVERY_AUDIT = f"""
SELECT folder AS match_folder, coalesce(downloaded, 0) AS n_downloaded,
       coalesce(landed, 0) AS n_landed, coalesce(recordings, 0) AS n_recordings,
       coalesce(parsed, 0) AS n_parsed,
       CASE WHEN landed IS NULL AND downloaded IS NULL THEN 'no_archive'
            WHEN landed IS NULL THEN 'not_landed' WHEN recordings IS NULL THEN 'not_unpacked'
            WHEN n_parsed < recordings THEN 'not_parsed' WHEN downloaded IS NULL THEN 'untraced'
            ELSE 'complete' END AS delivery_state
FROM (SELECT replace(archive_path, '.rar', '') AS folder, count(*) AS downloaded
      FROM ({LAND_ARCHIVES}) GROUP BY ALL)
FULL JOIN (SELECT folder, count(*) AS landed FROM {ARCHIVES} GROUP BY ALL) USING (folder)
FULL JOIN (SELECT {FOLDER} AS folder, count(*) AS recordings FROM landed_files
           WHERE ends_with(file_path, '.dem') GROUP BY ALL) USING (folder)
FULL JOIN (SELECT {FOLDER} AS folder, count(DISTINCT file_path) AS parsed FROM raw_rounds
           GROUP BY ALL) USING (folder)"""

RELANDED_RECORDINGS = f"""
WITH hits AS (FROM {DAMAGES}),
files AS (
    SELECT file_path, count(*) AS n_rows, min(file_path) OVER (
        PARTITION BY {MATCH_ID}, split_part(file_path, '/', -1)) AS original_path
    FROM hits GROUP BY file_path),
expected AS (
    SELECT files.file_path, hits.* EXCLUDE (file_path)
    FROM files JOIN hits ON hits.file_path = original_path),
compared AS (
    SELECT c.file_path, c.original_path, c.n_rows, o.n_rows AS n_original_rows,
           (SELECT count(*) FROM hits h ANTI JOIN expected USING (file_path, row_num)
            WHERE h.file_path = c.file_path) AS n_added,
           (SELECT count(*) FROM expected e ANTI JOIN hits USING (file_path, row_num)
            WHERE e.file_path = c.file_path) AS n_lost,
           (SELECT count(*) FROM (FROM hits EXCEPT FROM expected) d
            WHERE d.file_path = c.file_path) AS n_unexpected
    FROM files c JOIN files o ON o.file_path = c.original_path AND o.file_path != c.file_path)
SELECT * EXCLUDE (n_unexpected), n_unexpected - n_added AS n_changed,
       n_unexpected + n_lost = 0 AS is_identical
FROM compared"""

"""DuckDB SQL for key conflicts and deduplication losses."""

from replaylake.game_sql import MATCH_ID
from replaylake.plans.ingest.load_sql import KEYS, has_null_sql

_KEY_EXTENSIONS = {
    "bomb_events": "bomb_action",
    "damages": "victim_steam_id",
    "flashes": "player_steam_id",
    "grenades": "thrower_steam_id",
    "kills": "victim_steam_id",
    "player_frames": "steam_id",
    "rounds": "map_name",
}
WIDE_KEYS = KEYS | {
    table_name: f"{KEYS[table_name]}, {column}"
    for table_name, column in _KEY_EXTENSIONS.items()
}


def _distinct_rows_sql(table_name: str) -> str:
    return f"(SELECT DISTINCT *, {MATCH_ID} AS match_id FROM raw_{table_name})"


def _key_part_sql(column: str, key: str) -> str:
    return column if column in key else "''"


def _retained_count_sql(key: str) -> str:
    return f"count(DISTINCT ({key})) FILTER (NOT {has_null_sql(key)}) + count(*) FILTER {has_null_sql(key)}"


KEY_CONFLICT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, match_id, {key.split(", ")[1]} AS key_tick,
           {_key_part_sql("map_name", key)} AS map_name, {_key_part_sql("player_steam_id", key)} AS steam_id,
           count(*) - 1 AS n_discarded, count(DISTINCT file_path) AS n_files,
           min(file_path) AS winner_path, first(row_num ORDER BY file_path, row_num) AS winner_row
    FROM {_distinct_rows_sql(table_name)} WHERE NOT {has_null_sql(key)} GROUP BY {key} HAVING count(*) > 1"""
    for table_name, key in KEYS.items()
)

KEY_LOSS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS n_rows,
           count(*) FILTER {has_null_sql(key)} AS n_null_key,
           {_retained_count_sql(key)} AS n_kept_declared, {_retained_count_sql(WIDE_KEYS[table_name])} AS n_kept_wide,
           (n_kept_wide - n_kept_declared) / n_kept_wide AS lost_share
    FROM {_distinct_rows_sql(table_name)} HAVING count(*) > 0"""
    for table_name, key in KEYS.items()
)

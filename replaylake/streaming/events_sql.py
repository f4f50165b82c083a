"""DuckDB reference queries for the final state of the event streams."""

from replaylake.game_sql import TRADE_KILL_CONDITION, DS, KILLS, MATCH_ID
from replaylake.plans.ingest.load_sql import (
    KEYS,
    deduplicate_sql,
    is_valid_sql,
    staged_rows_sql,
    stored,
)
from replaylake.plans.ingest.records_sql import LINES

STREAMED_SHOTS = f"""
SELECT {DS} AS ds, {MATCH_ID} AS match_id, map_name, tick, player_steam_id, round_num, weapon,
       file_path, row_num
FROM raw_weapon_fires {deduplicate_sql(KEYS["weapon_fires"])}"""

STREAMED_TABLES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {stored(name)}) AS n_stored,
           count(*) FILTER (NOT {is_valid_sql(name)}) AS n_quarantined
    FROM {staged_rows_sql(name)} HAVING count(*) > 0""" for name in KEYS)

ROUTED_LINES = f"""
SELECT {DS} AS ds, route, count(*) AS n_records, count(DISTINCT file_path) AS n_files
FROM {LINES} GROUP BY ALL"""

TRADE_PAIRS = f"""
SELECT a.file_path, a.row_num AS first_row, b.row_num AS trade_row, a.round_num,
       a.victim_steam_id AS traded_id, b.attacker_steam_id AS trader_id,
       b.seconds - a.seconds AS gap_seconds
FROM {KILLS} a JOIN {KILLS} b ON {TRADE_KILL_CONDITION}"""

PLAYER_TOTALS = f"""
SELECT attacker_steam_id AS steam_id, count(*) AS n_hits,
       coalesce(sum(hp_damage_taken) FILTER (NOT is_friendly_fire), 0)::BIGINT AS enemy_damage,
       coalesce(sum(hp_damage_taken) FILTER (is_friendly_fire), 0)::BIGINT AS team_damage,
       count(*) FILTER (hit_group = 'Head') AS n_head_hits, max({DS}) AS last_ds
FROM (FROM raw_damages QUALIFY row_number() OVER (
    PARTITION BY {MATCH_ID}, split_part(file_path, '/', -1), row_num ORDER BY file_path) = 1)
WHERE attacker_steam_id IS NOT NULL GROUP BY ALL"""

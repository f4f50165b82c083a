"""DuckDB SQL for trade detection, buy classification and frame downsampling."""

from replaylake.game_sql import TRADE_KILL_CONDITION, KILLS, buy_type

TRADE_KILLS = f"""
SELECT b.file_path, b.row_num, a.row_num IS NOT NULL AS is_trade,
       a.victim_steam_id AS player_traded_steam_id, a.victim_name AS player_traded_name,
       a.victim_team AS player_traded_team, a.victim_side AS player_traded_side,
       b.seconds - a.seconds AS gap_seconds
FROM {KILLS} b LEFT JOIN {KILLS} a ON {TRADE_KILL_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY b.file_path, b.row_num ORDER BY a.seconds DESC, a.row_num) = 1"""

CLASSIFY_BUYS = " UNION ".join(f"""
    SELECT file_path, row_num, '{side.upper()}' AS side, round_num, {side}_team AS team,
           {side}_freeze_time_end_eq_val AS eq_val, {side}_round_spend_money AS spend,
           {buy_type(f"{side}_freeze_time_end_eq_val")} AS buy_type,
           {buy_type(f"{opponent}_freeze_time_end_eq_val")} AS opponent_buy_type
    FROM raw_rounds""" for side, opponent in (("ct", "t"), ("t", "ct")))

THIN_PLAYER_FRAMES = """
SELECT file_path, steam_id, tick_bucket, row_num, tick, round_num, side, x, y, z, hp, is_alive,
       count(DISTINCT row_num) OVER bucket AS n_frames
FROM (SELECT *, floor(tick / 64)::INT AS tick_bucket FROM raw_player_frames)
WHERE tick IS NOT NULL AND steam_id IS NOT NULL
WINDOW bucket AS (PARTITION BY file_path, steam_id, tick_bucket)
QUALIFY row_number() OVER (bucket ORDER BY tick, row_num) = 1"""

"""DuckDB SQL for team statistics."""

from replaylake.game_sql import (
    DECIDED_ROUNDS,
    DS,
    FOLDER,
    PLAYED_ROUNDS,
    TEAM_ROUNDS,
    buy_type,
)

MATCH_RESULTS = f"""
WITH maps AS (
    SELECT file_path, team, sum(won) AS won, sum(1 - won) AS lost FROM {TEAM_ROUNDS} GROUP BY ALL),
series AS (
    SELECT {FOLDER} AS match_folder, team, sum(won)::BIGINT AS rounds_won,
           sum(lost)::BIGINT AS rounds_lost, count(*) AS maps_played,
           count(*) FILTER (won > lost) AS maps_won
    FROM maps GROUP BY ALL)
SELECT *, NOT EXISTS (FROM series o WHERE o.match_folder = s.match_folder AND o.team != s.team
                      AND o.maps_won >= s.maps_won) AS is_winner
FROM series s"""

TOP_RANKED_MATCHES = f"""
WITH ranking AS (
    SELECT winning_team AS team, row_number() OVER (ORDER BY count(*) DESC, winning_team) AS place
    FROM {PLAYED_ROUNDS} WHERE winning_team IS NOT NULL GROUP BY winning_team QUALIFY place <= 50)
SELECT file_path, {DS} AS ds, arg_min(team, place) AS best_team, min(place)::INT AS best_rank,
       count(DISTINCT team)::INT AS n_top_teams, count(DISTINCT round_num) AS n_rounds
FROM {PLAYED_ROUNDS} LEFT JOIN ranking ON team IN (ct_team, t_team)
WHERE {DS} BETWEEN '2022-01-08' AND '2022-01-31' GROUP BY file_path HAVING count(team) > 0"""

BUY_MATCHUPS = f"""
WITH buys AS (
    SELECT *, {buy_type("ct_freeze_time_end_eq_val")} AS ct_buy,
           {buy_type("t_freeze_time_end_eq_val")} AS t_buy
    FROM {DECIDED_ROUNDS} WHERE ct_buy IS NOT NULL AND t_buy IS NOT NULL),
sides AS (
    SELECT ct_team AS team, ct_buy AS own_buy, t_buy AS opponent_buy, winning_side = 'CT' AS won
    FROM buys UNION ALL SELECT t_team, t_buy, ct_buy, winning_side = 'T' FROM buys)
SELECT team, own_buy, opponent_buy, count(*) AS n_rounds, count(*) FILTER (won) AS n_won,
       avg(won::INT) AS win_rate, max(overall) AS overall_win_rate
FROM (SELECT *, avg(won::INT) OVER (PARTITION BY own_buy, opponent_buy) AS overall
      FROM sides WHERE team IS NOT NULL)
GROUP BY ALL"""

MAP_SIDE_BALANCE = f"""
SELECT CASE WHEN map_name IS NULL THEN if(week_start IS NULL, 'all', 'week')
            ELSE if(week_start IS NULL, 'map', 'map_week') END AS scope,
       map_name, week_start, count(*) AS n_rounds,
       count(*) FILTER (winning_side = 'CT') AS n_ct_wins, n_ct_wins / n_rounds AS ct_win_rate,
       count(*) FILTER (round_end_reason = 'TargetBombed') AS n_bombed,
       count(*) FILTER (round_end_reason = 'BombDefused') AS n_defused,
       count(*) FILTER (round_end_reason = 'TargetSaved') AS n_timed_out
FROM (SELECT *, date_trunc('week', {DS}::DATE)::DATE AS week_start
      FROM {DECIDED_ROUNDS} WHERE map_name IS NOT NULL)
GROUP BY CUBE (map_name, week_start) HAVING count(*) > 0"""

TEAM_FORM = f"""
WITH days AS (
    SELECT team, {DS}::DATE AS ds, count(*) AS n_rounds, sum(won)::BIGINT AS n_won
    FROM {TEAM_ROUNDS} GROUP BY ALL),
form AS (
    SELECT d.team, d.ds, d.n_rounds, d.n_won,
           (sum(e.n_rounds) FILTER (e.ds > d.ds - 7))::BIGINT AS rounds_7d,
           (sum(e.n_won) FILTER (e.ds > d.ds - 7))::BIGINT AS won_7d,
           won_7d / rounds_7d AS win_rate_7d,
           (d.ds - max(e.ds) FILTER (e.ds < d.ds))::INT AS days_since_last
    FROM days d JOIN days e ON e.team = d.team AND e.ds <= d.ds
    GROUP BY d.team, d.ds, d.n_rounds, d.n_won)
SELECT *, (rank() OVER (PARTITION BY ds ORDER BY win_rate_7d DESC))::INT AS day_rank FROM form"""

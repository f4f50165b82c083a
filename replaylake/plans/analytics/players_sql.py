"""DuckDB reference queries for the player statistics."""

from replaylake.game_sql import (
    TRADE_KILL_CONDITION,
    DAMAGES,
    DECIDED_ROUNDS,
    DS,
    KILLS,
    SHOTS,
)

PLAYER_SCOREBOARD = f"""
WITH every_kill AS (FROM {KILLS}),
hostile AS (FROM every_kill WHERE attacker_side != victim_side),
appearances AS (
    SELECT file_path, unnest([attacker_steam_id, victim_steam_id, assister_steam_id]) AS steam_id
    FROM raw_kills
    UNION SELECT file_path, unnest([attacker_steam_id, victim_steam_id]) FROM raw_damages),
players AS (
    SELECT steam_id, count(round_num) AS rounds_played,
           (SELECT coalesce(sum(hp_damage_taken), 0)::BIGINT FROM {DAMAGES}
            WHERE attacker_steam_id = steam_id AND attacker_side != victim_side) AS damage
    FROM appearances LEFT JOIN (SELECT DISTINCT file_path, round_num FROM raw_rounds)
    USING (file_path) WHERE steam_id IS NOT NULL GROUP BY steam_id),
sprees AS (
    SELECT attacker_steam_id FROM hostile WHERE round_num IS NOT NULL
    GROUP BY attacker_steam_id, file_path, round_num HAVING count(*) >= 3)
SELECT steam_id,
       (SELECT count(*) FROM hostile WHERE attacker_steam_id = steam_id) AS kills,
       (SELECT count(*) FROM every_kill WHERE victim_steam_id = steam_id) AS deaths,
       (SELECT count(*) FROM hostile WHERE assister_steam_id = steam_id) AS assists,
       (SELECT count(*) FROM hostile WHERE attacker_steam_id = steam_id AND is_headshot)
           AS headshots,
       damage, rounds_played, damage / nullif(rounds_played, 0) AS damage_per_round,
       (SELECT count(*) FROM sprees WHERE attacker_steam_id = steam_id) AS multi_kill_rounds
FROM players"""

PLAYER_KAST = f"""
WITH kills AS (
    SELECT *, EXISTS (FROM raw_kills b WHERE {TRADE_KILL_CONDITION}) AS avenged
    FROM raw_kills a WHERE round_num IS NOT NULL),
players AS (
    SELECT DISTINCT file_path,
           unnest([attacker_steam_id, victim_steam_id, assister_steam_id]) AS steam_id
    FROM kills),
played AS (
    SELECT steam_id,
           count(*) FILTER (attacker_steam_id = steam_id AND attacker_side != victim_side) > 0 AS k,
           count(*) FILTER (assister_steam_id = steam_id) > 0 AS a,
           count(*) FILTER (victim_steam_id = steam_id) = 0 AS s,
           count(*) FILTER (victim_steam_id = steam_id AND avenged) > 0 AS t
    FROM players JOIN kills USING (file_path) WHERE steam_id IS NOT NULL
    GROUP BY steam_id, file_path, round_num)
SELECT steam_id, count(*) AS n_rounds, count(*) FILTER (k) AS kill_rounds,
       count(*) FILTER (a) AS assist_rounds, count(*) FILTER (s) AS survived_rounds,
       count(*) FILTER (t) AS traded_rounds, count(*) FILTER (k OR a OR s OR t) AS kast_rounds,
       kast_rounds / n_rounds AS kast_rate
FROM played GROUP BY steam_id"""

OPENING_DUELS = f"""
WITH duels AS (
    SELECT k.*, winning_side FROM raw_kills k JOIN {DECIDED_ROUNDS} USING (file_path, round_num)
    WHERE tick IS NOT NULL AND (attacker_side = 'CT' AND victim_side = 'T'
                                OR attacker_side = 'T' AND victim_side = 'CT')
    QUALIFY row_number() OVER (PARTITION BY file_path, round_num ORDER BY tick, k.row_num) = 1)
SELECT steam_id, side, count(*) FILTER (won) AS duels_won, count(*) FILTER (NOT won) AS duels_lost,
       avg(won::INT) AS duel_win_rate,
       count(*) FILTER (won AND side = winning_side) AS rounds_won_after_win,
       count(*) FILTER (NOT won AND side = winning_side) AS rounds_won_after_loss
FROM (SELECT attacker_steam_id AS steam_id, attacker_side AS side, true AS won, winning_side
      FROM duels UNION ALL SELECT victim_steam_id, victim_side, false, winning_side FROM duels)
WHERE steam_id IS NOT NULL GROUP BY ALL"""

ROSTER_HISTORY = f"""
WITH usage AS (
    SELECT player_steam_id AS steam_id, {DS}::DATE AS ds, player_team AS team, player_name,
           count(*) AS n
    FROM {SHOTS}
    WHERE player_steam_id != '0' AND player_team IS NOT NULL AND player_name IS NOT NULL
    GROUP BY ALL),
days AS (
    FROM usage
    QUALIFY row_number() OVER (PARTITION BY steam_id, ds ORDER BY n DESC, team, player_name) = 1),
versions AS (
    SELECT steam_id, team, player_name, min(ds) AS valid_from, count(*) AS n_days
    FROM (SELECT *, row_number() OVER (PARTITION BY steam_id ORDER BY ds)
                  - row_number() OVER (PARTITION BY steam_id, team, player_name ORDER BY ds) AS run
          FROM days)
    GROUP BY steam_id, team, player_name, run)
SELECT steam_id, (row_number() OVER history)::INT AS version_no, team, player_name, valid_from,
       lead(valid_from) OVER history AS valid_to, n_days
FROM versions WINDOW history AS (PARTITION BY steam_id ORDER BY valid_from)"""

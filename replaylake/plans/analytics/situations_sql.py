"""DuckDB SQL for event timelines and in-round win probabilities."""

from replaylake.game_sql import DECIDED_ROUNDS, KILLS

EVENT_TIMELINE = """
WITH merged(file_path, round_num, row_num, tick, nth, kind, actor_id, target_id, detail) AS (
    SELECT file_path, round_num, row_num, tick, 1, 'weapon_fires', player_steam_id, NULL, weapon
    FROM raw_weapon_fires
    UNION SELECT file_path, round_num, row_num, throw_tick, 2, 'grenades', thrower_steam_id, NULL,
        grenade_type FROM raw_grenades
    UNION SELECT file_path, round_num, row_num, tick, 3, 'flashes', attacker_steam_id,
        player_steam_id, NULL FROM raw_flashes
    UNION SELECT file_path, round_num, row_num, tick, 4, 'damages', attacker_steam_id,
        victim_steam_id, weapon FROM raw_damages
    UNION SELECT file_path, round_num, row_num, tick, 5, 'kills', attacker_steam_id,
        victim_steam_id, weapon FROM raw_kills
    UNION SELECT file_path, round_num, row_num, tick, 6, 'bomb_events', player_steam_id, NULL,
        bomb_action FROM raw_bomb_events)
SELECT file_path, round_num, (row_number() OVER in_order)::INT AS seq, kind, row_num, tick,
       actor_id, target_id, detail,
       try_cast(tick::BIGINT - lag(tick) OVER in_order AS INT) AS ticks_since_previous
FROM merged WHERE round_num IS NOT NULL AND tick IS NOT NULL
WINDOW in_order AS (PARTITION BY file_path, round_num ORDER BY tick, nth, row_num)"""

DEATHS = f"""(
    SELECT *, row_number() OVER in_order AS nth,
           count(*) FILTER (victim_side = 'CT') OVER in_order AS ct_deaths,
           count(*) FILTER (victim_side = 'T') OVER in_order AS t_deaths
    FROM {KILLS} WHERE round_num IS NOT NULL AND tick IS NOT NULL AND victim_side IN ('CT', 'T')
    WINDOW in_order AS (PARTITION BY file_path, round_num ORDER BY tick, row_num))"""

CLUTCH_ROUNDS = f"""
SELECT file_path, round_num, d.victim_side AS side, d.tick AS start_tick,
       (5 - (d.nth - 4))::INT AS n_opponents,
       count(*) FILTER (e.nth > d.nth AND e.victim_side != d.victim_side
                        AND e.attacker_side = d.victim_side) AS n_kills,
       count(*) FILTER (e.victim_side = d.victim_side) < 5 AS survived,
       winning_side = d.victim_side AS won
FROM {DEATHS} d JOIN {DEATHS} e USING (file_path, round_num)
LEFT JOIN {DECIDED_ROUNDS} USING (file_path, round_num)
WHERE if(d.victim_side = 'CT', d.ct_deaths, d.t_deaths) = 4 AND d.nth - 4 < 5 GROUP BY ALL"""

ROUND_STATES = f"""(
    SELECT d.*, greatest(5 - ct_deaths, 0)::INT AS ct_alive,
           greatest(5 - t_deaths, 0)::INT AS t_alive, winning_side, EXISTS (
               FROM raw_bomb_events b WHERE b.file_path = d.file_path AND b.round_num = d.round_num
               AND bomb_action = 'plant' AND b.tick <= d.tick) AS bomb_planted
    FROM {DEATHS} d JOIN {DECIDED_ROUNDS} USING (file_path, round_num))"""

MAN_ADVANTAGE = f"""
SELECT ct_alive, t_alive, bomb_planted, count(*) AS n_states,
       count(*) FILTER (winning_side = 'CT') AS n_ct_wins, n_ct_wins / n_states AS ct_win_rate
FROM {ROUND_STATES} GROUP BY ct_alive, t_alive, bomb_planted"""

KILL_IMPACT = f"""
WITH chances AS (SELECT *, (n_ct_wins + 1) / (n_states + 2) AS p FROM ({MAN_ADVANTAGE})),
swings AS (
    SELECT unnest([attacker_steam_id, victim_steam_id]) AS steam_id, unnest([1, 0]) AS won,
           if(victim_side = 'T', a.p - coalesce(b.p, 0.5), coalesce(b.p, 0.5) - a.p) AS swing
    FROM {ROUND_STATES} s JOIN chances a USING (ct_alive, t_alive, bomb_planted)
    LEFT JOIN chances b ON b.bomb_planted = s.bomb_planted
     AND b.ct_alive = greatest(5 - ct_deaths + (victim_side = 'CT')::INT, 0)
     AND b.t_alive = greatest(5 - t_deaths + (victim_side = 'T')::INT, 0)
    WHERE attacker_side != victim_side)
SELECT steam_id, sum(won)::BIGINT AS n_kills, sum(1 - won)::BIGINT AS n_deaths,
       sum(won * swing) AS rounds_gained, sum((1 - won) * swing) AS rounds_lost
FROM swings WHERE steam_id IS NOT NULL GROUP BY steam_id"""

BOMB_PLANT_OUTCOMES = f"""
WITH plants AS (
    SELECT *, (SELECT count(*) FILTER (victim_side = 'CT') - count(*) FILTER (victim_side = 'T')
               FROM {KILLS} k WHERE k.file_path = b.file_path AND k.round_num = b.round_num
               AND k.tick <= b.tick) AS lead
    FROM raw_bomb_events b WHERE bomb_action = 'plant'
    AND tick IS NOT NULL AND map_name IS NOT NULL AND bomb_site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path, round_num ORDER BY tick, row_num) = 1)
SELECT p.map_name, bomb_site, lead::INT AS t_advantage, count(*) AS n_plants,
       count(*) FILTER (winning_side = 'T') AS n_t_wins,
       count(*) FILTER (round_end_reason = 'BombDefused') AS n_defused,
       count(*) FILTER (round_end_reason = 'TargetBombed') AS n_exploded,
       avg((winning_side = 'T')::INT) AS t_win_rate,
       avg((end_tick::BIGINT - tick) / 64) AS mean_seconds_to_end
FROM plants p JOIN {DECIDED_ROUNDS} USING (file_path, round_num) GROUP BY ALL"""

"""DuckDB SQL for weapon and grenade statistics."""

from replaylake.game_sql import DAMAGES, KILLS, SHOTS

WEAPON_ACCURACY = f"""
WITH shots AS (
    SELECT player_steam_id AS steam_id, s.weapon, player_strafe = 1 AS moving,
           count(d.row_num) > 0 AS hit, count(*) FILTER (hit_group = 'Head') > 0 AS head
    FROM {SHOTS} s LEFT JOIN raw_damages d
      ON d.file_path = s.file_path AND d.tick = s.tick AND d.weapon = s.weapon
     AND attacker_steam_id = player_steam_id AND NOT is_friendly_fire
    WHERE player_steam_id IS NOT NULL AND s.weapon IS NOT NULL AND s.tick IS NOT NULL
    GROUP BY s.file_path, s.row_num, steam_id, s.weapon, moving)
SELECT steam_id, weapon, count(*) AS n_shots, count(*) FILTER (hit) AS n_hits,
       count(*) FILTER (head) AS n_head_hits, avg(hit::INT) AS accuracy,
       count(*) FILTER (moving) AS n_moving_shots, count(*) FILTER (moving AND hit) AS n_moving_hits
FROM shots GROUP BY ALL"""

FLASH_CONVERSIONS = """
WITH blindings AS (
    SELECT *, attacker_side != player_side AS hostile, EXISTS (
        FROM raw_kills k WHERE k.file_path = f.file_path AND victim_steam_id = player_steam_id
        AND k.tick BETWEEN f.tick AND f.tick + 64 * flash_duration) AS died
    FROM (SELECT DISTINCT * FROM raw_flashes) f
    WHERE attacker_steam_id IS NOT NULL AND attacker_side IS NOT NULL AND player_side IS NOT NULL
      AND tick IS NOT NULL AND isfinite(flash_duration) AND flash_duration >= 0)
SELECT attacker_steam_id AS steam_id, count(*) FILTER (hostile) AS n_hostile,
       count(*) FILTER (NOT hostile) AS n_friendly,
       coalesce(sum(flash_duration) FILTER (hostile), 0) AS hostile_seconds,
       count(*) FILTER (hostile AND died) AS n_converted,
       n_converted / nullif(n_hostile, 0) AS conversion_rate
FROM blindings GROUP BY attacker_steam_id"""

GRENADE_DAMAGE = f"""
WITH grenades AS (
    SELECT DISTINCT * FROM raw_grenades WHERE grenade_type IN ('HE Grenade', 'Fire Grenade')),
hits AS (
    SELECT g.file_path, g.row_num, d.tick, victim_steam_id, hp_damage_taken, is_friendly_fire
    FROM {DAMAGES} d JOIN grenades g
      ON g.file_path = d.file_path AND g.round_num = d.round_num AND weapon = grenade_type
     AND attacker_steam_id = thrower_steam_id AND tick >= throw_tick
     AND (destroy_tick IS NULL OR tick <= destroy_tick)
    QUALIFY row_number() OVER (
        PARTITION BY d.file_path, d.row_num ORDER BY throw_tick DESC, g.row_num DESC) = 1)
SELECT file_path, row_num, thrower_steam_id, grenade_type, count(tick) AS n_hits,
       count(DISTINCT victim_steam_id) AS n_victims,
       coalesce(sum(hp_damage_taken) FILTER (is_friendly_fire IS NOT TRUE), 0)::BIGINT
           AS enemy_damage,
       coalesce(sum(hp_damage_taken) FILTER (is_friendly_fire), 0)::BIGINT AS team_damage
FROM grenades LEFT JOIN hits USING (file_path, row_num) GROUP BY ALL"""

FIRING_BURSTS = f"""
WITH shots AS (
    SELECT file_path, player_steam_id AS steam_id, weapon, tick,
           tick::BIGINT - lag(tick) OVER (
               PARTITION BY file_path, player_steam_id, weapon ORDER BY tick) AS pause
    FROM {SHOTS} WHERE player_steam_id IS NOT NULL AND weapon IS NOT NULL AND tick IS NOT NULL),
bursts AS (
    SELECT file_path, steam_id, weapon, min(tick) AS first_tick, max(tick) AS last_tick,
           count(*) AS n_shots
    FROM (SELECT *, count(*) FILTER (pause > 16) OVER (
              PARTITION BY file_path, steam_id, weapon ORDER BY tick) AS burst FROM shots)
    GROUP BY file_path, steam_id, weapon, burst)
SELECT *, (SELECT count(*) FROM {KILLS} k WHERE k.file_path = b.file_path AND k.weapon = b.weapon
           AND attacker_steam_id = steam_id AND tick BETWEEN first_tick AND last_tick) AS n_kills,
       CASE WHEN n_shots = 1 THEN 'tap' WHEN n_shots <= 4 THEN 'burst' ELSE 'spray' END AS style
FROM bursts b"""

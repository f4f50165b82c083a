"""DuckDB reference queries for the position statistics."""

from replaylake.game_sql import KILLS

_PLAYER_ROUND_KEY = "file_path, round_num, steam_id"


def _alive_frames_sql(condition: str) -> str:
    return f"""(
        FROM raw_player_frames WHERE is_alive AND {condition}
        AND round_num IS NOT NULL AND steam_id IS NOT NULL AND tick IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {_PLAYER_ROUND_KEY}, tick ORDER BY row_num) = 1)"""


def visits_sql(visit_columns: str, condition: str = "true") -> str:
    """Return a subquery that groups a player's consecutive frames with equal ``visit_columns``.

    Frames without a place name are ignored.
    """
    frames_sql = _alive_frames_sql(f"last_place_name != '' AND {condition}")
    return f"""(
        SELECT {_PLAYER_ROUND_KEY}, {visit_columns}, min(tick) AS first_tick, max(tick) AS last_tick,
               count(*) AS n_frames
        FROM (SELECT *, row_number() OVER (PARTITION BY {_PLAYER_ROUND_KEY} ORDER BY tick)
                      - row_number() OVER (PARTITION BY {_PLAYER_ROUND_KEY}, {visit_columns} ORDER BY tick)
                        AS run
              FROM {frames_sql})
        GROUP BY {_PLAYER_ROUND_KEY}, {visit_columns}, run)"""


PLACE_VISITS = f"""
SELECT {_PLAYER_ROUND_KEY}, (row_number() OVER route)::INT AS visit_no, last_place_name AS place_name,
       first_tick, last_tick, n_frames, lead(last_place_name) OVER route AS next_place
FROM {visits_sql("last_place_name")}
WINDOW route AS (PARTITION BY {_PLAYER_ROUND_KEY} ORDER BY first_tick)"""

PLAYER_MOVEMENT = f"""
WITH steps AS (
    SELECT {_PLAYER_ROUND_KEY}, (tick::BIGINT - lag(tick) OVER way) / 64 AS t,
           sqrt((x - lag(x) OVER way) ** 2 + (y - lag(y) OVER way) ** 2
                + (z - lag(z) OVER way) ** 2) AS length
    FROM {_alive_frames_sql("isfinite(x) AND isfinite(y) AND isfinite(z)")}
    WINDOW way AS (PARTITION BY {_PLAYER_ROUND_KEY} ORDER BY tick))
SELECT {_PLAYER_ROUND_KEY}, count(*) AS n_frames, count(*) FILTER (t <= 1) AS n_steps,
       coalesce(sum(length) FILTER (t <= 1), 0) AS path_length,
       coalesce(sum(t) FILTER (t <= 1), 0) AS tracked_seconds,
       path_length / nullif(tracked_seconds, 0) AS mean_speed,
       max(length / t) FILTER (t <= 1) AS top_speed
FROM steps GROUP BY {_PLAYER_ROUND_KEY}"""

TEAM_SPACING = """
WITH players AS (
    FROM raw_player_frames WHERE is_alive AND tick IS NOT NULL AND steam_id IS NOT NULL
    AND team IS NOT NULL AND side IS NOT NULL AND map_name IS NOT NULL
    AND isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY file_path, tick, steam_id ORDER BY row_num) = 1),
spacings AS (
    SELECT team, a.map_name, side, min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS spacing
    FROM players a JOIN players b USING (file_path, tick, team, side)
    WHERE a.steam_id != b.steam_id GROUP BY file_path, tick, a.steam_id, team, a.map_name, side)
SELECT team, map_name, side, count(*) AS n_positions, avg(spacing) AS mean_spacing,
       median(spacing) AS median_spacing, avg((spacing > 800)::INT) AS isolated_share
FROM spacings GROUP BY ALL"""

SPOTTING_PAIRS = """
WITH seen AS (
    SELECT file_path, round_num, spotter_id, steam_id AS spotted_id,
           count(DISTINCT tick) AS n, min(tick) AS earliest
    FROM (SELECT *, unnest(regexp_extract_all(spotters, '[0-9]+')) AS spotter_id
          FROM raw_player_frames WHERE round_num IS NOT NULL AND tick IS NOT NULL)
    WHERE spotter_id != steam_id GROUP BY ALL)
SELECT a.spotter_id, a.spotted_id, sum(a.n)::BIGINT AS n_sightings, count(*) AS n_rounds,
       count(*) FILTER (b.earliest IS NULL OR a.earliest < b.earliest) AS n_rounds_first
FROM seen a LEFT JOIN seen b ON a.file_path = b.file_path AND a.round_num = b.round_num
 AND a.spotter_id = b.spotted_id AND a.spotted_id = b.spotter_id
GROUP BY ALL"""


def _last_frames_sql(role: str) -> str:
    return f"""(
        SELECT k.file_path, k.row_num, f.tick AS {role}_frame_tick, hp AS {role}_hp,
               last_place_name AS {role}_place, equipment_value AS {role}_equipment,
               active_weapon AS {role}_weapon
        FROM raw_kills k JOIN raw_player_frames f
          ON f.file_path = k.file_path AND f.round_num = k.round_num
         AND steam_id = {role}_steam_id AND f.tick < k.tick AND f.tick >= k.tick::BIGINT - 128
        QUALIFY row_number() OVER (
            PARTITION BY k.file_path, k.row_num ORDER BY f.tick DESC, f.row_num DESC) = 1)"""


KILL_CONTEXT = f"""
SELECT * EXCLUDE (attacker_weapon) FROM (SELECT DISTINCT file_path, row_num, tick FROM raw_kills)
LEFT JOIN {_last_frames_sql("victim")} USING (file_path, row_num)
LEFT JOIN {_last_frames_sql("attacker")} USING (file_path, row_num)"""

KILL_HEATMAP = f"""
WITH ends AS (
    SELECT map_name, weapon, unnest([true, false]) AS is_kill,
           unnest([attacker_side, victim_side]) AS side,
           unnest([attacker_x, victim_x]) AS x, unnest([attacker_y, victim_y]) AS y
    FROM {KILLS} WHERE map_name IS NOT NULL AND attacker_side != victim_side),
cells AS (
    SELECT map_name, side, floor(x / 256)::BIGINT AS cell_x, floor(y / 256)::BIGINT AS cell_y,
           is_kill, weapon, count(*) AS n
    FROM ends WHERE isfinite(x) AND isfinite(y) GROUP BY ALL)
SELECT map_name, side, cell_x, cell_y, sum(if(is_kill, n, 0))::BIGINT AS n_kills,
       sum(if(is_kill, 0, n))::BIGINT AS n_deaths, sum(if(is_kill, n, 0)) / sum(n) AS kill_share,
       first(weapon ORDER BY n DESC, weapon) FILTER (is_kill AND weapon IS NOT NULL) AS top_weapon
FROM cells GROUP BY ALL"""

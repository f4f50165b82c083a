"""DuckDB SQL for connected components of teams and weighted edges between places."""

from replaylake.plans.analytics.positions_sql import visits_sql

ROSTER_GROUPS = """
WITH RECURSIVE members AS (
    FROM (SELECT attacker_team AS team, attacker_steam_id AS player FROM raw_kills
          UNION SELECT victim_team, victim_steam_id FROM raw_kills)
    WHERE team != '' AND player != '0'),
links AS (SELECT DISTINCT a.team, b.team AS other FROM members a JOIN members b USING (player)),
reach AS (
    FROM links UNION SELECT r.team, l.other FROM reach r JOIN links l ON l.team = r.other)
SELECT r.team, min(other) AS group_name, count(DISTINCT other) AS n_teams,
       count(DISTINCT player) AS n_players,
       (SELECT count(*) - 1 FROM links l WHERE l.team = r.team) AS n_links
FROM reach r JOIN members m ON m.team = r.other GROUP BY r.team"""

PLACE_LINKS = f"""
SELECT map_name, last_place_name AS from_place, to_place,
       list_sort(list(ticks))[(count(*) + 1) // 2] AS ticks
FROM (SELECT *, lead(last_place_name) OVER route AS to_place, lead(map_name) OVER route AS to_map,
             lead(first_tick) OVER route - first_tick::BIGINT AS ticks
      FROM {visits_sql("map_name, last_place_name", "map_name IS NOT NULL")}
      WINDOW route AS (PARTITION BY file_path, round_num, steam_id ORDER BY first_tick))
WHERE to_map = map_name GROUP BY map_name, from_place, to_place HAVING count(*) >= 3"""

"""DuckDB SQL for the event table loads."""

from replaylake.game_sql import ARCHIVES, DS, FOLDER, MATCH_ID, buy_type
from replaylake.plans.ingest.derive_sql import TRADE_KILLS
from replaylake.schemas import EVENT_TABLES

KEYS = {
    "bomb_events": "match_id, tick, map_name",
    "damages": "match_id, tick, map_name",
    "flashes": "match_id, tick, map_name",
    "grenades": "match_id, throw_tick, map_name",
    "kills": "match_id, tick, map_name",
    "player_frames": "match_id, tick, map_name",
    "rounds": "match_id, start_tick",
    "weapon_fires": "match_id, tick, player_steam_id, map_name",
}


def has_null_sql(columns: str) -> str:
    """Build a predicate that is true if any of the comma-separated ``columns`` is null."""
    return (
        "(" + " OR ".join(f"{column} IS NULL" for column in columns.split(", ")) + ")"
    )


def is_valid_sql(table_name: str) -> str:
    """Build a predicate that rejects parsed rows with null booleans or strings over 255 chars."""
    checks_by_type = {
        "boolean": "{} IS NOT NULL",
        "string": "coalesce(length({}), 0) <= 255",
    }
    (columns,) = (table.parsed for table in EVENT_TABLES if table.name == table_name)
    predicates = (
        checks_by_type.get(c.dataType.typeName(), "").format(c.name) for c in columns
    )
    return "(" + " AND ".join(filter(None, predicates)) + ")"


def staged_rows_sql(table_name: str, archives: str = ARCHIVES) -> str:
    """Build a subquery for rows of recordings in the ``archives`` folders, with lineage columns."""
    return f"""(
        SELECT {DS} AS ds, {MATCH_ID} AS match_id, * FROM raw_{table_name}
        WHERE ends_with(file_path, '.dem') AND {FOLDER} IN (SELECT folder FROM {archives}))"""


def deduplicate_sql(key: str, order_by: str = "file_path, row_num") -> str:
    """Build a QUALIFY clause keeping the first row per key and all rows with a null key column."""
    return f"QUALIFY {has_null_sql(key)} OR row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def stored(table_name: str, archives: str = ARCHIVES) -> str:
    """Build a subquery for the rows that a load would insert into an empty table."""
    return f"(FROM {staged_rows_sql(table_name, archives)} WHERE {is_valid_sql(table_name)} {deduplicate_sql(KEYS[table_name])})"


LOAD_BOMB_EVENTS = f"SELECT * EXCLUDE (file_path, row_num) FROM {stored('bomb_events')}"
LOAD_GRENADES = f"SELECT * EXCLUDE (file_path, row_num) FROM {stored('grenades')}"
LOAD_PLAYER_FRAMES = (
    f"SELECT * EXCLUDE (file_path, row_num) FROM {stored('player_frames')}"
)
LOAD_WEAPON_FIRES = (
    f"SELECT * EXCLUDE (file_path, row_num) FROM {stored('weapon_fires')}"
)
LOAD_FLASHES = (
    f"SELECT * EXCLUDE (file_path, row_num, parser_match_id) FROM {stored('flashes')}"
)

LOAD_DAMAGES = f"""
SELECT * EXCLUDE (file_path, row_num) REPLACE (
    CASE WHEN zoom_level IS NULL OR isnan(zoom_level) THEN 0
         ELSE try_cast(trunc(zoom_level) AS INT) END AS zoom_level)
FROM {stored("damages")}"""

LOAD_KILLS = f"""
SELECT * EXCLUDE (file_path, row_num, gap_seconds)
FROM {stored("kills")} JOIN ({TRADE_KILLS}) USING (file_path, row_num)"""

LOAD_ROUNDS = f"""
SELECT * EXCLUDE (file_path, row_num),
       {buy_type("ct_freeze_time_end_eq_val")} AS ct_buy_type,
       {buy_type("t_freeze_time_end_eq_val")} AS t_buy_type
FROM {stored("rounds")}"""

LOAD_PLAYER_FRAMES_WIDE = f"""
SELECT * EXCLUDE (file_path, row_num) FROM (
    FROM {staged_rows_sql("player_frames")}
    WHERE {is_valid_sql("player_frames")} AND NOT {has_null_sql("tick, map_name, steam_id")}
    {deduplicate_sql("file_path, steam_id, floor(tick / 64)", "tick, row_num")})
{deduplicate_sql("match_id, map_name, tick, steam_id")}"""

LOAD_RECORDINGS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, ds, n_offered, n_quarantined,
           n_offered - n_quarantined - coalesce(n, 0) AS n_ignored, coalesce(n, 0) AS n_stored
    FROM (SELECT ds, count(*) AS n_offered, count(*) FILTER (NOT {is_valid_sql(name)}) AS n_quarantined
          FROM {staged_rows_sql(name)} GROUP BY ds)
    LEFT JOIN (SELECT ds, count(*) AS n FROM {stored(name)} GROUP BY ds) USING (ds)"""
    for name in KEYS
)

_SIDE_AGGREGATES = ", ".join(f"""
    min(team_name) FILTER (side = '{side}') AS {prefix}_team_name,
    coalesce(sum(equipment_value) FILTER (side = '{side}' AND is_alive), 0)::INT AS {prefix}_eq_val,
    (count(*) FILTER (side = '{side}' AND is_alive))::INT AS {prefix}_alive_players,
    coalesce(sum(total_utility) FILTER (side = '{side}' AND is_alive), 0)::INT AS {prefix}_utility
    """ for side, prefix in (("CT", "ct"), ("T", "t")))

BUILD_TEAM_FRAMES = f"""
WITH players AS (
    FROM raw_player_frames
    WHERE NOT {has_null_sql("round_num, tick, steam_id")} AND side IN ('CT', 'T')
    {deduplicate_sql("file_path, round_num, tick, steam_id")}),
frames AS (
    SELECT file_path, {MATCH_ID} AS match_id, round_num, tick, {DS} AS ds,
           min(seconds) FILTER (NOT isnan(seconds)) AS seconds, {_SIDE_AGGREGATES}
    FROM players GROUP BY file_path, round_num, tick)
SELECT * EXCLUDE (file_path) FROM frames
{deduplicate_sql("match_id, round_num, tick", "file_path")}"""

"""DuckDB fragments shared by the ``*_sql`` modules, which define expected job results for tests.

These reference queries favour readability over scalability and share no code with the jobs.
"""

DS = "split_part(file_path, '/', 3)"
MATCH_ID = "split_part(file_path, '/', -2)"
FOLDER = "regexp_replace(file_path, '/[^/]*$', '')"

PLAYED_ROUNDS = """(
    SELECT * FROM raw_rounds WHERE round_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path, round_num ORDER BY row_num DESC) = 1)"""
DECIDED_ROUNDS = f"(SELECT * FROM {PLAYED_ROUNDS} WHERE winning_side IN ('CT', 'T'))"
TEAM_ROUNDS = f"""(
    SELECT file_path, unnest([winning_team, losing_team]) AS team, unnest([1, 0]) AS won
    FROM {PLAYED_ROUNDS} WHERE winning_team != losing_team)"""

KILLS = "(SELECT DISTINCT * FROM raw_kills)"
DAMAGES = "(SELECT DISTINCT * FROM raw_damages)"
SHOTS = "(SELECT DISTINCT * FROM raw_weapon_fires)"

# Self-join condition that matches when kill b trades kill a.
TRADE_KILL_CONDITION = """
    a.file_path = b.file_path AND a.round_num = b.round_num
    AND a.attacker_steam_id = b.victim_steam_id AND a.victim_side = b.attacker_side
    AND b.seconds - a.seconds > 0 AND b.seconds - a.seconds <= 3"""

ARCHIVES = r"""(
    SELECT *, replace(file_path, '.rar', '') AS folder FROM landed_files
    WHERE regexp_full_match(file_path, '/landing/[^/]+/[^/]*\.rar'))"""


def buy_type(value: str) -> str:
    """Build a CASE expression that maps an equipment ``value`` to its buy type."""
    return f"""CASE WHEN {value} >= 20000 THEN 'full_buy' WHEN {value} >= 10000 THEN 'semi_buy'
                    WHEN {value} >= 5000 THEN 'semi_eco' WHEN {value} < 5000 THEN 'eco' END"""

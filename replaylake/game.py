"""Game constants and event transformations shared across jobs."""

from pyspark.sql import DataFrame

from replaylake.functions.sql import all_not_null
from replaylake.operators.keyed import ROW_ID, first_per_key
from replaylake.operators.ordered import deduplicate_with_running_values

TICKS_PER_SECOND = 64
TEAM_SIZE = 5
BOT_ID = "0"
TRADE_SECONDS = 3
GRID_CELL = 256

ROUND_KEY = ["file_path", "round_num"]

# Order-dependent operations partition a recording into blocks of this many ticks for parallelism.
BLOCK_TICKS = 2048
TICK_BLOCK = f"floor(tick / {BLOCK_TICKS})"

# Evaluates to null, and so never matches, when either side is null.
IS_ENEMY = "attacker_side != victim_side"


def is_valid_side(column: str) -> str:
    """Check whether ``column`` is CT (defenders) or T (attackers)."""
    return f"{column} IN ('CT', 'T')"


def grid_cell(coordinate: str) -> str:
    """Return the map grid cell index along one axis."""
    return f"floor({coordinate} / {GRID_CELL})"


def get_played_rounds(rounds: DataFrame) -> DataFrame:
    """Deduplicate rounds per recording, keeping the last row: the one played after any restart."""
    return first_per_key(
        rounds.filter(all_not_null("round_num")), ROUND_KEY, ["row_num DESC"]
    )


def get_decided_rounds(rounds: DataFrame) -> DataFrame:
    """Return played rounds that have a valid winning side."""
    return get_played_rounds(rounds).filter(is_valid_side("winning_side"))


def get_contested_rounds(rounds: DataFrame) -> DataFrame:
    """Return played rounds whose winning and losing teams are non-null and different."""
    return get_played_rounds(rounds).filter("winning_team != losing_team")


def get_running_death_counts(
    kills: DataFrame, *columns: str, rounds: DataFrame | None = None
) -> DataFrame:
    """Return each death with the round's inclusive running totals ``ct_deaths`` and ``t_deaths``.

    If ``rounds`` is given, it must have one row per round. Only deaths in those rounds are
    returned, joined with the round's columns.
    """
    deaths = kills.filter(
        f"{all_not_null('round_num', 'tick')} AND {is_valid_side('victim_side')}"
    )
    return deduplicate_with_running_values(
        deaths.select(*ROW_ID, "round_num", "tick", "victim_side", *columns),
        group=ROUND_KEY,
        order=["tick", "row_num"],
        block=TICK_BLOCK,
        totals={
            "ct_deaths": "int(victim_side = 'CT')",
            "t_deaths": "int(victim_side = 'T')",
        },
        per_group=rounds,
    )

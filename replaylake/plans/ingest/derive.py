"""Data derived from the parser output: trades, buy types, downsampled frames and team frames."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.sql import band_label, aliased_columns, all_not_null
from replaylake.game import ROUND_KEY, TRADE_SECONDS, is_valid_side
from replaylake.operators.joins import broadcast_if_small
from replaylake.operators.keyed import (
    ROW_ID,
    count_distinct_rows,
    deduplicate_rows,
    first_per_key,
    partition_once,
)
from replaylake.operators.temporal import asof_join
from replaylake.plans.ingest.recordings import stamp
from replaylake.sources.inputs import read_input

PARSE_RATE = 64

Bands = Sequence[tuple[float, str]]

# (upper bound, buy type) pairs for a side's equipment value at the end of the freeze time.
BUY_BANDS: Bands = (
    (5000, "eco"),
    (10000, "semi_eco"),
    (20000, "semi_buy"),
    (math.inf, "full_buy"),
)

_TRADED_COLUMN_MAP = {
    f"player_traded_{suffix}": f"victim_{suffix}"
    for suffix in ("steam_id", "name", "team", "side")
}
TRADE_INPUT_COLUMNS = [
    "round_num",
    "seconds",
    "attacker_steam_id",
    "attacker_side",
    *_TRADED_COLUMN_MAP.values(),
]
_FRAME_BUCKET_KEY = ["file_path", "steam_id", "tick_bucket"]


def detect_trades(kills: DataFrame, window_seconds: float = TRADE_SECONDS) -> DataFrame:
    """Return ``is_trade``, the traded player and ``gap_seconds`` for each distinct kill.

    A kill is a trade if its victim killed someone on the attacker's side at most ``window_seconds``
    earlier in the round. If several kills match, the latest is used, with ties broken by row order.
    """
    distinct_kills = deduplicate_rows(kills, *TRADE_INPUT_COLUMNS)
    prior_kills = distinct_kills.select(
        *ROUND_KEY,
        *aliased_columns(
            victim_steam_id="attacker_steam_id", attacker_side="victim_side"
        ),
        "seconds",
        "row_num",
        *aliased_columns(**_TRADED_COLUMN_MAP),
    )
    join_keys = [*ROUND_KEY, "victim_steam_id", "attacker_side"]
    return asof_join(
        distinct_kills, prior_kills, join_keys, "seconds", window_seconds
    ).selectExpr(
        *ROW_ID,
        "matched IS NOT NULL AS is_trade",
        *(f"matched.{column}" for column in _TRADED_COLUMN_MAP),
        "seconds - matched.seconds AS gap_seconds",
    )


def with_trades(
    kills: DataFrame,
    window_seconds: float = TRADE_SECONDS,
    known_kills: DataFrame | None = None,
) -> DataFrame:
    """Add the trade columns from :func:`detect_trades` to all ``kills``, including duplicates.

    Rows with a non-null ``is_trade`` keep their existing values. If given, trades are detected in
    ``known_kills``, which must include ``kills`` and needs only the :data:`TRADE_INPUT_COLUMNS`.
    """
    trades = detect_trades(
        kills if known_kills is None else known_kills, window_seconds
    ).filter("is_trade")
    trade_lookup = trades.selectExpr(
        *ROW_ID, f"struct({', '.join(_TRADED_COLUMN_MAP)}) AS _trade"
    )
    trade_exprs = {
        "is_trade": "_trade IS NOT NULL",
        **{name: f"_trade.{name}" for name in _TRADED_COLUMN_MAP},
    }
    if "is_trade" in kills.columns:
        trade_exprs = {
            name: f"nvl2(is_trade, {name}, {expr})"
            for name, expr in trade_exprs.items()
        }
    joined = kills.join(broadcast_if_small(trade_lookup), ROW_ID, "left")
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in trade_exprs.items()}
    ).drop("_trade")


def with_buy_types(rounds: DataFrame, bands: Bands = BUY_BANDS) -> DataFrame:
    """Fill in missing ``ct_buy_type`` and ``t_buy_type``; an unknown equipment value gives null."""
    buy_type_columns = {}
    for side in ("ct", "t"):
        name = f"{side}_buy_type"
        band_expr = band_label(f"{side}_freeze_time_end_eq_val", bands)
        buy_type_columns[name] = F.expr(
            f"coalesce({name}, {band_expr})" if name in rounds.columns else band_expr
        )
    return rounds.withColumns(buy_type_columns)


def with_integer_zoom_level(damages: DataFrame) -> DataFrame:
    """Cast ``zoom_level`` to an integer, treating null and NaN as 0 (not zoomed in)."""
    zoom_expr = "try_cast(coalesce(nanvl(zoom_level, 0), 0) AS INT)"
    return damages.withColumn("zoom_level", F.expr(zoom_expr))


def explode_buys_by_side(rounds: DataFrame, bands: Bands = BUY_BANDS) -> DataFrame:
    """Explode each round into one row per side, with its team, buy and opponent's buy type."""
    side_structs = ", ".join(
        f"""struct('{side.upper()}' AS side, {side}_team AS team,
                   {side}_freeze_time_end_eq_val AS eq_val, {side}_round_spend_money AS spend,
                   {side}_buy_type AS buy_type, {opponent}_buy_type AS opponent_buy_type)"""
        for side, opponent in (("ct", "t"), ("t", "ct"))
    )
    return with_buy_types(rounds, bands).selectExpr(
        "*", f"inline(array({side_structs}))"
    )


def downsample_frames(
    frames: DataFrame,
    rate: int = PARSE_RATE,
    exempt: str = "false",
    *,
    shuffle_first: bool = False,
) -> DataFrame:
    """Keep the earliest frame per recording, player and bucket of ``rate`` ticks.

    Frames with a null tick or player cannot be bucketed and are all kept, as are ``exempt`` frames.
    See :func:`first_per_key` for ``shuffle_first``.
    """
    passthrough = f"NOT {all_not_null('tick', 'steam_id')} OR ({exempt})"
    bucketed = _with_tick_bucket(frames, rate)
    order_by = ["tick", "row_num"]
    return first_per_key(
        bucketed, _FRAME_BUCKET_KEY, order_by, passthrough, shuffle_first=shuffle_first
    )


def downsample_and_count_frames(
    frames: DataFrame, *columns: str, rate: int = PARSE_RATE
) -> DataFrame:
    """Downsample like :func:`downsample_frames`; return ``columns`` and ``n_frames`` per bucket."""
    projected = frames.filter(all_not_null("tick", "steam_id")).select(
        *ROW_ID, "steam_id", "tick", *columns
    )
    output_columns = ["row_num", "tick", *columns]
    earliest_frame = f"min(struct(tick, row_num, {', '.join(columns)}))"
    return (
        count_distinct_rows(
            _with_tick_bucket(projected, rate),
            ["steam_id", "tick_bucket"],
            frame=earliest_frame,
        )
        .groupBy(*_FRAME_BUCKET_KEY)
        .agg(*aliased_columns(frame="min(frame)", n_frames="sum(n_rows)"))
        .selectExpr(
            *_FRAME_BUCKET_KEY,
            *(f"frame.{column}" for column in output_columns),
            "n_frames",
        )
    )


def _with_tick_bucket(frames: DataFrame, rate: int) -> DataFrame:
    if rate < 1:
        raise ValueError(f"The rate must be at least one tick, got {rate}")
    return frames.selectExpr("*", f"int(floor(tick / {rate})) AS tick_bucket")


def aggregate_team_frames(player_frames: DataFrame) -> DataFrame:
    """Aggregate each side's alive players at every captured tick of a recording."""
    frame_key = [*ROUND_KEY, "tick"]
    valid_frames = player_frames.filter(
        all_not_null("round_num", "tick", "steam_id")
    ).filter(is_valid_side("side"))
    agg_exprs = {"seconds": "nanvl(min(seconds), NULL)"}
    for prefix in ("ct", "t"):
        side_condition = f"side = '{prefix.upper()}'"
        alive_filter = f"FILTER (WHERE {side_condition} AND is_alive)"
        agg_exprs |= {
            f"{prefix}_team_name": f"min(team_name) FILTER (WHERE {side_condition})",
            f"{prefix}_eq_val": f"try_cast(coalesce(sum(equipment_value) {alive_filter}, 0) AS INT)",
            f"{prefix}_alive_players": f"int(count(*) {alive_filter})",
            f"{prefix}_utility": f"try_cast(coalesce(sum(total_utility) {alive_filter}, 0) AS INT)",
        }
    players = first_per_key(
        partition_once(valid_frames, ROUND_KEY), [*frame_key, "steam_id"], ["row_num"]
    )
    return stamp(players.groupBy(*frame_key).agg(*aliased_columns(**agg_exprs)))


def trade_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag kills that trade a teammate within three seconds, and identify the traded player."""
    return detect_trades(read_input(spark, data_dir, "raw_kills"))


def classify_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each side's buy in every round by its equipment value."""
    buys = explode_buys_by_side(read_input(spark, data_dir, "raw_rounds"))
    return deduplicate_rows(
        buys,
        "side",
        "round_num",
        "team",
        "eq_val",
        "spend",
        "buy_type",
        "opponent_buy_type",
    )


def thin_player_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample player positions to one per player per second."""
    frames = read_input(spark, data_dir, "raw_player_frames")
    return downsample_and_count_frames(
        frames, "round_num", "side", "x", "y", "z", "hp", "is_alive"
    )

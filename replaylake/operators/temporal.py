"""Temporal joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from replaylake.functions.sql import all_finite, aliased_columns, over, all_not_null
from replaylake.game import BLOCK_TICKS
from replaylake.operators.joins import hint_shuffle_join
from replaylake.operators.ordered import PRECEDING_FRAME, with_lookback_values

_TICK_BITS = 32


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_column: str,
    tolerance: float,
    *,
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Match each left row to the closest earlier right row with the same key, within ``tolerance``.

    Adds ``matched``, a struct of ``time_column`` and the other non-key columns of ``right``, or
    null if there is no match. Ties on time are broken by those columns in ascending order.
    ``forward`` searches later rows instead, and ``inclusive`` allows exact time matches. Null keys
    and non-finite times never match.

    Both sides are unioned and sorted within time blocks, so the cost stays linear regardless of
    key skew. Deduplicate the inputs first, as duplicate rows fall into the same block.
    """
    payload = ", ".join(
        [
            time_column,
            *(column for column in right.columns if column not in [*on, time_column]),
        ]
    )
    candidate_expr = f"if({all_not_null(*on)}, struct({payload}), NULL) AS _offer"
    position_expr = f"if({all_finite(time_column)}, {'-' if forward else ''}double({time_column}), NULL) AS _position"
    timeline = left.selectExpr("*", position_expr, "true AS _is_left").unionByName(
        right.selectExpr(*on, position_expr, candidate_expr, "false AS _is_left"),
        allowMissingColumns=True,
    )
    order_by = [
        "_position",
        "_is_left" if inclusive else "_is_left DESC",
        "_offer DESC",
    ]
    matched = with_lookback_values(
        timeline, on, order_by, tolerance, {"matched": "_offer"}
    )
    return matched.filter("_is_left").select(*left.columns, "matched")


def with_next_tick(df: DataFrame, events: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``next_tick``, the earliest event ``tick`` with the same key at or after each row's tick.

    The lookahead is unbounded. Rows and events are partitioned into short tick blocks, and the
    first event after each block is looked up from a per-block aggregate. Nulls never match.
    """
    event_ticks = events.filter(all_not_null(*on, "tick")).selectExpr(
        *on, "tick", "tick AS _event"
    )
    timeline = df.unionByName(event_ticks, allowMissingColumns=True)
    timeline = timeline.selectExpr("*", f"floor(tick / {BLOCK_TICKS}) AS _block")
    block_key = [*on, "_block"]
    next_tick_after_block = (
        timeline.groupBy(*block_key)
        .agg(*aliased_columns(_first="min(_event)"))
        .selectExpr(
            *block_key,
            f"min(_first) {over(on, ['_block DESC'], PRECEDING_FRAME)} AS _beyond",
        )
    )
    next_in_block_expr = f"min(_event) {over(block_key, ['tick DESC'])}"
    return (
        timeline.join(hint_shuffle_join(next_tick_after_block), block_key, "left")
        .selectExpr("*", f"coalesce({next_in_block_expr}, _beyond) AS next_tick")
        .filter("_event IS NULL")
        .select(*df.columns, "next_tick")
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    rank: str,
) -> DataFrame:
    """Find the highest-ranked interval containing each distinct key and ``tick`` in ``points``.

    Returns ``on``, ``tick`` and ``best``, the maximum ``rank`` among intervals with the same key
    and ``start <= tick <= end``. A null ``end`` means open-ended. Unmatched points are dropped.

    Each interval is decomposed into aligned power-of-two (dyadic) segments, at most two per level,
    and only the maximum rank is kept per segment. A point falls into one segment per level, so the
    lookup is an equi-join with bounded fan-out, regardless of how the intervals overlap.
    """
    offset = 2 ** (_TICK_BITS - 1)
    ranges = intervals.filter(all_not_null(*on, start)).selectExpr(
        *on,
        f"{rank} AS best",
        f"bigint({start}) + {offset} AS _from",
        f"coalesce(bigint({end}) + 1, {offset}) + {offset} AS _until",
    )
    segments = (
        ranges.filter("_from < _until")
        .selectExpr(
            "*", "explode(sequence(0, length(bin(_until - _from)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(_from + shiftleft(1L, _level) - 1, _level) AS _first",
            "shiftright(_until, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            *on,
            "best",
            "_level",
            "explode(array(if(_first % 2 = 1, _first, NULL), if(_last % 2 = 0, _last, NULL)))"
            " AS _piece",
        )
        .filter(all_not_null("_piece"))
        .groupBy(*on, "_level", "_piece")
        .agg(*aliased_columns(best="max(best)"))
    )
    max_lengths = (
        ranges.groupBy(*on)
        .agg(*aliased_columns(_length="max(_until - _from)"))
        .filter("_length > 0")
    )
    probes = (
        points.select(*on, "tick")
        .distinct()
        .join(hint_shuffle_join(max_lengths), list(on))
        .selectExpr(
            *on, "tick", "explode(sequence(0, length(bin(_length)) - 1)) AS _level"
        )
        .selectExpr("*", f"shiftright(bigint(tick) + {offset}, _level) AS _piece")
    )
    matched = probes.join(hint_shuffle_join(segments), [*on, "_level", "_piece"])
    return matched.groupBy(*on, "tick").agg(*aliased_columns(best="max(best)"))

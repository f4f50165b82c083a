"""General helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Turn ``name="expression"`` pairs into aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]


def sum_columns(*columns: str, **expressions: str) -> list[Column]:
    """Build sums for ``agg``, aliased by column or keyword. Empty or all-null input sums to 0."""
    exprs_by_alias = {**{column: column for column in columns}, **expressions}
    return aliased_columns(
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in exprs_by_alias.items()}
    )


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string value."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the strings in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def all_not_null(*values: str) -> str:
    """Check whether all ``values`` are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def all_finite(*values: str) -> str:
    """Check whether all ``values`` are finite. NaN fails because Spark orders it above infinity."""
    return "(" + " AND ".join(f"abs({value}) < double('inf')" for value in values) + ")"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{order_clause} {frame})"


def band_label(value: str, bands: Sequence[tuple[float, str]]) -> str:
    """Return the label of the band containing ``value``, given ``(upper bound, label)`` pairs.

    Upper bounds are exclusive. Nulls and values at or above the last bound return null.
    """
    bounds = [bound for bound, _ in bands]
    if not bounds or bounds != sorted(set(bounds)):
        raise ValueError(f"Band bounds must rise strictly, got {bounds}")
    cases = " ".join(
        f"WHEN {value} < double('{bound}') THEN {literal(label)}"
        for bound, label in bands
    )
    return f"CASE {cases} END"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds between two naive timestamps, regardless of session time zone."""
    return f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(20, 6))"

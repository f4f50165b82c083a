"""Conform loosely typed DataFrames to a declared schema and define row-level validation rules."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from replaylake.functions.sql import identifier, literal
from replaylake.naming import spelling
from replaylake.schemas import MAX_TEXT_LENGTH, EventTable

_FLOATING = (FloatType, DoubleType)


class SchemaMismatch(ValueError):
    """Raised when the columns of a DataFrame or table do not match its declared schema."""


class Rule(NamedTuple):
    """A column constraint; ``broken`` is a SQL predicate that is true for rows that violate it."""

    name: str
    column: str
    broken: str


def conform(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Match the columns of ``df`` to ``schema`` by name and cast them to the declared types.

    Matching ignores case and underscores, so ``roundNum`` matches ``round_num``. Missing columns
    become null and unknown columns raise :class:`SchemaMismatch`. NaN, which dataframe libraries
    use for missing values, becomes null unless the target is also floating point. An invalid cast
    fails the job if ``strict``, and yields null otherwise.
    """
    source_fields = {spelling(column.name): column for column in df.schema}
    if len(source_fields) < len(df.schema):
        raise SchemaMismatch(f"Columns differ only in spelling among {df.columns}")
    target_names = {spelling(name) for name in schema.names}
    unknown = [
        column.name
        for normalized, column in source_fields.items()
        if normalized not in target_names
    ]
    if unknown:
        raise SchemaMismatch(f"Unknown columns: {', '.join(unknown)}")
    return df.selectExpr(
        *(
            _bind(source_fields.get(spelling(target.name)), target, strict)
            for target in schema
        )
    )


def _bind(source: StructField | None, target: StructField, strict: bool) -> str:
    name = identifier(target.name)
    data_type = target.dataType.simpleString()
    if source is None:
        return f"CAST(NULL AS {data_type}) AS {name}"
    value = identifier(source.name)
    if source.dataType == target.dataType:
        return name if value == name else f"{value} AS {name}"
    if isinstance(source.dataType, _FLOATING) and not isinstance(
        target.dataType, _FLOATING
    ):
        value = f"if(isnan({value}), NULL, {value})"
    return f"{'CAST' if strict else 'TRY_CAST'}({value} AS {data_type}) AS {name}"


def not_null(column: str) -> Rule:
    """Return a rule that requires ``column`` to be non-null."""
    return Rule("not_null", column, f"{column} IS NULL")


def max_length(column: str) -> Rule:
    """Return a rule that limits ``column`` to ``MAX_TEXT_LENGTH`` characters."""
    return Rule("max_length", column, f"length({column}) > {MAX_TEXT_LENGTH}")


def declared_rules(table: EventTable, input_cols: Sequence[str] = ()) -> list[Rule]:
    """Return the validation rules for a table's parsed rows.

    Boolean and required columns must be non-null, and strings have a maximum length. Optional
    string columns are checked only if they appear in ``input_cols``.
    """
    rule_factories = {BooleanType(): not_null, StringType(): max_length}
    optional = [
        c for c in table.optional if c.name in input_cols and c.dataType == StringType()
    ]
    constrained = (
        column
        for column in table.parsed + optional
        if column.dataType in rule_factories
    )
    type_rules = [
        rule_factories[column.dataType](column.name) for column in constrained
    ]
    return type_rules + [not_null(column) for column in table.required]


def violates_any(rules: Iterable[Rule]) -> str:
    """Build a SQL predicate that is true if a row violates any of ``rules``, and never null.

    Uses ``greatest`` because, for the widest tables, a chain of ``OR`` generates a method too large
    for the JVM to compile.
    """
    return f"greatest({', '.join([*(rule.broken for rule in rules), 'false'])})"


def describe_violations(rules: Sequence[Rule]) -> str:
    """Build a SQL expression listing every rule a row violates, such as ``not_null(is_bot)``."""
    labels = ", ".join(
        f"if({rule.broken}, {literal(f'{rule.name}({rule.column})')}, NULL)"
        for rule in rules
    )
    return f"concat_ws(', ', {labels})"


def quarantine_marker(condition: str, reason: str, record: str = "string(NULL)") -> str:
    """Build a SQL expression that marks parsed rows matching ``condition`` for quarantine.

    ``record`` is the row's raw text, for cases where the typed columns do not show the error.
    """
    details = f"struct(file_path, row_num, {reason} AS reason, {record} AS record)"
    return f"CASE WHEN {condition} THEN {details} END"


def fail_where(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Add a check to ``df`` that fails the job with ``message`` if a row matches ``condition``."""
    return df.filter(f"CASE WHEN {condition} THEN raise_error({message}) ELSE true END")

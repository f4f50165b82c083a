"""Strict JSON Lines parsing that preserves each value's original JSON type.

``from_json`` is lenient in two ways that would hide malformed exports. First, it ignores trailing
content after the first value, which :func:`parse_single_field` detects. Second, ``3`` and ``"3"``
are indistinguishable when read as strings, so a space is inserted after every quote before a
line's fields are parsed. After a closing quote it is insignificant whitespace; after an opening
quote it marks the value as a string.
"""

from collections.abc import Iterable

from replaylake.functions.sql import identifier, literal

VALUE_TYPES = ("string", "number", "boolean", "null", "nested")

_NUMBER = literal(r"\A ?-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Rewrite escaped backslashes and quotes first, so that every remaining quote delimits a string.
_STRING_MARKER_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" '))


def parse_single_field(text: str, name: str) -> str:
    """Return a struct with string field ``name``, or null unless ``text`` is one valid JSON object.

    Spark ignores a syntax error in the requested field and sets that field to null. In that case
    the text is validated again by requesting a different field.
    """
    is_valid = f"item.{name} IS NOT NULL OR {_parse_complete_object(text, f'not_{name}')} IS NOT NULL"
    return f"get(filter(array({_parse_complete_object(text, name)}), item -> {is_valid}), 0)"


def _parse_complete_object(text: str, name: str) -> str:
    """Parse ``text`` as the first element of a two-element array to detect trailing content.

    The second element is a sentinel derived from the text's hash. The parser only reaches it if
    there is no trailing content.
    """
    sentinel = f"string(xxhash64({text}))"
    document = f"""concat('[', {text}, ',{{"{name}":', {sentinel}, '}}]')"""
    items = f"from_json({document}, 'array<struct<{name}: string>>', {_STRICT_JSON_OPTIONS})"
    return f"""transform(array({items}), items ->
        CASE WHEN size(items) = 2 AND get(items, 1).{name} = {sentinel} THEN items[0] END)[0]"""


def parse_fields(text: str, names: Iterable[str]) -> str:
    """Parse the JSON fields ``names`` for :func:`get_field`. The last duplicate key wins."""
    schema = ", ".join(f"{identifier(f' {name}')} string" for name in names)
    return f"from_json({_mark_strings(text)}, {literal(schema)})"


def parse_all_fields(text: str) -> str:
    """Parse a JSON object into a map, preserving field order and duplicate keys."""
    return f"from_json({_mark_strings(text)}, 'map<string, string>')"


def get_last_field(fields: str, name: str) -> str:
    """Return the last value for ``name`` in a :func:`parse_all_fields` map, or null if absent."""
    reverse_position = (
        f"array_position(reverse(map_keys({fields})), {literal(f' {name}')})"
    )
    return f"get(map_values({fields}), size({fields}) - int({reverse_position}))"


def _mark_strings(text: str) -> str:
    for old, new in _STRING_MARKER_REPLACEMENTS:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def get_field(fields: str, name: str) -> str:
    """Return a field's raw value for use with the functions below; null if missing or null."""
    return f"{fields}.{identifier(f' {name}')}"


def as_text(value: str) -> str:
    """Strip the marker from a string value or field name. Return null for other types."""
    return f"CASE WHEN startswith({value}, ' ') THEN substr({value}, 2) END"


def value_type(value: str) -> str:
    """Return a value's original JSON type, one of :data:`VALUE_TYPES`."""
    return f"""
        CASE WHEN {value} IS NULL THEN 'null'
             WHEN startswith({value}, ' ') THEN 'string'
             WHEN {value} IN ('true', 'false') THEN 'boolean'
             WHEN startswith({value}, '[') OR startswith({value}, '{{') THEN 'nested'
             ELSE 'number' END"""


def is_gap(value: str) -> str:
    """Check whether a value is missing, null, or ``"NaN"``, which exporters write for both."""
    return f"coalesce({value} = ' NaN', true)"


def is_castable(value: str, type_name: str) -> str:
    """Check whether a value can be cast to ``type_name``: string, boolean, double or int.

    Missing values (see :func:`is_gap`) always pass. ``string`` accepts only JSON strings, and
    ``boolean`` only ``true`` and ``false``. Numbers may be quoted; an ``int`` must be a whole
    number that fits in 32 bits.
    """
    is_number = f"{value} RLIKE {_NUMBER}"
    type_check = {
        "string": f"startswith({value}, ' ')",
        "boolean": f"{value} IN ('true', 'false')",
        "double": is_number,
        "int": f"{is_number} AND {cast_value(value, 'int')} <=> {cast_value(value, 'double')}",
    }[type_name]
    return f"({is_gap(value)} OR {type_check})"


def cast_value(value: str, type_name: str) -> str:
    """Cast a value that passes :func:`is_castable`. Missing values become null."""
    text = f"if({value} = ' NaN', NULL, {value})"
    return {
        "string": f"substr({text}, 2)",
        "boolean": f"({text} = 'true')",
        "double": f"try_cast({text} AS DOUBLE)",
        "int": f"try_cast(try_cast({text} AS DOUBLE) AS INT)",
    }[type_name]

"""Test JSON Lines parsing against Python's JSON parser. Handwritten lines are corrupted on purpose."""

import json
import random
import re

from replaylake.plans.audit.schema import profile_field_types
from replaylake.plans.ingest.records import (
    EVENT_KINDS,
    conform_damage_records,
    conform_records,
    split_records,
    with_route,
)
from replaylake.schemas import DAMAGES
from tests.builders import make_input_df
from tests.compare import assert_same_rows, query, collect_sorted_rows

COLUMN_TYPES = {
    column.name: column.dataType.simpleString() for column in DAMAGES.stored_schema[2:]
}


def make_parser_records(spark, lines):
    return make_input_df(
        spark, "parser_records", [{"json_text": line} for line in lines]
    )


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_value(value, type_name):
    if value is None or value == "NaN":
        return None
    if type_name in ("string", "boolean"):
        if type(value) is {"string": str, "boolean": bool}[type_name]:
            return value
    elif re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", str(value)):
        number = float(value)
        if type_name == "double":
            return number
        if number.is_integer() and -(2**31) <= number < 2**31:
            return int(number)
    raise TypeError(value)


def validate_damage_record_reference(record):
    """Return a damage record's reject reason (None if valid), followed by its column values."""
    null_values = [None] * len(COLUMN_TYPES)
    if record.keys() - {"kind", "match_id", *COLUMN_TYPES}:
        return "unknown_field", *null_values
    try:
        values = {
            name: cast_value(record.get(name), type_name)
            for name, type_name in COLUMN_TYPES.items()
        }
    except TypeError:
        return "bad_value", *null_values
    if any(isinstance(value, str) and len(value) > 255 for value in values.values()):
        return "too_long", *null_values
    if values["is_friendly_fire"] is None:
        return "null_flag", *null_values
    return None, *(values | {"zoom_level": values["zoom_level"] or 0}).values()


def test_line_is_malformed_unless_it_is_one_complete_json_object(spark):
    valid_line = (
        r'{"kind": "kills", "a": [1.5e3, {"b": null}], "c": "x\"}\\", "d": true}'
    )
    lines = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{}",
        " {} ",
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": NaN}',
    ]
    lines += ["{'a': 1}", '{"kind": ["kills"]}', '{"Kind": "kills"}']
    lines += ['{"kind": "x", "kind": "kills"}']
    lines += [valid_line[:end] for end in range(len(valid_line) + 1)]
    rng = random.Random(15)
    for _ in range(1500):
        position = rng.randrange(len(valid_line))
        random_char = rng.choice('{}[]",:\\ \t0x')
        lines.append(
            valid_line[:position]
            + random_char
            + valid_line[position + rng.randrange(3) :]
        )

    def get_expected_route(record):
        if record is None:
            return "malformed"
        return record["kind"] if record.get("kind") in EVENT_KINDS else "other"

    expected = [(line, get_expected_route(parse_json_object(line))) for line in lines]
    assert_same_rows(
        collect_sorted_rows(
            with_route(make_parser_records(spark, lines)), "json_text", "route"
        ),
        expected,
    )


def test_validation_matches_reference_for_all_value_formats(spark, warehouse):
    values = """3 3.0 3.5 -0 1e2 2147483647 2147483648 -2147483648 99999999999999999999 null true
                "3" "3.0" "03" "+3" "3d" "" "NaN" "nan" "n/a" "true" [3] {"a":1,"a":2}""".split()
    values += [
        '" 3"',
        '"3 "',
        '" NaN"',
        r'"a\" b\\"',
        json.dumps("😀" * 255),
        json.dumps("x" * 256),
    ]
    field_names = [
        "tick",
        "seconds",
        "weapon",
        "is_friendly_fire",
        "zoom_level",
        "match_id",
        "Tick",
    ]
    lines = [
        f'{{"kind": "damages", "is_friendly_fire": false, "{name}": {value}}}'
        for name in field_names
        for value in values
    ]
    conformed_df = conform_records(
        warehouse, make_parser_records(spark, lines), DAMAGES
    )
    expected = [
        (row_num, *validate_damage_record_reference(parse_json_object(line)))
        for row_num, line in enumerate(lines)
    ]
    assert_same_rows(
        collect_sorted_rows(conformed_df, "row_num", "reject_reason", *COLUMN_TYPES),
        expected,
    )


def test_conformed_damage_records_match_row_by_row_reference(spark, rough_dir):
    exported_rows = query(
        rough_dir, "SELECT DISTINCT file_path, row_num, json_text FROM parser_records"
    )
    expected = [
        (path, row_num, *validate_damage_record_reference(record))
        for path, row_num, line in exported_rows
        if (record := parse_json_object(line)) and record.get("kind") == "damages"
    ]
    conformed_df = conform_damage_records(spark, rough_dir)
    assert_same_rows(
        collect_sorted_rows(
            conformed_df, "file_path", "row_num", "reject_reason", *COLUMN_TYPES
        ),
        expected,
        0,
    )


def test_split_records_writes_skips_and_quarantines_idempotently(spark, warehouse):
    valid_path = "/export/2022-01-05/m1/a.dem"
    truncated_path = "/export/2022-01-05/m2/a.dem"
    flash = (
        '{"kind": "flashes", "tick": "7", "match_id": "stale", "parser_match_id": 1}'
    )
    exported_rows = [
        (valid_path, flash),
        (valid_path, '{"kind": "kills"}'),
        (truncated_path, flash),
        (truncated_path, flash[:-1]),
    ]
    records_df = make_input_df(
        spark,
        "parser_records",
        [{"file_path": path, "json_text": line} for path, line in exported_rows],
    )
    for _ in range(2):
        split_records(warehouse, records_df)

    assert collect_sorted_rows(
        warehouse.read("exported_flashes"), "match_id", "tick"
    ) == [("m1", 7)]
    assert collect_sorted_rows(
        warehouse.read("skipped_recordings"), "file_path", "n_records"
    ) == [(truncated_path, 2)]
    assert collect_sorted_rows(warehouse.read_quarantine()) == [
        ("exported_kills", valid_path, 1, "null_flag", '{"kind": "kills"}')
    ]


def test_field_profile_counts_raw_json_types_and_uses_last_duplicate_key(spark):
    values = [
        "3",
        '"3"',
        '"true"',
        "false",
        "null",
        "[]",
        '{"tick": 1}',
        '3, "tick": "last"',
    ]
    lines = [f'{{"kind": "kills", "tick": {value}}}' for value in values]
    lines += [
        '{"kind": "kills", "Tick": 1}',
        '{"kind": 7, "tick": 1}',
        '{"tick": 1}',
        "{}",
    ]
    assert collect_sorted_rows(
        profile_field_types(make_parser_records(spark, lines))
    ) == [
        ("kills", "Tick", False, 0, 1, 0, 0, 0, 8, 1),
        ("kills", "tick", True, 3, 1, 1, 1, 2, 1, 1),
    ]

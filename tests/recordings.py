"""Encoders for synthetic binary recordings and a simple reference decoder."""

import io
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from replaylake.schemas import EVENT_TABLES

_STRUCT_FORMATS = {"i": "<i", "d": "<d", "b": "<?", "s": "<H"}
_COLUMN_TYPE_CODES = {
    table.name: {
        column.name: column.dataType.typeName()[0] for column in table.recorded
    }
    for table in EVENT_TABLES
}


def encode_block(tag: bytes, payload: bytes = b"") -> bytes:
    """Encode a block with a valid length and CRC32 checksum."""
    return tag + struct.pack("<II", len(payload), zlib.crc32(payload)) + payload


def encode_rows_payload(
    string_table: list[str],
    kind: str,
    type_codes: Mapping[str, str],
    rows: Sequence[Mapping],
) -> bytes:
    """Encode the payload of a row block, appending its strings to ``string_table``."""

    def add_string(text: str) -> int:
        string_table.append(text)
        return len(string_table) - 1

    payload = struct.pack("<HHI", add_string(kind), len(type_codes), len(rows))
    payload += b"".join(
        struct.pack("<H", add_string(name)) + code.encode()
        for name, code in type_codes.items()
    )
    for row in rows:
        null_bitmap = sum(
            1 << index for index, name in enumerate(type_codes) if row.get(name) is None
        )
        payload += null_bitmap.to_bytes((len(type_codes) + 7) // 8, "little")
        for name, code in type_codes.items():
            value = row.get(name)
            field_struct = struct.Struct(_STRUCT_FORMATS[code])
            raw_value = add_string(value) if isinstance(value, str) else value
            payload += (
                b"\xff" * field_struct.size
                if value is None
                else field_struct.pack(raw_value)
            )
    return payload


def assemble_recording(string_table: Iterable[str], *blocks: bytes) -> bytes:
    """Assemble a recording from a header, ``string_table``, ``blocks`` and an end marker."""
    strings_payload = b"".join(
        struct.pack("<H", len(text.encode())) + text.encode() for text in string_table
    )
    return (
        b"RECORD\0\2"
        + encode_block(b"S", strings_payload)
        + b"".join(blocks)
        + encode_block(b"E")
    )


def make_recording(**rows_by_kind: Sequence[Mapping]) -> bytes:
    """Build a valid recording of the given kinds. Flags other than ``is_trade`` default to False."""
    string_table, blocks = [], []
    for kind, rows in rows_by_kind.items():
        default_flags = {
            name: False
            for name, code in _COLUMN_TYPE_CODES[kind].items()
            if code == "b"
        }
        rows = [default_flags | {"is_trade": None} | row for row in rows]
        blocks.append(
            encode_block(
                b"R",
                encode_rows_payload(string_table, kind, _COLUMN_TYPE_CODES[kind], rows),
            )
        )
    return assemble_recording(string_table, *blocks)


def decode_recording_reference(content: bytes) -> dict[str, list[dict]] | None:
    """Decode a recording field by field into rows by kind, or return None if it is invalid."""
    try:
        return _read_blocks(io.BytesIO(content))
    except (AssertionError, LookupError, UnicodeDecodeError, struct.error):
        return None


def _read_struct(source: io.BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, source.read(struct.calcsize(fmt)))


def _read_blocks(source: io.BytesIO) -> dict[str, list[dict]]:
    assert source.read(8) == b"RECORD\0\2"
    string_table, rows_by_kind = [], defaultdict(list)
    while True:
        tag, length, checksum = _read_struct(source, "<cII")
        payload = io.BytesIO(*_read_struct(source, f"{length}s"))
        assert zlib.crc32(payload.getvalue()) == checksum
        if tag == b"E":
            assert not length and not source.read()
            return rows_by_kind
        while tag == b"S" and payload.tell() < length:
            string_table.append(
                _read_struct(payload, f"{_read_struct(payload, '<H')[0]}s")[0].decode()
            )
        if tag == b"R":
            kind_index, n_columns, n_rows = _read_struct(payload, "<HHI")
            column_specs = [_read_struct(payload, "<Hc") for _ in range(n_columns)]
            type_codes = {
                string_table[index]: code.decode() for index, code in column_specs
            }
            assert 0 < n_columns == len(type_codes)
            assert (
                type_codes.items()
                <= _COLUMN_TYPE_CODES.get(string_table[kind_index], type_codes).items()
            )
            rows_by_kind[string_table[kind_index]] += (
                _read_row(payload, type_codes, string_table) for _ in range(n_rows)
            )
            assert not payload.read()


def _read_row(
    payload: io.BytesIO, type_codes: Mapping[str, str], string_table: list[str]
) -> dict:
    null_bitmap = int.from_bytes(payload.read((len(type_codes) + 7) // 8), "little")
    row = {}
    for index, (name, code) in enumerate(type_codes.items()):
        (raw_value,) = _read_struct(payload, _STRUCT_FORMATS[code])
        if not null_bitmap >> index & 1:
            row[name] = string_table[raw_value] if code == "s" else raw_value
    return row

"""Builders for test input tables. All generated data is synthetic."""

import io
import math
import random
import uuid
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replaylake.operators.keyed import ROW_ID
from replaylake.schemas import INPUT_SCHEMAS

SITE = "https://stats.example.org"
DAY = date(2022, 1, 5)
NEXT_DAY = date(2022, 1, 6)
RECORDING_PATH = "/landing/2022-01-05/m1/a.dem"

_DEFAULTS = {
    "file_path": RECORDING_PATH,
    "round_num": 1,
    "map_name": "kiln",
    "site": SITE,
    "ds": DAY,
    "status": 200,
    "fetched_at": datetime(2022, 1, 6),
    "size_bytes": 1,
    "modified_at": datetime(2022, 1, 6),
    "dag_id": "ingest",
    "execution_date": datetime(2022, 1, 5, 1),
    "try_number": 1,
}
_AUTO_INCREMENT_COLUMNS = (
    "row_num",
    "fetch_id",
    "attempt_id",
    "page_id",
    "download_id",
)
_NAME_COLUMNS = ("url", "task_id", "archive_name")
_PROTECTED_COLUMNS = {*_DEFAULTS, *_AUTO_INCREMENT_COLUMNS, *_NAME_COLUMNS} - {
    "round_num",
    "map_name",
    "status",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, StructType.fromDDL(schema))


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for the input ``name``, filling in omitted columns.

    IDs auto-increment, booleans default to false, and most other columns default to null.
    """
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    boolean_defaults = {
        column.name: False for column in schema if column.type == pa.bool_()
    }
    records = []
    for index, row in enumerate(rows):
        assert row.keys() <= set(schema.names)
        records.append(
            {
                **_DEFAULTS,
                **boolean_defaults,
                **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, index),
                **row,
            }
        )
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of :func:`make_input_table` as a DataFrame."""
    return spark.createDataFrame(make_input_table(name, rows), INPUT_SCHEMAS[name])


def write_input_file(folder: Path, name: str, table: pa.Table) -> None:
    """Add one Parquet file to the input ``name`` in ``folder``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_inputs(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder``. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_input_file(
            folder, name, make_input_table(name, rows_by_table.get(name, []))
        )
    return str(folder)


def write_dirty_inputs(source_dir: str, folder: Path) -> str:
    """Copy the inputs in random order with nulls, edge cases, duplicates and a skewed recording."""
    rng = random.Random(1)
    paths = (
        pq.read_table(f"{source_dir}/raw_player_frames.parquet")["file_path"]
        .unique()
        .to_pylist()
    )
    paths_to_merge = sorted(paths)[::3]
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        key_columns = (
            ROW_ID if "row_num" in table.column_names else table.column_names[:1]
        )
        rows_by_key = {
            tuple(row[column] for column in key_columns): row
            for row in table.to_pylist()
        }
        corruption_rate = 0.01 if name in ("web_responses", "parser_records") else 0.06
        rows = [_corrupt_row(row, corruption_rate, rng) for row in rows_by_key.values()]
        for row in rows:
            if "row_num" in row and row["file_path"] in paths_to_merge:
                row["row_num"] += 1_000_000 * paths_to_merge.index(row["file_path"])
                row["file_path"] = paths_to_merge[0]
        if key_columns[-1] in ("row_num", "attempt_id"):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            write_input_file(
                folder, name, pa.Table.from_pylist(rows[part::3], table.schema)
            )
    return str(folder)


def _corrupt_row(row: dict, corruption_rate: float, rng: random.Random) -> dict:
    for column, value in row.items():
        if column in _PROTECTED_COLUMNS or rng.random() >= corruption_rate:
            continue
        if isinstance(value, bool) or column == "json_text":
            # Keep these nulls rare: a single one invalidates a whole row or recording.
            choices = [None, *[value] * 9]
        elif isinstance(value, float):
            choices = [None, math.nan, math.inf, -value]
        elif isinstance(value, int):
            choices = [None, None, 0, -value]
        elif isinstance(value, str):
            choices = [None, None, "", value.upper(), f"{value} ", "ż😀"]
        else:
            choices = [None]
        row[column] = rng.choice(choices)
    return row


def make_kill(attacker: str, victim: str, seconds: float, **overrides: object) -> dict:
    """Build a kill row, deriving each player's side from the prefix of their ID."""
    sides = {"attacker_side": attacker[:-1], "victim_side": victim[:-1]}
    players = {"attacker_steam_id": attacker, "victim_steam_id": victim}
    return {**players, **sides, "seconds": seconds, **overrides}


def make_zip_bytes(members: Iterable[tuple[str, bytes]]) -> bytes:
    """Build a ZIP archive from ``(name, content)`` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members:
                archive.writestr(name, content)
    return buffer.getvalue()


def make_index_url(day: date = DAY, site: str = SITE) -> str:
    """Return the URL of the index page for ``day``."""
    return f"{site}/stats/matches?startDate={day}&endDate={day}&rankingFilter=Top50"


def make_crawl_responses(
    archives: Mapping[str, bytes], day: date = DAY, site: str = SITE
) -> list[dict]:
    """Build the responses of a successful crawl that lists and downloads ``archives``."""
    row_template = '<tr class="group-1 first"><td class="date-col"><a href="/stats/{}">day</a></td></tr>'
    index_html = f"<table>{''.join(map(row_template.format, archives))}</table>"
    responses = [{"url": make_index_url(day, site), "html": index_html}]
    for name, content in archives.items():
        responses += [
            {
                "url": f"{site}/stats/{name}",
                "html": f'<a class="match-page-link button" href="/match/{name}">',
            },
            {
                "url": f"{site}/match/{name}",
                "html": f'<a class="stream-box" data-demo-link="/demo/{name}">',
            },
            {"url": f"{site}/demo/{name}", "archive_bytes": content},
        ]
    return [{"site": site, "ds": day, **response} for response in responses]

"""Test reading sources from the local filesystem."""

import os
from datetime import datetime

import pyarrow as pa
import pytest

from replaylake.operators.conform import SchemaMismatch
from replaylake.plans.ingest.recordings import build_load_queue
from replaylake.schemas import FLASHES, INPUT_SCHEMAS
from replaylake.sources.inputs import read_frame
from replaylake.sources.landing import list_landing_files, read_landing_files
from tests.builders import write_input_file
from tests.compare import collect_sorted_rows


def test_landing_directory_listing_matches_input_table_format(spark, tmp_path):
    for name in ("m 1.rar", "m 1/ż.dem", "m 1/sub/b.dem", "orphan/c.dem"):
        path = tmp_path / "mount point" / "2022-01-05" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"abc")
        os.utime(path, (86_400, 86_400))
    landing_dir = str(tmp_path / "mount point")

    listing_df = list_landing_files(spark, landing_dir)
    assert (
        listing_df.schema.simpleString() == INPUT_SCHEMAS["landed_files"].simpleString()
    )
    assert collect_sorted_rows(build_load_queue(listing_df), "file_path") == [
        ("/landing/2022-01-05/m 1/ż.dem",)
    ]
    assert collect_sorted_rows(read_landing_files(spark, landing_dir, "*.rar")) == [
        ("/landing/2022-01-05/m 1.rar", 3, datetime(1970, 1, 2), b"abc")
    ]


def test_read_frame_allows_missing_columns_but_rejects_unknown_columns(spark, tmp_path):
    write_input_file(
        tmp_path, "raw_flashes", pa.table({"roundNum": [3], "matchID": ["stale"]})
    )
    assert collect_sorted_rows(
        read_frame(spark, str(tmp_path), FLASHES), "round_num", "tick"
    ) == [(3, None)]
    write_input_file(
        tmp_path, "raw_flashes", pa.table({"roundNum": [4], "brightness": [1.0]})
    )
    with pytest.raises(SchemaMismatch, match="brightness"):
        read_frame(spark, str(tmp_path), FLASHES)

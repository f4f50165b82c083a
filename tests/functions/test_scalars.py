"""Tests for path and URL parsing, SQL quoting and numeric binning."""

import math

import pytest

from replaylake.functions import paths
from replaylake.functions.sql import band_label, all_finite, identifier, literal
from tests.builders import make_df
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (paths.date_segment, "/landing/2022-01-05/m/a.dem", "2022-01-05"),
        (paths.last_folder, "/landing/2022-01-05/m/sub/a.dem", "sub"),
        (paths.last_folder, "/landing/2022-01-05//a.dem", ""),
        (
            paths.parent_folder,
            "/landing/2022-01-05/ż😀/a.dem",
            "/landing/2022-01-05/ż😀",
        ),
        (paths.last_segment, "https://x.example/demo/7?part=1#top", "7?part=1#top"),
        (paths.last_segment, "https://x.example/demo/", ""),
        (
            paths.archive_folder,
            "/landing/2022-01-05/a.rar.b.rar",
            "/landing/2022-01-05/a.b",
        ),
        (paths.is_archive, "/landing/2022-01-05/.rar", True),
        (paths.is_archive, "/landing/2022-01-05/m/a.rar", False),
        (paths.is_archive, "/landing/2022-01-05/m.RAR", False),
        (paths.is_archive, "/export/2022-01-05/m.rar", False),
        (paths.origin, "https://x.example?next=/a", "https://x.example"),
        (paths.origin, "x.example/a", None),
    ],
)
def test_path_parsing(spark, function, text, expected):
    assert spark.sql(f"SELECT {function(literal(text))}").first()[0] == expected


def test_quoting_preserves_special_characters(spark):
    text = 'it\'s `a` \\ "test"\n'
    row = spark.sql(f"SELECT {literal(text)} AS {identifier(text)}").first()
    assert row.asDict() == {text: text}


def test_all_finite_rejects_nan_infinity_and_null(spark):
    df = make_df(spark, "x double", [(x,) for x in (-1e308, math.nan, -math.inf, None)])
    assert collect_sorted_rows(df.filter(all_finite("x"))) == [(-1e308,)]


def test_band_upper_bound_is_exclusive(spark):
    df = make_df(spark, "x int", [(None,), (-1,), (9,), (10,)])
    labelled_df = df.selectExpr("x", band_label("x", [(10, "low"), (math.inf, "high")]))
    assert collect_sorted_rows(labelled_df) == [
        (None, None),
        (-1, "low"),
        (9, "low"),
        (10, "high"),
    ]


def test_band_bounds_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="rise"):
        band_label("x", [(10, "a"), (10, "b")])

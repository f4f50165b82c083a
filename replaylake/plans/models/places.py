"""Learn the named areas of each map from labelled positions.

The model is a lookup table of the most common place name per occupied voxel, at several grid
resolutions. A position is labelled from the finest grid with an entry for its voxel, so areas can
have any shape and be stacked vertically. The coarsest grid has one voxel per map and serves as
the fallback.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import date_segment
from replaylake.functions.sql import (
    all_finite,
    aliased_columns,
    all_not_null,
    sum_columns,
)
from replaylake.operators.joins import lookup_join
from replaylake.operators.keyed import ROW_ID, deduplicate_rows, first_per_key
from replaylake.plans.models.win_probability import TRAINING_CUTOFF
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Warehouse

# Edge length of the smallest voxel in map units. It doubles at each grid level.
MIN_VOXEL_SIZE = 32
MAX_GRID_LEVEL = 7

_VOXEL_COLUMNS = ["cube_x", "cube_y", "cube_z"]


def voxelize_frames(frames: DataFrame) -> DataFrame:
    """Return the finest voxel and ``known_place`` of each frame with a map and a finite position."""
    return frames.filter(
        f"{all_not_null('map_name')} AND {all_finite('x', 'y', 'z')}"
    ).selectExpr(
        *ROW_ID,
        "map_name",
        "nullif(last_place_name, '') AS known_place",
        *(f"floor({axis} / {MIN_VOXEL_SIZE}) AS cube_{axis}" for axis in "xyz"),
    )


def fit_place_model(voxelized: DataFrame) -> DataFrame:
    """Fit the place model on the output of :func:`voxelize_frames`."""
    labelled = voxelized.filter(all_not_null("known_place"))
    label_counts = (
        deduplicate_rows(labelled, "map_name", *_VOXEL_COLUMNS, "known_place AS place")
        .groupBy("map_name", *_VOXEL_COLUMNS, "place")
        .count()
        .transform(_explode_grid_levels)
        .groupBy("map_name", "cube", "place")
        .agg(*sum_columns(votes="count"))
    )
    return first_per_key(label_counts, ["map_name", "cube"], ["votes DESC", "place"])


def predict_places(voxelized: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_place``, which is null only for maps absent from the training data."""
    voxel_key = ["map_name", *_VOXEL_COLUMNS]
    voxel_labels = (
        _explode_grid_levels(voxelized.select(*voxel_key).distinct())
        .join(model, ["map_name", "cube"])
        .groupBy(*voxel_key)
        .agg(*aliased_columns(predicted_place="min_by(place, cube.grid)"))
    )
    return lookup_join(
        voxelized, voxel_labels, voxel_key, "left", spread_by="file_path, row_num"
    )


def _explode_grid_levels(rows: DataFrame) -> DataFrame:
    coordinates_sql = ", ".join(
        f"if(grid = {MAX_GRID_LEVEL}, 0, shiftright({axis}, grid)) AS {axis}"
        for axis in _VOXEL_COLUMNS
    )
    exploded = rows.selectExpr("*", f"explode(sequence(0, {MAX_GRID_LEVEL})) AS grid")
    return exploded.selectExpr(
        "* EXCEPT (grid)", f"struct(grid, {coordinates_sql}) AS cube"
    )


def fill_place_names(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labelled frames before ``cutoff`` and predict the place for all other frames."""
    voxelized = voxelize_frames(read_input(spark, data_dir, "raw_player_frames"))
    is_training_row = f"known_place IS NOT NULL AND {date_segment()} < '{cutoff}'"
    model = fit_place_model(voxelized.filter(is_training_row))
    table = Warehouse(spark, warehouse_dir).create(
        "place_model", model.schema, replace_on=["map_name"]
    )
    predictions = predict_places(
        voxelized.filter(f"NOT ({is_training_row})"), table.append(model)
    )
    return deduplicate_rows(predictions, "map_name", "known_place", "predicted_place")

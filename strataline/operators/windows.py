"""Transformations of training windows. A packed window stores all its positions in one array column, `values`."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.functions.arrays import (
    array_mean,
    array_std,
    count_nulls,
    count_non_null,
    fill_nulls,
    nullify_non_finite,
    packed,
    unpack_array_exprs,
)
from strataline.functions.hashing import is_window_id
from strataline.functions.numeric import finite, is_finite
from strataline.layout import (
    LAYOUT,
    TARGET_POSITION,
    WindowLayout,
    position_column,
    position_columns,
)
from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

log = logging.getLogger(__name__)


def pack_windows(
    wide_df: DataFrame,
    positions: range = LAYOUT.positions,
    target_position: int = TARGET_POSITION,
) -> DataFrame:
    """Pack wide-format windows into `row_id`, `geology_id`, the `values` at `positions` and `target` (null if absent)."""
    target_col = position_column(target_position)
    return wide_df.select(
        "row_id",
        "geology_id",
        packed(position_columns(positions)).alias("values"),
        (finite(target_col) if target_col in wide_df.columns else F.lit(None))
        .cast("double")
        .alias("target"),
    ).withColumn("values", nullify_non_finite("values"))


def unpack(windows: DataFrame, positions: range = LAYOUT.positions) -> DataFrame:
    """Expand the leading elements of `values` into one column per position. The inverse of `pack_windows`."""
    return windows.selectExpr(
        "row_id",
        "geology_id",
        *unpack_array_exprs("values", position_columns(positions)),
    )


def target_positions(wide_df: DataFrame, requested: Iterable[int]) -> list[int]:
    """Return the requested future positions present in `wide_df`, falling back to its first future position."""
    requested = sorted(set(requested))
    if min(requested, default=1) < 1:
        raise ValueError(
            f"The target must lie in the future, not at position {requested[0]}"
        )
    future_positions = [
        int(match[1])
        for name in wide_df.columns
        if (match := re.fullmatch("pos_([1-9][0-9]*)", name))
    ]
    if not future_positions:
        raise ValueError("The windows have no future position to learn from")
    if not (
        available := [
            position for position in requested if position in future_positions
        ]
    ):
        log.warning(
            "The windows lack the wanted target; position %d takes its place",
            future_positions[0],
        )
    return available or future_positions[:1]


def filter_with_target(
    wide_df: DataFrame, target_position: int = TARGET_POSITION
) -> DataFrame:
    """Keep the wide-format windows that have a finite target to train on."""
    if target_position < 1:
        raise ValueError(
            f"The target must lie in the future, not at position {target_position}"
        )
    return wide_df.filter(is_finite(position_column(target_position)))


def supervised_examples(
    wide_df: DataFrame, target_position: int = TARGET_POSITION
) -> DataFrame:
    """Build examples with the past values as `features` (nulls filled with 0) and one future position as `target`."""
    windows = pack_windows(
        filter_with_target(wide_df, target_position), LAYOUT.past, target_position
    )
    feature_cols = [
        fill_nulls("values").alias("features"),
        count_nulls("values").alias("n_filled"),
    ]
    return windows.select("row_id", "geology_id", *feature_cols, "target")


def to_long(
    windows: DataFrame, id_cols: Sequence[str], layout: WindowLayout = LAYOUT
) -> DataFrame:
    """Explode to one row per window and position, with columns `pos` and `value`. Null values are kept."""
    long_df = windows.select(
        *id_cols, F.posexplode_outer("values").alias("pos", "value")
    )
    return long_df.withColumn("pos", F.col("pos") + layout.first_position)


def with_past_stats(windows: DataFrame, layout: WindowLayout = LAYOUT) -> DataFrame:
    """Add the count, mean and sample standard deviation of the values before the anchor."""
    return (
        windows.withColumn(
            "_past", F.array_compact(F.slice("values", 1, layout.index(0)))
        )
        .withColumns({"n_past": F.size("_past"), "mean_past": array_mean("_past")})
        .withColumn("std_past", array_std("_past", F.col("mean_past")))
        .drop("_past")
    )


def get_target(values_col: str) -> Column:
    """Extract the forecast target from an array of all of a window's positions."""
    return F.col(values_col)[LAYOUT.index(TARGET_POSITION)].alias("target")


def summarize_generated(windows: DataFrame) -> DataFrame:
    """Return each generated window's source, past statistics and target, without its values."""
    return with_past_stats(windows).select(
        "file_name",
        "start_idx",
        "n_points",
        "geology_id",
        "mean_past",
        "std_past",
        get_target("values"),
    )


def compare_merged_values(merged_df: DataFrame) -> DataFrame:
    """Replace `values_x` and `values_y` with each side's target and non-null count, and their max absolute difference."""
    return merged_df.withColumns(
        {
            "target_x": get_target("values_x"),
            "target_y": get_target("values_y"),
            "n_values_x": count_non_null("values_x"),
            "n_values_y": count_non_null("values_y"),
            "max_abs_diff": F.array_max(
                F.zip_with("values_x", "values_y", lambda x, y: F.abs(x - y))
            ),
        }
    ).drop("values_x", "values_y")


def validate_windows(windows: DataFrame, layout: WindowLayout = LAYOUT) -> DataFrame:
    """Check that each packed window has a well-formed id, a zero anchor and no nulls other than leading padding."""
    anchor_idx = layout.index(0)
    before_anchor = F.slice("values", 1, anchor_idx)
    non_null_mask = F.array_append(
        F.transform(before_anchor, lambda value: value.isNotNull()), True
    )
    n_padding = (F.array_position(non_null_mask, True) - 1).cast("int")
    checks = windows.select(
        "row_id",
        "geology_id",
        is_window_id(F.col("geology_id")).alias("id_ok"),
        F.col("values")[anchor_idx].eqNullSafe(0.0).alias("anchor_ok"),
        n_padding.alias("n_padding"),
        (count_nulls(before_anchor) - n_padding).alias("n_past_holes"),
        count_nulls(F.slice("values", anchor_idx + 2, len(layout.future))).alias(
            "n_future_nulls"
        ),
    )
    id_counts = (
        windows.dropna(subset=["geology_id"])
        .groupBy("geology_id")
        .agg(F.count("*").alias("id_rows"))
    )
    is_complete = F.col("n_past_holes") + F.col("n_future_nulls") == 0
    return (
        join_summary(checks, materialize(id_counts), ["geology_id"], "left")
        .fillna(0, ["id_rows"])
        .select(
            "row_id",
            "geology_id",
            "id_ok",
            "id_rows",
            "anchor_ok",
            "n_padding",
            "n_past_holes",
            "n_future_nulls",
        )
        .withColumn("is_valid", F.col("id_ok") & F.col("anchor_ok") & is_complete)
    )

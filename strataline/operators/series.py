"""Resampling of irregular horizon series onto a one-foot grid.

Points have the columns `file_name` (the well), `line_no`, `x` (position along the well) and `z` (depth of the
horizon). Lines delivered more than once are deduplicated. Points with the same `x` form a knot at their mean
depth, and the horizon is interpolated linearly between consecutive knots.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strataline.functions.numeric import is_finite
from strataline.operators.joins import join_summary
from strataline.operators.ordering import with_chunked_lookback, with_lookback
from strataline.operators.partitions import task_count
from strataline.sources.storage import materialize

# A well with more input rows or grid points than this is never processed by a single task.
LARGE_WELL = 200_000
# Large wells take two passes. Up to this fraction of all points, materializing them is cheaper than a full rescan.
MAX_COPIED_FRACTION = 0.25
TILE_POINTS = 1024
TASK_GRID_POINTS = (200_000, 20_000_000)

AXES = {"vs_approx_adjusted": "x", "horizon_z_adjusted": "z"}


def is_usable() -> Column:
    """Check whether both coordinates of a horizon line are non-null and finite. Never evaluates to null."""
    x, z = map(F.col, AXES)
    return x.isNotNull() & z.isNotNull() & is_finite(x) & is_finite(z)


def to_points(lines: DataFrame) -> DataFrame:
    """Convert the usable horizon lines to points."""
    return (
        lines.filter(is_usable())
        .withColumnsRenamed(AXES)
        .select("file_name", "line_no", "x", "z")
    )


def _extent_columns() -> list[Column]:
    x_min, x_max = F.min("x"), F.max("x")
    return [
        x_min.alias("x_min"),
        x_max.alias("x_max"),
        (F.ceil(x_max - x_min) + 1).alias("n_grid"),
    ]


def grid_extents(points: DataFrame) -> DataFrame:
    """Compute each well's `n_rows` and grid: `n_grid` points a foot apart from `x_min`, ending at or past `x_max`."""
    return materialize(
        points.groupBy("file_name").agg(
            F.count("*").alias("n_rows"), *_extent_columns()
        )
    )


def tile_index(idx: Column) -> Column:
    """Map a grid index to its tile, a range of grid points. In a join key, tiles spread a long well across tasks."""
    return F.floor(idx / TILE_POINTS)


def _first_grid_idx_at_or_after(x_col: str) -> Column:
    """Return the index of the first grid point at or after a position."""
    origin = F.col("x_min")
    estimate = F.ceil(F.col(x_col) - origin)
    # The subtraction can round down to an integer even though that grid point lies just before the position.
    return F.when(origin + estimate < F.col(x_col), estimate + 1).otherwise(estimate)


def _build_regular_well_knots(points: DataFrame) -> DataFrame:
    """Give each point its knot's depth, the next point and the well's `x_min`. All windows share a shuffle and sort."""
    well_window = Window.partitionBy("file_name")
    ordered_window = well_window.orderBy("x", "line_no")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_x_window = well_window.orderBy("x").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_duplicate = F.lag("line_no").over(ordered_window).eqNullSafe(F.col("line_no"))
    return (
        points.withColumns(
            {"is_copy": is_duplicate, "x_min": F.min("x").over(unbounded_window)}
        )
        .filter(~F.col("is_copy"))
        .withColumn("z", F.avg("z").over(same_x_window))
        .withColumns(
            {
                "next_x": F.lead("x").over(ordered_window),
                "next_z": F.lead("z").over(ordered_window),
            }
        )
    )


def _build_large_well_knots(points: DataFrame) -> DataFrame:
    """Build knots for large wells. The points must already have `x_min` and are pruned before being shuffled.

    Only the first and last knot between two grid points can affect the resampled values.
    """
    interval_keys = ["file_name", "foot"]
    binned_points = points.withColumn("foot", _first_grid_idx_at_or_after("x"))
    bounds = materialize(
        binned_points.groupBy(*interval_keys).agg(
            F.min("x").alias("first_x"), F.max("x").alias("last_x")
        )
    )
    knots = (
        join_summary(binned_points, bounds, interval_keys)
        .filter((F.col("x") == F.col("first_x")) | (F.col("x") == F.col("last_x")))
        .select("file_name", "x_min", "x", "line_no", "z")
        .distinct()
        .groupBy("file_name", "x_min", "x")
        .agg(F.avg("z").alias("z"))
    )

    def next_knot_columns(desc_window: WindowSpec) -> dict[str, Column]:
        return {
            "next_x": F.lag("x").over(desc_window),
            "next_z": F.lag("z").over(desc_window),
        }

    return with_chunked_lookback(
        knots, ["file_name"], [F.desc("x")], 1, next_knot_columns
    )


def _knots_to_segments(knots: DataFrame) -> DataFrame:
    """Build a segment over the grid points, if any, from each knot to the next, split at tile boundaries."""
    x = F.col("x")
    first_idx = F.col("first_idx")
    last_idx = F.col("last_idx")
    tile = F.col("tile")
    slope = F.try_divide(F.col("next_z") - F.col("z"), F.col("next_x") - x)
    segments = knots.select(
        "file_name",
        "x_min",
        x,
        "z",
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        _first_grid_idx_at_or_after("x").alias("first_idx"),
        F.coalesce(
            _first_grid_idx_at_or_after("next_x") - 1, F.ceil(x - F.col("x_min"))
        ).alias("last_idx"),
    )
    clipped_bounds = {
        "first_idx": F.greatest(first_idx, tile * TILE_POINTS),
        "last_idx": F.least(last_idx, (tile + 1) * TILE_POINTS - 1),
    }
    tiles = F.when(
        first_idx <= last_idx, F.sequence(tile_index(first_idx), tile_index(last_idx))
    )
    return segments.withColumn("tile", F.explode(tiles)).withColumns(clipped_bounds)


class WellSegments(NamedTuple):
    """Segments of the `ordinary` wells, partitioned by well, and of the `large` wells, if any."""

    ordinary: DataFrame
    large: DataFrame | None = None

    def together(self) -> DataFrame:
        return (
            self.ordinary
            if self.large is None
            else self.ordinary.unionByName(self.large)
        )

    def materialized(self) -> WellSegments:
        return WellSegments(*(materialize(df) for df in self if df is not None))


def build_linear_segments(points: DataFrame, extents: DataFrame) -> WellSegments:
    """Build linear segments for `interpolate_depth`, each covering grid points `first_idx..last_idx` of one `tile`.

    The segment after a well's last knot has zero slope.
    """
    # Null join keys never match, so points without a well count as ordinary however many there are.
    is_large = F.col("file_name").isNotNull() & (
        F.greatest("n_rows", "n_grid") > LARGE_WELL
    )
    large_well_sums = [
        F.sum(F.when(is_large, F.col(size_col))) for size_col in ("n_rows", "n_grid")
    ]
    n_rows, n_large_rows, n_large_grid = extents.agg(
        F.sum("n_rows"), *large_well_sums
    ).first()
    if n_large_grid is None:
        return WellSegments(_knots_to_segments(_build_regular_well_knots(points)))
    large_wells = extents.filter(is_large)
    regular_points = join_summary(
        points, large_wells.select("file_name"), ["file_name"], "left_anti"
    )
    if n_large_rows == n_rows:
        regular_points = regular_points.limit(0)
    large_points = join_summary(
        points, large_wells.select("file_name", "x_min"), ["file_name"]
    )
    if n_large_rows <= MAX_COPIED_FRACTION * n_rows:
        large_points = materialize(large_points)
    # One long gap can span any number of grid points, so repartition the segments by tile before expanding them.
    n_tasks = task_count(points, n_large_grid, *TASK_GRID_POINTS)
    large_segments = _knots_to_segments(
        _build_large_well_knots(large_points)
    ).repartition(n_tasks, "file_name", "tile")
    return WellSegments(
        _knots_to_segments(_build_regular_well_knots(regular_points)), large_segments
    )


def interpolate_depth(segment: Column, idx: Column) -> Column:
    """Linearly interpolate the depth at a grid index from a segment's `x`, `z` and `slope`."""
    return segment["z"] + segment["slope"] * (F.col("x_min") + idx - segment["x"])


def resample(points: DataFrame) -> DataFrame:
    """Return one row per well and grid point, interpolated linearly between the nearest points on either side."""
    idx = F.col("idx")
    depth = interpolate_depth(F.struct("x", "z", "slope"), idx)
    return (
        build_linear_segments(points, grid_extents(points))
        .together()
        .withColumn("idx", F.explode(F.sequence("first_idx", "last_idx")))
        .select("file_name", idx, (F.col("x_min") + idx).alias("x"), depth.alias("z"))
    )


def validate_series(lines: DataFrame) -> DataFrame:
    """Report each well's duplicates, unusable lines, repeated positions, backward steps and grid extent."""
    usable_x = F.when(is_usable(), F.col("vs_approx_adjusted")).alias("x")
    distinct_lines = materialize(
        lines.groupBy("file_name", "line_no", usable_x).count()
    )
    totals = distinct_lines.groupBy("file_name").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_lines"),
        (F.count("*") - F.count("x")).alias("n_unusable"),
        (F.count("x") - F.count_distinct("x")).alias("n_equal_x"),
        *_extent_columns(),
    )
    usable_lines = distinct_lines.filter(F.col("x").isNotNull()).drop("count")
    backsteps = (
        with_lookback(
            usable_lines,
            ["file_name"],
            ["line_no"],
            1,
            lambda window: {"previous": F.lag("x").over(window)},
        )
        .groupBy("file_name")
        .agg(F.count_if(F.col("x") < F.col("previous")).alias("n_backsteps"))
    )
    error_count_cols = ["n_unusable", "n_equal_x", "n_backsteps"]
    return (
        totals.join(backsteps, "file_name", "left")
        .fillna(0, ["n_backsteps", "n_grid"])
        .select(
            "file_name",
            "n_rows",
            "n_lines",
            *error_count_cols,
            "x_min",
            "x_max",
            "n_grid",
        )
        .withColumn("is_clean", F.greatest(*error_count_cols) == 0)
    )

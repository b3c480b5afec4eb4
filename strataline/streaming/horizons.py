"""Incrementally update horizon points and their windows from a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.functions.hashing import SEED
from strataline.operators.chunks import cut_windows
from strataline.operators.joins import join_summary
from strataline.operators.series import AXES, to_points, grid_extents, is_usable
from strataline.session import run_concurrently
from strataline.sources.incremental import AppendTable, CompactingTable, UpsertTable
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize
from strataline.streaming.arrivals import HORIZON_SCHEMA, run_available_now

WELL_TOTALS_SCHEMA = (
    "file_name string, batch bigint, first_line bigint, last_line bigint, n_lines bigint, n_usable bigint, "
    "x_min double, x_max double, z_sum double, last_picked_at timestamp"
)
WINDOW_SCHEMA = "file_name string, start_idx bigint, n_points int, geology_id string, values array<double>"

_LINE_KEY = ["file_name", "line_no"]


def _aggregate_well_totals(lines: DataFrame, batch_id: int) -> DataFrame:
    x, z = (F.when(is_usable(), F.col(name)) for name in AXES)
    return lines.groupBy("file_name").agg(
        F.lit(batch_id).alias("batch"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("n_lines"),
        F.count(x).alias("n_usable"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.sum(z).alias("z_sum"),
        F.max("picked_at").alias("last_picked_at"),
    )


def _collect_batch_ids(totals: DataFrame) -> list[int]:
    return [row.batch for row in totals.select("batch").distinct().collect()]


def _compute_grid_extents(totals: DataFrame) -> DataFrame:
    """Compute `grid_extents` per well without scanning its points: the per-batch min and max x span the same grid."""
    x_bounds = totals.select(
        "file_name", F.explode(F.array("x_min", "x_max")).alias("x")
    )
    row_counts = totals.groupBy("file_name").agg(F.sum("n_usable").alias("n_rows"))
    return materialize(
        row_counts.join(grid_extents(x_bounds).drop("n_rows"), "file_name")
    )


class HorizonLineStore:
    """Deduplicated store of ingested lines. Usable lines go to `points` and the rest to `quarantine`.

    Duplicates can arrive arbitrarily late, so deduplicating with streaming state would require unbounded state.
    Instead, each batch is checked against the stored lines. `well_index` has one row per batch and well and is used
    to prune the scan to the earlier batches that could contain duplicates.
    """

    def __init__(self, outputs: OutputFolder):
        self.points = AppendTable(outputs, "points", HORIZON_SCHEMA)
        self.quarantine = AppendTable(outputs, "quarantine", HORIZON_SCHEMA)
        self._totals = CompactingTable(outputs, "well_index", WELL_TOTALS_SCHEMA)

    def _unseen(self, lines: DataFrame, batch_id: int) -> DataFrame:
        low, high = F.col("low"), F.col("high")
        range_aggs = [F.min("line_no").alias("low"), F.max("line_no").alias("high")]
        line_ranges = materialize(lines.groupBy("file_name").agg(*range_aggs))
        prior_totals = join_summary(
            self._totals.read(before=batch_id), line_ranges, ["file_name"]
        )
        overlapping_ids = _collect_batch_ids(
            prior_totals.filter(
                (F.col("first_line") <= high) & (F.col("last_line") >= low)
            )
        )
        stored_lines = self.points.read_batches(overlapping_ids).union(
            self.quarantine.read_batches(overlapping_ids)
        )
        stored_keys = join_summary(
            stored_lines.select(_LINE_KEY), line_ranges, ["file_name"]
        ).filter(F.col("line_no").between(low, high))
        # Deduplicate before joining. An anti join would be pushed below the distinct and shuffle every copy of a line.
        flagged = lines.distinct().join(
            stored_keys.select(*_LINE_KEY, F.lit(True).alias("seen")), _LINE_KEY, "left"
        )
        return flagged.filter(F.col("seen").isNull()).drop("seen")

    def take_in(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Store and return a batch's new lines. Only earlier batches count as seen, so replaying a batch is safe."""
        new_lines = materialize(
            self._unseen(lines, batch_id) if batch_id else lines.distinct()
        )
        run_concurrently(
            new_lines.sparkSession,
            lambda: self.points.append(batch_id, new_lines.filter(is_usable())),
            lambda: self.quarantine.append(batch_id, new_lines.filter(~is_usable())),
            lambda: self._totals.append(
                batch_id, _aggregate_well_totals(new_lines, batch_id)
            ),
        )
        return new_lines

    def wells_with_new_points(self, batch_id: int) -> DataFrame:
        totals = self._totals.read(before=batch_id + 1)
        return totals.filter(
            (F.col("batch") == batch_id) & (F.col("n_usable") > 0)
        ).select("file_name")

    def totals_of(self, wells: DataFrame, batch_id: int) -> DataFrame:
        """Return the `well_index` rows for the given wells, up to and including `batch_id`."""
        return materialize(
            join_summary(
                self._totals.read(before=batch_id + 1),
                wells,
                ["file_name"],
                "left_semi",
            )
        )

    def points_of(
        self, wells: DataFrame, totals: DataFrame, new_lines: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return all usable lines for the given wells, from `new_lines` and the earlier batches listed in `totals`."""
        prior_points = self.points.read_batches(
            [prior_id for prior_id in _collect_batch_ids(totals) if prior_id < batch_id]
        )
        return join_summary(
            prior_points.unionByName(new_lines.filter(is_usable())),
            wells,
            ["file_name"],
            "left_semi",
        )

    def summary(self) -> DataFrame:
        """Return per-well statistics for all ingested lines, computed from `well_index` alone."""
        return (
            self._totals.read()
            .groupBy("file_name")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_usable").alias("n_usable"),
                F.min("x_min").alias("x_min"),
                F.max("x_max").alias("x_max"),
                F.try_divide(F.sum("z_sum"), F.sum("n_usable")).alias("z_mean"),
                F.max("last_picked_at").alias("last_picked_at"),
            )
        )


def ingest_lines(lines: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Ingest a stream into a `HorizonLineStore` and return its per-well summary."""
    store = HorizonLineStore(outputs)
    run_available_now(outputs, ingest=lines.writeStream.foreachBatch(store.take_in))
    return store.summary()


def refresh_windows(
    lines: DataFrame, outputs: OutputFolder, seed: int = SEED
) -> DataFrame:
    """Update `live_windows` to match the windows of all ingested points, and return the table.

    Window boundaries depend on a well's length, so any new point causes all of that well's windows to be replaced.
    """
    store = HorizonLineStore(outputs.subfolder("window_lines"))
    windows = UpsertTable(
        outputs, "live_windows", WINDOW_SCHEMA, ["file_name"], in_order=True
    )

    def recompute_windows(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = store.take_in(batch_df, batch_id)
        changed_wells = materialize(store.wells_with_new_points(batch_id))
        totals = store.totals_of(changed_wells, batch_id)
        points = to_points(store.points_of(changed_wells, totals, new_lines, batch_id))
        windows.upsert(
            batch_id,
            cut_windows(points, seed, extents=_compute_grid_extents(totals)),
            clear=changed_wells,
        )

    run_available_now(
        outputs, refresh=lines.writeStream.foreachBatch(recompute_windows)
    )
    return windows.read()

"""Forecasting many positions at once, by one ridge regression per position on the rows that have it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.models.batches import arrays_to_record_batch, map_features, to_matrix
from strataline.models.blocks import (
    MIN_BLOCK_ROWS,
    MAX_BLOCK_BYTES,
    Arrays,
    Block,
    Blocks,
)
from strataline.models.linear import with_intercept
from strataline.operators.partitions import task_count
from strataline.sources.storage import materialize

# The past is summarized in stretches that grow with their distance from the anchor.
SEGMENT_ENDS = (1, 4, 8, 13, 20, 30, 45, 65, 90, 120, 160, 220, 300)


def _segment_medians(past: np.ndarray) -> np.ndarray:
    """The median of each stretch, which ignores spikes and short holes, and a constant."""
    stretches = np.split(past[:, ::-1], SEGMENT_ENDS, axis=1)[1:]
    return with_intercept(
        np.column_stack(
            [np.median(stretch, axis=1) for stretch in stretches if stretch.shape[1]]
        )
    )


def _normal_equations(block: Block) -> Arrays:
    """Per position, the sums of products over the rows that have it."""
    is_known = ~np.isnan(block.labels)
    levels = block.features
    products = (levels[:, :, None] * levels[:, None, :]).reshape(len(levels), -1)
    return (
        is_known.T.astype(np.float64) @ products,
        np.where(is_known, block.labels, 0).T @ levels,
    )


@dataclass(frozen=True)
class CurveModel:
    """Coefficients as (position, stretch). A position without any example has NaN."""

    coefficients: np.ndarray

    def score(self, rows: DataFrame, into: str = "scores") -> DataFrame:
        curves = map_features(
            lambda past: np.einsum(
                "ns,ps->np", _segment_medians(past), self.coefficients
            )
        )
        return rows.withColumn(into, curves)


def fit_curves(
    examples: DataFrame, n_positions: int, penalty: float = 1.0
) -> CurveModel:
    """Learn in one pass from rows with a unique `key`, their past as `features`, and `targets` that may be null."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pieces := [
            (
                batch["key"].to_numpy(),
                _segment_medians(to_matrix(batch["features"])),
                to_matrix(batch["targets"]),
            )
            for batch in filter(len, batches)
        ]:
            yield arrays_to_record_batch(map(np.concatenate, zip(*pieces)))

    n_rows = examples.count()
    width = len(SEGMENT_ENDS)
    coefficients = np.full((n_positions, width), np.nan)
    if n_rows:
        count = task_count(
            examples,
            n_rows,
            MIN_BLOCK_ROWS,
            MAX_BLOCK_BYTES / (8 * (3 * n_positions + width**2)),
        )
        dealt = (
            examples.select("key", "features", "targets")
            .repartition(count, "key")
            .sortWithinPartitions("key")
        )
        packed = dealt.mapInArrow(pack, "arrays binary").withColumn(
            "block_no", F.spark_partition_id()
        )
        squares, moments = Blocks(materialize(packed), count).total(_normal_equations)
        is_learned = squares[:, -1] > 0
        systems = squares[is_learned].reshape(-1, width, width) + penalty * np.diag(
            [*[1] * (width - 1), 0]
        )
        coefficients[is_learned] = (
            np.linalg.pinv(systems, hermitian=True) @ moments[is_learned, :, None]
        )[:, :, 0]
    return CurveModel(coefficients)

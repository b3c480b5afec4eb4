"""Trees compare features by quantile bin, so a row shrinks to one byte per feature.

Without any edges, every single-precision value is a bin of its own, whose four-byte code sorts as the value does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from strataline.functions.arrays import literal_array
from strataline.functions.hashing import SEED, seeded_hash
from strataline.models.base import TrainingSet
from strataline.models.batches import to_matrix
from strataline.models.blocks import MIN_BLOCK_ROWS, Blocks
from strataline.operators.sampling import take_small_sample

# No bin lies above this cut, so a node that has it sends every row left.
NO_SPLIT = 255
# Values are counted in cells that widen by this share with their distance from a typical value of the feature.
CELL_GROWTH = 1 / 64
CENTRE_SAMPLE_ROWS = 33
# What a row needs besides its bins while trees are grown: its label, seed, margins and place in the tree.
WORKING_BYTES = 100

_SIGN_BIT = np.uint32(2**31)


def to_codes(values: np.ndarray) -> np.ndarray:
    """Values beyond the range of single precision count as its ends, and both zeros get one code."""
    largest = np.finfo(np.float32).max
    bits = (values.clip(-largest, largest).astype(np.float32, order="C") + 0).view(
        np.uint32
    )
    return np.where(bits < _SIGN_BIT, bits | _SIGN_BIT, ~bits)


def to_values(codes: np.ndarray) -> np.ndarray:
    return (
        np.where(codes < _SIGN_BIT, ~codes, codes ^ _SIGN_BIT)
        .view(np.float32)
        .astype(np.float64)
    )


def to_bins(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Per value, the number of its feature's edges that lie below it, or its code if there are no edges."""
    if not edges.shape[1]:
        return to_codes(features)
    bins = np.empty(features.shape, np.uint8)
    for place, feature_edges in enumerate(edges):
        bins[:, place] = feature_edges.searchsorted(features[:, place])
    return bins


def accumulate_bins(histogram: np.ndarray) -> np.ndarray:
    """Turn a histogram, bins first, into running totals in place. This is many times faster than `np.cumsum`."""
    for earlier, later in zip(histogram, histogram[1:]):
        later += earlier
    return histogram


def compute_bin_edges(train: TrainingSet, n_bins: int) -> np.ndarray:
    """Per feature, up to `n_bins - 1` rising edges near its quantiles, padded with infinity.

    They follow from counts of all rows in fixed cells. Unlike a sketch, counts do not depend on the order of the rows.
    """
    typical = take_small_sample(
        train.rows, seeded_hash(SEED, "centre", "key"), CENTRE_SAMPLE_ROWS, train.n_rows
    )
    centres = np.median(
        to_matrix(typical.select("features").toArrow()["features"]), axis=0
    )
    gap = F.col("value") - literal_array(centres.tolist(), "double")[F.col("feature")]
    of_feature = Window.partitionBy("feature")

    def quantiles_in(n_rows: Column) -> Column:
        return F.least(F.floor(n_rows * n_bins / train.n_rows), F.lit(n_bins - 1))

    # An edge at the maximum separates nothing. One at the minimum still tells a nearly constant feature apart.
    edge = F.when(F.col("up_to") < train.n_rows, F.col("high")).when(
        F.col("lowest") < F.col("high"), F.col("lowest")
    )
    found = (
        train.rows.select(F.posexplode_outer("features").alias("feature", "value"))
        .groupBy("feature", F.signum(gap), F.ceil(F.log(F.abs(gap)) / CELL_GROWTH))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "up_to": F.sum("size").over(of_feature.orderBy("low")),
                "lowest": F.min("low").over(of_feature),
            }
        )
        .filter(
            quantiles_in(F.col("up_to")) > quantiles_in(F.col("up_to") - F.col("size"))
        )
        .groupBy("feature")
        .agg(F.collect_set(edge))
    )
    edges = np.full((train.n_features, n_bins - 1), np.inf)
    for feature, distinct in found.collect():
        edges[feature, : len(distinct)] = sorted(distinct)
    return edges


@dataclass(frozen=True)
class BinnedSet:
    """A training set as blocks of bins, with each feature's bin `edges`, padded with infinity, and if it `varies`."""

    train: TrainingSet
    edges: np.ndarray
    varies: np.ndarray
    row_bytes: int
    blocks: Blocks

    @classmethod
    def of(
        cls,
        train: TrainingSet,
        n_bins: int | None,
        working_bytes: int = WORKING_BYTES,
        least_rows: int = MIN_BLOCK_ROWS,
    ) -> BinnedSet:
        """Without `n_bins`, the blocks hold the codes of the values."""
        if n_bins is not None and not 2 <= n_bins <= NO_SPLIT + 1:
            raise ValueError(f"The number of bins must lie in 2..{NO_SPLIT + 1}")
        found = compute_bin_edges(train, n_bins or 2)
        edges, value_bytes = (found, 1) if n_bins else (found[:, :0], 4)
        row_bytes = value_bytes * train.n_features + working_bytes
        blocks = Blocks.pack_narrowed(
            train, partial(to_bins, edges), row_bytes, least_rows
        )
        return cls(train, edges, np.isfinite(found[:, 0]), row_bytes, blocks)

"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A pivot is a fixed reference fingerprint. By the triangle inequality, two fingerprints within Hamming distance `r`
differ by at most `r` in their distance to every pivot. A pair is therefore pruned if any of its pivot distances differ
by more than `r`, and the exact Hamming distance is computed only for the remaining candidates.

Pivot distances also serve as blocking keys. Given an origin and 32 pivots that differ from it in disjoint pairs of
bits, flipping one fingerprint bit changes only one pivot's distance relative to the origin's. With the pivots split
into `r + 1` bands, a close pair must match on at least one whole band, and rows that match on a band form a cell.
Oversized cells are split recursively with new pivots until all fit the size limit. No close pair is missed,
regardless of corpus size or skew.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.llm.components import connected_components, compute_spanning_edges
from strataline.llm.corpus import row_key, replicate_documents
from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
N_PIVOTS = 32
MAX_CELL_ROWS = 1_024
# Each extra bit of distance makes cells coarser and increases row replication; above this the search is impractical.
MAX_SUPPORTED_DISTANCE = 7

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: a bitwise majority vote over the XXH64 hashes of its word shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(hash_batch, "long")(text.cast("binary"))


def _split_cells(cells: DataFrame, level: int, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one subcell per band of this level's pivots."""

    def distance_sql(pivot: int) -> str:
        return f"bit_count(fingerprint ^ {int.from_bytes(pivot.to_bytes(8), signed=True)}L)"

    rng = random.Random(level)
    origin = rng.getrandbits(64)
    bits = rng.sample(range(64), 64)
    pivots = [
        origin ^ (1 << first) ^ (1 << second)
        for first, second in zip(bits[::2], bits[1::2])
    ]
    coordinates = [
        f"{distance_sql(pivot)} - {distance_sql(origin)}" for pivot in pivots
    ]
    n_bands = max_distance + 1
    band_hashes = [
        f"xxhash64(cell, {band}, {', '.join(coordinates[band::n_bands])})"
        for band in range(n_bands)
    ]
    return cells.selectExpr(
        f"explode(array({', '.join(band_hashes)})) AS cell", "fingerprint"
    )


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to cells of at most `cell_rows` rows, such that every close pair shares a cell."""
    pending_cells = fingerprints.select(F.lit(0).alias("cell"), "fingerprint")
    finalised_cells = []
    for level in count():
        cells = _split_cells(pending_cells, level, max_distance)
        oversized = materialize(
            cells.groupBy("cell")
            .count()
            .filter(F.col("count") > cell_rows)
            .select("cell")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalised_cells, cells)
        finalised_cells.append(join_summary(cells, oversized, ["cell"], "left_anti"))
        pending_cells = materialize(
            join_summary(cells, oversized, ["cell"], "left_semi")
        )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs in each cell that differ by at most `max_distance` bits.

    Rows are sorted by distance to the first pivot. Each is compared with the rows after it until that distance
    differs by more than `max_distance`.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, N_PIVOTS, np.uint64)
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    rows = np.arange(len(cells))
    offset = 0
    pairs = [np.empty((2, 0), np.int64)]
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(cells)]
        rows = rows[
            (cells[rows] == cells[rows + offset])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        candidate_rows = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        candidates = np.stack(
            [fingerprints[candidate_rows], fingerprints[candidate_rows + offset]]
        )
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= max_distance,
            ]
        )
    return tuple(np.concatenate(pairs, axis=1))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Build (`left`, `right`) edges over distinct fingerprints with the same connected components as all close pairs."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")

    def build_edge_batch(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(compute_spanning_edges(*find_close_pairs(*rows, max_distance))),
            ["left", "right"],
        )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate(
                [
                    carryover,
                    [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()],
                ],
                axis=1,
            )
            complete_cells, carryover = np.split(
                rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
            )
            yield build_edge_batch(complete_cells)
        yield build_edge_batch(carryover)

    cells = partition_into_cells(fingerprints, max_distance, cell_rows)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "left long, right long")
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `row_key`, `fingerprint` and `leader`, the key of its group's first row by id (nulls last)."""
    hashed = materialize(
        docs.select(
            row_key(docs),
            simhash_column(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("is_unnamed"), "row_key")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = materialize(
        join_summary(fingerprints, components, ["fingerprint"], "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .select(
            "fingerprint",
            "rank",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("rank")["row_key"].alias("leader"))
    )
    lookup = materialize(
        join_summary(duplicates, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return join_summary(hashed, lookup, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", "row_key")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest id in its component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Text that is null or has no words gets
    fingerprint 0 and is matched like any other. Grouping depends only on the text, even if ids are duplicated.
    `component_id` is null only if every id in the component is null. Text is never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    return _with_group_representatives(
        docs.select("doc_id", "text"), shingle_words, max_distance
    ).select(
        "row_key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Ties on id are broken by content hash, and only one copy of identical rows is kept.
    """
    with_representatives = _with_group_representatives(
        docs, shingle_words, max_distance
    )
    n_copies = F.max((F.col("row_key") == F.col("leader")).cast("long"))
    return replicate_documents(docs, with_representatives, n_copies)

import random
import re

import numpy as np
import pytest
import xxhash

from strataline.llm.components import connected_components
from strataline.llm.jobs import near_duplicates
from strataline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    partition_into_cells,
)
from strataline.operators import joins
from strataline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    collect_passthrough_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)

ROWS = EDGE_CASE_ROWS + [
    (20 + n, f"{generate_text(20, 500)} {generate_text(n, 3 * n)}", "a")
    for n in range(12)
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(values, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints that form a dense cluster, a long chain and isolated pairs."""
    rng, values = random.Random(1), []
    center = chain_node = rng.getrandbits(64)
    for _ in range(200):
        values.append(center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4)))
        values.append(
            chain_node := chain_node
            ^ (1 << rng.randrange(64))
            ^ (1 << rng.randrange(64))
        )
        values.append(pair_base := rng.getrandbits(64))
        values.append(
            pair_base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_pivot_pruning_keeps_all_close_pairs(distance):
    values = make_clustered_fingerprints()
    left, right = find_close_pairs(
        np.zeros(len(values), np.int64), np.array(values), distance
    )
    assert {
        tuple(sorted(pair)) for pair in zip(left.tolist(), right.tolist())
    } == brute_force_close_pairs(values, distance)


def test_splitting_oversized_cells_preserves_connectivity(spark):
    values = make_clustered_fingerprints()
    fingerprints_df = create_small_df(
        spark, [[value] for value in values], "fingerprint long"
    )
    cell_sizes = (
        partition_into_cells(fingerprints_df, 2, cell_rows=30)
        .groupBy("cell")
        .count()
        .collect()
    )
    assert max(size for _, size in cell_sizes) <= 30 and sum(
        size for _, size in cell_sizes
    ) > 3 * len(values)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    edges = build_fingerprint_edges(fingerprints_df, 2, cell_rows=30).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reference_components(values, edges) == reference_components(
        values, brute_force_close_pairs(values, 2)
    )


def test_connected_components_of_chain_and_star_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(501, 600)]
        + [(-1, -2), (-2, -1), (900, 900)]
    )
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "left long, right long")
        ).collect()
    )
    assert reference_components(actual, actual.items()) == reference_components(
        set(sum(edges, ())) - {900}, edges[:-1]
    )
    assert len(set(actual.values())) == 3


def expected_groups() -> list[tuple]:
    values = [reference_fingerprint(text) for _, text, _ in ROWS]
    groups = reference_components(values, brute_force_close_pairs(values, 2))
    assert max(map(len, groups.values())) > 1
    member_ids = [
        [row[0] for row, other in zip(ROWS, values) if other in groups[value]]
        for value in values
    ]
    canonical_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    return [
        (row[0], f"{value:016x}", canonical_id)
        for row, value, canonical_id in zip(ROWS, values, canonical_ids)
    ]


def test_groups_match_brute_force(spark):
    assert tally(
        find_near_duplicate_groups(with_conflicting_columns(corpus(spark, ROWS)))
    ) == tally(expected_groups())


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(ROWS, expected_groups())
        if doc_id == canonical_id
    }
    assert collect_passthrough_rows(drop_near_duplicates(docs), docs) == tally(
        canonical_rows
    )


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).isEmpty()


def test_job_matches_all_pairs_comparison(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    groups = reference_components(
        fingerprints.values(), brute_force_close_pairs(fingerprints.values(), 2)
    )
    canonical_ids = {
        value: min(doc_id for doc_id in fingerprints if fingerprints[doc_id] in group)
        for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", canonical_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert tally(near_duplicates(spark, tiny_dir)) == tally(expected) and len(
        set(canonical_ids.values())
    ) < len(docs)

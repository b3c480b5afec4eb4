import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from strataline.functions.hashing import SEED, seeded_hash
from strataline.llm.jobs import source_mix
from strataline.llm.mixing import UNITS_PER_COPY, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    collect_passthrough_rows,
    generate_text,
    tally,
)

SOURCES = ["Z"] * 5 + ["a"] * 200 + ["b"] * 30 + ["é"] * 40 + [None] * 25
ROWS = [
    (doc_id, generate_text(doc_id, 1 + doc_id * 7 % 19), source)
    for doc_id, source in enumerate(SOURCES)
]


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            src: (
                3 * sizes[src]
                if src in capped
                else remaining_budget * weights[src] / uncapped_weight
            )
            for src in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_sources_approximate_targets_regardless_of_partitioning(spark, many_partitions):
    plan = plan_mix(corpus(spark, ROWS), (5, 2, 1)).collect()
    sizes = {
        source: sum(
            len(text.split()) for _, text, row_source in ROWS if row_source == source
        )
        for source in SOURCES
    }
    targets = reference_targets(sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert targets["Z"] == 3 * sizes["Z"] and targets["é"] == 3 * sizes["é"]
    for source, target in targets.items():
        source_rows, rate = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert tally(plan_mix(corpus(spark, ROWS[::-1], 1), (5, 2, 1))) == tally(plan)


def test_source_mix_job_matches_reference_sampling(spark, small_dir):
    hash_columns = {
        "order": seeded_hash(SEED, "mixing order", "doc_id", "text"),
        "offset": seeded_hash(SEED, "mixing offset", F.struct("source")),
    }
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .withColumns(hash_columns)
        .toPandas()
    )
    expected = []
    docs["words"] = [len(text.encode().split()) for text in docs.text]
    sizes = docs.groupby("source").words.sum().to_dict()
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))))
    for source, source_docs in docs.sort_values(["words", "order"]).groupby("source"):
        position = int(source_docs.offset.iloc[0]) % UNITS_PER_COPY / UNITS_PER_COPY
        for doc in source_docs.itertuples():
            start = position
            position = position + targets[source] / sizes[source]
            expected.append(
                (doc.doc_id, doc.words * (math.floor(position) - math.floor(start)))
            )
    assert tally(source_mix(spark, small_dir).select("doc_id", "taken")) == tally(
        expected
    )


def test_mix_emits_planned_copies_of_edge_case_rows(awkward):
    weights = {"a": 1, "b": 1, "c": 1, None: 1}
    plan = plan_mix(awkward, weights).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert {(row.source, row.copies) for row in plan if row.source != "a"} == {
        ("b", 3),
        ("c", 0),
        ("é", 0),
        (None, 3),
    }
    mixed = collect_passthrough_rows(mix_sources(awkward, weights), awkward)
    assert set(mixed) <= set(EDGE_CASE_ROWS)
    planned = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((doc_id, source) for doc_id, _, source in mixed.elements()) == planned
    )


def test_empty_input_returns_empty_plan(no_documents):
    assert plan_mix(no_documents, (5, 2, 1)).isEmpty()


def test_rejects_negative_weights(no_documents):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(no_documents, (1, -1))

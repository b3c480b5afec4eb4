import hashlib
import random
from collections import Counter

import pytest

from strataline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_survivors,
    misra_gries,
)
from strataline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    collect_passthrough_rows,
    tally,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, "everywhere", "a") for n in [*range(20), 19]),
    *((200 + n, f"Pair {n // 2}", "b") for n in range(10)),
    *[
        (300, "pair 1", "b"),
        (301, "Pair 1 ", "b"),
        (None, "unnamed", "a"),
        (None, "unnamed", "a"),
    ],
]


def expected_duplicate_group(text: str | None) -> tuple[int | None, int]:
    ids = [
        doc_id for doc_id, other_text, _ in ROWS if (other_text or "") == (text or "")
    ]
    return max((doc_id for doc_id in ids if doc_id is not None), default=None), len(ids)


def test_misra_gries_respects_size_and_error_bounds(spark):
    rng = random.Random(5)
    items = [int(rng.paretovariate(0.5)) % 10_000 for _ in range(5_000)]
    items_df = create_small_df(spark, [[item] for item in items], "item long")
    estimated_counts = dict(
        misra_gries(items_df, len(items), n_counters=15, block_rows=100).collect()
    )
    assert 3 <= len(estimated_counts) <= 15
    assert all(
        0 <= count - estimated_counts.get(item, 0) <= len(items) / 16
        for item, count in Counter(items).items()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = create_small_df(
        spark,
        [(doc_id, text or "") for doc_id, text, _ in ROWS],
        "doc_id long, digest string",
    )
    assert tally(find_heavy_hitter_survivors(digests, n_counters=3)) == tally(
        [("everywhere", 119, 21)]
    )


@pytest.mark.parametrize("n_counters", [1, 3, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, n_counters):
    expected = [
        (
            doc_id,
            *expected_duplicate_group(text),
            doc_id == expected_duplicate_group(text)[0],
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, _ in ROWS
    ]
    assert tally(
        find_exact_duplicate_groups(
            with_conflicting_columns(corpus(spark, ROWS)), n_counters
        )
    ) == tally(expected)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    expected = {row for row in ROWS if row[0] == expected_duplicate_group(row[1])[0]}
    assert collect_passthrough_rows(
        drop_exact_duplicates(docs, n_counters=3), docs
    ) == tally(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_exact_duplicate_groups(no_documents).isEmpty()
        and drop_exact_duplicates(no_documents).isEmpty()
    )

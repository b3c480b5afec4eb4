import random
from collections import Counter

import numpy as np
import pytest

from strataline.llm import order_minhash
from strataline.llm.jobs import document_fingerprints
from strataline.llm.order_minhash import (
    OrderMinHash,
    fingerprint_documents,
    compute_signature,
)
from strataline.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, tally

GOLDEN, WORD_RANGE = 0x9E3779B1, 2**32


def mix_hash(value: int) -> int:
    value %= WORD_RANGE
    value = (value ^ value >> 16) * 0x85EBCA6B % WORD_RANGE
    value = (value ^ value >> 13) * 0xC2B2AE35 % WORD_RANGE
    return value ^ value >> 16


def reference_signature(text: str, sketch: OrderMinHash) -> str:
    occurrences = Counter()
    kmer_hashes = []
    slots = []
    for stop in range(1, len(text) + 1):
        kmer = text[max(stop - sketch.k, 0) : stop]
        value = (
            sum(
                mix_hash(ord(char) + 1) * GOLDEN**power
                for power, char in enumerate(kmer[::-1])
            )
            % WORD_RANGE
        )
        kmer_hashes.append(mix_hash(value + occurrences[value] * GOLDEN) | 1)
        occurrences[value] += 1
    for (multiplier,) in sketch.multipliers().tolist():
        ranked = sorted(
            range(len(kmer_hashes)),
            key=lambda pos: kmer_hashes[pos] * multiplier % WORD_RANGE,
        )
        slot = 0
        for pos in sorted(ranked[: sketch.tuple_size]):
            slot = mix_hash(slot + kmer_hashes[pos] * multiplier)
        slots.append(f"{slot % 2**16:04x}")
    return "".join(slots)


def compute_similarities(spark, pairs, sketch=OrderMinHash(n_slots=512)):
    pairs_df = create_small_df(spark, pairs, "one string, other string").coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            sketch.likeness(*map(sketch.fingerprint, pairs_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(3, 4, 5, seed=1), OrderMinHash(1, 1, 7)]
)
@pytest.mark.parametrize("ranks_at_once", [2**18, 20])
def test_signatures_match_reference(monkeypatch, sketch, ranks_at_once):
    monkeypatch.setattr(order_minhash, "RANKS_AT_ONCE", ranks_at_once)
    for text in [
        "",
        "\x00",
        "a",
        "ab",
        "a" * 50,
        "abc" * 40 + "🙂",
        generate_text(1, 90),
    ]:
        assert compute_signature(
            text, sketch.k, sketch.tuple_size, sketch.multipliers()
        ) == reference_signature(text, sketch)


def test_fingerprints_every_edge_case_row(awkward, no_documents):
    sketch = OrderMinHash(n_slots=4)
    expected = [
        (doc_id, len(text or ""), reference_signature(text or "", sketch))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert tally(fingerprint_documents(awkward, sketch)) == tally(expected)
    assert fingerprint_documents(no_documents).isEmpty()


def test_similarity_decreases_with_edit_rate(spark):
    text = generate_text(1, 600)
    rng = random.Random(0)
    edited = [
        "".join("#" if rng.random() < edit_rate else char for char in text)
        for edit_rate in (0, 0.005, 0.03, 0.1)
    ]
    scores = compute_similarities(
        spark, [(text, other) for other in [*edited, generate_text(2, 600)]]
    )
    assert (
        scores[0] == 1
        and scores[1] > 0.75
        and scores[-1] < 0.02
        and (np.diff(scores) < 0).all()
    )
    assert compute_similarities(spark, [(None, ""), ("", "a")]) == [1, 0]


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500).upper()
    pairs = [(first + second, second + first), (first * 2, first * 4)]
    assert compute_similarities(spark, pairs) == pytest.approx([0.5, 0.25], abs=0.07)
    assert compute_similarities(
        spark, pairs, OrderMinHash(tuple_size=1, n_slots=512)
    ) == pytest.approx([1, 0.5], abs=0.07)


def test_multi_megabyte_text_is_not_truncated(spark):
    letters = (
        np.random.default_rng(0)
        .integers(97, 123, 5 * 10**6, np.uint8)
        .tobytes()
        .decode()
    )
    pair = letters[: 4 * 10**6], letters[: 3 * 10**6] + letters[4 * 10**6 :]
    assert compute_similarities(
        spark, [pair], OrderMinHash(n_slots=256)
    ) == pytest.approx([0.6**2], abs=0.09)


def test_job_assigns_same_fingerprint_to_identical_texts(spark, small_dir):
    joined_df = document_fingerprints(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )
    distinct = {(row.text, row.fingerprint) for row in joined_df.collect()}
    assert (
        len(dict(distinct))
        == len(distinct)
        < 1.02 * len({fingerprint for _, fingerprint in distinct})
    )

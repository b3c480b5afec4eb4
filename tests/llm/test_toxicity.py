import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataline.llm import toxicity
from strataline.llm.jobs import toxicity_scores
from strataline.llm.toxicity import (
    SIGNIFICANCE_THRESHOLD,
    SMOOTHING,
    drop_toxic,
    fit_toxicity,
    hashed_ngrams,
    compute_log_count_ratios,
    score_toxicity,
)
from strataline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    collect_passthrough_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)

# Synthetic toxic word used as test data.
TOXIC_WORD = "grozzwick"
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            100 + n,
            f"{generate_text(n, 40)} {TOXIC_WORD * (n % 5 == 0)} {generate_text(-n, 20)}",
            None,
        )
        for n in range(100)
    ]
    labels = [(100 + n, int(n % 5 == 0)) for n in range(100)] + [
        (100, 0),
        (None, 1),
        (1, None),
        (3, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(corpus(spark, rows + EDGE_CASE_ROWS)),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_log_count_ratios_match_reference(spark):
    examples = [
        (1, f"you {TOXIC_WORD} {TOXIC_WORD}"),
        (1, TOXIC_WORD.upper()),
        (0, "you are kind"),
        (0, ""),
    ]
    buckets, ratios = compute_log_count_ratios(
        create_small_df(spark, examples, "label int, text string"), -math.inf
    )
    labeled_ngrams = [
        (label, set(hashed_ngrams(text).tolist())) for label, text in examples
    ]
    assert buckets.tolist() == sorted(
        set.union(*(ngrams for _, ngrams in labeled_ngrams))
    )
    totals = [
        1 + sum(len(ngrams) for label, ngrams in labeled_ngrams if label == class_id)
        for class_id in (0, 1)
    ]

    def likelihood(bucket, class_id):
        count = sum(
            bucket in ngrams for label, ngrams in labeled_ngrams if label == class_id
        )
        return (count + SMOOTHING * totals[class_id] / sum(totals)) / totals[class_id]

    np.testing.assert_allclose(
        ratios,
        [math.log(likelihood(bucket, 1) / likelihood(bucket, 0)) for bucket in buckets],
    )


def test_counts_exceeding_one_byte_are_independent_of_partitioning(
    spark, many_partitions, monkeypatch
):
    rows = [
        (n % 2, f"always {generate_text(n, 5)} {TOXIC_WORD * (n % 2)}")
        for n in range(700)
    ]
    examples = create_small_df(spark, rows, "label int, text string")
    expected = compute_log_count_ratios(examples.coalesce(1), -math.inf)
    monkeypatch.setattr(toxicity, "RUN_TASKS", 3)
    np.testing.assert_equal(
        compute_log_count_ratios(examples.repartition(7), -math.inf), expected
    )


@pytest.mark.parametrize("n_texts", [25, 120])
def test_scores_match_reference_logistic_regression_across_dataset_sizes(
    spark, n_texts
):
    texts = [
        f"{generate_text(n, 20 + n)} {TOXIC_WORD * (n % 4 == 0)}"
        for n in range(n_texts)
    ]
    is_toxic = np.array([n % 4 == 0 or n == 7 for n in range(n_texts)])
    buckets = np.unique(np.concatenate(list(map(hashed_ngrams, texts))))
    counts = np.array(
        [
            np.bincount(buckets.searchsorted(hashed_ngrams(text)), None, len(buckets))
            for text in texts
        ]
    )
    doc_freq = np.array(
        [(counts[~is_toxic] > 0).sum(axis=0), (counts[is_toxic] > 0).sum(axis=0)]
    )
    class_shares = (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
    is_significant = (
        2
        * (
            doc_freq
            * np.log(np.maximum(doc_freq, 1) / (doc_freq.sum(axis=0) * class_shares))
        ).sum(axis=0)
        >= SIGNIFICANCE_THRESHOLD
    )
    ratios = np.diff(np.log(doc_freq / class_shares + SMOOTHING), axis=0)
    scaled = counts * ratios * np.sqrt([[1000 / (len(text) + 300)] for text in texts])
    features = np.column_stack([scaled[:, is_significant], np.ones(n_texts)])
    penalty = np.diag([1] * is_significant.sum() + [0])
    weights = np.zeros(len(penalty))
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + penalty @ weights
        )

    docs = corpus(spark, [(n, text, None) for n, text in enumerate(texts)])
    model = fit_toxicity(
        docs,
        create_small_df(spark, list(enumerate(is_toxic.astype(int))), LABEL_SCHEMA),
    )
    np.testing.assert_array_equal(model.buckets, buckets[is_significant])
    np.testing.assert_allclose(
        score_toxicity(docs, model).toPandas().sort_values("doc_id").score,
        probs,
        atol=2e-3,
    )


def test_keeps_all_significant_ngrams(spark):
    # Synthetic random text, which has far more distinct n-grams than natural language.
    toxic_text, clean_text = (
        "".join(np.random.default_rng(seed).choice(list("abcdefghijklmnop"), 10_000))
        for seed in (0, 1)
    )
    examples = [
        (label, f"{text} {n}")
        for label, text in enumerate([clean_text, toxic_text])
        for n in range(12)
    ]
    buckets, _ = compute_log_count_ratios(
        create_small_df(spark, examples, "label int, text string")
    )
    assert len(buckets) > 40_000
    np.testing.assert_array_equal(
        buckets, np.setxor1d(hashed_ngrams(toxic_text), hashed_ngrams(clean_text))
    )


@pytest.mark.parametrize("max_fit_rows", [40, 1_000])
def test_duplicate_texts_do_not_change_model(spark, max_fit_rows):
    def fit_model(rows):
        labels = create_small_df(
            spark,
            [(doc_id, int(TOXIC_WORD in text)) for doc_id, text, _ in rows],
            LABEL_SCHEMA,
        )
        return fit_toxicity(corpus(spark, rows), labels, max_fit_rows=max_fit_rows)

    rows = [
        (n, f"{generate_text(n, 40)} {TOXIC_WORD * (n % 5 == 0)}", None)
        for n in range(60)
    ]
    baseline = fit_model(rows)
    with_duplicates = fit_model(
        rows + [(-n, rows[0][1], None) for n in range(30)] + [rows[1]] * 30
    )
    np.testing.assert_array_equal(with_duplicates.buckets, baseline.buckets)
    np.testing.assert_allclose(
        [with_duplicates.intercept, *with_duplicates.weights],
        [baseline.intercept, *baseline.weights],
        atol=1e-6,
    )


def test_detects_toxicity_at_end_of_text_and_drops_only_toxic_rows(spark, model):
    toxic_rows = [
        (
            50,
            f"{generate_text(50, 300)} {TOXIC_WORD.upper()}S, {TOXIC_WORD}ed {TOXIC_WORD}",
            "a",
        ),
        (None, TOXIC_WORD, None),
    ]
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS + toxic_rows))
    assert collect_passthrough_rows(drop_toxic(docs, model), docs) == tally(
        EDGE_CASE_ROWS
    )


def test_scores_every_edge_case_row(awkward, no_documents, model):
    rows = score_toxicity(awkward, model).collect()
    assert tally([[row.doc_id] for row in rows]) == tally(
        [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (3, 4, 5)}) == 1
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, awkward, labels, predicted):
    rows = score_toxicity(
        awkward, fit_toxicity(awkward, create_small_df(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert len({row.score for row in rows}) == 1 and rows[0].predicted == predicted


def test_held_out_recall_and_false_positive_rate(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_classifier_is_robust_to_heavily_duplicated_long_toxic_text(
    spark, small_dir, tmp_path
):
    data_dir = Path(small_dir).with_name("sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    longest_text = (
        docs.join(labels.where("toxic = 1"), "doc_id")
        .orderBy(F.length("text").desc(), "doc_id")
        .first()
        .text
    )
    duplicate_ids = spark.range(10**9, 10**9 + docs.count() // 2)
    docs.union(duplicate_ids.select("id", F.lit(longest_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.union(duplicate_ids.select("id", F.lit(1))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01

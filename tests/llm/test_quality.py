import math
import re
from collections import Counter

import numpy as np
import pytest

from strataline.llm.jobs import quality_verdicts
from strataline.llm.quality import (
    PRIOR_PER_BUCKET,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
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

ROWS = EDGE_CASE_ROWS + [
    (20, "a a a a", "a"),
    (21, "a b c x a b c d\n\n \n \nq #*$%&|<>!\nq #*$%&|<>!\nq #*$%&|<>! ", "a"),
    (22, f"{generate_text(22, 30)} {generate_text(22, 30)}", "a"),
    (23, " ".join(f"w{n}" for n in [*range(13), *range(13), *range(20, 46)]), "a"),
]


def reference_statistics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_only_heuristic_rules_apply_without_trusted_documents(spark, no_documents):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    ratios = fit_log_ratios(docs, no_documents, n_buckets=64)
    row_stats = [(row, reference_statistics(row[1])) for row in ROWS]
    assert tally(evaluate_quality(docs, ratios)) == tally(
        [(row[0], *stats, not stats[-1], 0) for row, stats in row_stats]
    )
    assert collect_passthrough_rows(drop_low_quality(docs, ratios), docs) == tally(
        [row for row, stats in row_stats if not stats[-1]]
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    texts = {1: "a b a b c", 2: "a z z z", 3: "c"}
    n_buckets = 4096
    docs = corpus(spark, [(doc_id, text, None) for doc_id, text in texts.items()])
    ratios = fit_log_ratios(
        docs, create_small_df(spark, [[1], [1], [None]], "doc_id long"), n_buckets
    )
    ngrams = {
        doc_id: [*text.split(), *zip(text.split(), text.split()[1:])]
        for doc_id, text in texts.items()
    }
    raw_counts = Counter(sum(ngrams.values(), []))
    trusted_counts = Counter(ngrams[1])
    prior = PRIOR_PER_BUCKET * n_buckets

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (trusted_counts[ngram] + prior * raw_prob)
            / (trusted_counts.total() + prior)
            / raw_prob
        )

    expected = {
        doc_id: np.mean(list(map(log_ratio, doc_ngrams)))
        for doc_id, doc_ngrams in ngrams.items()
    }
    assert {
        row.doc_id: row.score for row in evaluate_quality(docs, ratios).collect()
    } == pytest.approx(expected, abs=1e-6)


def test_keeps_held_out_high_quality_documents_and_drops_low_quality(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs, fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 5 > 0"))
    )
    rows = (
        quality_df.where("NOT base_failed")
        .join(labels.where("quality = 0 OR doc_id % 5 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.2


def test_job_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir):
    plan = (
        quality_verdicts(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_empty_input_returns_empty_result(no_documents):
    assert evaluate_quality(
        no_documents, fit_log_ratios(no_documents, no_documents, n_buckets=8)
    ).isEmpty()

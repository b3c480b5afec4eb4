"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens the regularization of discriminative n-grams and strengthens it for the
others. Character n-grams need no vocabulary and also match inflected or concatenated words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataline.functions.hashing import SEED, seeded_hash
from strataline.llm.text import text_or_empty
from strataline.models.batches import iter_row_arrays, arrays_to_record_batch
from strataline.models.exact_sums import narrowed
from strataline.operators.joins import join_summary
from strataline.operators.partitions import task_count
from strataline.sources.storage import materialize

THRESHOLD = 0.3
NGRAM_SIZES = (3, 4, 5, 6)
HASH_BITS = 22
# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Pseudocount added to every n-gram, split between the classes in proportion to their sizes.
SMOOTHING = 2.0
# Counts are shuffled as one row per BUCKETS_PER_RANGE buckets, and pre-aggregated in groups of RUN_TASKS tasks.
BUCKETS_PER_RANGE = 2**16
RUN_TASKS = 256

_PACKED_COUNTS_SCHEMA = "first long, arrays binary"
_EXAMPLES_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


def hashed_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram, after lowercasing the text and normalizing whitespace."""
    code_points = np.frombuffer(
        f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4"
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * 0x9E3779B1
        if size in NGRAM_SIZES:
            buckets.append(hashes >> (32 - HASH_BITS))
        hashes ^= hashes >> 15
    return np.concatenate(buckets)


def _length_scale(text: str) -> float:
    """Return the length normalization factor for a text's n-gram counts.

    Noise from chance matches grows with the square root of the text length, so counts are divided by it. The offset
    makes a short phrase count as about 300 characters.
    """
    return math.sqrt(1000 / (len(text) + 300))


def _build_lookup_table(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    table = np.zeros(2**HASH_BITS, values.dtype)
    table[buckets] = values
    return table


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected hash buckets, their weights (coefficient * log-count ratio) and intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Nulls are scored as empty text, by the intercept only."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = _build_lookup_table(self.buckets, self.weights.astype(np.float32))
            for batch in batches:
                texts = (scalar.as_py() or "" for scalar in batch)
                sums = [
                    weights.take(hashed_ngrams(doc)).sum(dtype=float)
                    * _length_scale(doc)
                    for doc in texts
                ]
                yield pa.array(
                    np.exp(-np.logaddexp(0, -self.intercept - np.array(sums)))
                )

        return F.arrow_udf(score_batches, "double")(text)


def _pack_counts(first: int, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize the bucket range starting at `first` as a bitmap of nonzero buckets and their per-class counts."""
    is_nonzero = counts.any(axis=0)
    return arrays_to_record_batch(
        [np.packbits(is_nonzero), narrowed(counts.compress(is_nonzero, axis=1))],
        first=first,
    )


def _sum_packed_counts(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum packed counts incrementally by bucket range, so that a task holds at most one full count table."""
    totals = defaultdict(lambda: np.zeros((2, BUCKETS_PER_RANGE), np.int64))
    for batch in batches:
        for first, (bitmap, counts) in zip(
            batch["first"].to_pylist(), iter_row_arrays(batch)
        ):
            totals[first][:, np.unpackbits(bitmap).view(bool)] += counts
    return totals


def _compute_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the clean and toxic examples that have at least one n-gram in each hash bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**HASH_BITS), np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                counts[label][hashed_ngrams(text.as_py())] += 1
        for first in range(0, 2**HASH_BITS, BUCKETS_PER_RANGE):
            if (range_counts := counts[:, first : first + BUCKETS_PER_RANGE]).any():
                yield _pack_counts(first, range_counts)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_counts(first, counts)
            for first, counts in _sum_packed_counts(batches).items()
        )

    def unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, counts in _sum_packed_counts(batches).items():
            offsets = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                {
                    "bucket": first + offsets,
                    "clean": counts[0, offsets],
                    "toxic": counts[1, offsets],
                }
            )

    partial_df = examples_df.select("label", "text").mapInArrow(
        count_partition, _PACKED_COUNTS_SCHEMA
    )
    by_run_df = partial_df.withColumn(
        "run", F.floor(F.spark_partition_id() / RUN_TASKS)
    ).repartition("first", "run")
    by_range_df = by_run_df.mapInArrow(merge_counts, _PACKED_COUNTS_SCHEMA).repartition(
        "first"
    )
    return by_range_df.mapInArrow(unpack_counts, "bucket long, clean long, toxic long")


def compute_log_count_ratios(
    examples_df: DataFrame, min_g_statistic: float = SIGNIFICANCE_THRESHOLD
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that differ significantly by class, sorted, and their log(P(b | toxic) / P(b | clean))."""
    counts_df = materialize(_compute_document_frequencies(examples_df))
    n_clean, n_toxic = (
        (total or 0) + 1
        for total in counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    priors = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (doc_freq * priors[name]))
        for name in priors
    )
    log_clean, log_toxic = (
        F.log(F.col(name) / priors[name] + SMOOTHING) for name in priors
    )
    stats_df = counts_df.select(
        "bucket", g_statistic.alias("evidence"), (log_toxic - log_clean).alias("ratio")
    )
    significant = (
        stats_df.where(F.col("evidence") >= min_g_statistic).toArrow().sort_by("bucket")
    )
    return significant["bucket"].to_numpy(), significant["ratio"].to_numpy()


def _vectorize_examples(
    examples_df: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    schema = to_arrow_schema(_EXAMPLES_SCHEMA)

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_to_feature_id = _build_lookup_table(
            buckets, np.arange(1, len(buckets) + 1, dtype=np.int32)
        )

        def to_sparse_vector(text: str) -> dict:
            feature_ids = bucket_to_feature_id.take(hashed_ngrams(text))
            indices, counts = np.unique(
                feature_ids[feature_ids > 0] - 1, return_counts=True
            )
            values = counts * ratios[indices] * _length_scale(text)
            return {
                "type": 0,
                "size": len(buckets),
                "indices": indices,
                "values": values,
            }

        for batch in batches:
            vectors = [to_sparse_vector(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                {"label": batch["label"], "features": vectors}, schema
            )

    return examples_df.select("label", "text").mapInArrow(
        vectorize_batches, _EXAMPLES_SCHEMA
    )


def _deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per `digest` of a labelled text, with its majority `label` and minimum `doc_id`.

    `is_repeated` indicates whether that `doc_id` has the text in more than one row.
    """
    id_counts_df = (
        join_summary(texts, labels, ["doc_id"])
        .groupBy("digest", "doc_id", "label")
        .count()
    )
    return id_counts_df.groupBy("digest").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label"),
        F.min("doc_id").alias("doc_id"),
        (F.min_by("count", "doc_id") > 1).alias("is_repeated"),
    )


def _build_examples(texts: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one `label` and `text` for each selected row from `_deduplicate_labelled_texts`.

    Only rows flagged `is_repeated` need to be deduplicated after the join.
    """
    joined_df = join_summary(texts, selected_df, ["doc_id", "digest"]).select(
        "label", "text", "is_repeated"
    )
    if selected_df.where("is_repeated").isEmpty():
        return joined_df
    return joined_df.where("NOT is_repeated").unionByName(
        joined_df.where("is_repeated").distinct()
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = 50_000, penalty: float = 1.0
) -> ToxicityModel:
    """Train on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1), using only their text as features.

    Labelled texts are deduplicated, so each distinct text is one example. The log-count ratios use all examples.
    The coefficients are fitted with an L2 `penalty` on a hash-based sample of at most `max_fit_rows` examples.
    Null ids and null labels are ignored. An id with conflicting labels is toxic, and a text is toxic if at least half
    of its labelled ids are. If a class is missing or no n-gram is significant, the model predicts a constant score:
    approximately the fraction of toxic examples, which is 0 if there are none.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    labels = materialize(labels.groupBy("doc_id").agg(F.max("label").alias("label")))
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    deduped_df = materialize(_deduplicate_labelled_texts(texts.drop("text"), labels))
    n_examples, n_toxic = deduped_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior_log_odds = math.log((n_toxic + 1e-6) / (n_examples - n_toxic + 1e-3))
    buckets, ratios = compute_log_count_ratios(_build_examples(texts, deduped_df))
    if not (0 < n_toxic < n_examples and len(buckets)):
        return ToxicityModel(buckets[:0], ratios[:0], prior_log_odds)

    n_rows = min(n_examples, max_fit_rows)
    sample_df = materialize(
        deduped_df.orderBy(seeded_hash(SEED, "toxicity", "digest")).limit(max_fit_rows)
    )
    # Repartition and materialize the texts rather than their feature vectors, which can be several times larger.
    examples_df = materialize(
        _build_examples(texts, sample_df).repartition(
            task_count(sample_df, n_rows, 10_000, 100_000)
        )
    )
    train_df = _vectorize_examples(examples_df, buckets, ratios)
    lr_model = LogisticRegression(
        regParam=penalty / n_rows, standardization=False, maxIter=60, tol=1e-4
    ).fit(train_df)
    return ToxicityModel(
        buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for every row, including duplicates.

    Texts are never truncated and nulls are treated as empty. Other columns are ignored; empty input returns no rows.
    """
    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns. Does not shuffle."""
    return docs.where(model.score(F.col("text")) < threshold)

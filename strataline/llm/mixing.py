"""Mix sources to target weights using systematic sampling.

Within a source, documents get consecutive intervals whose lengths equal their expected copy counts. The intervals are
shifted by one random offset, and a document is emitted once per integer in its interval. This rounds its expected count
up or down without bias. Documents are sorted by size, which keeps each source within one document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.functions.arrays import literal_array
from strataline.functions.hashing import SEED, seeded_hash
from strataline.llm.corpus import row_key, replicate_documents
from strataline.llm.text import WORD_PATTERN, text_or_empty
from strataline.operators.joins import join_summary
from strataline.operators.ordering import with_row_index, with_preceding_sums
from strataline.sources.storage import materialize
from strataline.sources.tables import create_small_df

MAX_REPEATS = 3
# Fixed-point scale for expected copy counts, so that prefix sums are exact regardless of summation order.
UNITS_PER_COPY = 10**12

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_small_df(
            sources.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = sources.join(
            F.broadcast(weights_df),
            F.col("source.name").eqNullSafe(F.col("name")),
            "left",
        )
        return weighted.drop("name").fillna(0.0, "weight")
    weight_cycle = literal_array(map(float, weights), "double")
    return sources.withColumn(
        "weight", weight_cycle[(F.col("source_no") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, fraction: float, max_repeats: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = fraction * F.sum(size) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _sample_copy_counts(
    docs: DataFrame, weights: Weights, fraction: float, max_repeats: float, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, fraction, max_repeats) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, fraction or repeat limit"
        )
    # Wrap the source in a struct to get a null-safe join key.
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    tiebreaker = seeded_hash(seed, "mixing order", "doc_id", "text").alias("shuffled")
    doc_sizes = materialize(docs.select(row_key(docs), source, size, tiebreaker))

    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_row_index(
        sources, [F.col("source.name").asc_nulls_last()], "source_no"
    )
    sources = _with_targets(_with_weights(sources, weights), fraction, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(seeded_hash(seed, "mixing offset", "source"), F.lit(UNITS_PER_COPY))
    sources = sources.withColumns(
        {"expected": (rate * UNITS_PER_COPY).cast("decimal(20, 0)"), "offset": offset}
    )

    intervals = join_summary(doc_sizes, materialize(sources), ["source"])
    intervals = with_preceding_sums(
        intervals, ["source_no"], ["size", "shuffled", "row_key"], ["expected"]
    )
    start = "(offset + expected_before)"
    return intervals.withColumn(
        "copies",
        F.expr(
            f"({start} + expected) div {UNITS_PER_COPY} - {start} div {UNITS_PER_COPY}"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken`, `copies` and `source`. Sizes,
    `target` and `taken` are word counts.

    `weights` is either a mapping from `source` name to weight (default 0) or a sequence that is cycled over the sources
    in code point order, nulls last. The total budget is `fraction` of all words, and each source is capped at
    `max_repeats` times its own size. Null is a separate source, a null text has size 0, and a source with no words
    contributes nothing. Null ids and duplicate rows are sampled normally. Ties in size are broken by a seeded hash, so
    results are deterministic regardless of partitioning. Texts are never truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    copy_counts = _sample_copy_counts(
        docs.select("doc_id", "text", "source"), weights, fraction, max_repeats, seed
    )
    sampled_words = F.col("size") * F.col("copies")
    source = F.col("source.name")
    return copy_counts.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        source.alias("source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Apply the sampling plan from `plan_mix`, emitting each row with all its columns once per copy."""
    return replicate_documents(
        docs,
        _sample_copy_counts(docs, weights, fraction, max_repeats, seed),
        F.sum("copies"),
    )

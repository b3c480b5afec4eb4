"""Quality filtering with native Spark expressions: two heuristic rules, then a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to trusted documents and
another to the raw corpus (Xie et al., 2023). A document's score is its mean log-likelihood ratio per n-gram. It is
near 0 for text that resembles the trusted documents, and well below 0 for text found only in the raw corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.llm.corpus import row_key, replicate_documents
from strataline.llm.text import WORD_PATTERN, let, text_or_empty, split_words
from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"

N_BUCKETS = 65_536
# Smooth the trusted counts with this many pseudo-counts per bucket, distributed like the raw corpus, so that a small
# trusted sample gives ratios near 1 instead of penalising every unseen n-gram.
PRIOR_PER_BUCKET = 4
# Drop a document if its average n-gram is about 14% less likely in trusted text than in the raw corpus.
MIN_SCORE = -0.15
# Log ratios are stored as integer multiples of this, so sums and filter results do not depend on summation order.
LOG_RATIO_PRECISION = 1e-6

STAT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _filter_duplicated(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Sorting `items` must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, pos: Column) -> Column:
            return (key_fn(item) == key_fn(F.get(sorted_items, pos - 1))) | (
                key_fn(item) == key_fn(F.get(sorted_items, pos + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    )
    packed_ngrams = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start,
    )
    candidates = F.transform(
        _filter_duplicated(packed_ngrams, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = _filter_duplicated(candidates, lambda candidate: candidate.window).start
    covered = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_NGRAM_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _text_stat_columns(text: Column, words: Column) -> list[Column]:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = [
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        let(
            lines_with_words,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        let(words, _count_repeated_words),
    ]
    return [stat.cast("long").alias(name) for name, stat in zip(STAT_COLUMNS, stats)]


def _explode_ngram_buckets(words: Column, n_buckets: int) -> Column:
    """Explode `words` into one hash `bucket` per unigram and bigram, or a single null row if there are no words."""
    unigrams = F.transform(words, lambda word: F.pmod(F.hash(word), n_buckets))
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words,
        lambda next_word, pos: F.pmod(F.hash(words[pos], next_word), n_buckets),
    )
    return F.explode_outer(F.concat(unigrams, bigrams)).alias("bucket")


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Compute `log_ratio`, log(P(bucket | trusted) / P(bucket | raw)), per `bucket` in units of `LOG_RATIO_PRECISION`.

    A single pass counts all of `docs` as the raw corpus and those with a `doc_id` in `trusted_ids` as the target. If
    the trusted documents contain no words, all log ratios are 0 and only the heuristic rules take effect.
    """
    trusted = materialize(
        trusted_ids.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    )
    texts = join_summary(docs.select("doc_id", "text"), trusted, ["doc_id"], "left")
    texts = texts.withColumn("words", split_words(text_or_empty()))
    ngrams = texts.select(
        "is_trusted", _explode_ngram_buckets(F.col("words"), n_buckets)
    )
    counts = ngrams.groupBy("bucket").agg(
        F.count("*").alias("n_raw"), F.count("is_trusted").alias("n_trusted")
    )
    buckets = docs.sparkSession.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket")
    )
    counts = materialize(buckets.join(counts, "bucket", "left").fillna(0))
    n_raw, n_trusted = counts.agg(F.sum("n_raw"), F.sum("n_trusted")).first()
    prior = PRIOR_PER_BUCKET * n_buckets
    p_raw = (F.col("n_raw") + 1) / (n_raw + n_buckets)
    p_trusted = (F.col("n_trusted") + prior * p_raw) / (n_trusted + prior)
    return counts.select(
        "bucket",
        F.round(F.log(p_trusted / p_raw) / LOG_RATIO_PRECISION)
        .cast("long")
        .alias("log_ratio"),
    )


def _judge(docs: DataFrame, log_ratios: DataFrame, min_score: float) -> DataFrame:
    texts = docs.select(row_key(docs), text_or_empty().alias("text")).withColumn(
        "words", split_words("text")
    )
    with_stats = texts.select(
        "row_key", "words", *_text_stat_columns(F.col("text"), F.col("words"))
    )
    group_keys = ["doc_id", "content", *STAT_COLUMNS]
    ngrams = with_stats.select(
        "row_key.*",
        *STAT_COLUMNS,
        _explode_ngram_buckets(F.col("words"), log_ratios.count()),
    )
    totals = join_summary(ngrams, log_ratios, ["bucket"], "left").groupBy(*group_keys)
    totals = totals.agg(
        F.count("*").alias("n"), F.coalesce(F.sum("log_ratio"), F.lit(0)).alias("total")
    )

    n_words = F.col("n_words")
    score = F.col("total") / F.col("n") * LOG_RATIO_PRECISION
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    # The aggregation merges duplicate rows. Their mean is unaffected, and the n-gram count recovers the row count.
    n_rows = (F.col("n") / F.greatest(2 * n_words - 1, F.lit(1))).cast("long")
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), n_rows))).select(
        F.struct("doc_id", "content").alias("row_key"),
        *STAT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (score >= min_score)).alias("kept"),
        score.alias("score"),
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each row's full text, returning `doc_id`, the `STAT_COLUMNS`, `base_failed`, `kept` and `score`.

    A text fails the heuristic rules (`base_failed`) if it has fewer than 50 words or over half of its words are in
    repeated trigrams. Otherwise it is kept if its score is at least `min_score`. Text that is null or has no words gets
    all-zero metrics and fails. Rows with a null `doc_id` and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    scored = _judge(docs.select("doc_id", "text"), log_ratios, min_score)
    return scored.select("row_key.doc_id", *scored.columns[1:])


def drop_low_quality(
    docs: DataFrame, log_ratios: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their original columns."""
    return replicate_documents(
        docs, _judge(docs, log_ratios, min_score), F.count_if("kept")
    )

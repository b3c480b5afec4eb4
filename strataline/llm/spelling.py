"""Group the spelling variants in a corpus: words at edit distance 1, one of which is far more frequent.

An insertion changes a word's letter-count vector by a squared distance of 1, and a substitution by 2. The Gram matrix
of a block of words therefore yields a small set of candidate pairs, and only those are compared as strings.

A block contains words of length n and n + 1 that match outside one character range. Each edit falls in exactly one
range, so no pair is missed or duplicated. An oversized block has its range halved until the block is small enough.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.llm.corpus import is_broadcastable
from strataline.operators.joins import join_summary, salted_join
from strataline.operators.partitions import task_count
from strataline.sources.storage import materialize

# The ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
# Minimum ratio of a canonical form's frequency to that of its variant.
DOMINANCE_RATIO = 5

MAX_BLOCK_WORDS = 1_024
# Small blocks are batched into one matrix multiplication of roughly this many words.
WORDS_PER_TILE = 128
WORDS_PER_TASK_RANGE = (5_000, 500_000)

# Per-row broadcast overhead, excluding the text itself.
_ROW_BYTES = 100
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def extract_letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return a `doc_id` and `word` row for each maximal run of at least `min_letters` letters, lowercasing only A-Z.

    Texts and runs are never truncated, null texts produce no rows, and duplicate input rows are not deduplicated. Other
    columns are ignored.
    """
    runs = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{max(min_letters, 1)},}}+"), 0
    )
    run = F.col("run")
    # `lower` is much faster than `translate`, but also changes accented capitals, so use it only for ASCII runs.
    lowercased = F.when(F.octet_length(run) == F.length(run), F.lower(run))
    lowercased = lowercased.otherwise(
        F.translate(run, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct `word` that meets the length and count thresholds, with its row count `n`. Nulls are dropped."""
    counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_letters).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each word to two sub-blocks, each of which masks one half of its character range, `start` to `stop`.

    Positions are relative to the block's shorter words, which have length `size`.
    """
    size = F.col("size")
    start = F.col("start")
    stop = F.col("stop")
    middle = start + F.shiftright(stop - start, 1)
    halves = F.array(
        F.struct(start, middle.alias("stop")), F.struct(middle.alias("start"), stop)
    )
    block_key = F.concat_ws(
        " ", size, start, F.left("word", start), F.right("word", size - stop)
    )
    return (
        members.select("word", "n", size, F.inline(halves))
        .filter(start < stop)
        .withColumn("block", block_key)
    )


def assign_blocks(
    vocabulary: DataFrame, block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Assign words to blocks. A block that still exceeds `block_words` masks one letter, so the alphabet bounds its size."""
    length = F.length("word")
    sized_words = vocabulary.select(
        "word", "n", F.explode(F.array(length, length - 1)).alias("size")
    )
    members = _split_blocks(
        sized_words.withColumns({"start": F.lit(0), "stop": F.col("size")})
    )
    finalized_dfs = []
    while True:
        block_sizes = members.filter("stop - start > 1").groupBy("block").count()
        oversized_blocks = materialize(
            block_sizes.filter(F.col("count") > block_words).select(
                F.xxhash64("block").alias("mark")
            )
        )
        if oversized_blocks.isEmpty():
            break
        hashed_members = members.withColumn("mark", F.xxhash64("block"))
        finalized_dfs.append(
            join_summary(hashed_members, oversized_blocks, ["mark"], "left_anti").drop(
                "mark"
            )
        )
        members = materialize(
            _split_blocks(
                join_summary(hashed_members, oversized_blocks, ["mark"], "left_semi")
            )
        )
    for finalized_df in finalized_dfs:
        members = members.unionByName(finalized_df)
    return members


def build_letter_count_matrix(words: list[str]) -> np.ndarray:
    """Return a (word, letter) count matrix over the letters that occur. float64 keeps products exact even for very long words."""
    alphabet, letter_indices = np.unique(
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True
    )
    flat_indices = (
        np.repeat(np.arange(len(words)) * len(alphabet), list(map(len, words)))
        + letter_indices
    )
    return (
        np.bincount(flat_indices, minlength=len(words) * len(alphabet))
        .reshape(len(words), -1)
        .astype(np.float64)
    )


def find_edit_position(word: str, other: str) -> int:
    """Return the index in `word` at which one substitution or insertion produces `other`, or -1 if there is none.

    An appended letter is reported at the last index.
    """
    prefix_len = len(commonprefix([word, other]))
    return (
        min(prefix_len, len(word) - 1)
        if word[prefix_len + (len(word) == len(other)) :] == other[prefix_len + 1 :]
        else -1
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by block into small tiles, without splitting any block."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        start = 0
        for block_end in pc.run_end_encode(rows["block"]).run_ends.to_pylist()[:-1]:
            if block_end - start >= WORDS_PER_TILE:
                yield rows[start:block_end]
                start = block_end
        remainder = [rows[start:]]
    yield from filter(len, remainder)


def _find_pairs_in_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
    words = tile["word"].to_pylist()
    block_ids = tile["block"].dictionary_encode().indices.to_numpy()
    counts = build_letter_count_matrix(words)
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    is_longer = counts.sum(axis=1) > tile["size"].to_numpy()
    shorter = np.flatnonzero(~is_longer)
    row, right = np.nonzero(
        squared_norms[shorter, None] + squared_norms - 2 * counts[shorter] @ counts.T
        <= 2
    )
    left = shorter[row]
    is_candidate = (block_ids[left] == block_ids[right]) & (
        is_longer[right] | (left < right)
    )
    left, right = left[is_candidate], right[is_candidate]

    edit_positions = np.array(
        [
            find_edit_position(words[i], words[j])
            for i, j in zip(left.tolist(), right.tolist())
        ]
    )
    is_match = (tile["start"].to_numpy()[left] <= edit_positions) & (
        edit_positions < tile["stop"].to_numpy()[left]
    )
    columns = [
        tile[name].take(side[is_match])
        for side in (left, right)
        for name in ("word", "n")
    ]
    return pa.record_batch(columns, ["word", "n", "other", "other_n"])


def find_one_edit_pairs(
    vocabulary: DataFrame, block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return each pair at edit distance 1 once, with both counts. Expects a materialized table of distinct words."""
    n_tasks = task_count(vocabulary, vocabulary.count(), *WORDS_PER_TASK_RANGE)
    members = (
        assign_blocks(vocabulary, block_words)
        .repartition(n_tasks, "block")
        .sortWithinPartitions("block")
    )
    return members.mapInArrow(
        lambda batches: map(_find_pairs_in_tile, _iter_tiles(batches)), _PAIRS_SCHEMA
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping, which doubles the distance covered per iteration."""
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = roots.toDF("root", "further")
        if is_broadcastable(
            next_hops, F.octet_length(F.concat("root", "further")) + _ROW_BYTES
        ):
            joined = materialize(roots.join(F.broadcast(next_hops), "root", "left"))
        else:
            joined = materialize(salted_join(roots, next_hops, ["root"], "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return roots


def group_spellings(
    vocabulary: DataFrame,
    dominance_ratio: float = DOMINANCE_RATIO,
    block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word` with a positive count `n`.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's canonical form
    is its most frequent neighbor if that is at least `dominance_ratio` times as frequent, and null otherwise. Ties are
    broken by code-point order. The root is the end of the chain of forms, which may be the word itself.

    Null and empty words are dropped, words are never truncated, and the counts of duplicate words are summed. Other
    columns are ignored, and empty input returns no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle"
        )
    word_counts = vocabulary.groupBy("word").agg(
        F.sum(F.when(F.col("word") != "", F.col("n"))).alias("n")
    )
    vocabulary = materialize(word_counts.filter("n > 0"))

    def make_edge(word_col: str, neighbor_col: str, neighbor_count_col: str) -> Column:
        return F.struct(
            F.col(word_col).alias("word"),
            (-F.col(neighbor_count_col)).alias("rarity"),
            F.col(neighbor_col).alias("form"),
        )

    symmetric_edges = F.array(
        make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
    )
    neighbors = (
        find_one_edit_pairs(vocabulary, block_words)
        .select(F.inline(symmetric_edges))
        .groupBy("word")
    )
    neighbors = neighbors.agg(
        F.count("*").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best")
    )
    best = F.when(-F.col("best.rarity") >= dominance_ratio * F.col("n"), F.col("best"))
    forms = vocabulary.join(neighbors, "word", "left").withColumns(
        {"form": best.form, "form_n": -best.rarity}
    )
    forms = materialize(forms.drop("best").fillna(0, ["n_near"]))
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )

"""Exact deduplication using only Spark expressions, for skewed corpora where one text may be a third of all rows.

Misra-Gries summaries find candidate heavy-hitter digests, and exact counts confirm them. Their survivors are broadcast,
so duplicates of these texts are resolved map-side. Only the remaining rows are shuffled by digest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataline.llm.corpus import row_key
from strataline.llm.text import text_or_empty
from strataline.sources.storage import materialize

N_COUNTERS = 4_096
BLOCK_ROWS = 32_768
BLOCKS_PER_MERGE = 32


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def misra_gries(
    items: DataFrame, n_rows: int, n_counters: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return at most `n_counters` rows of `item` and `weight`, including all items with over n / (n_counters + 1) rows.

    This is the mergeable form of the summary (Agarwal et al., 2012): counters are summed by item and decremented by the
    (n_counters + 1)-th largest weight, and only positive ones are kept. Rows are assigned to blocks by position rather
    than value to avoid skew, and the block summaries are merged by tree aggregation.
    """
    weight_window = Window.partitionBy("block").orderBy(F.desc("weight"))
    block_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("weight", n_counters + 1).over(block_window), F.lit(0)
    )

    def summarize_blocks(counters: DataFrame, block_id: Column) -> DataFrame:
        partitioned = counters.withColumn("block", block_id).repartition("block")
        totals = partitioned.groupBy("block", "item").agg(
            F.sum("weight").alias("weight")
        )
        return totals.withColumn("weight", F.col("weight") - decrement).filter(
            F.col("weight") > 0
        )

    n_blocks = max(1, math.ceil(n_rows / block_rows))
    initial_block_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)
    )
    summaries = summarize_blocks(
        items.select("item", F.lit(1).alias("weight")), initial_block_id
    )
    while n_blocks > 1:
        summaries = summarize_blocks(
            summaries, F.floor(F.col("block") / BLOCKS_PER_MERGE)
        )
        n_blocks = math.ceil(n_blocks / BLOCKS_PER_MERGE)
    return summaries.drop("block")


def _select_survivors(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def find_heavy_hitter_survivors(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return `digest`, `keep_id` and exact `group_size` for duplicated digests with over n / (n_counters + 1) rows.

    The result has at most `n_counters` rows for any input, so it is safe to broadcast.
    """
    n_rows = digests.count()
    items = digests.withColumn("item", F.xxhash64("digest"))
    candidates = items.join(
        F.broadcast(materialize(misra_gries(items, n_rows, n_counters))),
        "item",
        "left_semi",
    )
    return materialize(
        _select_survivors(candidates).filter(
            F.col("group_size") > max(1, n_rows // (n_counters + 1))
        )
    )


def find_exact_duplicate_groups(
    docs: DataFrame, n_counters: int = N_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the largest id with the same text), `group_size`, `kept` and `text_sha256` per row.

    Texts are compared in full, without truncation or normalization, and null is treated as empty. Every row is counted,
    and all rows whose id equals their group's `keep_id` are marked as kept. A null id is kept only if all ids in its
    group are null. Extra columns are ignored, and empty input returns no rows.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitter_survivors(digests, n_counters))
    long_tail = digests.join(heavy_hitters, "digest", "left_anti")
    tail_groups = _select_survivors(long_tail).filter(F.col("group_size") > 1)
    grouped = digests.join(heavy_hitters, "digest").unionByName(
        long_tail.join(tail_groups, "digest", "left")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by `find_exact_duplicate_groups`.

    Duplicates of heavy hitters are filtered out before the shuffle. Ties between rows that share the surviving id are
    broken by content hash.
    """
    heavy_hitters = find_heavy_hitter_survivors(
        materialize(docs.select("doc_id", _text_digest())), n_counters
    )
    rows = docs.select(_text_digest(), row_key(docs), F.struct("*").alias("row")).join(
        F.broadcast(heavy_hitters), "digest", "left"
    )
    candidates = rows.filter(
        F.col("group_size").isNull()
        | F.col("row_key.doc_id").eqNullSafe(F.col("keep_id"))
    )
    return (
        candidates.groupBy("digest")
        .agg(F.max_by("row", "row_key").alias("row"))
        .select("row.*")
    )

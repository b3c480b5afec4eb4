"""Group conversation turns into sorted, size-bounded parts and compute text digests across those parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.llm.text import text_or_empty
from strataline.operators.joins import join_summary
from strataline.operators.ordering import with_preceding_sums
from strataline.sources.storage import materialize

# Soft limit on the text size of a part. The turn that exceeds it is the last one in the part.
MAX_PART_BYTES = 4 * 2**20
# Maximum size of a text that is concatenated into a single value for hashing.
MAX_DIGEST_BYTES = 64 * 2**20


def conversation_key() -> Column:
    """Return `conv_id` wrapped in a struct, which makes it a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list("turn")).alias("turns")


def _split_into_parts(rows: DataFrame, max_part_load: int) -> DataFrame:
    """Sort turns across tasks, split them by cumulative load, and attach the adjacent turns to each part."""
    # Add a unique tiebreaker so that any number of duplicate rows can be spread across tasks.
    rows = materialize(rows.withColumn("copy", F.monotonically_increasing_id()))
    cumulative = with_preceding_sums(rows, ["conversation"], ["turn", "copy"], ["load"])
    start = F.col("load_before")
    parts = cumulative.groupBy(
        "conversation",
        F.call_function("div", start, F.lit(max_part_load)).alias("part"),
    )
    parts = parts.agg(
        _collect_sorted_turns(),
        F.min(start).alias("start"),
        F.max(start + F.col("load")).alias("stop"),
    )
    joined = parts = materialize(parts)
    for name, turn_index, join_key, neighbour_key in [
        ("before", -1, "start", "stop"),
        ("after", 1, "stop", "start"),
    ]:
        turn = F.element_at("turns", turn_index).dropFields("text").alias(name)
        neighbours = parts.select(
            "conversation", F.col(neighbour_key).alias(join_key), turn
        )
        joined = joined.join(neighbours, ["conversation", join_key], "left")
    return joined.select("conversation", "part", "turns", "before", "after")


def split_conversations(
    turns: DataFrame, max_part_turns: int, nulls_first: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-part conversations and the parts of the longer ones (None if there are none).

    Each part has its `conversation`, an increasing `part` number starting at 0, at most `max_part_turns` sorted
    `turns`, and the turns immediately `before` and `after` it, without their text. Ties on turn number are broken by
    role and text, and a null role or text is treated as empty. Short conversations need one shuffle; only long ones
    incur a distributed sort.
    """
    sorts_last = F.col("turn").isNotNull() if nulls_first else F.col("turn").isNull()
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    turn = F.struct(sorts_last.alias("comes_late"), "turn", role, text)
    min_load = max(1, MAX_PART_BYTES // max_part_turns)
    load = F.greatest(F.octet_length(text_or_empty()), F.lit(min_load)).cast("long")
    rows = turns.select(conversation_key(), turn.alias("turn"), load.alias("load"))
    max_part_load = min_load * max_part_turns
    loads = rows.groupBy("conversation").agg(F.sum("load").alias("load"))
    long_keys = materialize(
        loads.filter(F.col("load") > max_part_load).select("conversation")
    )

    long_parts = None
    if not long_keys.isEmpty():
        long_parts = _split_into_parts(
            join_summary(rows, long_keys, ["conversation"], "left_semi"), max_part_load
        )
        rows = join_summary(rows, long_keys, ["conversation"], "left_anti")
    single_parts = rows.groupBy("conversation").agg(
        F.lit(0).cast("long").alias("part"), _collect_sorted_turns()
    )
    null_turn = F.get("turns", -1).dropFields("text")
    return (
        single_parts.withColumns({"before": null_turn, "after": null_turn}),
        long_parts,
    )


def concat_parts(col_name: str) -> Column:
    """Return an aggregate that concatenates a text column across a conversation's parts, in part order."""
    return F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("part", col_name)))[col_name]
    )


def _compute_streaming_digests(parts: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            hashers = {name: hashlib.sha256() for name in text_cols}
            for part in conv_parts:
                for name, hasher in hashers.items():
                    hasher.update(part[name].encode())
            digests = {name: [hasher.hexdigest()] for name, hasher in hashers.items()}
            yield pa.record_batch(
                {"conv_id": pa.array([conv_id], pa.int64()), **digests}
            )

    ordered = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", *text_cols)
    )
    return ordered.mapInArrow(hash_partition, ordered.schema.toNullable()).select(
        conversation_key(), *text_cols
    )


def summarize_parts(
    parts: DataFrame, agg_exprs: Sequence[Column], text_cols: Sequence[str]
) -> DataFrame:
    """Aggregate parts by `conv_id`, computing `agg_exprs` and replacing each of `text_cols` with its SHA-256 digest.

    SHA-256 must read its input sequentially, so a conversation too large for a single value is streamed through the
    hash one part at a time.
    """
    parts = materialize(parts.select("*", conversation_key()))
    n_bytes = F.sum(sum(F.octet_length(name).cast("long") for name in text_cols))
    summaries = materialize(
        parts.groupBy("conversation").agg(
            *agg_exprs, (n_bytes > MAX_DIGEST_BYTES).alias("is_huge")
        )
    )
    oversized_keys = summaries.filter("is_huge").select("conversation")
    digests = join_summary(
        parts, oversized_keys, ["conversation"], "left_anti"
    ).groupBy("conversation")
    digests = digests.agg(
        *(F.sha2(concat_parts(name), 256).alias(name) for name in text_cols)
    )
    if not oversized_keys.isEmpty():
        digests = digests.unionByName(
            _compute_streaming_digests(
                join_summary(parts, oversized_keys, ["conversation"], "left_semi"),
                text_cols,
            )
        )
    return (
        summaries.join(digests, "conversation")
        .select("conversation.conv_id", "*")
        .drop("conversation", "is_huge")
    )

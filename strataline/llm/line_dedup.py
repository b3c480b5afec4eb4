"""Line-level deduplication across documents, using an index that supports incremental inserts and deletes.

A line's key is the 128-bit digest of the line after trimming ASCII whitespace and lowercasing A-Z. An exact count table
tracks how many documents contain each key. Keys at or above the threshold are also stored in cuckoo filters, one per
shard of the key space. Most lines miss the filters and are kept without a join. The remaining candidates are verified
against the exact table, so a false positive never removes a line.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.llm.corpus import is_broadcastable
from strataline.llm.cuckoo import CuckooFilter
from strataline.llm.ledger import LsmCountTable
from strataline.llm.text import from_binary, let, text_or_empty
from strataline.operators.joins import SALT_COLUMN, join_summary, salt_hot_keys
from strataline.sources.storage import materialize
from strataline.sources.tables import create_small_df

MIN_DOCUMENTS = 10
N_SHARDS = 64
# The shard count doubles when the average number of keys per shard exceeds this.
SHARD_KEYS = 500_000
PROBE_ROWS = 1_000_000
# Maximum number of common keys to broadcast, at 16 bytes each.
BROADCAST_KEYS = 2_000_000

_ENTRY_COUNT_COLUMN = "entries"
_DOCUMENT_SCHEMA = "document struct<doc_id: long, content: long>"
_LINES_SCHEMA = f"{_DOCUMENT_SCHEMA}, line_no int, key binary"
_TABLE_SCHEMAS = {
    "members": f"{_DOCUMENT_SCHEMA}, keys array<binary>",
    "references": "key binary, n_documents long",
    "filters": "shard int, slots binary",
}


def _document_key() -> Column:
    """Build a composite key so that rows with the same id and text count as one document."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("content")).alias(
        "document"
    )


def _doc_id_key(doc_id: Column) -> Column:
    """Wrap the id in a struct to get a null-safe join key."""
    return F.struct(doc_id.cast("long").alias("doc_id")).alias("owner")


def _with_entry_count(members: DataFrame, delta: int) -> DataFrame:
    """Convert members to count table rows, with a `delta` of 1 for inserts and -1 for deletes."""
    id_key = _doc_id_key(F.col("document.doc_id"))
    return members.select(
        "document", "keys", id_key, F.lit(delta).cast("long").alias(_ENTRY_COUNT_COLUMN)
    )


def _compute_line_keys(texts: pa.Array) -> pa.Array:
    """Return the digest of each normalised line in each UTF-8 text, or null for blank lines."""

    def hash_lines(text: bytes) -> list[bytes | None]:
        return [
            xxhash.xxh3_128_digest(line) if line else None
            for line in map(bytes.strip, text.lower().split(b"\n"))
        ]

    return pa.array([hash_lines(text.as_py()) for text in texts], pa.list_(pa.binary()))


def _explode_line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode (`document`, `text`) rows into one row per non-blank line."""
    for batch in batches:
        keys = _compute_line_keys(batch["text"])
        row_indices = pc.list_parent_indices(keys).to_numpy()
        line_no = (
            np.arange(len(row_indices), dtype=np.int32)
            - keys.offsets.to_numpy()[row_indices]
        )
        lines = pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "line_no": line_no,
                "key": keys.values,
            }
        )
        yield lines.filter(keys.values.is_valid())


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn("shard", (F.crc32("key") % n_shards).cast("int"))


def _to_filter_hashes(keys: pa.Array) -> np.ndarray:
    """Return the first 64 bits of each key, used as its hash in the cuckoo filters."""
    return from_binary(keys, "<i8")[0][::2]


def _might_be_common(
    keys: pa.Array, filters: Mapping[int, bytes], n_shards: int
) -> np.ndarray:
    shards = np.fromiter(map(zlib.crc32, keys.to_pylist()), np.int64) % n_shards
    hashes = _to_filter_hashes(keys)
    is_candidate = np.zeros(len(keys), bool)
    for shard, slots in filters.items():
        is_candidate[shards == shard] = CuckooFilter.from_bytes(slots).might_contain(
            hashes[shards == shard]
        )
    return is_candidate


def _to_digest_array(keys: pa.Array) -> np.ndarray:
    return from_binary(keys, "S16")[0]


def _find_common_line_numbers(
    texts: pa.Array, filters: Mapping[int, bytes], exact: np.ndarray, n_shards: int
) -> pa.Array:
    """Return, per UTF-8 text, the line numbers whose keys match the filters and are in the sorted `exact` array."""
    keys = _compute_line_keys(texts)
    non_blank = np.flatnonzero(keys.values.is_valid())
    text_offsets = keys.offsets.to_numpy()
    candidates = non_blank[
        _might_be_common(keys.values.take(non_blank), filters, n_shards)
    ]
    digests = _to_digest_array(keys.values.take(candidates))
    matches = candidates[
        exact.searchsorted(digests, "left") < exact.searchsorted(digests, "right")
    ]
    match_offsets = matches.searchsorted(text_offsets)
    line_numbers = matches - text_offsets[:-1].repeat(np.diff(match_offsets))
    return pa.ListArray.from_arrays(
        match_offsets.astype(np.int32), line_numbers.astype(np.int32)
    )


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Delete and insert keys that crossed the threshold. Rebuild a missing or full filter from the exact keys."""
    hashes = _to_filter_hashes(keys["key"].combine_chunks())
    was_common = keys["was_common"].to_numpy()
    is_common = keys["is_common"].to_numpy()
    cuckoo = (
        CuckooFilter.from_bytes(bytearray(stored["slots"][0].as_py()))
        if stored.num_rows
        else None
    )
    if not (
        cuckoo
        and all(map(cuckoo.delete, np.sort(hashes[was_common & ~is_common]).tolist()))
        and all(map(cuckoo.insert, np.sort(hashes[is_common & ~was_common]).tolist()))
    ):
        cuckoo = CuckooFilter.of(np.sort(hashes[is_common]).tolist())
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "slots": [cuckoo.slots.tobytes()]}
    )


@dataclass(frozen=True)
class LineIndex:
    """An index of each document's line keys, per-key reference counts, the `common` keys and per-shard filters.

    The index is immutable: `insert` and `delete` return a new one and only read the text of newly inserted documents.
    They append to the count tables and rewrite only the common keys and the filters. Deleting documents is equivalent
    to building the index without them.
    """

    member_ledger: LsmCountTable
    reference_ledger: LsmCountTable
    common: DataFrame
    filters: DataFrame
    min_documents: int
    n_shards: int

    @classmethod
    def _of_tables(
        cls, tables: Iterable[DataFrame], min_documents: int, n_shards: int
    ) -> LineIndex:
        members, references, filters = tables
        count_tables = LsmCountTable.of(
            _with_entry_count(members, 1), _ENTRY_COUNT_COLUMN
        ), LsmCountTable.of(references, "n_documents")
        common_keys = references.filter(F.col("n_documents") >= min_documents).select(
            "key"
        )
        return cls(*count_tables, common_keys, filters, min_documents, n_shards)

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        n_shards: int = N_SHARDS,
    ) -> LineIndex:
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls._of_tables(tables, min_documents, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = spark.read.parquet(f"{folder}/settings").first()
        index = cls._of_tables(
            (spark.read.parquet(f"{folder}/{name}") for name in _TABLE_SCHEMAS),
            *settings,
        )
        return replace(index, common=materialize(index.common))

    @property
    def members(self) -> DataFrame:
        """Each indexed `document` with its distinct line `keys`."""
        return self.member_ledger.totals().select("document", "keys")

    @property
    def references(self) -> DataFrame:
        """Each line `key` with the number of indexed documents that contain it (`n_documents`)."""
        return self.reference_ledger.totals()

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        spark = self.members.sparkSession
        settings = [(self.min_documents, self.n_shards)]
        create_small_df(
            spark, settings, "min_documents int, n_shards int"
        ).write.parquet(f"{folder}/settings")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents, skipping any already indexed with the same id and text so that retries are idempotent."""
        keys = F.arrow_udf(_compute_line_keys, "array<binary>")(
            text_or_empty().cast("binary")
        )
        incoming_docs = docs.select(
            _document_key(), F.array_distinct(F.array_compact(keys)).alias("keys")
        )
        new_docs = materialize(incoming_docs.dropDuplicates(["document"]))
        existing_docs = materialize(
            self.member_ledger.totals(among=new_docs.select("document")).select(
                "document"
            )
        )
        if not existing_docs.isEmpty():
            new_docs = materialize(
                join_summary(new_docs, existing_docs, ["document"], "left_anti")
            )
        return self._changed_by(_with_entry_count(new_docs, 1))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove all documents with the given `doc_id` values, including null. Unknown ids are ignored."""
        id_keys = materialize(doc_ids.select(_doc_id_key(F.col("doc_id"))).distinct())
        return self._changed_by(
            materialize(_with_entry_count(self.member_ledger.totals(among=id_keys), -1))
        )

    def _changed_by(self, members: DataFrame) -> LineIndex:
        """Apply a materialized table of inserts or deletes, looking up counts only for the affected keys."""
        deltas = members.select(F.explode("keys").alias("key"), _ENTRY_COUNT_COLUMN)
        deltas = materialize(
            deltas.groupBy("key").agg(F.sum(_ENTRY_COUNT_COLUMN).alias("n_documents"))
        )
        previous_counts = self.reference_ledger.totals(
            among=deltas.select("key")
        ).withColumnRenamed("n_documents", "old")
        old_count = F.coalesce("old", F.lit(0))
        was_common, is_common = (
            count >= self.min_documents
            for count in (old_count, old_count + F.col("n_documents"))
        )
        transitions = deltas.join(previous_counts, "key", "left").filter(
            was_common != is_common
        )
        transitions = transitions.select(
            "key", was_common.alias("was_common"), is_common.alias("is_common")
        )
        key_states = materialize(
            self.common.join(transitions, "key", "full").fillna(True)
        )
        common_keys = key_states.filter("is_common").select("key")

        growth_factor = max(1.0, common_keys.count() / (self.n_shards * SHARD_KEYS))
        n_shards = self.n_shards << math.ceil(math.log2(growth_factor))
        existing_filters = (
            self.filters if n_shards == self.n_shards else self.filters.limit(0)
        )
        by_shard = (
            _with_shard(key_states, n_shards)
            .groupBy("shard")
            .cogroup(existing_filters.groupBy("shard"))
        )
        filters = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        count_tables = self.member_ledger.plus(members), self.reference_ledger.plus(
            deltas
        )
        return LineIndex(
            *count_tables, common_keys, filters, self.min_documents, n_shards
        )

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return candidate lines that match their shard's filter.

        Small filters are broadcast; otherwise the lines are shuffled and cogrouped with the filters by shard.
        """
        texts = docs.select(
            _document_key(), text_or_empty().cast("binary").alias("text")
        )
        n_shards = self.n_shards

        def probe_broadcast_filters(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lines in _explode_line_keys(batches):
                yield lines.filter(
                    _might_be_common(lines["key"], broadcast_filters.value, n_shards)
                )

        def probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
            shard_filters = dict(
                zip(stored["shard"].to_pylist(), stored["slots"].to_pylist())
            )
            candidates = lines.filter(
                _might_be_common(lines["key"].combine_chunks(), shard_filters, n_shards)
            )
            return candidates.drop_columns(["shard", SALT_COLUMN])

        if is_broadcastable(self.filters, F.length("slots")):
            broadcast_filters = docs.sparkSession.sparkContext.broadcast(
                dict(self.filters.collect())
            )
            return texts.mapInArrow(probe_broadcast_filters, _LINES_SCHEMA)
        all_lines = materialize(
            _with_shard(texts.mapInArrow(_explode_line_keys, _LINES_SCHEMA), n_shards)
        )
        salted_lines, salted_filters = salt_hot_keys(
            all_lines, self.filters, ["shard"], PROBE_ROWS
        )
        cogrouped = salted_lines.groupBy("shard", SALT_COLUMN).cogroup(
            salted_filters.groupBy("shard", SALT_COLUMN)
        )
        return cogrouped.applyInArrow(probe_shard, _LINES_SCHEMA)

    def _dropped_in_place(self, docs: DataFrame) -> DataFrame:
        """Find the lines to drop map-side by broadcasting the filters and the common keys."""
        sorted_keys = np.sort(
            _to_digest_array(self.common.toArrow()["key"].combine_chunks())
        )
        filters = dict(self.filters.collect())
        n_shards = self.n_shards
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (filters, sorted_keys)
        )

        def find_dropped_lines(texts: pa.Array) -> pa.Array:
            return _find_common_line_numbers(texts, *broadcast_index.value, n_shards)

        line_numbers = F.arrow_udf(find_dropped_lines, "array<int>")(
            text_or_empty().cast("binary")
        )
        return docs.select(F.struct("*").alias("row"), line_numbers.alias("dropped"))

    def _dropped_by_join(self, docs: DataFrame) -> DataFrame:
        """Semi-join candidate lines with the common keys, then join their line numbers back to the documents."""
        verified_lines = join_summary(
            self._suspects(docs), self.common, ["key"], "left_semi"
        )
        dropped_by_doc = materialize(
            verified_lines.groupBy("document").agg(
                F.sort_array(F.collect_set("line_no")).alias("dropped")
            )
        )
        if is_broadcastable(dropped_by_doc, 64 + 4 * F.size("dropped")):
            dropped_by_doc = F.broadcast(dropped_by_doc)
        rows = docs.select(_document_key(), F.struct("*").alias("row")).join(
            dropped_by_doc, "document", "left"
        )
        return rows.select("row", F.coalesce("dropped", F.array()).alias("dropped"))

    def _judge(self, docs: DataFrame) -> DataFrame:
        """Return each input `row` as a struct, with its `n_lines`, `dropped` line numbers and `kept_text`.

        If the common keys and filters are small enough to broadcast, this scans the texts once with no shuffle.
        """
        can_broadcast = self.common.count() <= BROADCAST_KEYS and is_broadcastable(
            self.filters, F.length("slots")
        )
        rows = (
            self._dropped_in_place(docs)
            if can_broadcast
            else self._dropped_by_join(docs)
        )
        rows = rows.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        kept_lines = let(
            F.col("lines"),
            lambda lines: F.transform(kept_indices, lambda line_no: lines[line_no]),
        )
        return rows.withColumns(
            {
                "n_lines": F.size("lines").cast("long"),
                "kept_text": F.array_join(kept_lines, "\n"),
            }
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_lines`, `n_dropped`, `kept_text` and `removed` (numbered dropped lines) for each row.

        Texts are split on line feeds, and a null or empty text counts as one empty line. Blank lines are always kept.
        The documents do not have to be in the index. Null ids and duplicate rows are preserved, and other columns are
        ignored. Texts and lines are never truncated, and empty input returns no rows.
        """

        def collect_removed_lines(lines: Column) -> Column:
            return F.transform(
                "dropped",
                lambda n: F.struct(n.alias("line_no"), lines[n].alias("line")),
            )

        n_dropped = F.size("dropped").cast("long")
        removed = let(F.col("lines"), collect_removed_lines)
        return self._judge(docs).select(
            "row.doc_id",
            "n_lines",
            n_dropped.alias("n_dropped"),
            "kept_text",
            removed.alias("removed"),
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from `text`, preserving all rows and columns of `docs`. A null text stays null."""
        text = F.when(F.size("dropped") > 0, F.col("kept_text")).otherwise(
            F.col("row.text")
        )
        return (
            self._judge(docs)
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def build_line_index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """Build a line index for a corpus, marking keys found in at least `min_documents` documents as common.

    Empty input produces an index with no common keys.
    """
    return LineIndex.empty(docs.sparkSession, min_documents).insert(docs)

"""Compact storage for token ids, using a single Huffman code built from corpus-wide token counts.

A token directory contains three Parquet tables, so that Spark can write it safely to any storage:

- `code`: `token_id` and `n_bits`, which is enough to reconstruct a canonical Huffman code.
- `shards`: the documents sorted by ascending `doc_id`, across and within files. Each row has its `shard`, its token
  `offset` within the shard, `n_tokens`, the compressed `payload`, and the bit offsets of its blocks (`checkpoints`).
- `manifest`: each shard's global token offset (`start`) and the `block_size`. It is written last.

In DataFrames, a document's `ids` are a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strataline.llm.huffman import HuffmanCode, compute_limited_code_lengths
from strataline.llm.text import (
    ENCODE_BATCH_BYTES,
    WordEncoder,
    WordEncodingCache,
    as_binary,
    slice_batch_by_size,
    encode_by_word,
    from_binary,
    sizes_to_offsets,
    text_or_empty,
)
from strataline.sources.storage import new_scratch_path
from strataline.sources.tables import create_small_df

TOKEN_ID_DTYPE = "<u4"
WORDS_PER_CALL = 64
CODEC_BATCH_TOKENS = 2**19

_COMPRESSED_SCHEMA = (
    "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
)
_SHARD_SCHEMA = f"{_COMPRESSED_SCHEMA}, shard int, offset long"


def _discards_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on whitespace and discards it, so that words can be encoded independently."""
    probe = " It's\ta  word\n1 2,\r\n. end\x0b\x0c"
    full_encoding = tokenizer.encode(probe, add_special_tokens=False)
    pretokenized_encoding = tokenizer.encode(
        probe.split(), is_pretokenized=True, add_special_tokens=False
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return full_encoding.ids == pretokenized_encoding.ids and all(
        token.split() == [token] for token in added_tokens
    )


def _make_word_encoder(tokenizer: Tokenizer) -> WordEncoder:
    """Build an encoder that handles many words per call, registering the space as a special token to delimit them."""
    tokenizer.add_special_tokens([" "])

    def encode(words: pa.Array) -> pa.ListArray:
        delimited_ids = array("I")
        for start in range(0, len(words), WORDS_PER_CALL):
            line = " ".join(
                [*words.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False), ""]
            )
            delimited_ids.fromlist(
                tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            )
        word_ends = np.flatnonzero(
            np.asarray(delimited_ids) == tokenizer.token_to_id(" ")
        )
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(delimited_ids, word_ends),
        )

    return encode


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


def tokenize(docs: DataFrame, tokenizer_file: str | Path, eos_id: int) -> DataFrame:
    """Encode each text, untruncated, with a `tokenizers` file and append `eos_id`. Returns `doc_id` and `ids` per row.

    Null or empty texts yield only the EOS token. Null and duplicate `doc_id`s pass through, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    word_cache = WordEncodingCache(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_words = (
            word_cache.remembering(_make_word_encoder(tokenizer))
            if _discards_whitespace(tokenizer)
            else None
        )
        for batch in batches:
            for rows in slice_batch_by_size(
                batch, pc.binary_length(batch["text"]), ENCODE_BATCH_BYTES
            ):
                if encode_words:
                    ids = encode_by_word(
                        pc.ascii_split_whitespace(rows["text"]), encode_words
                    )
                else:
                    ids = _encode_full_texts(tokenizer, rows["text"])
                packed = as_binary(ids.values.to_numpy(), ids.offsets.to_numpy())
                with_eos = pc.binary_join_element_wise(
                    packed, np.array(eos_id, TOKEN_ID_DTYPE).tobytes(), b""
                )
                with_eos = pa.record_batch({"doc_id": rows["doc_id"], "ids": with_eos})
                yield from slice_batch_by_size(
                    with_eos, pc.list_value_length(ids), CODEC_BATCH_TOKENS
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


def count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Count each token id across all documents. Tasks emit partial counts, and the vocabulary size bounds the result."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_batch_by_size(
                batch, pc.binary_length(batch["ids"]), 16 * CODEC_BATCH_TOKENS
            ):
                counts = np.bincount(from_binary(rows["ids"], TOKEN_ID_DTYPE)[0])
                yield pa.record_batch(
                    {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
                )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_batches, "token_id long, n long")
        .groupBy("token_id")
        .sum("n")
    )
    return _to_dense_array(totals)


def _to_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect a DataFrame of (index, value) pairs into a dense array."""
    indices, values = (column.to_numpy() for column in pairs.toArrow())
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense


def _compress(tokens: DataFrame, code: HuffmanCode) -> DataFrame:
    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_batch_by_size(
                batch, pc.binary_length(batch["ids"]), CODEC_BATCH_TOKENS
            ):
                ids, offsets = from_binary(rows["ids"], TOKEN_ID_DTYPE)
                payloads, checkpoints = code.encode(ids, offsets)
                columns = {
                    "n_tokens": np.diff(offsets),
                    "checkpoints": checkpoints,
                    "payload": payloads,
                }
                yield pa.record_batch({"doc_id": rows["doc_id"], **columns})

    return tokens.mapInArrow(compress_batches, _COMPRESSED_SCHEMA)


def _assign_shards(compressed: DataFrame) -> DataFrame:
    def add_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + sizes_to_offsets(batch["n_tokens"].to_numpy())
            base_offset = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("payload", "n_tokens")]
    partitioned = compressed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return partitioned.withColumn("shard", F.spark_partition_id()).mapInArrow(
        add_offsets, _SHARD_SCHEMA
    )


def write_token_files(
    tokens: DataFrame, output_dir: str, max_code_length: int = 18, block_size: int = 256
) -> None:
    """Write rows of `doc_id` and `ids` to a new token directory.

    Documents are compressed before sorting, so only compressed data is shuffled. Every row is written: null `doc_id`s
    sort last, rows with the same `doc_id` are ordered by content hash, and null `ids` are treated as empty. Empty input
    produces a directory that reads back as an empty DataFrame.
    """
    spark = tokens.sparkSession
    staging_path = new_scratch_path(spark)
    tokens = tokens.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    tokens.write.parquet(staging_path, compression="zstd")
    tokens = spark.read.parquet(staging_path)

    code = HuffmanCode(
        compute_limited_code_lengths(count_token_ids(tokens), max_code_length),
        block_size,
    )
    code_lengths = [
        (token_id, n_bits)
        for token_id, n_bits in enumerate(code.lengths.tolist())
        if n_bits
    ]
    create_small_df(spark, code_lengths, "token_id long, n_bits long").coalesce(
        1
    ).write.parquet(f"{output_dir}/code")
    _assign_shards(_compress(tokens, code)).write.parquet(f"{output_dir}/shards")

    shard_sizes = sorted(
        spark.read.parquet(f"{output_dir}/shards")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_starts = accumulate((size for _, size in shard_sizes), initial=0)
    manifest_rows = [
        (shard, start, block_size)
        for (shard, _), start in zip(shard_sizes, shard_starts)
    ]
    create_small_df(
        spark, manifest_rows, "shard int, start long, block_size int"
    ).coalesce(1).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a token directory into `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`."""
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    shard_starts = _to_dense_array(manifest.select("shard", "start"))
    code = HuffmanCode(
        _to_dense_array(spark.read.parquet(f"{input_dir}/code")),
        manifest.agg(F.max("block_size")).first()[0],
    )

    def decompress_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_batch_by_size(
                batch,
                pc.add(batch["n_tokens"], code.block_size),
                2 * CODEC_BATCH_TOKENS,
            ):
                sizes = rows["n_tokens"].to_numpy()
                ids = as_binary(
                    code.decode(rows["payload"], rows["checkpoints"], sizes),
                    sizes_to_offsets(sizes),
                )
                start = (
                    shard_starts[rows["shard"].to_numpy()] + rows["offset"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": start,
                        "n_tokens": sizes,
                        "ids": ids,
                    }
                )

    shards = spark.read.parquet(f"{input_dir}/shards")
    return shards.mapInArrow(
        decompress_batches, "doc_id long, start long, n_tokens long, ids binary"
    )

"""Word splitting, and helpers for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Anything between ASCII whitespace. Python's `bytes.split` and `bytes.strip` use the same six characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size limits for the text encoded in one batch and for each worker's word-to-ids cache.
ENCODE_BATCH_BYTES = 8 * 2**20
MEMO_BYTES = 40 * 2**20

WordEncoder = Callable[[pa.Array], pa.ListArray]
Built = TypeVar("Built")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `body` to it. Spark may inline a plain column into a lambda and rerun it per element."""
    return F.transform(F.array(value), body)[0]


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file. Relative names are resolved against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", "")) / name


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row sizes sum to at most `max_size`. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < batch.num_rows:
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield batch.slice(start, stop - start)
        start = stop


def as_binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of an array as Arrow binary values without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * content.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(content)]
    )
    return values.cast(pa.binary())


def from_binary(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the flat content and offsets of a binary or string array without nulls. The inverse of `as_binary`."""
    _, offsets, content = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer((content or b"")[offsets[0] : offsets[-1]], dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def broadcast_cached_model(
    spark: SparkSession, content: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a model file. Each Python worker builds the model on first use and caches it for later tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_model() -> Built:
        if "built" not in (cache := broadcast.value):
            cache["built"] = build(cache["content"])
        return cache["built"]

    return get_model


class WordEncodingCache:
    """Encodes each distinct word once per Python worker, since most of a corpus consists of words seen before.

    The cache is a broadcast dictionary that starts empty. A worker keeps its copy for as long as it runs this job's
    tasks. Losing it only affects performance, and once it is full, uncached words are encoded once per batch.
    """

    def __init__(self, spark: SparkSession):
        self._shared = spark.sparkContext.broadcast({})

    def _look_up(self, distinct_words: pa.Array, encode: WordEncoder) -> pa.ListArray:
        cache = self._shared.value
        cached = cache.setdefault(
            "known",
            pa.table({"word": distinct_words[:0], "ids": encode(distinct_words[:0])}),
        )
        positions = pc.index_in(cached["word"], distinct_words)
        is_miss = np.ones(len(distinct_words), bool)
        hit_positions = positions.drop_null().to_numpy()
        is_miss[hit_positions] = False
        new_entries = pa.table(
            {
                "word": (new_words := distinct_words.filter(is_miss)),
                "ids": encode(new_words),
            }
        )
        if (
            cached.get_total_buffer_size() + new_entries.get_total_buffer_size()
            <= MEMO_BYTES
        ):
            cache["known"] = pa.concat_tables([cached, new_entries])
        ids = pa.concat_arrays(
            [
                *cached["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        return ids.take(
            np.concatenate([hit_positions, np.flatnonzero(is_miss)]).argsort()
        )

    def remembering(self, encode: WordEncoder) -> WordEncoder:
        return lambda distinct_words: self._look_up(distinct_words, encode)


def encode_by_word(words: pa.ListArray, encode: WordEncoder) -> pa.ListArray:
    """Return the concatenated token ids of each list of words. Words are deduplicated before being passed to `encode`."""
    # Arrow would otherwise retain the memory of earlier calls' hash tables, on top of Python's own allocations.
    pa.default_memory_pool().release_unused()
    dict_encoded = words.flatten().dictionary_encode()
    ids_per_word = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    word_offsets = pc.subtract(words.offsets, words.offsets[0])
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_offsets), ids_per_word.values
    )

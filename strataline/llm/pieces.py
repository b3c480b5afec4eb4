"""SentencePiece encoding and decoding of documents. Both run in a single pass with no shuffle."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.llm.normaliser import Normaliser
from strataline.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from strataline.llm.text import (
    ENCODE_BATCH_BYTES,
    WordEncodingCache,
    as_binary,
    slice_batch_by_size,
    encode_by_word,
    from_binary,
    sizes_to_offsets,
    broadcast_cached_model,
    text_or_empty,
)
from strataline.llm.transducer import Transducer

WORDS_PER_BATCH = 20_000
DECODE_BATCH_TOKENS = 2**19
# Byte range of UTF-8 continuation bytes.
CONTINUATION_BYTES = slice(0x80, 0xC0)


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model inside a Spark task."""

    def __init__(self, model: PieceModel):
        self.model = model

    @cached_property
    def _normaliser(self) -> Normaliser:
        return Normaliser(self.model)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(
            map(self.model.surface, range(len(self.model.texts))), pa.binary()
        )

    @cached_property
    def _is_border(self) -> np.ndarray:
        """Lookup table of byte pairs that always have a token boundary between them, as no piece contains the pair."""
        is_boundary = np.ones((256, 256), bool)
        may_be_unknown = np.ones(256, bool)
        for piece_id in (
            self.model.ids_of(NORMAL) | self.model.ids_of(USER_DEFINED)
        ).values():
            surface = self.model.surface(piece_id)
            for byte_pair in zip(surface, surface[1:]):
                is_boundary[byte_pair] = False
            if len(surface) == 1:
                may_be_unknown[surface[0]] = False
        is_boundary[:, CONTINUATION_BYTES] = False
        if BYTE not in self.model.kinds:
            # Without byte fallback, consecutive unknown characters merge into a single piece.
            is_boundary[np.ix_(may_be_unknown, may_be_unknown)] = False
        return is_boundary

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them at every guaranteed token boundary.

        The resulting segments are short and repeat often, even in text without spaces.
        """
        data, text_offsets = from_binary(self._normaliser.apply(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._is_border[data[:-1], data[1:]]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        return pa.ListArray.from_arrays(
            np.searchsorted(splits, text_offsets),
            as_binary(data, splits).view(pa.string()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids = array("i")
        offsets = array("i", [0])
        for start in range(0, len(order), WORDS_PER_BATCH):
            word_batch = words.take(order[start : start + WORDS_PER_BATCH]).to_numpy(
                zero_copy_only=False
            )
            for word_ids in self._transducer.encode(word_batch):
                ids.fromlist(word_ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def encode(
        self, texts: pa.Array, cache: WordEncodingCache | None = None
    ) -> pa.ListArray:
        return encode_by_word(
            self._words(texts),
            cache.remembering(self._encode_words) if cache else self._encode_words,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids by concatenating their bytes and stripping the prefix space, if the model adds one."""
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._surfaces)),
            piece_ids,
            self.model.kinds.index(UNKNOWN),
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(piece_ids)), b""
        )
        prefix = b" " if self.model.adds_prefix else b""
        return pa.array(
            [_decode_utf8(text.removeprefix(prefix)) for text in joined.to_pylist()],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _broadcast_codec(
    spark: SparkSession, model_file: str | Path
) -> Callable[[], PieceCodec]:
    """Broadcast the model and return a getter for the calling worker's codec.

    The model is also parsed on the driver, so an invalid one fails before any task starts.
    """
    PieceModel.parse(model_bytes := Path(model_file).read_bytes())
    return broadcast_cached_model(
        spark, model_bytes, lambda payload: PieceCodec(PieceModel.parse(payload))
    )


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenise each row's full text, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the ids decode to the original text. Token ids match the SentencePiece library, so control
    strings such as "<s>" are treated as plain text, and the round trip fails for the character "▁" (read as a
    space) and for any text the model's normaliser changes. Null or empty text produces no tokens. Rows with a null
    `doc_id` and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)
    cache = WordEncodingCache(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_batch in slice_batch_by_size(
                batch, pc.binary_length(batch["text"]), ENCODE_BATCH_BYTES
            ):
                ids = get_codec().encode(text_batch["text"], cache)
                token_counts = pc.list_value_length(ids).cast(pa.int64())
                encoded = text_batch.append_column("ids", ids).append_column(
                    "n_tokens", token_counts
                )
                for chunk in slice_batch_by_size(
                    encoded, token_counts, DECODE_BATCH_TOKENS
                ):
                    is_lossless = pc.equal(
                        get_codec().decode(chunk["ids"]), chunk["text"]
                    )
                    yield chunk.drop_columns("text").append_column(
                        "round_trip", is_lossless
                    )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    A null array decodes to an empty string, control ids produce no output, and null or out-of-vocabulary ids decode
    as the unknown piece. Invalid UTF-8 bytes become replacement characters.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch_by_size(
                batch, pc.list_value_length(batch["ids"]), DECODE_BATCH_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")

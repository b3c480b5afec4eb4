import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from strataline.llm import normaliser
from strataline.llm.jobs import PIECE_MODEL_FILE, piece_ids
from strataline.llm.piece_model import PieceModel
from strataline.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from strataline.llm.text import resolve_tokenizer_path
from strataline.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, tally

MODEL_FILE = resolve_tokenizer_path(PIECE_MODEL_FILE)
# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
TRUNCATED_CHARSMAP = b"\x1a\x03\x12\x01x"
DENORMALIZER_CHARSMAP = b"\x2a\x03\x12\x01x"
USER_PIECES = ["<mask>", "<mask>2", "ｍａｓｋ", "▁<sep>"]
NORMALIZATION_CASES = [
    "ﬁ",
    "ｍ",
    "e\u0301",
    "\u0323\u0302",
    "\u1112\u1161\u11ab",
    "㍿",
    "\xa0",
    "\xa8",
    "\u200b",
    "\x01",
    "ｶﾞ",
]
FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\t",
    "a",
    "aa",
    "the",
    "ing",
    "--",
    "=",
    "**",
    "é",
    "漢",
    "🦩",
    "1",
    "<s>",
    "\x00",
]


def build_codec_and_reference(overrides: bytes = b""):
    model_proto = MODEL_FILE.read_bytes() + overrides
    return PieceCodec(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def encoders():
    return build_codec_and_reference()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_shortest_path_encoding_matches_sentencepiece(encoders, texts):
    codec, reference = encoders
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_adjacent_piece_encoding_matches_sentencepiece(encoders):
    codec, reference = encoders
    pieces = codec.model.texts
    texts = [
        piece + pieces[7 * piece_id % len(pieces)].lstrip("▁") + piece
        for piece_id, piece in enumerate(pieces)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_long_text_without_spaces_is_split_into_short_segments(encoders):
    codec, reference = encoders
    text = "漢字、かな。12345\nword,word;" * 5_000
    assert (
        max(map(len, codec._words(pa.array([text])).flatten().unique().to_pylist()))
        <= 5
    )
    assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


@pytest.mark.parametrize("settings_added", [REMOVE_EXTRA_WHITESPACE, NO_DUMMY_PREFIX])
def test_normalizer_respects_model_settings(settings_added):
    codec, reference = build_codec_and_reference(settings_added)
    texts = ["", " ", "  two   words ", "line\n\nbreak"]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    codec, reference = build_codec_and_reference(UNIGRAM_OVERRIDE)
    texts = [generate_text(seed, 30) for seed in range(20)]
    for actual_ids, expected_ids in zip(
        codec.encode(pa.array(texts)).to_pylist(),
        reference.encode(texts, num_threads=1),
    ):
        assert sum(map(reference.get_score, actual_ids)) == sum(
            map(reference.get_score, expected_ids)
        )


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, using a three-byte varint for the length."""
    size = len(payload)
    return (
        bytes(
            [
                8 * field_number + 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


def build_model_proto(features: str) -> bytes:
    overrides = {
        "nfkc": encode_proto_field(
            3,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec(),
        ),
        "squeezing": REMOVE_EXTRA_WHITESPACE,
        "user_pieces": b"".join(
            encode_proto_field(1, encode_proto_field(1, text.encode()) + b"\x18\x04")
            for text in USER_PIECES
        ),
        "no_bytes": NO_BYTE_FALLBACK,
    }
    model_proto = MODEL_FILE.read_bytes()
    if "no_bytes" in features:
        # Convert the byte pieces to control pieces.
        model_proto = re.sub(b"(?s)(<0x..>\x15....\x18)\x06", b"\\1\x03", model_proto)
    return model_proto + b"".join(overrides[feature] for feature in features.split())


@pytest.fixture(
    scope="module",
    params=["nfkc", "user_pieces", "no_bytes", "nfkc squeezing user_pieces no_bytes"],
)
def varied_encoders(request):
    model_proto = build_model_proto(request.param)
    return PieceCodec(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, database=None)
@given(
    st.text(),
    st.lists(
        st.sampled_from([*FRAGMENTS, *NORMALIZATION_CASES, *USER_PIECES, "<sep>"]),
        max_size=40,
    ).map("".join),
)
def test_model_variants_match_sentencepiece(
    varied_encoders, arbitrary_text, edge_case_text
):
    codec, reference = varied_encoders
    texts = [
        arbitrary_text,
        edge_case_text,
        "".join(NORMALIZATION_CASES + USER_PIECES) + " 🦩🦩 <sep>▁",
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_all_charsmap_rules_apply_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(normaliser, "PLACES_PER_STEP", 1_001)
    reference = SentencePieceNormalizer(rule_name="nmt_nfkc")
    text = "".join(source for source, _ in reference.decompile())
    normalized = normaliser.Normaliser(
        PieceModel.parse(build_model_proto("nfkc squeezing"))
    ).apply(pa.array([text]))
    assert normalized.to_pylist() == [reference.normalize(text).replace("▁", " ")]


def test_round_trip_is_false_when_normalization_changes_text(spark, tmp_path):
    (model_file := tmp_path / "nfkc.model").write_bytes(
        build_model_proto("nfkc squeezing user_pieces")
    )
    docs = create_small_df(
        spark,
        [(1, "a <mask> b"), (2, " ﬁne \t print "), (3, None)],
        "doc_id long, text string",
    )
    encoded = encode_pieces(docs, model_file)
    assert dict(encoded.select("doc_id", "round_trip").collect()) == {
        1: True,
        2: False,
        3: True,
    }
    assert dict(decode_pieces(encoded, model_file).collect()) == {
        1: "a <mask> b",
        2: "fine print",
        3: "",
    }


@pytest.mark.parametrize("settings_added", [TRUNCATED_CHARSMAP, DENORMALIZER_CHARSMAP])
def test_rejects_model_with_unsupported_charsmap(settings_added):
    with pytest.raises(ValueError, match="character maps"):
        PieceModel.parse(MODEL_FILE.read_bytes() + settings_added)


def test_edge_case_rows_round_trip(awkward, no_documents, encoders):
    encoded = encode_pieces(awkward, MODEL_FILE)
    expected = [
        (doc_id, *(ids := encoders[1].encode(text or "")), len(ids), True)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert tally(
        [
            (row.doc_id, *row.ids, row.n_tokens, row.round_trip)
            for row in encoded.collect()
        ]
    ) == tally(expected)
    assert tally(decode_pieces(encoded, MODEL_FILE)) == tally(
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    )
    assert decode_pieces(encode_pieces(no_documents, MODEL_FILE), MODEL_FILE).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, encoders):
    word_id = encoders[1].piece_to_id("▁word")
    lead_byte_id = encoders[1].piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, [1, word_id, 2]),
        (3, [word_id, None, 10**6]),
        (4, [lead_byte_id, lead_byte_id]),
    ]
    decoded = decode_pieces(
        create_small_df(spark, rows, "doc_id long, ids array<int>"), MODEL_FILE
    )
    assert dict(decoded.collect()) == {1: "", 2: "word", 3: "word ⁇  ⁇ ", 4: "��"}


def test_job_encodes_all_documents(spark, tiny_dir, encoders):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = dict(
        zip(docs["doc_id"], encoders[1].encode(docs["text"], num_threads=1))
    )
    assert {
        row.doc_id: row.ids
        for row in piece_ids(spark, tiny_dir).collect()
        if row.round_trip
    } == expected

"""Jobs over the `documents`, `labels`, `pages` and `conversations` tables.

Each job applies one operator to a full table and returns per-row results. Long outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.llm.chat import format_chats
from strataline.llm.corpus import read_documents, read_texts
from strataline.llm.exact_dedup import find_exact_duplicate_groups
from strataline.llm.html_extraction import extract_main_text, induce_wrappers
from strataline.llm.line_dedup import MIN_DOCUMENTS, build_line_index
from strataline.llm.mixing import Weights, plan_mix
from strataline.llm.order_minhash import OrderMinHash, fingerprint_documents
from strataline.llm.pieces import encode_pieces
from strataline.llm.quality import MIN_SCORE, fit_log_ratios, evaluate_quality
from strataline.llm.repair import repair_conversations
from strataline.llm.simhash import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from strataline.llm.spelling import (
    MIN_COUNT,
    MIN_LETTERS,
    count_words,
    group_spellings,
    extract_letter_runs,
)
from strataline.llm.text import resolve_tokenizer_path
from strataline.llm.token_files import read_token_files, tokenize, write_token_files
from strataline.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import write_success_marker
from strataline.sources.tables import read_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER_FILE,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write Huffman-coded token files, read them back, and return each document's offset, token count and checksum."""
    output_path = OutputFolder(spark, output_dir).new_path("tokens")
    write_token_files(
        tokenize(
            read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer), end_id
        ),
        output_path,
    )
    write_success_marker(spark, output_path)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on labelled documents, holding out a fixed 25% of ids for evaluation."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return fit_toxicity(read_documents(spark, data_dir), labels.filter(~_is_held_out()))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scores = score_toxicity(
        read_documents(spark, data_dir),
        train_toxicity_model(spark, data_dir),
        threshold,
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )


def common_lines(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove lines shared by many documents and return per-document line counts and a hash of the remaining text."""
    docs = read_documents(spark, data_dir)
    report = build_line_index(docs, min_documents).report(docs)
    return report.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to every conversation and mark the assistant's text for loss masking."""
    return format_chats(read_conversations(spark, data_dir))


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Evaluate every document using heuristic rules and its similarity to documents labelled high quality."""
    docs = read_documents(spark, data_dir)
    positive_labels = read_table(
        spark, data_dir, "labels", ["doc_id", "quality"]
    ).filter(F.col("quality") == 1)
    return evaluate_quality(docs, fit_log_ratios(docs, positive_labels), min_score)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the largest id in its exact-duplicate group and the group size."""
    return find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents", ["doc_id", "text"])
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that the ids round-trip to the original text."""
    return encode_pieces(read_documents(spark, data_dir), resolve_tokenizer_path(model))


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many times to sample each document so that per-source word counts match the weights."""
    return plan_mix(read_documents(spark, data_dir), weights)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_texts(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages, induce_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce alternating roles with minimum-cost edits and return each conversation's errors, edits and new turns."""
    return repair_conversations(read_conversations(spark, data_dir)).parts()


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Map each word in the corpus to a much more frequent word at edit distance 1, if one exists."""
    words = extract_letter_runs(read_documents(spark, data_dir), min_letters)
    return group_spellings(count_words(words, min_letters, min_count))


def document_fingerprints(
    spark: SparkSession, data_dir: str, n_slots: int = OrderMinHash.n_slots
) -> DataFrame:
    """Compute each document's Order MinHash signature, which is sensitive to both content and order."""
    return fingerprint_documents(
        read_documents(spark, data_dir), OrderMinHash(n_slots=n_slots)
    )

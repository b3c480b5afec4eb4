"""Pipeline from raw documents to training tokens: toxicity filter, line and near-duplicate dedup, source mixing, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `labels` tables,
and processes the full output of the previous stage. All stages except the last preserve the input columns, whatever
their names. Texts are never truncated. See each stage's operator for how it handles null ids, texts and sources,
duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.llm.corpus import read_documents
from strataline.llm.jobs import PIECE_MODEL_FILE, SOURCE_WEIGHTS, train_toxicity_model
from strataline.llm.line_dedup import build_line_index
from strataline.llm.mixing import mix_sources
from strataline.llm.pieces import encode_pieces
from strataline.llm.simhash import drop_near_duplicates
from strataline.llm.text import resolve_tokenizer_path
from strataline.llm.toxicity import drop_toxic
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import get_table_fingerprint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No rows are dropped, and `n_chars` is recomputed if present."""
    stripped_df = build_line_index(docs).strip(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. All texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so per-source word counts match the weights. Repeated documents keep their `doc_id`."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ids and check that they decode back to the original text."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back as the next stage's input.

    Restarting an interrupted run with the same `output_dir` resumes after the last completed stage. Each stage records
    a fingerprint of the input files and the previous stage's version, and is recomputed if either has changed.
    """
    outputs = OutputFolder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    fingerprint = " ".join(
        get_table_fingerprint(spark, sf_dir, table) for table in ("documents", "labels")
    )
    for name, stage in STAGES:
        docs = outputs.write_if_stale(
            name, fingerprint, partial(stage, spark, docs, sf_dir)
        )
        fingerprint += outputs.path(name).removeprefix(outputs.root)
    return docs

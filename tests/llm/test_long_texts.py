"""Check that every document job processes a multi-megabyte text without truncation. All text is synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strataline.llm import jobs
from strataline.llm.text import resolve_tokenizer_path
from strataline.session import map_concurrently
from tests.llm.corpora import generate_text

INSULT = "grozzwick"
FOOTER = "All rights reserved."


def test_jobs_do_not_truncate_multi_megabyte_text(spark, tmp_path):
    body = "\n".join(generate_text(1_000 + line_no, 100) for line_no in range(6_000))
    text_without_footer = f"{body}\n{f'{INSULT} ' * 2_000}"
    texts = [
        f"{text_without_footer}\n{FOOTER}",
        body,
        *(
            f"{generate_text(n, 60)} {INSULT * (n % 4 == 0)}\n{FOOTER}"
            for n in range(2, 80)
        ),
    ]
    ids = list(range(len(texts)))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": ["a"] * 80}),
        tmp_path / "documents.parquet",
    )
    labels = {
        "doc_id": ids[2:],
        "toxic": [int(INSULT in text) for text in texts[2:]],
        "quality": [1] * 78,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    def collect_long_text_results(job):
        return sorted(job(spark, str(tmp_path)).filter("doc_id < 2").collect())

    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    )
    piece_processor = SentencePieceProcessor(
        str(resolve_tokenizer_path(jobs.PIECE_MODEL_FILE))
    )
    expected = {
        jobs.export_token_ids: (
            "n_tokens",
            len(tokenizer.encode(texts[0], add_special_tokens=False)) + 1,
        ),
        jobs.piece_ids: ("ids", piece_processor.encode(texts[0])),
        jobs.toxicity_scores: ("predicted", 1),
        jobs.near_duplicates: ("component_id", 0),
        jobs.common_lines: (
            "kept_sha256",
            hashlib.sha256(text_without_footer.encode()).hexdigest(),
        ),
        jobs.quality_verdicts: ("n_words", 602_003),
        jobs.exact_duplicates: (
            "text_sha256",
            hashlib.sha256(texts[0].encode()).hexdigest(),
        ),
        jobs.source_mix: ("size", 602_003),
    }
    for (column, value), (full_row, truncated_row) in zip(
        expected.values(), map_concurrently(spark, collect_long_text_results, expected)
    ):
        assert bool(
            full_row[column] == value and full_row[1:] != truncated_row[1:]
        ), column

"""Command-line interface for the text processing jobs."""

from strataline.__main__ import main
from strataline.llm import jobs

JOBS = [
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.document_fingerprints,
    jobs.common_lines,
    jobs.spelling_variants,
    jobs.source_mix,
    jobs.repaired_conversations,
    jobs.formatted_chats,
    jobs.piece_ids,
    jobs.export_token_ids,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

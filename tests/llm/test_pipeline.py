import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strataline.llm.jobs import PIECE_MODEL_FILE
from strataline.llm.pieces import decode_pieces
from strataline.llm.text import resolve_tokenizer_path
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    tally,
    with_conflicting_columns,
)

# Synthetic toxic word and boilerplate footer used as test data.
INSULT = "grozzwick"
FOOTER = "All rights reserved."
ROWS = [
    *(
        (
            100 + n,
            f"{generate_text(100 + n, 60)} {f'{INSULT} ' * 2 * (n % 5 == 0)}\n{FOOTER}",
            "ab"[n % 2],
        )
        for n in range(80)
    ),
    (300, generate_text(300, 2_000), "a"),
    (301, f"{generate_text(300, 2_000).upper()}\n{FOOTER}", "b"),
    *EDGE_CASE_ROWS,
]


def write_tables(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(INSULT in text)) for doc_id, text, _ in rows[:60]]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, tmp_path, monkeypatch):
    data_dir = write_tables(spark, tmp_path, ROWS)
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    encoded = corpus_pipeline.run(spark, data_dir, outputs.root)
    stage_dfs = [outputs.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    non_toxic, stripped, deduplicated, mixed = (df.collect() for df in stage_dfs)

    assert tally([row[:3] for row in non_toxic]) == tally(
        [row for row in ROWS if INSULT not in (row[1] or "")]
    )
    without_footer = [
        (row.doc_id, row.text and row.text.removesuffix(f"\n{FOOTER}"))
        for row in non_toxic
    ]
    assert tally([row[:2] for row in stripped]) == tally(without_footer)
    assert all(row.n_chars == len(row.text) for row in stripped if row.text is not None)
    dropped_ids = tally([row[:1] for row in stripped]) - tally(
        [row[:1] for row in deduplicated]
    )
    assert dropped_ids == tally([[doc_id] for doc_id in (301, 1, 2, None, None, 4, 5)])
    copy_counts = tally([row[:2] for row in mixed])
    assert (
        set(copy_counts) < {row[:2] for row in deduplicated}
        and max(copy_counts.values()) == 3
    )
    decoded = decode_pieces(encoded, resolve_tokenizer_path(PIECE_MODEL_FILE))
    assert tally(decoded) == tally([(row[0], row[1] or "") for row in mixed])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, outputs.root).count() == len(mixed)


def test_rerun_rebuilds_all_stages_when_input_changes(spark, tmp_path, monkeypatch):
    def spy_stage(spark, docs, data_dir):
        stage_calls.append(data_dir)
        return docs

    def run_and_count(data_dir):
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).count()

    stage_calls, (dir_a, dir_b) = [], (
        write_tables(spark, tmp_path / str(n_rows), ROWS[:n_rows]) for n_rows in (3, 5)
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", spy_stage), ("second", spy_stage)]
    )
    assert [
        run_and_count(dir_a),
        run_and_count(dir_a),
        run_and_count(dir_b),
        run_and_count(dir_b),
    ] == [3, 3, 5, 5] and stage_calls == [dir_a, dir_a, dir_b, dir_b]
    create_small_df(spark, [(7, 1)], "doc_id long, toxic int").write.parquet(
        f"{dir_b}/labels.parquet", "append"
    )
    assert run_and_count(dir_b) == 5 and len(stage_calls) == 6


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()

"""Tests for input tables, job outputs and incremental tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strataline.__main__ import find_jobs, main
from strataline.plans import evaluation, evaluation_sql
from strataline.sources import incremental
from strataline.sources.incremental import AppendTable, CompactingTable, UpsertTable
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import get_checkpoint_dir
from strataline.sources.tables import read_table, create_small_df
from tests.helpers import assert_rows, assert_same_rows, run_sql

SCHEMA = "name string, amount int"


def with_failing_column(df):
    return df.withColumn(
        "amount", F.raise_error(F.concat(F.lit("stopped at "), "name")).cast("int")
    )


def test_read_table_types_csv_columns_and_raises_on_missing_table(spark, tmp_path):
    (tmp_path / "facies_log.csv").write_text(
        'WELL,GR,FACIES\n"A, ""north""\nside",NaN,1\nB,2.5,\n'
    )
    log_df = read_table(spark, str(tmp_path), "facies_log", ["well"])
    assert log_df.dtypes == [("well", "string"), ("gr", "double"), ("facies", "int")]
    assert_rows(log_df, [('A, "north"\nside', None, 1), ("B", 2.5, None)])
    with pytest.raises(FileNotFoundError, match="train_windows"):
        read_table(spark, str(tmp_path), "train_windows")


def test_checkpointing_to_local_warehouse_requires_local_master(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": "file:/data/warehouse"}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert get_checkpoint_dir(spark) == "file:/data/warehouse/_checkpoints"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_compacting_table_reads_compacted_batches_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = CompactingTable(OutputFolder(spark, str(tmp_path)), "amounts", SCHEMA)
    with monkeypatch.context() as patch:
        patch.delattr(AppendTable, "_begun_batches")
        for batch_id in (0, 1, 2, 3, 3, 4, 5):
            table.append(batch_id, create_small_df(spark, [("a", batch_id)], SCHEMA))
        assert_rows(table.read(before=3), [("a", batch_id) for batch_id in range(3)])
    assert_rows(table.read(), [("a", batch_id) for batch_id in range(6)])
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "batch_3",
        "batch_5",
    }


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    outputs.write("totals", create_small_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        outputs.write(
            "totals", with_failing_column(create_small_df(spark, [("b", 2)], SCHEMA))
        )
    assert_rows(outputs.read("totals"), [("a", 1)])
    outputs.write("totals", create_small_df(spark, [("c", 3)], SCHEMA))
    assert_rows(outputs.write_once("totals", pytest.fail), [("c", 3)])


def test_report_is_written_and_logged(spark, tmp_path, caplog):
    caplog.set_level("INFO", "strataline")
    outputs = OutputFolder(spark, str(tmp_path))
    outputs.report("totals", create_small_df(spark, [("shale", 41)], SCHEMA))
    assert_rows(outputs.read("totals"), [("shale", 41)])
    assert "totals has 1 rows" in caplog.text and "shale" in caplog.text


def test_upsert_replaces_all_rows_per_key_with_highest_batch_id(spark, tmp_path):
    table = UpsertTable(OutputFolder(spark, str(tmp_path)), "totals", SCHEMA, ["name"])
    assert_rows(table.read(), [])
    table.upsert(
        1, create_small_df(spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1)], SCHEMA)
    )
    for _ in range(2):
        table.upsert(
            3,
            create_small_df(spark, [("a", 3)], SCHEMA),
            clear=create_small_df(spark, [("c", 0)], SCHEMA),
        )
    table.upsert(2, create_small_df(spark, [("a", 9)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(4, with_failing_column(create_small_df(spark, [("b", 4)], SCHEMA)))
    assert_rows(table.read(), [("a", 3), ("b", 1)])


def test_read_starts_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "totals", SCHEMA, ["name"], in_order=True
    )
    table.upsert(
        0, create_small_df(spark, [("a", 0), ("b", 0), ("c", 0), ("d", 0)], SCHEMA)
    )
    for _ in range(2):
        table.upsert(
            1,
            create_small_df(spark, [("a", 1)], SCHEMA),
            clear=create_small_df(spark, [("c", 0)], SCHEMA),
        )
    table.upsert(2, create_small_df(spark, [("b", 2)], SCHEMA))
    (tmp_path / "totals/batch_0/v0001/_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1), ("b", 2), ("d", 0)])


def test_merge_results_resumes_after_interruption(spark, tiny_dir, tmp_path):
    evaluation.merge_results(spark, tiny_dir, str(tmp_path))
    (tmp_path / "results/batch_2/v0001/_SUCCESS").unlink()
    merged_df = evaluation.merge_results(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        merged_df.toArrow(), run_sql(evaluation_sql.MERGED_RESULTS, tiny_dir)
    )
    assert [path.parent.name for path in tmp_path.glob("results/*/v0002")] == [
        "batch_2"
    ]


def test_cli_runs_job_and_writes_output(spark, tiny_dir, tmp_path):
    main(["blend_forecasts", "--data", tiny_dir, "--output", str(tmp_path)])
    main(
        [
            "scoring_sample",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            "size=5",
        ]
    )
    outputs = OutputFolder(spark, str(tmp_path))
    assert outputs.read("scoring_sample").count() == 5
    lines = (
        next(Path(outputs.path("submission")).glob("*.csv")).read_text().splitlines()
    )
    assert (
        lines[0] == "geology_id,PREDICTION"
        and len(lines) == 1 + outputs.read("blend_forecasts").count()
    )


def test_cli_lists_all_jobs(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
    main(["scoring_sample", "--describe"])
    assert "--set size=3000" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["class_balance", "--data", "anywhere", "--set", "colour=red"])

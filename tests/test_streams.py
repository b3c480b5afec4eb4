"""Streaming jobs match batch results regardless of micro-batch boundaries and recover from a pre-commit failure."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from strataline.plans import horizons_sql, streams, streams_sql
from strataline.sources.incremental import AppendTable
from strataline.sources.incremental import AppendTable
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import read_table
from strataline.streaming.arrivals import HORIZON_SCHEMA
from tests.helpers import assert_rows, assert_same_rows, read_pandas, run_sql


def write_landing_file(data_dir, name, rows):
    landing_dir = data_dir / "horizon_points.parquet"
    landing_dir.mkdir(exist_ok=True)
    columns = ["file_name", "line_no", "vs_approx_adjusted", "horizon_z_adjusted"]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), columns), landing_dir / f"{name}.parquet"
    )


@pytest.fixture
def stopped_and_resumed(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job after its second batch is written but before it commits, then restarts it."""

    def run(job):
        original_append = AppendTable.append

        def append_then_fail(table, batch_id, df):
            original_append(table, batch_id, df)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(AppendTable, "append", append_then_fail)
            job(spark, odd_dir, str(tmp_path))
        return job(spark, odd_dir, str(tmp_path)).toArrow(), OutputFolder(
            spark, str(tmp_path)
        )

    return run


def test_ingest_writes_each_line_exactly_once(stopped_and_resumed, odd_dir):
    wells, outputs = stopped_and_resumed(streams.stream_horizon_ingest)
    assert_same_rows(wells, run_sql(streams_sql.WELL_SUMMARIES, odd_dir))
    n_lines, n_usable = (
        sum(wells[name].to_pylist()) for name in ("n_lines", "n_usable")
    )
    assert AppendTable(outputs, "points", HORIZON_SCHEMA).read().count() == n_usable
    assert (
        AppendTable(outputs, "quarantine", HORIZON_SCHEMA).read().count()
        == n_lines - n_usable
    )


def test_incremental_window_refresh_matches_full_rebuild(stopped_and_resumed, odd_dir):
    windows, _ = stopped_and_resumed(streams.stream_window_refresh)
    assert_same_rows(windows, run_sql(horizons_sql.WINDOW_SUMMARIES, odd_dir))


def test_daily_profile_includes_late_rows_and_quarantines_null_timestamps(
    spark, stopped_and_resumed, odd_dir
):
    daily_profiles, outputs = stopped_and_resumed(streams.stream_daily_sensor_profile)
    assert_same_rows(daily_profiles, run_sql(streams_sql.DAILY_PROFILES, odd_dir))
    n_null_timestamps = read_pandas(odd_dir, "lithology_log").logged_at.isna().sum()
    assert (
        spark.read.parquet(f"{outputs.root}/untimed").count() == n_null_timestamps > 0
    )


def test_late_duplicate_is_detected_without_reading_unrelated_batches(spark, tmp_path):
    def write_and_ingest(name, rows):
        write_landing_file(tmp_path, name, rows)
        return streams.stream_horizon_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    write_and_ingest(
        "monday", [("a", 1, 0.0, 1.0), ("a", 2, None, 1.0), ("a", 4, 9.0, 3.0)]
    )
    write_and_ingest("tuesday", [("a", 5, 12.0, 5.0), ("b", 1, 0.0, 7.0)])
    for part_file in tmp_path.glob("out/points/batch_1/v0001/part-*"):
        # Deliberately corrupt the file so that any read of this batch fails.
        part_file.write_text("not Parquet")
    wells_df = write_and_ingest(
        "friday", [("a", 1, 0.0, 1.0), ("a", 2, None, 1.0), *[("a", 3, 4.0, 7.0)] * 2]
    )
    assert_rows(
        wells_df.drop("last_picked_at"), [("a", 5, 4, 0, 12, 4), ("b", 1, 1, 0, 0, 7)]
    )


def test_refresh_drops_stale_windows_and_rewrites_only_changed_wells(spark, tmp_path):
    def write_and_refresh(name, rows):
        write_landing_file(tmp_path, name, rows)
        windows_df = streams.stream_window_refresh(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return windows_df.select("file_name", "start_idx", "n_points")

    chunks = [(0, 333), (333, 333), (666, 334)]
    first_batch = [
        (well, line_no, 999.0 * line_no, 1.0) for well in "ab" for line_no in (0, 1)
    ]
    assert_rows(
        write_and_refresh("monday", first_batch),
        [(well, *chunk) for well in "ab" for chunk in chunks],
    )
    second_batch = [("a", 2, 1199.0, 1.0), first_batch[-1]]
    assert_rows(
        write_and_refresh("tuesday", second_batch),
        [("a", 0, 600), *(("b", *chunk) for chunk in chunks)],
    )
    rewritten = pq.read_table(Path(tmp_path, "out/live_windows/batch_1/v0001"))
    assert set(rewritten["file_name"].to_pylist()) == {"a"}


def test_refresh_scans_stored_points_only_to_extract_windows(
    spark, tmp_path, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    write_landing_file(tmp_path, "monday", [("a", 0, 0.0, 1.0), ("a", 1, 999.0, 2.0)])
    assert (
        streams.stream_window_refresh(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 3
    )
    assert plans and not [
        plan for plan in plans if "n_grid" in plan and "vs_approx_adjusted" in plan
    ]


def test_refresh_rereads_points_only_from_earlier_batches(spark, tmp_path, monkeypatch):
    files_read = []
    original_read_batches = AppendTable.read_batches

    def spy_read_batches(table, batches):
        df = original_read_batches(table, batches)
        files_read.extend(
            path for path in df.inputFiles() if "/window_lines/points/" in path
        )
        return df

    monkeypatch.setattr(AppendTable, "read_batches", spy_read_batches)
    write_landing_file(
        tmp_path,
        "monday",
        [("a", 0, 0.0, 1.0), ("a", 1, 999.0, 2.0), (None, 0, 0.0, 1.0)],
    )
    write_landing_file(
        tmp_path,
        "tuesday",
        [*[("a", 2, 1199.0, 4.0)] * 2, ("a", 3, None, 1.0), (None, 1, 999.0, 2.0)],
    )
    windows_df = streams.stream_window_refresh(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(
        windows_df.select("file_name", "start_idx", "n_points"), [("a", 0, 600)]
    )
    assert {Path(path).parents[1].name for path in files_read} == {"batch_0"}

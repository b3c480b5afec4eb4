"""Tests for resampling and window extraction against NumPy and hand-computed results."""

import csv
import gzip
import hashlib
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from strataline.layout import LAYOUT
from strataline.operators import ordering, series
from strataline.plans import deliveries
from strataline.plans.deliveries import folder_to_windows
from strataline.plans.horizons_sql import WINDOW_SUMMARIES
from strataline.plans.windows import export_window_csv, supervised_view
from strataline.sources import window_csv
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import create_small_df
from strataline.sources.window_csv import read_window_csv
from tests.helpers import assert_rows, read_pandas


def make_points_df(spark, rows):
    numbered_rows = [(well, line_no, x, z) for line_no, (well, x, z) in enumerate(rows)]
    return create_small_df(
        spark, numbered_rows, "file_name string, line_no long, x double, z double"
    )


def read_csv_parts(folder):
    parts = [
        list(csv.reader(path.open(newline="", encoding="utf-8")))
        for path in sorted(Path(folder).glob("part-*"))
    ]
    headers = {tuple(part[0]) for part in parts if part}
    assert len(headers) == 1
    return list(headers.pop()), [record for part in parts for record in part[1:]]


def test_last_grid_point_keeps_the_last_depth(spark):
    points_df = make_points_df(
        spark, [("w", 4.5, 9.0), ("w", 0.0, 10.0), ("w", 2.0, 13.0), ("w", 2.0, 15.0)]
    )
    assert_rows(
        series.resample(points_df),
        [("w", i, i, z) for i, z in enumerate([10, 12, 14, 12, 10, 9])],
    )


@pytest.mark.parametrize(
    "large_well",
    [0, 85, series.LARGE_WELL],
    ids=["all large", "some large", "none large"],
)
def test_resample_matches_numpy_across_tiles_with_duplicates(
    spark, monkeypatch, many_partitions, large_well
):
    monkeypatch.setattr(series, "LARGE_WELL", large_well)
    monkeypatch.setattr(ordering, "STRETCH_ROWS", 10)
    monkeypatch.setattr(series, "TILE_POINTS", 4)
    rng = np.random.default_rng(0)
    rows, expected = [], []
    for well, (n_points, length) in enumerate(
        [(1, 1), (2, 90), (8, 200), (60, 60), (900, 25), (40, 0.5)] * 3
    ):
        x = np.round(rng.uniform(-50, 50) + rng.uniform(0, length, n_points), 1)
        z = rng.normal(0, 100, n_points)
        rows += [(str(well), *point) for point in zip(x, z)]
        knots = pd.Series(z).groupby(x).mean()
        grid = x.min() + np.arange(math.ceil(x.max() - x.min()) + 1)
        expected += [
            (str(well), i, grid_x, np.interp(grid_x, knots.index, knots))
            for i, grid_x in enumerate(grid)
        ]
    points_df = make_points_df(spark, rows)
    assert_rows(
        series.resample(points_df.union(points_df.where("line_no % 3 = 0"))), expected
    )


def test_completed_export_is_not_rewritten(spark, tiny_dir, tmp_path):
    for _ in range(2):
        export_window_csv(spark, tiny_dir, str(tmp_path))
    assert [path.name for path in (tmp_path / "supplied_csv").iterdir()] == ["v0001"]


def test_target_position_is_configurable(spark, tiny_dir):
    expected = read_pandas(tiny_dir, "train_windows")[["row_id", "pos_7"]].dropna()
    assert_rows(
        supervised_view(spark, tiny_dir, 7).select("row_id", "target"),
        list(expected.itertuples(index=False)),
    )
    with pytest.raises(ValueError, match="future"):
        supervised_view(spark, tiny_dir, 0)


def test_large_delivery_is_exported_as_gzip(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(window_csv, "MOST_PLAIN_WINDOWS", 0)
    outputs = OutputFolder(spark, str(tmp_path))
    expected = (
        folder_to_windows(spark, tiny_dir, output_dir=outputs.root)
        .select("geology_id", "target")
        .collect()
    )
    parts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in Path(outputs.path("windows_csv")).glob("part-*")
    ]
    records = [record for part in parts for record in csv.DictReader(part.splitlines())]
    assert expected and sorted(
        (record["geology_id"], float(record["100"])) for record in records
    ) == sorted(expected)


def test_parsing_drops_raw_text_of_valid_records(spark, tiny_dir):
    files = deliveries.read_delivery(
        spark, tiny_dir, deliveries.HORIZON_FOLDER, recursive=False
    )
    flags_df = deliveries._parse_horizons(files).selectExpr(
        "status = 'ok'", "record IS NULL", "file_path IS NULL"
    )
    assert sorted(flags_df.distinct().collect()) == [
        (False, False, False),
        (True, True, True),
    ]


def make_skewed_points_df(spark, n_other_wells):
    other_rows = [
        (f"{well}.csv", 10.0 * n, math.cos(n))
        for well in range(n_other_wells)
        for n in range(100)
    ]
    return make_points_df(
        spark, [*other_rows, *(("long.csv", 37.5 * n, math.sin(n)) for n in range(100))]
    )


def test_resample_handles_null_keys_and_duplicates_with_a_large_well(
    spark, monkeypatch
):
    points_df = make_points_df(
        spark, [(well, 2.0 * n, 4.0 * n) for well in (None, "w") for n in range(3)]
    )
    monkeypatch.setattr(series, "LARGE_WELL", 2)
    expected = [(well, i, i, 2 * i) for well in (None, "w") for i in range(5)]
    assert_rows(series.resample(points_df.union(points_df)), expected)


@pytest.mark.parametrize("ids", [[], [None, "g", "g"]])
def test_export_calls_count_once(spark, tmp_path, monkeypatch, ids):
    rows = [
        (row_id, geology_id, [0.0] * LAYOUT.length)
        for row_id, geology_id in enumerate(ids)
    ]
    windows_df = spark.createDataFrame(
        rows, "row_id long, geology_id string, values array<double>"
    )
    count_calls = []
    original_count = type(windows_df).count
    monkeypatch.setattr(
        type(windows_df),
        "count",
        lambda df: count_calls.append(df) or original_count(df),
    )
    window_csv.export_shuffled(
        windows_df, path := str(tmp_path / "csv"), windows_df.row_id, "row_id"
    )
    assert len(count_calls) == 1
    assert [
        row.geology_id
        for row in read_window_csv(spark, path).select("geology_id").collect()
    ] == ids

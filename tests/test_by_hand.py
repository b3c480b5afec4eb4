"""Small test cases with hand-computed expected results, independent of any reference implementation."""

import pytest

from strataline.layout import LAYOUT, position_columns
from strataline.plans import evaluation, features, windows
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import create_small_df
from tests.helpers import assert_rows

NAN = float("nan")
SAMPLES = [
    (1, "A", 10.0, "sand"),
    (2, "A", 12.0, "sand"),
    (3, "A", 15.0, "shale"),
    (4, "A", 11.0, None),
    (5, "A", 15.0, "sand"),
    (6, "B", 3.0, "sand"),
    (7, "B", 7.0, "sand"),
    (8, "B", NAN, "shale"),
]


def probs(**probabilities):
    return [{"lithology": name, "p": p} for name, p in probabilities.items()]


SCORES = [
    (1, 1, "old", "shale", probs(shale=1.0)),
    (1, 2, "old", "sand", None),
    (3, 2, "old", "coal", None),
    *[(1, 2, "new", "sand", probs(sand=0.75, shale=0.25))] * 2,
    (2, 2, "new", "shale", probs(sand=0.5, shale=0.5)),
    (3, 2, "new", "shale", probs(shale=1.0, sand=NAN)),
    (5, 2, "new", "sand", None),
    (1, 2, "rough", None, probs(shale=1.0)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    log_df = create_small_df(
        spark, SAMPLES, "sample_id long, well string, depth_md double, lithology string"
    )
    log_df.write.parquet(f"{folder}/lithology_log.parquet")
    probs_type = "array<struct<lithology string, p double>>"
    schema = f"sample_id long, result_set int, model string, predicted string, probs {probs_type}"
    create_small_df(spark, SCORES, schema).write.parquet(
        f"{folder}/class_scores.parquet"
    )
    return str(folder)


def test_well_layers(spark, data_dir):
    expected = [
        ("A", 1, "sand", 2, 10, 15, 5),
        ("A", 2, "shale", 1, 15, 15, 0),
        ("A", 3, "sand", 1, 15, 15, 0),
        ("B", 1, "sand", 2, 3, 7, 4),
    ]
    assert_rows(features.well_layers(spark, data_dir), expected)


def test_class_codes_and_weights(spark, data_dir, tmp_path):
    features.class_codes_and_weights(spark, data_dir, str(tmp_path))
    codes_df = (
        OutputFolder(spark, str(tmp_path))
        .read("class_codes")
        .select("lithology", "class_code", "weight")
    )
    assert_rows(codes_df, [("sand", 0, 7 / 10), ("shale", 1, 7 / 4)])


def test_confusion_matrix(spark, data_dir):
    matrix_df = (
        evaluation.confusion_matrix(spark, data_dir)
        .filter("result_set = 2")
        .drop("result_set")
    )
    new_cells = [
        *[("sand", "sand", 2, 200 / 3), ("sand", "shale", 1, 100 / 3)],
        *[("shale", "sand", 0, 0), ("shale", "shale", 1, 100)],
    ]
    old_cells = [
        *(("coal", predicted, 0, None) for predicted in ("coal", "sand", "shale")),
        *[("sand", "coal", 0, 0), ("sand", "sand", 1, 100), ("sand", "shale", 0, 0)],
        *[("shale", "coal", 1, 100), ("shale", "sand", 0, 0), ("shale", "shale", 0, 0)],
    ]
    assert_rows(
        matrix_df,
        [
            *(("new", *cell) for cell in new_cells),
            *(("old", *cell) for cell in old_cells),
        ],
    )


def test_soft_voting(spark, data_dir):
    expected = [(1, 2, "shale", 0.625), (2, 1, "sand", 0.5), (3, 1, "shale", 1)]
    assert_rows(evaluation.blend_class_scores(spark, data_dir), expected)


def test_every_model_has_roc_curve_or_skip_reason(spark, data_dir, tmp_path):
    points_df = evaluation.roc_curve_points(spark, data_dir, str(tmp_path))
    curves = {
        "sand": [(0.75, 0.5, 0), (0.5, 1, 0), (0, 1, 1)],
        "shale": [(1, 1, 0), (0.5, 1, 0.5), (0.25, 1, 1)],
    }
    assert_rows(
        points_df,
        [(2, "new", name, *point) for name, curve in curves.items() for point in curve],
    )
    expected_coverage = [
        (1, "old", 1, 0, "only one class"),
        (2, "old", 0, 2, "no probabilities"),
        (2, "new", 3, 1, None),
        (2, "rough", 0, 0, "no labelled predictions"),
    ]
    assert_rows(
        OutputFolder(spark, str(tmp_path)).read("curve_coverage"), expected_coverage
    )


def test_window_validation(spark, tmp_path):
    def make_window_row(row_id, geology_id, overrides):
        return (
            row_id,
            geology_id,
            *(overrides.get(position, 0.0) for position in LAYOUT.positions),
        )

    rows = [
        make_window_row(1, "g_0123456789", {-299: None, -298: NAN}),
        make_window_row(2, "g_0123456789", {-299: None, -5: NAN, 300: float("inf")}),
        make_window_row(3, "g_012345678F", {0: 0.5}),
        make_window_row(4, None, dict.fromkeys(LAYOUT.past)),
    ]
    position_fields = (f"{name} double" for name in position_columns(LAYOUT.positions))
    schema = ", ".join(["row_id long, geology_id string", *position_fields])
    create_small_df(spark, rows, schema).coalesce(1).write.parquet(
        f"{tmp_path}/train_windows.parquet"
    )
    expected = [
        (1, "g_0123456789", True, 2, True, 2, 0, 0, True),
        (2, "g_0123456789", True, 2, True, 1, 1, 1, False),
        (3, "g_012345678F", False, 1, False, 0, 0, 0, False),
        (4, None, False, 0, False, 299, 0, 0, False),
    ]
    assert_rows(windows.window_validation(spark, str(tmp_path)), expected)

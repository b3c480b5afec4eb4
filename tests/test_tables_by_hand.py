"""Tests for profiles and feature tables on small inputs with hand-computed expected results."""

import pytest

from strataline.layout import LAYOUT, position_columns
from strataline.plans import features, profiles, windows
from strataline.sources.tables import create_small_df
from tests.helpers import assert_rows

NAN, INF = float("nan"), float("inf")


def make_windows_df(spark, positions, *records):
    columns = position_columns(positions)
    rows = [
        (row_id, geology_id, *map(values.get, positions))
        for row_id, (geology_id, values) in enumerate(records, 1)
    ]
    return create_small_df(
        spark,
        rows,
        f"row_id long, geology_id string, {' double, '.join(columns)} double",
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    facies_rows = [
        (4, "B", 1.0, 2.0, 3.0, "sand"),
        (2, "A", 2.0, 4.0, 1.0, None),
        (3, "B", 3.0, 6.0, 2.0, "Sand"),
        (9, None, 4.0, NAN, INF, "sand"),
    ]
    lithology_rows = [
        (1, "north", None, 10.0, "sand"),
        (2, "North", "oil", 40.0, "sand"),
        (3, None, "Unknown", 5.0, "shale"),
        (4, "north", "", NAN, "coal"),
        (5, "north", "oil", 100.0, None),
    ]
    log_schema = "sample_id long, basin string, mud_type string, gr double"
    tables = {
        "facies_log": create_small_df(
            spark,
            facies_rows,
            "row_id long, well string, depth_md double, gr double, pe double, facies_name string",
        ),
        "lithology_log": create_small_df(
            spark, lithology_rows, f"{log_schema}, lithology string"
        ),
        "lithology_test": create_small_df(
            spark, [(1, "south", "oil", INF), (2, None, None, 900.0)], log_schema
        ),
        "train_windows": make_windows_df(
            spark,
            LAYOUT.positions,
            ("a", {-3: 1.0, -2: 3.0, -1: 5.0, 0: 0.0, 100: 7.0}),
            (None, {-3: 5.0, -2: 9.0, -1: 13.0, 0: 0.0, 100: NAN}),
            ("c", {-3: INF, -1: 9.0, 0: 0.0}),
        ),
        "test_windows": make_windows_df(spark, LAYOUT.past, ("t", {-4: 8.0, 0: 2.0})),
    }
    base_dir = tmp_path_factory.mktemp("few_rows")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_long_format_has_every_position_and_only_finite_depths(spark, data_dir):
    long_df = windows.windows_to_long(spark, data_dir)
    assert_rows(long_df.groupBy("row_id").count(), [(1, 600), (2, 600), (3, 600)])
    expected = [(1, -3, "a", 1.0), (1, 100, "a", 7.0), (2, -3, None, 5.0)]
    assert_rows(long_df.filter("rel_z IS NOT NULL AND abs(pos) > 2"), expected)


def test_past_row_stats_exclude_the_anchor(spark, data_dir):
    expected = [(1, "a", 3, 3.0, 2.0), (2, None, 3, 9.0, 4.0), (3, "c", 1, 9.0, None)]
    assert_rows(windows.past_row_stats(spark, data_dir), expected)


def test_null_profile_ranks_by_null_count_then_column_order(spark, data_dir):
    null_counts = [("pos_100", 2), ("geology_id", 1), ("pos_m3", 1), ("pos_m2", 1)]
    expected = [
        (name, n_null, 100 * n_null / 3, rank)
        for rank, (name, n_null) in enumerate(null_counts, 596)
    ]
    assert_rows(windows.null_profile(spark, data_dir).filter("n_null < 3"), expected)


def test_window_features_use_training_medians_and_quartiles(spark, data_dir):
    expected = [
        ("train", 1, "a", [1, 3, 5, 0, 3, 2], [-1, -1, -1, 0, -2, -1], 7.0),
        ("train", 2, None, [5, 9, 13, 0, 9, 4], [1, 1, 1, 0, 0, 1], None),
        ("train", 3, "c", [3, 6, 9, 0, 9, 3], [0, 0, 0, 0, 0, 0], None),
        ("test", 1, "t", [3, 6, 9, 2, 8, 3], [0, 0, 0, 2, -1 / 3, 0], None),
    ]
    assert_rows(features.prepare_window_features(spark, data_dir), expected)


def test_table_profile_reports_column_roles_and_distinct_counts(spark, data_dir):
    columns = [
        ("row_id", 1, "bigint", "id", 4),
        ("well", 2, "string", "id", 2),
        ("depth_md", 3, "double", "numeric", 4),
        ("gr", 4, "double", "numeric", 3),
        ("pe", 5, "double", "numeric", 3),
        ("facies_name", 6, "string", "target", 2),
    ]
    expected = [("facies_log", *column[:4], 4, 6, column[4]) for column in columns]
    assert_rows(
        profiles.table_profile(spark, data_dir).filter("table_name = 'facies_log'"),
        expected,
    )


def test_distinct_values_are_ordered_by_first_row_id(spark, data_dir):
    wells = [("well", 1, "A", 2), ("well", 2, "B", 3), ("well", 3, None, 9)]
    facies_names = [
        ("facies_name", 1, None, 2),
        ("facies_name", 2, "Sand", 3),
        ("facies_name", 3, "sand", 4),
    ]
    assert_rows(profiles.distinct_values(spark, data_dir), wells + facies_names)


def test_top_correlated_pairs_preserve_sign(spark, data_dir):
    expected = [
        ("depth_md", "gr", 1.0, 1),
        ("depth_md", "pe", -0.5, 2),
        ("gr", "pe", -0.5, 3),
    ]
    assert_rows(profiles.top_correlated_pairs(spark, data_dir), expected)


def test_classes_are_ordered_by_median_gamma_ray(spark, data_dir):
    expected = [("shale", 1, 5.0, 1), ("sand", 2, 25.0, 2), ("coal", 0, None, 3)]
    assert_rows(profiles.gr_median_by_class(spark, data_dir), expected)


def test_histogram_bins_use_per_class_range(spark, data_dir):
    bins_df = profiles.histogram_by_class(spark, data_dir)
    assert_rows(bins_df.groupBy("lithology").count(), [("sand", 30), ("shale", 30)])
    sand_bins = [("sand", "gr", 0, 10.0, 11.0, 1), ("sand", "gr", 29, 39.0, 40.0, 1)]
    assert_rows(
        bins_df.filter("n_values > 0"),
        [*sand_bins, ("shale", "gr", 15, 5.0, 5 + 1 / 30, 1)],
    )


def test_missing_values_are_imputed_with_training_median(spark, data_dir):
    imputed_df = features.median_impute(spark, data_dir).filter(
        "n_missing > 0 OR dataset = 'test'"
    )
    assert_rows(
        imputed_df, [("train", 4, 25.0, 1), ("test", 1, 25.0, 1), ("test", 2, 900.0, 0)]
    )


def test_categories_are_encoded_in_code_point_order(spark, data_dir):
    train_codes = [(1, 2, 1), (2, 0, 2), (3, 1, 1), (4, 2, 0), (5, 2, 2)]
    expected = [
        *(("train", *row, False) for row in train_codes),
        ("test", 1, -1, 2, True),
        ("test", 2, 1, 1, False),
    ]
    assert_rows(features.categorical_encode(spark, data_dir), expected)

"""Empty input tables are valid: jobs return either no rows or a fixed set of rows with zero counts."""

from pathlib import Path

import pytest

from strataline.plans import classifiers, features, profiles, windows
from strataline.session import map_concurrently
from tests.odd_tables import write_truncated_tables

# Jobs that always return one row per position, column or pair, mapped to (expected row count, count column).
FIXED_ROW_COUNTS = {
    windows.target_correlation: (300, "n_pairs"),
    windows.window_profile_report: (600, "n_rows"),
    profiles.correlation_matrix: (36, "n_pairs"),
    profiles.facies_profile_report: (8, "n_values"),
    profiles.lithology_profile_report: (9, "n_outliers"),
    classifiers.compare_classifiers: (8, "n_validation"),
    classifiers.compare_thresholds: (4, "n_validation"),
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    return write_truncated_tables(Path(tiny_dir), tmp_path_factory.mktemp("empty"), 0)


def test_fixed_size_outputs_have_zero_counts(spark, empty_dir):
    results = map_concurrently(
        spark, lambda job: job(spark, empty_dir).toPandas(), FIXED_ROW_COUNTS
    )
    for result, (n_rows, count_column) in zip(results, FIXED_ROW_COUNTS.values()):
        assert list(result[count_column]) == [0] * n_rows

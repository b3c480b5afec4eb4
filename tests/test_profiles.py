"""Tests for profiles and metrics on hand-computed cases, and for approximate profiles against exact results."""

import numpy as np
import pytest

from strataline.layout import PLOT_SENSORS, SENSORS, position_column
from strataline.operators import metrics, profile
from strataline.plans import features, profiles, windows
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import create_small_df
from tests.helpers import assert_rows, read_pandas

COLUMNS = {
    "mixed": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None],
    "level": [0.1] * 7,
    "pair": [1.0, 2.0],
    "blank": [None],
}


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, column in COLUMNS.items() for value in column]
    return create_small_df(spark, rows, "name string, value double")


def test_summary_stats_for_short_constant_and_all_null_columns(values):
    stats_df = profile.describe_with_outliers(values, ["name"], n_rows=7)
    expected = [
        ("mixed", 1, 39.625329, 2.25, 3.5, 4.75, 2.442473, -1.5, 8.5, 5, 1),
        ("level", 0, 0, 0.1, 0.1, 0.1, 0, 0.1, 0.1, 0.1, 0),
        ("pair", 0, 0.707107, 1.25, 1.5, 1.75, None, 0.5, 2.5, 2, 0),
        ("blank", 1, *[None] * 8, 0),
    ]
    columns = [
        "n_null",
        "std",
        "q1",
        "median",
        "q3",
        "skewness",
        "low_fence",
        "high_fence",
        "whisker_high",
    ]
    assert_rows(stats_df.select("name", *columns, "n_outliers"), expected, 1e-6)


def test_principal_components_reconstruct_correlation_matrix(spark, odd_dir):
    components = profiles.sensor_components(spark, odd_dir).toPandas()
    loadings = components.pivot(
        index="component_no", columns="sensor", values="loading"
    )[list(SENSORS)].to_numpy()
    variance_ratios = (
        components.groupby("component_no").variance_share.first().to_numpy()
    )
    expected = read_pandas(odd_dir, "facies_log")[list(SENSORS)].dropna().corr()
    np.testing.assert_allclose(
        loadings.T * (6 * variance_ratios) @ loadings, expected, atol=1e-9
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(6), atol=1e-9)
    assert (np.diff(variance_ratios) <= 0).all() and (
        loadings.max(axis=1) == np.abs(loadings).max(axis=1)
    ).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_class_densities_approximate_exact_kde(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = read_pandas(data_dir, "facies_log").dropna(subset="facies_name")
    curves = profiles.class_density(spark, data_dir).toPandas().sort_values("point_no")
    assert (
        len(curves)
        == 200
        * (log.groupby("facies_name")[list(PLOT_SENSORS)].nunique() > 1)
        .to_numpy()
        .sum()
    )
    for (name, sensor), curve in curves.groupby(["facies_name", "sensor"]):
        values = log[log.facies_name == name][sensor].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        exact_density = kernels.sum(axis=1) / log[sensor].count()
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.001 * exact_density.max()
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, small_dir):
    log = read_pandas(small_dir, "facies_log")
    for row in profiles.approx_quartiles(spark, small_dir).collect():
        values = np.sort(log[log.facies_name == row.facies_name][row.sensor].dropna())
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for q, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - q * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_approx_distinct_counts(spark, odd_dir):
    log = read_pandas(odd_dir, "facies_log")
    expected = [
        (name, len(rows), rows.well.nunique(), log.well.nunique())
        for name, rows in log.groupby("facies_name")
    ]
    assert_rows(profiles.approx_distinct_wells(spark, odd_dir), expected)

    wells_df = spark.range(400_000).selectExpr(
        "string(id % 2) AS label", "string(id) AS well"
    )
    without_duplicates, with_duplicates = (
        profile.estimate_distinct(df, "label", "well")
        .drop("n_rows")
        .orderBy("label")
        .collect()
        for df in (
            wells_df,
            wells_df.where("well < '3'").union(wells_df).repartition(3),
        )
    )
    assert without_duplicates == with_duplicates and without_duplicates[0][
        1:
    ] == pytest.approx((200_000, 400_000), rel=0.03)


def test_reports_and_features_skip_missing_sensor_columns(spark, tiny_dir, tmp_path):
    for table in ("facies_log", "lithology_log", "lithology_test"):
        read_pandas(tiny_dir, table).drop(columns=["gr", "rhob"]).to_parquet(
            tmp_path / f"{table}.parquet"
        )
    outputs = OutputFolder(spark, str(tmp_path / "report"))
    summary_df = profiles.facies_profile_report(spark, str(tmp_path), outputs.root)
    assert {row.column_name for row in summary_df.collect()} == {
        "depth_md",
        "nphi",
        "dtc",
        "ild_log10",
        "pe",
        "facies",
    }
    row_counts = {
        name: outputs.read(name).count()
        for name in ("sensor_histograms", "correlations", "strongest_pairs")
    }
    assert row_counts == {
        "sensor_histograms": 4 * 60,
        "correlations": 10,
        "strongest_pairs": 10,
    }
    assert all(
        outputs.read(name).count()
        for name in ("class_balance", "box_stats", "class_sample", "largest_well")
    )
    assert features.petrophysical_features(spark, str(tmp_path)).columns == [
        "sample_id",
        "log_rt",
        "dist_pilot_sq",
    ]
    assert (
        len(features.prepare_lithology_features(spark, str(tmp_path)).columns)
        == 2 + 7 + 2 + 2
    )


def test_window_report_lists_columns_with_most_nulls(spark, tiny_dir, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    report = windows.window_profile_report(spark, tiny_dir, outputs.root).toPandas()
    most_nulls = report.sort_values(["n_null", "pos"], ascending=[False, True]).head(20)
    expected = list(
        zip(map(position_column, most_nulls.pos), most_nulls.n_null, range(1, 21))
    )
    assert_rows(outputs.read("most_nulls").drop("null_pct"), expected)
    target_stats = report[report.pos == 100].iloc[0]
    assert (
        outputs.read("target_histogram").toPandas().n_values.sum()
        == target_stats.n_rows - target_stats.n_null
    )
    assert outputs.read("target_density").count() == 200


def test_missing_label_and_feature_columns_raise_value_error(spark, tiny_dir, tmp_path):
    read_pandas(tiny_dir, "lithology_log").drop(columns="lithology").to_parquet(
        tmp_path / "lithology_log.parquet"
    )
    read_pandas(tiny_dir, "lithology_test").drop(columns="pe").to_parquet(
        tmp_path / "lithology_test.parquet"
    )
    with pytest.raises(ValueError, match="lithology_log lacks the columns lithology"):
        profiles.lithology_profile_report(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lithology_test lacks the columns pe"):
        features.prepare_lithology_features(spark, str(tmp_path))


def test_macro_metrics_score_never_predicted_class_as_zero(spark):
    df = create_small_df(
        spark,
        list(zip("mmmmmm", "001122", "011100")),
        "model string, actual string, predicted string",
    )
    assert_rows(
        metrics.classification_metrics(df, ["model"]), [("m", 6, 0.5, 1 / 3, 0.5, 0.4)]
    )


def test_auc_gives_half_credit_for_ties(spark):
    rows = [
        ("m", actual, [{"lithology": "a", "p": p}])
        for actual, p in zip("aabb", (0.8, 0.4, 0.4, 0.1))
    ]
    df = create_small_df(
        spark,
        rows,
        "model string, actual string, probs array<struct<lithology: string, p: double>>",
    )
    assert_rows(
        metrics.one_vs_rest_auc(df, ["model"]).select("lithology", "auc"),
        [("a", 0.875), ("b", 0.5)],
    )


def test_r2_is_not_squared_correlation(spark):
    biased_predictions = [("m", value, value + 1) for value in (1.0, 2.0, 3.0)]
    df = create_small_df(
        spark, biased_predictions, "model string, actual double, prediction double"
    )
    assert_rows(metrics.regression_metrics(df, ["model"]), [("m", 3, -0.5, 1, 1)])


def test_pareto_set_excludes_row_that_crosses_80_percent(spark):
    weights_df = create_small_df(
        spark, list(zip("abcd", (50.0, 28.0, 14.0, 8.0))), "name string, weight double"
    )
    expected = [
        (50, True, False, True),
        (78, True, True, True),
        (92, False, False, True),
        (100, False, False, False),
    ]
    assert_rows(
        metrics.pareto_analysis(weights_df, "weight", "name").drop(
            "name", "weight", "rank_no"
        ),
        expected,
    )

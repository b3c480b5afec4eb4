"""Tests for physical plans: column pruning, predicate pushdown, shuffles and operators that must not appear."""

import re

import pytest

from strataline.operators import joins
from strataline.operators.partitions import replicate_rows
from strataline.plans import features, profiles, samples, windows

ACTIONS = ("checkpoint", "collect", "count", "isEmpty")


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that runs a job and lists the plans of its intermediate actions, then of its result."""
    df_class, recorded_dfs = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(df, *args):
            recorded_dfs.append(df)
            return action(df, *args)

        return wrapper

    def capture_plan(df):
        capsys.readouterr()
        df.select("*").explain("formatted")
        return capsys.readouterr().out

    def get_job_plans(job):
        result_df = job(spark, tiny_dir)
        return [capture_plan(df) for df in [*recorded_dfs, result_df]]

    for name in ACTIONS:
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return get_job_plans


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [samples.sequential_ids, samples.stratified_folds, profiles.largest_well_profile],
)
def test_row_numbering_uses_range_partitioning_instead_of_window(plans_of, job):
    plans = plans_of(job)
    assert any("rangepartitioning" in plan for plan in plans)
    assert not any("Window" in parse_plan_operators(plan) for plan in plans)


def test_target_density_prunes_scan_to_one_column(plans_of):
    schemas = {
        schema
        for plan in plans_of(windows.target_density)
        for schema in re.findall("ReadSchema: (.*)", plan)
    }
    assert schemas == {"struct<pos_100:double>"}


def test_supervised_view_pushes_down_filter_and_avoids_shuffle(plans_of):
    (plan,) = plans_of(windows.supervised_view)
    assert "Exchange" not in parse_plan_operators(plan) and re.search(
        r"PushedFilters: .*LessThan\(pos_100", plan
    )


def get_final_plan_joins(df, capsys):
    """Execute the DataFrame and return the inner join operators in its final adaptive plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return re.findall(
        r"(\w+Join).*, Inner",
        capsys.readouterr().out.partition("== Initial Plan ==")[0],
    )


def test_window_merge_does_not_broadcast_side_with_underestimated_size(spark, capsys):
    wide_df = spark.range(50).selectExpr(
        "string(id) AS geology_id", "array_repeat(double(id), 600) AS values"
    )
    assert get_final_plan_joins(
        joins.merge_with_suffixes(wide_df, wide_df, "geology_id"), capsys
    ) == ["SortMergeJoin"]


def test_replicated_rows_are_not_broadcast(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    quotas_df = spark.range(2).selectExpr("id AS class", "500 AS n_synthetic")
    replicated_df = replicate_rows(
        quotas_df, quotas_df.n_synthetic, "position", ["class"]
    )
    assert get_final_plan_joins(
        joins.join_summary(
            replicated_df, spark.range(500).toDF("position"), ["position"]
        ),
        capsys,
    ) == ["SortMergeJoin"]

"""Tests for the code paths used when a group or lookup table is too large for one task, forced by low thresholds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strataline.features import encoding
from strataline.operators import joins, ordering, quantiles
from strataline.sources.tables import create_small_df
from tests.helpers import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    groups = rng.choice(
        ["hot", "a", "b", "c", "rare"], 900, p=[0.6, 0.2, 0.1, 0.097, 0.003]
    )
    return pd.DataFrame(
        {
            "key": rng.permutation(900) * 7 - 50,
            "name": groups,
            "value": rng.normal(size=900),
        }
    )


def to_tuples(pdf):
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False))


@pytest.mark.parametrize("searched", [True, False])
def test_exact_quantiles_match_numpy(spark, monkeypatch, searched):
    n_rows = 2003
    monkeypatch.setattr(quantiles, "BUFFER_ROWS", 20 if searched else n_rows)
    monkeypatch.setattr(quantiles, "NARROWING_BINS", 16)
    rng = np.random.default_rng(2)
    samples = {
        "smooth": rng.normal(size=2002),
        "spiky": [*rng.lognormal(size=500), 1e300, -1e300],
        "narrow": 1e6 + rng.normal(size=1500) * 1e-6,
        "tied": rng.choice([-1.0, -0.0, 0.0, 2.5], 400),
        "constant": [3.0] * 100,
        "six": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
        "single": [7.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("empty", None)]
    df = create_small_df(spark, rows, "name string, value double")
    result_df = quantiles.exact_quantiles(
        df, ["name"], quantiles.QUARTILES, n_rows, [F.count("value").alias("n")]
    )
    assert searched == (
        "collect_list" not in result_df._jdf.queryExecution().toString()
    )
    expected = [
        (name, len(values), *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in samples.items()
    ]
    assert_rows(result_df, [*expected, ("empty", 0, None, None, None)], 1e-14)


def test_row_index_is_contiguous_across_partitions(spark, skewed):
    indexed_df = ordering.with_row_index(
        spark.createDataFrame(skewed), ["name", F.desc("key")]
    )
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 4
    sorted_pdf = skewed.sort_values(["name", "key"], ascending=[True, False])
    assert_rows(indexed_df, to_tuples(sorted_pdf.assign(position=range(len(skewed)))))


def test_running_totals_carry_across_partitions(spark, skewed):
    totals_df = ordering.with_preceding_sums(
        spark.createDataFrame(skewed), ["name"], ["key"], ["value"]
    )
    sorted_pdf = skewed.sort_values("key")
    expected = sorted_pdf.assign(
        value_before=sorted_pdf.groupby("name").value.cumsum() - sorted_pdf.value
    )
    assert_rows(totals_df.select(*expected.columns), to_tuples(expected))


@pytest.mark.parametrize("stretch_rows", [1, 7, 200, 1000])
def test_lookback_crosses_chunks_but_not_groups(
    spark, skewed, monkeypatch, stretch_rows
):
    monkeypatch.setattr(ordering, "STRETCH_ROWS", stretch_rows)
    lagged_df = ordering.with_lookback(
        spark.createDataFrame(skewed),
        ["name"],
        ["key"],
        3,
        lambda window: {"earlier": F.lag("value", 3).over(window)},
    )
    sorted_pdf = skewed.sort_values("key")
    assert_rows(
        lagged_df,
        to_tuples(sorted_pdf.assign(earlier=sorted_pdf.groupby("name").value.shift(3))),
    )


def test_hot_keys_are_salted_into_even_buckets(spark, skewed):
    lookup_df = create_small_df(spark, [("hot",), ("rare",)], "name string")
    salted_df, lookup_df = joins.salt_hot_keys(
        spark.createDataFrame(skewed), lookup_df, ["name"], 50
    )
    bucket_counts = salted_df.groupBy("name", joins.SALT_COLUMN).count().toPandas()
    assert (
        bucket_counts["count"].sum() == len(skewed)
        and bucket_counts["count"].max() < 80
    )
    assert lookup_df.count() == (bucket_counts.name == "hot").sum() + 1


def test_hot_null_key_is_salted(spark, skewed):
    null_key_df = spark.createDataFrame(skewed).withColumn(
        "name", F.nullif("name", F.lit("hot"))
    )
    lookup_df = create_small_df(
        spark, [("rare", 1), (None, 2)], "name string, size int"
    )
    salted_df, _ = joins.salt_hot_keys(null_key_df, lookup_df, ["name"], 50)
    assert (
        salted_df.groupBy("name", joins.SALT_COLUMN).count().toPandas()["count"].max()
        < 80
    )
    joined_pdf = joins.salted_join(
        null_key_df, lookup_df, ["name"], "left", 50
    ).toPandas()
    assert (
        len(joined_pdf) == len(skewed)
        and joined_pdf["size"].sum() == (skewed.name == "rare").sum()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summary_without_broadcast_matches_pandas(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    summary = pd.DataFrame(
        {"name": ["hot", "b", "rare", "absent"], "size": [1.0, 2.0, 3.0, 4.0]}
    )
    expected = skewed.merge(summary, how, "name")
    joined_df = joins.join_summary(
        spark.createDataFrame(skewed), spark.createDataFrame(summary), ["name"], how
    )
    assert_rows(joined_df.select(*expected.columns), to_tuples(expected))


def test_merge_fans_out_duplicate_keys_and_suffixes_shared_columns(spark, skewed):
    right = pd.DataFrame(
        {"name": ["hot", "hot", "a", None], "value": [1.0, 2.0, 3.0, 4.0]}
    )
    expected = skewed.merge(right, on="name")
    merged_df = joins.merge_with_suffixes(
        spark.createDataFrame(skewed), spark.createDataFrame(right), "name", limit=40
    )
    assert_rows(merged_df.select(*expected.columns), to_tuples(expected))


@pytest.mark.parametrize("inline_limit", [1, 100])
def test_category_encoding_with_inline_list_and_lookup_table(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(encoding, "INLINE_CATEGORIES", inline_limit)
    train_categories = ["oil", None, "Unknown", "", "\U0001f600", "\N{FULLWIDTH TILDE}"]
    train_df = create_small_df(
        spark, [[value] for value in train_categories], "mud string"
    )
    encoder = encoding.CategoryEncoder.fit(train_df, "mud")
    expected = [
        ("", 0),
        (None, 1),
        ("oil", 2),
        ("\N{FULLWIDTH TILDE}", 3),
        ("\U0001f600", 4),
        ("Oil", -1),
    ]
    test_df = create_small_df(spark, [[value] for value, _ in expected], "mud string")
    assert_rows(encoder.apply(test_df), expected)
    assert_rows(
        encoding.unseen_categories(encoder.apply(test_df), ["mud"]), [("mud", "Oil", 1)]
    )
    with pytest.raises(Exception, match="not seen in training: Oil"):
        encoder.apply(test_df, strict=True).collect()

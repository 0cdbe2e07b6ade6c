"""Tests for fitting and applying the feature config, using NumPy as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.operators import quantiles
from riskloom.operators.feature_config import (
    FeatureStats,
    fit_config,
    fit_config_on_edges,
    load_config,
    save_config,
)
from riskloom.operators.feature_vectors import feature_vectors, standardized_bins
from tests.comparing import get_query_plan


@pytest.fixture(scope="module")
def columns():
    rng, num_rows = np.random.default_rng(0), 100_003
    return {
        "skewed": rng.lognormal(0, 3, num_rows),
        "a_third_zero": rng.normal(size=num_rows) * (rng.random(num_rows) > 1 / 3),
        "discrete": rng.poisson(2, num_rows) * 1.0,
        "large_offset": 1.7e12 + rng.integers(0, 1000, num_rows),
        "mostly_missing": np.where(
            rng.random(num_rows) < 0.99, np.nan, rng.random(num_rows)
        ),
    }


@pytest.fixture(scope="module")
def wide(spark, columns):
    return spark.createDataFrame(pa.table(columns)).repartition(6).checkpoint()


def assert_fitted_like_numpy(config, columns):
    for stats in config:
        values = columns[stats.feature][np.isfinite(columns[stats.feature])]
        edges = np.unique(np.quantile(values, np.arange(17) / 16))
        bins = np.searchsorted(edges[1:], values)
        assert stats.edges == pytest.approx(edges, rel=1e-14)
        expected = (values.mean(), values.std(ddof=1), bins.mean(), bins.std(ddof=1))
        assert (stats.mean, stats.std, stats.bin_mean, stats.bin_std) == pytest.approx(
            expected, rel=1e-10
        )


@pytest.mark.parametrize("shuffle_partitions", [8, 70])
def test_fit_is_exact_across_shuffle_partition_counts(
    wide, columns, configure, shuffle_partitions
):
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    assert_fitted_like_numpy(fit_config(wide, list(columns)), columns)


def test_fit_is_exact_when_quantile_sketch_is_inaccurate(wide, columns, monkeypatch):
    original_sketch = quantiles.sketch_quantiles

    def underestimate_quantiles(df, names, by, ranks, rank_error):
        return original_sketch(
            df, names, by, [0.9 * rank for rank in ranks], rank_error
        )

    monkeypatch.setattr(quantiles, "sketch_quantiles", underestimate_quantiles)
    assert_fitted_like_numpy(fit_config(wide, list(columns)), columns)


@pytest.mark.parametrize("shuffle_partitions", [8, 70])
def test_approximate_edges_are_within_rank_error_with_exact_min_and_max(
    wide, columns, configure, shuffle_partitions
):
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    edge_rows = sorted(
        quantiles.approximate_quantile_edges(wide, list(columns), [], 0.005).collect()
    )
    for row, values in zip(edge_rows, columns.values(), strict=True):
        values = np.sort(values[np.isfinite(values)])
        ranks = np.arange(17) / 16
        assert (row.n_values, row.edges[0], row.edges[-1]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert np.all(
            values.searchsorted(row.edges, "left") <= (ranks + 0.005) * len(values) + 1
        )
        assert np.all(
            values.searchsorted(row.edges, "right") >= (ranks - 0.005) * len(values) - 1
        )


def test_fit_on_precomputed_edges_matches_numpy_moments(wide, columns):
    edges = {
        name: np.quantile(columns[name], np.arange(17) / 16).tolist()
        for name in ("skewed", "discrete")
    }
    assert_fitted_like_numpy(fit_config_on_edges(wide, edges), columns)


def test_zero_variance_features_round_trip_and_standardize_to_zero(
    spark, table, output
):
    rows = [(0.1, None, 5, 1e-6), (0.1, math.nan, None, 2e-6), (0.1, None, None, 2e-6)]
    df = table(rows, "constant double, empty double, single int, tiny double")
    config = fit_config(df, df.columns)
    assert config[:3] == [
        FeatureStats("constant", 0.1, 0.0, (0.1,)),
        FeatureStats("empty"),
        FeatureStats("single", 5.0, None, (5.0,)),
    ]
    save_config(spark, config, output)
    assert load_config(spark, output) == config
    first_row = feature_vectors(df, config, []).first()
    assert (first_row.f, first_row.f_nan, first_row.f_qcut[:3]) == (
        [0, 0, 0, 0],
        [0, 1, 0, 0],
        [0, 0, 0],
    )


def test_empty_table_yields_empty_feature_stats(table):
    assert fit_config(table([], "x double"), ["x"]) == [FeatureStats("x")]


def test_value_on_inner_edge_is_one_bin_higher_at_transform_than_at_fit(table):
    config = fit_config(table(zip([1, 1, 1, 1, 1, 2, 2, 2, 4, None]), "x int"), ["x"])
    assert config[0].rounded() == FeatureStats(
        "x", 1.6667, 1.0, (1, 1.5, 2, 3, 4), 0.6667, 1.0
    )
    scoring_df = table(zip([None, 0, 1, 2, 3, 4, 5]), "x int")
    f, f_nan, f_qcut = np.array(feature_vectors(scoring_df, config, []).collect())[
        :, :, 0
    ].T
    assert f == pytest.approx([0, -1.6667, -0.6667, 0.3333, 1.3333, 2.3333, 3.3333])
    assert f_nan.tolist() == [1, 0, 0, 0, 0, 0, 0]
    assert f_qcut == pytest.approx([0, 0, -0.6667, 1.3333, 2.3333, 2.3333, 0])
    right_closed_bins = standardized_bins(scoring_df, config, [], "right").collect()
    assert [row.bin for row in right_closed_bins] == [None, None, 0, 1, 2, 3, None]


def test_right_closed_bins_have_zero_mean_and_unit_variance(wide):
    vectors_df = feature_vectors(
        wide, fit_config(wide, ["discrete"]), [], closed="right"
    )
    assert tuple(
        vectors_df.selectExpr("avg(f_qcut[0])", "stddev(f_qcut[0])").first()
    ) == pytest.approx((0, 1), abs=1e-9)


def test_hundreds_of_features_are_transformed_in_jvm_without_shuffle(spark):
    names = [f"x{i}" for i in range(300)]
    df = spark.range(50, numPartitions=1).selectExpr(
        *(f"id * {i + 1} AS {name}" for i, name in enumerate(names))
    )
    vectors_df = feature_vectors(df, fit_config(df, names), [])
    assert not {"Exchange", "Python"} & set(get_query_plan(vectors_df).split())
    assert (
        vectors_df.select(F.size(F.array_distinct("f_qcut")), F.size("f")).collect()
        == [(1, 300)] * 50
    )

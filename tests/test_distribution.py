"""Test the count-based quantile search against NumPy's sort-based results on adversarial data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_within_rank_error, finite_values
from txnmill.operators import distribution as module
from txnmill.operators.distribution import Distribution, Quantile, Rank
from txnmill.operators.ranking import rank_bins, top_n_with_ties
from txnmill.operators.statistics import sigma_clipped_moments

SIZE = 20_000
QUANTILE_LEVELS = (0, 0.001, 0.25, 0.5, 0.95, 0.999, 1)
_rng = np.random.default_rng(3)
SERIES = {
    "cents": _rng.exponential(50, SIZE).round(2),
    "both_signs": _rng.standard_cauchy(SIZE),
    "far_from_zero": 1e9 + _rng.normal(size=SIZE),
    "adjacent_doubles": 1.0 + _rng.integers(0, 50, SIZE) * 2.0**-52,
    "many_magnitudes": _rng.choice([-1, 1], SIZE) * 10.0 ** _rng.uniform(-40, 40, SIZE),
    "one_third_tied": np.where(
        _rng.random(SIZE) < 1 / 3, 149.0, _rng.exponential(50, SIZE)
    ),
    "constant": np.full(SIZE, 0.1),
    "signed_zeros": _rng.choice([0.0, -0.0, 5e-324], SIZE),
    "mostly_missing": _rng.choice([math.nan, math.inf, -math.inf, 1.0, 2.0], SIZE),
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(pa.table(SERIES))


@pytest.fixture(scope="module")
def measured(table):
    return Distribution.of_columns(table, list(SERIES))


def assert_exact_quantiles(distribution, columns):
    quantiles = [Quantile(name, level) for name in columns for level in QUANTILE_LEVELS]
    for (name, level, _), actual in zip(
        quantiles, distribution.quantiles(quantiles), strict=True
    ):
        expected = np.quantile(finite_values(SERIES[name]), level)
        assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_exact_quantiles(measured):
    assert_exact_quantiles(measured, SERIES)


def test_exact_quantiles_with_minimal_cell_budget(table, monkeypatch):
    monkeypatch.setattr(module, "CELL_BUDGET", 1)
    columns = ["cents", "far_from_zero"]
    assert_exact_quantiles(Distribution.of_columns(table, columns), columns)


def test_values_at_ranks_match_sorted_values(measured):
    ranks = [
        Rank(name, position) for name in SERIES for position in range(0, 7000, 701)
    ]
    values_by_rank = measured.values_at(ranks)
    assert [values_by_rank[rank] for rank in ranks] == [
        finite_values(SERIES[s])[p] for s, p, _ in ranks
    ]


@pytest.mark.parametrize("error", [0.0, 0.0001, 0.001, 0.05])
def test_approximate_quantiles_are_within_rank_error(measured, error):
    quantiles = [
        Quantile(name, level, error) for name in SERIES for level in QUANTILE_LEVELS
    ]
    for (name, level, _), actual in zip(
        quantiles, measured.quantiles(quantiles), strict=True
    ):
        assert_within_rank_error(actual, SERIES[name], level, error)


def test_approximate_quantile_is_independent_of_partitioning_and_order(table):
    quantiles = [Quantile("cents", 0.95, 0.001)]
    layouts = (table.coalesce(1), table.repartition(13), table.orderBy("cents"))
    assert (
        len(
            {
                Distribution.of_columns(df, ["cents"]).quantiles(quantiles)[0]
                for df in layouts
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["cents", "far_from_zero", "constant", "mostly_missing"]
)
def test_moments_match_numpy(measured, name):
    values = finite_values(SERIES[name])
    moments = measured.moments(name)
    assert (measured.row_count(name), moments.value_count) == (SIZE, values.size)
    assert (moments.minimum, moments.maximum) == (values[0], values[-1])
    assert moments.mean == pytest.approx(values.mean(), rel=1e-12)
    assert moments.stddev == pytest.approx(values.std(ddof=1), rel=1e-6, abs=1e-12)


def test_interpolation_does_not_overflow_on_extreme_values(spark):
    extremes_df = spark.createDataFrame(pa.table({"x": [-1.7e308, 1.7e308]}))
    quantiles = [Quantile("x", level) for level in (0, 0.5, 1)]
    assert Distribution.of_columns(extremes_df, ["x"]).quantiles(quantiles) == [
        -1.7e308,
        0.0,
        1.7e308,
    ]


def test_all_null_series_has_null_quantiles_and_mean(table):
    distribution = Distribution.of_columns(table, {"none": F.lit(None)})
    assert distribution.quantiles(
        [Quantile("none", 0.5), Quantile("none", 0.5, 0.1)]
    ) == [None, None]
    assert (distribution.row_count("none"), distribution.moments("none").mean) == (
        SIZE,
        None,
    )


def test_rejects_out_of_range_quantile_level(measured):
    with pytest.raises(ValueError, match="level"):
        measured.quantiles([Quantile("cents", 95)])


def test_detects_input_change_between_passes(spark):
    nondeterministic_df = spark.range(SIZE).select(
        (F.unix_micros(F.now()) + F.col("id") / 20).alias("x")
    )
    with pytest.raises(RuntimeError, match="changed between two passes"):
        Distribution.of_columns(nondeterministic_df, ["x"]).quantiles(
            [Quantile("x", 0.5)]
        )


def test_rank_bins_assigns_ties_to_same_bin(table):
    column = "one_third_tied"
    binned = table.select(
        column, rank_bins(table, [column])[column].alias("bin")
    ).toArrow()
    min_ranks = np.searchsorted(
        finite_values(SERIES[column]), binned[column].to_numpy()
    )
    assert np.array_equal(binned["bin"].to_numpy(), 1 + 10 * min_ranks // SIZE)


def test_top_n_includes_all_ties_at_cutoff(spark):
    df = spark.createDataFrame(
        pa.table({"x": [9.0, 8.0, 8.0, 1.0, math.nan] + [7.0] * 50})
    )
    ranks = sorted(row.rank for row in top_n_with_ties(df, "x", 4, "rank").collect())
    assert ranks == [1, 2, 2] + [4] * 50


def test_sigma_clipping_stops_at_max_steps(spark):
    powers_df = spark.createDataFrame(
        pa.table({"x": [0.0] * 50 + [10.0**n for n in range(30)]})
    )
    steps = sigma_clipped_moments(powers_df, "x", max_steps=5).collect()
    assert [row.value_count for row in steps] == [80, 79, 78, 77, 76]
    assert [row.removed_count for row in steps] == [1] * 5
    single_value_steps = sigma_clipped_moments(
        powers_df.filter("x = 10"), "x"
    ).collect()
    assert [tuple(row) for row in single_value_steps] == [(1, 1, 10.0, None, 0)]

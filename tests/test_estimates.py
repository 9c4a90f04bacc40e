"""Test that approximate percentiles have a rank error within 0.1% and that counts, minima and maxima are exact."""

import math

import pytest

from closecast.plans import (
    monitoring,
    monitoring_sql,
    preparation_sql,
    profiling,
    track_record,
    track_record_sql,
)
from tests.support import index_by_key, query_duckdb


def assert_estimates(
    result: dict, groups: dict, count_col: str, quantiles: dict[str, float]
) -> None:
    assert result.keys() == groups.keys()
    for key, row in result.items():
        values = sorted(groups[key]["all_values"])
        assert row[count_col] == len(values)
        estimates = [row[name] for name in quantiles]
        assert estimates == sorted(estimates)
        assert (estimates[0], estimates[-1]) == pytest.approx((values[0], values[-1]))
        for name, quantile in quantiles.items():
            rank_bounds = (
                math.floor((quantile - 0.001) * len(values)),
                math.ceil((quantile + 0.001) * len(values)) + 1,
            )
            low, high = (
                values[min(max(rank, 1), len(values)) - 1] for rank in rank_bounds
            )
            assert low - 1e-9 <= row[name] <= high + 1e-9


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_market_profile(spark, folder):
    keys = ("trade_year", "feature_name")
    sql = f"""
    SELECT year(trade_date) AS trade_year, feature_name, list(value) AS all_values, count(DISTINCT symbol) AS n_symbols
    FROM ({preparation_sql.FEATURE_VALUES}) GROUP BY ALL
    """
    result = index_by_key(profiling.approx_market_profile(spark, folder), *keys)
    groups = index_by_key(query_duckdb(folder, sql), *keys)
    quantiles = {
        "min_value": 0,
        "q1": 0.25,
        "median_value": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    assert_estimates(result, groups, "n_values", quantiles)
    assert all(
        row["n_symbols"] == groups[key]["n_symbols"] for key, row in result.items()
    )


def test_approx_latency_percentiles(spark, folder):
    keys = ("report_date", "kind")
    sql = f"""
    SELECT sampled_at::DATE AS report_date, kind, list(ms) AS all_values
    FROM ({monitoring_sql.PROBES}) WHERE ok AND ms IS NOT NULL GROUP BY ALL
    """
    result = index_by_key(monitoring.approx_latency_percentiles(spark, folder), *keys)
    quantiles = {
        "min_ms": 0,
        "p50_ms": 0.5,
        "p95_ms": 0.95,
        "p99_ms": 0.99,
        "max_ms": 1,
    }
    assert_estimates(
        result, index_by_key(query_duckdb(folder, sql), *keys), "n_timed", quantiles
    )


def test_approx_error_quantiles(spark, folder):
    sql = f"""
    SELECT date_trunc('month', target_date)::DATE AS month_start, list(100 * price_error / actual_price) AS all_values
    FROM ({track_record_sql.GRADED_PREDICTIONS}) WHERE actual_price <> 0 GROUP BY ALL
    """
    result = index_by_key(
        track_record.approx_error_quantiles(spark, folder), "month_start"
    )
    quantiles = {
        "min_pct": 0,
        "low_pct": 0.025,
        "median_pct": 0.5,
        "high_pct": 0.975,
        "max_pct": 1,
    }
    assert_estimates(
        result,
        index_by_key(query_duckdb(folder, sql), "month_start"),
        "n_errors",
        quantiles,
    )

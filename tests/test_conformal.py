"""Test rolling conformal intervals: no look-ahead, nominal coverage on stationary errors, and miscoverage detection."""

import numpy as np
import pytest

from closecast.operators.conformal import coverage_tests, with_rolling_band
from closecast.plans import track_record
from tests.support import index_by_key, get_query_plan, weekdays


def make_settled_predictions_df(spark, **errors_by_symbol):
    rows = [
        (symbol, day, 100.0, 100.0 + float(error))
        for symbol, symbol_errors in errors_by_symbol.items()
        for day, error in zip(weekdays(len(symbol_errors)), symbol_errors)
    ]
    return spark.createDataFrame(
        rows,
        "symbol string, target_date date, predicted_price double, actual_price double",
    )


def test_interval_uses_only_preceding_window(spark):
    intervals_df = with_rolling_band(
        make_settled_predictions_df(spark, A=[-9, 1, 2, 50, 1, 0]),
        nominal_pct=50,
        span=3,
    )
    assert [row[4:] for row in intervals_df.orderBy("target_date").collect()] == [
        (0, None, None, None, None),
        (1, None, None, None, None),
        (2, None, None, None, None),
        (3, 50, 91, 102, "above"),
        (3, 50, 101, 150, "inside"),
        (3, 50, 101, 150, "below"),
    ]


def test_coverage_verdicts_for_stationary_growing_and_decaying_errors(spark):
    noise = np.random.default_rng(0).standard_t(3, 3000)
    days = np.arange(3000)
    errors = {
        "steady": 7 + noise,
        "growing": noise * 1.02**days,
        "fading": noise * 1.02 ** days[::-1],
        "new": [1.0],
    }
    coverage = index_by_key(
        coverage_tests(with_rolling_band(make_settled_predictions_df(spark, **errors))),
        "symbol",
    )
    expected_verdicts = {
        "steady": "holds",
        "growing": "too_narrow",
        "fading": "too_wide",
        "new": "untested",
    }
    assert {
        symbol: row["verdict"] for symbol, row in coverage.items()
    } == expected_verdicts
    assert coverage["steady"]["n_banded"] == 3000 - 39 and coverage["steady"][
        "coverage_pct"
    ] == pytest.approx(95, abs=1)


@pytest.mark.parametrize(("nominal_pct", "span"), [(95, 38), (100, 1000), (0, 10)])
def test_rejects_nominal_coverage_unattainable_for_span(spark, nominal_pct, span):
    with pytest.raises(ValueError, match="no interval"):
        with_rolling_band(make_settled_predictions_df(spark), nominal_pct, span)


def test_band_coverage_steps_share_one_shuffle_by_symbol(spark, small_data_dir):
    assert (
        get_query_plan(track_record.band_coverage(spark, small_data_dir)).count(
            "hashpartitioning"
        )
        == 2
    )

"""Test operators on small inputs whose results can be verified by hand."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from closecast.operators import evaluation
from closecast.operators.features import serving_features, training_features
from closecast.operators.keyed import salted_left_join
from closecast.operators.ordering import exact_distribution, with_rank
from closecast.plans.preparation import training_windows
from closecast.sources.tables import BAR_SCHEMA
from tests.support import index_by_key, weekdays

PREDICTION_SCHEMA = "symbol string, target_date date, current_price double, predicted_price double, actual_price double"


def make_bars_df(spark, closes):
    closes = [None if close is None else float(close) for close in closes]
    rows = [
        ("A", day, 1.0, 3.0, 1.0, close, 10)
        for day, close in zip(weekdays(len(closes)), closes)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def make_predictions_df(spark, prices):
    rows = [
        ("A", day, *map(float, row)) for day, row in zip(weekdays(len(prices)), prices)
    ]
    return spark.createDataFrame(rows, PREDICTION_SCHEMA)


def test_training_features_for_linear_price_series(spark):
    rows = (
        training_features(make_bars_df(spark, range(100, 200)))
        .orderBy("trade_date")
        .collect()
    )
    assert len(rows) == 79
    assert rows[0][5:] == pytest.approx((121, 10, 1 / 120, 2, 118, 111, 0.000516228))


def test_null_close_drops_22_serving_rows_and_no_training_rows(spark):
    bars_df = make_bars_df(spark, [*range(100, 150), None, *range(151, 200)])
    assert (training_features(bars_df).count(), serving_features(bars_df).count()) == (
        79,
        79 - 22,
    )


def test_scorecard(spark):
    prices = [(100, 102, 101), (101, 103, 100), (100, 99, 98), (98, 97, 99)]
    prices += [(99, 99, 99), (99, 100, 104), (104, 103, 105)]
    metrics = evaluation.scorecard(make_predictions_df(spark, prices)).first()
    assert (metrics.tp, metrics.fp, metrics.tn, metrics.fn, metrics.grade) == (
        2,
        1,
        2,
        2,
        "GOOD",
    )
    assert (metrics.mae, metrics.mape) == pytest.approx((1.857143, 1.825946))
    assert (metrics.precision_up, metrics.recall_up, metrics.f1_down) == pytest.approx(
        (200 / 3, 50, 400 / 7)
    )


def test_scorecard_metrics_are_zero_for_absent_direction(spark):
    metrics = evaluation.scorecard(make_predictions_df(spark, [(1, 2, 3)] * 3)).first()
    assert (
        metrics.tp,
        metrics.f1_up,
        metrics.precision_down,
        metrics.recall_down,
        metrics.f1_down,
    ) == (3, 100, 0, 0, 0)


def test_rolling_accuracy_excludes_current_row(spark):
    (row,) = evaluation.rolling_direction_accuracy(
        make_predictions_df(spark, [(1, 2, 3)] * 30 + [(1, 2, 0)])
    ).collect()
    assert (row.rolling_pct, row.overall_pct) == pytest.approx((100, 3000 / 31))


@pytest.fixture(scope="module")
def awkward_values():
    rng = np.random.default_rng(0)
    wide_range = rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500)
    return [
        *wide_range.tolist(),
        *rng.uniform(5, 5.01, 500).tolist(),
        *[7.0] * 500,
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e308,
    ]


def test_global_rank_across_buckets(spark, awkward_values):
    df = spark.createDataFrame([(x,) for x in [*awkward_values, None]], "x double")
    ranks = with_rank(df, "rank", F.col("x")).collect()
    sorted_values = sorted(awkward_values)
    assert len(ranks) == len(sorted_values) + 1
    assert all(
        rank == (None if x is None else sorted_values.index(x) + 1) for x, rank in ranks
    )


def test_exact_percentiles_across_buckets(spark, awkward_values):
    df = spark.createDataFrame(
        [("many", x) for x in awkward_values] + [("one", 3.0), ("none", None)],
        ["key", "x"],
    )
    quantiles = {f"p{percent}": percent / 100 for percent in (0, 10, 33, 50, 95, 100)}
    stats_df = exact_distribution(df, ["key"], F.col("x"), quantiles).select(
        "key", *quantiles
    )
    expected = pytest.approx(
        np.quantile(awkward_values, list(quantiles.values())), rel=1e-9, abs=0
    )
    assert {key: values for key, *values in stats_df.collect()} == {
        "many": expected,
        "one": [3.0] * 6,
        "none": [None] * 6,
    }


def test_salted_left_join_matches_plain_left_join(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    )
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert index_by_key(
        salted_left_join(skewed_df, lookup_df, ["key"], spread_by="id"), "id"
    ) == index_by_key(skewed_df.join(lookup_df, "key", "left"), "id")

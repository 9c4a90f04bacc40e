"""Feature importance by ablation: a network's test error when each feature is replaced with its training mean."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.constants import FEATURES, N_FEATURES, SCALED_FEATURES
from closecast.functions.numeric import array_mean
from closecast.model.arrays import arrow_lists, numpy_lists
from closecast.model.inference import Workload, predict
from closecast.model.lstm import LayerWidths
from closecast.operators.scaling import to_price
from closecast.operators.series import series_aggregates, target_count, window_length
from closecast.operators.splits import TEST, TRAIN, in_split

# Whether a feature is ablated, indexed by variant and feature. The first variant is the baseline with none ablated.
_ABLATION_MASKS = np.eye(N_FEATURES + 1, N_FEATURES, -1, bool)[:, None, :]


def holdout_series_with_means(scaled_df: DataFrame) -> DataFrame:
    """Aggregate split and scaled rows into each symbol's test series, with the ten training feature ``means``."""

    def train_mean(name: str) -> Column:
        """Return the training mean, clamped to [min, max] so that rounding cannot shift the mean of a constant."""
        value = F.when(in_split(TRAIN), F.col(name))
        return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))

    return scaled_df.groupBy("symbol", "close_min", "close_range").agg(
        F.array(*map(train_mean, SCALED_FEATURES)).alias("means"),
        *series_aggregates(include=in_split(TEST))
    )


def _score_variants(
    weights: pa.Array, inputs: pa.Array, means: pa.Array, *numbers: pa.Array
) -> pa.Array:
    """Predict each series' targets under every variant in order, so a series is serialized to Python only once."""
    workloads = []
    arrays = map(numpy_lists, (weights, inputs, means))
    sizes = (column.to_pylist() for column in numbers)
    for model_weights, values, feature_means, units_1, units_2, window_rows in zip(
        *arrays, *sizes
    ):
        variants = np.where(
            _ABLATION_MASKS, feature_means, values.reshape(-1, N_FEATURES)
        )
        widths, starts = LayerWidths(units_1, units_2), np.arange(
            variants.shape[1] - window_rows
        )
        workloads += [
            Workload(widths, model_weights, rows, starts, 1, window_rows)
            for rows in variants
        ]
    outputs = predict(workloads)
    return arrow_lists(
        [
            np.stack(outputs[i : i + len(_ABLATION_MASKS)])
            for i in range(0, len(outputs), len(_ABLATION_MASKS))
        ]
    )


def feature_ablation_errors(series: DataFrame) -> DataFrame:
    """Return one row per feature for each series that has at least one target.

    ``series`` is the output of ``holdout_series_with_means`` joined with each symbol's network.
    ``hidden_mae`` is the mean absolute price error with only that feature ablated. Features derived from it and the
    targets are unchanged. ``mae_ratio`` is that error divided by the baseline MAE, or null if the baseline is 0.
    """
    sizes = "units_1", "units_2", window_length()
    outputs = F.arrow_udf(_score_variants, "array<double>")(
        "weights", F.flatten("inputs"), "means", *sizes
    )
    n_test = target_count()

    def variant_mae(variant: Column) -> Column:
        predicted = F.slice("outputs", variant * n_test + 1, n_test)
        actual = F.slice("closes", window_length() + 1, n_test)
        return array_mean(
            F.zip_with(
                predicted, actual, lambda output, close: F.abs(to_price(output) - close)
            )
        )

    maes = F.transform(F.sequence(F.lit(0), F.lit(N_FEATURES)), variant_mae).alias(
        "maes"
    )
    scored_df = (
        series.filter(n_test > 0)
        .withColumn("outputs", outputs)
        .select("symbol", n_test.alias("n_test"), maes)
    )
    baseline_mae = F.col("maes")[0]
    ablated_mae = F.col("maes")[F.col("feature") + 1]
    return scored_df.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("feature", "feature_name")
    ).select(
        "symbol",
        "feature_name",
        F.col("n_test").cast("bigint"),
        baseline_mae.alias("mae"),
        ablated_mae.alias("hidden_mae"),
        F.try_divide(ablated_mae, baseline_mae).alias("mae_ratio"),
    )

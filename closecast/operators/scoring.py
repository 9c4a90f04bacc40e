"""Batch inference over the windows of packed series. Each series is sent to Python once and only predictions return."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.constants import CLOSE_INDEX, N_FEATURES
from closecast.model.arrays import arrow_lists, numpy_lists
from closecast.model.inference import Workload, predict
from closecast.model.lstm import LayerWidths
from closecast.operators.scaling import to_price
from closecast.operators.series import index_sequence, target_count, window_length

# Maps an array of window start indices into a row's ``inputs`` to an array of scaled predictions.
Scorer = Callable[[Column], Column]

# Maximum number of weights in a broadcast network: 64 MB, or 139 times the size of the default network.
MAX_BROADCAST_WEIGHTS = 2**24

# Number of predictions a task computes before returning a batch to Spark: 8 MB.
PREDICTIONS_AT_ONCE = 2**20


def predict_in_batches(workloads: Iterable[Workload]) -> Iterator[list[np.ndarray]]:
    """Run ``predict`` in batches so that memory usage does not grow with the number of workloads."""
    batch, n_predictions = [], 0
    for workload in workloads:
        batch.append(workload)
        n_predictions += len(workload.starts) * workload.steps
        if n_predictions >= PREDICTIONS_AT_ONCE:
            yield predict(batch)
            batch, n_predictions = [], 0
    if batch:
        yield predict(batch)


def own_network(starts: Column, steps: Column | int = 1) -> Column:
    """Score each series with the network stored in its row, returning ``steps`` recursive predictions per start."""

    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for weights, inputs, starts, *scalar_cols in batches:
            units_1, units_2, steps, window_rows = (
                column.to_pylist() for column in scalar_cols
            )
            widths = map(LayerWidths, units_1, units_2)
            features = (
                values.reshape(-1, N_FEATURES) for values in numpy_lists(inputs)
            )
            workloads = map(
                Workload,
                widths,
                numpy_lists(weights),
                features,
                numpy_lists(starts),
                steps,
                window_rows,
            )
            yield from map(arrow_lists, predict_in_batches(workloads))

    scalar_cols = "units_1", "units_2", F.lit(steps), window_length()
    return F.arrow_udf(score, "array<double>")(
        "weights", F.flatten("inputs"), starts, *scalar_cols
    )


def check_broadcast_size(n_weights: int) -> None:
    """Raise ``ValueError`` if the network is too large to broadcast."""
    if n_weights > MAX_BROADCAST_WEIGHTS:
        raise ValueError(
            f"a shared network may have {MAX_BROADCAST_WEIGHTS} weights, not {n_weights}"
        )


@contextmanager
def shared_network(
    spark: SparkSession, widths: LayerWidths, weights: np.ndarray
) -> Iterator[Scorer]:
    """Yield a scorer that applies one broadcast network to series that all have the same window length.

    The broadcast is destroyed on exit, so actions must run inside the ``with`` block.
    """
    check_broadcast_size(len(weights))
    broadcast = spark.sparkContext.broadcast(weights)

    def score(inputs: pa.Array, starts: pa.Array, window_rows: pa.Array) -> pa.Array:
        series_inputs = numpy_lists(inputs)
        series_starts = numpy_lists(starts)
        offsets = np.cumsum(
            [0] + [len(values) // N_FEATURES for values in series_inputs]
        )
        features = np.concatenate(series_inputs).reshape(-1, N_FEATURES)
        all_starts = np.concatenate(
            [
                local_starts + offset
                for local_starts, offset in zip(series_starts, offsets)
            ]
        )
        (predictions,) = predict(
            [
                Workload(
                    widths,
                    broadcast.value,
                    features,
                    all_starts,
                    1,
                    window_rows[0].as_py(),
                )
            ]
        )
        return arrow_lists(
            np.split(predictions, np.cumsum(list(map(len, series_starts))))[:-1]
        )

    try:
        yield lambda starts: F.arrow_udf(score, "array<double>")(
            F.flatten("inputs"), starts, window_length()
        )
    finally:
        broadcast.destroy()


def score_all_windows(series: DataFrame, scorer: Scorer = own_network) -> DataFrame:
    """Return one prediction per window, keyed by the date of the window's last row."""
    predictions = scorer(index_sequence(F.array_size("inputs") - window_length() + 1))
    return series.select(
        "*", F.posexplode(predictions).alias("start", "scaled_prediction")
    ).select(
        "symbol",
        F.get("dates", F.col("start") + window_length() - 1).alias("window_end"),
        "scaled_prediction",
        to_price(F.col("scaled_prediction")).alias("predicted_price"),
    )


def predict_targets(
    series: DataFrame,
    scorer: Scorer = own_network,
    skip_last: int = 0,
    extra_cols: Sequence[str] = (),
    days_ahead: int = 1,
) -> DataFrame:
    """Return each window's prediction with its last close and the actual close ``days_ahead`` rows later.

    The last ``skip_last`` rows are excluded, and the series columns in ``extra_cols`` are passed through.
    """
    if days_ahead < 1:
        raise ValueError(f"days_ahead must be at least 1, not {days_ahead}")
    predictions = scorer(index_sequence(target_count() - skip_last - days_ahead + 1))
    target_index = F.col("start") + window_length() + days_ahead - 1
    return series.select(
        "*", F.posexplode(predictions).alias("start", "scaled_prediction")
    ).select(
        "symbol",
        F.get("dates", target_index).alias("target_date"),
        (F.col("start") + 1).alias("sample_no"),
        F.get("closes", target_index - days_ahead).alias("current_price"),
        to_price(F.col("scaled_prediction")).alias("predicted_price"),
        F.get("closes", target_index).alias("actual_price"),
        *extra_cols,
    )


def scaled_errors(series: DataFrame, scorer: Scorer = own_network) -> DataFrame:
    """Return the residual (prediction minus scaled close) for every target: the ``error`` that training minimises."""
    predictions = scorer(index_sequence(target_count()))
    scored = series.select(
        "*", F.posexplode(predictions).alias("start", "scaled_prediction")
    )
    target = F.get("inputs", F.col("start") + window_length())[CLOSE_INDEX]
    return scored.select("symbol", (F.col("scaled_prediction") - target).alias("error"))


def case_count(days_ahead: Column) -> Column:
    """Count the windows with an actual close ``days_ahead`` rows later, excluding the latest row as it may change."""
    return F.array_size("closes") - window_length() - days_ahead


def with_forecast_paths(series: DataFrame, horizons: Column) -> DataFrame:
    """Add forecast paths for ``path_price`` to read, with one row per series and ``days_ahead`` in its ``horizons``.

    Each window is forecast recursively once, up to the series' longest horizon, and all horizons reuse that path.
    """
    steps = F.array_max(horizons)
    paths = own_network(index_sequence(case_count(F.array_min(horizons))), steps)
    return series.withColumns({"paths": paths, "steps": steps}).withColumn(
        "days_ahead", F.explode(horizons)
    )


def path_price(start: Column, step: Column | int) -> Column:
    """Return the predicted price at the 1-based ``step`` of the recursive forecast from the window at ``start``."""
    return to_price(F.get("paths", start * F.col("steps") + step - 1))


def close_after(start: Column, step: Column | int) -> Column:
    """Return the close ``step`` rows after the window at ``start``. Step 0 is the window's last close."""
    return F.get("closes", start + window_length() + step - 1)


def horizon_cases(series: DataFrame, horizons: Column) -> DataFrame:
    """Return two predictions of the close per window and horizon, and whether each got the direction right.

    ``one_step`` reuses the next-day prediction at every horizon, and ``recursive`` feeds predictions back as inputs.
    """
    start = F.col("start")
    days_ahead = F.col("days_ahead")
    current = close_after(start, 0)
    actual = close_after(start, days_ahead)
    prices = {
        "one_step": path_price(start, 1),
        "recursive": path_price(start, days_ahead),
    }
    return (
        with_forecast_paths(series, horizons)
        .withColumn("start", F.explode(index_sequence(case_count(days_ahead))))
        .select(
            "symbol",
            "days_ahead",
            F.get("dates", start + window_length() - 1).alias("origin_date"),
            F.get("dates", start + window_length() + days_ahead - 1).alias(
                "target_date"
            ),
            current.alias("current_price"),
            actual.alias("actual_price"),
            *(price.alias(f"{method}_price") for method, price in prices.items()),
            *(
                ((price > current) == (actual > current)).alias(f"{method}_hit")
                for method, price in prices.items()
            ),
        )
    )


def predict_horizons(series: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute ``horizon_cases`` with the same horizons for all series, unpivoted to one row per case and ``method``."""
    prices = F.create_map(
        F.lit("one_step"), "one_step_price", F.lit("recursive"), "recursive_price"
    )
    return horizon_cases(series, F.lit(list(horizons))).select(
        "symbol",
        "days_ahead",
        F.explode(prices).alias("method", "predicted_price"),
        "current_price",
        "actual_price",
    )

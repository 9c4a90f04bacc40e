"""Jobs that evaluate logged and served forecasts against actual prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.execution import (
    cached,
    checkpoint_dataframe,
    compact_partitions,
    run_concurrently,
)
from closecast.functions.numeric import percent_change
from closecast.operators import conformal, evaluation
from closecast.operators.bars import deduplicate_bars
from closecast.operators.calibration import NOMINAL_PCT
from closecast.operators.forecasting import outlook_columns, with_steps
from closecast.sources.documents import DOCUMENT_KEYS, parse_responses
from closecast.sources.files import save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import read_table


def _read_predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "prediction_log")
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return evaluation.join_actual_prices(predictions, raw_bars)


def grade_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the actual close, and add direction, hit and error columns."""
    return evaluation.with_outcomes(_read_predictions_with_actuals(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling directional accuracy over its previous 30 logged predictions."""
    return evaluation.rolling_direction_accuracy(
        _read_predictions_with_actuals(spark, data_dir)
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each symbol's signed prediction errors with 50 equal-width bins."""
    return evaluation.error_distribution(
        _read_predictions_with_actuals(spark, data_dir)
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, count: int = evaluation.RECENT_COUNT
) -> DataFrame:
    """Return each symbol's latest ``count`` predictions that have actuals, and whether the direction was correct."""
    return evaluation.get_recent_predictions(
        _read_predictions_with_actuals(spark, data_dir), count
    )


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accuracy of all logged predictions by month, including the symbol count per grade."""
    return evaluation.accuracy_by_month(_read_predictions_with_actuals(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles that bound 95% of the percentage errors of all logged predictions."""
    return evaluation.error_range_by_month(
        _read_predictions_with_actuals(spark, data_dir)
    )


def rolling_bands(
    spark: SparkSession,
    data_dir: str,
    nominal_pct: float = NOMINAL_PCT,
    span: int = conformal.ERROR_WINDOW_SIZE,
) -> DataFrame:
    """Add a conformal interval from prior errors to each logged prediction, and report whether it covers the actual."""
    return conformal.with_rolling_band(
        _read_predictions_with_actuals(spark, data_dir), nominal_pct, span
    )


def band_coverage(
    spark: SparkSession,
    data_dir: str,
    nominal_pct: float = NOMINAL_PCT,
    span: int = conformal.ERROR_WINDOW_SIZE,
) -> DataFrame:
    """Test whether each symbol's rolling interval coverage is significantly below or above the expected coverage."""
    return conformal.coverage_tests(rolling_bands(spark, data_dir, nominal_pct, span))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(read_table(spark, data_dir, "forecast_responses"))


def _served_steps(responses: DataFrame) -> DataFrame:
    return with_steps(responses.filter(F.col("reason").isNull())).select(
        "response_id",
        "step",
        "symbol",
        "current_price",
        "forecast_date",
        "predicted_price",
        "lower_price",
        "upper_price",
        percent_change("predicted_price").alias("change_pct"),
    )


def unpack_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode served JSON forecasts into ``steps``, and write invalid responses with their reason to ``rejected``."""
    out_dir = resolve_output_folder(spark, out_dir, "unpack_responses")
    with cached(compact_partitions(_read_responses(spark, data_dir))) as responses:
        rejected = responses.filter(F.col("reason").isNotNull()).drop(*DOCUMENT_KEYS)
        steps, _ = run_concurrently(
            spark,
            lambda: save_parquet(_served_steps(responses), f"{out_dir}/steps"),
            lambda: save_parquet(rejected, f"{out_dir}/rejected"),
        )
    return steps


def response_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each served forecast's trend as up, down or flat based on its final predicted price."""
    days_ahead = F.array_size("predicted_prices")
    valid_responses = _read_responses(spark, data_dir).filter(
        F.col("reason").isNull() & (days_ahead > 0)
    )
    return valid_responses.select(
        "response_id", "served_at", "symbol", *outlook_columns(days_ahead)
    )


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and interval coverage of served forecasts against actual closes, by symbol and step."""
    steps = checkpoint_dataframe(_served_steps(_read_responses(spark, data_dir)))
    return evaluation.served_accuracy(
        steps, deduplicate_bars(read_table(spark, data_dir, "daily_bars"))
    )

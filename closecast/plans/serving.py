"""Batch inference jobs that use the stored models and scalers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.constants import (
    BACKTEST_LOOKBACK_DAYS,
    BAR_KEY,
    FORECAST_LOOKBACK_DAYS,
    MAX_DAYS_AHEAD,
    REPORTED_HORIZONS,
    RUN_DATE,
    SCALED_FEATURES,
)
from closecast.execution import (
    cached,
    checkpoint_dataframe,
    compact_partitions,
    run_concurrently,
)
from closecast.operators import forecasting
from closecast.operators.bars import get_trailing_bars
from closecast.operators.features import serving_features
from closecast.operators.models import build_model_catalog, symbol_inventory
from closecast.operators.ordering import with_rank
from closecast.operators.requests import (
    ACCEPTED,
    build_responses,
    explode_response_steps,
    check_requests,
)
from closecast.operators.scaling import drift_by_feature, scale
from closecast.operators.series import get_latest_window_rows
from closecast.operators.sessions import with_step_session_dates
from closecast.plans.repair import market_calendar
from closecast.sources.documents import read_documents, write_documents
from closecast.sources.files import save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import Symbols, read_serving_tables, read_table


def _read_recent_scaled_features(
    spark: SparkSession, data_dir: str, run_date: date, days: int
) -> DataFrame:
    raw_bars, _, scalers = read_serving_tables(spark, data_dir)
    return scale(serving_features(get_trailing_bars(raw_bars, run_date, days)), scalers)


def _compute_forecasts(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    days_ahead: int,
    days: int,
    symbols: Symbols,
) -> DataFrame:
    raw_bars, models, scalers = read_serving_tables(spark, data_dir, symbols)
    return forecasting.forecast_prices(
        get_trailing_bars(raw_bars, run_date, days), models, scalers, days_ahead
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model load status, model size and stored metrics for each symbol."""
    return build_model_catalog(*read_serving_tables(spark, data_dir))


def scale_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute features for the trailing year without filling gaps, and apply each symbol's stored scaler."""
    return _read_recent_scaled_features(
        spark, data_dir, run_date, BACKTEST_LOOKBACK_DAYS
    ).select(*BAR_KEY, *SCALED_FEATURES)


def scaler_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the trailing year's feature drift outside the stored scaler ranges, as a retraining signal."""
    return drift_by_feature(scale_features(spark, data_dir, run_date))


def latest_windows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 60 scaled rows that form each symbol's forecast input window."""
    return get_latest_window_rows(
        _read_recent_scaled_features(spark, data_dir, run_date, FORECAST_LOOKBACK_DAYS)
    )


def forecast_readiness(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Check whether each known symbol can be forecast on the run date, and report the reason if it cannot."""
    raw_bars, models, scalers = read_serving_tables(spark, data_dir, symbols)
    return forecasting.readiness(
        symbol_inventory(raw_bars, models, scalers),
        get_trailing_bars(raw_bars, run_date, days),
    )


def forecast_symbols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    days_ahead: int = MAX_DAYS_AHEAD,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Write dated close forecasts with intervals to ``forecasts``, and ineligible symbols to ``refused``."""
    steps = forecasting.forecast_rows(
        _compute_forecasts(spark, data_dir, run_date, days_ahead, days, symbols)
    )
    rejected = forecast_readiness(spark, data_dir, run_date, days, symbols).filter(
        F.col("status") != forecasting.OK
    )
    out_dir = resolve_output_folder(spark, out_dir, "forecast_symbols")
    forecasts, _ = run_concurrently(
        spark,
        lambda: save_parquet(steps, f"{out_dir}/forecasts"),
        lambda: save_parquet(rejected, f"{out_dir}/refused"),
    )
    return forecasts


def forecast_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    days_ahead: int = MAX_DAYS_AHEAD,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Write each symbol's close forecasts to ``forecasts``, dating each step by the market's trading calendar.

    The model predicts one bar per step, so each step corresponds to a trading session. Sessions after the run date are
    projected from the market's regular trading weekdays and recurring holidays.
    """
    out_dir = resolve_output_folder(spark, out_dir, "forecast_sessions")
    steps = forecasting.forecast_rows(
        _compute_forecasts(spark, data_dir, run_date, days_ahead, days, symbols)
    )
    calendar = save_parquet(
        market_calendar(spark, data_dir, out_dir, run_date), f"{out_dir}/sessions"
    )
    dated_steps = with_step_session_dates(
        steps.select("symbol", "step", "last_date", "predicted_price"), calendar
    )
    return save_parquet(dated_steps, f"{out_dir}/forecasts")


def forecast_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    days_ahead: int = 5,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Write each symbol's forecast as JSON to ``documents``, then read it back and return it with its final step."""
    path = f"{resolve_output_folder(spark, out_dir, 'forecast_documents')}/documents"
    forecasts = _compute_forecasts(spark, data_dir, run_date, days_ahead, days, symbols)
    write_documents(forecasting.with_dates_and_band(forecasts), path)
    return read_documents(spark, path).select(
        "symbol",
        "document",
        "current_price",
        F.element_at("prediction_dates", -1).alias("final_date"),
        F.element_at("predicted_prices", -1).alias("final_price"),
        F.element_at("confidence_interval.lower", -1).alias("final_lower"),
        F.element_at("confidence_interval.upper", -1).alias("final_upper"),
    )


def horizon_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    horizons: Sequence[int] = REPORTED_HORIZONS,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Compute each symbol's expected price change per horizon, ranked in descending order within each horizon."""
    outlooks = forecasting.outlooks(
        _compute_forecasts(spark, data_dir, run_date, max(horizons), days, symbols),
        horizons,
    )
    return with_rank(outlooks, "change_rank", -F.col("change_pct"), keys=["days_ahead"])


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(
        read_table(spark, data_dir, "forecast_requests").dropDuplicates(["request_id"])
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill missing horizons with the default, then validate the requests into ``accepted`` and ``rejected``."""
    out_dir = resolve_output_folder(spark, out_dir, "validate_requests")
    requests = _read_distinct_requests(spark, data_dir)
    raw_bars = read_table(spark, data_dir, "daily_bars")
    with cached(compact_partitions(check_requests(requests, raw_bars))) as validated:
        accepted, rejected = run_concurrently(
            spark,
            lambda: save_parquet(
                validated.filter(F.col("status") == ACCEPTED), f"{out_dir}/accepted"
            ),
            lambda: save_parquet(
                validated.filter(F.col("status") != ACCEPTED), f"{out_dir}/rejected"
            ),
        )
    return accepted.unionByName(rejected)


def answer_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process a backlog of forecast requests, each as of its request date and for its requested horizon.

    Writes all responses to ``answers``, client JSON to ``documents``, and rejections with their reason to ``refused``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "answer_requests")
    requests = _read_distinct_requests(spark, data_dir)
    responses = save_parquet(
        build_responses(requests, *read_serving_tables(spark, data_dir)),
        f"{out_dir}/answers",
    )
    is_ok = F.col("status") == forecasting.OK
    rejected = responses.filter(~is_ok).select(
        "request_id", "symbol", "days_ahead", "status"
    )
    run_concurrently(
        spark,
        lambda: write_documents(
            responses.filter(is_ok), f"{out_dir}/documents", "request_id"
        ),
        lambda: save_parquet(rejected, f"{out_dir}/refused"),
    )
    return explode_response_steps(responses)

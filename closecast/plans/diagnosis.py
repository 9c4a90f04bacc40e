"""Diagnostics for the stored models: error by horizon, feature importance, and sensitivity to late and revised bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.constants import (
    BACKTEST_LOOKBACK_DAYS,
    FORECAST_LOOKBACK_DAYS,
    HISTORY_START,
    MAX_DAYS_AHEAD,
    RUN_DATE,
    TRAIN_SHARE,
    VAL_SHARE,
)
from closecast.execution import run_concurrently
from closecast.operators import ablation, calibration, forecasting, hindsight
from closecast.operators.bars import get_trailing_bars
from closecast.operators.models import (
    find_unservable_symbols,
    usable_model_scaler_pairs,
    with_network,
)
from closecast.operators.requests import ACCEPTED, requested_horizons
from closecast.operators.scaling import scale
from closecast.operators.scoring import horizon_cases
from closecast.operators.splits import with_split
from closecast.plans.preparation import read_features
from closecast.plans.validation import recent_series
from closecast.sources.files import save_csv, save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import Symbols, read_serving_tables, read_table

REQUESTED_LOOKBACK_DAYS = 730


def _save_with_unservable_symbols(
    result: DataFrame, name: str, tables: Sequence[DataFrame], out_dir: str
) -> DataFrame:
    saved, _ = run_concurrently(
        result.sparkSession,
        lambda: save_parquet(result, f"{out_dir}/{name}"),
        lambda: save_parquet(find_unservable_symbols(*tables), f"{out_dir}/unserved"),
    )
    return saved


def calibrate_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    days_ahead: int = MAX_DAYS_AHEAD,
    days: int = BACKTEST_LOOKBACK_DAYS,
    nominal_pct: float = calibration.NOMINAL_PCT,
    symbols: Symbols = None,
) -> DataFrame:
    """Calibrate a prediction interval per forecast step from the model's errors at that step, and report its coverage.

    Errors are measured over the last ``days`` days. Forecast steps are written to ``forecasts``, and symbols without a
    usable model or scaler to ``unserved``.
    """
    downloads, models, scalers = tables = read_serving_tables(spark, data_dir, symbols)
    recent_bars = get_trailing_bars(downloads, run_date, FORECAST_LOOKBACK_DAYS)
    steps = forecasting.forecast_rows(
        forecasting.forecast_prices(recent_bars, models, scalers, days_ahead)
    )
    series = with_network(recent_series(downloads, scalers, run_date, days), models)
    bands = calibration.error_bands(
        calibration.step_errors(series, days_ahead), nominal_pct
    )
    out_dir = resolve_output_folder(spark, out_dir, "calibrate_bands")
    return _save_with_unservable_symbols(
        calibration.with_calibrated_band(steps, bands), "forecasts", tables, out_dir
    )


def feature_reliance(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    train_share: float = TRAIN_SHARE,
    val_share: float = VAL_SHARE,
    symbols: Symbols = None,
) -> DataFrame:
    """Measure feature importance by ablation: each model's test error with one feature fixed at its training mean."""
    _, models, scalers = read_serving_tables(spark, data_dir, symbols)
    split_features = with_split(
        read_features(spark, data_dir, start, run_date, symbols), train_share, val_share
    )
    series = ablation.holdout_series_with_means(scale(split_features, scalers))
    return ablation.feature_ablation_errors(with_network(series, models))


def backtest_requested(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pairs: DataFrame | Sequence[tuple[str, int]] | None = None,
    run_date: date = RUN_DATE,
    days: int = REQUESTED_LOOKBACK_DAYS,
) -> DataFrame:
    """Backtest each symbol at the horizons requested by clients, and write every case as CSV to ``backtest``.

    If given, ``pairs`` of ``symbol`` and ``days_ahead`` replace the requests table and are validated the same way.
    Distinct pairs are written to ``pairs``, and those that produce no cases to ``no_cases`` along with the reason.
    """
    out_dir = resolve_output_folder(spark, out_dir, "backtest_requested")
    downloads, models, scalers = read_serving_tables(spark, data_dir)
    if pairs is None:
        pairs = read_table(spark, data_dir, "forecast_requests")
    elif not isinstance(pairs, DataFrame):
        pairs = spark.createDataFrame(pairs, "symbol string, days_ahead int")
    requested = save_parquet(requested_horizons(pairs, downloads), f"{out_dir}/pairs")

    accepted = requested.filter(F.col("status") == ACCEPTED)
    horizons = accepted.groupBy("symbol").agg(
        F.collect_set("days_ahead").alias("horizons")
    )
    series = recent_series(
        downloads.join(horizons, "symbol", "left_semi"), scalers, run_date, days
    )
    servable_series = with_network(series, models).join(
        horizons.hint("merge"), "symbol"
    )
    cases = save_csv(
        horizon_cases(servable_series, F.col("horizons")), f"{out_dir}/backtest"
    )

    usable = usable_model_scaler_pairs(models, scalers).select(
        "symbol", F.lit("short_history").alias("lack")
    )
    reason = F.coalesce(
        F.nullif("status", F.lit(ACCEPTED)), "lack", F.lit("no_model")
    ).alias("reason")
    unmatched = requested.join(
        cases.select("symbol", "days_ahead").distinct(),
        ["symbol", "days_ahead"],
        "left_anti",
    )
    save_parquet(
        unmatched.join(usable, "symbol", "left").select("symbol", "days_ahead", reason),
        f"{out_dir}/no_cases",
    )
    return cases


def replay_as_known(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = FORECAST_LOOKBACK_DAYS,
    symbols: Symbols = None,
) -> DataFrame:
    """Replay point-in-time forecasts as of each download, and show how late and revised bars would have changed them.

    The point-in-time and hindsight feature rows for each download are written to ``histories``, the comparison to
    ``replay``, and symbols without a usable model or scaler to ``unserved``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "replay_as_known")
    downloads, models, scalers = tables = read_serving_tables(spark, data_dir, symbols)
    histories = save_parquet(
        hindsight.point_in_time_histories(downloads, days),
        f"{out_dir}/histories",
        compression="zstd",
    )
    replay = hindsight.forecast_both_views(
        histories, usable_model_scaler_pairs(models, scalers)
    )
    return _save_with_unservable_symbols(replay, "replay", tables, out_dir)

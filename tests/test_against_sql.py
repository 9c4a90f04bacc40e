"""Check every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from closecast.plans import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    repair,
    repair_sql,
    run_history,
    run_history_sql,
    serving,
    serving_sql,
    track_record,
    track_record_sql,
)
from closecast.streaming import final_tables_sql
from closecast.streaming.bars import stream_features, stream_merge_bars
from closecast.streaming.forecasts import stream_direction_accuracy
from closecast.streaming.monitoring import (
    stream_hourly_health,
    stream_probe_log,
    stream_probe_report,
)
from tests.support import assert_same_rows, run_job, query_duckdb

CASES = [
    (ingest.collect_bars, ingest_sql.PRICE_HISTORY, "symbol trade_date"),
    (ingest.import_vendor_files, ingest_sql.IMPORTED_BARS, "file_id symbol trade_date"),
    (ingest.preview_merge, ingest_sql.FILE_EFFECTS, "file_id"),
    (ingest.merge_downloads, ingest_sql.MERGED_BARS, "symbol trade_date"),
    (ingest.refresh_features, ingest_sql.REFRESHED_FEATURES, "symbol trade_date"),
    (profiling.bar_quality_audit, profiling_sql.DOWNLOAD_AUDIT, "symbol"),
    (profiling.latest_bars, profiling_sql.LATEST_BARS, "symbol"),
    (profiling.first_bars, profiling_sql.EARLIEST_BARS, "symbol row_no"),
    (profiling.profile_bars, profiling_sql.BAR_PROFILE, "symbol field_name"),
    (profiling.return_histogram, profiling_sql.RETURN_HISTOGRAM, "symbol bin_no"),
    (profiling.price_box_stats, profiling_sql.BOX_STATISTICS, "symbol field_name"),
    (profiling.chart_series, profiling_sql.CHART_POINTS, "symbol trade_date"),
    (repair.market_calendar, repair_sql.PROJECTED_CALENDAR, "trade_date"),
    (repair.session_coverage, repair_sql.SESSION_COVERAGE, "symbol"),
    (repair.plan_backfill, repair_sql.MISSING_RANGES, "symbol gap_start"),
    (repair.adjust_stock_splits, repair_sql.ADJUSTED_BARS, "symbol trade_date"),
    (preparation.filled_bars, preparation_sql.FILLED_BARS, "symbol trade_date"),
    (preparation.feature_table, preparation_sql.TRAINING_FEATURES, "symbol trade_date"),
    (preparation.fit_scalers, preparation_sql.SCALER_BOUNDS, "symbol feature_no"),
    (preparation.first_scaled_rows, preparation_sql.FIRST_SCALED_ROWS, "symbol row_no"),
    (
        preparation.train_only_scaling,
        preparation_sql.TRAIN_SCALED_FEATURES,
        "symbol trade_date",
    ),
    (
        preparation.collect_and_preprocess,
        preparation_sql.SPLIT_SUMMARY,
        "symbol split_name",
    ),
    (
        preparation.training_windows,
        preparation_sql.WINDOW_CHECKSUMS,
        "symbol target_date",
    ),
    (run_history.training_curves, run_history_sql.TRAINING_CURVES, "run_id epoch"),
    (run_history.best_epochs, run_history_sql.EARLY_STOPS, "run_id symbol"),
    (run_history.learning_rate_schedule, run_history_sql.RATE_SCHEDULE, "run_id epoch"),
    (serving.model_catalog, serving_sql.MODEL_CATALOG, "symbol"),
    (serving.scale_features, serving_sql.LAST_YEAR_SCALED, "symbol trade_date"),
    (serving.scaler_drift, serving_sql.SCALER_DRIFT, "symbol feature_name"),
    (serving.latest_windows, serving_sql.LATEST_WINDOWS, "symbol row_no"),
    (serving.forecast_readiness, serving_sql.FORECAST_READINESS, "symbol"),
    (serving.validate_requests, serving_sql.VALIDATED_REQUESTS, "request_id"),
    (
        track_record.grade_predictions,
        track_record_sql.GRADED_PREDICTIONS,
        "symbol target_date",
    ),
    (
        track_record.rolling_accuracy,
        track_record_sql.ROLLING_ACCURACY,
        "symbol target_date",
    ),
    (track_record.error_histogram, track_record_sql.ERROR_HISTOGRAM, "symbol bin_no"),
    (
        track_record.recent_predictions,
        track_record_sql.RECENT_PREDICTIONS,
        "symbol recency",
    ),
    (track_record.monthly_accuracy, track_record_sql.MONTHLY_ACCURACY, "month_start"),
    (track_record.rolling_bands, track_record_sql.ROLLING_BANDS, "symbol target_date"),
    (track_record.band_coverage, track_record_sql.BAND_COVERAGE, "symbol"),
    (track_record.unpack_responses, track_record_sql.SERVED_STEPS, "response_id step"),
    (track_record.response_trends, track_record_sql.RESPONSE_TRENDS, "response_id"),
    (
        track_record.served_forecast_accuracy,
        track_record_sql.SERVED_ACCURACY,
        "symbol step",
    ),
    (
        monitoring.log_probe_samples,
        monitoring_sql.ASSEMBLED_SAMPLES,
        "service sampled_at",
    ),
    (monitoring.read_probe_log, monitoring_sql.CLASSIFIED_LINES, "log_id line_no"),
    (monitoring.probe_report, monitoring_sql.SERVICE_SUMMARY, "service"),
    (
        monitoring.daily_service_report,
        monitoring_sql.DAILY_SERVICE_METRICS,
        "service report_date",
    ),
    (
        monitoring.probe_outcomes,
        monitoring_sql.PROBE_OUTCOMES,
        "service kind status_code",
    ),
    (monitoring.successful_latency, monitoring_sql.SUCCESSFUL_LATENCY, "service kind"),
    (monitoring.outage_episodes, monitoring_sql.OUTAGES, "service kind started_at"),
    (monitoring.latency_by_load, monitoring_sql.LATENCY_BY_LOAD, "service cpu_band"),
    (stream_merge_bars, final_tables_sql.BARS_WITH_FIRST_FETCH, "symbol trade_date"),
    (stream_features, final_tables_sql.OPEN_ENDED_FEATURES, "symbol trade_date"),
    (stream_direction_accuracy, final_tables_sql.DIRECTION_SCORES, "symbol"),
    (stream_hourly_health, final_tables_sql.HOURLY_HEALTH, "service kind hour_start"),
    (stream_probe_log, monitoring_sql.ASSEMBLED_SAMPLES, "service sampled_at"),
    (stream_probe_report, monitoring_sql.SERVICE_SUMMARY, "service"),
]


@pytest.mark.parametrize(
    ("job", "sql", "keys"), CASES, ids=[case[0].__name__ for case in CASES]
)
@pytest.mark.parametrize("each_dir", ["data_dir", "odd_dir"], indirect=True)
def test_job_matches_sql(spark, each_dir, out_dir, job, sql, keys):
    expected = query_duckdb(each_dir, sql)
    result = run_job(job, spark, each_dir, out_dir)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected, keys.split())

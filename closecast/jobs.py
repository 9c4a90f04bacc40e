"""Registry of jobs by name, used by the CLI and by schedulers."""

from closecast.plans import (
    diagnosis,
    ingest,
    monitoring,
    nightly,
    preparation,
    profiling,
    repair,
    run_history,
    serving,
    shared_model,
    target_models,
    track_record,
    training,
    validation,
)
from closecast.streaming import bars as bar_streams
from closecast.streaming import forecasts as forecast_streams
from closecast.streaming import monitoring as monitoring_streams

_JOB_FUNCTIONS = (
    ingest.collect_bars,
    ingest.import_vendor_files,
    ingest.preview_merge,
    ingest.merge_downloads,
    ingest.refresh_features,
    profiling.bar_quality_audit,
    profiling.latest_bars,
    profiling.first_bars,
    profiling.profile_bars,
    profiling.return_histogram,
    profiling.price_box_stats,
    profiling.chart_series,
    profiling.approx_market_profile,
    repair.market_calendar,
    repair.session_coverage,
    repair.plan_backfill,
    repair.adjust_stock_splits,
    preparation.filled_bars,
    preparation.feature_table,
    preparation.fit_scalers,
    preparation.first_scaled_rows,
    preparation.train_only_scaling,
    preparation.collect_and_preprocess,
    preparation.training_windows,
    training.train_symbol_models,
    training.train_end_to_end,
    training.retrain_stored_models,
    target_models.forecast_high_low,
    shared_model.train_pooled_model,
    shared_model.tune_pooled_model,
    shared_model.walk_forward_validation,
    nightly.nightly_refresh,
    run_history.training_curves,
    run_history.best_epochs,
    run_history.learning_rate_schedule,
    serving.model_catalog,
    serving.scale_features,
    serving.scaler_drift,
    serving.latest_windows,
    serving.forecast_readiness,
    serving.forecast_symbols,
    serving.forecast_sessions,
    serving.forecast_documents,
    serving.horizon_summary,
    serving.validate_requests,
    serving.answer_requests,
    validation.score_windows,
    validation.holdout_predictions,
    validation.holdout_scaled_errors,
    validation.holdout_evaluation,
    validation.backtest,
    validation.validation_report,
    validation.model_vs_last_close,
    validation.backtest_horizons,
    validation.pooled_model_backtest,
    diagnosis.backtest_requested,
    diagnosis.calibrate_bands,
    diagnosis.feature_reliance,
    diagnosis.replay_as_known,
    track_record.grade_predictions,
    track_record.rolling_accuracy,
    track_record.error_histogram,
    track_record.recent_predictions,
    track_record.monthly_accuracy,
    track_record.approx_error_quantiles,
    track_record.rolling_bands,
    track_record.band_coverage,
    track_record.unpack_responses,
    track_record.response_trends,
    track_record.served_forecast_accuracy,
    monitoring.log_probe_samples,
    monitoring.read_probe_log,
    monitoring.probe_report,
    monitoring.daily_service_report,
    monitoring.probe_outcomes,
    monitoring.successful_latency,
    monitoring.approx_latency_percentiles,
    monitoring.outage_episodes,
    monitoring.latency_by_load,
    bar_streams.stream_merge_bars,
    bar_streams.stream_features,
    bar_streams.stream_forecast,
    forecast_streams.stream_requests,
    forecast_streams.stream_direction_accuracy,
    monitoring_streams.stream_probe_log,
    monitoring_streams.stream_hourly_health,
    monitoring_streams.stream_probe_report,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}

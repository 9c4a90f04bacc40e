"""Stateful jobs produce the same result when rerun or restarted after a failure."""

import time
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Timer
from types import SimpleNamespace

import pytest

from closecast.plans import monitoring, monitoring_sql, serving
from closecast.streaming import final_tables_sql, runner
from closecast.streaming.bars import stream_features, stream_forecast, stream_merge_bars
from closecast.streaming.forecasts import stream_direction_accuracy, stream_requests
from closecast.streaming.monitoring import (
    stream_hourly_health,
    stream_probe_log,
    stream_probe_report,
)
from closecast.streaming.runner import Follow
from tests.odd_tables import make_network, make_scaler
from tests.support import (
    FETCHED_AT,
    add_rows,
    assert_same_rows,
    make_bar,
    collect_rows,
    query_duckdb,
    stopped_at,
    make_wave_bars,
)

BAR_KEY = ["symbol", "trade_date"]
LATER = FETCHED_AT + timedelta(hours=1)


def make_reading(kind: str, minute: int) -> dict:
    timestamp = datetime(2024, 1, 2, 3, minute)
    return {
        "service": "front",
        "sampled_at": timestamp,
        "kind": kind,
        "status_code": 200,
        "received_at": timestamp,
    }


def sample(minute: int) -> list[dict]:
    return [make_reading(kind, minute) for kind in ("health", "prediction", "system")]


def remove_last_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commits_dir = Path(out_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_daily_report_deduplicates_samples(spark, in_dir, out_dir):
    line = {
        "log_id": 1,
        "line_no": 1,
        "service": "front",
        "line_text": "2024-01-02T03:01:00,down,4,error,8,1,2,3",
    }
    add_rows(in_dir, "probe_log", [line])
    for new_readings, n_samples in (
        (sample(1), 2),
        ([], 2),
        (sample(1) + sample(2), 3),
    ):
        add_rows(in_dir, "probe_readings", new_readings)
        report = collect_rows(monitoring.daily_service_report(spark, in_dir, out_dir))
        assert_same_rows(
            report,
            query_duckdb(in_dir, monitoring_sql.DAILY_SERVICE_METRICS),
            ["service"],
        )
        assert report[0]["n_samples"] == n_samples
    add_rows(in_dir, "probe_log", [{**line, "line_no": 2}, {**line, "log_id": 2}])
    report = collect_rows(monitoring.daily_service_report(spark, in_dir, out_dir))
    assert_same_rows(
        report, query_duckdb(in_dir, monitoring_sql.DAILY_SERVICE_METRICS), ["service"]
    )
    assert report[0]["n_samples"] == 5


def test_sample_logging_is_idempotent_and_report_reads_the_log(spark, in_dir, out_dir):
    add_rows(in_dir, "probe_readings", sample(1) + sample(2)[:2])
    for _ in range(2):
        assert monitoring.log_probe_samples(spark, in_dir, out_dir).count() == 1
        assert spark.read.parquet(f"{out_dir}/incomplete").count() == 2
    assert (
        monitoring.probe_report(spark, in_dir, log_path=f"{out_dir}/log")
        .first()
        .n_samples
        == 1
    )


def test_sample_log_preserves_existing_lines_and_skips_empty_batches(
    spark, tmp_path, out_dir
):
    for name, readings, n_logged in (
        ("none", sample(0)[:2], 0),
        ("first", sample(1), 1),
        ("second", sample(2), 2),
    ):
        add_rows(str(tmp_path / name), "probe_readings", readings)
        assert (
            monitoring.log_probe_samples(spark, str(tmp_path / name), out_dir).count()
            == n_logged
        )
        assert Path(out_dir, "log").exists() == bool(n_logged)
    assert (
        monitoring.probe_report(spark, str(tmp_path), sample_log=f"{out_dir}/log")
        .first()
        .n_samples
        == 2
    )
    assert spark.read.parquet(f"{out_dir}/incomplete").count() == 2
    text = "".join(
        path.read_text() for path in Path(out_dir).glob("log/day=2024-01-02/*.csv")
    )
    assert "front,2024-01-02T03:01:00.000000,up" in text


STREAMS = [
    (
        stream_merge_bars,
        "bars",
        final_tables_sql.BARS_WITH_FIRST_FETCH,
        "symbol trade_date",
    ),
    (
        stream_features,
        "features",
        final_tables_sql.OPEN_ENDED_FEATURES,
        "symbol trade_date",
    ),
    (stream_direction_accuracy, "scores", final_tables_sql.DIRECTION_SCORES, "symbol"),
    (
        stream_hourly_health,
        "hourly",
        final_tables_sql.HOURLY_HEALTH,
        "service kind hour_start",
    ),
    (
        stream_probe_log,
        "readings",
        monitoring_sql.ASSEMBLED_SAMPLES,
        "service sampled_at",
    ),
    (stream_probe_report, "report", monitoring_sql.SERVICE_SUMMARY, "service"),
]


def run_with_failures(stream, table: str, spark, data_dir: str, out_dir: str):
    """Fail the second micro-batch, restart the stream and run it to completion, then replay the last micro-batch."""
    with stopped_at(f"{table}/00000001-00000001"):
        stream(spark, data_dir, out_dir)
    stream(spark, data_dir, out_dir)
    remove_last_commit(out_dir)
    return stream(spark, data_dir, out_dir)


@pytest.mark.parametrize(
    ("stream", "table", "sql", "keys"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_stream_recovers_from_crash_and_batch_replay(
    spark, odd_dir, out_dir, stream, table, sql, keys
):
    assert_same_rows(
        run_with_failures(stream, table, spark, odd_dir, out_dir),
        query_duckdb(odd_dir, sql),
        keys.split(),
    )


def test_requests_are_answered_exactly_once_after_crash(spark, small_data_dir, out_dir):
    result = run_with_failures(
        stream_requests, "answers", spark, small_data_dir, out_dir
    )
    assert_same_rows(
        result,
        serving.answer_requests(spark, small_data_dir, f"{out_dir}/batch"),
        ["request_id", "step"],
    )


def test_forecast_updates_with_new_bars_and_is_deleted_when_history_is_insufficient(
    spark, in_dir, out_dir
):
    bars = make_wave_bars("A", 82)
    add_rows(in_dir, "symbol_models", [{"symbol": "A", **make_network()}])
    add_rows(in_dir, "scalers", [make_scaler("A")])
    add_rows(in_dir, "daily_bars", bars[:81])
    assert (
        stream_forecast(spark, in_dir, out_dir).first().last_date
        == bars[80]["trade_date"]
    )

    add_rows(
        in_dir,
        "daily_bars",
        [
            bars[81],
            {**bars[40], "close_price": None, "fetched_at": datetime(2024, 1, 1)},
        ],
    )
    with stopped_at("forecasts/00000001-00000001"):
        stream_forecast(spark, in_dir, out_dir)
    assert (
        stream_forecast(spark, in_dir, out_dir).first().last_date
        == bars[81]["trade_date"]
    )

    add_rows(in_dir, "daily_bars", [make_bar("A", date(2025, 4, 1), 100.0)])
    assert stream_forecast(spark, in_dir, out_dir).count() == 0


def test_later_prediction_with_null_price_retracts_earlier_prediction(
    spark, in_dir, out_dir
):
    bars = make_wave_bars("A", 2)
    prediction = {
        "symbol": "A",
        "target_date": bars[1]["trade_date"],
        "predicted_price": 500.0,
        "scored_at": FETCHED_AT,
    }
    add_rows(in_dir, "daily_bars", bars)
    retraction = {**prediction, "predicted_price": None, "scored_at": LATER}
    for row, n_scores in ((prediction, 1), (retraction, 0), (prediction, 0)):
        add_rows(in_dir, "prediction_log", [row])
        assert stream_direction_accuracy(spark, in_dir, out_dir).count() == n_scores


def test_follow_mode_logs_pending_readings_before_stopping(spark, in_dir, out_dir):
    add_rows(in_dir, "probe_readings", sample(1) + sample(2)[:2] + sample(3)[:1])
    delayed_write = Timer(
        3, add_rows, (in_dir, "probe_readings", sample(1) + sample(2)[2:])
    )
    delayed_write.start()
    log_df = stream_probe_log(spark, in_dir, out_dir, Follow(interval=3600, duration=5))
    delayed_write.join()
    assert sorted(row.sampled_at.minute for row in log_df.collect()) == [1, 2]


def test_interrupted_stream_logs_pending_readings(spark, in_dir, out_dir, monkeypatch):
    def add_readings_and_interrupt(seconds: float) -> None:
        add_rows(in_dir, "probe_readings", sample(2))
        raise KeyboardInterrupt

    add_rows(in_dir, "probe_readings", sample(1))
    monkeypatch.setattr(
        runner,
        "time",
        SimpleNamespace(monotonic=time.monotonic, sleep=add_readings_and_interrupt),
    )
    assert stream_probe_log(spark, in_dir, out_dir, Follow()).count() == 2


def test_follow_mode_stops_on_failure(spark, in_dir, out_dir):
    add_rows(in_dir, "probe_readings", sample(1))
    with stopped_at("readings/00000000-00000000"):
        stream_probe_log(spark, in_dir, out_dir, Follow(duration=600))

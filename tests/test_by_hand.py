"""Test jobs against hand-computed results and verify the files written by the preparation jobs."""

import json
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from closecast.plans import (
    monitoring,
    preparation,
    profiling,
    run_history,
    serving,
    track_record,
)
from closecast.sources.files import read_csv
from closecast.sources.tables import BAR_SCHEMA, FEATURE_SCHEMA
from tests.support import (
    FETCHED_AT,
    add_rows,
    make_bar,
    index_by_key,
    collect_rows,
    weekdays,
)

DAYS = weekdays(31)
EARLIER = FETCHED_AT - timedelta(1)
START = datetime(2024, 1, 2)
NAN = float("nan")


def make_response(
    response_id: int, current_price: float, prices: list[float], status: int = 200
) -> dict:
    interval = {
        "lower": [price - 2 for price in prices],
        "upper": [price + 2 for price in prices],
    }
    dates = [str(day) for day in DAYS[1 : 1 + len(prices)]]
    payload = {
        "symbol": "RAMP",
        "current_price": current_price,
        "predicted_prices": prices,
        "prediction_dates": dates,
    }
    body = json.dumps({**payload, "confidence_interval": interval})
    return {
        "response_id": response_id,
        "served_at": START,
        "status_code": status,
        "body": body,
    }


def make_probe_sample(
    minute: int,
    cpu: float,
    code: int | None,
    latency_ms: float,
    error: str | None = None,
) -> list[dict]:
    base = {"service": "front", "sampled_at": START + timedelta(minutes=minute)}
    return [
        {**base, "kind": "health", "status_code": 200},
        {
            **base,
            "kind": "prediction",
            "status_code": code,
            "response_time_ms": latency_ms,
            "error_text": error,
        },
        {**base, "kind": "system", "cpu_percent": cpu, "memory_percent": 10.0 * minute},
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the input tables. RAMP closes at 1 to 31. DIRTY closes at null, 10, 20, NaN, 0 and 30, and skips a day."""
    input_dir = str(tmp_path_factory.mktemp("by_hand"))
    dirty_bars = [
        make_bar("DIRTY", DAYS[0], None),
        *[make_bar("DIRTY", DAYS[1], 10.0)] * 2,
        make_bar("DIRTY", DAYS[2], 15.0, fetched_at=EARLIER),
        make_bar("DIRTY", DAYS[2], 20.0),
        make_bar("DIRTY", DAYS[3], NAN, volume=None),
        make_bar("DIRTY", DAYS[4], 0.0),
        make_bar("DIRTY", DAYS[6], 30.0, high_price=1.0),
    ]
    add_rows(
        input_dir,
        "daily_bars",
        dirty_bars
        + [make_bar("RAMP", day, float(close)) for close, day in enumerate(DAYS, 1)],
    )
    add_rows(
        input_dir,
        "scalers",
        [{"symbol": "RAMP", "feature_min": [24.0] * 10, "feature_max": [28.0] * 10}],
    )
    add_rows(input_dir, "symbol_models", [])
    losses = [NAN, 0.5, 0.5, 0.25, None, 0.75]
    epochs = [
        {"run_id": 1, "symbol": "RAMP", "epoch": epoch, "val_loss": loss}
        for epoch, loss in enumerate(losses, 1)
    ]
    add_rows(input_dir, "epoch_log", epochs + epochs[:2])
    predictions = [
        ("DIRTY", 1, 9.0),
        ("DIRTY", 2, 10.0),
        ("DIRTY", 3, 9.0),
        ("DIRTY", 4, 5.0),
        ("DIRTY", 6, 36.0),
    ]
    predictions = [(*row, FETCHED_AT) for row in predictions] + [
        ("DIRTY", 2, 99.0, EARLIER),
        ("RAMP", 1, 1.0, FETCHED_AT),
    ]
    log_rows = [
        {"symbol": s, "target_date": DAYS[d], "predicted_price": p, "scored_at": ts}
        for s, d, p, ts in predictions
    ]
    add_rows(input_dir, "prediction_log", log_rows)
    responses = [
        make_response(1, 1.0, [4.0, 0.5]),
        make_response(2, 5.0, [5.0]),
        make_response(3, 0.0, [1.0]),
        make_response(4, 1, [1], 500),
    ]
    add_rows(input_dir, "forecast_responses", responses + responses[:1])
    samples = [
        (0, 90, 200, 10),
        (1, 100, 200, 30),
        (2, 95, 500, 99, "b"),
        (3, 91, 500, 99, "a"),
        (4, 9, None, 5, "c"),
    ]
    add_rows(
        input_dir,
        "probe_readings",
        [
            row
            for sample in [*samples, samples[0]]
            for row in make_probe_sample(*sample)
        ],
    )
    return input_dir


@pytest.fixture
def result(spark, tables):
    """Return a helper that runs a job and collects its rows as tuples, sorted by all selected columns."""

    def run_job(job, condition="true", *columns):
        df = job(spark, tables).filter(condition).select(list(columns) or "*")
        return [tuple(row.values()) for row in collect_rows(df.orderBy(df.columns))]

    return run_job


def test_bar_quality_audit(result):
    assert result(profiling.bar_quality_audit)[0] == ("DIRTY", 8, 7, 6, 1, 2, 1, 1, 4)


def test_profile_bars(result):
    (row,) = result(
        profiling.profile_bars, "symbol = 'DIRTY' and field_name = 'close_price'"
    )
    assert row[2:] == (
        6,
        DAYS[0],
        DAYS[6],
        2,
        4,
        15,
        approx((500 / 3) ** 0.5),
        0,
        7.5,
        15,
        22.5,
        30,
    )


def test_return_histogram_with_single_return(result):
    rows = result(profiling.return_histogram, "symbol = 'DIRTY'")
    assert len(rows) == 50 and [row[1:] for row in rows if row[-1]] == [
        (26, 1.0, approx(1.02), 1)
    ]


def test_chart_series(result):
    rows = result(
        profiling.chart_series,
        "symbol = 'DIRTY'",
        "trade_date",
        "close_price",
        "volume",
    )
    assert [row[1:] for row in rows] == [
        (None, 1700),
        (10, 1070),
        (20, 1140),
        (None, None),
        (0, 1000),
        (30, 1210),
    ]


def test_filled_bars(result):
    rows = result(
        preparation.filled_bars,
        "symbol = 'DIRTY'",
        "trade_date",
        "close_price",
        "n_filled",
        "n_missing",
    )
    assert [row[1:] for row in rows] == [
        (None, 0, 1),
        (10, 0, 0),
        (20, 0, 0),
        (20, 2, 0),
        (0, 0, 0),
        (30, 0, 0),
    ]


def test_first_scaled_rows(result):
    rows = result(
        preparation.first_scaled_rows, "true", "row_no", "trade_date", "close_scaled"
    )
    assert rows == [(i + 1, DAYS[21 + i], approx(i / 9)) for i in range(5)]


def test_train_only_scaling(spark, tables, out_dir):
    rows = (
        preparation.train_only_scaling(spark, tables, out_dir)
        .orderBy("trade_date")
        .collect()
    )
    assert [row.split_name for row in rows] == ["train"] * 7 + ["val"] + ["test"] * 2
    assert [row.close_scaled for row in rows] == approx([i / 6 for i in range(10)])
    (scaler,) = spark.read.parquet(f"{out_dir}/scalers").collect()
    assert (scaler.feature_min[3], scaler.feature_max[3]) == (22, 28)


def test_collect_and_preprocess_writes_all_outputs(spark, tables, out_dir):
    splits = index_by_key(
        preparation.collect_and_preprocess(spark, tables, out_dir),
        "symbol",
        "split_name",
    )
    assert tuple(splits["RAMP", "train"].values())[2:] == (
        31,
        7,
        0,
        DAYS[21],
        DAYS[27],
        approx(1 / 3),
    )
    assert tuple(splits["DIRTY", "test"].values())[2:] == (6, 0, 0, None, None, None)

    def read_output(name: str, *keys: str) -> dict:
        return index_by_key(
            spark.read.parquet(f"{out_dir}/{name}").filter("symbol = 'RAMP'"), *keys
        )

    assert read_csv(spark, f"{out_dir}/raw_bars", BAR_SCHEMA).count() == 37
    latest_row = index_by_key(
        read_csv(spark, f"{out_dir}/features", FEATURE_SCHEMA), "trade_date"
    )[DAYS[30]]
    assert (
        latest_row["daily_return"],
        latest_row["ma_7"],
        latest_row["ma_21"],
    ) == approx((1 / 30, 28, 21))
    assert read_output("profile", "field_name")["close_price"]["mean_value"] == 16
    assert read_output("box_statistics", "field_name")["close_price"]["q1"] == 8.5
    assert read_output("return_histogram", "bin_no")[50]["n_returns"] == 1
    assert read_output("chart_series", "trade_date")[DAYS[4]]["close_price"] == 5
    assert read_output("scalers", "symbol")["RAMP"]["feature_max"][3] == 31
    assert read_output("splits", "split_name")["val"]["n_rows"] == 1


def test_scaler_drift(result):
    (row,) = result(serving.scaler_drift, "feature_name = 'close_price'")
    assert row == ("RAMP", "close_price", 10, 2, 3, 50, -0.5, 1.75, DAYS[21])


def test_training_curves(result):
    rows = [
        row[1:]
        for row in result(
            run_history.training_curves,
            "true",
            "epoch",
            "best_val_loss",
            "is_checkpoint",
        )
    ]
    assert rows == [
        (None, False),
        (0.5, True),
        (0.5, False),
        (0.25, True),
        (0.25, False),
        (0.25, False),
    ]


def test_graded_predictions(result):
    assert result(track_record.grade_predictions) == [
        ("DIRTY", DAYS[2], 10, 10, 20, "DOWN", "UP", False, -10, 0, 100),
        ("DIRTY", DAYS[4], 20, 5, 0, "DOWN", "DOWN", True, 5, -75, -100),
        ("DIRTY", DAYS[6], 0, 36, 30, "UP", "UP", True, 6, None, None),
        ("RAMP", DAYS[1], 1, 1, 2, "DOWN", "UP", False, -1, 0, 100),
    ]


def test_monthly_accuracy(result):
    assert result(track_record.monthly_accuracy) == [
        (date(2024, 11, 1), 4, 2, 50, approx(40), 1, 0, 0, 1)
    ]


def test_served_forecast_accuracy(result):
    assert result(track_record.served_forecast_accuracy) == [
        ("RAMP", 1, 3, 3, 2, 100, 100, approx(200 / 3)),
        ("RAMP", 2, 1, 1, 2.5, approx(250 / 3), 0, 0),
    ]


def test_response_trends(result):
    rows = result(
        track_record.response_trends,
        "true",
        "response_id",
        "days_ahead",
        "change_pct",
        "trend",
    )
    assert rows == [(1, 2, -50, "DOWN"), (2, 1, 0, "FLAT"), (3, 1, None, "UP")]


def test_probe_outcomes(result):
    columns = "status_code", "status", "n_readings", "share_pct", "top_error"
    rows = result(monitoring.probe_outcomes, "kind = 'prediction'", *columns)
    assert rows == [
        (0, "error", 1, 20, "c"),
        (200, "success", 2, 40, None),
        (500, "error", 2, 40, "a"),
    ]


def test_latency_by_load(result):
    assert result(monitoring.latency_by_load) == [
        ("front", 0, 1, 0, None, None, 40),
        ("front", 90, 4, 50, 20, 30, 15),
    ]

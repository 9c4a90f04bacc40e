"""Small input tables covering edge cases and dirty data. All names, files and malformed texts are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np

from closecast.model.lstm import LayerWidths, init_weights
from tests.support import FETCHED_AT, add_rows, make_bar, make_wave_bars, weekdays

EDGE_CASE_SYMBOLS = [
    "",
    " PAD ",
    "pad",
    'Q"uote,comma',
    "line\nbreak\r\n",
    "back\\slash\\",
    "#hash",
    "ünï😀",
    "symbol",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
YEAR_END = date(2024, 12, 31)
FEATURE_MIN = [80.0, 80.0, 80.0, 80.0, 1500.0, -0.03, 1.5, 80.0, 80.0, 0.0]
FEATURE_MAX = [120.0, 120.0, 120.0, 120.0, 1900.0, 0.03, 2.5, 120.0, 120.0, 0.02]


def make_network(widths: tuple[int, int] = (4, 2), seed: int = 0) -> dict:
    weights = init_weights(LayerWidths(*widths), np.random.default_rng(seed)).tolist()
    return {
        "saved_at": FETCHED_AT,
        "units_1": widths[0],
        "units_2": widths[1],
        "weights": weights,
    }


def make_scaler(symbol: str, **overrides) -> dict:
    return {
        "symbol": symbol,
        "feature_min": FEATURE_MIN,
        "feature_max": FEATURE_MAX,
        **overrides,
    }


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(7)
    downloads = _make_downloads(rng)
    symbols = sorted({row["symbol"] for row in downloads})
    tables = {
        "vendor_files": _make_vendor_files(),
        "probe_log": _make_log_lines(),
        **_make_models_and_scalers(symbols),
    }
    tables_allowing_duplicates = {
        "daily_bars": downloads,
        "epoch_log": _make_epochs(rng),
        "forecast_requests": _make_requests(rng, symbols),
        "forecast_responses": _make_responses(),
        "prediction_log": _make_predictions(rng, downloads),
        "probe_readings": _make_readings(rng),
    }
    for name, rows in tables_allowing_duplicates.items():
        tables[name] = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 50
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_rows(data_dir, name, rows[part::3])


def _make_downloads(rng: random.Random) -> list[dict]:
    incomplete_bars = make_wave_bars("HOLES", 700, YEAR_END, seed=1)
    for row in rng.sample(incomplete_bars[:500], 40) + [
        incomplete_bars[0],
        incomplete_bars[560],
        incomplete_bars[-1],
    ]:
        row[rng.choice(["open_price", "high_price", "low_price", "close_price"])] = (
            rng.choice(NON_FINITE_VALUES)
        )
    incomplete_bars[-1]["close_price"] = math.nan
    non_positive_bars = make_wave_bars("ZEROS", 560, YEAR_END, seed=2)
    for position, close in ((100, 0.0), (450, -3.0), (552, 0.0)):
        non_positive_bars[position].update(close_price=close, high_price=1.0)
    rows = [
        *incomplete_bars,
        *non_positive_bars,
        *make_wave_bars("CLEAN", 520, date(2025, 1, 3)),
        *make_wave_bars("EARLY", 200, date(2015, 4, 30)),
        *make_wave_bars("DELISTED", 300, date(2024, 6, 28)),
        *make_wave_bars("BARS80", 80, YEAR_END),
        *make_wave_bars("BARS81", 81, YEAR_END),
        *make_wave_bars("BARS82", 82, YEAR_END),
        *make_wave_bars("BARS83", 83, YEAR_END),
        *make_wave_bars("ROWS90", 111),
        *make_wave_bars("ROWS1", 22),
        *(make_bar("FLAT", day, 10.1) for day in weekdays(480, YEAR_END)),
        *(
            make_bar(
                "DAILY", date(2024, 12, 28) - timedelta(offset), 90.0 + offset % 13
            )
            for offset in range(230)
        ),
        *({**row, "volume": None} for row in make_wave_bars("NOVOLUME", 120)),
        *(
            row
            for seed, symbol in enumerate(EDGE_CASE_SYMBOLS)
            for row in make_wave_bars(symbol, 90, YEAR_END, seed)
        ),
        *(
            row
            for symbol in (
                "CUT",
                "NAN",
                "NULL",
                "WIDTH",
                "NOMODEL",
                "NOSCALER",
                "SHORT",
            )
            for row in make_wave_bars(symbol, 85)
        ),
        make_bar("LONE", YEAR_END, 5.0),
        make_bar("FUTURE", date(2025, 2, 3), 5.0),
        {"symbol": "BLANK", "trade_date": date(2024, 5, 6), "fetched_at": FETCHED_AT},
    ]
    stale_rows = [
        {**row, "close_price": 1.0, "fetched_at": FETCHED_AT - timedelta(days=3)}
        for row in rng.sample(rows, 200)
    ]
    refetched_rows = [
        {**row, "fetched_at": FETCHED_AT + timedelta(microseconds=1)}
        for row in rng.sample(rows, 100)
    ]
    null_volume_updates = [
        {
            **incomplete_bars[position],
            "volume": None,
            "fetched_at": FETCHED_AT + timedelta(hours=1),
        }
        for position in (3, 300)
    ]
    return rows + stale_rows + refetched_rows + null_volume_updates


def _make_models_and_scalers(symbols: list[str]) -> dict[str, list[dict]]:
    metrics = [
        None,
        {"mae": 1.0, "rmse": math.nan, "mape": None},
        {"mae": 1.0, "rmse": 2.0, "mape": math.inf},
    ]
    models = {
        symbol: {
            "symbol": symbol,
            **make_network([(4, 2), (3, 5), (1, 1)][n % 3], n),
            "metrics": metrics[n % 3],
        }
        for n, symbol in enumerate([*symbols, "NOBARS", "NOWEIGHTS"])
        if symbol != "NOMODEL"
    }
    models["CUT"]["weights"].pop()
    models["NAN"]["weights"][5] = math.nan
    models["NULL"]["weights"][5] = None
    models["WIDTH"].update(units_1=2**31 - 1, units_2=-1)
    models["NOWEIGHTS"]["weights"] = None
    scaler_overrides = {
        "SHORT": {"feature_min": FEATURE_MIN[:9]},
        "LONE": {"feature_max": None},
        "BLANK": {"feature_max": [None, *FEATURE_MAX[1:]]},
        "FLAT": {"feature_min": [10.1] * 10, "feature_max": [10.1] * 10},
    }
    scaler_symbols = sorted({*symbols, "NOBARS", "ONLYSCALER"} - {"NOSCALER"})
    scalers = [
        make_scaler(symbol, **scaler_overrides.get(symbol, {}))
        for symbol in scaler_symbols
    ]
    pooled_models = [
        {"model_name": "b", **make_network((3, 2), 1)},
        {"model_name": "B", **make_network((3, 2), 1)},
        {"model_name": "other", **make_network((5, 4), 2)},
        {"model_name": "cut", **make_network(), "units_1": 5},
    ]
    return {
        "symbol_models": list(models.values()),
        "scalers": scalers,
        "pooled_models": pooled_models,
    }


def _make_vendor_files() -> list[dict]:
    flat_header = "Date,Open,High,Low,Close,Volume\n"
    multi_ticker_header = "\nPrice,Close,Close,Volume,Close,Other\nTicker,A,B,A,A,C\n"
    refetched_at = FETCHED_AT + timedelta(days=2)
    files = [
        (
            "CLEAN",
            refetched_at,
            flat_header
            + "2024-03-04,1,2,0.5,1.5,10\n2024-03-09,5,6,4,5.5,7\n2025-01-06,1,2,1,2,10\n2025-01-0",
        ),
        (
            "CLEAN",
            refetched_at,
            flat_header
            + "2024-03-04,9,9,9,9,9\r\n\r\n2024-06-03,1,2,1,0,5\r\n2024-06-04,1,2,1,3,5\r",
        ),
        ("CLEAN", FETCHED_AT, flat_header + "2024-08-05,1,1,1,1,1\n"),
        (
            "HOLES",
            FETCHED_AT - timedelta(days=9),
            flat_header + "2024-08-05,1,1,1,1,1\n2014-08-05,1,1,1,1,1\n",
        ),
        ("ZEROS", refetched_at, "Date,Close\n2023-06-05,77\n"),
        ("NOVOLUME", refetched_at, flat_header + "2024-08-01,1,2,1,100,500\n"),
        ("NEW", refetched_at, flat_header + "2024-01-02,1,1,1,1,1\n2024-01-02,,,,,\n"),
        (
            "NEW",
            refetched_at,
            flat_header + "2024-01-03,1e3,+1,.5,5.,1.0\n2024-01-04, 1,NaN,n/a,-0.5,-3",
        ),
        (
            "NEW",
            refetched_at,
            flat_header
            + "2024-02-30,1,1,1,1,1\n2024-1-5,1,,,,\n0000-01-01,1,1,1,1,1\n2024-01-08,1,1,1,1,1,1\n",
        ),
        (
            "NEW",
            refetched_at,
            "Date,Volume,Adj Close,Close,Close,close\n2024-01-09,9223372036854775808,1,2,3,4\n",
        ),
        (
            "IGNORED",
            refetched_at,
            multi_ticker_header + "2024-01-01,9,9,9,9,9\n2024-01-02,1,,3,4,5",
        ),
        (None, refetched_at, "Price,Close,Open\nTicker,, B\nDate,,\n2024-01-02,1,2\n"),
        (None, refetched_at, "Price,Close,Close\nTicker,A\nDate,,\n2024-01-02,1,2\n"),
        (None, refetched_at, "Price,Close"),
        (None, refetched_at, flat_header + "2024-01-02,1,1,1,1,1\n"),
        ("NEW", refetched_at, "Date\n2024-01-02\n"),
        ("NEW", refetched_at, "<html>Too many requests</html>"),
        ("NEW", refetched_at, "\n\r\n"),
        ("NEW", refetched_at, None),
    ]
    return [
        dict(zip(("file_id", "symbol", "fetched_at", "body"), (n, *file)))
        for n, file in enumerate(files, 1)
    ]


def _make_epochs(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in range(40):
        loss = 0.01
        drift = rng.choice([0, -0.00003, -0.00008])
        for epoch in sorted(rng.sample(range(1, 101), rng.choice([1, 15, 16, 40, 90]))):
            loss = round(loss + drift + rng.choice([0, 0, 0.0001, -0.0001]), 5)
            val_loss = (
                rng.choice(NON_FINITE_VALUES)
                if rng.random() < 0.1 or run_id % 10 == 0
                else loss
            )
            symbol = "B" if run_id == 3 and epoch % 2 else "A"
            rows.append(
                {
                    "run_id": run_id,
                    "symbol": symbol,
                    "epoch": epoch,
                    "loss": val_loss,
                    "val_loss": val_loss,
                }
            )
    return rows


def _make_requests(rng: random.Random, symbols: list[str]) -> list[dict]:
    timestamps = [
        datetime(2024, 12, 31, 23, 59),
        datetime(2024, 12, 29),
        datetime(2024, 7, 3),
        datetime(2015, 4, 1),
    ]
    requests = [
        (symbol, requested_at)
        for symbol in [*symbols, None, "clean", "NOBARS"]
        for requested_at in timestamps
    ]
    requests += [
        ("DELISTED", datetime(2024, 7, 20) + timedelta(n)) for n in range(0, 135)
    ]
    requests += [
        ("HOLES", datetime(2024, 12, 31) - timedelta(n)) for n in range(0, 300, 7)
    ] + [("CLEAN", timestamps[0])] * 20
    horizons = [None, 1, 2, 3, 5, 5, 30, 0, 31, -1, 2**31 - 1]
    return [
        {
            "request_id": n,
            "symbol": symbol,
            "days_ahead": rng.choice(horizons),
            "requested_at": requested_at,
        }
        for n, (symbol, requested_at) in enumerate(requests)
    ]


def make_response_body(**overrides) -> str:
    payload = {
        "symbol": "ZEROS",
        "current_price": 100,
        "predicted_prices": [101.5, 99, 1e2],
        "prediction_dates": ["2024-12-20", "2024-12-23", "2024-12-23"],
        "confidence_interval": {"lower": [0, 1.5, 98], "upper": [200, 200, 99]},
    }
    return json.dumps({**payload, **overrides})


def _make_responses() -> list[dict]:
    bodies = [
        make_response_body(),
        make_response_body(current_price=0),
        make_response_body(
            symbol="HOLES", prediction_dates=["2024-12-31", "2024-12-28"]
        ),
        make_response_body(
            symbol="line\nbreak\r\n", predicted_prices=[-1], extra={"symbol": 3}
        ),
        make_response_body(predicted_prices=[]),
        make_response_body(prediction_dates=[]),
        json.dumps(dict(reversed(json.loads(make_response_body()).items())), indent=2),
        '{"current_price": "first", ' + make_response_body()[1:],
        make_response_body(current_price="100"),
        make_response_body(symbol=7),
        make_response_body(predicted_prices=[1, None]),
        make_response_body(prediction_dates=["2024-02-30"]),
        make_response_body(confidence_interval={"lower": []}),
        make_response_body() + " trailing",
        make_response_body()[:-1],
        "<html>Bad gateway</html>",
        "",
        None,
    ]
    responses = [(200, body) for body in bodies] + [
        (500, make_response_body()),
        (None, None),
    ]
    return [
        {
            "response_id": n,
            "served_at": FETCHED_AT,
            "status_code": status_code,
            "body": body,
        }
        for n, (status_code, body) in enumerate(responses)
    ]


def _make_predictions(rng: random.Random, downloads: list[dict]) -> list[dict]:
    prediction_keys = sorted(
        {
            (row["symbol"], row["trade_date"] + timedelta(rng.choice([0, 0, 1])))
            for row in downloads
        }
    )
    return [
        {
            "symbol": symbol,
            "target_date": target_date,
            "predicted_price": (
                10.1
                if symbol == "FLAT"
                else rng.choice([*NON_FINITE_VALUES, *map(float, range(80, 120))])
            ),
            "scored_at": FETCHED_AT + timedelta(seconds=version),
        }
        for symbol, target_date in [*prediction_keys, ("NOBARS", YEAR_END)]
        for version in range(rng.choice([1, 1, 2]))
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    # The readings span the spring-forward DST transition in America/New_York.
    start = datetime(2024, 3, 9, 23, 30, 0, 123456)
    rows = []
    failure_rates = {
        "steady": 0.05,
        "flaky": 0.5,
        "mostly down": 0.97,
        "down": 1,
        " é,\n": 0.3,
        "": 0,
    }
    for service, failure_rate in failure_rates.items():
        for minute in range(300):
            sampled_at = start + timedelta(
                minutes=minute, microseconds=rng.randrange(10**6) * (minute % 2)
            )
            for kind in rng.sample(
                ["health", "prediction", "system", "Health"], rng.choice([4, 4, 4, 2])
            ):
                failed = rng.random() < failure_rate
                rows.append(
                    {
                        "service": service,
                        "sampled_at": sampled_at,
                        "kind": kind,
                        "status_code": rng.choice([None, 0, 503]) if failed else 200,
                        "response_time_ms": rng.choice(
                            [
                                *NON_FINITE_VALUES,
                                0.0,
                                -1.0,
                                5.0,
                                5.0,
                                *(rng.random() * 50,) * 8,
                            ]
                        ),
                        "error_text": (
                            rng.choice([None, "a", "B", "～", "😀"]) if failed else None
                        ),
                        "cpu_percent": rng.choice(
                            [
                                *NON_FINITE_VALUES,
                                -0.1,
                                0.0,
                                9.99,
                                10.0,
                                55.5,
                                90.0,
                                100.0,
                                100.1,
                            ]
                        ),
                        "memory_percent": rng.choice([None, math.nan, 40.0, 60.5]),
                        "disk_percent": rng.choice([math.inf, 1e-7]),
                        "received_at": sampled_at + timedelta(days=2),
                    }
                )
    return rows


def _make_log_lines() -> list[dict]:
    valid_line = "2024-03-10T02:30:00.5,up,4.1,success,700,37.0,48.7,79.2"
    texts = [
        valid_line,
        valid_line,
        "2024-03-09T23:59:59,down,0,error,0,,,",
        "2024-03-09T10:00:00.123456,,,,,-1,2,3",
        '2024-03-09T10:00:00,"UP ,1,Success,2,3,4,5',
        "timestamp,health_status",
        "timestamp",
        " timestamp,health_status",
        "",
        " ",
        ",,,,,,,",
        valid_line + valid_line,
        valid_line[:40],
        valid_line + "\n",
        *(
            valid_line.replace("2024-03-10T02:30:00.5", time)
            for time in ("2024-02-30T00:00:00", "2024-03-10 02:30:00")
        ),
        *(
            valid_line.replace("02:30:00.5", time)
            for time in ("24:00:00", "02:30:60", "02:30:00Z", "02:30")
        ),
        valid_line.replace(".5,", ".1234567,"),
        *(
            valid_line.replace("700", number)
            for number in ("7e2", "NaN", " 7", "+7", "7.", ".7", "٧")
        ),
    ]
    logs = {
        1: ("steady", texts),
        2: ("steady", texts[:3]),
        3: ("Steady", texts[3:4]),
        4: ("silent", texts[5:]),
    }
    return [
        {"log_id": log_id, "line_no": line_no, "service": service, "line_text": text}
        for log_id, (service, lines) in logs.items()
        for line_no, text in enumerate(lines, 1)
    ]

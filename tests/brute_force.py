"""Naive single-symbol reference implementations of features, scoring and forecasts, without Spark."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import read_table_rows

FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume")
CLOSE_INDEX = 3
RUN_DATE = date(2024, 12, 31)


def all_finite(values) -> bool:
    return values is not None and all(
        value is not None and math.isfinite(value) for value in values
    )


def predict_scaled(model: dict, windows) -> np.ndarray:
    """Run the LSTM forward pass and return the scaled prediction for each input window."""
    weights = np.array(model["weights"], np.float64)
    sequence = (
        np.array(windows, np.float64)
        .reshape(-1, model.get("window_rows") or 60, 10)
        .swapaxes(0, 1)
    )
    for units in (model["units_1"], model["units_2"]):
        w, u, b, weights = np.split(
            weights, np.cumsum([sequence.shape[2], units, 1]) * 4 * units
        )
        cell = hidden = np.zeros((sequence.shape[1], units))
        hidden_states = []
        for x in sequence:
            i, f, g, o = np.split(
                x @ w.reshape(-1, 4 * units) + hidden @ u.reshape(-1, 4 * units) + b,
                4,
                axis=1,
            )
            cell = _sigmoid(f) * cell + _sigmoid(i) * np.tanh(g)
            hidden = _sigmoid(o) * np.tanh(cell)
            hidden_states.append(hidden)
        sequence = np.array(hidden_states)
    return sequence[-1] @ weights[:-1] + weights[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def is_valid_model(model: dict) -> bool:
    p = model["units_1"]
    q = model["units_2"]
    weights = model["weights"]
    return (
        min(p, q) > 0
        and all_finite(weights)
        and len(weights) == 4 * p * (p + 11) + 4 * q * (p + q + 1) + q + 1
    )


class Scaler(NamedTuple):
    low: np.ndarray
    span: np.ndarray

    @classmethod
    def between(cls, low, high) -> "Scaler":
        span = np.subtract(high, low)
        return cls(np.array(low), np.where(span == 0, 1, span))

    @classmethod
    def fitted(cls, features: np.ndarray) -> "Scaler":
        return cls.between(features.min(axis=0), features.max(axis=0))

    def scale(self, features: np.ndarray) -> np.ndarray:
        return (features - self.low) / self.span

    def price(self, scaled):
        return scaled * self.span[CLOSE_INDEX] + self.low[CLOSE_INDEX]


def compute_features(bars: list[dict], fill: bool) -> tuple[list[date], np.ndarray]:
    """Return the dates and feature matrix of the rows with no missing features."""
    dates, rows, closes, returns, values = [], [], [], [], [None] * 5
    for bar in bars:
        values = [
            prev if fill and bar[name] is None else bar[name]
            for name, prev in zip(FIELDS, values)
        ]
        close = values[CLOSE_INDEX]
        returns.append(
            close / closes[-1] - 1
            if closes and closes[-1] and close is not None
            else None
        )
        closes.append(close)
        if None not in values + returns[-21:]:
            moving_avgs = [sum(closes[-7:]) / 7, sum(closes[-21:]) / 21]
            dates.append(bar["trade_date"])
            rows.append(
                [
                    *values,
                    returns[-1],
                    values[1] - values[2],
                    *moving_avgs,
                    np.std(returns[-21:], ddof=1),
                ]
            )
    return dates, np.array(rows).reshape(-1, 10)


def split_target_indices(n_rows: int) -> dict[str, range]:
    """Return the target row indices for the train, validation and test splits."""
    val_start = int(n_rows * 0.7)
    test_start = val_start + int(n_rows * 0.15)
    return {
        "train": range(60, val_start),
        "val": range(val_start + 60, test_start),
        "test": range(test_start + 60, n_rows),
    }


def build_input_windows(features: np.ndarray, targets, length: int = 60) -> np.ndarray:
    return np.array([features[target - length : target] for target in targets]).reshape(
        -1, length, 10
    )


def forecast_recursively(model: dict, windows: np.ndarray, steps: int) -> np.ndarray:
    """Return scaled autoregressive predictions, one row per forecast step."""
    outputs = []
    for _ in range(steps):
        outputs.append(predict_scaled(model, windows))
        windows = windows[:, [*range(1, windows.shape[1]), -1]]
        windows[:, -1, CLOSE_INDEX] = outputs[-1]
    return np.array(outputs)


def next_weekday(day: date) -> date:
    """Return the first weekday after ``day``."""
    return next(
        candidate
        for candidate in (day + timedelta(n) for n in (1, 2, 3))
        if candidate.weekday() < 5
    )


def percent_change(price: float, base: float | None) -> float | None:
    return 100 * (price - base) / base if base else None


def compute_error_metrics(predicted, actual) -> dict:
    errors = np.subtract(predicted, actual)
    return {"mae": np.abs(errors).mean(), "rmse": math.sqrt((errors**2).mean())}


class MarketData:
    """The deduplicated bars, valid models and valid scalers loaded from a data directory."""

    def __init__(self, data_dir: str):
        self._bars = defaultdict(dict)
        for row in sorted(
            read_table_rows(data_dir, "daily_bars"),
            key=lambda row: (row["trade_date"], row["fetched_at"]),
        ):
            null_overrides = {
                name: None for name in FIELDS if not all_finite([row[name]])
            }
            self._bars[row["symbol"]][row["trade_date"]] = row | null_overrides
        self.symbols = sorted(self._bars)
        self.models = {
            row["symbol"]: row
            for row in read_table_rows(data_dir, "symbol_models")
            if is_valid_model(row)
        }
        self.scalers = {
            row["symbol"]: Scaler.between(row["feature_min"], row["feature_max"])
            for row in read_table_rows(data_dir, "scalers")
            if all(
                all_finite(bounds) and len(bounds) == 10
                for bounds in (row["feature_min"], row["feature_max"])
            )
        }
        self.served = sorted(self.models.keys() & self.scalers.keys())

    def bars(
        self, symbol: str, first: date = date.min, last: date = date.max
    ) -> list[dict]:
        return [bar for day, bar in self._bars[symbol].items() if first <= day <= last]

    def collected(self, symbol: str) -> list[dict]:
        return self.bars(symbol, date(2015, 1, 1), date(2024, 12, 30))

    def history(self, symbol: str) -> tuple[list[date], np.ndarray]:
        return compute_features(self.collected(symbol), fill=True)

    def trailing(
        self, symbol: str, days: int, run_date: date = RUN_DATE
    ) -> tuple[list[date], np.ndarray]:
        return compute_features(
            self.bars(symbol, run_date - timedelta(days), run_date), fill=False
        )

    def predict(
        self,
        symbol: str,
        features: np.ndarray,
        targets,
        steps: int = 1,
        model: dict | None = None,
    ) -> np.ndarray:
        """Predict prices from the windows preceding ``targets``, returning one row per forecast step."""
        scaler = self.scalers[symbol]
        return scaler.price(
            forecast_recursively(
                model or self.models[symbol],
                build_input_windows(scaler.scale(features), targets),
                steps,
            )
        )

    def forecast(
        self, symbol: str, days_ahead: int, run_date: date = RUN_DATE
    ) -> tuple[str, list[dict]]:
        """Return the forecast status and one row per forecast step."""
        if symbol not in self.served:
            return "no_model", []
        bars = self.bars(symbol, run_date - timedelta(150), run_date)
        _, features = compute_features(bars, fill=False)
        if len(features) < 60:
            return "short_history" if bars else "no_data", []
        prices = self.predict(symbol, features, [len(features)], days_ahead)[
            :, 0
        ].tolist()
        half_width = 1.96 * statistics.pstdev(prices)
        last_date = bars[-1]["trade_date"]
        return "ok", [
            {
                "symbol": symbol,
                "step": step,
                "last_date": last_date,
                "forecast_date": next_weekday(last_date + timedelta(step - 1)),
                "weekday_date": np.busday_offset(
                    last_date, step, roll="backward"
                ).item(),
                "current_price": bars[-1]["close_price"],
                "predicted_price": price,
                "lower_price": price - half_width,
                "upper_price": price + half_width,
            }
            for step, price in enumerate(prices, 1)
        ]


@cache
def market(data_dir: str) -> MarketData:
    return MarketData(data_dir)

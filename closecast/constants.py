"""Shared constants that stored models, scalers and reports depend on."""

from datetime import date

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_KEY = ("symbol", "trade_date")

# Model input features. The order must match the stored weights and scaler bounds.
FEATURES = (*BAR_FIELDS, "daily_return", "price_range", "ma_7", "ma_21", "volatility")
SCALED_FEATURES = (
    "open_scaled",
    "high_scaled",
    "low_scaled",
    "close_scaled",
    "volume_scaled",
    "return_scaled",
    "range_scaled",
    "ma_7_scaled",
    "ma_21_scaled",
    "volatility_scaled",
)
N_FEATURES = len(FEATURES)

# Prediction target, unless the model was trained and saved with a different one.
DEFAULT_TARGET = "close_price"
CLOSE_INDEX = FEATURES.index(DEFAULT_TARGET)

# Input window length in feature rows, unless the model was saved with a different one.
WINDOW_ROWS = 60

# Train and validation split fractions per symbol. The remaining rows form the test set.
TRAIN_SHARE, VAL_SHARE = 0.7, 0.15

# Maximum forecast horizon a client can request, in steps.
MAX_DAYS_AHEAD = 30

# Horizons reported in forecast summaries and multi-step backtests.
REPORTED_HORIZONS = (1, 7, 15, 30)

# Calendar days of bar history to read for forecasts and backtests.
FORECAST_LOOKBACK_DAYS = 150
BACKTEST_LOOKBACK_DAYS = 365

# Default job dates. Jobs never read the system clock, so reruns are reproducible.
HISTORY_START = date(2015, 1, 1)
RUN_DATE = date(2024, 12, 31)

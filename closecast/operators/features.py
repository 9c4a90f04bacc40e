"""Compute the network's ten input features. All window functions share one shuffle and one sort."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.constants import BAR_KEY, FEATURES
from closecast.operators.bars import symbol_date_window, forward_fill

# Window sizes, in bars, of the short and long moving averages. Volatility is computed over LONG_SPAN returns.
SHORT_SPAN, LONG_SPAN = 7, 21

# Number of preceding bars that a feature row depends on: 21 returns need 22 closes.
WARM_UP_BARS = LONG_SPAN


def with_features(bars: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the five derived features. Rolling features are row-based, and null unless the window is full and null-free.

    ``partition_cols`` are extra partition columns that distinguish multiple histories of the same symbol.
    """

    def rolling_agg(
        agg_func: Callable[[str], Column], column: str, span: int
    ) -> Column:
        frame = symbol_date_window(*partition_cols).rowsBetween(1 - span, 0)
        return F.when(F.count(column).over(frame) == span, agg_func(column).over(frame))

    daily_return = (
        F.try_divide(
            "close_price",
            F.lag("close_price").over(symbol_date_window(*partition_cols)),
        )
        - 1
    )
    return bars.withColumn("daily_return", daily_return).withColumns(
        {
            "price_range": F.col("high_price") - F.col("low_price"),
            "ma_7": rolling_agg(F.avg, "close_price", SHORT_SPAN),
            "ma_21": rolling_agg(F.avg, "close_price", LONG_SPAN),
            "volatility": rolling_agg(F.stddev_samp, "daily_return", LONG_SPAN),
        }
    )


def is_complete() -> Column:
    """Return whether all ten features of a row are non-null and finite."""
    return F.expr(
        " AND ".join(f"abs(double({name})) < double('inf')" for name in FEATURES)
    ).eqNullSafe(True)


def serving_features(bars: DataFrame) -> DataFrame:
    """Return the complete feature rows without filling nulls. A null invalidates every window that contains it."""
    return with_features(bars).filter(is_complete()).select(*BAR_KEY, *FEATURES)


def training_features(bars: DataFrame) -> DataFrame:
    """Return the complete feature rows after forward filling, so a single null does not drop a month of history."""
    return serving_features(forward_fill(bars))

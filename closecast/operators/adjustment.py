"""Detect and back-adjust stock splits that the vendor left unadjusted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.constants import BAR_KEY, PRICE_FIELDS
from closecast.operators.bars import symbol_date_window

# A close that differs from the previous close by at least this factor, in either direction, is treated as a split.
MIN_SPLIT_RATIO = 1.8

# Every double at or above this value is already an integer.
_MAX_SAFE_INTEGER = 2.0**53


def _round_half_up(ratio: Column) -> Column:
    return F.when(ratio < _MAX_SAFE_INTEGER, F.floor(ratio + 0.5)).otherwise(ratio)


def adjust_splits(bars: DataFrame, min_ratio: float = MIN_SPLIT_RATIO) -> DataFrame:
    """Back-adjust each bar for all later splits by dividing its prices and multiplying its volume.

    ``split_ratio`` is the previous positive close divided by the current one, rounded to an integer (or the reciprocal
    of one for a reverse split). It is 1 unless the close moved by a factor of at least ``min_ratio``. Any such move is
    treated as a split, regardless of its cause.
    ``split_factor`` is the product of the later bars' ratios. Nulls are preserved, and no bars are added or dropped.
    """
    if not min_ratio > 1:
        raise ValueError(f"a jump must be by a factor above 1, not {min_ratio}")
    close = F.when(F.col("close_price") > 0, F.col("close_price"))
    previous_close = F.last(close, ignorenulls=True).over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    drop_ratio = F.col("previous") / close
    rise_ratio = close / F.col("previous")
    ratio = F.when(drop_ratio >= min_ratio, _round_half_up(drop_ratio)).when(
        rise_ratio >= min_ratio, 1 / _round_half_up(rise_ratio)
    )
    later_frame = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bars.withColumn("previous", previous_close)
        .withColumn("split_ratio", ratio.otherwise(1.0))
        .withColumn(
            "split_factor",
            F.coalesce(F.product("split_ratio").over(later_frame), F.lit(1.0)),
        )
        .select(
            *BAR_KEY,
            "split_ratio",
            "split_factor",
            *(
                F.try_divide(field, "split_factor").alias(field)
                for field in PRICE_FIELDS
            ),
            (F.col("volume") * F.col("split_factor")).alias("volume"),
        )
    )

"""Min-max scaling per symbol. A scaler is a row with the ten features' bounds as ``feature_min`` and ``feature_max``.

MLlib's scaler cannot be fitted per key, and maps a constant column to 0.5 where stored models expect 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.constants import (
    BAR_KEY,
    CLOSE_INDEX,
    FEATURES,
    N_FEATURES,
    SCALED_FEATURES,
)
from closecast.functions.metrics import percent_matching
from closecast.functions.numeric import is_finite_array

# A scaled value within this tolerance of a bound still counts as in range.
DRIFT_TOLERANCE = 1e-9


def fit_bounds(features: DataFrame) -> DataFrame:
    """Fit a scaler per symbol and record the number of rows it was fitted on."""
    return features.groupBy("symbol").agg(
        F.array(*(F.min(name).cast("double") for name in FEATURES)).alias(
            "feature_min"
        ),
        F.array(*(F.max(name).cast("double") for name in FEATURES)).alias(
            "feature_max"
        ),
        F.count("*").alias("n_rows"),
    )


def bounds_by_feature(scalers: DataFrame) -> DataFrame:
    """Explode fitted scalers into one row per symbol and feature."""
    index = F.col("index")
    return scalers.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("index", "feature_name")
    ).select(
        "symbol",
        (index + 1).alias("feature_no"),
        "feature_name",
        F.get("feature_min", index).alias("min_value"),
        F.get("feature_max", index).alias("max_value"),
        "n_rows",
    )


def scaler_is_usable() -> Column:
    """Check that both of a scaler's arrays contain exactly ten finite numbers."""
    return is_finite_array("feature_min", N_FEATURES) & is_finite_array(
        "feature_max", N_FEATURES
    )


def _scale_range(low: Column, high: Column) -> Column:
    return F.when(high == low, 1.0).otherwise(high - low)


def scale(
    features: DataFrame, scalers: DataFrame, keep_unscaled: bool = False
) -> DataFrame:
    """Add the ten scaled features, plus ``close_min`` and ``close_range``, which ``to_price`` uses to invert the scaling.

    Values are not clipped, and a zero range is treated as 1. Symbols without a usable scaler are dropped, or get nulls
    if ``keep_unscaled`` is set. The scaler table grows with the data, so it is shuffled by symbol, not broadcast.
    """
    ranges = F.zip_with("feature_min", "feature_max", _scale_range)
    usable_scalers = scalers.filter(scaler_is_usable()).select(
        "symbol", "feature_min", ranges.alias("feature_range")
    )
    joined = features.join(
        usable_scalers.hint("shuffle_hash"),
        "symbol",
        "left" if keep_unscaled else "inner",
    )
    return joined.selectExpr(
        *features.columns,
        *(
            f"({name} - feature_min[{index}]) / feature_range[{index}] AS {SCALED_FEATURES[index]}"
            for index, name in enumerate(FEATURES)
        ),
        f"feature_min[{CLOSE_INDEX}] AS close_min",
        f"feature_range[{CLOSE_INDEX}] AS close_range",
    )


def to_price(scaled_close: Column) -> Column:
    """Convert a scaled close back to a price."""
    return scaled_close * F.col("close_range") + F.col("close_min")


def scale_row_array(feature_rows: Column | str) -> Column:
    """Scale an array of ten-feature rows as ``scale`` does, using the scaler columns of the same DataFrame row."""

    def scale_value(value: Column, feature_index: Column) -> Column:
        low = F.col("feature_min")[feature_index]
        high = F.col("feature_max")[feature_index]
        return (value - low) / _scale_range(low, high)

    return F.transform(feature_rows, lambda row: F.transform(row, scale_value))


def inverse_scale(value: Column, feature_index: Column | int) -> Column:
    """Convert a scaled value back to the original units of its feature, using the scaler columns of the same row."""
    low = F.col("feature_min")[feature_index]
    high = F.col("feature_max")[feature_index]
    return value * _scale_range(low, high) + low


def is_out_of_range(scaled_value: Column) -> Column:
    """Check whether a scaled value is outside its scaler's fitted range."""
    return ~scaled_value.between(-DRIFT_TOLERANCE, 1 + DRIFT_TOLERANCE)


def drift_by_feature(scaled_features: DataFrame) -> DataFrame:
    """Report the frequency, extent and first date of out-of-range values per symbol and feature."""
    value = F.col("value")
    return (
        scaled_features.select(
            *BAR_KEY, F.posexplode(F.array(*SCALED_FEATURES)).alias("index", "value")
        )
        .groupBy("symbol", "index")
        .agg(
            F.get(F.lit(list(FEATURES)), "index").alias("feature_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value < -DRIFT_TOLERANCE).alias("n_below"),
            F.count_if(value > 1 + DRIFT_TOLERANCE).alias("n_above"),
            percent_matching(is_out_of_range(value)).alias("outside_pct"),
            F.min(value).alias("min_scaled"),
            F.max(value).alias("max_scaled"),
            F.min(F.when(is_out_of_range(value), F.col("trade_date"))).alias(
                "first_outside"
            ),
        )
        .drop("index")
    )

"""Aggregate expressions for forecast metrics, computed from ``predicted_price`` and ``actual_price``.

Directional metrics also require ``current_price``. All aggregates support map-side partial aggregation.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.functions.numeric import percent


def price_error() -> Column:
    """Return the signed error per row (predicted minus actual)."""
    return F.col("predicted_price") - F.col("actual_price")


def _is_above_current_price(price_col: str) -> Column:
    return F.col(price_col) > F.col("current_price")


def is_direction_correct() -> Column:
    """Check whether the predicted and actual prices are both above the current price, or both at or below it."""
    return _is_above_current_price("predicted_price") == _is_above_current_price(
        "actual_price"
    )


def percent_matching(condition: Column) -> Column:
    """Return the percentage of rows that satisfy ``condition``, treating null as false."""
    return percent(F.count_if(condition), F.count("*"))


def mae() -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(price_error()))


def rmse() -> Column:
    """Return the root mean squared error, floored at the MAE to guard against rounding when all errors are equal."""
    return F.greatest(F.sqrt(F.avg(price_error() * price_error())), mae())


def mape() -> Column:
    """Return the mean absolute percentage error, ignoring rows where the actual price is zero."""
    return F.avg(percent(F.abs(price_error()), F.abs("actual_price")))


def floored_mape() -> Column:
    """Like ``mape``, but with the denominator floored at machine epsilon, so a zero price yields a very large value."""
    return F.avg(
        percent(
            F.abs(price_error()),
            F.greatest(F.abs("actual_price"), F.lit(sys.float_info.epsilon)),
        )
    )


def direction_accuracy() -> Column:
    """Return the percentage of rows where the predicted direction is correct."""
    return percent_matching(is_direction_correct())


def confusion_matrix_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts, with a price increase as the positive class."""
    predicted_up = _is_above_current_price("predicted_price")
    actual_up = _is_above_current_price("actual_price")
    conditions = {
        "tn": ~predicted_up & ~actual_up,
        "fp": predicted_up & ~actual_up,
        "fn": ~predicted_up & actual_up,
        "tp": predicted_up & actual_up,
    }
    return [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]

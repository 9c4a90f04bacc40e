"""Numeric expressions that return null, rather than an error or NaN, on missing values or division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN is false because Spark orders it above infinity; null stays null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def is_finite_array(values: Column | str, length: Column | int) -> Column:
    """Check whether an array has exactly ``length`` elements, all finite. Returns false for a null array."""
    return F.coalesce(
        (F.array_size(values) == length) & F.forall(values, is_finite), F.lit(False)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return F.try_divide(100.0 * as_column(numerator), denominator)


def percent_change(price: Column | str, base: Column | str = "current_price") -> Column:
    """Return the percentage change from ``base`` to ``price``."""
    return percent(as_column(price) - as_column(base), base)


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate at a fractional ``position``, given the values at its floor and ceiling."""
    return low + (high - low) * (position - F.floor(position))


def sorted_quantile(values: Column | str, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (F.array_size(values) - 1) * quantile
    low, high = (
        F.get(values, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return interpolate(low, high, position)


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def array_stddev(values: Column | str) -> Column:
    """Return the population standard deviation of an array of doubles, or null if it is empty."""

    def stddev_from_sum(total: Column) -> Column:
        return F.sqrt(
            array_mean(
                F.transform(
                    values, lambda value: (value - total / F.array_size(values)) ** 2
                )
            )
        )

    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + value, stddev_from_sum
    )

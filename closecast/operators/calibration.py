"""Empirical prediction intervals from a model's past errors, with an out-of-sample coverage check.

The errors for a symbol and step form one array, bounded by the series length, so they are sorted without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.numeric import percent, sorted_quantile
from closecast.operators.scoring import (
    case_count,
    close_after,
    path_price,
    with_forecast_paths,
)
from closecast.operators.series import index_sequence

NOMINAL_PCT = 95.0

# An error within this distance of an interval bound still counts as covered.
COVERAGE_TOLERANCE = 1e-9


def step_errors(series: DataFrame, days_ahead: int) -> DataFrame:
    """Return the recursive forecast ``errors`` (actual minus predicted) per symbol and ``step``, oldest first."""
    step = F.col("days_ahead")
    errors = F.transform(
        index_sequence(case_count(step)),
        lambda start: close_after(start, step) - path_price(start, step),
    )
    scored_df = with_forecast_paths(series, F.sequence(F.lit(1), F.lit(days_ahead)))
    return scored_df.select("symbol", step.alias("step"), errors.alias("errors"))


def error_bands(errors_df: DataFrame, nominal_pct: float = NOMINAL_PCT) -> DataFrame:
    """Compute the ``lower`` and ``upper`` quantiles around the central ``nominal_pct`` of errors per symbol and step.

    ``coverage_pct`` is the percentage of ``n_checked`` later errors that fall within quantiles fitted on the first half
    only. The outcome of an h-step forecast is not known until h rows later, so h - 1 cases are skipped between the two
    sets. This avoids look-ahead bias: each checked forecast was made once all outcomes behind its interval were known.
    """
    if not 0 < nominal_pct < 100:
        raise ValueError(
            f"an interval holds more than 0 and less than 100 percent, not {nominal_pct}"
        )
    quantiles = {"lower": (100 - nominal_pct) / 200, "upper": (100 + nominal_pct) / 200}

    def quantile_band(values: Column) -> Column:
        """Return the band as a generator expression, so the values are sorted once rather than at every reference."""

        def get_bounds(sorted_values: Column) -> Column:
            return F.struct(
                *(
                    sorted_quantile(sorted_values, q).alias(bound)
                    for bound, q in quantiles.items()
                )
            )

        return F.explode_outer(F.transform(F.array(F.sort_array(values)), get_bounds))

    def is_covered(error: Column) -> Column:
        return error.between(
            F.col("early.lower") - COVERAGE_TOLERANCE,
            F.col("early.upper") + COVERAGE_TOLERANCE,
        )

    n_cases = F.array_size("errors")
    n_fit = F.floor(n_cases / 2).cast("int")
    holdout_errors = F.slice(
        "errors", n_fit + F.col("step"), F.when(n_fit > 0, n_cases).otherwise(0)
    )
    bands_df = errors_df.withColumn("whole", quantile_band(F.col("errors"))).withColumn(
        "early", quantile_band(F.slice("errors", 1, n_fit))
    )
    return bands_df.select(
        "symbol",
        "step",
        n_cases.cast("bigint").alias("n_cases"),
        "whole.*",
        F.array_size(holdout_errors).cast("bigint").alias("n_checked"),
        percent(
            F.array_size(F.filter(holdout_errors, is_covered)),
            F.array_size(holdout_errors),
        ).alias("coverage_pct"),
    )


def with_calibrated_band(steps: DataFrame, bands: DataFrame) -> DataFrame:
    """Add intervals to forecast steps. Bounds are not clipped, so a biased model's interval may exclude its forecast."""
    price = F.col("predicted_price")
    return (
        steps.join(bands, ["symbol", "step"], "left")
        .fillna(0, ["n_cases", "n_checked"])
        .select(
            "symbol",
            "step",
            "forecast_date",
            price,
            "n_cases",
            (price + F.col("lower")).alias("lower_price"),
            (price + F.col("upper")).alias("upper_price"),
            "n_checked",
            "coverage_pct",
        )
    )

"""Rolling conformal prediction intervals from a model's recent errors, and a backtest of their coverage.

Interval bounds are order statistics of earlier errors (Vovk, Gammerman and Shafer 2005). If errors are exchangeable,
the next one falls below the k-th smallest of n with probability k / (n + 1), regardless of their distribution.
Interpolated quantiles of such a small sample would fall short of their nominal coverage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.numeric import percent
from closecast.operators.calibration import NOMINAL_PCT

# Past errors per interval: about half a year of trading days, and a sample size that gives exactly 95% coverage.
ERROR_WINDOW_SIZE = 119

# Likelihood-ratio critical value at the 5% significance level: chi-squared with one degree of freedom.
CHI2_CRITICAL_VALUE = 3.841

BELOW, INSIDE, ABOVE = "below", "inside", "above"


def with_rolling_band(
    predictions: DataFrame,
    nominal_pct: float = NOMINAL_PCT,
    span: int = ERROR_WINDOW_SIZE,
) -> DataFrame:
    """Add an interval from the symbol's previous ``span`` errors, and its ``outcome``, to each settled prediction.

    ``promised_pct`` is the expected coverage for the number of errors available, and is never below ``nominal_pct``.
    It is null, as are the interval and the outcome, until there are enough errors to reach that level (39 for 95%).
    Interval bounds are inclusive.
    """
    if not 0 < nominal_pct < 100 or (span + 1) * (100 - nominal_pct) < 200:
        raise ValueError(
            f"{span} errors give no interval that holds {nominal_pct} percent of the time"
        )
    price = F.col("predicted_price")
    error = F.col("error")
    n_errors = F.array_size("earlier")
    trailing_frame = (
        Window.partitionBy("symbol").orderBy("target_date").rowsBetween(-span, -1)
    )
    rank = F.nullif(
        F.floor((n_errors + 1) * (100 - nominal_pct) / 200).cast("int"), F.lit(0)
    )
    lower = F.get("earlier", rank - 1)
    upper = F.get("earlier", n_errors - rank)
    errors_df = predictions.withColumn("error", F.col("actual_price") - price)
    return errors_df.withColumn(
        "earlier", F.sort_array(F.collect_list(error).over(trailing_frame))
    ).select(
        "symbol",
        "target_date",
        price,
        "actual_price",
        n_errors.alias("n_errors"),
        percent(n_errors + 1 - 2 * rank, n_errors + 1).alias("promised_pct"),
        (price + lower).alias("lower_price"),
        (price + upper).alias("upper_price"),
        F.when(error < lower, BELOW)
        .when(error > upper, ABOVE)
        .when(rank > 0, INSIDE)
        .alias("outcome"),
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one outcome's contribution to the log-likelihood ratio statistic."""
    return F.when(
        observed > 0, 2 * observed * F.ln(F.try_divide(observed, expected))
    ).when(expected > 0, 0.0)


def coverage_tests(intervals_df: DataFrame) -> DataFrame:
    """Compute each symbol's coverage of the ``with_rolling_band`` intervals and apply Kupiec's test (1995).

    ``verdict`` is ``too_narrow`` or ``too_wide`` if observed coverage differs significantly from expected coverage,
    and ``holds`` otherwise. A symbol with no intervals is ``untested``.
    """
    n_banded = F.count("outcome")
    n_inside = F.count_if(F.col("outcome") == INSIDE)
    expected_pct = F.avg("promised_pct")
    n_expected = n_banded * expected_pct / 100
    lr_statistic = _log_likelihood_term(n_inside, n_expected) + _log_likelihood_term(
        n_banded - n_inside, n_banded - n_expected
    )
    verdict = F.when(n_banded == 0, "untested").when(
        lr_statistic <= CHI2_CRITICAL_VALUE, "holds"
    )
    return intervals_df.groupBy("symbol").agg(
        n_banded.alias("n_banded"),
        *(
            F.count_if(F.col("outcome") == side).alias(f"n_{side}")
            for side in (BELOW, ABOVE)
        ),
        expected_pct.alias("promised_pct"),
        percent(n_inside, n_banded).alias("coverage_pct"),
        F.avg(F.col("upper_price") - F.col("lower_price")).alias("mean_width"),
        lr_statistic.alias("likelihood_ratio"),
        verdict.when(n_inside < n_expected, "too_narrow")
        .otherwise("too_wide")
        .alias("verdict"),
    )

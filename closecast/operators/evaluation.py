"""Evaluate predictions against actual prices.

The operators take rows with ``symbol``, ``target_date``, ``current_price``, ``predicted_price`` and
``actual_price``, at most one per symbol and date, from either a backtest or the prediction log.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecast.functions import metrics
from closecast.functions.labels import GRADES, direction, grade
from closecast.functions.numeric import finite_or_null, percent, percent_change
from closecast.operators.histogram import histogram
from closecast.operators.keyed import salted_left_join
from closecast.operators.ordering import approx_percentiles

PRICE_COLUMNS = ("current_price", "predicted_price", "actual_price")

# Number of predictions in the rolling accuracy window and in the recent predictions list.
ROLLING_WINDOW_SIZE = 30
RECENT_COUNT = 5


def _target_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("target_date")


def join_actual_prices(prediction_log: DataFrame, downloads: DataFrame) -> DataFrame:
    """Match each day's latest prediction to that day's close and the previous close, dropping days that lack any.

    Both logs are unioned and deduplicated to their latest versions in one aggregation, which avoids a join.
    """
    closes = downloads.select(
        "symbol", F.col("trade_date").alias("target_date"), "close_price", "fetched_at"
    )
    daily_df = (
        closes.unionByName(prediction_log, allowMissingColumns=True)
        .groupBy("symbol", "target_date")
        .agg(
            finite_or_null(F.max_by("predicted_price", "scored_at")).alias(
                "predicted_price"
            ),
            finite_or_null(F.max_by("close_price", "fetched_at")).alias("actual_price"),
        )
    )
    return (
        with_previous_close(daily_df)
        .dropna(subset=["predicted_price"])
        .select("symbol", "target_date", *PRICE_COLUMNS)
    )


def with_previous_close(daily_df: DataFrame) -> DataFrame:
    """Add the previous non-null ``actual_price`` as ``current_price``, dropping rows where either is null."""
    priced_df = daily_df.filter(F.col("actual_price").isNotNull())
    lagged_df = priced_df.withColumn(
        "current_price", F.lag("actual_price").over(_target_date_window())
    )
    return lagged_df.filter(F.col("current_price").isNotNull())


def with_outcomes(predictions: DataFrame) -> DataFrame:
    """Add the predicted and actual directions, whether they match, the price error and both percent changes."""
    current, predicted, actual = map(F.col, PRICE_COLUMNS)
    return predictions.select(
        "symbol",
        "target_date",
        *PRICE_COLUMNS,
        direction(predicted, current).alias("predicted_direction"),
        direction(actual, current).alias("actual_direction"),
        metrics.is_direction_correct().alias("hit"),
        metrics.price_error().alias("price_error"),
        percent_change(predicted).alias("predicted_change"),
        percent_change(actual).alias("actual_change"),
    )


def with_grade(confusion_df: DataFrame) -> DataFrame:
    """Add ``n_total``, ``direction_accuracy`` and ``grade`` to rows of confusion matrix counts."""
    n_correct = F.col("tp") + F.col("tn")
    n_total = n_correct + F.col("fp") + F.col("fn")
    return confusion_df.withColumns(
        {
            "n_total": n_total,
            "direction_accuracy": percent(n_correct, n_total),
            "grade": grade(n_correct, n_total),
        }
    )


def scorecard(predictions: DataFrame) -> DataFrame:
    """Compute each symbol's accuracy, grade, price errors, confusion matrix, and per-direction scores and shares."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    error_metrics = metrics.mae().alias("mae"), metrics.mape().alias("mape")
    return with_grade(
        predictions.groupBy("symbol").agg(
            *metrics.confusion_matrix_counts(), *error_metrics
        )
    ).select(
        "symbol",
        "n_total",
        (tp + tn).alias("n_correct"),
        "direction_accuracy",
        "grade",
        "mae",
        "mape",
        "tn",
        "fp",
        "fn",
        "tp",
        *_class_scores("up", right=tp, claimed=fp, missed=fn),
        *_class_scores("down", right=tn, claimed=fn, missed=fp),
        percent(tp + fp, "n_total").alias("share_up"),
        percent(tn + fn, "n_total").alias("share_down"),
    )


def _class_scores(
    label: str, right: Column, claimed: Column, missed: Column
) -> list[Column]:
    scores = {
        "precision": percent(right, right + claimed),
        "recall": percent(right, right + missed),
        "f1": percent(2 * right, 2 * right + claimed + missed),
    }
    return [
        F.coalesce(score, F.lit(0.0)).alias(f"{name}_{label}")
        for name, score in scores.items()
    ]


def error_summary(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the total and correct prediction counts, direction accuracy, MAE and RMSE, grouped by ``keys``."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_total"),
        F.count_if(metrics.is_direction_correct()).alias("n_correct"),
        metrics.direction_accuracy().alias("direction_accuracy"),
        metrics.mae().alias("mae"),
        metrics.rmse().alias("rmse"),
    )


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the per-symbol MAE, RMSE and MAPE that are saved with a model."""
    return predictions.groupBy("symbol").agg(
        F.count("*").alias("n_test"),
        metrics.mae().alias("mae"),
        metrics.rmse().alias("rmse"),
        metrics.floored_mape().alias("mape"),
    )


def compare_to_naive_baseline(predictions: DataFrame) -> DataFrame:
    """Compare each symbol's model error with that of a naive no-change forecast."""
    naive_error = F.abs(F.col("current_price") - F.col("actual_price"))
    return predictions.groupBy("symbol").agg(
        F.count("*").alias("n_total"),
        metrics.mae().alias("model_mae"),
        F.avg(naive_error).alias("naive_mae"),
        F.try_divide(metrics.mae(), F.avg(naive_error)).alias("mae_ratio"),
        F.count_if(F.abs(metrics.price_error()) < naive_error).alias("n_closer"),
    )


def rolling_direction_accuracy(
    predictions: DataFrame, span: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compute accuracy over the previous ``span`` predictions and per symbol overall. Partial windows are dropped."""
    trailing_frame = _target_date_window().rowsBetween(-span, -1)
    full_frame = _target_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_df = predictions.withColumn(
        "hit", metrics.is_direction_correct().cast("int")
    ).select(
        "symbol",
        "target_date",
        percent(F.sum("hit").over(trailing_frame), F.lit(span)).alias("rolling_pct"),
        percent(F.sum("hit").over(full_frame), F.count("*").over(full_frame)).alias(
            "overall_pct"
        ),
        F.row_number().over(_target_date_window()).alias("position"),
    )
    return rolling_df.filter(F.col("position") > span).drop("position")


def error_distribution(predictions: DataFrame) -> DataFrame:
    """Return a histogram of each symbol's signed errors."""
    return histogram(predictions, metrics.price_error(), "n_errors")


def get_recent_predictions(
    predictions: DataFrame, count: int = RECENT_COUNT
) -> DataFrame:
    """Return each symbol's latest ``count`` predictions, ranked newest first, and whether the direction was correct."""
    recency = (
        F.row_number()
        .over(Window.partitionBy("symbol").orderBy(F.desc("target_date")))
        .alias("recency")
    )
    outcome_cols = ("target_date", "predicted_direction", "actual_direction", "hit")
    return (
        with_outcomes(predictions)
        .select("symbol", recency, *outcome_cols)
        .filter(F.col("recency") <= count)
    )


def _month_start() -> Column:
    return F.trunc("target_date", "month").alias("month_start")


def accuracy_by_month(predictions: DataFrame) -> DataFrame:
    """Compute monthly direction accuracy and MAPE across all symbols, and the number of symbols in each grade."""
    percent_error = F.abs(percent_change("predicted_price", "actual_price"))
    per_symbol_df = predictions.groupBy("symbol", _month_start()).agg(
        F.count("*").alias("n_rows"),
        F.count_if(metrics.is_direction_correct()).alias("n_hits"),
        F.sum(percent_error).alias("error_sum"),
        F.count(percent_error).alias("n_errors"),
    )
    symbol_grade = grade(F.col("n_hits"), F.col("n_rows"))
    return per_symbol_df.groupBy("month_start").agg(
        F.sum("n_rows").alias("n_total"),
        F.count("*").alias("n_symbols"),
        percent(F.sum("n_hits"), F.sum("n_rows")).alias("direction_accuracy"),
        F.try_divide(F.sum("error_sum"), F.sum("n_errors")).alias("mape"),
        *(
            F.count_if(symbol_grade == name).alias(f"n_{name.lower()}")
            for name in GRADES
        ),
    )


def error_range_by_month(predictions: DataFrame) -> DataFrame:
    """Compute the approximate central 95% range of signed percent errors per month, across all symbols."""
    error = percent_change("predicted_price", "actual_price")
    return (
        predictions.filter(F.col("actual_price") != 0)
        .groupBy(_month_start())
        .agg(
            F.count("*").alias("n_errors"),
            F.min(error).alias("min_pct"),
            *approx_percentiles(
                error, {"low_pct": 0.025, "median_pct": 0.5, "high_pct": 0.975}
            ),
            F.max(error).alias("max_pct"),
        )
    )


def served_accuracy(steps: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the errors, direction accuracy and interval coverage of served forecasts per symbol and step."""
    closes = bars.selectExpr(
        "symbol", "trade_date AS forecast_date", "close_price AS actual_price"
    )
    joined_df = salted_left_join(
        steps, closes, ["symbol", "forecast_date"], spread_by="response_id"
    )
    n_settled = F.count("actual_price")
    in_band = F.col("actual_price").between(F.col("lower_price"), F.col("upper_price"))
    return joined_df.groupBy("symbol", "step").agg(
        F.count("*").alias("n_forecasts"),
        n_settled.alias("n_settled"),
        metrics.mae().alias("mae"),
        metrics.mape().alias("mape"),
        percent(F.count_if(metrics.is_direction_correct()), n_settled).alias(
            "direction_accuracy"
        ),
        percent(F.count_if(in_band), n_settled).alias("band_coverage"),
    )

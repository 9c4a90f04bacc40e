"""Replay checkpointing, early stopping and the learning rate schedule over logged training runs.

After deduplication a run has one row per epoch, which bounds the size of the window partitions.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecast.functions.numeric import finite_or_null
from closecast.model.settings import (
    INITIAL_RATE,
    MIN_GAIN,
    MIN_RATE,
    RATE_FACTOR,
    RATE_PATIENCE,
    STOP_PATIENCE,
)
from closecast.operators.bars import cumulative_frame

RUN_KEY = ("run_id", "symbol")
CURVE_COLUMNS = ("loss", "mae", "val_loss", "val_mae")


def _epoch_window() -> WindowSpec:
    return Window.partitionBy(*RUN_KEY).orderBy("epoch")


def _epochs_since(condition: Column) -> Column:
    """Count logged epochs since ``condition`` was last true, or since the start. Gaps in epoch numbers are ignored."""
    last_position = F.max(F.when(condition, F.col("position"))).over(
        cumulative_frame(_epoch_window())
    )
    return F.col("position") - F.coalesce(last_position, F.lit(0))


def checkpoint_curves(epoch_log: DataFrame) -> DataFrame:
    """Deduplicate the epoch log, then add the best validation loss so far and flag the epochs that improved it."""
    metric_cols = (finite_or_null(F.first(name)).alias(name) for name in CURVE_COLUMNS)
    epochs = epoch_log.groupBy("run_id", "epoch", "symbol").agg(*metric_cols)
    previous_best = F.min("val_loss").over(
        _epoch_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_best = F.col("val_loss") < F.coalesce(previous_best, F.lit(math.inf))
    return epochs.withColumns(
        {
            "best_val_loss": F.least(previous_best, "val_loss"),
            "is_checkpoint": F.coalesce(is_new_best, F.lit(False)),
        }
    )


def _numbered_curves(epoch_log: DataFrame) -> DataFrame:
    return checkpoint_curves(epoch_log).withColumn(
        "position", F.row_number().over(_epoch_window())
    )


def early_stops(epoch_log: DataFrame) -> DataFrame:
    """Return each run's early stopping epoch and its best epoch up to that point. Later epochs are ignored."""
    plateau_df = _numbered_curves(epoch_log).withColumn(
        "n_stalled", _epochs_since(F.col("is_checkpoint"))
    )
    stop_epoch = F.min(
        F.when(F.col("n_stalled") == STOP_PATIENCE, F.col("epoch"))
    ).over(Window.partitionBy(*RUN_KEY))
    is_included = F.col("gave_up_at").isNull() | (F.col("epoch") <= F.col("gave_up_at"))
    return (
        plateau_df.withColumn("gave_up_at", stop_epoch)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_logged"),
            F.max("gave_up_at").isNotNull().alias("stopped_early"),
            F.max(F.when(is_included, F.col("epoch"))).alias("stop_epoch"),
            F.max(F.when(is_included & F.col("is_checkpoint"), F.col("epoch"))).alias(
                "best_epoch"
            ),
            F.min(F.when(is_included, F.col("val_loss"))).alias("best_val_loss"),
            F.count_if(~is_included).alias("n_skipped"),
        )
    )


def rate_schedule(epoch_log: DataFrame) -> DataFrame:
    """Return the reduce-on-plateau learning rate at the start and end of each logged epoch.

    An epoch counts as an improvement only if it beats the last improvement by more than ``MIN_GAIN``, which no window
    function can express. Every improvement is also a checkpoint, so a fold over the checkpoint losses finds them all.
    """

    def append_if_improved(acc: Column, loss: Column) -> Column:
        not_improved = loss >= F.try_element_at(acc, F.lit(-1)) - MIN_GAIN
        return F.when(not_improved, acc).otherwise(F.array_append(acc, loss))

    def decayed_rate(n_reductions: Column) -> Column:
        return F.greatest(
            INITIAL_RATE * F.pow(RATE_FACTOR, n_reductions), F.lit(MIN_RATE)
        )

    curves = _numbered_curves(epoch_log)
    checkpoint_losses = F.sort_array(
        F.collect_list(F.when(F.col("is_checkpoint"), F.col("val_loss"))), asc=False
    )
    improvements = F.aggregate(
        checkpoint_losses, F.array().cast("array<double>"), append_if_improved
    ).alias("gains")
    is_improvement = F.col("is_checkpoint") & F.array_contains(
        "gains", F.col("val_loss")
    )
    plateau_df = curves.join(
        curves.groupBy(*RUN_KEY).agg(improvements), list(RUN_KEY)
    ).withColumn("wait", _epochs_since(is_improvement))

    reduce_flag = ((F.col("wait") > 0) & (F.col("wait") % RATE_PATIENCE == 0)).cast(
        "int"
    )
    n_reductions = F.sum(reduce_flag).over(cumulative_frame(_epoch_window()))
    current_rate = decayed_rate(n_reductions - reduce_flag).alias("learning_rate")
    next_rate = decayed_rate(n_reductions).alias("next_rate")
    rates = plateau_df.select("run_id", "epoch", "symbol", current_rate, next_rate)
    return rates.withColumn("reduced", F.col("next_rate") < F.col("learning_rate"))

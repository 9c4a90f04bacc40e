"""Jobs that analyse the epoch logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import epochs
from closecast.sources.tables import read_table


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss and MAE by epoch, flagging epochs with a new best validation loss as checkpoints."""
    return epochs.checkpoint_curves(read_table(spark, data_dir, "epoch_log"))


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where early stopping would have ended each run, and which epoch's weights it would have restored."""
    return epochs.early_stops(read_table(spark, data_dir, "epoch_log"))


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the schedule that halves the learning rate whenever validation loss plateaus for five epochs."""
    return epochs.rate_schedule(read_table(spark, data_dir, "epoch_log"))

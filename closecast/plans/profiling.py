"""Data profiling jobs for exploring the price history before training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecast.constants import HISTORY_START, RUN_DATE
from closecast.operators import profile
from closecast.operators.bars import audit_downloads, get_earliest_rows, get_latest_bars
from closecast.operators.features import training_features
from closecast.plans.ingest import read_history
from closecast.sources.tables import read_table


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's duplicate, revised, incomplete and invalid bars, and find its longest date gap."""
    return audit_downloads(read_table(spark, data_dir, "daily_bars"))


def latest_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each symbol's latest price and its staleness in days."""
    return get_latest_bars(read_table(spark, data_dir, "daily_bars"), run_date)


def first_bars(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Preview the first ``count`` bars of each symbol."""
    return get_earliest_rows(read_history(spark, data_dir, start, run_date), count)


def profile_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Summarise each symbol's prices and volume: date range, null counts, mean, standard deviation and quartiles."""
    return profile.describe_bars(read_history(spark, data_dir, start, run_date))


def return_histogram(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute a histogram of each symbol's raw daily returns, with 50 equal-width bins."""
    return profile.return_distribution(read_history(spark, data_dir, start, run_date))


def price_box_stats(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute box plot statistics for each symbol's open, high, low and close."""
    return profile.box_statistics(read_history(spark, data_dir, start, run_date))


def chart_series(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each symbol's close and volume by date, for price and volume charts."""
    return profile.chart_points(read_history(spark, data_dir, start, run_date))


def approx_market_profile(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute approximate quartiles per feature and year across all symbols."""
    return profile.market_profile(
        training_features(read_history(spark, data_dir, start, run_date))
    )

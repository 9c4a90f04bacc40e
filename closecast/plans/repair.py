"""Jobs that detect missing trading sessions and correct unadjusted stock splits in the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.constants import BAR_KEY, RUN_DATE
from closecast.operators import sessions
from closecast.operators.adjustment import MIN_SPLIT_RATIO, adjust_splits
from closecast.operators.bars import deduplicate_bars
from closecast.sources.files import save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import Symbols, read_table


def _bars(spark: SparkSession, data_dir: str, symbols: Symbols = None) -> DataFrame:
    return deduplicate_bars(read_table(spark, data_dir, "daily_bars", symbols))


def _store_calendar(bars: DataFrame, out_dir: str) -> DataFrame:
    return save_parquet(sessions.infer_trading_calendar(bars), f"{out_dir}/calendar")


def market_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Infer the trading calendar from the bars up to and including ``run_date``, and project it one year ahead."""
    historical_bars = _bars(spark, data_dir).filter(F.col("trade_date") <= run_date)
    return sessions.extend_calendar(
        _store_calendar(
            historical_bars, resolve_output_folder(spark, out_dir, "market_calendar")
        )
    )


def session_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbols: Symbols = None,
) -> DataFrame:
    """Compute the share of trading sessions with a close price for each symbol, over the period it was listed."""
    calendar = _store_calendar(
        _bars(spark, data_dir),
        resolve_output_folder(spark, out_dir, "session_coverage"),
    )
    return sessions.coverage(_bars(spark, data_dir, symbols), calendar)


def plan_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbols: Symbols = None,
) -> DataFrame:
    """Return the ranges of trading sessions to backfill, where a listed symbol has no close price.

    Writes the gaps to ``ranges`` and the trading calendar to ``calendar``. The calendar is always inferred from all
    symbols, regardless of ``symbols``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "plan_backfill")
    calendar = _store_calendar(_bars(spark, data_dir), out_dir)
    return save_parquet(
        sessions.find_session_gaps(_bars(spark, data_dir, symbols), calendar),
        f"{out_dir}/ranges",
    )


def adjust_stock_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_jump: float = MIN_SPLIT_RATIO,
    symbols: Symbols = None,
) -> DataFrame:
    """Back-adjust the bars before each unadjusted stock split, so that features and scalers use a continuous history.

    Writes the bars to ``adjusted`` and the split dates and ratios to ``splits``. The raw downloads are not modified.
    """
    out_dir = resolve_output_folder(spark, out_dir, "adjust_stock_splits")
    adjusted = save_parquet(
        adjust_splits(_bars(spark, data_dir, symbols), min_jump), f"{out_dir}/adjusted"
    )
    save_parquet(
        adjusted.filter("split_ratio != 1").select(*BAR_KEY, "split_ratio"),
        f"{out_dir}/splits",
    )
    return adjusted

"""Deduplicate overlapping downloads into the latest bar per symbol and day."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecast.constants import BAR_FIELDS, BAR_KEY, PRICE_FIELDS
from closecast.execution import estimate_num_partitions
from closecast.functions.numeric import finite_or_null
from closecast.operators.keyed import find_hot_keys, get_latest_versions

# Hot key threshold. This is about eighty years of trading days, so most such rows are versions of the same bars.
_HOT_SYMBOL_ROWS = 20_000


def symbol_date_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by symbol and any extra ``partition_cols``, ordered by trade date."""
    return Window.partitionBy("symbol", *partition_cols).orderBy("trade_date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null. Spark orders NaN above every number, so it would look like a rise."""
    return bars.withColumns({field: finite_or_null(field) for field in PRICE_FIELDS})


def deduplicate_bars(downloads: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Its nulls are not filled from older versions."""
    return nullify_non_finite_prices(
        get_latest_versions(downloads, BAR_KEY, "fetched_at")
    )


def partition_downloads_by_symbol(downloads: DataFrame) -> DataFrame:
    """Repartition the downloads by symbol, so that ``deduplicate_bars`` and downstream operators share one shuffle.

    To avoid skew, hot symbols (those downloaded many times) are first deduplicated across many tasks.
    """
    hot_symbols = find_hot_keys(downloads, "symbol", _HOT_SYMBOL_ROWS)
    deduplicated_hot_df = get_latest_versions(
        downloads.join(hot_symbols, "symbol", "left_semi"), BAR_KEY, "fetched_at"
    )
    non_hot_df = downloads.join(hot_symbols, "symbol", "left_anti")
    return non_hot_df.unionByName(deduplicated_hot_df).repartition(
        estimate_num_partitions(downloads), "symbol"
    )


def get_bar_history(downloads: DataFrame, start: date, run_date: date) -> DataFrame:
    """Return deduplicated bars from ``start`` up to but excluding ``run_date``, whose session may still be open."""
    in_range_df = downloads.filter(
        (F.col("trade_date") >= start) & (F.col("trade_date") < run_date)
    )
    return deduplicate_bars(in_range_df).select(*BAR_KEY, *BAR_FIELDS)


def get_trailing_bars(downloads: DataFrame, run_date: date, days: int) -> DataFrame:
    """Return deduplicated bars from ``days`` calendar days before ``run_date`` through ``run_date``, inclusive."""
    return get_bar_history(
        downloads, run_date - timedelta(days), run_date + timedelta(1)
    )


def missing_count() -> Column:
    """Count the nulls among a bar's five OHLCV fields."""
    return sum(F.col(field).isNull().cast("int") for field in BAR_FIELDS)


def forward_fill(bars: DataFrame) -> DataFrame:
    """Fill nulls with the symbol's last non-null value. Leading nulls remain, and missing dates are not added."""
    frame = cumulative_frame(symbol_date_window())
    return bars.withColumns(
        {field: F.last(field, ignorenulls=True).over(frame) for field in BAR_FIELDS}
    )


def forward_fill_with_counts(bars: DataFrame) -> DataFrame:
    """Apply ``forward_fill`` and add each bar's counts of filled and still-missing values."""
    filled_df = forward_fill(bars.withColumn("n_gaps", missing_count()))
    counts = {
        "n_filled": F.col("n_gaps") - missing_count(),
        "n_missing": missing_count(),
    }
    return filled_df.withColumns(counts).drop("n_gaps")


def get_earliest_rows(df: DataFrame, count: int) -> DataFrame:
    """Return each symbol's ``count`` earliest rows, numbered from 1."""
    numbered_df = df.select(
        "symbol",
        F.row_number().over(symbol_date_window()).alias("row_no"),
        *df.drop("symbol").columns,
    )
    return numbered_df.filter(F.col("row_no") <= count)


def get_latest_bars(downloads: DataFrame, run_date: date) -> DataFrame:
    """Return each symbol's latest bar as of ``run_date`` and its staleness in days. A null close is not filled."""
    # Pack trade date and fetch time into one numeric ordering key. A struct key would force a sort-based aggregate.
    fetched_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', fetched_at)"
    )
    recency_key = F.unix_date("trade_date").cast("decimal(7)") * 10**18 + F.coalesce(
        fetched_micros, F.lit(0)
    )
    return (
        downloads.filter(F.col("trade_date") <= run_date)
        .groupBy("symbol")
        .agg(
            *(
                F.max_by(name, recency_key).alias(name)
                for name in ("trade_date", "fetched_at", "close_price")
            )
        )
        .select(
            "symbol",
            F.col("trade_date").alias("last_date"),
            finite_or_null("close_price").alias("current_price"),
            "fetched_at",
            F.datediff(F.lit(run_date), "trade_date").alias("days_stale"),
        )
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Compute data quality metrics per symbol: duplicate, revised and invalid bars, and the longest date gap."""
    versions = (
        nullify_non_finite_prices(downloads)
        .groupBy(*BAR_KEY, "fetched_at")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.max(field).alias(field) for field in BAR_FIELDS),
        )
    )
    field_changed = (
        (F.min(field) < F.max(field)) | F.count(field).between(1, F.count("*") - 1)
        for field in BAR_FIELDS
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        reduce(or_, field_changed).alias("revised"),
        *(F.max_by(field, "fetched_at").alias(field) for field in BAR_FIELDS),
    )
    return (
        bars.withColumn(
            "gap_days",
            F.datediff("trade_date", F.lag("trade_date").over(symbol_date_window())),
        )
        .groupBy("symbol")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            F.count("*").alias("n_bars"),
            F.count_if("revised").alias("n_revised"),
            F.count_if(missing_count() > 0).alias("n_incomplete"),
            F.count_if(F.least(*PRICE_FIELDS) <= 0).alias("n_nonpositive"),
            F.count_if(F.col("high_price") < F.col("low_price")).alias("n_inverted"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )

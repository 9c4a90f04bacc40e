"""Packed series: a symbol's scaled rows collected into one row of arrays, sliced into sliding windows on demand.

Consecutive windows overlap in 59 of their 60 rows, so transferring series instead of windows moves 1/60 of the data.
A series has at most one element per day in the job's date range: about 350 KB for ten years. The ``window_rows``
column holds the window length, and a stored network supplies its own value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.constants import CLOSE_INDEX, SCALED_FEATURES, WINDOW_ROWS

SERIES_SCHEMA = (
    "symbol string, close_min double, close_range double, window_rows int, "
    "dates array<date>, closes array<double>, inputs array<array<double>>"
)


def series_aggregates(include: Column | None = None) -> list[Column]:
    """Return aggregates that collect a group's scaled rows into date-ordered arrays, optionally filtered by ``include``.

    The arrays are ``dates``, the unscaled ``closes``, and ``inputs``, which holds ten scaled features per row.
    """
    row = F.struct(
        "trade_date", "close_price", F.array(*SCALED_FEATURES).alias("scaled")
    )
    rows = F.sort_array(
        F.collect_list(row if include is None else F.when(include, row))
    )
    return [
        rows["trade_date"].alias("dates"),
        rows["close_price"].alias("closes"),
        rows["scaled"].alias("inputs"),
    ]


def pack_series(
    scaled: DataFrame, *group_cols: str, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Pack rows into one series per symbol and ``group_cols``. Input partitioned by symbol needs no shuffle."""
    series = scaled.groupBy("symbol", *group_cols, "close_min", "close_range").agg(
        *series_aggregates()
    )
    return series.withColumn("window_rows", F.lit(window_rows))


def window_length() -> Column:
    """Return the window length of a series or network, falling back to the default for networks saved without one."""
    return F.coalesce("window_rows", F.lit(WINDOW_ROWS))


def target_count() -> Column:
    """Count the targets in a series, i.e. the rows preceded by a full window."""
    return F.greatest(F.array_size("inputs") - window_length(), F.lit(0))


def scaled_targets(feature_index: Column | int = CLOSE_INDEX) -> Column:
    """Return the scaled values of one feature for the target rows."""
    return F.transform(
        F.slice("inputs", window_length() + 1, target_count()),
        lambda row: row[feature_index],
    )


def index_sequence(count: Column, stride: int = 1) -> Column:
    """Return the equivalent of ``range(0, count, stride)`` as an array, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(stride))).otherwise(
        F.array()
    )


def slice_series(
    series: DataFrame, first_target: Column, n_targets: Column
) -> DataFrame:
    """Slice each series to ``n_targets`` targets and their windows, starting at the 0-based ``first_target``."""
    array_cols = [
        name for name in ("dates", "closes", "inputs") if name in series.columns
    ]
    return series.withColumns(
        {
            name: F.slice(name, first_target + 1, n_targets + window_length())
            for name in array_cols
        }
    )


def get_latest_window_rows(scaled: DataFrame) -> DataFrame:
    """Return the latest 60 rows per symbol, numbered from the oldest. Symbols with fewer rows are dropped."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    latest = scaled.withColumn("age", F.row_number().over(newest_first)).filter(
        F.col("age") <= WINDOW_ROWS
    )
    with_counts = latest.withColumn(
        "n_rows", F.count("*").over(Window.partitionBy("symbol"))
    )
    row_no = (WINDOW_ROWS + 1 - F.col("age")).alias("row_no")
    return with_counts.filter(F.col("n_rows") == WINDOW_ROWS).select(
        "symbol", row_no, "trade_date", *SCALED_FEATURES
    )

"""Infer the trading calendar from the bars, and find the sessions each symbol is missing.

The operators expect deduplicated bars, one per symbol and date. They avoid cross joining symbols with dates: listed
symbols are counted with a running sum over listing start and end events, and gaps come from the differences between
the session numbers of existing bars. The calendar has one row per date regardless of the number of symbols, so it can
be sorted in a single partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecast.functions.dates import easter_sunday
from closecast.functions.numeric import percent
from closecast.operators.bars import symbol_date_window, cumulative_frame

# Enough for 30 sessions even in a market that opens once a week.
PROJECTED_DAYS = 366

# Minimum number of past closures before a day of the year is treated as a holiday.
MIN_HOLIDAY_CLOSURES = 2

# Range of day offsets from Easter Sunday for movable holidays, from Carnival Monday to Corpus Christi.
EASTER_SEASON = -48, 60


def _trade_date_window() -> WindowSpec:
    return Window.orderBy("trade_date")


def _with_session_number(calendar: DataFrame) -> DataFrame:
    return calendar.withColumn(
        "session_no",
        F.count_if("is_session").over(cumulative_frame(_trade_date_window())),
    )


def infer_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each date from the first bar to the last with ``n_listed``, ``n_bars``, ``is_session`` and ``session_no``.

    A symbol is listed from its first bar through its last. A date is a session if it has at least one bar and at least
    half of the symbols listed on that date have a bar. Non-trading days carry the previous session's number forward.
    """
    listings = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    listing_events = listings.unpivot([], ["first", "last"], "event", "trade_date")
    events = bars.select(F.lit("bar").alias("event"), "trade_date").unionByName(
        listing_events
    )
    event_counts = (
        F.count_if(F.col("event") == event).alias(event)
        for event in ("bar", "first", "last")
    )
    daily_counts = (
        events.groupBy("trade_date")
        .agg(*event_counts)
        .select(
            "*",
            F.sum(F.col("first") - F.col("last"))
            .over(cumulative_frame(_trade_date_window()))
            .alias("staying"),
            F.coalesce(
                F.datediff(
                    F.lead("trade_date").over(_trade_date_window()), "trade_date"
                ),
                F.lit(1),
            ).alias("n_days"),
        )
    )
    has_bars = F.col("later") == 0
    calendar = daily_counts.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
    ).select(
        F.date_add("trade_date", "later").alias("trade_date"),
        (F.col("staying") + F.when(has_bars, F.col("last")).otherwise(0)).alias(
            "n_listed"
        ),
        F.when(has_bars, F.col("bar")).otherwise(0).alias("n_bars"),
    )
    return _with_session_number(
        calendar.withColumn(
            "is_session", F.expr("n_bars > 0 AND 2 * n_bars >= n_listed")
        )
    )


def _exclude_holidays(calendar: DataFrame) -> DataFrame:
    """Set ``is_usual`` to false on dates that match a holiday rule inferred from past closures.

    The rules are applied in order, and each considers only the dates that earlier rules have not excluded.
    """
    day = F.col("trade_date")
    month = F.month(day)
    weekday = F.weekday(day)
    easter_offset = F.datediff(day, easter_sunday(F.year(day)))

    def is_recurring_closure(*keys: Column, strict: bool = True) -> Column:
        n_open, n_closed = (
            F.count_if(F.col("is_usual") & (F.col("is_session") == was_open)).over(
                Window.partitionBy(*keys)
            )
            for was_open in (True, False)
        )
        return (n_closed >= MIN_HOLIDAY_CLOSURES) & (
            n_open < (1 if strict else n_closed)
        )

    in_last_week = F.datediff(F.last_day(day), day) < 7
    for is_holiday in (
        is_recurring_closure(month, F.day(day), strict=False),
        is_recurring_closure(easter_offset) & easter_offset.between(*EASTER_SEASON),
        is_recurring_closure(month, weekday, F.ceil(F.day(day) / 7))
        | is_recurring_closure(month, weekday, in_last_week) & in_last_week,
    ):
        calendar = calendar.withColumn("is_usual", F.col("is_usual") & ~is_holiday)
    return calendar


def extend_calendar(calendar: DataFrame, n_days: int = PROJECTED_DAYS) -> DataFrame:
    """Extend the calendar by ``n_days`` dates projected from historical patterns and flagged with ``is_projected``.

    A regular trading weekday is one that was a session at least half of the time. A future date is a session if it
    falls on such a weekday and is not a holiday. A fixed holiday is a day of the year that, on regular trading
    weekdays, was closed repeatedly and more often than not. A movable holiday was closed repeatedly and never open,
    and is either a fixed offset from Easter or the n-th or last occurrence of a weekday in a month. Observed holidays
    (days off in lieu of a weekend holiday) are not projected.
    """
    offsets = F.explode(F.sequence(F.lit(1), F.lit(n_days)))
    future_offsets = (
        calendar.agg(F.max("trade_date").alias("end"))
        .dropna()
        .withColumn("later", offsets)
    )
    future_dates = future_offsets.select(F.date_add("end", "later").alias("trade_date"))
    open_rate = F.avg(F.col("is_session").cast("int")).over(
        Window.partitionBy(F.weekday("trade_date"))
    )
    all_dates = calendar.unionByName(
        future_dates, allowMissingColumns=True
    ).repartition(1)
    flagged = _exclude_holidays(
        all_dates.withColumn("is_usual", F.coalesce(open_rate >= 0.5, F.lit(False)))
    )
    projected = flagged.withColumn(
        "is_session", F.coalesce("is_session", "is_usual")
    ).drop("is_usual")
    return _with_session_number(projected).withColumn(
        "is_projected", F.isnull("n_listed")
    )


def with_session_date(
    df: DataFrame,
    calendar: DataFrame,
    session_no: Column,
    output_col: str,
    *extra_cols: str,
) -> DataFrame:
    """Add the date of session ``session_no`` as ``output_col``, plus its ``extra_cols``; null if there is no match."""
    sessions = calendar.filter("is_session").selectExpr(
        "session_no AS wanted", f"trade_date AS {output_col}", *extra_cols
    )
    return df.join(sessions, session_no == F.col("wanted"), "left").drop("wanted")


def with_step_session_dates(steps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``session_date``, the ``step``-th session after ``last_date``, using an extended calendar."""
    session_lookup = calendar.select(
        F.col("trade_date").alias("last_date"),
        F.col("session_no").alias("last_session"),
    )
    joined = steps.join(session_lookup, "last_date", "left")
    session_no = F.col("last_session") + F.col("step")
    with_dates = with_session_date(
        joined, calendar, session_no, "session_date", "is_projected"
    )
    return with_dates.select(*steps.columns, "session_date", "is_projected")


def _join_calendar(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join bars to the calendar to get ``session_no`` and the number of sessions ``before`` each date.

    A bar on a session is flagged ``is_priced`` if it has a close and ``is_void`` if its close is null.
    """
    return bars.join(calendar, "trade_date").selectExpr(
        "symbol",
        "trade_date",
        "session_no",
        "session_no - int(is_session) AS before",
        "is_session AND close_price IS NOT NULL AS is_priced",
        "is_session AND close_price IS NULL AS is_void",
    )


def find_session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each symbol's gaps: maximal runs of consecutive sessions on which it was listed but has no close.

    ``n_absent`` counts a gap's sessions with no bar, and ``n_void`` those with a null close. Non-trading days neither
    count towards a gap nor end it. Each gap is emitted from the next priced bar, or else from the symbol's last bar.
    """
    is_priced = F.col("is_priced")
    preceding_rows = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    with_void_counts = _join_calendar(bars, calendar).withColumn(
        "voids", F.count_if("is_void").over(cumulative_frame(symbol_date_window()))
    )

    def previous_priced_value(col_name: str, default: Column) -> Column:
        return F.coalesce(
            F.max(F.when(is_priced, F.col(col_name))).over(preceding_rows), default
        )

    gaps = with_void_counts.select(
        "symbol",
        (
            previous_priced_value(
                "session_no",
                F.min("before").over(cumulative_frame(symbol_date_window())),
            )
            + 1
        ).alias("first"),
        (F.col("session_no") - is_priced.cast("int")).alias("last"),
        (F.col("voids") - previous_priced_value("voids", F.lit(0))).alias("n_void"),
        (is_priced | F.lead("trade_date").over(symbol_date_window()).isNull()).alias(
            "reports"
        ),
    ).filter("reports AND first <= last")
    with_gap_start = with_session_date(gaps, calendar, F.col("first"), "gap_start")
    return with_session_date(
        with_gap_start, calendar, F.col("last"), "gap_end"
    ).selectExpr(
        "symbol",
        "gap_start",
        "gap_end",
        "last - first + 1 - n_void AS n_absent",
        "n_void",
    )


def coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each symbol's date range and its counts of sessions, missing sessions and bars on non-trading days."""
    n_sessions = F.max("session_no") - F.min("before")
    n_priced = F.count_if("is_priced")
    n_void = F.count_if("is_void")
    return (
        _join_calendar(bars, calendar)
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            n_sessions.alias("n_sessions"),
            (n_sessions - n_priced - n_void).alias("n_absent"),
            n_void.alias("n_void"),
            (F.count("*") - n_priced - n_void).alias("n_off_session"),
            percent(n_priced, n_sessions).alias("coverage_pct"),
        )
    )

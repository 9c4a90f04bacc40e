"""DuckDB reference queries for the repair jobs. Unlike the jobs, they expand to one row per symbol and date."""

from closecast.plans.ingest_sql import CURRENT_BARS


def _calendar_ctes(bars_query: str) -> str:
    """Build a WITH clause that defines the ``bars``, ``listed_days`` and ``calendar`` CTEs from ``bars_query``."""
    return f"""
    WITH bars AS ({bars_query}), listed_days AS (
        SELECT symbol, trade_date, fetched_at IS NOT NULL AS has_bar, close_price IS NOT NULL AS has_close
        FROM (
            SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
            FROM bars
            GROUP BY symbol
        ) LEFT JOIN bars USING (symbol, trade_date)
    ), calendar AS (
        SELECT trade_date, count(symbol) AS n_listed, count(*) FILTER (has_bar) AS n_bars,
               n_bars > 0 AND 2 * n_bars >= n_listed AS is_session
        FROM (
            SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
            FROM bars
        ) LEFT JOIN listed_days USING (trade_date)
        GROUP BY trade_date
    )
    """


def _always_closed_sql(rule_col: str, days_table: str) -> str:
    return f"SELECT {rule_col} FROM {days_table} GROUP BY ALL HAVING NOT bool_or(is_session) AND count(is_session) >= 2"


PROJECTED_CALENDAR = f"""
{_calendar_ctes(f"SELECT * FROM ({CURRENT_BARS}) WHERE trade_date <= DATE '2024-12-31'")}, usual AS (
    SELECT isodow(trade_date) FROM calendar GROUP BY ALL HAVING avg(is_session::INTEGER) >= 0.5
), holidays AS (
    SELECT strftime(trade_date, '%m-%d')
    FROM calendar
    WHERE isodow(trade_date) IN (FROM usual)
    GROUP BY ALL
    HAVING avg(is_session::INTEGER) < 0.5 AND count(*) FILTER (NOT is_session) >= 2
), described AS (
    SELECT *, year(trade_date) // 100 AS century, year(trade_date) % 19 AS golden,
           (19 * golden + 15 + (3 * century + 3) // 4 - (8 * century + 13) // 25) % 30 AS epact,
           make_date(year(trade_date), 3, 21) + (epact - (epact + golden // 11) // 29)::INTEGER AS full_moon,
           trade_date - full_moon - 7 + dayofweek(full_moon) AS after_easter,
           strftime(trade_date, '%m %a ') || (day(trade_date) + 6) // 7 AS nth_weekday,
           strftime(trade_date, '%m %a ') || (month(trade_date + 7) != month(trade_date)) AS last_weekday
    FROM (
        SELECT trade_date, is_session FROM calendar
        UNION ALL SELECT max(trade_date) + unnest(generate_series(1, 366))::INTEGER, NULL FROM calendar
    )
    WHERE isodow(trade_date) IN (FROM usual) AND strftime(trade_date, '%m-%d') NOT IN (FROM holidays)
), no_feasts AS (
    FROM described
    WHERE after_easter NOT BETWEEN -48 AND 60 OR after_easter NOT IN ({_always_closed_sql("after_easter", "described")})
), ordinary AS (
    SELECT trade_date
    FROM no_feasts
    WHERE nth_weekday NOT IN ({_always_closed_sql("nth_weekday", "no_feasts")})
      AND (last_weekday LIKE '%false' OR last_weekday NOT IN ({_always_closed_sql("last_weekday", "no_feasts")}))
), coming AS (
    SELECT trade_date, trade_date IN (FROM ordinary) AS is_session
    FROM (SELECT max(trade_date) + unnest(generate_series(1, 366))::INTEGER AS trade_date FROM calendar)
)
SELECT *, count(*) FILTER (is_session) OVER (ORDER BY trade_date) AS session_no, n_listed IS NULL AS is_projected
FROM (FROM calendar UNION ALL BY NAME FROM coming)
"""

SESSION_COVERAGE = f"""
{_calendar_ctes(CURRENT_BARS)}
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) FILTER (is_session) AS n_sessions,
       count(*) FILTER (is_session AND NOT has_bar) AS n_absent,
       count(*) FILTER (is_session AND has_bar AND NOT has_close) AS n_void,
       count(*) FILTER (has_bar AND NOT is_session) AS n_off_session,
       100 * avg(has_close::INTEGER) FILTER (is_session) AS coverage_pct
FROM listed_days JOIN calendar USING (trade_date)
GROUP BY symbol
"""

MISSING_RANGES = f"""
{_calendar_ctes(CURRENT_BARS)}
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       count(*) FILTER (NOT has_bar) AS n_absent, count(*) FILTER (has_bar) AS n_void
FROM (
    SELECT *, count(*) FILTER (has_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS n_closes
    FROM listed_days JOIN calendar USING (trade_date)
    WHERE is_session
)
WHERE NOT has_close
GROUP BY symbol, n_closes
"""

ADJUSTED_BARS = f"""
WITH compared AS (
    SELECT *, if(close_price > 0, close_price, NULL) AS c,
           lag(if(close_price > 0, close_price, NULL) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS p
    FROM ({CURRENT_BARS})
), ratios AS (
    SELECT *, CASE WHEN p / c >= 1.8 THEN floor(p / c + 0.5) WHEN c / p >= 1.8 THEN 1 / floor(c / p + 0.5) ELSE 1 END
              AS split_ratio
    FROM compared
), factors AS (
    SELECT *, coalesce(product(split_ratio) OVER later, 1) AS split_factor
    FROM ratios
    WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, trade_date, split_ratio, split_factor,
       open_price / split_factor AS open_price, high_price / split_factor AS high_price,
       low_price / split_factor AS low_price, close_price / split_factor AS close_price, volume * split_factor AS volume
FROM factors
"""

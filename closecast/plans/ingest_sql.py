"""DuckDB reference queries for the ingest jobs, plus the bar and feature queries that other queries build on."""

FINITE_PRICES = ", ".join(
    f"CASE WHEN isfinite({field}) THEN {field} END AS {field}"
    for field in ("open_price", "high_price", "low_price", "close_price")
)

CURRENT_BARS = f"""
SELECT symbol, trade_date, {FINITE_PRICES}, volume, fetched_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) = 1
"""

PRICE_HISTORY = f"""
SELECT * EXCLUDE (fetched_at) FROM ({CURRENT_BARS})
WHERE trade_date >= DATE '2015-01-01' AND trade_date < DATE '2024-12-31'
"""


def forward_fill_sql(bars_query: str) -> str:
    """Build a query that forward-fills null prices and volumes in ``bars_query``."""
    return f"""
    SELECT symbol, trade_date,
           last_value(open_price IGNORE NULLS) OVER earlier AS open_price,
           last_value(high_price IGNORE NULLS) OVER earlier AS high_price,
           last_value(low_price IGNORE NULLS) OVER earlier AS low_price,
           last_value(close_price IGNORE NULLS) OVER earlier AS close_price,
           last_value(volume IGNORE NULLS) OVER earlier AS volume
    FROM ({bars_query})
    WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING)
    """


def features_sql(bars_query: str) -> str:
    """Build a query for the complete feature rows of ``bars_query``. Rolling windows are summed as date-ordered lists."""
    return f"""
    SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, daily_return,
           high_price - low_price AS price_range,
           list_sum(closes[15:21]) / 7 AS ma_7,
           list_sum(closes) / 21 AS ma_21,
           list_stddev_samp(returns) AS volatility
    FROM (
        SELECT *, list(close_price) OVER span AS closes, list(daily_return) OVER span AS returns
        FROM (
            SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1
                      AS daily_return
            FROM ({bars_query})
        )
        WINDOW span AS (PARTITION BY symbol ORDER BY trade_date ROWS 20 PRECEDING)
    )
    WHERE list_count(returns) = 21 AND open_price + high_price + low_price + volume IS NOT NULL
    """


IMPORTED_BARS = r"""
WITH files AS (
    SELECT *, string_split(lines[1], ',') AS fields, string_split(lines[2], ',') AS tickers
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines FROM vendor_files)
), lines AS (
    SELECT file_id, symbol, fetched_at, fields, tickers,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS cells
    FROM files
    WHERE fields[1] = 'Price' AND len(tickers) = len(fields) OR fields[1] = 'Date' AND symbol IS NOT NULL
), accepted AS (
    SELECT *, try_cast(cells[1] AS DATE) AS trade_date
    FROM lines
    WHERE line_no > if(fields[1] = 'Price', 3, 1) AND len(cells) = len(fields)
      AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND trade_date >= DATE '0001-01-01'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, trade_date)
), cells AS (
    SELECT file_id, fetched_at, trade_date, n, fields[n] AS field, cells[n] AS cell,
           if(fields[1] = 'Price', tickers[n], symbol) AS ticker
    FROM (SELECT *, generate_subscripts(cells, 1) AS n FROM accepted)
), typed AS (
    SELECT *, if(regexp_full_match(cell, '-?\d+(\.\d+)?'), try_cast(cell AS DOUBLE), NULL) AS price,
           if(regexp_full_match(cell, '-?\d+'), try_cast(cell AS BIGINT), NULL) AS whole
    FROM cells
    QUALIFY n = min(n) OVER (PARTITION BY file_id, trade_date, ticker, field)
)
SELECT file_id, ticker AS symbol, trade_date,
       max(price) FILTER (field = 'Open') AS open_price, max(price) FILTER (field = 'High') AS high_price,
       max(price) FILTER (field = 'Low') AS low_price, max(price) FILTER (field = 'Close') AS close_price,
       max(whole) FILTER (field = 'Volume') AS volume, fetched_at
FROM typed
GROUP BY ALL
HAVING coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
"""

MERGED_BARS = f"""
SELECT * EXCLUDE (file_id),
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER (PARTITION BY symbol, trade_date) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (({CURRENT_BARS}) UNION ALL BY NAME ({IMPORTED_BARS}))
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, file_id DESC NULLS FIRST) = 1
"""

REFRESHED_FEATURES = features_sql(
    forward_fill_sql(
        f"SELECT * FROM ({MERGED_BARS}) WHERE trade_date >= DATE '2015-01-01'"
    )
)

FILE_EFFECTS = f"""
WITH judged AS (
    SELECT file_id, abs(100 * (offered.close_price - held.close_price) / nullif(held.close_price, 0)) AS moved,
           CASE WHEN row_number() OVER (
                    PARTITION BY symbol, trade_date ORDER BY offered.fetched_at DESC, file_id DESC) > 1 THEN 'outdone'
                WHEN held.fetched_at IS NULL THEN 'inserted'
                WHEN offered.fetched_at <= held.fetched_at THEN 'stale'
                WHEN (offered.open_price, offered.high_price, offered.low_price, offered.close_price, offered.volume)
                     IS DISTINCT FROM (held.open_price, held.high_price, held.low_price, held.close_price, held.volume)
                THEN 'revised' ELSE 'confirmed' END AS effect
    FROM ({IMPORTED_BARS}) offered LEFT JOIN ({CURRENT_BARS}) held USING (symbol, trade_date)
)
SELECT file_id, fetched_at, count(effect) AS n_bars, count(*) FILTER (effect = 'inserted') AS n_inserted,
       count(*) FILTER (effect = 'revised') AS n_revised, count(*) FILTER (effect = 'confirmed') AS n_confirmed,
       count(*) FILTER (effect = 'stale') AS n_stale, count(*) FILTER (effect = 'outdone') AS n_outdone,
       max(moved) FILTER (effect = 'revised') AS largest_revision_pct
FROM vendor_files LEFT JOIN judged USING (file_id)
GROUP BY ALL
"""

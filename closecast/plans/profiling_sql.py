"""DuckDB reference queries for the profiling jobs."""

from closecast.constants import BAR_FIELDS
from closecast.plans.ingest_sql import CURRENT_BARS, FINITE_PRICES, PRICE_HISTORY


def histogram_sql(values_query: str, count_alias: str) -> str:
    """Build a query for a 50-bin histogram per symbol over column ``x`` of ``values_query``."""
    return f"""
    WITH points AS (
        SELECT symbol, x FROM ({values_query}) WHERE x IS NOT NULL
    ), bins AS (
        SELECT symbol, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
               unnest(range(1, 51))::INT AS bin_no
        FROM points
        GROUP BY symbol
    )
    SELECT symbol, bin_no, lo + (hi - lo) * (bin_no - 1) / 50 AS bin_low, lo + (hi - lo) * bin_no / 50 AS bin_high,
           count(*) FILTER (least(floor((x - lo) / (hi - lo) * 50), 49) + 1 = bin_no) AS {count_alias}
    FROM bins JOIN points USING (symbol)
    GROUP BY symbol, bin_no, lo, hi
    """


DOWNLOAD_AUDIT = f"""
WITH versions AS (
    SELECT symbol, trade_date, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_versions,
           count(DISTINCT (open_price, high_price, low_price, close_price, volume)) > 1 AS revised
    FROM (SELECT symbol, trade_date, {FINITE_PRICES}, volume, fetched_at FROM daily_bars)
    GROUP BY ALL
), bars AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap FROM ({CURRENT_BARS})
)
SELECT symbol, sum(n_rows)::BIGINT AS n_rows, sum(n_versions)::BIGINT AS n_versions, count(*) AS n_bars,
       count(*) FILTER (revised) AS n_revised,
       count(*) FILTER (open_price + high_price + low_price + close_price + volume IS NULL) AS n_incomplete,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) AS n_nonpositive,
       count(*) FILTER (high_price < low_price) AS n_inverted,
       max(gap)::INT AS longest_gap_days
FROM versions JOIN bars USING (symbol, trade_date)
GROUP BY symbol
"""

LATEST_BARS = f"""
SELECT symbol, trade_date AS last_date, close_price AS current_price, fetched_at,
       (DATE '2024-12-31' - trade_date)::INT AS days_stale
FROM ({CURRENT_BARS})
WHERE trade_date <= DATE '2024-12-31'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

EARLIEST_BARS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS row_no, * EXCLUDE (symbol)
FROM ({PRICE_HISTORY})
QUALIFY row_no <= 5
"""

CHART_POINTS = f"SELECT symbol, trade_date, close_price, volume FROM ({PRICE_HISTORY})"

FIELD_VALUES = f"""
SELECT symbol, trade_date, unnest({list(BAR_FIELDS)}) AS field_name, unnest([{", ".join(BAR_FIELDS)}]) AS x
FROM ({PRICE_HISTORY})
"""

BAR_PROFILE = f"""
SELECT symbol, field_name, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) - count(x) AS n_missing, count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM ({FIELD_VALUES})
GROUP BY ALL
"""

BOX_STATISTICS = f"""
SELECT symbol, field_name, n_present AS n_values, q1, median_value, q3,
       least(min(x) FILTER (x >= low_fence), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= high_fence), q3) AS whisker_high,
       count(*) FILTER (x < low_fence) AS n_low_outliers, count(*) FILTER (x > high_fence) AS n_high_outliers
FROM (
    SELECT *, q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM ({BAR_PROFILE})
)
JOIN ({FIELD_VALUES}) USING (symbol, field_name)
WHERE field_name <> 'volume' AND n_present > 0
GROUP BY symbol, field_name, n_present, q1, median_value, q3
"""

RETURN_HISTOGRAM = histogram_sql(
    f"""
    SELECT symbol, close_price / nullif(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS x
    FROM ({PRICE_HISTORY})
    """,
    "n_returns",
)

"""DuckDB SQL reference queries for the jobs that evaluate logged and served forecasts."""

from closecast.plans.ingest_sql import CURRENT_BARS
from closecast.plans.profiling_sql import histogram_sql

GRADE = """
CASE WHEN 100 * n_hits >= 60 * n_total THEN 'EXCELLENT' WHEN 100 * n_hits >= 55 * n_total THEN 'GOOD'
     WHEN 100 * n_hits >= 50 * n_total THEN 'FAIR' ELSE 'BELOW_BASELINE' END
"""

GRADED_PREDICTIONS = f"""
WITH predictions AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, target_date ORDER BY scored_at DESC) = 1
), closes AS (
    SELECT symbol, trade_date AS target_date, close_price AS actual_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS current_price
    FROM ({CURRENT_BARS})
    WHERE close_price IS NOT NULL
)
SELECT symbol, target_date, current_price, predicted_price, actual_price,
       if(predicted_price > current_price, 'UP', 'DOWN') AS predicted_direction,
       if(actual_price > current_price, 'UP', 'DOWN') AS actual_direction,
       predicted_direction = actual_direction AS hit, predicted_price - actual_price AS price_error,
       100 * (predicted_price - current_price) / nullif(current_price, 0) AS predicted_change,
       100 * (actual_price - current_price) / nullif(current_price, 0) AS actual_change
FROM predictions JOIN closes USING (symbol, target_date)
WHERE isfinite(predicted_price) AND current_price IS NOT NULL
"""

ROLLING_ACCURACY = f"""
SELECT symbol, target_date, 100 * avg(hit::INT) OVER earlier AS rolling_pct,
       100 * avg(hit::INT) OVER (PARTITION BY symbol) AS overall_pct
FROM ({GRADED_PREDICTIONS})
WINDOW earlier AS (PARTITION BY symbol ORDER BY target_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30
"""

ROLLING_BANDS = f"""
WITH gathered AS (
    SELECT *, actual_price - predicted_price AS miss, (count(*) OVER earlier)::INT AS n_errors,
           list_sort(list(actual_price - predicted_price) OVER earlier) AS misses
    FROM ({GRADED_PREDICTIONS})
    WINDOW earlier AS (PARTITION BY symbol ORDER BY target_date ROWS BETWEEN 119 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, target_date, predicted_price, actual_price, n_errors, 100 - 200 * k / (n_errors + 1) AS promised_pct,
       predicted_price + misses[k] AS lower_price, predicted_price + misses[-k] AS upper_price,
       CASE WHEN miss < misses[k] THEN 'below' WHEN miss > misses[-k] THEN 'above' WHEN k > 0 THEN 'inside' END
           AS outcome
FROM (SELECT *, nullif((n_errors + 1) // 40, 0) AS k FROM gathered)
"""

BAND_COVERAGE = f"""
WITH counted AS (
    SELECT symbol, count(outcome) AS n_banded, count(*) FILTER (outcome = 'below') AS n_below,
           count(*) FILTER (outcome = 'above') AS n_above, avg(promised_pct) / 100 AS promised,
           avg((outcome = 'inside')::INT) AS held, avg(upper_price - lower_price) AS mean_width
    FROM ({ROLLING_BANDS})
    GROUP BY symbol
)
SELECT symbol, n_banded, n_below, n_above, 100 * promised AS promised_pct, 100 * held AS coverage_pct, mean_width,
       2 * n_banded * (if(held = 0, 0, held * ln(held / promised))
                       + if(held = 1, 0, (1 - held) * ln((1 - held) / (1 - promised)))) AS likelihood_ratio,
       CASE WHEN n_banded = 0 THEN 'untested' WHEN likelihood_ratio <= 3.841 THEN 'holds'
            WHEN held < promised THEN 'too_narrow' ELSE 'too_wide' END AS verdict
FROM counted
"""

ERROR_HISTOGRAM = histogram_sql(
    f"SELECT symbol, price_error AS x FROM ({GRADED_PREDICTIONS})", "n_errors"
)

RECENT_PREDICTIONS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY target_date DESC)::INT AS recency,
       target_date, predicted_direction, actual_direction, hit
FROM ({GRADED_PREDICTIONS})
QUALIFY recency <= 5
"""

MONTHLY_ACCURACY = f"""
WITH graded AS (
    SELECT *, date_trunc('month', target_date)::DATE AS month_start FROM ({GRADED_PREDICTIONS})
), months AS (
    SELECT month_start, count(*) AS n_total, count(DISTINCT symbol) AS n_symbols,
           100 * avg(hit::INT) AS direction_accuracy, 100 * avg(abs(price_error / nullif(actual_price, 0))) AS mape
    FROM graded
    GROUP BY ALL
), grades AS (
    SELECT month_start, {GRADE} AS grade
    FROM (SELECT month_start, symbol, count(*) AS n_total, sum(hit::INT) AS n_hits FROM graded GROUP BY ALL)
)
SELECT months.*, count(*) FILTER (grade = 'EXCELLENT') AS n_excellent, count(*) FILTER (grade = 'GOOD') AS n_good,
       count(*) FILTER (grade = 'FAIR') AS n_fair, count(*) FILTER (grade = 'BELOW_BASELINE') AS n_below_baseline
FROM months JOIN grades USING (month_start)
GROUP BY ALL
"""


def _json_member_sql(json_object: str, key: str) -> str:
    """Build SQL for the last value of ``key`` in a JSON object. DuckDB's built-in lookup returns the first."""
    return f"json_extract({json_object}, '$.*')[-list_position(list_reverse(json_keys({json_object})), '{key}')]"


ACCEPTED_RESPONSES = rf"""
WITH bodies AS (
    SELECT DISTINCT response_id, served_at, if(json_valid(body), body, NULL)::JSON AS body
    FROM forecast_responses
    WHERE status_code = 200
), members AS (
    SELECT response_id, served_at, {_json_member_sql("body", "symbol")} AS symbol, {_json_member_sql("body", "current_price")} AS price,
           {_json_member_sql("body", "predicted_prices")} AS prices, {_json_member_sql("body", "prediction_dates")} AS dates,
           {_json_member_sql("body", "confidence_interval")} AS band,
           {_json_member_sql("band", "lower")} AS lows, {_json_member_sql("band", "upper")} AS highs
    FROM bodies
)
SELECT response_id, served_at, symbol ->> '$' AS symbol, try_cast(price AS DOUBLE) AS current_price,
       try_cast(prices AS DOUBLE[]) AS prices, try_cast(dates ->> '$[*]' AS DATE[]) AS dates,
       try_cast(lows AS DOUBLE[]) AS lows, try_cast(highs AS DOUBLE[]) AS highs
FROM members m
WHERE json_type(m.symbol) = 'VARCHAR'
  AND [json_type(list) FOR list IN [m.prices, m.dates, m.lows, m.highs]] = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
  AND [x FOR x IN [m.price] || (m.prices -> '$[*]') || (m.lows -> '$[*]') || (m.highs -> '$[*]')
       IF (json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(x AS DOUBLE))) IS NOT TRUE] = []
  AND [x FOR x IN (m.dates ->> '$[*]')
       IF (regexp_full_match(x, '\d{{4}}-\d\d-\d\d') AND try_cast(x AS DATE) >= DATE '0001-01-01') IS NOT TRUE] = []
"""

SERVED_STEPS = f"""
SELECT response_id, step::INT AS step, symbol, current_price, dates[step] AS forecast_date,
       prices[step] AS predicted_price, lows[step] AS lower_price, highs[step] AS upper_price,
       100 * (predicted_price - current_price) / nullif(current_price, 0) AS change_pct
FROM (
    SELECT *, unnest(range(1, least(len(prices), len(dates), len(lows), len(highs)) + 1)) AS step
    FROM ({ACCEPTED_RESPONSES})
)
"""

RESPONSE_TRENDS = f"""
SELECT response_id, served_at, symbol, len(prices)::INT AS days_ahead, current_price, prices[-1] AS final_price,
       100 * (final_price - current_price) / nullif(current_price, 0) AS change_pct,
       ['DOWN', 'FLAT', 'UP'][sign(final_price - current_price)::INT + 2] AS trend
FROM ({ACCEPTED_RESPONSES})
WHERE len(prices) > 0
"""

SERVED_ACCURACY = f"""
SELECT served.symbol, step, count(*) AS n_forecasts, count(close_price) AS n_settled,
       avg(abs(predicted_price - close_price)) AS mae,
       100 * avg(abs((predicted_price - close_price) / nullif(close_price, 0))) AS mape,
       100 * avg(((predicted_price > current_price) = (close_price > current_price))::INT) AS direction_accuracy,
       100 * avg((close_price BETWEEN lower_price AND upper_price)::INT) AS band_coverage
FROM ({SERVED_STEPS}) served
LEFT JOIN ({CURRENT_BARS}) bars ON bars.symbol = served.symbol AND bars.trade_date = served.forecast_date
GROUP BY ALL
"""

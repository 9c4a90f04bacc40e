"""DuckDB reference queries for the preparation jobs."""

from closecast.constants import BAR_FIELDS, FEATURES, SCALED_FEATURES
from closecast.plans.ingest_sql import PRICE_HISTORY, features_sql, forward_fill_sql


def _null_count_sql(table: str) -> str:
    return " + ".join(f"({table}.{field} IS NULL)::INT" for field in BAR_FIELDS)


def _scaled_features_sql(fit_condition: str) -> str:
    """Build a query that min-max scales the split features, with bounds fitted on rows matching ``fit_condition``."""
    fit_window = f"FILTER ({fit_condition}) OVER (PARTITION BY symbol)"
    columns = ", ".join(
        f"({name} - min({name}) {fit_window})"
        f" / coalesce(nullif(max({name}) {fit_window} - min({name}) {fit_window}, 0), 1) AS {scaled_name}"
        for name, scaled_name in zip(FEATURES, SCALED_FEATURES)
    )
    return f"SELECT symbol, trade_date, split_name, {columns} FROM ({SPLIT_FEATURES}) QUALIFY count(*) {fit_window} > 0"


FILLED_BARS = f"""
SELECT mended.*, {_null_count_sql("raw")} - ({_null_count_sql("mended")}) AS n_filled, {_null_count_sql("mended")} AS n_missing
FROM ({forward_fill_sql(PRICE_HISTORY)}) mended JOIN ({PRICE_HISTORY}) raw USING (symbol, trade_date)
"""

TRAINING_FEATURES = features_sql(forward_fill_sql(PRICE_HISTORY))

FEATURE_VALUES = f"""
SELECT symbol, trade_date, unnest(range(1, 11)) AS feature_no, unnest({list(FEATURES)}) AS feature_name,
       unnest([{", ".join(FEATURES)}]) AS value
FROM ({TRAINING_FEATURES})
"""

SCALER_BOUNDS = f"""
SELECT symbol, feature_no::INT AS feature_no, feature_name,
       min(value) AS min_value, max(value) AS max_value, count(*) AS n_rows
FROM ({FEATURE_VALUES})
GROUP BY ALL
"""

SPLIT_FEATURES = f"""
SELECT *, CASE WHEN row_no <= floor(n * 0.7::DOUBLE) THEN 'train'
               WHEN row_no <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val'
               ELSE 'test' END AS split_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS row_no,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM ({TRAINING_FEATURES})
)
"""

TRAIN_SCALED_FEATURES = _scaled_features_sql("split_name = 'train'")

FIRST_SCALED_ROWS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS row_no,
       * EXCLUDE (symbol, split_name)
FROM ({_scaled_features_sql("true")})
QUALIFY row_no <= 5
"""

SPLIT_SUMMARY = f"""
SELECT symbol, split_name, n_bars, count(trade_date) AS n_rows, greatest(count(trade_date) - 60, 0) AS n_windows,
       min(trade_date) AS first_date, max(trade_date) AS last_date, avg(close_scaled) AS mean_close_scaled
FROM (
    SELECT symbol, unnest(['train', 'val', 'test']) AS split_name, count(*) AS n_bars
    FROM ({PRICE_HISTORY})
    GROUP BY symbol
)
LEFT JOIN ({_scaled_features_sql("true")}) USING (symbol, split_name)
GROUP BY ALL
"""

WINDOW_CHECKSUMS = f"""
SELECT symbol, trade_date AS target_date, split_name, dates[1] AS window_start, dates[60] AS window_end,
       close_scaled AS y, list_dot_product(row_sums, range(1, 61)::DOUBLE[]) AS x_checksum
FROM (
    SELECT *, list(trade_date) OVER earlier AS dates,
           list({" + ".join(f"{weight} * {name}" for weight, name in enumerate(SCALED_FEATURES, 1))}) OVER earlier AS row_sums
    FROM ({_scaled_features_sql("true")})
    WINDOW earlier AS (PARTITION BY symbol, split_name ORDER BY trade_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
WHERE len(dates) = 60
"""

"""DuckDB SQL reference queries for the serving jobs that do not run model inference."""

from closecast.constants import FEATURES, SCALED_FEATURES
from closecast.plans.ingest_sql import CURRENT_BARS, features_sql

USABLE_SCALERS = """
SELECT * FROM scalers
WHERE len(feature_min) = 10 AND len(feature_max) = 10
  AND len([bound FOR bound IN feature_min || feature_max IF isfinite(bound)]) = 20
"""

USABLE_MODELS = """
SELECT * FROM (SELECT *, units_1::HUGEINT AS p, units_2::HUGEINT AS q FROM symbol_models)
WHERE p > 0 AND q > 0 AND len(weights) = 4 * p * (p + 11) + 4 * q * (p + q + 1) + q + 1
  AND len([weight FOR weight IN weights IF isfinite(weight)]) = len(weights)
"""

KNOWN_SYMBOLS = "SELECT symbol FROM daily_bars UNION SELECT symbol FROM symbol_models UNION SELECT symbol FROM scalers"


def _trailing_bars_sql(days: int) -> str:
    return f"SELECT * FROM ({CURRENT_BARS}) WHERE trade_date BETWEEN DATE '2024-12-31' - {days} AND DATE '2024-12-31'"


def _trailing_scaled_sql(days: int) -> str:
    columns = ", ".join(
        f"({name} - feature_min[{i}]) / coalesce(nullif(feature_max[{i}] - feature_min[{i}], 0), 1) AS {scaled_name}"
        for i, (name, scaled_name) in enumerate(zip(FEATURES, SCALED_FEATURES), 1)
    )
    return f"""
    SELECT symbol, trade_date, {columns} FROM ({features_sql(_trailing_bars_sql(days))}) JOIN ({USABLE_SCALERS}) USING (symbol)
    """


MODEL_CATALOG = f"""
SELECT symbol, weights IS NOT NULL AS model_loaded, if(model_loaded, 'healthy', 'unhealthy') AS status,
       if(model_loaded, 60, NULL) AS sequence_length, if(model_loaded, 5, NULL) AS n_layers,
       len(weights) AS total_params, if(isfinite(metrics.mae), metrics.mae, NULL) AS mae,
       if(isfinite(metrics.rmse), metrics.rmse, NULL) AS rmse, if(isfinite(metrics.mape), metrics.mape, NULL) AS mape
FROM ({KNOWN_SYMBOLS})
LEFT JOIN (SELECT * FROM ({USABLE_MODELS}) JOIN ({USABLE_SCALERS}) USING (symbol)) USING (symbol)
"""

LAST_YEAR_SCALED = _trailing_scaled_sql(365)

SCALER_DRIFT = f"""
SELECT symbol, feature_name, count(*) AS n_rows,
       count(*) FILTER (x < -1e-9) AS n_below, count(*) FILTER (x > 1 + 1e-9) AS n_above,
       100 * (n_below + n_above) / n_rows AS outside_pct, min(x) AS min_scaled, max(x) AS max_scaled,
       min(trade_date) FILTER (x < -1e-9 OR x > 1 + 1e-9) AS first_outside
FROM (
    SELECT symbol, trade_date, unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(SCALED_FEATURES)}]) AS x
    FROM ({LAST_YEAR_SCALED})
)
GROUP BY symbol, feature_name
"""

LATEST_WINDOWS = f"""
SELECT symbol, (61 - row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC))::INT AS row_no,
       * EXCLUDE (symbol)
FROM ({_trailing_scaled_sql(150)})
QUALIFY row_no >= 1 AND count(*) OVER (PARTITION BY symbol) >= 60
"""

FORECAST_READINESS = f"""
SELECT symbol, coalesce(bars.n, 0) AS n_bars, coalesce(derived.n, 0) AS n_feature_rows,
       symbol IN (SELECT symbol FROM ({USABLE_MODELS})) AS has_model,
       symbol IN (SELECT symbol FROM ({USABLE_SCALERS})) AS has_scaler,
       CASE WHEN symbol NOT IN (SELECT symbol FROM ({USABLE_MODELS}) JOIN ({USABLE_SCALERS}) USING (symbol))
                THEN 'no_model'
            WHEN n_bars = 0 THEN 'no_data'
            WHEN n_feature_rows < 60 THEN 'short_history'
            ELSE 'ok' END AS status
FROM ({KNOWN_SYMBOLS})
LEFT JOIN (SELECT symbol, count(*) AS n FROM ({_trailing_bars_sql(150)}) GROUP BY symbol) bars USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS n FROM ({features_sql(_trailing_bars_sql(150))}) GROUP BY symbol) derived USING (symbol)
"""

VALIDATED_REQUESTS = """
SELECT DISTINCT request_id, symbol, requested_at, coalesce(asked, 1) AS days_ahead, asked IS NULL AS defaulted,
       CASE WHEN asked < 1 OR asked > 30 THEN 'bad_horizon'
            WHEN symbol IN (SELECT symbol FROM daily_bars) THEN 'accepted'
            ELSE 'unknown_symbol' END AS status
FROM (SELECT request_id, symbol, requested_at, days_ahead AS asked FROM forecast_requests)
"""

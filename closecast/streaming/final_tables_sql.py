"""DuckDB reference queries for the final state of the streaming tables that have no equivalent batch job."""

from closecast.plans.ingest_sql import CURRENT_BARS, features_sql, forward_fill_sql
from closecast.plans.monitoring_sql import PROBES
from closecast.plans.track_record_sql import GRADE, GRADED_PREDICTIONS

BARS_WITH_FIRST_FETCH = f"""
SELECT * FROM ({CURRENT_BARS})
JOIN (SELECT symbol, trade_date, min(fetched_at) AS first_fetched_at FROM daily_bars GROUP BY ALL)
USING (symbol, trade_date)
"""

OPEN_ENDED_FEATURES = features_sql(
    forward_fill_sql(
        f"SELECT * FROM ({CURRENT_BARS}) WHERE trade_date >= DATE '2015-01-01'"
    )
)

DIRECTION_SCORES = f"""
SELECT * EXCLUDE (n_hits), 100 * n_hits / n_total AS direction_accuracy, {GRADE} AS grade
FROM (
    SELECT symbol, count(*) AS n_total, count(*) FILTER (hit) AS n_hits,
           count(*) FILTER (hit AND predicted_direction = 'DOWN') AS tn,
           count(*) FILTER (NOT hit AND predicted_direction = 'UP') AS fp,
           count(*) FILTER (NOT hit AND predicted_direction = 'DOWN') AS fn,
           count(*) FILTER (hit AND predicted_direction = 'UP') AS tp
    FROM ({GRADED_PREDICTIONS})
    GROUP BY symbol
)
"""

HOURLY_HEALTH = f"""
SELECT service, kind, date_trunc('hour', sampled_at) AS hour_start, count(*) AS n_readings,
       count(*) FILTER (ok) AS n_ok, 100 * avg(ok::INT) AS ok_pct, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM ({PROBES})
GROUP BY ALL
"""

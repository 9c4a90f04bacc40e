"""DuckDB reference queries for the run history jobs."""

TRAINING_CURVES = """
SELECT *, min(val_loss) OVER (run ROWS UNBOUNDED PRECEDING) AS best_val_loss,
       val_loss IS NOT NULL
           AND coalesce(val_loss < min(val_loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
           AS is_checkpoint
FROM (
    SELECT DISTINCT run_id, epoch, symbol,
           if(isfinite(loss), loss, NULL) AS loss, if(isfinite(mae), mae, NULL) AS mae,
           if(isfinite(val_loss), val_loss, NULL) AS val_loss, if(isfinite(val_mae), val_mae, NULL) AS val_mae
    FROM epoch_log
)
WINDOW run AS (PARTITION BY run_id, symbol ORDER BY epoch)
"""

NUMBERED_EPOCHS = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, symbol ORDER BY epoch) AS n FROM ({TRAINING_CURVES})
"""

EARLY_STOPS = f"""
WITH patience AS (
    SELECT *, n >= 15 AND NOT bool_or(is_checkpoint) OVER (PARTITION BY run_id, symbol ORDER BY epoch ROWS 14 PRECEDING)
              AS exhausted
    FROM ({NUMBERED_EPOCHS})
), stops AS (
    SELECT run_id, symbol, count(*) AS n_logged, bool_or(exhausted) AS stopped_early,
           coalesce(min(epoch) FILTER (exhausted), max(epoch)) AS stop_epoch
    FROM patience
    GROUP BY ALL
)
SELECT stops.*, max(epoch) FILTER (is_checkpoint AND epoch <= stop_epoch) AS best_epoch,
       arg_max(val_loss, epoch) FILTER (is_checkpoint AND epoch <= stop_epoch) AS best_val_loss,
       count(*) FILTER (epoch > stop_epoch) AS n_skipped
FROM stops JOIN patience USING (run_id, symbol)
GROUP BY ALL
"""

RATE_SCHEDULE = f"""
WITH RECURSIVE epochs AS MATERIALIZED ({NUMBERED_EPOCHS}), walk AS (
    SELECT run_id, symbol, 0::BIGINT AS n, NULL::INT AS epoch, NULL::DOUBLE AS learning_rate,
           0.001::DOUBLE AS next_rate, 'inf'::DOUBLE AS best, 0 AS wait
    FROM epochs
    WHERE epochs.n = 1
    UNION ALL
    SELECT run_id, symbol, n, epoch, rate, if(NOT gains AND wait = 4, greatest(rate / 2, 0.00001), rate),
           if(gains, val_loss, best), if(gains, 0, (wait + 1) % 5)
    FROM (
        SELECT epochs.*, next_rate AS rate, best, wait, coalesce(val_loss < best - 0.0001, false) AS gains
        FROM walk JOIN epochs ON (epochs.run_id, epochs.symbol, epochs.n) = (walk.run_id, walk.symbol, walk.n + 1)
    )
)
SELECT run_id, epoch, symbol, learning_rate, next_rate, next_rate < learning_rate AS reduced FROM walk WHERE n > 0
"""

"""DuckDB reference queries for the monitoring jobs."""

READINGS = """
SELECT DISTINCT service, sampled_at, kind, status_code, error_text, coalesce(status_code = 200, false) AS ok,
       CASE WHEN status_code IS NULL THEN 0 WHEN isfinite(response_time_ms) THEN response_time_ms END AS ms,
       if(isfinite(cpu_percent), cpu_percent, NULL) AS cpu,
       if(isfinite(memory_percent), memory_percent, NULL) AS memory,
       if(isfinite(disk_percent), disk_percent, NULL) AS disk
FROM probe_readings
"""

PROBES = f"SELECT * FROM ({READINGS}) WHERE kind IN ('health', 'prediction')"

ASSEMBLED_SAMPLES = f"""
WITH readings AS ({READINGS})
SELECT service, sampled_at, if(health.ok, 'up', 'down') AS health_status, health.ms AS health_response_time_ms,
       if(prediction.ok, 'success', 'error') AS prediction_status, prediction.ms AS prediction_response_time_ms,
       host.cpu AS cpu_percent, host.memory AS memory_percent, host.disk AS disk_percent
FROM readings health JOIN readings prediction USING (service, sampled_at) JOIN readings host USING (service, sampled_at)
WHERE health.kind = 'health' AND prediction.kind = 'prediction' AND host.kind = 'system'
"""

CLASSIFIED_LINES = r"""
WITH kinds AS (
    SELECT *, CASE WHEN line_text = '' THEN 'blank'
                   WHEN split_part(line_text, ',', 1) = 'timestamp' THEN 'header'
                   WHEN regexp_full_match(line_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                                     || '(,[^,]*,(-?\d+(\.\d+)?)?){2}(,(-?\d+(\.\d+)?)?){3}')
                        AND try_cast(line_text[:10] AS DATE) >= DATE '0001-01-01' THEN 'sample'
                   ELSE 'rejected' END AS line_kind,
           if(line_kind = 'sample', [nullif(cell, '') FOR cell IN string_split(line_text, ',')], NULL) AS cells
    FROM probe_log
)
SELECT log_id, line_no, service, line_kind, cells[1]::TIMESTAMP AS sampled_at,
       cells[2] AS health_status, cells[3]::DOUBLE AS health_response_time_ms,
       cells[4] AS prediction_status, cells[5]::DOUBLE AS prediction_response_time_ms,
       cells[6]::DOUBLE AS cpu_percent, cells[7]::DOUBLE AS memory_percent, cells[8]::DOUBLE AS disk_percent
FROM kinds
"""

LOGGED_SAMPLES = f"SELECT * EXCLUDE (log_id, line_no, line_kind) FROM ({CLASSIFIED_LINES}) WHERE line_kind = 'sample'"

_AVAILABILITY_AGGREGATES = """
100 * count(*) FILTER (health_status = 'up') / count(*) AS uptime_pct,
100 * count(*) FILTER (prediction_status = 'success') / count(*) AS success_pct
"""

SERVICE_SUMMARY = f"""
SELECT service, count(*) AS n_samples, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       avg(health_response_time_ms) AS health_mean_ms, min(health_response_time_ms) AS health_min_ms,
       max(health_response_time_ms) AS health_max_ms, avg(prediction_response_time_ms) AS prediction_mean_ms,
       min(prediction_response_time_ms) AS prediction_min_ms, max(prediction_response_time_ms) AS prediction_max_ms,
       avg(cpu_percent) AS cpu_mean, max(cpu_percent) AS cpu_max,
       avg(memory_percent) AS memory_mean, max(memory_percent) AS memory_max, {_AVAILABILITY_AGGREGATES}
FROM ({LOGGED_SAMPLES})
GROUP BY service
"""

DAILY_SERVICE_METRICS = f"""
SELECT service, sampled_at::DATE AS report_date, count(*) AS n_samples, {_AVAILABILITY_AGGREGATES},
       avg(health_response_time_ms) AS health_mean_ms, avg(prediction_response_time_ms) AS prediction_mean_ms,
       max(cpu_percent) AS cpu_max, max(memory_percent) AS memory_max, max(disk_percent) AS disk_max
FROM (({LOGGED_SAMPLES}) UNION ALL ({ASSEMBLED_SAMPLES}))
GROUP BY ALL
"""

PROBE_OUTCOMES = f"""
WITH probes AS (
    SELECT * REPLACE (coalesce(status_code, 0) AS status_code) FROM ({PROBES})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY service, kind) AS n_endpoint,
           count(error_text) OVER (PARTITION BY service, kind, status_code, error_text) AS n_alike
    FROM probes
)
SELECT service, kind, status_code, if(kind = 'health', if(ok, 'up', 'down'), if(ok, 'success', 'error')) AS status,
       count(*) AS n_readings, 100 * count(*) / max(n_endpoint) AS share_pct,
       min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       first(error_text ORDER BY n_alike DESC, error_text) AS top_error
FROM counted
GROUP BY ALL
"""

SUCCESSFUL_LATENCY = f"""
SELECT service, kind, count(*) AS n_readings, count(x) AS n_timed, avg(x) AS mean_ms, min(x) AS min_ms,
       quantile_cont(x, 0.5) AS p50_ms, quantile_cont(x, 0.95) AS p95_ms, quantile_cont(x, 0.99) AS p99_ms,
       max(x) AS max_ms
FROM (SELECT *, if(ok, ms, NULL) AS x FROM ({PROBES}))
GROUP BY ALL
"""

OUTAGES = f"""
SELECT service, kind, min(sampled_at) AS started_at, max(sampled_at) AS last_failed_at, recovered_at,
       count(*) AS n_failed, count(*) - count(status_code) AS n_raised,
       date_diff('microsecond', started_at, recovered_at) / 1e6 AS duration_seconds
FROM (
    SELECT *, min(sampled_at) FILTER (ok) OVER (PARTITION BY service, kind ORDER BY sampled_at DESC) AS recovered_at
    FROM ({PROBES})
)
WHERE NOT ok
GROUP BY service, kind, recovered_at
"""

LATENCY_BY_LOAD = f"""
SELECT service, least(floor(cpu_percent)::INT // 10 * 10, 90) AS cpu_band, count(*) AS n_samples,
       100 * avg((prediction_status = 'success')::INT) AS success_pct,
       avg(prediction_response_time_ms) FILTER (prediction_status = 'success') AS prediction_mean_ms,
       max(prediction_response_time_ms) FILTER (prediction_status = 'success') AS prediction_max_ms,
       avg(memory_percent) AS memory_mean
FROM ({ASSEMBLED_SAMPLES})
WHERE cpu_percent BETWEEN 0 AND 100
GROUP BY ALL
"""

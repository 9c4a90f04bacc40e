"""Operators on raw monitoring readings. Each sample consists of a health probe, a prediction probe and a host reading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.dates import period_start, seconds_between
from closecast.functions.numeric import finite_or_null, percent
from closecast.operators.ordering import exact_distribution, approx_percentiles

HEALTH, PREDICTION, SYSTEM = KINDS = ("health", "prediction", "system")
SAMPLE_KEY = ("service", "sampled_at")
READING_KEY = (*SAMPLE_KEY, "kind")
ENDPOINT_KEY = ("service", "kind")
HOST_FIELDS = ("cpu_percent", "memory_percent", "disk_percent")

# Log labels for each probe kind, as (status 200, any other outcome).
STATUS_LABELS = {HEALTH: ("up", "down"), PREDICTION: ("success", "error")}

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Failure runs are first detected within periods of this length, to spread one service's readings across many tasks.
OUTAGE_PERIOD_MINUTES = 10


def probe_succeeded() -> Column:
    """Check whether a probe returned status 200. A probe that raised an exception has no code and counts as failed."""
    return F.col("status_code").eqNullSafe(200)


def logged_latency() -> Column:
    """Return the response time to log: 0 for a probe that raised an exception, regardless of the measured time."""
    return F.when(F.col("status_code").isNull(), 0.0).otherwise(
        finite_or_null("response_time_ms")
    )


def _successful_latency() -> Column:
    return F.when(probe_succeeded(), finite_or_null("response_time_ms"))


def _status_label(kind: str, is_ok: Column) -> Column:
    success_label, failure_label = STATUS_LABELS[kind]
    return F.when(is_ok, success_label).otherwise(failure_label)


def endpoint_probes(readings: DataFrame) -> DataFrame:
    """Return the deduplicated health and prediction readings, including those from incomplete samples."""
    return readings.filter(F.col("kind").isin(HEALTH, PREDICTION)).dropDuplicates(
        list(READING_KEY)
    )


def assemble_samples(readings: DataFrame) -> DataFrame:
    """Pivot readings to the log schema, one row per service and time. ``complete`` flags rows with all three kinds."""

    def value_for_kind(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    def endpoint_columns(kind: str) -> list[Column]:
        status = _status_label(kind, value_for_kind(kind, probe_succeeded()))
        return [
            status.alias(f"{kind}_status"),
            value_for_kind(kind, logged_latency()).alias(f"{kind}_response_time_ms"),
        ]

    return (
        readings.filter(F.col("kind").isin(*KINDS))
        .groupBy(*SAMPLE_KEY)
        .agg(
            *endpoint_columns(HEALTH),
            *endpoint_columns(PREDICTION),
            *(
                value_for_kind(SYSTEM, finite_or_null(name)).alias(name)
                for name in HOST_FIELDS
            ),
            F.least(*(F.bool_or(F.col("kind") == kind) for kind in KINDS)).alias(
                "complete"
            ),
        )
    )


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Return the assembled samples that are complete and can be logged."""
    return samples.filter("complete").drop("complete")


def get_unmatched_readings(readings: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the deduplicated readings that belong to incomplete samples."""
    incomplete_keys = samples.filter(~F.col("complete")).select(*SAMPLE_KEY)
    return readings.dropDuplicates(list(READING_KEY)).join(
        incomplete_keys, list(SAMPLE_KEY), "left_semi"
    )


def outcomes_by_code(readings: DataFrame) -> DataFrame:
    """Compute the count, share, time range and most frequent error per endpoint and status code.

    Probes that raised an exception are reported under code 0.
    """
    probes = endpoint_probes(readings).fillna(0, ["status_code"])
    per_error = probes.groupBy(*ENDPOINT_KEY, "status_code", "error_text").agg(
        F.count("*").alias("n"),
        F.min("sampled_at").alias("first_at"),
        F.max("sampled_at").alias("last_at"),
    )
    most_frequent_first = F.when(
        F.col("error_text").isNotNull(), F.struct(-F.col("n"), "error_text")
    )
    per_code = per_error.groupBy(*ENDPOINT_KEY, "status_code").agg(
        F.sum("n").alias("n_readings"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min(most_frequent_first)["error_text"].alias("top_error"),
    )
    status = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _status_label(kind, probe_succeeded()))
            for kind in STATUS_LABELS
        )
    )
    share = percent(
        "n_readings", F.sum("n_readings").over(Window.partitionBy(*ENDPOINT_KEY))
    )
    return per_code.select(
        *ENDPOINT_KEY,
        "status_code",
        status.alias("status"),
        "n_readings",
        share.alias("share_pct"),
        "first_at",
        "last_at",
        "top_error",
    )


def success_latency_stats(readings: DataFrame) -> DataFrame:
    """Compute exact latency statistics of successful probes per endpoint."""
    stats = exact_distribution(
        endpoint_probes(readings),
        ENDPOINT_KEY,
        _successful_latency(),
        LATENCY_PERCENTILES,
    )
    renames = {
        "n_rows": "n_readings",
        "n_values": "n_timed",
        "mean": "mean_ms",
        "min": "min_ms",
        "max": "max_ms",
    }
    return stats.withColumnsRenamed(renames).select(
        *ENDPOINT_KEY,
        "n_readings",
        "n_timed",
        "mean_ms",
        "min_ms",
        *LATENCY_PERCENTILES,
        "max_ms",
    )


def daily_latency_sketch(readings: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles of successful probes per day and endpoint kind, across all services."""
    latency = _successful_latency()
    return (
        endpoint_probes(readings.filter(latency.isNotNull()))
        .groupBy(F.col("sampled_at").cast("date").alias("report_date"), "kind")
        .agg(
            F.count("*").alias("n_timed"),
            F.min(latency).alias("min_ms"),
            *approx_percentiles(latency, LATENCY_PERCENTILES),
            F.max(latency).alias("max_ms"),
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each endpoint's runs of consecutive failed probes, with the time of the success that ended each run.

    Runs are first detected within short periods. Only a period's first and last run can cross its boundaries, so at
    most two rows per period are sent to the endpoint's task to be merged.
    """
    failed_at = F.when(~probe_succeeded(), F.col("sampled_at"))
    single_probe_runs = endpoint_probes(readings).select(
        *ENDPOINT_KEY,
        period_start("sampled_at", OUTAGE_PERIOD_MINUTES).alias("period"),
        failed_at.alias("started_at"),
        failed_at.alias("last_failed_at"),
        F.when(probe_succeeded(), F.col("sampled_at")).alias("recovered_at"),
        (~probe_succeeded()).cast("bigint").alias("n_failed"),
        F.col("status_code").isNull().cast("bigint").alias("n_raised"),
    )
    is_interior = (F.col("run_no") > 0) & F.col("recovered_at").isNotNull()
    has_failure = F.col("n_failed") > 0
    period_runs = (
        _merge_runs(single_probe_runs)
        .filter(has_failure | ~is_interior)
        .withColumn("period", F.when(is_interior, F.col("period")))
    )
    outages = _merge_runs(period_runs).filter(has_failure).drop("period", "run_no")
    return outages.withColumn(
        "duration_seconds", seconds_between(F.col("started_at"), F.col("recovered_at"))
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Within each endpoint and period, merge consecutive runs up to and including the next one that recovered."""
    period_window = Window.partitionBy(*ENDPOINT_KEY, "period").orderBy(
        F.coalesce("started_at", "recovered_at")
    )
    earlier_recoveries = F.count("recovered_at").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("run_no", earlier_recoveries)
        .groupBy(*ENDPOINT_KEY, "period", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.max("recovered_at").alias("recovered_at"),
            F.sum("n_failed").alias("n_failed"),
            F.sum("n_raised").alias("n_raised"),
        )
    )

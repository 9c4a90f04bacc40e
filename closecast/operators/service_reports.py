"""Latency, resource usage and availability metrics per service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.dates import period_start
from closecast.functions.metrics import percent_matching
from closecast.functions.numeric import percent
from closecast.operators.probes import (
    ENDPOINT_KEY,
    HEALTH,
    PREDICTION,
    STATUS_LABELS,
    logged_latency,
    probe_succeeded,
)

CPU_BAND_WIDTH = 10

# Reports store counts, sums and maxima so they can be updated incrementally. Means and percentages are derived.
DAY_KEY = ("service", "report_date")
DAILY_TOTALS_SCHEMA = (
    "service string, report_date date, n_samples bigint, n_up bigint, n_success bigint, "
    "n_health bigint, health_sum_ms double, n_prediction bigint, prediction_sum_ms double, "
    "cpu_max double, memory_max double, disk_max double"
)
HOUR_KEY = (*ENDPOINT_KEY, "hour_start")
HOURLY_TOTALS_SCHEMA = (
    "service string, kind string, hour_start timestamp_ntz, "
    "n_readings bigint, n_ok bigint, n_timed bigint, sum_ms double, latency_max double"
)


def _has_ok_status(kind: str) -> Column:
    return F.col(f"{kind}_status") == STATUS_LABELS[kind][0]


def service_summary(samples: DataFrame) -> DataFrame:
    """Summarise batch or streaming samples per service.

    Failed probes are included with their zero values, and averages are not time-weighted.
    """
    latency_aggs = (
        agg_func(f"{kind}_response_time_ms").alias(f"{kind}_{name}_ms")
        for kind in (HEALTH, PREDICTION)
        for name, agg_func in (("mean", F.avg), ("min", F.min), ("max", F.max))
    )
    resource_aggs = (
        agg_func(f"{resource}_percent").alias(f"{resource}_{name}")
        for resource in ("cpu", "memory")
        for name, agg_func in (("mean", F.avg), ("max", F.max))
    )
    return samples.groupBy("service").agg(
        F.count("*").alias("n_samples"),
        F.min("sampled_at").alias("first_at"),
        F.max("sampled_at").alias("last_at"),
        *latency_aggs,
        *resource_aggs,
        percent_matching(_has_ok_status(HEALTH)).alias("uptime_pct"),
        percent_matching(_has_ok_status(PREDICTION)).alias("success_pct"),
    )


def load_profile(samples: DataFrame) -> DataFrame:
    """Compute the success rate and the latency of successful predictions per service and CPU load bucket."""
    cpu_band = F.least(
        F.floor(F.col("cpu_percent") / CPU_BAND_WIDTH) * CPU_BAND_WIDTH,
        F.lit(100 - CPU_BAND_WIDTH),
    )
    latency = F.when(_has_ok_status(PREDICTION), F.col("prediction_response_time_ms"))
    return (
        samples.filter(F.col("cpu_percent").between(0, 100))
        .groupBy("service", cpu_band.cast("int").alias("cpu_band"))
        .agg(
            F.count("*").alias("n_samples"),
            percent_matching(_has_ok_status(PREDICTION)).alias("success_pct"),
            F.avg(latency).alias("prediction_mean_ms"),
            F.max(latency).alias("prediction_max_ms"),
            F.avg("memory_percent").alias("memory_mean"),
        )
    )


def daily_totals(samples: DataFrame) -> DataFrame:
    """Aggregate samples into totals per service and day."""
    return samples.groupBy(
        "service", F.col("sampled_at").cast("date").alias("report_date")
    ).agg(
        F.count("*").alias("n_samples"),
        F.count_if(_has_ok_status(HEALTH)).alias("n_up"),
        F.count_if(_has_ok_status(PREDICTION)).alias("n_success"),
        *(
            F.count(f"{kind}_response_time_ms").alias(f"n_{kind}")
            for kind in (HEALTH, PREDICTION)
        ),
        *(
            F.sum(f"{kind}_response_time_ms").alias(f"{kind}_sum_ms")
            for kind in (HEALTH, PREDICTION)
        ),
        *(
            F.max(f"{resource}_percent").alias(f"{resource}_max")
            for resource in ("cpu", "memory", "disk")
        ),
    )


def daily_metrics(totals: DataFrame) -> DataFrame:
    """Derive availability, mean latency and peak resource usage from daily totals."""
    return totals.select(
        *DAY_KEY,
        "n_samples",
        percent("n_up", "n_samples").alias("uptime_pct"),
        percent("n_success", "n_samples").alias("success_pct"),
        *(
            F.try_divide(f"{kind}_sum_ms", f"n_{kind}").alias(f"{kind}_mean_ms")
            for kind in (HEALTH, PREDICTION)
        ),
        "cpu_max",
        "memory_max",
        "disk_max",
    )


def hourly_totals(probes: DataFrame) -> DataFrame:
    """Aggregate deduplicated probes into totals per endpoint and hour."""
    return probes.groupBy(
        *ENDPOINT_KEY, period_start("sampled_at").alias("hour_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if(probe_succeeded()).alias("n_ok"),
        F.count(logged_latency()).alias("n_timed"),
        F.sum(logged_latency()).alias("sum_ms"),
        F.max(logged_latency()).alias("latency_max"),
    )


def hourly_metrics(totals: DataFrame) -> DataFrame:
    """Derive availability and latency from hourly totals."""
    return totals.select(
        *HOUR_KEY,
        "n_readings",
        "n_ok",
        percent("n_ok", "n_readings").alias("ok_pct"),
        F.try_divide("sum_ms", "n_timed").alias("mean_ms"),
        F.col("latency_max").alias("max_ms"),
    )

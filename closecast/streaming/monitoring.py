"""Streaming jobs over monitoring probe readings and log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.execution import cached, compact_partitions
from closecast.operators import probes, service_reports
from closecast.plans.upkeep import catch_up_totals
from closecast.sources import monitor_log
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored_table import AppendTable, KeyedTable
from closecast.streaming.runner import Follow, read_stream, run_stream

# Columns persisted for each reading processed so far.
_PROBE_SCHEMA = "service string, sampled_at timestamp_ntz, kind string, status_code int, response_time_ms double"
_READING_SCHEMA = (
    f"{_PROBE_SCHEMA}, cpu_percent double, memory_percent double, disk_percent double"
)


def stream_probe_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Append each sample to the CSV ``log`` exactly once, in the batch where the last of its three readings arrives."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_probe_log")
    readings_table = AppendTable(
        spark,
        f"{out_dir}/readings",
        _READING_SCHEMA,
        probes.READING_KEY,
        "sampled_at",
        rebalance=False,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.append(readings_table.unseen(batch_df), batch_id)
        affected_df = readings_table.matching(
            readings_table.changed_after(batch_id - 1), on=probes.SAMPLE_KEY
        )
        with cached(
            compact_partitions(
                probes.filter_complete_samples(probes.assemble_samples(affected_df))
            )
        ) as samples_df:
            monitor_log.append_samples(samples_df, f"{out_dir}/log", batch_id)

    readings_df = read_stream(spark, data_dir, "probe_readings", out_dir, follow)
    run_stream(
        readings_df.filter(F.col("kind").isin(*probes.KINDS)),
        process_batch,
        out_dir,
        follow,
    )
    return monitor_log.read_samples(spark, f"{out_dir}/log")


def stream_hourly_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Maintain each endpoint's hourly availability and latency in the ``hourly`` table."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_hourly_health")
    readings_table = AppendTable(
        spark,
        f"{out_dir}/readings",
        _PROBE_SCHEMA,
        probes.READING_KEY,
        "sampled_at",
        rebalance=False,
    )
    hourly_table = KeyedTable(
        spark,
        f"{out_dir}/hourly",
        service_reports.HOURLY_TOTALS_SCHEMA,
        service_reports.HOUR_KEY,
        "hour_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.append(readings_table.unseen(batch_df), batch_id)
        catch_up_totals(hourly_table, readings_table, service_reports.hourly_totals)

    readings_df = read_stream(spark, data_dir, "probe_readings", out_dir, follow)
    run_stream(
        readings_df.filter(F.col("kind").isin(probes.HEALTH, probes.PREDICTION)),
        process_batch,
        out_dir,
        follow,
    )
    return service_reports.hourly_metrics(hourly_table.read())


def stream_probe_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Maintain each service's latency, resource and availability metrics in the ``report`` table.

    The running totals are only one row per service, so they are kept in Spark's state store.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_probe_report")
    lines_df = read_stream(spark, data_dir, "probe_log", out_dir, follow)
    summary_df = service_reports.service_summary(monitor_log.parse_samples(lines_df))
    report_table = KeyedTable(
        spark, f"{out_dir}/report", summary_df.schema.toDDL(), ["service"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the batch is evaluated, so force an action even if the upsert will be skipped.
        if batch_id <= report_table.revision:
            batch_df.count()
        report_table.upsert(batch_df, batch_id)

    run_stream(summary_df, process_batch, out_dir, follow, output_mode="update")
    return report_table.read().drop("revision")

"""Monitoring jobs for the forecast services."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.execution import cached, compact_partitions, run_concurrently
from closecast.operators import probes, service_reports
from closecast.plans.upkeep import catch_up_totals
from closecast.sources import monitor_log
from closecast.sources.arrivals import consume_new_files
from closecast.sources.day_folders import DayFilter, LazyDaySet
from closecast.sources.files import save_parquet
from closecast.sources.folders import exists, resolve_output_folder
from closecast.sources.stored_table import AppendTable, KeyedTable
from closecast.sources.tables import read_table, table_path


def _read_probe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_readings")


def _read_log_lines(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    return monitor_log.read_log_lines(
        spark, log_path or table_path(data_dir, "probe_log")
    )


def _ingest_new_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    stored_samples: Callable[[DataFrame, DayFilter], DataFrame],
    store: Callable[[DataFrame], None],
) -> None:
    """Ingest new reading files and pass the completed samples to ``store``, scanning only the affected days.

    ``stored_samples(readings, days)`` must include all stored samples that the readings can belong to. Readings of
    incomplete samples are buffered in ``incomplete`` for a later run. Both writes are idempotent, so a run can safely
    be interrupted or repeated.
    """
    pending_path = f"{out_dir}/incomplete"

    def process_batch(readings: DataFrame) -> None:
        days = LazyDaySet(readings, "sampled_at")
        pending = monitor_log.read_pending_readings(spark, pending_path, days)
        assembled = probes.assemble_samples(readings.unionByName(pending))
        unstored = assembled.join(
            stored_samples(readings, days), list(probes.SAMPLE_KEY), "left_anti"
        )
        with cached(compact_partitions(unstored)) as new_samples:
            unmatched = probes.get_unmatched_readings(readings, new_samples).join(
                pending, list(probes.READING_KEY), "left_anti"
            )
            run_concurrently(
                spark,
                lambda: store(probes.filter_complete_samples(new_samples)),
                lambda: monitor_log.append_pending_readings(unmatched, pending_path),
            )

    consume_new_files(
        spark, data_dir, "probe_readings", f"{out_dir}/loaded_files", process_batch
    )


def log_probe_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble raw readings into samples, append them to the CSV ``log``, and return the full log.

    The log is partitioned by day. A rerun with the same ``out_dir`` reads only new reading files, and deduplicates
    against only the affected log partitions. Readings of incomplete samples are buffered in ``incomplete``, and each
    sample is logged by the run that receives its last reading.
    """
    out_dir = resolve_output_folder(spark, out_dir, "log_probe_samples")
    log_dir = f"{out_dir}/log"
    _ingest_new_readings(
        spark,
        data_dir,
        out_dir,
        stored_samples=lambda _, days: monitor_log.read_samples(spark, log_dir, days),
        store=lambda samples: monitor_log.append_samples(samples, log_dir),
    )
    return monitor_log.read_samples(spark, log_dir)


def read_probe_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify monitor log lines as sample, header, blank or rejected, and parse the samples into typed columns.

    The output table ``lines`` is partitioned by ``line_kind``, which separates samples from malformed lines. Only
    rejected lines keep their raw text.
    """
    out_dir = resolve_output_folder(spark, out_dir, "read_probe_log")
    lines = monitor_log.classify_lines(_read_log_lines(spark, data_dir))
    rejected_text = F.when(F.col("line_kind") == "rejected", F.col("line_text"))
    return save_parquet(
        lines.withColumn("line_text", rejected_text), f"{out_dir}/lines", "line_kind"
    ).drop("line_text")


def probe_report(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    sample_log: str | None = None,
) -> DataFrame:
    """Report each service's time range, latency, resource usage and availability. A missing log gives an empty report.

    Reads the ``probe_log`` table by default. ``log_path`` overrides it with either raw monitor log files or a ``log``
    folder written by ``log_probe_samples`` or ``stream_probe_log``. ``sample_log`` is an additional folder of that
    kind to union with the input.
    """
    if log_path and monitor_log.is_sample_log(spark, log_path):
        samples = monitor_log.read_samples(spark, log_path)
    else:
        samples = monitor_log.parse_samples(_read_log_lines(spark, data_dir, log_path))
    if sample_log:
        samples = samples.unionByName(monitor_log.read_samples(spark, sample_log))
    return service_reports.service_summary(samples)


def daily_service_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``daily`` table of availability, latency and peak resource usage.

    The log is loaded first, then the days affected by samples from the readings are upserted. A rerun with the same
    ``out_dir`` reads only new input files. The ``merged_samples`` table tracks processed log lines and readings to
    prevent double counting.
    """
    out_dir = resolve_output_folder(spark, out_dir, "daily_service_report")
    totals_schema = service_reports.DAILY_TOTALS_SCHEMA
    daily_table = KeyedTable(
        spark,
        f"{out_dir}/daily",
        totals_schema,
        service_reports.DAY_KEY,
        ordered_by="report_date",
    )
    merged_schema = f"{monitor_log.SAMPLE_SCHEMA}, log_id bigint, line_no bigint"
    line_key = ("log_id", "line_no")
    merged_table = AppendTable(
        spark,
        f"{out_dir}/merged_samples",
        merged_schema,
        [*probes.SAMPLE_KEY, *line_key],
        "sampled_at",
    )

    def merge_samples(samples: DataFrame) -> None:
        merged_table.append(samples, merged_table.revision + 1)
        catch_up_totals(daily_table, merged_table, service_reports.daily_totals)

    def merge_log_lines(lines: DataFrame) -> None:
        merge_samples(merged_table.unseen(monitor_log.parse_samples(lines, *line_key)))

    if exists(spark, table_path(data_dir, "probe_log")):
        consume_new_files(
            spark, data_dir, "probe_log", f"{out_dir}/loaded_files", merge_log_lines
        )
    # Line numbers start at 1, so 0 is a safe sentinel for samples assembled from readings.
    _ingest_new_readings(
        spark,
        data_dir,
        out_dir,
        stored_samples=lambda readings, _: merged_table.matching(
            readings, on=probes.SAMPLE_KEY
        ).filter("line_no = 0"),
        store=lambda samples: merge_samples(
            samples.withColumns(dict.fromkeys(line_key, F.lit(0)))
        ),
    )
    return service_reports.daily_metrics(daily_table.read())


def probe_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate probes by endpoint and status code, including the most frequent error."""
    return probes.outcomes_by_code(_read_probe_readings(spark, data_dir))


def successful_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per endpoint, excluding failed probes, which would skew them downward."""
    return probes.success_latency_stats(_read_probe_readings(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles across all services."""
    return probes.daily_latency_sketch(_read_probe_readings(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each endpoint's consecutive failed probes into outages, with start, end and recovery times."""
    return probes.find_outages(_read_probe_readings(spark, data_dir))


def latency_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each service's prediction latency and success rate by CPU load bucket."""
    return service_reports.load_profile(
        probes.filter_complete_samples(
            probes.assemble_samples(_read_probe_readings(spark, data_dir))
        )
    )

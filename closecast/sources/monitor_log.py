"""I/O for monitoring logs: raw CSV lines written by monitors, and the sample log maintained by this package."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import DECIMAL, TIMESTAMP, parsed_once
from closecast.sources.day_folders import (
    DAY_COLUMN,
    DayFilter,
    partition_by_day,
    list_partition_paths,
)
from closecast.sources.files import read_csv, write_csv
from closecast.sources.folders import exists
from closecast.sources.tables import SCHEMAS, empty_dataframe

SAMPLE_SCHEMA = (
    "service string, sampled_at timestamp_ntz, health_status string, health_response_time_ms double, "
    "prediction_status string, prediction_response_time_ms double, "
    "cpu_percent double, memory_percent double, disk_percent double"
)

# Fields of a raw log line, in order.
SAMPLE_FIELDS = (
    "sampled_at",
    "health_status",
    "health_response_time_ms",
    "prediction_status",
    "prediction_response_time_ms",
    "cpu_percent",
    "memory_percent",
    "disk_percent",
)

# Matches a valid sample line. Status fields are free text, and numeric fields may be empty.
_STATUS, _NUMBER = "[^,]*", f"({DECIMAL})?"
_SAMPLE_PATTERN = rf"\A{TIMESTAMP},{_STATUS},{_NUMBER},{_STATUS},{_NUMBER},{_NUMBER},{_NUMBER},{_NUMBER}\z"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log lines at ``path``, or return an empty DataFrame if it does not exist yet.

    A path ending in ``.parquet`` is read as a table of numbered lines. Any other path is read as a CSV file or a
    directory tree of CSV files, with the service name taken from each file's parent folder.
    """
    if not exists(spark, path):
        return empty_dataframe(spark, SCHEMAS["probe_log"])
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["probe_log"]).parquet(path)
    parent_folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    service = F.url_decode(F.replace(parent_folder, F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(service.alias("service"), F.col("value").alias("line_text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (blank, header, sample or rejected) and, for samples, the typed fields."""
    text = F.col("line_text")
    first_field = F.substring_index("line_text", ",", 1)
    line_kind = (
        F.when(text == "", "blank")
        .when(first_field == "timestamp", "header")
        .when(F.col("sampled_at").isNotNull(), "sample")
        .otherwise("rejected")
    )
    timestamped = lines.select(
        "*",
        parsed_once(
            sampled_at=F.when(
                text.rlike(_SAMPLE_PATTERN), first_field.try_cast("timestamp_ntz")
            )
        ),
    )
    tokenized = timestamped.withColumn(
        "cells", F.when(F.col("sampled_at").isNotNull(), F.split(text, ","))
    )
    typed_fields = (
        _cast_field(name, F.get("cells", position)).alias(name)
        for position, name in enumerate(SAMPLE_FIELDS[1:], 1)
    )
    return tokenized.select(
        *lines.columns, line_kind.alias("line_kind"), "sampled_at", *typed_fields
    )


def parse_samples(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse samples from a batch or streaming DataFrame of raw log lines, without deduplicating."""
    return (
        classify_lines(lines)
        .filter(F.col("line_kind") == "sample")
        .select("service", *SAMPLE_FIELDS, *extra_cols)
    )


def _cast_field(name: str, raw_value: Column) -> Column:
    return (
        F.nullif(raw_value, F.lit(""))
        if name.endswith("_status")
        else raw_value.try_cast("double")
    )


def append_samples(
    samples: DataFrame, log_dir: str, batch_id: int | None = None
) -> None:
    """Append samples to the day-partitioned CSV log. Empty input writes nothing, not even a header.

    If ``batch_id`` is given, overwrite that batch's own folder instead, so retries are idempotent.
    """
    if samples.isEmpty():
        return
    output_df = samples.select("service", *SAMPLE_FIELDS)
    if batch_id is None:
        write_csv(
            partition_by_day(output_df, "sampled_at"), log_dir, "append", DAY_COLUMN
        )
    else:
        write_csv(output_df, f"{log_dir}/batch-{batch_id:08d}", "overwrite")


def is_sample_log(spark: SparkSession, path: str) -> bool:
    """Return whether the first line at ``path`` is the header written by ``append_samples``."""
    if path.endswith(".parquet") or not exists(spark, path):
        return False
    return spark.read.text(path, recursiveFileLookup=True).first() == (
        ",".join(["service", *SAMPLE_FIELDS]),
    )


def read_samples(
    spark: SparkSession, log_dir: str, days: DayFilter = None
) -> DataFrame:
    """Read the log written by ``append_samples``, optionally pruned to the files that may contain ``days``."""
    paths = (
        [log_dir]
        if days is None and exists(spark, log_dir)
        else list_partition_paths(spark, log_dir, days)
    )
    return (
        read_csv(spark, paths, SAMPLE_SCHEMA)
        if paths
        else empty_dataframe(spark, SAMPLE_SCHEMA)
    )


def append_pending_readings(readings: DataFrame, folder: str) -> None:
    """Append readings from incomplete samples to the day-partitioned pending table in ``folder``."""
    partition_by_day(readings, "sampled_at").write.parquet(
        folder, mode="append", partitionBy=DAY_COLUMN
    )


def read_pending_readings(
    spark: SparkSession, folder: str, days: DayFilter = None
) -> DataFrame:
    """Read all readings ever appended to the pending table, optionally pruned to the partitions for ``days``."""
    paths = list_partition_paths(spark, folder, days)
    schema = SCHEMAS["probe_readings"]
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else empty_dataframe(spark, schema)
    )

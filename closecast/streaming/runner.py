"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

import math
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closecast.sources.folders import list_child_names, is_folder, run_stage
from closecast.sources.tables import SCHEMAS, read_table, table_path

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Follow:
    """Poll for new files every ``interval`` seconds, for ``duration`` seconds or until interrupted."""

    interval: float = 60.0
    duration: float | None = None


def read_stream(
    spark: SparkSession, data_dir: str, name: str, out_dir: str, follow: Follow | None
) -> DataFrame:
    """Read an input table as a stream. A folder is read in place; a single file is first split into ``arrivals``."""
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        path = run_stage(
            spark,
            f"{out_dir}/arrivals",
            lambda dest: _split_into_files(read_table(spark, data_dir, name), dest),
        )
    n_files = sum(
        not child.startswith(("_", ".")) for child in list_child_names(spark, path)
    )
    max_files = (
        MAX_FILES_PER_BATCH
        if follow
        else min(MAX_FILES_PER_BATCH, math.ceil(n_files / BACKLOG_BATCHES) or 1)
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def _split_into_files(df: DataFrame, folder: str) -> None:
    rows_per_file = math.ceil(df.count() / (2 * BACKLOG_BATCHES))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="overwrite"
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    follow: Follow | None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed after a failure.

    When follow mode ends, by timeout or Ctrl+C, a final pass processes all available data, including any
    interrupted batch.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint")
    if follow:
        query = writer.trigger(
            processingTime=f"{round(follow.interval * 1000)} milliseconds"
        ).start()
        try:
            _wait_for_query(query, follow.duration)
        finally:
            query.stop()
    writer.trigger(availableNow=True).start().awaitTermination()


def _wait_for_query(query: StreamingQuery, duration: float | None) -> None:
    """Block until timeout, Ctrl+C or query failure. Polls because ``awaitTermination`` turns Ctrl+C into an error."""
    deadline = math.inf if duration is None else time.monotonic() + duration
    with suppress(KeyboardInterrupt):
        while query.isActive and (remaining := deadline - time.monotonic()) > 0:
            time.sleep(min(remaining, 1))
    if error := query.exception():
        raise error

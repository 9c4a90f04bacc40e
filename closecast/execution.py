"""Spark helpers for partitioning, caching, checkpointing and running actions concurrently."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Target compressed input size per task in compute-heavy stages (roughly 300,000 bars).
_INPUT_BYTES_PER_TASK = 4 * 2**20


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from the input size: at least one per core, scaling up to ``spark.sql.shuffle.partitions``."""
    spark = rows.sparkSession
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(shuffle_partitions, input_bytes // _INPUT_BYTES_PER_TASK),
    )


def repartition_by_symbol(rows: DataFrame) -> DataFrame:
    """Repartition by symbol with an explicit partition count, for downstream windows, joins and scoring.

    Adaptive query execution (AQE) coalesces partitions by byte size, which would put hours of model computation into a few tasks.
    """
    return rows.repartition(estimate_num_partitions(rows), "symbol")


def repartition_round_robin(rows: DataFrame) -> DataFrame:
    """Repartition round-robin, for expensive per-row work where balancing the load is worth a shuffle."""
    return rows.repartition(estimate_num_partitions(rows))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Compact small partitions before caching, where AQE does not coalesce them.

    The shuffle is intentional: with ``coalesce``, each task would also run the upstream joins and aggregations of every partition it merges.
    """
    return repartition_round_robin(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but eager. Queries planned before the cache is materialized cannot see its partitioning and add a shuffle."""
    with cached(rows):
        rows.count()
        yield rows


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="closecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result is not recomputed and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

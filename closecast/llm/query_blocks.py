"""Helpers for searching a table of any size with any number of queries, broadcast one size-bounded block at a time."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import lengths_to_offsets, iter_list_slices

BLOCK_BYTES = 16 * 2**20

# Hash partitioning fills blocks unevenly, so target a size slightly below the limit.
_TARGET_FILL_RATIO = 0.9


def iter_query_blocks(
    queries: DataFrame, key_columns: Sequence[str], n_bytes: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield the queries as Arrow tables sorted by ``key_columns``, whose ``n_bytes`` total at most ``max_bytes`` each.

    A query larger than ``max_bytes`` gets its own block. Empty input yields no blocks.
    """
    sized_queries = queries.withColumn("n_bytes", n_bytes.cast("long"))
    total_bytes = sized_queries.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = -(-total_bytes // max(int(_TARGET_FILL_RATIO * max_bytes), 1))
    for partition_id in range(n_partitions):
        partition = sized_queries.filter(
            F.pmod(F.xxhash64(*key_columns), F.lit(n_partitions)) == partition_id
        ).toArrow()
        partition = partition.sort_by([(name, "ascending") for name in key_columns])
        for rows in iter_list_slices(
            lengths_to_offsets(partition["n_bytes"].to_numpy()), max_bytes
        ):
            yield partition.drop_columns("n_bytes").take(
                pa.array(range(rows.start, rows.stop))
            ).combine_chunks()


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the actions inside the ``with`` block, and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with a 1-based ``rank``. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)

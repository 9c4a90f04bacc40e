"""Distributed connected components, using graph contraction within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.scratch import Scratch

EDGES_PER_TASK = 2**20


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component of a (2, n_edges) edge array into a star rooted at its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parents] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents][is_leaf]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_to_stars(
        np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ]
        )
    )


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` must be a materialized table with two integer columns. Edges are partitioned by their larger
    endpoint, which avoids skew on the root of a very large component.
    """
    edges_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    while (n_partitions := -(-edges_df.count() // edges_per_task)) > 1:
        contracted_df = scratch.table(
            edges_df.repartition(n_partitions, "node").mapInArrow(
                _contract_partition, "node long, root long"
            )
        )
        parents_df = contracted_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        grouped_edges = contracted_df.join(parents_df, "root", "left").groupBy(
            "node", F.coalesce("higher", "root").alias("root")
        )
        compressed_df = scratch.table(
            grouped_edges.agg(F.count("higher").alias("n_jumps"))
        )
        edges_df = compressed_df.select("node", "root")
        node_counts_df = compressed_df.groupBy("node").agg(
            F.sum(F.col("n_jumps") + 1).alias("n")
        )
        if node_counts_df.filter(F.col("n") > 1).isEmpty():
            return edges_df
    return scratch.table(
        edges_df.coalesce(1).mapInArrow(_contract_partition, "node long, root long")
    )

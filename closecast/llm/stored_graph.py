"""Persist a neighbour graph to Parquet so later jobs can search it without rerunning NN-Descent."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from closecast.llm.nn_descent import (
    NNDescentConfig,
    BlockLayout,
    NeighbourGraph,
    build_graph,
)
from closecast.llm.scratch import Scratch
from closecast.sources.folders import list_child_names, is_finished, mark_finished

_TABLES = ("nodes", "members", "blocks")
_SUMMARY_SCHEMA = "layout struct<n_nodes: long, n_dims: int, block_size: int, width: int>, changes array<double>"


def store_graph(
    embeddings: DataFrame, path: str, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build a graph and write it to ``path``, which must be a new or empty directory.

    The returned graph does not depend on the source files of ``embeddings``.
    """
    spark = embeddings.sparkSession
    if list_child_names(spark, path):
        raise FileExistsError(f"{path} is in use: a graph needs a folder of its own")
    with Scratch(spark, "neighbour-graph") as scratch:
        graph = build_graph(embeddings, scratch, config)
        for name in _TABLES:
            getattr(graph, name).write.parquet(f"{path}/{name}", compression="zstd")
    spark.createDataFrame(
        [(astuple(graph.layout), list(graph.changes))], _SUMMARY_SCHEMA
    ).write.parquet(f"{path}/summary")
    mark_finished(spark, path)
    return load_graph(spark, path)


def load_graph(spark: SparkSession, path: str) -> NeighbourGraph:
    """Load a graph written by ``store_graph`` for use with ``search_graph``. Raise if it is missing or incomplete."""
    if not is_finished(spark, path):
        raise FileNotFoundError(f"{path} holds no finished graph")
    layout, changes = spark.read.parquet(f"{path}/summary").first()
    tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
    return NeighbourGraph(BlockLayout(*layout), *tables, tuple(changes))

"""Approximate nearest neighbour search, using greedy beam search over a neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. Each hop expands the nodes that are new in the beam, and the
search stops when a hop finds no nearer node. All queries in a block advance together. A hop is two joins against the
graph's blocks, which are not reshuffled: one reads the links, and the other scores the linked nodes.

The required beam width depends on the data, so the beam is widened until a sample of the queries reaches the target
recall, measured against a brute-force search.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.execution import cached
from closecast.functions.numeric import array_sum
from closecast.llm.exchange import Records, select
from closecast.llm.nn_descent import (
    EDGE_CODEC,
    MAX_DISTANCE,
    NO_NODE,
    NNDescentConfig,
    BlockLayout,
    NeighbourGraph,
    mark_edges_old,
    build_graph,
    deduplicate_edges,
    hash_pairs,
    cogroup_blocks,
    keep_nearest,
    edge_ranks,
    filter_searchable_vectors,
    store_nearest_edges,
)
from closecast.llm.query_blocks import (
    BLOCK_BYTES,
    top_k_per_group,
    broadcast,
    iter_query_blocks,
)
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.vectors import as_matrix
from closecast.sources.tables import empty_dataframe

# Target number of links per hop for one graph block, or for the beams of one bucket of queries.
HOP_LINKS = 2**21

# Nodes within this factor of the cutoff distance are also ranked, since single precision may have misordered them.
_ROUNDING_TOLERANCE = 1.0001
_DISTANCE_BATCH_VALUES = 2**18


@dataclass(frozen=True)
class BeamSearchConfig:
    """The number of neighbours to return, and the beam width and recall settings of the search.

    The beam starts at ``beam`` nodes. It is doubled, up to ``max_beam``, until the recall on a hash-based sample of at
    most ``recall_sample`` queries reaches ``min_recall``.
    """

    count: int = 10
    beam: int = 192
    max_beam: int = 2**14
    min_recall: float = 0.95
    recall_sample: int = 200

    def __post_init__(self):
        if not 0 < self.count < self.beam <= self.max_beam or self.recall_sample < 1:
            raise ValueError(
                f"the beam must be wider than the count and within its limit, with a sample: {self}"
            )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        diffs = points - targets
        return np.fmin(np.einsum("nd,nd->n", diffs, diffs), MAX_DISTANCE)


def _beam_cutoff_distances(beams: Records, size: int) -> np.ndarray:
    """Return, for each edge of sorted beams, its beam's ``size``-th distance, or ``MAX_DISTANCE`` if the beam is shorter."""
    cutoff_idx = np.arange(len(beams["node"])) - edge_ranks(beams) + size - 1
    is_full = beams["node"].take(cutoff_idx, mode="clip") == np.where(
        cutoff_idx < len(cutoff_idx), beams["node"], NO_NODE
    )
    return np.where(
        is_full, beams["distance"].take(cutoff_idx, mode="clip"), MAX_DISTANCE
    )


def _route_to_beams(
    candidates: Records, size: int, layout: BlockLayout
) -> pa.RecordBatch:
    """Pack each query's ``size`` nearest candidates into that query's bucket. An edge's ``node`` is a query index."""
    nearest = keep_nearest(candidates, size)
    return EDGE_CODEC.pack(
        nearest["node"] // max(1, HOP_LINKS // (size * layout.width)), nearest
    )


def _score_candidates(
    blocks: DataFrame,
    steps: DataFrame,
    targets: Broadcast,
    beam: int,
    layout: BlockLayout,
) -> DataFrame:
    """Compute each candidate node's distance to its query, dropping those beyond the cutoff in ``distance``."""

    def score_block(block: pa.Table, packed: pa.Table) -> pa.Table:
        edges = deduplicate_edges(EDGE_CODEC.unpack(packed))
        points = layout.points(block)
        n_chunks = len(edges["node"]) * layout.n_dims // _DISTANCE_BATCH_VALUES + 1
        chunks = zip(
            np.array_split(edges["other"] % layout.block_size, n_chunks),
            np.array_split(edges["node"], n_chunks),
        )
        distances = np.concatenate(
            [
                _squared_distances(points[rows], targets.value[queries])
                for rows, queries in chunks
            ]
        )
        return pa.table(
            _route_to_beams(
                select(edges | {"distance": distances}, distances <= edges["distance"]),
                beam,
                layout,
            )
        )

    return cogroup_blocks(blocks, steps, score_block, EDGE_CODEC.schema)


def _expand_beams(
    blocks: DataFrame, beams: DataFrame, beam: int, layout: BlockLayout
) -> DataFrame:
    """Return the neighbours of each beam's new nodes, with the cutoff distance for entering that beam."""

    def route_frontier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in (
            EDGE_CODEC.unpack(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            frontier = select(
                edges | {"distance": _beam_cutoff_distances(edges, beam)},
                edges["is_new"],
            )
            yield from layout.send(frontier, "other").to_batches()

    def expand_frontier(block: pa.Table, packed: pa.Table) -> pa.Table:
        frontier = EDGE_CODEC.unpack(packed)
        links = layout.links(block)[frontier["other"] % layout.block_size]
        candidates = select(frontier, np.nonzero(links != NO_NODE)[0]) | {
            "other": links[links != NO_NODE]
        }
        return layout.send(candidates, "other")

    return cogroup_blocks(
        blocks,
        beams.mapInArrow(route_frontier, EDGE_CODEC.schema),
        expand_frontier,
        EDGE_CODEC.schema,
    )


def _select_entry_points(
    block: pa.Table, n_entries: int, layout: BlockLayout
) -> pa.Table:
    """Select evenly spaced entry nodes for each query, starting at its own node if its vector is in the graph."""
    query_idx = np.arange(len(block))
    n_entries = min(n_entries, layout.n_nodes)
    query_nodes = block["node"].fill_null(NO_NODE).to_numpy()
    start_nodes = np.where(
        query_nodes == NO_NODE,
        hash_pairs(block["key"].to_numpy(), query_nodes) % layout.n_nodes,
        query_nodes,
    )
    entry_nodes = (
        (start_nodes[:, None] + np.arange(n_entries) * (layout.n_nodes // n_entries))
        % layout.n_nodes
    ).ravel()
    candidates = {
        "node": np.repeat(query_idx, n_entries),
        "other": entry_nodes,
        "distance": np.full(len(entry_nodes), MAX_DISTANCE),
    }
    return layout.send(candidates | {"is_new": entry_nodes >= 0}, "other")


def _walk(
    graph: NeighbourGraph,
    block: pa.Table,
    targets: Broadcast,
    count: int,
    scratch: Scratch,
    beam: int,
) -> DataFrame:
    """Run beam search for a block of queries and return the final beams. The beams are materialised after each hop."""
    layout = graph.layout
    spark = graph.blocks.sparkSession
    candidates = spark.createDataFrame(
        _select_entry_points(block, count, layout), EDGE_CODEC.schema
    )
    beams = empty_dataframe(spark, EDGE_CODEC.schema)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        graph.blocks.repartition(n_partitions, "bucket").sortWithinPartitions("bucket")
    ) as blocks:
        while True:
            scored = _score_candidates(
                blocks.drop("links"), candidates, targets, beam, layout
            )
            merged, n_new = store_nearest_edges(
                mark_edges_old(beams).unionByName(scored), beam, scratch
            )
            scratch.release(beams)
            if not n_new:
                return merged
            beams, candidates = merged, _expand_beams(
                blocks.drop("points"), merged, beam, layout
            )


def _scan(
    graph: NeighbourGraph,
    block: pa.Table,
    targets: Broadcast,
    count: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the exact nearest nodes for a block of queries, using a brute-force scan of all nodes."""
    layout = graph.layout

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for graph_block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            points = layout.points(graph_block)
            node_offset = graph_block["bucket"][0].as_py() * layout.block_size
            edges = []
            for query_idx, target in enumerate(targets.value):
                distances = _squared_distances(points, target)
                rows = np.argsort(distances)[:count]
                edges.append(
                    (
                        np.full_like(rows, query_idx),
                        node_offset + rows,
                        distances[rows],
                        rows >= 0,
                    )
                )
            yield _route_to_beams(
                dict(zip(EDGE_CODEC.fields, map(np.concatenate, zip(*edges)))),
                count,
                layout,
            )

    return store_nearest_edges(
        graph.blocks.drop("links").mapInArrow(scan_partition, EDGE_CODEC.schema),
        count,
        scratch,
    )[0]


def _find_nearest_nodes(
    graph: NeighbourGraph,
    block: pa.Table,
    count: int,
    search_fn: Callable[..., DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return ``key`` and ``node`` for the ``count`` nearest nodes that ``search_fn`` finds per query, including ties."""
    spark = graph.blocks.sparkSession
    keys = block["key"].to_numpy()

    def unpack_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in map(EDGE_CODEC.unpack, batches):
            nearest = select(
                edges,
                edges["distance"] / _ROUNDING_TOLERANCE
                <= _beam_cutoff_distances(edges, count),
            )
            yield pa.record_batch(
                {"key": keys[nearest["node"]], "node": nearest["other"]}
            )

    with broadcast(
        spark, as_matrix(block["vector"].chunk(0), graph.layout.n_dims, np.float32)
    ) as targets:
        beams = search_fn(graph, block, targets, count, scratch)
    nodes = scratch.table(beams.mapInArrow(unpack_nearest, "key long, node long"))
    scratch.release(beams)
    return nodes


def _search_and_rank(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    beam: int,
    search_fn: Callable[..., DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Search once per distinct query vector, then rank the rows of the resulting nodes by exact distance."""
    layout = graph.layout
    keyed_queries = queries.select(
        F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("key"), "vector"
    )
    distinct_queries = scratch.table(
        keyed_queries.drop("query_id").distinct().join(graph.nodes, "vector", "left")
    )
    bytes_per_query = 8 * layout.n_dims + 32 * count
    queries_per_block = max(
        1, -(-layout.n_nodes // layout.block_size) * HOP_LINKS // (beam * layout.width)
    )
    blocks = iter_query_blocks(
        distinct_queries,
        ["key"],
        F.lit(bytes_per_query),
        min(BLOCK_BYTES, queries_per_block * bytes_per_query),
    )
    # Fetch one extra node, and one extra row per node, since the query's own row may be among the nearest.
    block_results = (
        _find_nearest_nodes(graph, block, count + 1, search_fn, scratch)
        for block in blocks
        if layout.n_nodes
    )
    nearest_nodes = reduce(
        DataFrame.unionByName,
        block_results,
        empty_dataframe(queries.sparkSession, "key long, node long"),
    )

    def squared_diff(left: Column, right: Column) -> Column:
        return (F.coalesce(left, F.lit(0.0)) - F.coalesce(right, F.lit(0.0))) ** 2

    score = F.sqrt(array_sum(F.zip_with("target", "vector", squared_diff))).alias(
        "score"
    )
    targets = distinct_queries.select("key", F.col("vector").alias("target"))
    scored_nodes = (
        nearest_nodes.join(targets, "key")
        .join(graph.nodes, "node")
        .select("key", "node", score)
    )
    scored_rows = scratch.table(
        scored_nodes.join(
            top_k_per_group(graph.members, ["node"], ["vec_id"], count + 1), "node"
        )
    )
    candidates = keyed_queries.join(scored_rows, "key").filter("vec_id != query_id")
    ranked = top_k_per_group(candidates, ["query_id"], ["score", "vec_id"], count)
    return scratch.table(ranked.select("query_id", "rank", "vec_id", "score"))


def _compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the true neighbours that were found. Rows at the same distance are interchangeable."""
    cutoffs = exact.groupBy("query_id").agg(F.max("score").alias("limit"))
    n_true = exact.count()
    return (
        approximate.join(cutoffs, "query_id").filter("score <= limit").count() / n_true
        if n_true
        else 1.0
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    config: BeamSearchConfig = BeamSearchConfig(),
) -> DataFrame:
    """Search a prebuilt graph. See ``find_nearest_neighbours`` for the output."""
    with Scratch(queries.sparkSession, "graph-search") as scratch:
        queries = scratch.table(filter_searchable_vectors(queries))
        sample = scratch.table(
            queries.orderBy(F.xxhash64("vec_id")).limit(config.recall_sample)
        )

        def run_beam_search(query_subset: DataFrame, beam: int) -> DataFrame:
            return _search_and_rank(
                graph,
                query_subset,
                config.count,
                beam,
                partial(_walk, beam=beam),
                scratch,
            )

        exact, beam = (
            _search_and_rank(graph, sample, config.count, config.count, _scan, scratch),
            config.beam,
        )
        while (
            recall := _compute_recall(
                neighbours := run_beam_search(sample, beam), exact
            )
        ) < config.min_recall:
            if beam >= min(config.max_beam, graph.layout.n_nodes):
                warnings.warn(
                    f"recall is {recall:.3f} with a beam of {beam}: build the graph with a higher degree"
                )
                break
            beam = min(2 * beam, config.max_beam)
        remaining_queries = queries.join(sample, "vec_id", "left_anti")
        if not remaining_queries.isEmpty():
            neighbours = neighbours.unionByName(
                run_beam_search(remaining_queries, beam)
            )
        return write_persistent_table(
            neighbours.withColumn("recall", F.lit(recall)), "neighbours"
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    search_config: BeamSearchConfig = BeamSearchConfig(),
    descent_config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's nearest rows, plus the sample ``recall``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance between the input vectors
    in double precision, and ties go to the smaller id. The row with the query's own id is excluded, and a query gets
    all candidates if there are too few. Rows with a null id, and vectors that are null, zero or contain a null or
    non-finite component, are ignored. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    treated as zero-padded.
    """
    with Scratch(embeddings.sparkSession, "neighbour-graph") as scratch:
        return search_graph(
            build_graph(embeddings, scratch, descent_config), queries, search_config
        )

"""Build an approximate nearest-neighbour graph over all vectors with NN-descent (Dong, Charikar and Li 2011).

Every node starts with random neighbours. In each round, a node's forward and reverse neighbours are compared with
each other, and each keeps the nearest nodes found so far: a neighbour's neighbour is likely to be a neighbour. A pair
is compared only if at least one of its two edges is new.

Identical vectors form one node. Nodes are numbered in hash order and partitioned into blocks of bounded size, so a
cluster is spread over all blocks. A round is three Spark joins on the block id, which fetch the vectors of each
neighbourhood, compare them, and merge the proposed edges into the neighbour lists. A vector is sent to a block once,
however many of that block's neighbourhoods need it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closecast.llm.arrays import concat_ranges, find_run_offsets
from closecast.llm.exchange import RecordCodec, Records, select
from closecast.llm.scratch import Scratch
from closecast.llm.tokens import GOLDEN, mix64
from closecast.llm.vectors import as_matrix, select_finite_vectors
from closecast.operators.ordering import with_cumulative_offset, hash_bucket

# Distances are squared. An edge whose distance has not been computed, or overflows, gets MAX_DISTANCE.
EDGE_CODEC = RecordCodec(
    node=np.int64, other=np.int64, distance=np.float32, is_new=np.bool_
)
MAX_DISTANCE = np.finfo(np.float32).max
NO_NODE = -1

# Upper bound on the total size of the vectors fetched for one block's neighbourhoods.
MAX_FETCH_BYTES = 64 * 2**20

_MIN_BLOCK_NODES = 64
_LOCAL_JOIN_BATCH_VALUES = 2**19
_REQUEST_CODEC = RecordCodec(node=np.int64, asker=np.int32)


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for NN-descent.

    Each node keeps its ``degree`` nearest neighbours. Its neighbourhood is those plus as many reverse neighbours.
    Each member of a neighbourhood receives the ``n_proposals`` nearest other members as candidates. Iteration stops
    when a round changes less than a ``min_change`` fraction of the edges, or after ``max_rounds``.
    """

    degree: int = 24
    n_proposals: int = 3
    min_change: float = 0.05
    max_rounds: int = 30
    seed: int = 0

    def __post_init__(self):
        if min(self.degree, self.n_proposals, self.max_rounds) < 1 or self.seed < 0:
            raise ValueError(
                f"degree, proposals and rounds must be positive, and the seed not negative: {self}"
            )


@dataclass(frozen=True)
class BlockLayout:
    """Block ``b`` holds ``block_size`` nodes starting at ``b * block_size``. A neighbourhood has ``width`` slots."""

    n_nodes: int
    n_dims: int
    block_size: int
    width: int

    def send(self, edges: Records, endpoint: str) -> pa.Table:
        """Pack edges into rows keyed by the block of the given endpoint."""
        return pa.table(EDGE_CODEC.pack(edges[endpoint] // self.block_size, edges))

    def points(self, block: pa.Table) -> np.ndarray:
        """Decode the vectors from a block's row."""
        return np.frombuffer(block["points"][0].as_buffer(), np.float32).reshape(
            -1, self.n_dims
        )

    def links(self, block: pa.Table) -> np.ndarray:
        """Decode the neighbourhoods from a block's row."""
        return np.frombuffer(block["links"][0].as_buffer(), np.int64).reshape(
            -1, self.width
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """A built neighbour graph, with the fraction of edges that changed in each round.

    ``nodes`` has ``node`` and ``vector``, ``members`` has ``node`` and ``vec_id``, and ``blocks`` has each block's
    ``points`` and ``links``.
    """

    layout: BlockLayout
    nodes: DataFrame
    members: DataFrame
    blocks: DataFrame
    changes: tuple[float, ...]


def filter_searchable_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the non-zero vectors that pass ``select_finite_vectors``."""
    return select_finite_vectors(
        embeddings.filter(F.exists("embedding", lambda value: value != 0))
    )


def hash_pairs(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """Return a 63-bit hash of each pair of integers, deterministic across tasks."""
    return (
        mix64(
            mix64(left.astype(np.uint64) + np.uint64(salt)) * GOLDEN
            + right.astype(np.uint64)
        )
        >> 1
    ).view(np.int64)


def edge_ranks(edges: Records) -> np.ndarray:
    """Return each edge's zero-based position among its node's edges, which must be contiguous."""
    lengths = np.diff(find_run_offsets(edges["node"]))
    return concat_ranges(np.zeros_like(lengths), lengths)


def deduplicate_edges(edges: Records) -> Records:
    """Return the distinct edges in an order independent of the input order. An edge is new only if all its copies are."""
    edges = select(edges, np.argsort(hash_pairs(edges["node"], edges["other"])))
    run_starts = find_run_offsets(edges["node"], edges["other"])[:-1]
    return {
        name: np.minimum.reduceat(column, run_starts) for name, column in edges.items()
    }


def keep_nearest(edges: Records, count: int) -> Records:
    """Return the ``count`` shortest distinct edges of each node, grouped by node and sorted by distance."""
    edges = deduplicate_edges(edges)
    groups = (
        pa.array(edges["node"]).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    order = np.argsort(groups << 32 | edges["distance"].view(np.int32))
    return select(edges, order[edge_ranks({"node": groups[order]}) < count])


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``bucket`` and apply ``func`` to each bucket that has rows on both sides, as in an inner join."""

    def apply_if_matched(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            func(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    return (
        left.groupBy("bucket")
        .cogroup(right.groupBy("bucket"))
        .applyInArrow(apply_if_matched, schema)
    )


def mark_edges_old(edges: DataFrame) -> DataFrame:
    """Clear the ``is_new`` flag on every edge."""
    return edges.withColumn(
        "is_new", F.repeat(F.lit("\0"), F.length("is_new")).cast("binary")
    )


def store_nearest_edges(
    edges: DataFrame, count: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Materialise the ``count`` shortest edges of each node per bucket, and return them with the number of new edges."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        nearest = keep_nearest(EDGE_CODEC.unpack(bucket), count)
        packed = pa.table(
            EDGE_CODEC.pack(
                np.full(len(nearest["node"]), bucket["bucket"][0].as_py()), nearest
            )
        )
        return packed.append_column("n_new", pa.array([nearest["is_new"].sum()]))

    observation = Observation()
    merged = edges.groupBy("bucket").applyInArrow(
        merge_bucket, f"{EDGE_CODEC.schema}, n_new long"
    )
    materialised = scratch.table(
        merged.observe(observation, F.sum("n_new").alias("n_new")).drop("n_new")
    )
    return materialised, observation.get["n_new"] or 0


def _init_random_edges(
    points: DataFrame, layout: BlockLayout, config: NNDescentConfig
) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (
            bucket * layout.block_size
            for batch in batches
            for bucket in batch["bucket"].to_pylist()
        ):
            slots = np.arange(
                start * config.degree,
                min(start + layout.block_size, layout.n_nodes) * config.degree,
            )
            nodes = slots // config.degree
            neighbours = (
                nodes
                + 1
                + hash_pairs(nodes, slots, config.seed) % max(layout.n_nodes - 1, 1)
            ) % layout.n_nodes
            edges = {
                "node": nodes,
                "other": neighbours,
                "distance": np.full(len(nodes), MAX_DISTANCE),
                "is_new": nodes >= 0,
            }
            yield from layout.send(
                keep_nearest(edges, config.degree), "node"
            ).to_batches()

    return points.select("bucket").mapInArrow(generate_edges, EDGE_CODEC.schema)


def _neighbourhood_candidates(
    edges: DataFrame, layout: BlockLayout, salt: int
) -> DataFrame:
    """Emit each edge as a candidate for both endpoints' neighbourhoods. ``distance`` holds its priority, lowest first.

    Forward neighbours come first, and reverse neighbours are randomly sampled for the remaining slots. Each block
    sends only its top candidates per node, so a hub with a very high in-degree does not skew its own block.
    """

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forward in (
            EDGE_CODEC.unpack(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            priorities = (
                1 + hash_pairs(forward["node"], forward["other"], salt) / 2**63
            ).astype(np.float32)
            reverse = forward | {
                "node": forward["other"],
                "other": forward["node"],
                "distance": priorities,
            }
            yield from layout.send(
                forward | {"distance": priorities / 4}, "node"
            ).to_batches()
            yield from layout.send(
                keep_nearest(reverse, layout.width), "node"
            ).to_batches()

    return edges.mapInArrow(emit_candidates, EDGE_CODEC.schema)


def _build_neighbourhoods(
    candidates: pa.Table, layout: BlockLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's neighbourhood members and their ``is_new`` flags, as matrices indexed by node and slot."""
    selected = keep_nearest(EDGE_CODEC.unpack(candidates), layout.width)
    members = np.full((layout.block_size, layout.width), NO_NODE)
    is_new = np.zeros(members.shape, bool)
    indices = selected["node"] % layout.block_size, edge_ranks(selected)
    members[indices], is_new[indices] = selected["other"], selected["is_new"]
    return members, is_new


def _build_changed_neighbourhoods(
    candidates: pa.Table, layout: BlockLayout
) -> tuple[np.ndarray, np.ndarray]:
    members, is_new = _build_neighbourhoods(candidates, layout)
    return members[is_new.any(axis=1)], is_new[is_new.any(axis=1)]


def _local_join(
    members: np.ndarray,
    is_new: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    n_proposals: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each member's nearest other members in a neighbourhood, if closer than its current farthest neighbour."""
    width = members.shape[1]
    is_empty = members == NO_NODE
    # Centre on one of the members to avoid losing floating-point precision in tight clusters.
    centred = points[members] - points[members[:, :1]]
    norms = np.where(is_empty, np.inf, np.einsum("nmd,nmd->nm", centred, centred))
    distances = (-2 * centred) @ centred.mT
    distances += norms[:, None, :]
    np.copyto(
        distances,
        np.inf,
        where=~(is_new[:, :, None] | is_new[:, None, :]) | np.eye(width, dtype=bool),
    )
    distances, members, slots = (
        distances.reshape(-1, width),
        members.ravel(),
        np.arange(members.size),
    )
    for _ in range(n_proposals):
        nearest = distances.argmin(axis=1)
        min_distances = np.abs(distances[slots, nearest] + norms.ravel())
        distances[slots, nearest] = np.inf
        improved = np.flatnonzero(min_distances < radii[members])
        yield members[improved], members[
            improved // width * width + nearest[improved]
        ], min_distances[improved]


def _propose_edges(
    points: DataFrame,
    edges: DataFrame,
    layout: BlockLayout,
    config: NNDescentConfig,
    salt: int,
) -> DataFrame:
    """Return the neighbour-of-neighbour edges that would improve a neighbour list, keyed by that list's block."""
    point_dtype = np.dtype((np.void, 4 * layout.n_dims))
    response_codec = RecordCodec(node=np.int64, radius=np.float32, point=point_dtype)

    def request_vectors(candidates: pa.Table) -> pa.Table:
        members, _ = _build_changed_neighbourhoods(candidates, layout)
        node_ids = pa.array(members[members != NO_NODE]).unique().to_numpy()
        requests = {
            "node": node_ids,
            "asker": np.full(len(node_ids), candidates["bucket"][0].as_py()),
        }
        return pa.table(_REQUEST_CODEC.pack(node_ids // layout.block_size, requests))

    def look_up_vectors(block: pa.Table, packed_requests: pa.Table) -> pa.Table:
        block_edges = EDGE_CODEC.unpack(block)
        requests = _REQUEST_CODEC.unpack(packed_requests)
        farthest = select(block_edges, edge_ranks(block_edges) == config.degree - 1)
        radii = np.full(layout.block_size, MAX_DISTANCE)
        radii[farthest["node"] % layout.block_size] = farthest["distance"]
        rows = requests["node"] % layout.block_size
        responses = {
            "node": requests["node"],
            "radius": radii[rows],
            "point": layout.points(block).view(point_dtype)[rows, 0],
        }
        return pa.table(response_codec.pack(requests["asker"], responses))

    def compare_neighbours(candidates: pa.Table, responses: pa.Table) -> pa.Table:
        (members, is_new), fetched = _build_changed_neighbourhoods(
            candidates, layout
        ), response_codec.unpack(responses)
        fetched = select(fetched, np.argsort(fetched["node"]))
        members = np.where(
            members == NO_NODE, NO_NODE, np.searchsorted(fetched["node"][:-1], members)
        )
        vectors = fetched["point"].view(np.float32).reshape(-1, layout.n_dims)
        batch_size = max(
            1,
            _LOCAL_JOIN_BATCH_VALUES
            // (layout.width * max(layout.width, layout.n_dims)),
        )
        results = []
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(members), batch_size)
            ):
                results += _local_join(
                    members[batch],
                    is_new[batch],
                    vectors,
                    fetched["radius"],
                    config.n_proposals,
                )
        src, dst, distances = map(np.concatenate, zip(*results))
        proposals = {
            "node": fetched["node"][src],
            "other": fetched["node"][dst],
            "distance": distances,
            "is_new": src >= 0,
        }
        return layout.send(keep_nearest(proposals, config.degree), "node")

    candidates = _neighbourhood_candidates(edges, layout, salt)
    requests = candidates.groupBy("bucket").applyInArrow(
        request_vectors, _REQUEST_CODEC.schema
    )
    responses = cogroup_blocks(
        points.join(edges.hint("merge"), "bucket"),
        requests,
        look_up_vectors,
        response_codec.schema,
    )
    return cogroup_blocks(candidates, responses, compare_neighbours, EDGE_CODEC.schema)


def _assign_node_ids(
    embeddings: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    vectors = scratch.table(filter_searchable_vectors(embeddings))
    distinct_vectors = scratch.table(vectors.select("vector").distinct())
    indexed = with_cumulative_offset(
        distinct_vectors,
        F.lit(1),
        hash_bucket("vector"),
        [F.xxhash64("vector"), "vector"],
    )
    nodes = scratch.table(indexed.withColumnRenamed("offset", "node"))
    members = scratch.table(vectors.join(nodes, "vector").drop("vector"))
    scratch.release(vectors, distinct_vectors)
    return nodes, members


def _plan_block_layout(nodes: DataFrame, config: NNDescentConfig) -> BlockLayout:
    n_nodes, n_dims = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    nodes_per_core = max(
        _MIN_BLOCK_NODES,
        -(-n_nodes // nodes.sparkSession.sparkContext.defaultParallelism),
    )
    width = 2 * config.degree
    return BlockLayout(
        n_nodes,
        n_dims,
        max(
            1, min(nodes_per_core, MAX_FETCH_BYTES // (4 * max(n_dims, width) * width))
        ),
        width,
    )


def build_graph(
    embeddings: DataFrame, scratch: Scratch, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build the neighbour graph over the rows that pass ``filter_searchable_vectors``.

    Each round is materialised, and the graph's tables remain valid for the lifetime of ``scratch``.
    """
    nodes, members = _assign_node_ids(embeddings, scratch)
    layout = _plan_block_layout(nodes, config)

    def pack_points(block: pa.Table) -> pa.Table:
        vectors = as_matrix(
            block.sort_by("node")["vector"].combine_chunks(), layout.n_dims, np.float32
        )
        return pa.table({"bucket": block["bucket"][:1], "points": [vectors.tobytes()]})

    def pack_links(candidates: pa.Table) -> pa.Table:
        return pa.table(
            {
                "bucket": candidates["bucket"][:1],
                "links": [_build_neighbourhoods(candidates, layout)[0].tobytes()],
            }
        )

    by_block = nodes.withColumn(
        "bucket", F.expr(f"node div {layout.block_size}")
    ).groupBy("bucket")
    points = scratch.table(
        by_block.applyInArrow(pack_points, "bucket long, points binary")
    )
    edges = scratch.table(_init_random_edges(points, layout, config))
    change_rates = [1.0]
    while (
        layout.n_nodes
        and change_rates[-1] > config.min_change
        and len(change_rates) <= config.max_rounds
    ):
        proposals = _propose_edges(
            points, edges, layout, config, config.seed + len(change_rates)
        )
        updated_edges, n_new = store_nearest_edges(
            mark_edges_old(edges).unionByName(proposals), config.degree, scratch
        )
        scratch.release(edges)
        edges = updated_edges
        change_rates.append(n_new / (layout.n_nodes * config.degree))
    links = (
        _neighbourhood_candidates(edges, layout, config.seed)
        .groupBy("bucket")
        .applyInArrow(pack_links, "bucket long, links binary")
    )
    blocks = scratch.table(points.join(links.hint("merge"), "bucket"))
    scratch.release(points, edges)
    return NeighbourGraph(layout, nodes, members, blocks, tuple(change_rates[1:]))

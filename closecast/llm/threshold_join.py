"""Find rows whose inner product with an anchor falls in a score window, as in L2AP (Anastasiu and Karypis 2014).

The anchors are indexed and the rows are streamed against the index. An anchor's trailing dimensions are left out of
the index when their norm shows that they cannot reach its threshold on their own. Rows accumulate partial scores over
the posting lists, the suffix norms of both vectors prune most candidates, and the rest are scored exactly.

The threshold that yields exactly the top k rows is not known in advance. The search therefore starts near the top of
each window and progressively lowers the thresholds of windows with fewer than k matches, scanning the rows once per
pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import concat_ranges, find_run_offsets
from closecast.llm.query_blocks import top_k_per_group, broadcast, iter_query_blocks
from closecast.llm.scratch import Scratch
from closecast.llm.vectors import as_matrix
from closecast.sources.tables import empty_dataframe

# Cumulative fraction of each score window searched after each pass, in eighths from the top.
DEPTHS = (1, 4, 6, 8)

# Number of windows and rows scored at a time.
TILE_WINDOWS, TILE_ROWS = 512, 1024

# Number of dimension groups (panels). Each shares one posting list, which is scanned with a single matrix product.
_PANELS = 8

# Widen the bounds by this fraction of the maximum possible score to allow for floating-point error.
_BOUND_TOLERANCE = 1e-9

_VERIFY_BATCH_COMPONENTS = 2**20
_WINDOW_OVERHEAD_BYTES = 48
_MATCH_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"


class _Postings(NamedTuple):
    """Posting list for one panel: its dimensions, the indexed anchors and their components in those dimensions."""

    dims: np.ndarray
    anchors: np.ndarray
    values: np.ndarray


def _suffix_norms(vectors: np.ndarray, panels: list[np.ndarray]) -> np.ndarray:
    """Return the L2 norm of each vector from each panel onwards, indexed by (panel, vector), plus a final zero row."""
    squared_norms = [np.square(vectors[:, dims]).sum(axis=1) for dims in panels] + [
        np.zeros(len(vectors))
    ]
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


class PrefixIndex:
    """Inverted index over the anchors' leading dimensions, valid for rows with a norm of at most ``longest``.

    Dimensions are ordered by descending sum of squares over the anchors, so that suffix norms decrease quickly.
    """

    def __init__(
        self, anchors: np.ndarray, thresholds: np.ndarray, longest: float
    ) -> None:
        self._panels = np.array_split(
            np.argsort(-np.square(anchors).sum(axis=0), kind="stable"), _PANELS
        )
        norms = _suffix_norms(anchors, self._panels)
        self._n_indexed = (norms[:-1] * longest >= thresholds).sum(axis=0)
        self._omitted_norms = norms[self._n_indexed, np.arange(len(anchors))]
        self._slack = _BOUND_TOLERANCE * norms[0] * longest
        self.lists = []
        for panel_index, dims in enumerate(self._panels):
            anchor_indices = np.flatnonzero(
                (panel_index < self._n_indexed) & anchors[:, dims].any(axis=1)
            )
            self.lists.append(
                _Postings(dims, anchor_indices, anchors[np.ix_(anchor_indices, dims)])
            )

    def may_score(
        self, rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (anchor, row) pairs whose partial score and suffix norms allow a score in [low, high]."""
        partial_scores = np.zeros((len(low), len(rows)))
        for dims, anchor_indices, values in self.lists:
            partial_scores[
                anchor_indices if len(anchor_indices) < len(low) else ...
            ] += (values @ rows[:, dims].T)
        residual_bound = _suffix_norms(rows, self._panels)[self._n_indexed]
        residual_bound *= self._omitted_norms[:, None]
        return (partial_scores + residual_bound >= (low - self._slack)[:, None]) & (
            partial_scores - residual_bound <= (high + self._slack)[:, None]
        )


def threshold_join(
    anchors: np.ndarray,
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor index, row index and score of each ``allowed`` pair that scores within its anchor's range.

    ``anchors`` and ``rows`` must hold integer vectors.
    """
    probes = rows.astype(float)
    index = PrefixIndex(
        anchors.astype(float), low, np.linalg.norm(probes, axis=1).max()
    )
    anchor_indices, row_indices = np.nonzero(
        index.may_score(probes, low, high) & allowed
    )
    scores = np.empty(len(row_indices), np.int64)
    batch_size = _VERIFY_BATCH_COMPONENTS // max(rows.shape[1], 1)
    for start in range(0, len(row_indices), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", anchors[anchor_indices[batch]], rows[row_indices[batch]]
        )
    in_range = (low[anchor_indices] <= scores) & (scores <= high[anchor_indices])
    return anchor_indices[in_range], row_indices[in_range], scores[in_range]


class _Tile:
    """A batch of score windows, sorted by anchor, and the top-k rows that one task has found for each so far."""

    def __init__(
        self, windows: pa.RecordBatch, n_dims: int, count: int, same_label: bool
    ) -> None:
        self._windows = windows
        self._count = count
        self._same_label = same_label
        self._bounds = find_run_offsets(windows["anchor_id"].to_numpy())
        anchors = windows.take(self._bounds[:-1])
        self._labels = anchors["label"].to_numpy()
        self._vectors = as_matrix(anchors["vector"], n_dims, np.int64)
        self._low = windows["low"].to_numpy().copy()
        self._high = windows["high"].to_numpy()
        self._best = np.empty((3, 0), np.int64)

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Join rows with the anchors, once per anchor rather than per window, and update each window's top k."""
        allowed = (self._labels[:, None] == labels) == self._same_label
        eligible = np.flatnonzero(allowed.any(axis=1))
        if not len(eligible):
            return
        starts = self._bounds[:-1]
        n_windows = np.diff(self._bounds)
        low = np.minimum.reduceat(self._low, starts)
        high = np.maximum.reduceat(self._high, starts)
        anchor_indices, row_indices, scores = threshold_join(
            self._vectors[eligible],
            vectors,
            low[eligible],
            high[eligible],
            allowed[eligible],
        )
        anchor_indices = eligible[anchor_indices]
        window_indices = concat_ranges(
            starts[anchor_indices], n_windows[anchor_indices]
        )
        row_indices = np.repeat(row_indices, n_windows[anchor_indices])
        scores = np.repeat(scores, n_windows[anchor_indices])
        in_range = (self._low[window_indices] <= scores) & (
            scores <= self._high[window_indices]
        )
        self._keep_best(
            np.hstack(
                [
                    self._best,
                    [
                        window_indices[in_range],
                        ids[row_indices[in_range]],
                        scores[in_range],
                    ],
                ]
            )
        )

    def _keep_best(self, matches: np.ndarray) -> None:
        """Keep the top k matches per window. A full window's threshold rises to its k-th score to prune later rows."""
        window_indices, _, scores = matches = matches[
            :, np.lexsort((matches[1], -matches[2], matches[0]))
        ]
        ranks = (
            np.arange(len(window_indices))
            - np.searchsorted(window_indices, window_indices)
            + 1
        )
        self._low[window_indices[ranks == self._count]] = scores[ranks == self._count]
        self._best = matches[:, ranks <= self._count]

    def found(self) -> pa.RecordBatch:
        window_indices, ids, scores = self._best
        window_keys = self._windows.select(["number", "anchor_id", "window_id"]).take(
            window_indices
        )
        return window_keys.append_column("vec_id", pa.array(ids)).append_column(
            "score", pa.array(scores)
        )


def _run_search_pass(
    vectors_df: DataFrame,
    windows: pa.Table,
    n_dims: int,
    count: int,
    same_label: bool,
    scratch: Scratch,
) -> DataFrame:
    with broadcast(vectors_df.sparkSession, windows) as broadcast_windows:

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = [
                _Tile(window_batch, n_dims, count, same_label)
                for window_batch in broadcast_windows.value.to_batches(TILE_WINDOWS)
            ]
            for batch in batches:
                for start in range(0, len(batch), TILE_ROWS):
                    ids, labels, vectors = batch.slice(start, TILE_ROWS).columns
                    probes = (
                        ids.to_numpy(),
                        labels.to_numpy(),
                        as_matrix(vectors, n_dims, np.int64),
                    )
                    for tile in tiles:
                        tile.offer(*probes)
            return (tile.found() for tile in tiles)

        matches_df = vectors_df.select("vec_id", "label", "vector").mapInArrow(
            search_partition, f"number long, {_MATCH_SCHEMA}"
        )
        return scratch.table(
            top_k_per_group(matches_df, ["number"], [F.desc("score"), "vec_id"], count)
        )


def _iter_search_passes(
    vectors_df: DataFrame,
    windows: pa.Table,
    n_dims: int,
    count: int,
    same_label: bool,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield the matches from each pass over a block of windows.

    Each pass searches the next lower score band of the windows that still have fewer than ``count`` matches.
    """
    max_scores = windows["high"].to_numpy()
    widths = windows["high"].to_numpy() - windows["low"].to_numpy() + 1
    n_matches = np.zeros(len(windows), np.int64)
    for prev_depth, depth in pairwise((0, *DEPTHS)):
        low = max_scores + 1 - widths * depth // DEPTHS[-1]
        high = max_scores - widths * prev_depth // DEPTHS[-1]
        pending = np.flatnonzero((n_matches < count) & (low <= high))
        if len(pending):
            band_columns = {
                "number": pending,
                "low": low[pending],
                "high": high[pending],
            }
            window_columns = {
                name: windows[name].take(pending)
                for name in ("anchor_id", "window_id", "label", "vector")
            }
            matches_df = _run_search_pass(
                vectors_df,
                pa.table(band_columns | window_columns),
                n_dims,
                count,
                same_label,
                scratch,
            )
            counts = matches_df.groupBy("number").count().toArrow()
            n_matches[counts["number"].to_numpy()] += counts["count"].to_numpy()
            yield matches_df.drop("number", "rank")


def top_k_in_windows(
    vectors_df: DataFrame,
    windows_df: DataFrame,
    n_dims: int,
    count: int,
    same_label: bool,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``count`` highest-scoring rows within each score window, breaking ties by the smaller id.

    ``vectors_df`` has ``vec_id``, ``label`` and an integer ``vector``. ``windows_df`` has ``anchor_id``, ``window_id``,
    the anchor's ``label`` and ``vector``, and the inclusive score bounds ``low`` and ``high``. If ``same_label`` is
    true, only rows with the anchor's label are considered; otherwise, only rows with a different label. The result has
    ``anchor_id``, ``window_id``, ``vec_id``, ``score`` and ``rank``.
    """
    blocks = iter_query_blocks(
        windows_df,
        ["label", "anchor_id"],
        F.lit(8 * n_dims + _WINDOW_OVERHEAD_BYTES),
        block_bytes,
    )
    pass_dfs = (
        pass_df
        for block in blocks
        for pass_df in _iter_search_passes(
            vectors_df, block, n_dims, count, same_label, scratch
        )
    )
    matches_df = reduce(
        DataFrame.unionByName,
        pass_dfs,
        empty_dataframe(vectors_df.sparkSession, _MATCH_SCHEMA),
    )
    return top_k_per_group(
        matches_df, ["anchor_id", "window_id"], [F.desc("score"), "vec_id"], count
    )

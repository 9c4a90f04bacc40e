"""Byte-level substring deduplication across documents using external-memory suffix arrays (Lee et al. 2022).

``passages`` partitions the corpus into shards. Each shard's suffix array is built by external induced sorting. All
occurrences of a window are then adjacent in it, with a longest common prefix (LCP) of at least the window length.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import lengths_to_offsets, concat_ranges, build_struct_array
from closecast.llm.induced_sorting import build_suffix_array
from closecast.llm.passages import (
    SPANS_SCHEMA,
    WindowMatcher,
    ExcerptShard,
    TextUnits,
    WindowMatches,
    remove_spans,
    with_repeated_spans,
)
from closecast.llm.spill import CHUNK, chunk_slices, allocate_spill_array
from closecast.llm.tapes import Tape, external_sort_by_key, make_range_lookup
from closecast.llm.tokens import GOLDEN, Texts, sliding_uint64, map_texts

WINDOW_BYTES = 50
SHARD_BYTES = 4 * 2**20

# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


def _duplicate_window_mask(
    text: Tape, offsets: np.ndarray, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in an excerpt with a smaller rank.

    ``offsets`` holds the excerpt boundaries in ``text``. Each excerpt ends with a separator.
    """
    suffixes, lcp = build_suffix_array(text, window)
    dtype = np.dtype([(name, suffixes.dtype) for name in ("position", "rank", "group")])
    lookup_excerpt = make_range_lookup(offsets[1:])
    start_limits = offsets[1:] - window

    def iter_repeated_windows() -> Iterator[np.ndarray]:
        """Yield the windows that occur more than once, in suffix array order. Equal windows share a ``group``."""
        group = 0
        for chunk_slice in chunk_slices(len(text)):
            is_group_start = np.append(
                lcp[chunk_slice.start : chunk_slice.stop + 1] < window, True
            )[: chunk_slice.stop - chunk_slice.start + 1]
            repeated = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
            records = np.empty(len(repeated), dtype)
            positions = suffixes[chunk_slice][repeated]
            excerpts = lookup_excerpt(positions)
            records["position"], records["rank"] = positions, ranks[excerpts]
            records["group"], group = (
                group + is_group_start[repeated].cumsum(),
                group + is_group_start[repeated].sum(),
            )
            yield records.compress(positions < start_limits[excerpts])

    occurrences = Tape.of(iter_repeated_windows(), len(text), dtype)
    min_ranks = allocate_spill_array(len(text) // 2 + 1, dtype["rank"])
    min_ranks[:] = ranks.max()
    for chunk_slice in chunk_slices(len(occurrences)):
        chunk = occurrences[chunk_slice]
        np.minimum.at(min_ranks, chunk["group"], chunk["rank"])

    def iter_duplicate_positions() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk_slice in chunk_slices(len(occurrences)):
            chunk = occurrences[chunk_slice]
            positions = chunk["position"].compress(
                chunk["rank"] > min_ranks.take(chunk["group"])
            )
            yield positions, positions

    is_duplicate = allocate_spill_array(len(text), bool)
    for (positions,) in external_sort_by_key(
        iter_duplicate_positions(), len(text), suffixes.dtype, suffixes.dtype
    ):
        is_duplicate[positions] = True
    return is_duplicate


class _ByteWindowMatcher(WindowMatcher):
    unit_bytes = 1
    within_document = False

    def __init__(self, window: int) -> None:
        if not 8 <= window <= 2**14:
            raise ValueError("a window must have from 8 to 16384 bytes")
        self.window = window
        self.gram = 8 * max(1, window // 12)

    def units(self, texts: Texts, ngram_size: int) -> TextUnits:
        packed_bytes = sliding_uint64(texts.data).copy()
        byte_offsets = np.arange(len(texts.data) + 1)
        hashes = packed_bytes * GOLDEN
        for offset in (min(start, ngram_size - 8) for start in range(8, ngram_size, 8)):
            hashes[:-offset] += packed_bytes[offset:]
            hashes *= GOLDEN
        return TextUnits(byte_offsets[:-1], byte_offsets[1:], hashes, texts.bounds)

    def judge(self, shard: ExcerptShard) -> Iterator[WindowMatches]:
        """Flag duplicate windows. Identical excerpts are deduplicated before suffix sorting, keeping the smallest rank."""
        data, bounds = shard.texts
        rank_order = np.argsort(shard.ranks)
        digests = [
            hashlib.sha256(data[bounds[row] : bounds[row + 1]]).digest()
            for row in rank_order
        ]
        _, first_indices, inverse = np.unique(
            np.array(digests, "S32"), return_index=True, return_inverse=True
        )
        distinct_rows, inverse = np.unique(
            rank_order[first_indices][inverse[np.argsort(rank_order)]],
            return_inverse=True,
        )
        offsets = lengths_to_offsets(np.diff(bounds)[distinct_rows] + 1)
        separator = np.array([_SEPARATOR], np.uint8)
        parts = (
            part
            for row in distinct_rows
            for part in (data[bounds[row] : bounds[row + 1]], separator)
        )

        is_duplicate_window = _duplicate_window_mask(
            Tape.of(parts, offsets[-1], np.uint8),
            offsets,
            shard.ranks[distinct_rows],
            self.window,
        )
        is_duplicate_excerpt = shard.ranks > shard.ranks[distinct_rows][inverse]
        for rows, block in shard.texts.blocks(CHUNK):
            counts = np.diff(block.bounds) - self.window + 1
            excerpts = np.repeat(np.arange(rows.start, rows.stop), counts)
            starts = concat_ranges(0 * counts, counts)
            is_repeated = is_duplicate_window[
                np.repeat(offsets[inverse[rows]], counts) + starts
            ] | np.repeat(is_duplicate_excerpt[rows], counts)
            yield WindowMatches(excerpts, starts, starts + self.window, is_repeated)


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.Array:
    deduped, removed_spans = remove_spans(texts, spans)
    return build_struct_array(
        n_bytes=np.diff(texts.bounds), spans=removed_spans, kept=deduped.to_arrow()
    )


def dedup_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove byte sequences that also occur in an earlier document.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges) and
    ``kept`` (the remaining bytes).

    A byte is removed if it is part of ``window`` consecutive UTF-8 bytes that also occur in the input text of a
    document with a smaller id. A span may start or end inside a character, so ``kept`` is binary. Null text is treated
    as empty. Rows that share an id are not deduplicated against each other, and rows with a null id are ordered by a
    hash of their text. ``shard_bytes`` controls the work per task and does not affect the result.
    """
    spans_df = with_repeated_spans(docs, _ByteWindowMatcher(window), shard_bytes)
    result_col = map_texts(
        _remove_spans,
        f"struct<n_bytes: long, spans: {SPANS_SCHEMA}, kept: binary>",
        F.col("text"),
        F.col("spans"),
    )
    return spans_df.select("doc_id", result_col.alias("cut")).select("doc_id", "cut.*")

"""Shard a corpus so that all copies of a window land in the same shard, where an index finds the later duplicates.

Searching for every document in every shard would be quadratic. Instead:

1. A window's *anchor* is its minimizer, the n-gram with the smallest hash (Schleimer, Wilkerson and Aiken 2003).
   Equal windows have equal anchors, and adjacent windows usually share an anchor.
2. Only anchors are shuffled. A window whose anchor occurs once cannot be a duplicate, so its text is not shuffled.
3. The remaining windows are partitioned by their anchor's *owner*, one of the documents that contain it. Adjacent
   windows usually share an owner, so they are shuffled as long excerpts. A shard holds the excerpts of many owners.
4. An owner whose text exceeds the target shard size is split across several shards. Windows that are the first
   occurrence in their split go through a second pass, with each window as its own anchor.

Hashes are only used for partitioning. The index tests windows for equality on the text itself.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    merge_spans,
    is_run_start,
    build_struct_array,
)
from closecast.llm.corpus import (
    MAX_DOC_ID,
    document_join_key,
    document_sort_key,
    total_text_bytes,
    text_or_empty,
)
from closecast.llm.exchange import (
    HOT_KEY_MARKER,
    RecordCodec,
    Records,
    estimate_num_buckets,
    group_by_bucket,
    has_other_holder,
    reduce_by_hash,
    select,
    transform_groups,
)
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.spill import memory_map_file, create_spill_file
from closecast.llm.tokens import Texts, mix64

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_EXCERPT_BYTES = 2048
_DOCUMENT_KEY_COLUMNS = ["order", "key"]
_CANDIDATE_RUN_CODEC = RecordCodec(
    holder=np.int64, owner=np.int64, start=np.int32, length=np.int32
)
_SHARD_RESULT_SCHEMA = "order long, key long, start long, end long, content binary"


class ExcerptShard(NamedTuple):
    """A shard's excerpts, each with its start offset in the source document and that document's rank."""

    texts: Texts
    offsets: np.ndarray
    ranks: np.ndarray


class WindowMatches(NamedTuple):
    """Per-window results in shard order: excerpt index, byte range in the excerpt, and whether an earlier copy exists."""

    excerpts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    repeated: np.ndarray


class TextUnits(NamedTuple):
    """Texts tokenized into units (bytes or words): unit byte ranges, n-gram hashes and text boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray


class WindowMatcher(ABC):
    """Interface for tokenizing text and finding duplicate windows. ``window`` and ``gram`` are lengths in units."""

    window: int
    gram: int
    unit_bytes: int
    within_document: bool

    @abstractmethod
    def units(self, texts: Texts, gram: int) -> TextUnits:
        """Tokenize texts into units and hash each n-gram of ``gram`` consecutive units."""

    @abstractmethod
    def judge(self, shard: ExcerptShard) -> Iterator[WindowMatches]:
        """Check every window of every excerpt for an earlier copy."""


def _find_anchor_runs(
    texts: Texts, holder_ids: np.ndarray, matcher: WindowMatcher, gram: int
) -> Records:
    """Return one record per run of consecutive windows that share the same anchor occurrence."""
    units = matcher.units(texts, gram)
    min_hashes = units.grams
    width = 1
    n_grams = matcher.window - gram + 1
    while width < n_grams:
        step = min(width, n_grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_boundary = np.zeros(len(units.grams) + 1, bool)
    is_boundary[1 : len(min_hashes)] = (min_hashes[1:] != min_hashes[:-1]) | (
        units.grams[: len(min_hashes)] == min_hashes
    )[:-1]
    is_boundary[units.bounds] = is_boundary[
        np.maximum(units.bounds[1:] - matcher.window + 1, units.bounds[:-1])
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(texts.n_texts), np.diff(np.searchsorted(run_bounds, units.bounds))
    )
    valid_runs = np.flatnonzero(
        run_bounds[:-1] + matcher.window <= units.bounds[rows + 1]
    )
    first = run_bounds[valid_runs]
    last = run_bounds[valid_runs + 1] + matcher.window - 2
    rows = rows[valid_runs]
    return {
        "hash": mix64(min_hashes[first]),
        "holder": holder_ids[rows],
        "start": (units.starts[first] - texts.bounds[rows]).astype(np.int32),
        "length": (units.ends[last] - units.starts[first]).astype(np.int32),
    }


def _merge_candidate_runs(bucket: pa.Table) -> pa.Table:
    """Merge each document's adjacent runs that share an owner into excerpts of bounded length."""
    runs = _CANDIDATE_RUN_CODEC.unpack(bucket)
    pair_hashes = mix64(runs["holder"].view(np.uint64)) ^ runs["owner"].view(np.uint64)
    pair_ids = (
        pa.array(pair_hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    runs = select(runs, np.argsort(pair_ids << 32 | runs["start"]))
    starts = runs["start"].astype(np.int64)
    group_ids = np.cumsum(
        is_run_start(runs["holder"], runs["owner"], starts // _EXCERPT_BYTES)
    )
    first, ends = merge_spans(group_ids, starts, starts + runs["length"])
    columns = [runs["holder"][first], runs["owner"][first], starts[first], ends]
    return pa.table(columns, ["holder", "owner", "start", "end"])


def _find_excerpt_ranges(
    segments: DataFrame, matcher: WindowMatcher, is_last: bool
) -> DataFrame:
    """Return ``holder``, ``owner``, ``start`` and ``end`` of excerpts covering all windows with a repeated anchor.

    Hot anchors are not owned by a document. They share one sentinel owner, or in the last pass each gets its own.
    """
    gram = matcher.window if is_last else matcher.gram
    n_buckets = estimate_num_buckets(
        segments,
        2
        * total_text_bytes(segments)
        / matcher.unit_bytes
        / (matcher.window - gram + 2),
    )

    def extract_anchor_runs(batch: pa.RecordBatch) -> Iterator[Records]:
        for rows, texts in Texts.of(batch["text"]).blocks(2**16 * matcher.unit_bytes):
            yield _find_anchor_runs(
                texts, batch["holder"].to_numpy()[rows], matcher, gram
            )

    def assign_owners(records: Records, bounds: np.ndarray) -> pa.Table:
        is_candidate = (
            records["holder"] != HOT_KEY_MARKER
            if matcher.within_document
            else has_other_holder(records, bounds)
        )
        owners = transform_groups(np.minimum, records["holder"], bounds)
        candidates = select(
            records
            | {
                "owner": np.where(
                    is_last & (owners == HOT_KEY_MARKER), records["tag"], owners
                )
            },
            is_candidate,
        )
        return pa.table(
            _CANDIDATE_RUN_CODEC.pack(candidates["holder"] % n_buckets, candidates)
        )

    fields = {"start": np.int32, "length": np.int32}
    candidates = reduce_by_hash(
        segments.select("holder", "text"),
        extract_anchor_runs,
        fields,
        n_buckets,
        assign_owners,
        _CANDIDATE_RUN_CODEC.schema,
    )
    return group_by_bucket(candidates, n_buckets).applyInArrow(
        _merge_candidate_runs, "holder long, owner long, start long, end long"
    )


def _spill_partition(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Texts, pa.Table] | None:
    """Spill a partition's text to disk batch by batch, keeping the other columns in memory."""
    with create_spill_file() as file:
        lengths, metadata_batches = [], []
        for batch in batches:
            texts = Texts.of(batch["content"])
            file.write(texts.data)
            lengths.append(np.diff(texts.bounds))
            metadata_batches.append(
                batch.drop_columns("content").take(np.arange(batch.num_rows))
            )
        if not file.tell():
            return None
        return Texts(
            memory_map_file(file, np.uint8), lengths_to_offsets(np.concatenate(lengths))
        ), pa.Table.from_batches(metadata_batches)


def _find_repeats_in_shard(
    texts: Texts, excerpts: pa.Table, matcher: WindowMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans with null ``content``, and runs of windows that need a second pass with their ``content``."""
    order, key, offsets, is_split = (
        excerpts[name].to_numpy()
        for name in (*_DOCUMENT_KEY_COLUMNS, "start", "is_split")
    )
    tiebreaker = key * (matcher.within_document | (order == MAX_DOC_ID))
    sort_indices = np.lexsort((tiebreaker, order))
    ranks = np.empty_like(order)
    ranks[sort_indices] = np.cumsum(
        is_run_start(order[sort_indices], tiebreaker[sort_indices])
    )

    def build_result_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            order[rows],
            key[rows],
            offsets[rows] + starts,
            offsets[rows] + ends,
            content,
        ]
        return pa.record_batch(
            columns, [*_DOCUMENT_KEY_COLUMNS, "start", "end", "content"]
        )

    for matches in matcher.judge(ExcerptShard(texts, offsets, ranks)):
        rows, starts, ends = (column[matches.repeated] for column in matches[:3])
        first, ends = merge_spans(rows, starts, ends)
        yield build_result_batch(
            rows[first], starts[first], ends, pa.nulls(len(first), pa.binary())
        )
        is_unresolved = is_split[matches.excerpts] & ~matches.repeated
        is_boundary = is_run_start(matches.excerpts, is_unresolved)
        rows, starts = (
            matches.excerpts[is_unresolved & is_boundary],
            matches.starts[is_unresolved & is_boundary],
        )
        ends = matches.ends[is_unresolved & np.roll(is_boundary, -1)]
        content = texts.pieces(texts.bounds[rows] + starts, texts.bounds[rows] + ends)
        yield build_result_batch(rows, starts, ends, content.to_arrow())


def _run_matching_pass(
    segments: DataFrame,
    matcher: WindowMatcher,
    shard_bytes: int,
    scratch: Scratch,
    is_last: bool,
) -> DataFrame:
    """Shard document segments and find their repeats. The last pass never splits an owner, so it resolves all windows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard := _spill_partition(batches):
            yield from _find_repeats_in_shard(*shard, matcher)

    holder_id = F.xxhash64("key", "start", F.length("content")).alias("holder")
    segments = segments.select(
        *_DOCUMENT_KEY_COLUMNS,
        holder_id,
        F.col("start").alias("offset"),
        F.col("content").alias("text"),
    )
    ranges = scratch.table(_find_excerpt_ranges(segments, matcher, is_last))
    length = F.col("end") - F.col("start")
    n_shards = (ranges.agg(F.sum(length)).first()[0] or 0) // shard_bytes + 1

    split_counts = ranges.groupBy("owner").agg(
        F.ceil(2 * F.sum(length) / shard_bytes).alias("n_parts")
    )
    skewed_owners = (
        split_counts.limit(0)
        if is_last
        else scratch.table(split_counts.filter("n_parts > 1"))
    )
    partition_key = F.xxhash64(
        "owner", F.pmod(F.xxhash64("holder", "start"), F.col("n_parts"))
    ).alias("route")
    range_list = F.collect_list(
        F.struct(
            "start", "end", partition_key, F.isnotnull("n_parts").alias("is_split")
        )
    )
    ranges_by_segment = (
        ranges.join(skewed_owners, "owner", "left")
        .groupBy("holder")
        .agg(range_list.alias("wanted"))
    )

    content = F.substring(
        "text", (F.col("start") + 1).cast("int"), length.cast("int")
    ).alias("content")
    excerpts = segments.join(ranges_by_segment, "holder").select(
        "*", F.inline("wanted")
    )
    start = (F.col("offset") + F.col("start")).alias("start")
    shards = excerpts.select(
        *_DOCUMENT_KEY_COLUMNS, start, "is_split", content, "route"
    ).repartition(n_shards, "route")
    return shards.mapInArrow(process_partition, _SHARD_RESULT_SCHEMA)


def with_repeated_spans(
    docs: DataFrame, matcher: WindowMatcher, shard_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans``: sorted byte ranges covering windows seen earlier, or null if none."""
    key_columns = document_sort_key().alias("order"), document_join_key().alias("key")
    docs = docs.select("doc_id", *key_columns, text_or_empty().alias("text"))
    segments = docs.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("content"),
    )
    with Scratch(docs.sparkSession, "passages") as scratch:
        first_pass = scratch.table(
            _run_matching_pass(segments, matcher, shard_bytes, scratch, is_last=False)
        )
        repeats, unresolved = first_pass.filter(F.isnull("content")), first_pass.filter(
            F.isnotnull("content")
        )
        if n_bytes := unresolved.agg(F.sum(F.col("end") - F.col("start"))).first()[0]:
            repartitioned = unresolved.repartition(n_bytes // shard_bytes + 1, "key")
            repeats = repeats.union(
                _run_matching_pass(
                    repartitioned, matcher, shard_bytes, scratch, is_last=True
                )
            )
        spans = repeats.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        return docs.join(
            write_persistent_table(spans, "spans"), _DOCUMENT_KEY_COLUMNS, "left"
        ).select("doc_id", "text", "spans")


def remove_spans(texts: Texts, spans: pa.ListArray) -> tuple[Texts, pa.ListArray]:
    """Remove sorted spans from the texts. Return the remaining texts and the spans merged into maximal runs."""
    rows = np.repeat(
        np.arange(texts.n_texts), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    first, ends = merge_spans(rows, starts, ends)
    rows, starts = rows[first], starts[first]
    boundaries = np.concatenate(
        [[0], (texts.bounds[rows] + [starts, ends]).T.ravel(), [len(texts.data)]]
    )
    retained_bytes = texts.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(texts.n_texts + 1))
    ]
    merged_spans = build_list_array(
        rows, build_struct_array(start=starts, end=ends), texts.n_texts
    )
    return Texts(retained_bytes, texts.bounds - cumulative_removed), merged_spans

"""Exact Jaccard self-join of shingle sets, by partitioning the token universe (Deng, Li, Wen and Feng 2015).

Sets are grouped into size bands, and each band hashes tokens into its own number of segments. A set is indexed in every
band that could contain a smaller match, by each segment's subset and by that subset's one-token deletions. It probes
only its own band. Probing a segment's subset guarantees that any set not found differs by at least one token in that
segment; also probing the one-deletion neighbours raises the bound to two. Once these lower bounds sum to more than
similar sets can differ by, all matches have been found. Each set chooses the probes with the shortest posting lists,
which avoids the long lists caused by boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import lengths_to_offsets, iter_list_slices, concat_ranges
from closecast.llm.corpus import (
    MIN_SIMILARITY_PCT,
    SHINGLE_WORDS,
    total_text_bytes,
    text_or_empty,
)
from closecast.llm.exchange import (
    RecordCodec,
    Records,
    estimate_num_buckets,
    group_by_bucket,
    has_other_holder,
    reduce_by_hash,
    select,
    transform_groups,
)
from closecast.llm.near_duplicates import (
    ShingledCorpus,
    keep_first_per_cluster,
    short_text_hash,
)
from closecast.llm.scratch import Scratch, small_arrow_batches
from closecast.llm.similarity import validate_similarity_params, meets_jaccard_threshold
from closecast.llm.tokens import Texts, mix64, shingle_sets

_BYTES_PER_SHINGLE = 6
_SIGNATURES_PER_TOKEN = 2
_BLOCK_TOKENS = 2**16
_NOT_PROBING = -1
_COUNT_CODEC = RecordCodec(holder=np.int64, count=np.int32)


def _shared_shingle_upper_bounds(
    docs: DataFrame, width: int, min_pct: int
) -> DataFrame:
    """Compute an upper bound on the number of shingles each text shares with other texts.

    Most texts share too few to have a match and are not indexed.
    """

    def to_shingle_records(batch: pa.RecordBatch) -> Iterator[Records]:
        for rows, texts in Texts.of(batch["text"]).blocks():
            hashes, offsets = shingle_sets(texts, width)
            yield {
                "hash": hashes,
                "holder": np.repeat(batch["holder"].to_numpy()[rows], np.diff(offsets)),
            }

    def count_shared(records: Records, offsets: np.ndarray) -> pa.Table:
        text_ids, counts = np.unique(
            records["holder"][has_other_holder(records, offsets)], return_counts=True
        )
        return pa.table(
            _COUNT_CODEC.pack(
                text_ids % n_buckets, {"holder": text_ids, "count": counts}
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return (
            pa.table(_COUNT_CODEC.unpack(bucket))
            .group_by("holder", use_threads=False)
            .aggregate([("count", "sum")])
        )

    texts = docs.select(short_text_hash(), text_or_empty().alias("text"))
    n_buckets = estimate_num_buckets(docs, total_text_bytes(docs) / _BYTES_PER_SHINGLE)
    counts = reduce_by_hash(
        texts, to_shingle_records, {}, n_buckets, count_shared, _COUNT_CODEC.schema
    )
    return (
        group_by_bucket(counts, n_buckets)
        .applyInArrow(sum_counts, "holder long, count_sum long")
        .toDF("holder", "n_shared")
    )


def _required_probe_count(sizes: np.ndarray, min_pct: int) -> np.ndarray:
    """Return one plus the maximum number of tokens by which a set can differ from a match of equal or larger size."""
    return sizes * (100 - min_pct) // min_pct + 1


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, which is its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _signatures(batch: pa.RecordBatch, min_pct: int) -> Records:
    """Compute the subset and one-deletion signatures for every band of every set.

    A subset's hash is a sum of tokens, so a deletion is a subtraction. Each segment offers two probes, and ``spare``
    is the total number of probes that a set may skip.
    """
    nodes = batch["holder"].to_numpy()
    should_probe = batch["probes"].to_numpy(zero_copy_only=False)
    tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
    sizes = batch["tokens"].value_lengths().to_numpy().astype(np.int64)
    min_bands = _size_band(-(-sizes * min_pct // 100))
    n_bands = _size_band(sizes) - min_bands + 1
    set_idx = np.repeat(np.arange(len(sizes)), n_bands)
    bands = concat_ranges(min_bands, n_bands)
    starts = lengths_to_offsets(sizes)[set_idx]
    sizes = sizes[set_idx]
    n_segments = -(-3 * _required_probe_count(2**bands - 1, min_pct) // 4)
    is_probing = should_probe[set_idx] & (bands == _size_band(sizes))
    n_skippable = np.where(
        is_probing, 2 * n_segments - _required_probe_count(sizes, min_pct), _NOT_PROBING
    )

    entry_idx = np.repeat(np.arange(len(set_idx)), n_segments)
    segments = concat_ranges(np.zeros_like(set_idx), n_segments)
    tokens = tokens[concat_ranges(starts, sizes)]
    subset_idx = np.repeat(lengths_to_offsets(n_segments)[:-1], sizes) + (
        tokens >> 1
    ).view(np.int64) % np.repeat(n_segments, sizes)
    subset_hashes = mix64((bands[entry_idx] << 32 | segments).view(np.uint64))
    np.add.at(subset_hashes, subset_idx, tokens)

    hashes = mix64(np.concatenate([subset_hashes, subset_hashes[subset_idx] - tokens]))
    entry_idx = np.concatenate([entry_idx, entry_idx[subset_idx]])
    segments = np.concatenate([segments, segments[subset_idx]])
    is_deletion = np.arange(len(hashes)) >= len(subset_hashes)
    return {
        "hash": hashes,
        "holder": nodes[set_idx][entry_idx],
        "rest": hashes.astype(np.uint32) & ~np.uint32(1) | is_deletion,
        "segment": segments.astype(np.int32),
        "size": sizes.astype(np.int32)[entry_idx],
        "spare": n_skippable.astype(np.int32)[entry_idx],
    }


def _build_signature_index(corpus: ShingledCorpus) -> DataFrame:
    """Build the index entries that another set can match. ``list`` IDs are even for subsets and odd for deletions."""
    min_pct = corpus.min_pct

    def to_signature_records(batch: pa.RecordBatch) -> Iterator[Records]:
        for rows in iter_list_slices(batch["tokens"].offsets.to_numpy(), _BLOCK_TOKENS):
            yield _signatures(batch[rows], min_pct)

    def filter_matchable(records: Records, offsets: np.ndarray) -> pa.Table:
        has_subset = transform_groups(np.minimum, records["rest"] & 1, offsets) == 0
        matchable = select(records, has_subset & has_other_holder(records, offsets))
        list_ids = matchable["tag"].astype(np.int64) << 32 | matchable["rest"]
        columns = [
            list_ids,
            matchable["holder"],
            matchable["size"].astype(np.int64),
            matchable["segment"],
            matchable["spare"],
        ]
        return pa.table(columns, ["list", "node", "size", "segment", "spare"])

    # A set only looks for matches at least as large, so it probes only if it shares enough to match one of equal size.
    should_probe = meets_jaccard_threshold(
        F.col("n_shared"), 2 * F.col("size"), min_pct
    ).alias("probes")
    sets = (
        corpus.kept_sets()
        .join(corpus.texts, "node")
        .select(F.col("node").alias("holder"), "tokens", should_probe)
    )
    n_tokens = corpus.kept_sets().agg(F.sum(F.size("tokens"))).first()[0] or 0
    fields = {
        "rest": np.uint32,
        "segment": np.int32,
        "size": np.int32,
        "spare": np.int32,
    }
    schema = "list long, node long, size long, segment int, spare int"
    n_buckets = estimate_num_buckets(sets, _SIGNATURES_PER_TOKEN * n_tokens)
    return reduce_by_hash(
        sets, to_signature_records, fields, n_buckets, filter_matchable, schema
    )


def _select_cheapest_probes(index: DataFrame, scratch: Scratch) -> DataFrame:
    """Select the posting lists that each set probes, skipping its ``spare`` most expensive probes.

    A segment's second probe is useless without its first, so it is given at least the same cost and is dropped first.
    """
    is_deletion = F.col("list").bitwiseAND(1) == 1
    entries = index.withColumn("signature", F.shiftright("list", 1))
    count_cols = F.count_if(~is_deletion).alias("n_subsets"), F.count_if(
        is_deletion
    ).alias("n_deletions")
    list_lengths = scratch.table(entries.groupBy("signature").agg(*count_cols))
    probing_entries = entries.filter(F.col("spare") != _NOT_PROBING).join(
        list_lengths, "signature"
    )

    exact_probe = F.struct(
        F.lit(1).alias("step"), "list", (F.col("n_subsets") - 1).alias("cost")
    )
    neighbour_probe = F.struct(
        F.lit(2).alias("step"),
        F.col("list").bitwiseXOR(1).alias("list"),
        F.when(is_deletion, F.col("n_subsets"))
        .otherwise(F.col("n_deletions"))
        .alias("cost"),
    )
    probe_options = F.when(is_deletion, F.array(neighbour_probe)).otherwise(
        F.array(exact_probe, neighbour_probe)
    )
    probes = probing_entries.select(
        "node", "size", "segment", "spare", F.inline(probe_options)
    )

    node_window = Window.partitionBy("node")
    segment_window = node_window.orderBy("segment").rangeBetween(0, 0)
    exact_cost, neighbour_cost = (
        F.sum(F.when(F.col("step") == step, F.col("cost"))).over(segment_window)
        for step in (1, 2)
    )
    with_costs = probes.withColumn(
        "price",
        F.when(F.col("step") == 1, exact_cost).otherwise(
            F.greatest(exact_cost, neighbour_cost)
        ),
    )
    ranked = with_costs.withColumn(
        "rank",
        F.dense_rank().over(
            node_window.orderBy(F.desc("price"), F.desc("step"), "segment")
        ),
    )
    return ranked.filter("rank > spare and cost > 0").select("list", "node", "size")


def _find_duplicate_clusters(docs: DataFrame, width: int, min_pct: int) -> DataFrame:
    validate_similarity_params(width, min_pct)
    spark = docs.sparkSession
    with Scratch(spark, "jaccard-join") as scratch, small_arrow_batches(spark):
        with Scratch(spark, "jaccard-index") as index_scratch:
            corpus = ShingledCorpus.of(
                docs,
                index_scratch.table(_shared_shingle_upper_bounds(docs, width, min_pct)),
                width,
                min_pct,
                scratch,
            )
            index = index_scratch.table(_build_signature_index(corpus))
            probes = index_scratch.table(
                _select_cheapest_probes(index, index_scratch)
            ).withColumn("probes", F.lit(True))
            neighbourhoods = corpus.neighbourhoods(
                probes.union(index.select("list", "node", "size", F.lit(False)))
            )
        return corpus.classes(neighbourhoods)


def jaccard_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_pct: int = MIN_SIMILARITY_PCT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    A document's shingle set holds the 64-bit hashes of its distinct ``width``-word n-grams, with A to Z lower-cased. A
    shorter text is a single shingle. Two documents are connected if their Jaccard similarity is at least ``min_pct``
    percent. A null or empty text has no shingles and no edges. Rows that share an ID are treated as separate
    documents, and ``component_id`` is null only if all IDs in the component are null.
    """
    return _find_duplicate_clusters(docs, width, min_pct).select(
        "doc_id", "n_shingles", F.col("class_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_pct: int = MIN_SIMILARITY_PCT
) -> DataFrame:
    """Keep the earliest row of each component from ``jaccard_components``, breaking ties by text hash."""
    return keep_first_per_cluster(docs, _find_duplicate_clusters(docs, width, min_pct))

"""Cluster near duplicates from candidate lists, using exact Jaccard verification and connected components.

Identical texts form one node. The *head* of a list is its first probing node, and the lists that share a head form a
*neighbourhood*. Every member is compared with the head, which resolves a group of close duplicates in linear time.
Only the members left unconnected to the head (``is_stray``) are then compared with the other members, in tiles of
bounded size that return a spanning forest instead of the pairs. The clusters are exactly those that verifying all
candidate pairs would give.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    build_struct_array,
)
from closecast.llm.components import connected_components, contract_to_stars
from closecast.llm.corpus import (
    pack_row_struct,
    document_join_key,
    document_sort_key,
    text_digest,
    text_or_empty,
)
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.similarity import (
    meets_jaccard_threshold,
    passes_length_filter,
    verify_candidate_pairs,
)
from closecast.llm.tokens import Texts, map_texts, shingle_sets

# The texts are joined with the candidates in this many waves, so only part of the shuffle data is on disk at a time.
_TASK_WAVES = 2

# Approximate number of tokens per tile side. Small sets count as a minimum size, which also bounds the number of sets.
TILE_TOKENS = 2**18
_MIN_SET_WEIGHT = 256
_MATRIX_COLUMNS = 2048


def short_text_hash() -> Column:
    """Return a 64-bit hash of the text. It only selects candidates for verification, so collisions are harmless."""
    return F.xxhash64(text_or_empty()).alias("holder")


def _count_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens that each set in the ``left`` mask shares with each other set in the ``right`` mask."""
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets(sets.value_lengths().to_numpy())
    )
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(tokens) > 1) & (
        np.bincount(tokens, left[set_ids]) * np.bincount(tokens, right[set_ids]) > 0
    )
    set_ids = set_ids[is_shared[tokens]]
    columns = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    overlaps = np.zeros((left.sum(), right.sum()))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_tile_edges(tile: pa.Table, min_pct: int) -> pa.Table:
    sets = tile["tokens"].combine_chunks()
    roots, left, right = (tile[name].to_numpy() for name in ("root", "left", "right"))
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    total_sizes = sizes[left, None] + sizes[right]
    left_idx, right_idx = np.nonzero(
        (100 + min_pct) * _count_overlaps(sets, left, right) >= min_pct * total_sizes
    )
    return pa.table(
        contract_to_stars(np.stack([roots[left][left_idx], roots[right][right_idx]]))
    )


def _assign_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign members to tiles so that each unconnected member is paired with every other member, if either one probes.

    Unconnected members that probe are paired with all members. Those that do not are paired with the probing members
    that are connected to the head.
    """

    def make_role(unconnected_probes: Column | bool, left: bool) -> Column:
        return F.struct(
            F.lit(unconnected_probes).alias("kind"), F.lit(left).alias("left")
        )

    probes = F.col("probes")
    is_unconnected = F.col("is_stray")
    roles = (
        F.when(is_unconnected, make_role(unconnected_probes=probes, left=True)),
        make_role(unconnected_probes=True, left=False),
        F.when(
            probes & ~is_unconnected, make_role(unconnected_probes=False, left=False)
        ),
    )
    with_roles = members.select(
        "head", "node", "root", "size", F.inline(F.array_compact(F.array(*roles)))
    )

    left = F.col("left")
    weight = F.greatest("size", F.lit(_MIN_SET_WEIGHT)) / TILE_TOKENS
    grids = with_roles.groupBy("head", "kind").agg(
        F.ceil(F.sum(F.when(left, weight))).alias("n_left"),
        F.ceil(F.sum(F.when(~left, weight))).alias("n_right"),
        (F.min("root") != F.max("root")).alias("is_divided"),
    )
    with_grids = with_roles.join(
        scratch.table(grids.filter("n_left > 0 and n_right > 0 and is_divided")),
        ["head", "kind"],
    )
    n_buckets, n_other_buckets = (
        F.when(side, F.col("n_left")).otherwise(F.col("n_right"))
        for side in (left, ~left)
    )
    bucket = F.pmod(F.xxhash64("node"), n_buckets)
    other_bucket = F.col("across")
    tile = (
        F.when(left, bucket * F.col("n_right") + other_bucket)
        .otherwise(other_bucket * F.col("n_right") + bucket)
        .alias("tile")
    )
    replicated = with_grids.withColumn(
        "across", F.explode(F.sequence(F.lit(0), n_other_buckets - 1))
    )
    side_flags = F.max(left).alias("left"), F.max(~left).alias("right")
    return replicated.groupBy("head", "kind", tile, "node", "root").agg(*side_flags)


@dataclass(frozen=True)
class ShingledCorpus:
    """A materialised, shingled corpus: ``rows`` has one row per document, and ``texts`` one per distinct text with words."""

    rows: DataFrame
    texts: DataFrame
    min_pct: int
    scratch: Scratch

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        candidates: DataFrame,
        width: int,
        min_pct: int,
        scratch: Scratch,
    ) -> "ShingledCorpus":
        """Compute each document's shingle set size, and keep the sets that could match, once per run of identical texts.

        ``candidates`` maps each text hash (``holder``) to an upper bound on the tokens it can share (``n_shared``).
        """

        def build_shingle_sets(
            texts: Texts, n_shared: pa.Array, digests: pa.Array
        ) -> pa.Array:
            hashes, bounds = shingle_sets(texts, width)
            sizes = np.diff(bounds)
            is_first_copy = is_run_start(digests.to_numpy(zero_copy_only=False))
            keep_mask = is_first_copy & (
                min_pct * sizes <= 100 * n_shared.fill_null(0).to_numpy()
            )
            offsets = lengths_to_offsets(sizes * keep_mask).astype(np.int32)
            tokens = pa.ListArray.from_arrays(
                offsets, hashes[np.repeat(keep_mask, sizes)].view(np.int64)
            )
            return build_struct_array(size=sizes, tokens=tokens)

        def process_wave(wave: int) -> DataFrame:
            wave_docs = docs.select("doc_id", "text", short_text_hash()).filter(
                F.pmod("holder", F.lit(_TASK_WAVES)) == wave
            )
            return_type = "struct<size: long, tokens: array<long>>"
            sets = map_texts(
                build_shingle_sets,
                return_type,
                text_or_empty(),
                F.col("n_shared"),
                F.col("digest"),
            )
            shingled = (
                wave_docs.join(candidates, "holder", "left")
                .withColumn("digest", text_digest())
                .withColumn("set", sets)
            )
            node = (_TASK_WAVES * F.monotonically_increasing_id() + wave).alias("node")
            key = document_join_key().alias("key")
            return scratch.table(
                shingled.select(
                    "doc_id", "holder", "n_shared", key, "digest", node, "set.*"
                )
            )

        rows = reduce(DataFrame.union, map(process_wave, range(_TASK_WAVES)))
        first_doc = F.min(
            F.struct(document_sort_key().alias("order"), "key", "doc_id")
        ).alias("first")
        by_text = rows.filter(F.col("size") > 0).groupBy(
            "digest", "holder", "size", "n_shared"
        )
        return cls(
            rows,
            scratch.table(by_text.agg(F.min("node").alias("node"), first_doc)),
            min_pct,
            scratch,
        )

    def kept_sets(self) -> DataFrame:
        """Return ``node`` and ``tokens`` for the retained shingle sets."""
        return self.rows.filter(F.size("tokens") > 0).select("node", "tokens")

    def neighbourhoods(self, entries: DataFrame) -> DataFrame:
        """Materialise ``head`` and ``node`` for each member that probes or shares enough tokens to match a probing node.

        ``entries`` has ``list``, ``node``, ``size`` and ``probes``. A probing entry's candidates are all in its list.
        ``entries`` is not read again after this call.
        """
        head_aggs = (
            F.min("node").alias("head"),
            F.min_by("size", "node").alias("other_size"),
            F.min("size").alias("least"),
        )
        heads = self.scratch.table(
            entries.filter("probes").groupBy("list").agg(*head_aggs)
        )
        members = (
            entries.join(heads, "list")
            .filter("node != head")
            .groupBy("head", "other_size", "node", "size")
        )
        members = members.agg(
            F.max("probes").alias("probes"), F.min("least").alias("least")
        )
        can_match = meets_jaccard_threshold(
            F.col("n_shared"), F.col("size") + F.col("least"), self.min_pct
        )
        eligible = members.join(self.texts.select("node", "n_shared"), "node").filter(
            F.col("probes") | can_match
        )
        materialised = self.scratch.table(eligible)
        self.scratch.release(heads)
        return materialised

    def _components(self, members: DataFrame) -> DataFrame:
        scratch = self.scratch
        min_pct = self.min_pct
        sets = self.kept_sets()
        head_edges = verify_candidate_pairs(
            members.filter(passes_length_filter(min_pct)).select("node", "head"),
            sets,
            min_pct,
        )
        roots = connected_components(scratch.table(head_edges), scratch)

        root = F.coalesce("root", "node")
        with_roots = members.join(roots, "node", "left").join(
            roots.toDF("head", "head_root"), "head", "left"
        )
        with_roots = scratch.table(
            with_roots.withColumns(
                {"root": root, "is_stray": root != F.coalesce("head_root", "head")}
            )
        )
        tiles = (
            _assign_tiles(with_roots, scratch)
            .join(sets, "node")
            .groupBy("head", "kind", "tile")
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, min_pct), "node long, root long"
        )
        return connected_components(scratch.table(tile_edges.union(roots)), scratch)

    def classes(self, neighbourhoods: DataFrame) -> DataFrame:
        """Return a persistent table of ``doc_id``, ``key``, ``n_shingles``, ``class_id`` and ``is_first`` per document."""
        members = self.texts.join(self._components(neighbourhoods), "node", "left")
        members = members.select(
            "digest", "first", F.coalesce("root", "node").alias("root")
        )
        representatives = self.scratch.table(
            members.groupBy("root").agg(F.min("first").alias("first"))
        )
        clusters = self.rows.join(
            members.drop("first").join(representatives, "root"), "digest", "left"
        ).select(
            "doc_id",
            "key",
            F.col("size").alias("n_shingles"),
            F.coalesce("first.doc_id", "doc_id").alias("class_id"),
            (F.coalesce("first.key", "key") == F.col("key")).alias("is_first"),
        )
        return write_persistent_table(clusters, "duplicate-classes")


def keep_first_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the first row of each cluster. Among rows with the same id and text, keep the smallest by the other columns.

    Only those duplicate rows are ranked. All other rows just go through an anti join on the dropped or duplicated keys.
    """
    by_key = clusters.groupBy("key").agg(
        F.bool_and("is_first").alias("is_first"), F.count("*").alias("n_rows")
    )
    duplicate_keys = write_persistent_table(
        by_key.filter("n_rows > 1 or not is_first").drop("n_rows"), "duplicate-keys"
    )
    keyed = pack_row_struct(docs).withColumn(
        "key", document_join_key("row.doc_id", "row.text")
    )
    unique_docs = keyed.join(duplicate_keys, "key", "left_anti").select("row.*")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    ranked = keyed.join(tied_keys, "key", "left_semi").withColumn("place", row_number)
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))

"""MinHash fingerprints (Broder 1997) and near-duplicate detection using LSH banding with exact verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import lengths_to_offsets
from closecast.llm.corpus import (
    MIN_SIMILARITY_PCT,
    SHINGLE_WORDS,
    document_join_key,
    text_or_empty,
)
from closecast.llm.near_duplicates import ShingledCorpus, short_text_hash
from closecast.llm.scratch import Scratch, small_arrow_batches
from closecast.llm.similarity import validate_similarity_params
from closecast.llm.tokens import Texts, map_texts, mix64, shingle_hashes

_SIGNATURE_DTYPE = np.dtype("<u2")
_HASH_SPACE_SIZE = 2**32


@dataclass(frozen=True)
class MinHash:
    """A family of ``bands * band_size`` permutations ``a * x + b`` of 32-bit shingle hashes.

    Two sets with Jaccard similarity s share a band with probability ``1 - (1 - s ** band_size) ** bands``. The defaults
    give 99.6% at s = 0.75 and 99.96% at s = 0.8.
    """

    bands: int = 20
    band_size: int = 5
    width: int = SHINGLE_WORDS
    seed: int = 0

    def _signatures(self, texts: Texts) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, self.width)
        hashes32 = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        coefficients = mix64(
            mix64(np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64))
            + np.uint64(self.seed)
        )
        min_hashes = np.zeros((len(coefficients), texts.n_texts), np.uint32)
        for row, multiplier, increment in zip(
            min_hashes,
            coefficients.astype(np.uint32) | 1,
            (coefficients >> 32).astype(np.uint32),
        ):
            row[non_empty] = np.minimum.reduceat(
                hashes32 * multiplier + increment, offsets[non_empty]
            )
        signatures = np.ascontiguousarray(
            (min_hashes ^ (min_hashes >> 16)).T, _SIGNATURE_DTYPE
        )
        return Texts(
            signatures.view(np.uint8).ravel(),
            np.arange(texts.n_texts + 1) * signatures[0].nbytes,
        ).to_arrow()

    def fingerprint(self, text: Column) -> Column:
        """Compute the MinHash signature, two bytes per permutation. Null texts and texts with no words yield zeros."""
        return map_texts(self._signatures, "binary", text)

    def band_keys(self, fingerprint: Column) -> Column:
        """Return one LSH bucket key for each band of a fingerprint."""
        band_bytes = self.band_size * _SIGNATURE_DTYPE.itemsize
        keys = (
            F.xxhash64(
                F.lit(band), F.substring(fingerprint, band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        )
        return F.array(*keys)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching values in their fingerprints.

    The result is null if either fingerprint is null or empty, or if their lengths differ. Texts with no words are
    treated as identical.
    """

    def compute_match_fractions(left_batch: Texts, right_array: pa.Array) -> pa.Array:
        right_batch = Texts.of(right_array)
        lengths = np.diff(left_batch.bounds)
        is_valid = (lengths > 0) & (lengths == np.diff(right_batch.bounds))
        left_values, right_values = (
            batch.data[np.repeat(is_valid, np.diff(batch.bounds))].view(
                _SIGNATURE_DTYPE
            )
            for batch in (left_batch, right_batch)
        )
        fractions = np.zeros(len(is_valid))
        n_values = lengths[is_valid] // _SIGNATURE_DTYPE.itemsize
        fractions[is_valid] = (
            np.add.reduceat(
                left_values == right_values, lengths_to_offsets(n_values)[:-1]
            )
            / n_values
        )
        return pa.array(fractions, mask=~is_valid)

    return map_texts(compute_match_fractions, "double", left, right)


def compute_fingerprints(docs: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row. Identical texts always get the same fingerprint."""
    return compute_keyed_fingerprints(docs, family).select("doc_id", "fingerprint")


def compute_keyed_fingerprints(
    docs: DataFrame, family: MinHash = MinHash()
) -> DataFrame:
    """Return fingerprints with each row's join ``key`` and text hash (``holder``). Use this form to persist them."""
    fingerprint = family.fingerprint(text_or_empty()).alias("fingerprint")
    return docs.select(
        "doc_id", document_join_key().alias("key"), short_text_hash(), fingerprint
    )


def _find_shared_bands(
    fingerprints: DataFrame, family: MinHash, scratch: Scratch
) -> DataFrame:
    """Return the text hash (``holder``) and band key (``list``) for bands shared by at least two distinct texts."""
    distinct_fingerprints = scratch.table(
        fingerprints.select("holder", "fingerprint").distinct()
    )
    bands = distinct_fingerprints.select(
        "holder", F.explode(family.band_keys(F.col("fingerprint"))).alias("list")
    )
    shared_keys = scratch.table(
        bands.groupBy("list")
        .agg((F.min("holder") != F.max("holder")).alias("many"))
        .filter("many")
    )
    shared_bands = scratch.table(bands.join(shared_keys, "list", "left_semi"))
    scratch.release(distinct_fingerprints, shared_keys)
    return shared_bands


def minhash_classes(
    docs: DataFrame,
    family: MinHash = MinHash(),
    min_pct: int = MIN_SIMILARITY_PCT,
    printed: DataFrame | None = None,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``key``, ``n_shingles``, ``class_id`` and ``is_first`` per row.

    Two documents are linked if their fingerprints share a band and their shingle sets have an exact Jaccard similarity
    of at least ``min_pct`` percent. ``class_id`` is the smallest id in the connected component, and ``key`` is
    ``corpus.document_join_key``. Null or empty texts are never linked, and rows that share an id are treated as
    separate documents. Pass the stored output of ``compute_keyed_fingerprints`` as ``printed`` to avoid recomputing it.
    """
    validate_similarity_params(family.width, min_pct)
    spark = docs.sparkSession
    with Scratch(spark, "minhash") as scratch, small_arrow_batches(spark):
        with Scratch(spark, "minhash-bands") as band_scratch:
            shared_bands = _find_shared_bands(
                (
                    compute_keyed_fingerprints(docs, family)
                    if printed is None
                    else printed
                ),
                family,
                band_scratch,
            )
            candidates = band_scratch.table(
                shared_bands.select(
                    "holder", F.lit(_HASH_SPACE_SIZE).alias("n_shared")
                ).distinct()
            )
            corpus = ShingledCorpus.of(docs, candidates, family.width, min_pct, scratch)
            entries = band_scratch.table(
                shared_bands.join(corpus.texts, "holder").select("list", "node", "size")
            )
            neighbourhoods = corpus.neighbourhoods(
                entries.withColumn("probes", F.lit(True))
            )
        return corpus.classes(neighbourhoods)

"""BM25 ranked search, using term-at-a-time evaluation with accumulator pruning (Turtle and Flood 1995).

One pass over the texts stores each document's length and its term frequencies for the query terms. Spark aggregates
these into corpus statistics. Each task then builds an inverted index of its partition, one shard at a time, and runs
all queries against it. Only each shard's top-k documents are shuffled, never texts or posting lists, so a term that
occurs in every document does not cause skew.

Scores are integers, so the ranking is exact and does not depend on how the corpus is partitioned.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    build_struct_array,
)
from closecast.llm.corpus import MAX_DOC_ID, document_sort_key, text_or_empty
from closecast.llm.query_blocks import (
    BLOCK_BYTES,
    top_k_per_group,
    broadcast,
    iter_query_blocks,
)
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.tokens import ALPHANUMERIC_LOWER_RULE, Texts, map_texts, split_words
from closecast.sources.tables import empty_dataframe

N_RESULTS = 10

# BM25 parameters: k1 (term frequency saturation) in tenths, and b (length normalization) in percent.
K1_TENTHS, B_PCT = 8, 75

SHARD_POSTINGS = 2**21

_WEIGHT_UNITS, _IMPACT_UNITS = 1000, 10**6
_SHARD_TEXT_BYTES = 2**21
_QUERY_OVERHEAD_BYTES = 64


class _WeightedQueries(NamedTuple):
    """Query ``i``'s ``terms`` start at ``bounds[i]``, rarest first. ``weights`` are IDF times query term frequency."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, their total length, and the number of distinct query terms."""

    n_docs: int
    n_terms: int
    vocabulary_size: int


def _count_term_pairs(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | terms)
    offsets = find_run_offsets(pairs)
    return (
        pairs[offsets[:-1]] >> 32,
        pairs[offsets[:-1]].astype(np.int32),
        np.diff(offsets).astype(np.int32),
    )


def _compute_term_frequencies(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""

    def count_terms(texts: Texts) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_LOWER_RULE)
        term_ids = (
            pc.index_in(words.to_arrow(), vocabulary.value).fill_null(-1).to_numpy()
        )
        text_indices, terms, counts = _count_term_pairs(
            offsets_to_parent_indices(words.bounds)[term_ids >= 0],
            term_ids[term_ids >= 0],
        )
        return build_struct_array(
            length=np.diff(words.bounds),
            terms=build_list_array(text_indices, pa.array(terms), texts.n_texts),
            counts=build_list_array(text_indices, pa.array(counts), texts.n_texts),
        )

    return_type = "struct<length: long, terms: array<int>, counts: array<int>>"
    term_counts = map_texts(
        count_terms, return_type, text_or_empty(), max_bytes=_SHARD_TEXT_BYTES
    ).alias("counted")
    return (
        docs.select(F.col("doc_id").cast("long"), term_counts)
        .select("doc_id", "counted.*")
        .filter("length > 0")
    )


def _compute_corpus_stats(
    counts: DataFrame, vocabulary_size: int
) -> tuple[_CorpusStats, np.ndarray]:
    """Return the corpus totals and the document frequency of each term."""
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("length")).first()
    doc_freq_table = (
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return _CorpusStats(n_docs, n_terms or 0, vocabulary_size), doc_freqs


def _weight_query_terms(
    terms: np.ndarray, offsets: np.ndarray, n_docs: int, doc_freqs: np.ndarray
) -> _WeightedQueries:
    """Weight the query terms by IDF, dropping those that cannot contribute to a score."""
    query_indices, terms, term_freqs = _count_term_pairs(
        offsets_to_parent_indices(offsets), terms
    )
    idf = np.floor(
        _WEIGHT_UNITS * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))
    ).astype(np.int64)
    order = np.lexsort((doc_freqs[terms], query_indices))
    order = order[(idf * doc_freqs > 0)[terms[order]]]
    weights = idf[terms[order]] * term_freqs[order]
    return _WeightedQueries(
        terms[order],
        weights,
        np.searchsorted(query_indices[order], np.arange(len(offsets))),
    )


class InvertedIndexShard:
    """Posting lists for a shard of documents. A posting's impact is its score contribution at term weight 1."""

    def __init__(
        self,
        docs: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        vocabulary_size: int,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        self._docs = docs[order]
        self._impacts = impacts[order]
        self._bounds = lengths_to_offsets(np.bincount(terms, minlength=vocabulary_size))
        self._peaks = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self._peaks, terms, impacts)
        self.n_accumulators = 0

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, count: int, bar: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents that reach both ``bar`` and the shard's ``count``-th best score, with their exact scores.

        ``max_remaining`` is an upper bound on what the unprocessed terms can add. While it meets the threshold ``bar``,
        each posting list creates accumulators for its documents. After that, lists only update the accumulators that
        can still reach the threshold. The threshold is raised to the ``count``-th best partial score after each term.
        """
        upper_bounds = weights * self._peaks[terms]
        term_plan = np.column_stack(
            [terms, weights, np.cumsum(upper_bounds[::-1])[::-1]]
        )[upper_bounds > 0]
        docs, scores = np.empty((2, 0), np.int64)
        for term, weight, max_remaining in term_plan.tolist():
            postings = slice(self._bounds[term], self._bounds[term + 1])
            posting_docs = self._docs[postings]
            if max_remaining >= bar:
                positions = np.searchsorted(docs, posting_docs)
                is_new = np.append(docs, -1)[positions] != posting_docs
                docs = np.insert(docs, positions[is_new], posting_docs[is_new])
                scores = np.insert(scores, positions[is_new], 0)
                self.n_accumulators += np.count_nonzero(is_new)
            else:
                is_candidate = scores + max_remaining >= bar
                docs = docs[is_candidate]
                scores = scores[is_candidate]
                if not len(docs):
                    break
            positions = np.searchsorted(posting_docs[:-1], docs)
            scores += (
                weight
                * self._impacts[postings][positions]
                * (posting_docs[positions] == docs)
            )
            if len(scores) >= count:
                bar = max(bar, np.partition(scores, -count)[-count])
        return docs[scores >= bar], scores[scores >= bar]


def _build_inverted_index(
    batch: pa.RecordBatch, stats: _CorpusStats
) -> InvertedIndexShard:
    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
    )
    term_freqs = batch["counts"].flatten().to_numpy().astype(np.int64)
    # Use Python integers, since a long document's length times the size of a large corpus overflows int64.
    lengths = batch["length"].to_numpy().astype(object)
    length_norm_pct = (
        100 - B_PCT + B_PCT * stats.n_docs * lengths // stats.n_terms
    ).astype(np.int64)
    impacts = (
        1000
        * _IMPACT_UNITS
        * term_freqs
        // (1000 * term_freqs + K1_TENTHS * length_norm_pct[doc_indices])
    )
    return InvertedIndexShard(
        doc_indices, batch["terms"].flatten().to_numpy(), impacts, stats.vocabulary_size
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch)
        size += len(batch) + len(batch["terms"].flatten())
        if size >= SHARD_POSTINGS:
            yield pa.concat_batches(buffered)
            buffered, size = [], 0
    if size:
        yield pa.concat_batches(buffered)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    ids: pa.Array,
    queries: _WeightedQueries,
    stats: _CorpusStats,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards sequentially, using the top scores so far as the pruning threshold for the next."""
    top_scores = np.ones((len(ids), count), np.int64)
    for batch in _iter_shards(batches):
        shard = _build_inverted_index(batch, stats)
        sort_keys = batch["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        hits = []
        for query_idx, term_slice in enumerate(
            map(slice, queries.bounds, queries.bounds[1:])
        ):
            docs, scores = shard.contenders(
                queries.terms[term_slice],
                queries.weights[term_slice],
                count,
                top_scores[query_idx, 0],
            )
            top_k = np.lexsort((sort_keys[docs], -scores))[:count]
            top_scores[query_idx] = np.sort(
                np.append(top_scores[query_idx], scores[top_k])
            )[-count:]
            hits.append([np.full_like(top_k, query_idx), docs[top_k], scores[top_k]])
        query_indices, docs, scores = np.hstack(hits)
        columns = {
            "query": query_indices,
            "item_id": ids.take(query_indices),
            "doc_id": batch["doc_id"].take(docs),
            "score": scores,
        }
        yield pa.record_batch(columns)


def _search_query_block(
    docs: DataFrame, block: pa.Table, count: int, schema: str, result_scratch: Scratch
) -> DataFrame:
    spark = docs.sparkSession
    words = split_words(Texts.of(block["text"].chunk(0)), ALPHANUMERIC_LOWER_RULE)
    encoded = words.to_arrow().dictionary_encode()
    with Scratch(spark, "term-counts") as scratch:
        with broadcast(spark, encoded.dictionary) as vocabulary:
            counts = scratch.table(_compute_term_frequencies(docs, vocabulary))
        stats, doc_freqs = _compute_corpus_stats(counts, len(encoded.dictionary))
        queries = _weight_query_terms(
            encoded.indices.to_numpy(), words.bounds, stats.n_docs, doc_freqs
        )
        with broadcast(
            spark, (block["item_id"].chunk(0), tuple(queries))
        ) as query_broadcast:

            def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return _search_partition(
                    batches,
                    query_broadcast.value[0],
                    _WeightedQueries(*query_broadcast.value[1]),
                    stats,
                    count,
                )

            hits = counts.mapInArrow(search, f"query long, {schema}")
            return result_scratch.table(
                top_k_per_group(
                    hits, ["query"], [F.desc("score"), document_sort_key()], count
                ).drop("query")
            )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = N_RESULTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top ``count`` documents for each query ``text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Scores are BM25 scaled by
    10^9, without the constant factor k1 + 1, and repeated query terms count once per occurrence. Only positive scores
    are returned, and ties go to the earlier document.

    Null and empty texts have no terms: such queries return nothing, and such documents are excluded from the corpus
    statistics. Every row of ``docs`` is a separate document, including duplicates. Queries are deduplicated by ID and
    text; remaining queries with a shared or null ID are ranked separately. Each ``block_bytes`` of queries requires one
    pass over the corpus.
    """
    if count < 1:
        raise ValueError(f"a search returns at least one document, not {count}")
    spark = docs.sparkSession
    distinct_queries = queries.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    schema = f"item_id {distinct_queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    query_bytes = F.octet_length("text") + _QUERY_OVERHEAD_BYTES + 8 * count
    with Scratch(spark, "lexical-search") as scratch:
        blocks = iter_query_blocks(
            scratch.table(distinct_queries),
            ["item_id", "text"],
            query_bytes,
            block_bytes,
        )
        block_results = (
            _search_query_block(docs, block, count, schema, scratch) for block in blocks
        )
        ranked = reduce(
            DataFrame.unionByName,
            block_results,
            empty_dataframe(spark, f"{schema}, rank int"),
        )
        return write_persistent_table(
            ranked.select("item_id", "rank", "doc_id", "score"), "search-results"
        )

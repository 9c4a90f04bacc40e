"""Find benchmark text in training documents, using a suffix array over each shard of the documents.

A shard is a few megabytes of documents, indexed in the task that reads them, so the corpus is never shuffled. Every
suffix of every benchmark item is binary-searched in every shard until it stops matching. Words are runs of ASCII
letters, digits and non-ASCII characters, with A to Z lower-cased, and they are compared exactly.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    concat_ranges,
    build_struct_array,
)
from closecast.llm.corpus import (
    pack_row_struct,
    document_join_key,
    document_sort_key,
    text_or_empty,
)
from closecast.llm.query_blocks import iter_query_blocks
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.suffix_array import SEPARATOR, WordSequence, sort_suffixes
from closecast.llm.tokens import ALPHANUMERIC_LOWER_RULE, Texts, map_texts, split_words

WINDOW_WORDS = 13
MAX_HIT_PCT = 5
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20

_UNKNOWN_WORD_ID = -1
_ITEM_OVERHEAD_BYTES = 32
_MATCH_SCHEMA = (
    "struct<n_words: long, doc_word: long, item_id: string, item_word: long>"
)
_HITS_SCHEMA = f"struct<n_words: long, hit_words: array<long>, item_ids: array<string>, longest: {_MATCH_SCHEMA}>"


class _BenchmarkItems(NamedTuple):
    ids: pa.Array
    sequence: WordSequence


class _SuffixMatches(NamedTuple):
    """The item suffixes whose first ``length`` words occur in a shard, with their suffix-array intervals."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _SuffixArrayShard:
    """A shard of tokenised documents and its suffix array."""

    def __init__(self, texts: Texts) -> None:
        self.sequence = WordSequence.of(split_words(texts, ALPHANUMERIC_LOWER_RULE))
        self.suffixes = sort_suffixes(self.sequence)

    def _first_at_least(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each interval for the first suffix whose word at offset ``depth`` is at least the given id."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = (
                self.sequence.symbols[self.suffixes[middle] + depth] < word_ids[active]
            )
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def search(self, items: WordSequence, all_up_to: int) -> Iterator[_SuffixMatches]:
        """Yield the matches of each length, narrowing every item suffix's interval one word at a time.

        Beyond ``all_up_to`` words, a suffix is pruned if it only occurs as the tail of the preceding suffix. That
        match is longer at every occurrence, so a long quotation is extended once rather than from each of its words.
        """
        vocab_indices = pc.index_in(items.vocabulary, self.sequence.vocabulary)
        query = np.append(
            _UNKNOWN_WORD_ID,
            pc.add(vocab_indices, 1).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
        )[items.symbols]
        starts = np.flatnonzero(query != _UNKNOWN_WORD_ID)
        word_offsets = lengths_to_offsets(np.bincount(self.sequence.symbols))
        matches = _SuffixMatches(
            1, starts, word_offsets[query[starts]], word_offsets[query[starts] + 1]
        )
        while len(matches.suffixes):
            yield matches
            depth, starts, low, high = matches
            word_ids = query[starts + depth]
            low = self._first_at_least(
                word_ids, depth, np.where(word_ids == _UNKNOWN_WORD_ID, high, low), high
            )
            high = self._first_at_least(word_ids + 1, depth, low, high)
            is_active = low < high
            if depth >= all_up_to:
                is_active[1:] &= (np.diff(starts) > 1) | (
                    (matches.high - matches.low)[1:] > (high - low)[:-1]
                )
            matches = _SuffixMatches(
                depth + 1, starts[is_active], low[is_active], high[is_active]
            )


def _find_longest_match_per_document(
    shard: _SuffixArrayShard,
    items: _BenchmarkItems,
    lengths: np.ndarray,
    item_starts: np.ndarray,
) -> pa.Array:
    """Return each document's first longest match, given the length and item suffix of the longest match at each word."""
    doc_starts = shard.sequence.bounds[:-1]
    n_positions = len(lengths)
    positions = (
        np.minimum.reduceat(np.arange(n_positions) - lengths * n_positions, doc_starts)
        % n_positions
    )
    (item_idx, item_word), is_unmatched = (
        items.sequence.locate(item_starts[positions]),
        lengths[positions] == 0,
    )
    fields = (
        lengths[positions],
        positions - doc_starts,
        items.ids.take(pa.array(item_idx, mask=is_unmatched)),
        item_word,
    )
    return pa.StructArray.from_arrays(
        fields,
        ["n_words", "doc_word", "item_id", "item_word"],
        mask=pa.array(is_unmatched),
    )


def _find_window_hits(texts: Texts, items: _BenchmarkItems, window: int) -> pa.Array:
    shard = _SuffixArrayShard(texts)
    sequence = items.sequence
    is_covered, (lengths, item_starts) = np.zeros(len(shard.suffixes), bool), np.zeros(
        (2, len(shard.suffixes)), np.int64
    )
    doc_item_pairs = [np.empty(0, np.int64)]
    for length, starts, low, high in shard.search(sequence, window):
        _, unique_idx = np.unique(low, return_index=True)
        positions = shard.suffixes[
            concat_ranges(low[unique_idx], (high - low)[unique_idx])
        ]
        lengths[positions], item_starts[positions] = length, np.repeat(
            starts[unique_idx], (high - low)[unique_idx]
        )
        is_whole_item = (sequence.symbols[starts - 1] == SEPARATOR) & (
            sequence.symbols[starts + length] == SEPARATOR
        )
        is_hit = is_whole_item | (length == window)
        if length <= window and is_hit.any():
            item_idx, low, high = np.unique(
                [sequence.locate(starts[is_hit])[0], low[is_hit], high[is_hit]], axis=1
            )
            positions = shard.suffixes[concat_ranges(low, high - low)]
            is_covered[np.unique(positions)[:, None] + np.arange(length)] = True
            doc_item_pairs.append(
                shard.sequence.locate(positions)[0] << 32
                | np.repeat(item_idx, high - low)
            )
    doc_idx, item_idx = np.divmod(np.unique(np.concatenate(doc_item_pairs)), 2**32)
    hit_docs, hit_words = shard.sequence.locate(np.flatnonzero(is_covered))
    return build_struct_array(
        n_words=np.diff(shard.sequence.bounds) - 1,
        hit_words=build_list_array(hit_docs, pa.array(hit_words), texts.n_texts),
        item_ids=build_list_array(doc_idx, items.ids.take(item_idx), texts.n_texts),
        longest=_find_longest_match_per_document(shard, items, lengths, item_starts),
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the items in blocks of at most ``block_bytes``. Each block costs one pass over the documents.

    An empty placeholder item is added so that even an empty benchmark yields a block.
    """
    placeholder = benchmark.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.lit("")
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), text_or_empty().alias("text"))
        .union(placeholder)
        .distinct()
    )
    for block in iter_query_blocks(
        items, items.columns, F.octet_length("text") + _ITEM_OVERHEAD_BYTES, block_bytes
    ):
        ids, texts = (column.chunk(0) for column in block.columns)
        sequence = WordSequence.of(
            split_words(Texts.of(texts), ALPHANUMERIC_LOWER_RULE)
        )
        yield benchmark.sparkSession.sparkContext.broadcast((ids, tuple(sequence)))


def _load_benchmark_items(block: Broadcast) -> _BenchmarkItems:
    ids, sequence = block.value
    return _BenchmarkItems(ids, WordSequence(*sequence))


def _merge_hits(hits: Column, more: Column) -> Column:
    """Merge one document's hits from two benchmark blocks."""

    def sort_key(match: Column) -> Column:
        parts = (
            -F.coalesce(match.n_words, F.lit(0)),
            match.doc_word,
            match.item_id.isNull(),
            match,
        )
        return F.struct(*(part.alias(f"part_{i}") for i, part in enumerate(parts)))

    longest = F.when(
        sort_key(more.longest) < sort_key(hits.longest), more.longest
    ).otherwise(hits.longest)
    merged_arrays = (
        F.array_union(hits[name], more[name]).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return F.struct(
        hits.n_words.alias("n_words"), *merged_arrays, longest.alias("longest")
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its hit words, matching item ids and longest match.

    The last block is searched lazily, when the result is read. For earlier blocks, only join keys and hits are stored.
    """

    def build_hits_column(block: Broadcast) -> Column:
        def find_hits(texts: Texts) -> pa.Array:
            return _find_window_hits(texts, _load_benchmark_items(block), window)

        return map_texts(
            find_hits, _HITS_SCHEMA, text_or_empty("row.text"), max_bytes=SHARD_BYTES
        ).alias("hits")

    keyed_docs = pack_row_struct(docs).withColumn(
        "key", document_join_key("row.doc_id", "row.text")
    )
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    block_hits = []
    with Scratch(docs.sparkSession, "benchmark-blocks") as scratch:
        block = next(blocks)
        for next_block in blocks:
            block_hits.append(
                scratch.table(
                    keyed_docs.select("key", build_hits_column(block)).dropDuplicates(
                        ["key"]
                    )
                )
            )
            block.destroy()
            block = next_block
        docs_with_hits = keyed_docs.select("*", build_hits_column(block))
        if block_hits:
            earlier_hits = (
                reduce(DataFrame.union, block_hits)
                .groupBy("key")
                .agg(F.collect_list("hits").alias("earlier"))
            )
            docs_with_hits = docs_with_hits.join(
                write_persistent_table(earlier_hits, "benchmark-hits"), "key"
            )
            docs_with_hits = docs_with_hits.withColumn(
                "hits", F.aggregate("earlier", "hits", _merge_hits)
            )
    return docs_with_hits.select("row", "hits.*")


def _is_contaminated(max_hit_pct: int) -> Column:
    n_hit_words = F.size("hit_words").cast("long")
    return (n_hit_words > 0) & (100 * n_hit_words >= max_hit_pct * F.col("n_words"))


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_pct: int = MAX_HIT_PCT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids``, ``contaminated`` and ``longest`` for each row.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. ``hit_words`` holds the
    zero-based positions of the words inside any occurrence of a window. A document is contaminated if they make up at
    least ``max_hit_pct`` percent of it. Rows are evaluated independently. Null and empty texts and items match nothing,
    items that share an id count as one, and an item with a null id adds to ``hit_words`` but not to ``item_ids``.

    ``longest`` is the document's longest verbatim match, regardless of the window size: its ``n_words``, its
    ``item_id``, and its start position in both texts, ``doc_word`` and ``item_word``. Ties are broken by position in
    the document, then by item id as a string. It is null if the document shares no word with any item.
    """
    return _with_hits(docs, benchmark, window, block_bytes).select(
        "row.doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        _is_contaminated(max_hit_pct).alias("contaminated"),
        "longest",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_pct: int = MAX_HIT_PCT,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_hits`` flags as contaminated, preserving all columns.

    Duplicate rows are kept or dropped together. Null and empty texts are kept, as is every row if the benchmark is empty.
    """
    docs_with_hits = _with_hits(docs, benchmark, window, BENCHMARK_BLOCK_BYTES)
    return docs_with_hits.filter(~_is_contaminated(max_hit_pct)).select("row.*")


def _find_longest_matches_in_shard(
    texts: Texts, doc_ids: pa.Array, items: _BenchmarkItems
) -> pa.RecordBatch:
    """Return every occurrence of each item's longest match within the shard."""
    shard = _SuffixArrayShard(texts)
    lengths, low, high = np.zeros((3, len(items.sequence.symbols)), np.int64)
    for matches in shard.search(items.sequence, all_up_to=1):
        lengths[matches.suffixes], low[matches.suffixes], high[matches.suffixes] = (
            matches.length,
            matches.low,
            matches.high,
        )
    item_idx, item_word = items.sequence.locate(np.arange(len(lengths)))
    max_lengths = np.zeros(len(items.ids), np.int64)
    np.maximum.at(max_lengths, item_idx, lengths)
    best_starts = np.flatnonzero(lengths == max_lengths[item_idx])
    doc_idx, doc_word = shard.sequence.locate(
        shard.suffixes[concat_ranges(low[best_starts], (high - low)[best_starts])]
    )
    best_starts = np.repeat(best_starts, (high - low)[best_starts])
    columns = [
        items.ids.take(item_idx[best_starts]),
        lengths[best_starts],
        doc_ids.take(doc_idx),
        doc_word,
        item_word[best_starts],
    ]
    return pa.record_batch(
        columns, ["item_id", "n_words", "doc_id", "doc_word", "item_word"]
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest verbatim match in the corpus, with no minimum length.

    The columns are ``item_id``, ``n_words``, ``doc_id``, and the match's start position in the document and in the item,
    ``doc_word`` and ``item_word``. The earliest position wins ties. Items that share no word with the corpus are omitted.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_key = F.struct(-F.col("n_words"), document_sort_key(), "doc_word", "item_word")

    def select_best_per_item(matches: DataFrame) -> DataFrame:
        best_match = F.min_by(
            F.struct("n_words", "doc_id", "doc_word", "item_word"), sort_key
        )
        return (
            matches.groupBy("item_id")
            .agg(best_match.alias("best"))
            .select("item_id", "best.*")
        )

    def find_block_matches(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, shard in Texts.of(batch["text"]).blocks(SHARD_BYTES):
                    yield _find_longest_matches_in_shard(
                        shard, batch["doc_id"][rows], _load_benchmark_items(block)
                    )

        shard_matches = texts.mapInArrow(
            search_partition,
            "item_id string, n_words long, doc_id long, doc_word long, item_word long",
        )
        return write_persistent_table(
            select_best_per_item(shard_matches), "longest-matches"
        )

    matches, *remaining_matches = map(
        find_block_matches, _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    for block_matches in remaining_matches:
        matches = matches.unionByName(block_matches)
    return select_best_per_item(matches)

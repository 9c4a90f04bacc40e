"""Word-level substring deduplication using a compressed FM-index per shard.

``passages`` partitions the corpus into shards. Each shard's text is indexed and then streamed through the index, and
the intervals whose matching statistics reach the window length are removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import offsets_to_parent_indices, build_struct_array
from closecast.llm.fm_index import FmIndex
from closecast.llm.passages import (
    SPANS_SCHEMA,
    WindowMatcher,
    ExcerptShard,
    TextUnits,
    WindowMatches,
    remove_spans,
    with_repeated_spans,
)
from closecast.llm.suffix_array import WordSequence
from closecast.llm.tokens import (
    WHITESPACE_RULE,
    Texts,
    ngram_hashes,
    ngram_starts,
    map_texts,
    split_words,
)

WINDOW_WORDS = 20
SHARD_BYTES = 3 * 2**20


class _WordWindowMatcher(WindowMatcher):
    unit_bytes = 6
    within_document = True

    def __init__(self, window: int) -> None:
        if window < 1:
            raise ValueError("a window needs at least one word")
        self.window = window
        self.gram = max(1, 2 * window // 5)

    def units(self, texts: Texts, ngram_size: int) -> TextUnits:
        words = split_words(texts, WHITESPACE_RULE)
        return TextUnits(
            words.starts,
            words.ends,
            ngram_hashes(words.hashes(), ngram_size),
            words.bounds,
        )

    def judge(self, shard: ExcerptShard) -> Iterator[WindowMatches]:
        words = split_words(shard.texts, WHITESPACE_RULE)
        sequence = WordSequence.of(words)
        parent_indices = offsets_to_parent_indices(words.bounds)
        starts = words.starts - shard.texts.bounds[parent_indices]
        ends = words.ends - shard.texts.bounds[parent_indices]
        corpus_positions = np.insert(
            (shard.ranks << 32 | shard.offsets)[parent_indices] + starts,
            words.bounds[1:],
            0,
        )
        match_lengths = FmIndex(sequence, corpus_positions).matching_statistics(
            sequence, corpus_positions, self.window
        )
        excerpts, first_word = ngram_starts(words.bounds, self.window)
        yield WindowMatches(
            excerpts,
            starts[first_word],
            ends[first_word + self.window - 1],
            match_lengths[first_word + excerpts] >= self.window,
        )


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.Array:
    deduped, removed_spans = remove_spans(texts, spans)
    n_before, n_after = (
        np.diff(split_words(batch, WHITESPACE_RULE).bounds)
        for batch in (texts, deduped)
    )
    return build_struct_array(
        n_words=n_before,
        n_removed=n_before - n_after,
        spans=removed_spans,
        text=deduped.to_arrow().view(pa.string()),
    )


def dedup_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated word sequences, keeping the first occurrence.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed byte ranges) and
    the remaining ``text``.

    A word is removed if it is part of ``window`` consecutive words that also start earlier in the input, in the same
    or another document. Words are split on ASCII whitespace and compared without normalisation. Spacing in the
    remaining text is preserved. Null text is treated as empty. Rows with the same id and text count as one document
    and get the same result. Other rows that share an id are ordered by a hash of their text. ``shard_bytes`` does not
    affect the result.
    """
    spans_df = with_repeated_spans(docs, _WordWindowMatcher(window), shard_bytes)
    result_schema = (
        f"struct<n_words: long, n_removed: long, spans: {SPANS_SCHEMA}, text: string>"
    )
    result_col = map_texts(_remove_spans, result_schema, F.col("text"), F.col("spans"))
    return spans_df.select("doc_id", result_col.alias("cut")).select("doc_id", "cut.*")

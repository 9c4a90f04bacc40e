"""Detect license notices with an exact set-containment join between text blocks and templates.

Tokens are word trigrams. Blocks overlap by half and are at least twice as long as any template, so every notice falls
entirely within one block regardless of its position or line wrapping. The first pass counts template token frequencies
across the corpus. The second sorts tokens by ascending frequency and verifies only the (block, template) pairs that
pass the prefix, length and positional filters. The corpus is never shuffled.

Notices of related licenses differ by only a few words, so a block often matches several templates. Each text is
labelled with its best matches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    build_struct_array,
)
from closecast.llm.corpus import text_or_empty
from closecast.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from closecast.llm.tokens import (
    ALPHANUMERIC_LOWER_RULE,
    Texts,
    ngram_hashes,
    ngram_starts,
    map_texts,
    split_words,
)

MIN_CONTAINMENT_PCT = 80
MAX_TEMPLATE_CHARS = 8 * 2**20

LabelledTexts = Sequence[tuple[str, str]]

_SHINGLE_WORDS = 3
_MIN_STRIDE_WORDS = 64
_HASH_FILTER_BITS = 18
_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, phrases: array<struct<label: string, word: long>>, "
    "blocks: array<struct<label: string, word: long, containment: double>>, licenses: array<string>>"
)


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC_LOWER_RULE)
    return words.hashes(), words.bounds


def _filter_in_bounds_positions(
    positions: np.ndarray, width: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions whose ``width``-word window fits within one text, and the indices of those texts."""
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + width <= offsets[text_ids + 1]
    return positions[in_bounds], text_ids[in_bounds]


class _TemplateSets:
    """Templates encoded as sets of token ids, which index a shared, sorted ``vocabulary``."""

    def __init__(self, templates: LabelledTexts) -> None:
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                "the templates are too large to send to every task: scan for them in several calls"
            )
        hashes, offsets = _hash_words(Texts.of([text for _, text in templates]))
        if not templates or np.diff(offsets).min() < _SHINGLE_WORDS:
            raise ValueError(
                f"templates are needed, each with at least {_SHINGLE_WORDS} words"
            )
        template_ids, starts = ngram_starts(offsets, _SHINGLE_WORDS)
        self.vocabulary, token_ids = np.unique(
            ngram_hashes(hashes, _SHINGLE_WORDS)[starts], return_inverse=True
        )
        self.owners, self.tokens = np.unique([template_ids, token_ids], axis=1)
        self.labels = pa.array([label for label, _ in templates])
        self.stride = max(_MIN_STRIDE_WORDS, int(np.diff(offsets).max()))
        self._sieve = np.zeros(2**_HASH_FILTER_BITS, bool)
        self._sieve[self.vocabulary >> (64 - _HASH_FILTER_BITS)] = True

    def occurrences(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and token id of every occurrence of a template token."""
        ngrams = ngram_hashes(hashes, _SHINGLE_WORDS)
        positions = np.flatnonzero(
            self._sieve[(ngrams >> (64 - _HASH_FILTER_BITS)).view(np.int64)]
        )
        positions, text_ids = _filter_in_bounds_positions(
            positions[np.isin(ngrams[positions], self.vocabulary)],
            _SHINGLE_WORDS,
            offsets,
        )
        return (
            text_ids,
            positions - offsets[text_ids],
            np.searchsorted(self.vocabulary, ngrams[positions]),
        )


class _PrefixIndex:
    """Inverted index of each template's rarest tokens. A block with none of them cannot match that template."""

    def __init__(
        self, templates: _TemplateSets, frequencies: np.ndarray, min_pct: int
    ) -> None:
        self.templates = templates
        self.rank = np.argsort(np.argsort(frequencies, kind="stable"))
        self.sizes = np.bincount(templates.owners)
        self.needed = -(-self.sizes * min_pct // 100)
        self.bounds = lengths_to_offsets(self.sizes)
        template_ids, self.members = np.unique(
            [templates.owners, self.rank[templates.tokens]], axis=1
        )
        remaining = self.bounds[template_ids + 1] - np.arange(len(template_ids))
        in_prefix = remaining >= self.needed[template_ids]
        self.prefix_ranks, self.prefix_owners = np.unique(
            [self.members[in_prefix], template_ids[in_prefix]], axis=1
        )

    def _candidates(self, ranks: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
        """Return candidate (block, template) pairs. ``ranks`` lists each block's tokens by ascending frequency."""
        low, high = (
            np.searchsorted(self.prefix_ranks, ranks, side)
            for side in ("left", "right")
        )
        entry_ids = np.repeat(np.arange(len(ranks)), high - low)
        template_ids = self.prefix_owners[concat_ranges(low, high - low)]
        block_ids = offsets_to_parent_indices(block_offsets)[entry_ids]
        length_mask = np.diff(block_offsets)[block_ids] >= self.needed[template_ids]
        entry_ids = entry_ids[length_mask]
        template_ids = template_ids[length_mask]
        block_ids = block_ids[length_mask]
        position_mask = (
            block_offsets[block_ids + 1] - entry_ids >= self.needed[template_ids]
        )
        return np.unique(
            [block_ids[position_mask], template_ids[position_mask]], axis=1
        )

    def join(
        self, hashes: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """For each text, return the blocks that meet the containment threshold and the labels of its best matches."""
        text_ids, positions, token_ids = self.templates.occurrences(
            hashes, word_offsets
        )
        stride_ids = positions // self.templates.stride
        entries = [
            np.tile(text_ids, 2),
            np.concatenate([stride_ids, np.maximum(stride_ids - 1, 0)]),
            np.tile(self.rank[token_ids], 2),
        ]
        text_ids, block_numbers, ranks = np.unique(entries, axis=1)
        block_offsets = find_run_offsets(text_ids, block_numbers)
        block_ids, template_ids = self._candidates(ranks, block_offsets)

        sizes = self.sizes[template_ids]
        pair_ids = np.repeat(np.arange(len(block_ids)), sizes)
        template_ranks = self.members[concat_ranges(self.bounds[template_ids], sizes)]
        in_block = np.isin(
            block_ids[pair_ids] << 32 | template_ranks,
            offsets_to_parent_indices(block_offsets) << 32 | ranks,
        )
        overlap = np.bincount(pair_ids[in_block], minlength=len(block_ids))
        is_match = overlap >= self.needed[template_ids]
        first_entries = block_offsets[block_ids[is_match]]
        matches = build_struct_array(
            label=self.templates.labels.take(template_ids[is_match]),
            word=block_numbers[first_entries] * self.templates.stride,
            containment=(overlap / sizes)[is_match],
        )
        pair_text_ids = text_ids[block_offsets[block_ids]]
        is_matched_token = in_block & is_match[pair_ids]
        n_texts = len(word_offsets) - 1
        best_matches = _select_best_matches(
            pair_ids[is_matched_token],
            (pair_text_ids[pair_ids] << 32 | template_ranks)[is_matched_token],
            overlap + overlap / sizes,
        )
        labels = build_list_array(
            pair_text_ids[best_matches],
            self.templates.labels.take(template_ids[best_matches]),
            n_texts,
        )
        return build_list_array(pair_text_ids[is_match], matches, n_texts), labels


def _select_best_matches(
    match_ids: np.ndarray, tokens: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the matches that have the top score for at least one of their tokens, given (match, token) entries."""
    unique_tokens, token_ids = np.unique(tokens, return_inverse=True)
    best_scores = np.zeros(len(unique_tokens))
    np.maximum.at(best_scores, token_ids, scores[match_ids])
    return np.unique(match_ids[scores[match_ids] == best_scores[token_ids]])


def _find_phrase_positions(
    phrases: LabelledTexts, hashes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    phrase_hashes, phrase_offsets = _hash_words(Texts.of([text for _, text in phrases]))
    matches = [np.empty((3, 0), np.int64)]
    for phrase_id in np.flatnonzero(np.diff(phrase_offsets)):
        phrase = phrase_hashes[
            phrase_offsets[phrase_id] : phrase_offsets[phrase_id + 1]
        ]
        starts, text_ids = _filter_in_bounds_positions(
            np.flatnonzero(hashes == phrase[0]), len(phrase), offsets
        )
        is_match = (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
            axis=1
        )
        matches.append(
            np.stack(
                [
                    text_ids,
                    starts - offsets[text_ids],
                    np.full_like(text_ids, phrase_id),
                ]
            )[:, is_match]
        )
    text_ids, positions, phrase_ids = np.unique(np.concatenate(matches, axis=1), axis=1)
    labels = pa.array([label for label, _ in phrases], pa.string())
    return build_list_array(
        text_ids,
        build_struct_array(label=labels.take(phrase_ids), word=positions),
        len(offsets) - 1,
    )


def _count_token_frequencies(docs: DataFrame, templates: _TemplateSets) -> np.ndarray:
    """Count each template token's occurrences in the corpus. The collected result is bounded by the vocabulary size."""

    def extract_token_ids(texts: Texts) -> pa.Array:
        text_ids, _, token_ids = templates.occurrences(*_hash_words(texts))
        return build_list_array(text_ids, pa.array(token_ids), texts.n_texts)

    doc_tokens = docs.select(
        map_texts(extract_token_ids, "array<long>", text_or_empty()).alias("tokens")
    )
    counts = (
        doc_tokens.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(len(templates.vocabulary), np.int64)
    frequencies[counts["token"].to_numpy()] = counts["count"].to_numpy()
    return frequencies


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    min_pct: int = MIN_CONTAINMENT_PCT,
) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``phrases``, ``blocks`` and ``licenses`` for each row.

    ``phrases`` lists the ``(label, word)`` of each exact phrase match. ``blocks`` lists the
    ``(label, word, containment)`` of each block that contains at least ``min_pct`` percent of a template's tokens.
    ``word`` is the zero-based position of the first word. Case and punctuation are ignored. Rows are evaluated
    independently, and a null or empty text has no words and no matches.

    ``licenses`` holds the sorted block labels, excluding matches whose tokens are all covered by better matches in the
    same text. A match is better if it has more tokens, or the same number from a shorter template. Ties are kept.
    """
    template_sets = _TemplateSets(templates)
    index = _PrefixIndex(
        template_sets, _count_token_frequencies(docs, template_sets), min_pct
    )

    def scan_batch(texts: Texts) -> pa.Array:
        hashes, offsets = _hash_words(texts)
        phrase_matches = _find_phrase_positions(phrases, hashes, offsets)
        blocks, licenses = index.join(hashes, offsets)
        return build_struct_array(
            n_words=np.diff(offsets),
            phrases=phrase_matches,
            blocks=blocks,
            licenses=licenses,
        )

    results = docs.select(
        "doc_id",
        map_texts(scan_batch, _SCAN_RESULT_SCHEMA, text_or_empty()).alias("finds"),
    ).select("doc_id", "finds.*")
    return results.withColumn("licenses", F.sort_array(F.array_distinct("licenses")))

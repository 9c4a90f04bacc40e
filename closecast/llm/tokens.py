"""Vectorised tokenisation, n-gram hashing and shingling over the UTF-8 bytes of Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.llm.arrays import (
    lengths_to_offsets,
    iter_list_slices,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)

BLOCK_BYTES = 2**19

# SplitMix64 constants.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizerRule(NamedTuple):
    """Tokeniser settings: which of the 256 byte values are word characters, and whether to lowercase A-Z."""

    in_word: bytes
    lower: bool


WHITESPACE_RULE = TokenizerRule(
    bytes(not bytes([value]).isspace() for value in range(256)), lower=False
)
WHITESPACE_LOWER_RULE = WHITESPACE_RULE._replace(lower=True)
ALPHANUMERIC_LOWER_RULE = TokenizerRule(
    bytes(value > 127 or bytes([value]).isalnum() for value in range(256)), lower=True
)


class Texts(NamedTuple):
    """Texts concatenated in one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | list[str]) -> "Texts":
        """Create a view of a string or binary column. Nulls are treated as empty."""
        column = pa.array(column, pa.string()) if isinstance(column, list) else column
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row slice, texts)`` blocks that are small enough to process at once. Texts are never split."""
        for rows in iter_list_slices(self.bounds, max_bytes):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_texts, buffers)


class Words(NamedTuple):
    """Tokenised texts. Word ``j`` is ``data[starts[j]:ends[j]]``, and the words of text ``i`` start at ``bounds[i]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        return Texts(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        packed_bytes = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            packed_bytes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_tail_blocks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_tail_blocks)
            offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
            tail_blocks = (
                packed_bytes[self.starts[word_indices] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN),
                lengths_to_offsets(n_tail_blocks)[:-1],
            )
        return hashes


def split_words(texts: Texts, rule: TokenizerRule) -> Words:
    """Split each text into words according to ``rule``."""
    raw_bytes = texts.data.tobytes()
    is_word_byte = np.frombuffer(raw_bytes.translate(rule.in_word), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    data = np.frombuffer(raw_bytes.lower(), np.uint8) if rule.lower else texts.data
    return Words(
        data, is_word_byte, starts, ends, np.searchsorted(starts, texts.bounds)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the ``width`` hashes starting at each position into an n-gram hash, ignoring text boundaries."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def ngram_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every n-gram of ``width`` elements that fits within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(bounds[:-1], counts)


def shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` lowercased words, including duplicates, and per-text offsets.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has no shingles.
    """
    words = split_words(texts, WHITESPACE_LOWER_RULE)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], n_padding), 0)
    counts = np.maximum(n_words + n_padding - width + 1, 0)
    return ngram_hashes(hashes, width)[
        concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], counts)
    ], lengths_to_offsets(counts)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and per-text offsets."""
    hashes, bounds = shingle_hashes(texts, width)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct_indices = np.flatnonzero(
        is_run_start(offsets_to_parent_indices(bounds), hashes)
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    max_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func(texts, *other_columns)`` as an Arrow UDF, one block of rows at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        blocks = Texts.of(arrays[0]).blocks(max_bytes)
        return pa.concat_arrays(
            [
                func(texts, *(array[rows] for array in arrays[1:]))
                for rows, texts in blocks
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)

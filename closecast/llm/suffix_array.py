"""Word-level suffix array construction for one shard of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closecast.llm.arrays import is_run_start
from closecast.llm.tokens import Words

SEPARATOR = 0


class WordSequence(NamedTuple):
    """Texts encoded as 1-based word ids, with a separator after each text. Text ``i`` starts at ``bounds[i]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, words: Words) -> "WordSequence":
        encoded = words.to_arrow().dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], SEPARATOR)
        return cls(
            symbols, words.bounds + np.arange(len(words.bounds)), encoded.dictionary
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index of each position and its word offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


def sort_suffixes(sequence: WordSequence) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling that re-sorts only tied suffixes.

    Each separator sorts as a unique symbol, so comparisons never cross a text boundary.
    """
    size = len(sequence.symbols)
    n_texts = len(sequence.bounds) - 1
    rank = np.append(sequence.symbols, 0).astype(np.int64) + n_texts
    rank[sequence.bounds[1:] - 1] = np.arange(n_texts)
    suffixes = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank[starts] << 32 | rank[starts + prefix_length]
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_group_start = is_run_start(keys[order])
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length *= 2
    return suffixes

"""A compressed word-level FM-index (Ferragina and Manzini 2000), with search vectorised over thousands of patterns."""

import numpy as np

from closecast.llm.arrays import lengths_to_offsets, concat_ranges
from closecast.llm.suffix_array import WordSequence, sort_suffixes

_WINDOWS_PER_LANE = 48
_LEAF = -1


class WaveletTree:
    """Stores a sequence in about as many bits as its entropy. Every symbol from 0 to the maximum must occur.

    Each node splits its symbol range to balance occurrence counts, so frequent symbols have short paths. The bits of
    all nodes share one bit vector, with a cumulative popcount every 64 bits.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        cum_counts = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, splits, shifts, children = [], [], [], []
        n_bits = n_ones = n_nodes = 0
        while len(low):
            split = np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )
            sizes = cum_counts[high] - cum_counts[low]
            ones = cum_counts[high] - cum_counts[split]
            is_right = symbols >= np.repeat(split, sizes)
            ones_before = n_ones + lengths_to_offsets(ones)[:-1]
            zeros_before = n_bits + lengths_to_offsets(sizes)[:-1] - ones_before
            n_bits = n_bits + sizes.sum()
            n_ones = n_ones + ones.sum()
            n_nodes = n_nodes + len(low)

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            sizes = cum_counts[high] - cum_counts[low]
            child_offsets = np.where(
                is_internal,
                n_bits + lengths_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            bits.append(is_right)
            splits.append(split)
            shifts.append(
                (child_offsets - np.concatenate([zeros_before, ones_before]))
                .reshape(2, -1)
                .T.ravel()
            )
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T.ravel()
            )
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])[
                np.repeat(is_internal, sizes)
            ]
            low, high = low[is_internal], high[is_internal]

        padding = np.zeros(64 - n_bits % 64, bool)
        self.words = np.packbits(
            np.concatenate([*bits, padding]), bitorder="little"
        ).view("<i8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self.words.view(np.uint64))
        )
        self._splits, self._shifts, self._children = map(
            np.concatenate, (splits, shifts, children)
        )

    def _count_ones(self, ends: np.ndarray) -> np.ndarray:
        word_idx = ends >> 6
        masked_words = self.words[word_idx] & ~(-1 << (ends & 63))
        return self._ones_before[word_idx] + np.bitwise_count(
            masked_words.view(np.uint64)
        )

    def sorted_places(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank at each end. ``ends`` has a column per symbol."""
        result = np.empty_like(ends)
        lanes = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(lanes):
            ones = self._count_ones(ends)
            is_right = symbols >= self._splits[nodes]
            edges = 2 * nodes + is_right
            ends = np.where(is_right, ones, ends - ones) + self._shifts[edges]
            nodes = self._children[edges]
            if len(done := np.flatnonzero(nodes == _LEAF)):
                result[:, lanes[done]] = ends.take(done, axis=1)
                active = np.flatnonzero(nodes != _LEAF)
                lanes = lanes[active]
                nodes = nodes[active]
                symbols = symbols[active]
                ends = ends.take(active, axis=1)
        return result


class _RangeMinTree:
    """A range-minimum tree that checks whether ranges of an array contain a value below a threshold."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        lanes = np.arange(len(low))
        active = np.flatnonzero(low < high)
        for level in self._levels:
            if not len(active):
                break
            lanes = lanes[active]
            low = low[active]
            high = high[active]
            thresholds = thresholds[active]
            found[lanes] = is_below = (
                np.minimum(level[low], level[high - 1]) < thresholds
            )
            low, high = (low + 1) >> 1, high >> 1
            active = np.flatnonzero(~is_below & (low < high))
        return found


class FmIndex:
    """Stores the Burrows-Wheeler transform of texts in a wavelet tree, without the texts or their suffix array.

    ``positions`` holds each word's position in the corpus, so that a search can be limited to earlier occurrences.
    """

    def __init__(self, sequence: WordSequence, positions: np.ndarray) -> None:
        suffixes = sort_suffixes(sequence)
        self._size = len(suffixes)
        self._transform = WaveletTree(sequence.symbols[suffixes - 1])
        self._places = _RangeMinTree(positions[suffixes])

    def matching_statistics(
        self, texts: WordSequence, positions: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return, for each word, a lower bound on the longest match that starts there and also occurs earlier.

        The bound reaches ``threshold`` if and only if the longest match does. Texts are split into lanes that are
        scanned backwards in parallel. A lane extends its match by one backward-search step per word, and on a mismatch
        restarts from the last end position that can still give a match of ``threshold`` words.
        """
        n_windows = np.maximum(np.diff(texts.bounds) - threshold, 0)
        n_lanes = -(-n_windows // _WINDOWS_PER_LANE)
        lane_start = np.repeat(
            texts.bounds[:-1], n_lanes
        ) + _WINDOWS_PER_LANE * concat_ranges(0 * n_lanes, n_lanes)
        end = (
            np.minimum(
                lane_start + _WINDOWS_PER_LANE + threshold,
                np.repeat(texts.bounds[1:], n_lanes),
            )
            - 1
        )
        full_interval = np.array([[0], [self._size]])
        start = end - 1
        intervals = np.tile(full_interval, len(end))
        lengths = np.zeros(len(texts.symbols), np.int64)
        while len(start):
            intervals = self._transform.sorted_places(texts.symbols[start], intervals)
            is_match = self._places.any_below(*intervals, positions[start])
            np.maximum.at(lengths, start, (end - start) * is_match)
            end = np.where(is_match, end, np.minimum(end - 1, start + threshold))
            start = np.where(is_match, start, end) - 1
            intervals = np.where(is_match, intervals, full_interval)
            active = np.flatnonzero(
                (start >= lane_start) & (end - threshold >= lane_start)
            )
            lane_start = lane_start[active]
            start = start[active]
            end = end[active]
            intervals = intervals.take(active, axis=1)
        return lengths

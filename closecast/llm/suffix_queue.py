"""External-memory priority queue for induced suffix sorting. All but one page of records is stored on disk."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from closecast.llm import spill
from closecast.llm.arrays import lengths_to_offsets, iter_list_slices
from closecast.llm.spill import chunk_slices
from closecast.llm.tapes import (
    BucketQueues,
    Tape,
    as_raw_records,
    make_range_lookup,
    stable_sort_with_rows,
)

_LOOK_AHEAD = 4096


class SuffixQueue:
    """Monotone priority queue that orders records by the last of their ``codes``, then by insertion order.

    A pushed record must not sort before one that has already been popped.

    ``counts`` holds the number of suffixes per code. An even priority eventually receives exactly that many records.
    An odd priority receives at most that many, all before the first pop. Priorities are grouped into pages of at most
    one chunk of records. Records are appended to their page on disk, and each page is sorted when it is loaded. A
    priority with more than a chunk of records gets its own page, which needs no sorting.
    """

    def __init__(self, counts: Tape, kind: np.dtype, descending: bool) -> None:
        max_code = len(counts) - 1

        def priority(codes: np.ndarray) -> np.ndarray:
            return max_code - codes if descending else codes

        self.priority = priority
        self.descending = descending
        self._counts = counts
        self._kind = kind
        page_stops, capacities = [], []
        for chunk_slice in chunk_slices(len(counts)):
            offsets = lengths_to_offsets(
                self._counts_between(chunk_slice.start, chunk_slice.stop)
            )
            for page in iter_list_slices(offsets, spill.CHUNK):
                page_stops.append(chunk_slice.start + page.stop)
                capacities.append(offsets[page.stop] - offsets[page.start])
        self._edges = [0, *page_stops]
        lookup_page = make_range_lookup(np.array(page_stops))
        self._on_disk = BucketQueues(
            capacities,
            kind,
            lambda records: lookup_page(priority(records["codes"][:, -1])),
        )
        self._low = 0
        self._high = 0
        self._page = np.empty(0, kind)
        self._tails = np.empty(0, np.int64)

    def fill(self, records: np.ndarray) -> None:
        """Add records before the first pop."""
        self._on_disk.add(records)

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Add records that are already sorted by priority."""
        if n_in_page := priorities.searchsorted(self._high):
            is_boundary = np.ones(n_in_page + 1, bool)
            np.not_equal(
                priorities[1:n_in_page],
                priorities[: n_in_page - 1],
                out=is_boundary[1:-1],
            )
            (run_offsets,) = is_boundary.nonzero()
            buckets = priorities[run_offsets[:-1]] - self._low
            counts = run_offsets[1:] - run_offsets[:-1]
            tails = self._tails[buckets]
            self._tails[buckets] = tails + counts
            as_raw_records(self._page).put(
                np.arange(n_in_page) + (tails - run_offsets[:-1]).repeat(counts),
                as_raw_records(records[:n_in_page]),
            )
        self._on_disk.add(records[n_in_page:])

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all records in batches, such that no later push can sort before a yielded record.

        Records pushed to the priority being drained start a new batch.
        """
        for page_index, (low, high) in enumerate(pairwise(self._edges)):
            if high - low == 1:
                yield from self._on_disk.take(page_index)
            elif (records := next(self._on_disk.take(page_index), None)) is not None:
                yield from self._drain_page(records, low, high)

    def _counts_between(self, low: int, high: int) -> np.ndarray:
        n_codes = len(self._counts)
        return (
            self._counts[n_codes - high : n_codes - low][::-1]
            if self.descending
            else self._counts[low:high]
        )

    def _drain_page(
        self, records: np.ndarray, low: int, high: int
    ) -> Iterator[np.ndarray]:
        """Load one page and yield its records as their order becomes final.

        All records before the first incomplete priority are final. Once they are popped, so are the records that
        priority has received so far.
        """
        priorities, order = stable_sort_with_rows(
            self.priority(records["codes"][:, -1])
        )
        sizes = self._counts_between(low, high)
        odd_buckets = slice(1 - low % 2, None, 2)
        sizes[odd_buckets] = np.bincount(priorities - low, minlength=high - low)[
            odd_buckets
        ]
        offsets = lengths_to_offsets(sizes)
        self._low, self._high, self._page, self._tails = (
            low,
            high,
            np.empty(offsets[-1], self._kind),
            offsets[:-1].copy(),
        )
        self.push(priorities, records.take(order))
        head = bucket = 0
        while head < len(self._page):
            lookahead = slice(bucket, bucket + _LOOK_AHEAD)
            is_incomplete = self._tails[lookahead] < offsets[1:][lookahead]
            first = int(is_incomplete.argmax())
            bucket += first if is_incomplete[first] else len(is_incomplete)
            batch_end = (
                self._tails[bucket]
                if is_incomplete[first] and offsets[bucket] <= head
                else offsets[bucket]
            )
            if head < batch_end:
                yield self._page[head:batch_end]
                head = batch_end

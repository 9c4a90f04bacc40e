"""External-memory induced suffix sorting, after Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* if it sorts before the suffix at the next position, and *L-type* otherwise. An *LMS* suffix is an
S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending sweep over a priority queue induces
the order of the L-type suffixes, and a descending sweep that of the S-type ones. The LMS suffixes are sorted by
recursing on a reduced text, at most half as long, made up of the names of the LMS substrings.

Each queued record holds what induction needs: its ``suffix`` position, the ``codes`` of the preceding symbols, and a
``note`` with its group ID or longest common prefix (LCP) length. The text is re-read only when a long substring
exhausts those codes, or when the queue advances to another code. Memory use is a few chunks, regardless of text size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np

from closecast.llm import spill
from closecast.llm.arrays import is_run_start, find_run_offsets
from closecast.llm.spill import chunk_slices, allocate_spill_array
from closecast.llm.suffix_queue import SuffixQueue
from closecast.llm.tapes import (
    Tape,
    histogram,
    external_sort_by_key,
    coalesce_chunks,
    stable_sort_with_rows,
    read_windows,
)

_ALPHABET_SIZE = 256

# Codes cached per record, with its own code last. The sentinels mean "nothing to induce" and "cache exhausted".
_CARRIED_SYMBOLS = 10
_NOTHING, _UNREAD = -1, -2

_UNKNOWN = -1

# Maximum prefix length, in bytes, carried with each LMS suffix through the sort to compare it with its neighbour.
_HEAD_BYTES = 64

RankedSeeds = Iterable[tuple[np.ndarray, np.ndarray]]


def _index_type(size: int) -> type:
    return np.int32 if size < 2**30 else np.int64


class _SweepTracker:
    """Maintains the ``note`` field during a sweep. This base class tracks nothing, for when only order is needed."""

    lag = 0

    def in_order(
        self, ranked_lms: RankedSeeds, n_lms: int, record_dtype: np.dtype
    ) -> Iterator[np.ndarray]:
        """Return the LMS records sorted by rank."""
        return (
            lms_records
            for (lms_records,) in external_sort_by_key(
                ranked_lms, n_lms, record_dtype["suffix"], record_dtype
            )
        )

    def pass_on(
        self, popped: np.ndarray, rows: np.ndarray, priorities: np.ndarray
    ) -> np.ndarray | int:
        """Finalize the notes of the popped records and return the notes for the records induced from ``rows``."""
        return _UNKNOWN

    def along_runs(self, notes: np.ndarray, steps: np.ndarray) -> np.ndarray | int:
        """Return the notes for suffixes extended left by ``steps`` repeats of the same symbol."""
        return _UNKNOWN

    def to_descend(self, popped: np.ndarray) -> np.ndarray:
        """Select the records of the ascending sweep that initialize the descending sweep."""
        is_l_type = popped["codes"][:, -1] & 1 == 0
        return popped if is_l_type.all() else popped.compress(is_l_type)


class _GroupTracker(_SweepTracker):
    """Tracks group IDs. Adjacent records share an ID if they are equal up to the next LMS position."""

    def __init__(self) -> None:
        self._last, self._count = (_NOTHING, 0), 0

    def pass_on(
        self, popped: np.ndarray, rows: np.ndarray, priorities: np.ndarray
    ) -> np.ndarray:
        codes = popped["codes"][:, -1].copy()
        group_ids = popped["note"].copy()
        is_group_start = is_run_start(codes, group_ids)
        is_group_start[0], self._last = (codes[0], group_ids[0]) != self._last, (
            codes[-1],
            group_ids[-1],
        )
        popped["note"] = group_ids = self._count + is_group_start.astype(
            group_ids.dtype
        ).cumsum(dtype=group_ids.dtype)
        self._count = int(group_ids[-1])
        return group_ids[rows]

    def along_runs(self, notes: np.ndarray, steps: np.ndarray) -> np.ndarray | int:
        return np.where(steps % 2, ~notes, notes)

    def to_descend(self, popped: np.ndarray) -> np.ndarray:
        """Keep suffixes preceded by an S-type one. Only they lead to LMS suffixes, the only ones that need names."""
        return popped.compress(popped["codes"][:, -2] & 1 == 1)


class _LcpTracker(_SweepTracker):
    """Tracks each record's LCP with the previously popped record, capped at ``max_lcp`` bytes."""

    # Reversing the sweep direction shifts each LCP value to the preceding record.
    lag = 1

    def __init__(self, text: Tape | np.ndarray, max_lcp: int) -> None:
        self._text = text
        self._limit = max_lcp
        self._last = (_NOTHING, len(text))
        self._least_since_push = np.zeros(2 * _ALPHABET_SIZE, np.int16)

    def in_order(
        self, ranked_lms: RankedSeeds, n_lms: int, record_dtype: np.dtype
    ) -> Iterator[np.ndarray]:
        width = min(self._limit, _HEAD_BYTES)
        prefix_dtype = np.dtype(f"V{width}")
        with_prefixes = (
            (
                *chunk,
                read_windows(self._text, chunk[1]["suffix"], width)
                .view(prefix_dtype)
                .ravel(),
            )
            for chunk in ranked_lms
        )
        for lms_records, prefixes in external_sort_by_key(
            with_prefixes, n_lms, record_dtype["suffix"], record_dtype, prefix_dtype
        ):
            suffixes = lms_records["suffix"]
            prefixes = prefixes.view(np.uint8).reshape(-1, width)
            lcp = self._common(
                suffixes[:-1], suffixes[1:], prefixes[:-1] != prefixes[1:]
            )
            lms_records["note"] = np.append(
                _UNKNOWN,
                np.where((lcp == width) & (width < self._limit), _UNKNOWN, lcp),
            )
            yield lms_records

    def pass_on(
        self, popped: np.ndarray, rows: np.ndarray, priorities: np.ndarray
    ) -> np.ndarray:
        """Induce LCPs: for consecutive pushes with the same code, one plus the minimum LCP popped between them."""
        codes, suffixes = map(
            np.append, self._last, (popped["codes"][:, -1], popped["suffix"])
        )
        self._last = codes[-1], suffixes[-1]
        unknown_rows = np.flatnonzero(
            (popped["note"] == _UNKNOWN) | (codes[1:] != codes[:-1])
        )
        pairs = suffixes[unknown_rows], suffixes[unknown_rows + 1]
        left_bytes, right_bytes = (
            read_windows(self._text, starts, self._limit) for starts in pairs
        )
        popped["note"][unknown_rows] = self._common(*pairs, left_bytes != right_bytes)

        lcp = np.append(popped["note"], self._limit).astype(np.int16)
        min_since_push = self._least_since_push
        prefix_min = np.minimum.accumulate(lcp)
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        range_min = np.roll(np.minimum.reduceat(lcp, rows + 1), 1)
        offsets = find_run_offsets(priorities)
        first, last = offsets[:-1], offsets[1:] - 1
        range_min[first] = np.minimum(
            min_since_push[priorities[first]], prefix_min[rows[first]]
        )
        np.minimum(min_since_push, prefix_min[-1], out=min_since_push)
        min_since_push[priorities[last]] = suffix_min[rows[last] + 1]
        return np.minimum(range_min + 1, self._limit)

    def along_runs(self, notes: np.ndarray, steps: np.ndarray) -> np.ndarray | int:
        self._least_since_push[:] = _UNKNOWN - 1
        return _UNKNOWN

    def _common(
        self,
        left_suffixes: np.ndarray,
        right_suffixes: np.ndarray,
        mismatches: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, given a mismatch mask over their leading bytes."""
        first_mismatch = mismatches.argmax(axis=1)
        lengths = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            mismatches.shape[1],
        )
        return np.minimum(
            lengths, len(self._text) - np.maximum(left_suffixes, right_suffixes)
        )


def _extend_suffixes_left(records: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Update the records in place to describe the suffixes that start one symbol earlier."""
    suffixes = records["suffix"] - 1
    flat_view = records.view(records["codes"].dtype)
    flat_view[1:] = flat_view[:-1]
    records["suffix"], records["note"], records["codes"][:, 0] = (
        suffixes,
        notes,
        _UNREAD,
    )
    return records


class _RecursionLevel:
    """One level of the recursion. ``codes`` stores ``2 * symbol``, plus one where an S-type suffix starts.

    The codes are left-padded so that the window cached by a suffix starts at the suffix's own position.
    """

    def __init__(self, text: Tape | np.ndarray, alphabet_size: int) -> None:
        self.size = len(text)
        self.index = _index_type(len(text))
        code_dtype = np.int16 if alphabet_size <= 2**14 else self.index
        self.kind = np.dtype(
            [
                ("suffix", self.index),
                ("note", self.index),
                ("codes", code_dtype, _CARRIED_SYMBOLS),
            ]
        )
        self.codes = Tape(self.size + _CARRIED_SYMBOLS - 1, code_dtype)
        next_is_s_type = False
        self.codes.write(0, np.full(_CARRIED_SYMBOLS - 1, _NOTHING))
        for chunk in reversed(list(chunk_slices(self.size))):
            window = text[chunk.start : chunk.stop + 1]
            symbols = window[: chunk.stop - chunk.start]
            next_symbols = window[1:]
            is_s_type = np.zeros(len(symbols) + 1, bool)
            is_resolved = np.ones(len(symbols) + 1, bool)
            is_s_type[: len(next_symbols)], is_s_type[-1] = (
                symbols[: len(next_symbols)] < next_symbols,
                next_is_s_type,
            )
            is_resolved[: len(next_symbols)] = (
                symbols[: len(next_symbols)] != next_symbols
            )
            ties = np.flatnonzero(~is_resolved)
            is_s_type[ties] = is_s_type[
                np.flatnonzero(is_resolved)[ties - np.arange(len(ties))]
            ]
            self.codes.write(
                chunk.start + _CARRIED_SYMBOLS - 1,
                2 * symbols.astype(code_dtype) + is_s_type[:-1],
            )
            next_is_s_type = is_s_type[0]
        self.counts = histogram(self.codes, _CARRIED_SYMBOLS - 1, 2 * alphabet_size)

    def _tuples(self, suffixes: np.ndarray, note: int) -> np.ndarray:
        records = np.empty(len(suffixes), self.kind)
        records["suffix"], records["note"], records["codes"] = (
            suffixes,
            note,
            read_windows(self.codes, suffixes, _CARRIED_SYMBOLS),
        )
        return records

    def _seeds(self) -> Iterator[np.ndarray]:
        """Yield the LMS records in text order."""
        for chunk in chunk_slices(self.size):
            is_s_type = (
                self.codes[
                    chunk.start
                    + _CARRIED_SYMBOLS
                    - 2 : chunk.stop
                    + _CARRIED_SYMBOLS
                    - 1
                ]
                & 1
            )
            yield self._tuples(
                chunk.start + np.flatnonzero(is_s_type[1:] > is_s_type[:-1]), 0
            )

    def _along_runs(
        self, records: np.ndarray, max_steps: int, tracker: _SweepTracker
    ) -> np.ndarray:
        """Return same-code records plus those they induce while all stay in a run of that code, up to ``max_steps``."""
        max_steps = min(max_steps, int(records["suffix"].min()))
        windows = read_windows(
            self.codes, records["suffix"] - max_steps, max_steps + _CARRIED_SYMBOLS
        )
        in_runs = (windows[:, _CARRIED_SYMBOLS - 1 :] == windows[0, -1]).all(axis=0)
        steps = np.flatnonzero(np.logical_and.accumulate(in_runs[::-1]))[:, None]
        extended = np.tile(records, (len(steps), 1))
        extended["suffix"], extended["note"] = records[
            "suffix"
        ] - steps, tracker.along_runs(records["note"], steps)
        extended["codes"][:-1, :, -2], extended["codes"][-1] = (
            _NOTHING,
            windows[:, max_steps + 1 - len(steps) :][:, :_CARRIED_SYMBOLS],
        )
        return extended.ravel()

    def _sweep(
        self, queue: SuffixQueue, tracker: _SweepTracker
    ) -> Iterator[np.ndarray]:
        """Pop every suffix and push the one that starts a symbol earlier, if it has the type being induced.

        Runs of one symbol would cost a batch per position, so the step size grows while the same runs keep recurring.
        """
        last_push, max_steps = None, 1
        for popped in queue.drain():
            codes = popped["codes"]
            suffixes = popped["suffix"]
            prev_codes = codes[:, -2].copy()
            if prev_codes.min() == _UNREAD:
                unread_rows = np.flatnonzero(prev_codes == _UNREAD)
                codes[unread_rows] = read_windows(
                    self.codes, suffixes[unread_rows], _CARRIED_SYMBOLS
                )
                prev_codes[unread_rows] = codes[unread_rows, -2]
            (rows,) = (
                (prev_codes & 1 == queue.descending) & (prev_codes != _NOTHING)
            ).nonzero()
            priorities, rows = stable_sort_with_rows(
                queue.priority(prev_codes[rows]), rows
            )
            induced_notes = tracker.pass_on(popped, rows, priorities)
            if len(rows):
                induced = _extend_suffixes_left(popped.take(rows), induced_notes)
                is_same_run = (
                    last_push == (len(rows), suffixes[-1])
                    and prev_codes[rows[-1]] == codes[-1, -1]
                )
                max_steps = (
                    min(4 * max_steps, spill.CHUNK // len(rows)) if is_same_run else 1
                )
                if max_steps > _CARRIED_SYMBOLS:
                    induced = self._along_runs(induced, max_steps, tracker)
                    priorities = np.full(len(induced), priorities[0])
                queue.push(priorities, induced)
                last_push = len(rows), induced["suffix"][-1]
            yield popped

    def _induce(
        self,
        lms_chunks: Iterable[np.ndarray],
        tracker_factory: Callable[[], _SweepTracker],
    ) -> Iterator[np.ndarray]:
        """Induce all suffixes in descending order from the sorted LMS suffixes.

        With unsorted input, suffixes are ordered only up to their next LMS position.
        """
        queue = SuffixQueue(self.counts, self.kind, descending=False)
        tracker = tracker_factory()
        queue.fill(self._tuples(np.array([self.size - 1]), _UNKNOWN))
        for records in lms_chunks:
            queue.fill(records)
        l_type_records = Tape.of(
            map(
                tracker.to_descend,
                coalesce_chunks(self._sweep(queue, tracker), self.kind),
            ),
            self.size,
            self.kind,
        )

        queue = SuffixQueue(self.counts, self.kind, descending=True)
        tracker = tracker_factory()
        for chunk in reversed(list(chunk_slices(len(l_type_records)))):
            records = l_type_records[chunk.start : chunk.stop + 1]
            if tracker.lag:
                records["note"] = np.roll(records["note"], -tracker.lag)
            queue.fill(records.take(np.arange(chunk.stop - chunk.start - 1, -1, -1)))
        return coalesce_chunks(self._sweep(queue, tracker), self.kind)

    def _seed_ranks(self) -> Tape:
        """Return the rank of each LMS suffix among the LMS suffixes, in text order."""
        n_names = 0

        def number_lms_substrings() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal n_names
            group_ids = np.zeros(1, self.index)
            for records in self._induce(self._seeds(), _GroupTracker):
                lms_records = records.compress(
                    records["codes"][:, -1] & 1 > records["codes"][:, -2] & 1
                )
                group_ids = np.append(group_ids[-1], lms_records["note"])
                is_new = group_ids[1:] != group_ids[:-1]
                yield lms_records["suffix"], n_names + is_new.cumsum()
                n_names += int(is_new.sum())

        in_text_order = external_sort_by_key(
            number_lms_substrings(), self.size, self.index, self.index
        )
        names = Tape.of(
            (n_names - descending_ranks for (descending_ranks,) in in_text_order),
            self.size // 2,
            self.index,
        )
        return (
            names if n_names == len(names) else _RecursionLevel(names, n_names).ranks()
        )

    def descending(
        self, tracker_factory: Callable[[], _SweepTracker]
    ) -> Iterator[np.ndarray]:
        """Return the records of all suffixes in descending order."""
        ranks = self._seed_ranks()

        def iter_ranked_lms() -> RankedSeeds:
            offset = 0
            for lms_records in self._seeds():
                yield ranks[offset : offset + len(lms_records)], lms_records
                offset += len(lms_records)

        return self._induce(
            tracker_factory().in_order(iter_ranked_lms(), len(ranks), self.kind),
            tracker_factory,
        )

    def ranks(self) -> Tape:
        """Return the rank of each suffix in text order, i.e. the inverse suffix array."""

        def assign_ranks(
            descending_chunks: Iterable[np.ndarray],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            next_rank = self.size - 1
            for records in descending_chunks:
                yield records["suffix"], next_rank - np.arange(len(records))
                next_rank -= len(records)

        in_text_order = external_sort_by_key(
            assign_ranks(self.descending(_SweepTracker)),
            self.size,
            self.index,
            self.index,
        )
        return Tape.of((ranks for (ranks,) in in_text_order), self.size, self.index)


def iter_suffixes_descending(
    text: Tape | np.ndarray, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a non-empty byte text in descending order, each with its LCP with the previous one."""
    for records in _RecursionLevel(text, _ALPHABET_SIZE).descending(
        partial(_LcpTracker, text, max_lcp)
    ):
        yield records["suffix"], records["note"]


def build_suffix_array(
    text: Tape | np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of a non-empty byte text, and each suffix's LCP with the previous, up to ``max_lcp``."""
    stop = len(text)
    suffixes = allocate_spill_array(stop, _index_type(stop))
    lcp = allocate_spill_array(stop + 1, np.int16)
    for suffix_chunk, lcp_chunk in iter_suffixes_descending(text, max_lcp):
        start = stop - len(suffix_chunk)
        suffixes[start:stop], lcp[start + 1 : stop + 1], stop = (
            suffix_chunk[::-1],
            lcp_chunk[::-1],
            start,
        )
    return suffixes, lcp[:-1]

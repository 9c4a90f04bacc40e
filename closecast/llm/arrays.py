"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def iter_list_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totaling at most ``max_elements``. An oversized list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. Input must be sorted by group ID and start.

    Returns the index of the first input span and the end position for each merged span.
    """
    group_offsets = group_ids.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (group_offsets + starts)[1:] > running_max_end[:-1]
    return (
        np.flatnonzero(is_start),
        (running_max_end - group_offsets)[np.roll(is_start, -1)],
    )


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.ListArray:
    """Build an Arrow list array from values sorted by parent list index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def build_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""External-memory counting and sorting with one chunk in memory. All file I/O uses contiguous ranges."""

import io
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.typing import DTypeLike

from closecast.llm import spill
from closecast.llm.arrays import lengths_to_offsets, find_run_offsets
from closecast.llm.spill import chunk_slices


class Tape:
    """Zero-initialised array backed by a spill file, or by memory if small. Supports slice indexing only."""

    def __init__(self, size: int, kind: DTypeLike) -> None:
        self._size, self.dtype = int(size), np.dtype(kind)
        self._file = (
            spill.create_spill_file()
            if self._size * self.dtype.itemsize > spill.MEMORY_BYTES
            else io.BytesIO()
        )
        weakref.finalize(self, self._file.close)

    @classmethod
    def of(cls, chunks: Iterable[np.ndarray], max_size: int, kind: DTypeLike) -> "Tape":
        """Concatenate ``chunks`` into a new tape."""
        tape, size = cls(max_size, kind), 0
        for chunk in coalesce_chunks(
            (chunk.astype(kind, copy=False) for chunk in chunks), tape.dtype
        ):
            tape.write(size, chunk)
            size += len(chunk)
        tape._size = size
        return tape

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> np.ndarray:
        start, stop, _ = key.indices(self._size)
        data = np.empty(max(stop - start, 0) * self.dtype.itemsize, np.uint8)
        self._file.seek(start * self.dtype.itemsize)
        data[self._file.readinto(data) :] = 0
        return data.view(self.dtype)

    def write(self, start: int, values: np.ndarray) -> None:
        self._file.seek(start * self.dtype.itemsize)
        self._file.write(np.ascontiguousarray(values, self.dtype).view(np.uint8))


def as_raw_records(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes (void dtype), which NumPy copies many times faster than structured records."""
    return records.view(f"V{records.itemsize}")


def stable_sort_with_rows(
    values: np.ndarray, rows: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort a chunk of non-negative integers and return the sorted values with their original row indices.

    If given, ``rows`` supplies the row indices and must be ascending.
    """
    rows = np.arange(len(values)) if rows is None else rows
    fits_int32 = values.itemsize <= 2 and (rows[-1:] < 2**16).all()
    key_dtype, row_bits = (np.int32, 16) if fits_int32 else (np.int64, 24)
    keys = np.left_shift(values, row_bits, dtype=key_dtype)
    keys |= rows.astype(key_dtype, copy=False)
    keys.sort()
    return keys >> row_bits, np.bitwise_and(keys, 2**row_bits - 1, dtype=np.intp)


def make_range_lookup(stops: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps each value to the index of the range containing it.

    The ranges are consecutive, start at 0 and end at ``stops``. A chunk-sized lookup table avoids most binary searches.
    """
    shift = (int(stops[-1]) // spill.CHUNK).bit_length()
    table = stops.searchsorted(np.arange(0, stops[-1], 1 << shift), "right")

    def lookup_range(values: np.ndarray) -> np.ndarray:
        values = values.astype(np.intp)
        if not shift:
            return table.take(values)
        range_indices = table.take(values >> shift)
        misses = np.flatnonzero(values >= stops.take(range_indices))
        range_indices[misses] = stops.searchsorted(values[misses], "right")
        return range_indices

    return lookup_range


def _is_large(records: np.ndarray) -> bool:
    """Return whether the batch is large enough to bypass buffering."""
    return 8 * len(records) >= spill.CHUNK


def coalesce_chunks(
    chunks: Iterable[np.ndarray], kind: np.dtype
) -> Iterator[np.ndarray]:
    """Buffer consecutive small arrays until they fill a chunk. Large arrays pass through unchanged."""
    buffer = bytearray()
    for chunk in chunks:
        if buffer and (_is_large(chunk) or len(buffer) >= spill.CHUNK * kind.itemsize):
            yield np.frombuffer(buffer, kind)
            buffer = bytearray()
        if _is_large(chunk):
            yield chunk
        else:
            buffer += chunk.view(np.uint8).data
    if buffer:
        yield np.frombuffer(buffer, kind)


def read_windows(
    values: Tape | np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``width`` values per start, zero-padded past the end. Nearby reads are coalesced."""
    if not len(starts):
        return np.zeros((0, width), values.dtype)
    starts, order = stable_sort_with_rows(starts)
    is_read_start = np.append(True, np.diff(starts) > 2 * width)
    read_starts = starts[is_read_start]
    read_stops = starts[np.append(is_read_start[1:], True)] + width
    buffer_offsets = lengths_to_offsets(read_stops - read_starts)
    buffer = np.zeros(buffer_offsets[-1], values.dtype)
    for offset, start, stop in zip(
        buffer_offsets.tolist(),
        read_starts.tolist(),
        np.minimum(read_stops, len(values)).tolist(),
    ):
        buffer[offset : offset + stop - start] = values[start:stop]
    window_offsets = np.empty_like(starts)
    window_offsets[order] = (
        starts + (buffer_offsets[:-1] - read_starts)[np.cumsum(is_read_start) - 1]
    )
    sliding_windows = np.ndarray(
        len(buffer) - width + 1,
        f"V{width * buffer.itemsize}",
        buffer,
        strides=buffer.strides,
    )
    return sliding_windows[window_offsets].view(buffer.dtype).reshape(-1, width)


class BucketQueues:
    """Fixed-capacity FIFO queues, one per bucket. Each is written sequentially to its own region of a shared tape."""

    def __init__(
        self,
        capacities: Sequence[int],
        kind: DTypeLike,
        bucket_func: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        offsets = lengths_to_offsets(capacities).tolist()
        self._tape = Tape(offsets[-1], kind)
        self._bin_of = bucket_func
        self._held = bytearray()
        self._heads = offsets[:-1]
        self._tails = offsets[:-1]

    def add(self, records: np.ndarray) -> None:
        if _is_large(records):
            self._flush()
            self._distribute(records)
        elif len(records):
            self._held += records.view(np.uint8).data
            if len(self._held) >= spill.CHUNK * records.itemsize:
                self._flush()

    def take(self, bucket_id: int) -> Iterator[np.ndarray]:
        """Drain a bucket in chunks. Records added during iteration are yielded afterwards, in separate chunks."""
        self._flush()
        while self._heads[bucket_id] < self._tails[bucket_id]:
            head, self._heads[bucket_id] = (
                self._heads[bucket_id],
                self._tails[bucket_id],
            )
            for chunk_slice in chunk_slices(self._tails[bucket_id], head):
                yield self._tape[chunk_slice]
            self._flush()

    def _flush(self) -> None:
        if self._held:
            self._distribute(np.frombuffer(self._held, self._tape.dtype))
            self._held = bytearray()

    def _distribute(self, records: np.ndarray) -> None:
        bucket_ids = self._bin_of(records).astype(np.min_scalar_type(-len(self._tails)))
        if (bucket_ids[1:] < bucket_ids[:-1]).any():
            bucket_ids, order = stable_sort_with_rows(bucket_ids)
            records = records.take(order)
        run_offsets = find_run_offsets(bucket_ids)
        for bucket_id, (start, stop) in zip(
            bucket_ids[run_offsets[:-1]].tolist(), pairwise(run_offsets.tolist())
        ):
            self._tape.write(self._tails[bucket_id], records[start:stop])
            self._tails[bucket_id] += stop - start


def histogram(values: Tape, start: int, n_values: int) -> Tape:
    """Count the occurrences of each integer below ``n_values`` in ``values[start:]``."""
    value_ranges = list(chunk_slices(n_values))
    chunk_size = spill.CHUNK

    def assign_buckets(chunk: np.ndarray) -> np.ndarray:
        return chunk.astype(np.int64) // chunk_size

    capacities = sum(
        np.bincount(assign_buckets(values[chunk_slice]), minlength=len(value_ranges))
        for chunk_slice in chunk_slices(len(values), start)
    )
    buckets = BucketQueues(capacities, values.dtype, assign_buckets)
    for chunk_slice in chunk_slices(len(values), start):
        buckets.add(values[chunk_slice])

    def count_values(bucket_id: int, value_range: slice) -> np.ndarray:
        zeros = np.zeros(value_range.stop - value_range.start, np.int64)
        return sum(
            (
                np.bincount(chunk - value_range.start, minlength=len(zeros))
                for chunk in buckets.take(bucket_id)
            ),
            zeros,
        )

    return Tape.of(
        (count_values(*indexed_range) for indexed_range in enumerate(value_ranges)),
        n_values,
        np.int64,
    )


def external_sort_by_key(
    batches: Iterable[Sequence[np.ndarray]], n_keys: int, *dtypes: DTypeLike
) -> Iterator[list[np.ndarray]]:
    """Sort rows by their first column, a unique integer key below ``n_keys``, and yield the remaining columns.

    ``dtypes`` gives the type of every column, including the key. ``batches`` is fully consumed before the first row
    is yielded.
    """
    record_dtype = np.dtype([("", f"V{np.dtype(dtype).itemsize}") for dtype in dtypes])
    chunk_size = spill.CHUNK

    def get_column(records: np.ndarray, index: int) -> np.ndarray:
        return records[record_dtype.names[index]].copy().view(dtypes[index])

    capacities = [
        key_range.stop - key_range.start for key_range in chunk_slices(n_keys)
    ]
    buckets = BucketQueues(
        capacities, record_dtype, lambda records: get_column(records, 0) // chunk_size
    )
    for columns in batches:
        records = np.empty(len(columns[0]), record_dtype)
        for name, values, dtype in zip(record_dtype.names, columns, dtypes):
            records[name] = as_raw_records(values.astype(dtype, copy=False))
        buckets.add(records)
    for bucket_id in range(len(capacities)):
        for records in buckets.take(bucket_id):
            records = records.take(stable_sort_with_rows(get_column(records, 0))[1])
            yield [get_column(records, index) for index in range(1, len(dtypes))]

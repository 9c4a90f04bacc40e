"""Disk-backed arrays for data that may not fit in a task's memory."""

import mmap
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Arrays up to MEMORY_BYTES stay in memory. Larger arrays are processed CHUNK elements at a time.
MEMORY_BYTES = 2**20
CHUNK = 2**16


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in Spark's spill directory. It is private to the task and does not outlive it."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def memory_map_file(file: BinaryIO, kind: type) -> np.ndarray:
    """Memory-map a non-empty file as an array of dtype ``kind``."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), kind)


def allocate_spill_array(size: int, kind: type) -> np.ndarray:
    """Allocate a zero-filled array, backed by a spill file if it exceeds ``MEMORY_BYTES``."""
    n_bytes = size * np.dtype(kind).itemsize
    if n_bytes <= MEMORY_BYTES:
        return np.zeros(size, kind)
    with create_spill_file() as file:
        file.truncate(n_bytes)
        return memory_map_file(file, kind)


def chunk_slices(stop: int, start: int = 0) -> Iterator[slice]:
    """Split a range into slices of at most ``CHUNK`` elements, so that each fits in memory."""
    return (
        slice(offset, min(offset + CHUNK, stop)) for offset in range(start, stop, CHUNK)
    )

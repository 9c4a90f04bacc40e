"""Convert Spark array columns between Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def numpy_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list in an Arrow array. Null lists become empty arrays."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths))[
        :-1
    ]


def arrow_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Flatten each array and return them as an Arrow ``list<double>`` array."""
    return pa.array([array.ravel() for array in arrays], pa.list_(pa.float64()))

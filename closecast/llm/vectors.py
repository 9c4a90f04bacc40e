"""Clean embeddings for the vector operators and convert them to NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions.numeric import is_finite


def select_finite_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``vec_id``, a double-precision ``vector`` and ``extra_cols``, deduplicated by id.

    Rows with a null in any of these columns, or with a null or non-finite vector component, are dropped. Among the
    remaining rows that share an id, the smallest by vector and then by ``extra_cols`` is kept.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    non_null_df = embeddings.select(
        F.col("vec_id").cast("long"), vector, *extra_cols
    ).dropna()
    finite_df = non_null_df.filter(F.forall("vector", is_finite))
    return (
        finite_df.groupBy("vec_id")
        .agg(F.min(F.struct("vector", *extra_cols)).alias("least"))
        .select("vec_id", "least.*")
    )


def as_matrix(vectors: pa.ListArray, n_dims: int, dtype: type) -> np.ndarray:
    """Convert vectors to a matrix with one row each, truncated or zero-padded to ``n_dims`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), dtype)
    with np.errstate(over="ignore"):
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
    return matrix[:, :n_dims]

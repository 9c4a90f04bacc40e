"""Ranks, running totals and percentiles over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.execution import checkpoint_dataframe
from closecast.functions.numeric import interpolate

# Values are range-partitioned into equal-width slices on a log scale, 1,024 per doubling. Doubles span fewer than
# 2,200 doublings on either side of zero, which bounds the number of slices regardless of the data.
_SLICES_PER_DOUBLING = 1024
_DOUBLINGS_BELOW_ONE = 1100

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000

# A pseudo-random ordering is split into 2 ** _BUCKET_BITS hash buckets.
_BUCKET_BITS = 14


def hash_bucket(*columns: Column | str) -> Column:
    """Hash the columns into one of 16,384 buckets."""
    return F.shiftright(F.xxhash64(*columns), 64 - _BUCKET_BITS)


def with_cumulative_offset(
    df: DataFrame, length: Column, bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``offset``, the total ``length`` of all preceding rows when sorted by ``bucket`` and then ``order_by``.

    Each bucket is sorted independently. Only the bucket totals go to a single task, so their number must be bounded.
    """
    bucketed = df.withColumn("lot", bucket)
    bucket_sizes = bucketed.groupBy("lot").agg(F.sum(length).alias("size"))
    bucket_offsets = bucket_sizes.select(
        "lot",
        (F.sum("size").over(Window.orderBy("lot")) - F.col("size")).alias("offset"),
    )
    running_window = (
        Window.partitionBy("lot")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("offset") + F.sum(length).over(running_window) - length
    return bucketed.join(bucket_offsets, "lot").select(
        *df.columns, offset.alias("offset")
    )


def _slice_id(value: Column) -> Column:
    """Return a slice ID that is non-decreasing in ``value``. It needs no sampling, so it is stable across retries."""
    magnitude = F.floor(
        (F.log2(F.abs(value)) + _DOUBLINGS_BELOW_ONE) * _SLICES_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows per group and ``value`` as ``n_equal``, and add ``slice``. Ties are aggregated before the shuffle."""
    counts = df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n_equal"))
    return counts.withColumn("slice", _slice_id(F.col("value")))


def _slice_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slice's ``size``, the ``offset`` of its first value in the group, and the group's ``n_values``."""
    group_window = Window.partitionBy(*keys)
    sizes = counts.groupBy(*keys, "slice").agg(F.sum("n_equal").alias("size"))
    offset = F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
    return sizes.withColumns(
        {"offset": offset, "n_values": F.sum("size").over(group_window)}
    )


def _with_position(
    counts: DataFrame, slices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values in ``slices`` with ``n_below``, the number of rows in the group with a smaller value.

    Each slice is sorted independently.
    """
    offset_in_slice = F.sum("n_equal").over(
        Window.partitionBy(*keys, "slice").orderBy("value")
    ) - F.col("n_equal")
    return counts.join(slices, [*keys, "slice"]).withColumn(
        "n_below", F.col("offset") + offset_in_slice
    )


def with_rank(
    df: DataFrame, rank_col: str, value: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by ascending ``value``. Ties share the minimum rank, and null values get a null rank."""
    df = checkpoint_dataframe(df)
    counts = _value_counts(df.filter(value.isNotNull()), keys, value)
    positions = _with_position(counts, _slice_offsets(counts, keys), keys)
    ranks = positions.select(*keys, "value", (F.col("n_below") + 1).alias(rank_col))
    return (
        df.withColumn("value", value)
        .join(ranks, [*keys, "value"], "left")
        .select(*df.columns, rank_col)
    )


def exact_distribution(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``n_rows``, plus ``n_values``, ``mean``, ``min`` and ``max`` over its non-null values.

    Each entry of ``quantiles`` adds a linearly interpolated percentile. Only the slices containing one are sorted.
    """
    counts = checkpoint_dataframe(_value_counts(df, keys, value))
    value_col = F.col("value")
    n_equal = F.col("n_equal")
    n_values = F.sum(F.when(value_col.isNotNull(), n_equal).otherwise(0))
    totals = counts.groupBy(*keys).agg(
        F.sum(n_equal).alias("n_rows"),
        n_values.alias("n_values"),
        F.try_divide(F.sum(value_col * n_equal), n_values).alias("mean"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )

    def percentile_at(position: Column) -> Column:
        low, high = (
            F.max(F.when(F.col("n_below") <= round_fn(position), value_col))
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(low, high, F.max(position))

    non_null_counts = counts.filter(value_col.isNotNull())
    positions = {
        name: (F.col("n_values") - 1) * quantile for name, quantile in quantiles.items()
    }
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    contains_percentile = F.exists(
        F.array(*positions.values()),
        lambda position: (position > start - 1) & (position < end),
    )
    ranked = _with_position(
        non_null_counts,
        _slice_offsets(non_null_counts, keys).filter(contains_percentile),
        keys,
    )
    percentiles = ranked.groupBy(*keys).agg(
        *(percentile_at(position).alias(name) for name, position in positions.items())
    )
    return totals.join(percentiles, list(keys), "left")


def approx_percentiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregates that estimate percentiles from one mergeable sketch, much more cheaply than exact ones."""
    estimates = F.percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]

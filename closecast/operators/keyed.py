"""Skew-tolerant deduplication, joins and aggregation by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Several salts per shuffle partition spread a hot key's rows roughly evenly across all partitions.
_SALTS_PER_PARTITION = 8

# Maximum number of rows that ``split_by_bloom_filter`` broadcasts. Each row holds two numbers.
BLOOM_FILTER_BITS = 2**19

# Maximum number of keys treated as hot. A key beyond this limit holds at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the greatest ``version_col`` per key, preserving its null values.

    Rows with the same key and version must be exact duplicates. Unlike ranking in a window, this aggregates each
    key's versions before the shuffle and needs no sort.
    """
    latest_values = (
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in (*keys, version_col)
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(version_col).alias(version_col), *latest_values)
        .select(df.columns)
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return the most frequent values of ``key`` that have at least ``min_rows`` rows, with a broadcast hint."""
    counts = df.groupBy(key).count().filter(F.col("count") >= min_rows)
    return F.broadcast(
        counts.orderBy(F.desc("count"), key).limit(_MAX_HOT_KEYS).select(key)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df``, which may be skewed on any key, with ``lookup_df``, which has one row per key.

    Rows are salted by ``spread_by``, and each lookup row is replicated only for the salts that occur with its key.
    AQE skew join handling is no substitute: it does not apply when ``lookup_df`` comes directly from an aggregate.
    """
    n_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def split_by_bloom_filter(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], period: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``reference_df`` on keys and integer ``period``.

    Neither output is shuffled. The filter is a broadcast bitmap of bounded size, so more reference rows only raise
    the false positive rate. The keys must have the same types on both sides.
    """
    period_index = F.coalesce(period, F.lit(0))
    slot = F.pmod(
        F.xxhash64(*keys, F.floor(period_index / 64)), F.lit(BLOOM_FILTER_BITS)
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(period_index, F.lit(64))
    )
    bloom_filter = F.broadcast(
        reference_df.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("marks"))
    )
    might_match = (F.col("slot") == slot) & (F.col("marks").bitwiseAND(bit_mask) != 0)
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def merge_totals(
    new_totals: DataFrame, stored_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two sets of totals by key. Columns ending in ``_max`` take the maximum; the others are summed."""
    aggregates = (
        (F.max if name.endswith("_max") else F.sum)(name).alias(name)
        for name in new_totals.drop(*keys).columns
    )
    return (
        new_totals.unionByName(stored_totals.select(new_totals.columns))
        .groupBy(*keys)
        .agg(*aggregates)
    )

"""Helpers for append-only datasets partitioned by day, so a batch reads only the partitions it needs."""

from collections.abc import Container
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.sources.folders import list_child_names

DAY_COLUMN = "day"

# Days to read, formatted as yyyy-MM-dd. None selects all days.
DayFilter = Container[str] | None


def _day_partition_value(moment: str) -> Column:
    return F.col(moment).cast("date").cast("string").alias(DAY_COLUMN)


class LazyDaySet:
    """Lazily collected set of the distinct days in a ``timestamp_ntz`` column. Its size is bounded by the date range.

    Days are collected on the first membership test, which avoids an extra scan when there are no partitions to check.
    """

    def __init__(self, df: DataFrame, moment: str):
        self._rows = df.select(_day_partition_value(moment)).distinct()

    @cached_property
    def _days(self) -> set[str]:
        return {row[DAY_COLUMN] for row in self._rows.collect()}

    def __contains__(self, day: str) -> bool:
        return day in self._days


def partition_by_day(df: DataFrame, moment: str) -> DataFrame:
    """Add the ``day`` partition column and rebalance, so small partitions write one file and large ones are split."""
    return df.select("*", _day_partition_value(moment)).hint("rebalance", DAY_COLUMN)


def list_partition_paths(
    spark: SparkSession, folder: str, days: DayFilter
) -> list[str]:
    """List the paths in ``folder`` that may contain rows for ``days``: matching partitions and unpartitioned data."""

    def should_read(name: str) -> bool:
        partition_col, _, day = name.partition("=")
        return not name.startswith(("_", ".")) and (
            days is None or partition_col != DAY_COLUMN or day in days
        )

    return [
        f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if should_read(name)
    ]

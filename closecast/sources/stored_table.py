"""Parquet tables that are updated through atomic, numbered revisions.

Plain Parquet has no upsert, and overwriting partitions in place rewrites far more than changed and loses rows if
interrupted. Each revision is therefore written to its own folder, which is visible only once it is marked finished.
Write cost is proportional to the rows changed, and already applied revisions are skipped, so replays are idempotent.

A table supports one writer at a time. Files are never deleted; ``superseded_folders`` lists what can be cleaned up.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType

from closecast.operators.keyed import get_latest_versions, split_by_bloom_filter
from closecast.sources import folders
from closecast.sources.files import save_parquet
from closecast.sources.tables import empty_dataframe

# Above this many live folders, the newest ones are compacted into one.
MAX_LIVE_FOLDERS = 16

# Broadcast up to this many keys to avoid shuffling the stored rows. Larger key sets use a regular join.
MAX_BROADCAST_KEYS = 500_000

# Number of hash buckets for tables ordered by a string column.
N_BUCKETS = 16


class _RevisionRange(NamedTuple):
    """The inclusive range of revisions stored in one folder."""

    first: int
    last: int


class _KeyBound(NamedTuple):
    """The lower or upper bound of a key range."""

    period: int
    key: str
    part: int


def _any_of(conditions: list[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:])
        if mid
        else (conditions or [F.lit(False)])[0]
    )


class AppendTable:
    """An append-only table. Reads include the ``revision`` that wrote each row.

    ``ordered_by`` is the key column by which files are sorted. A date or timestamp column is also partitioned by year,
    and lookups are pruned to the relevant months. A string column is partitioned and pruned by hash bucket.
    With ``rebalance`` disabled, each task writes its own rows, which suits input that was just shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        ordered_by: str | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._ordered_by = ordered_by
        self._rebalance = rebalance
        self._schema = StructType.fromDDL(f"{schema}, revision bigint, deleted boolean")
        self.keys = list(keys)
        self.columns = self._schema.names[:-2]
        self._live: list[_RevisionRange] = []
        for span in sorted(self._spans(), key=lambda span: (span.first, -span.last)):
            if span.first == self.revision + 1 and folders.is_finished(
                spark, self._folder(span)
            ):
                self._live.append(span)

    @property
    def revision(self) -> int:
        """The latest committed revision, or -1 if there is none."""
        return self._live[-1].last if self._live else -1

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self.changed_after(-1)

    def changed_after(self, revision: int) -> DataFrame:
        """Return the rows written after ``revision``, for incremental updates of downstream tables."""
        newer_spans = [span for span in self._live if span.last > revision]
        return self._settle(
            self._scan(newer_spans).filter(F.col("revision") > revision),
            len(newer_spans),
        )

    def share_changed_after(self, revision: int) -> float:
        """Return the fraction of the table's bytes that ``changed_after`` would read."""
        sizes = self._sizes()
        return sum(
            size for span, size in zip(self._live, sizes) if span.last > revision
        ) / max(1, sum(sizes))

    def matching(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``df`` on the full key, or on the key columns listed in ``on``."""
        on = list(on or self.keys)
        stored_df = self._scan(self._live)
        keys_df = df.select(on).distinct()
        if self._live and self._ordered_by in on:
            scan_filter, n_rows = self._touched(df, self._ordered_by, self._ordered_by)
            stored_df = stored_df.filter(scan_filter)
            if n_rows <= MAX_BROADCAST_KEYS:
                keys_df = F.broadcast(df.select(on))
            elif self._has_histories(on):
                stored_df, _ = self._sieve_months(stored_df, df, on)
        return self._settle(stored_df.join(keys_df, on, "left_semi"), len(self._live))

    def within(self, periods_df: DataFrame) -> DataFrame:
        """Return the rows in the inclusive ``since``/``until`` ranges that ``periods_df`` gives for the other keys.

        The result is partitioned by those keys, and version deduplication reuses the same shuffle.
        """
        group_keys = self._groups(self.keys)
        scan_filter, n_periods = self._touched(periods_df, "since", "until")
        stored_df = self._scan(self._live).filter(scan_filter)
        ranges_df = periods_df.select(*group_keys, "since", "until")
        joined_df = stored_df.join(
            F.broadcast(ranges_df) if n_periods <= MAX_BROADCAST_KEYS else ranges_df,
            group_keys,
        )
        in_range_df = joined_df.filter(
            F.col(self._ordered_by).between(F.col("since"), F.col("until"))
        )
        return self._settle(
            in_range_df.repartition(*(group_keys or self.keys)), len(self._live)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and return the rows whose key is not stored yet."""
        return df.dropDuplicates(self.keys).join(
            self.matching(df), self.keys, "left_anti"
        )

    def append(self, df: DataFrame, revision: int) -> None:
        """Append ``df`` as ``revision``. Does nothing if the table has already reached that revision."""
        self._apply(df, revision, F.lit(False))

    def superseded_folders(self) -> list[str]:
        """List folders that were compacted away or never committed. They can be deleted once no reader uses them."""
        return [
            self._folder(span)
            for span in sorted(self._spans())
            if span not in self._live
        ]

    def _apply(self, df: DataFrame, revision: int, deleted: Column) -> None:
        if revision <= self.revision:
            return
        versioned_df = df.withColumns({"revision": F.lit(revision), "deleted": deleted})
        typed_df = versioned_df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        self._write(typed_df, _RevisionRange(self.revision + 1, revision))
        if len(self._live) > MAX_LIVE_FOLDERS:
            self._compact()

    def _compact(self) -> None:
        """Compact the newest folders, skipping leading ones that are larger than all later folders combined."""
        sizes = self._sizes()
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        self._write(
            self._newest(self._scan(self._live[start:])),
            _RevisionRange(self._live[start].first, self.revision),
        )

    def _write(self, versioned_df: DataFrame, span: _RevisionRange) -> None:
        if self._ordered_by:
            output_df = versioned_df.withColumn("part", self._part(self._ordered_by))
            output_df = (
                output_df.hint("rebalance", "part") if self._rebalance else output_df
            )
            save_parquet(
                output_df.sortWithinPartitions("part", self._ordered_by),
                self._folder(span),
                "part",
            )
        else:
            save_parquet(versioned_df, self._folder(span))
        folders.mark_finished(self._spark, self._folder(span))
        self._live = [
            *(live_span for live_span in self._live if live_span.last < span.first),
            span,
        ]

    def _scan(self, spans: Sequence[_RevisionRange]) -> DataFrame:
        schema = (
            StructType([*self._schema]).add("part", "integer")
            if self._ordered_by
            else self._schema
        )
        scans = [
            self._spark.read.schema(schema).parquet(self._folder(span))
            for span in spans
        ]
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else empty_dataframe(self._spark, schema)
        )

    def _groups(self, keys: Sequence[str]) -> list[str]:
        return [key for key in keys if key != self._ordered_by]

    def _has_histories(self, keys: Sequence[str]) -> bool:
        """Check whether ``keys`` contains the table's time column plus other columns that identify a time series."""
        return (
            len(keys) > 1
            and self._ordered_by in keys
            and self._is_ordered_by(DateType, TimestampNTZType)
        )

    def _sieve_months(
        self, stored_df: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``stored_df`` with ``split_by_bloom_filter`` on the (time series, month) pairs present in ``df``."""
        keys_df = df.select(
            [F.col(key).cast(self._schema[key].dataType) for key in keys]
        )
        return split_by_bloom_filter(
            stored_df, keys_df, self._groups(keys), self._period(self._ordered_by)
        )

    def _is_ordered_by(self, *types: type) -> bool:
        return isinstance(self._schema[self._ordered_by].dataType, types)

    def _part(self, key: str) -> Column:
        if self._is_ordered_by(StringType):
            return F.pmod(F.xxhash64(key), F.lit(N_BUCKETS)).cast("int")
        return (
            F.year(key)
            if self._is_ordered_by(DateType, TimestampNTZType)
            else F.shiftright(key, 32).cast("int")
        )

    def _period(self, key: str) -> Column:
        """Return the key's period (the month, for time keys). Lookups merge equal or adjacent periods into a range."""
        if self._is_ordered_by(DateType, TimestampNTZType):
            return 12 * F.year(key) + F.month(key)
        return 2 * self._part(key)

    def _touched(self, df: DataFrame, low: str, high: str) -> tuple[Column, int]:
        """Return a predicate covering the key ranges of ``df``, and the row count of ``df``.

        The predicate uses literals so that, unlike a join, it is pushed down to the scan.
        """
        agg_exprs = (
            F.min(low).alias("low"),
            F.max(high).alias("high"),
            F.count("*").alias("n_rows"),
        )
        bounds = (
            F.struct(self._period(name), F.col(name).cast("string"), self._part(name))
            for name in ("low", "high")
        )
        stats = (
            df.groupBy(self._period(low))
            .agg(*agg_exprs)
            .select(*bounds, "n_rows")
            .collect()
        )
        ranges = []
        for lower, upper in sorted(
            (_KeyBound(*row[0]), _KeyBound(*row[1]))
            for row in stats
            if None not in row[0]
        ):
            if ranges and lower.period <= ranges[-1][1].period + 1:
                lower, upper = ranges[-1][0], max(ranges.pop()[1], upper)
            ranges.append((lower, upper))

        key = F.col(self._ordered_by)
        dtype = self._schema[self._ordered_by].dataType
        key_filters = [
            key.between(F.lit(lower.key).cast(dtype), F.lit(upper.key).cast(dtype))
            for lower, upper in ranges
        ]
        partition_filters = [
            F.col("part").between(lower.part, upper.part) for lower, upper in ranges
        ]
        return _any_of(key_filters) & _any_of(
            [F.isnull("part"), *partition_filters]
        ), sum(row.n_rows for row in stats)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest version of each key. A no-op here, since append-only keys have a single version."""
        return stored_df

    def _settle(self, stored_df: DataFrame, n_folders: int) -> DataFrame:
        latest_df = self._newest(stored_df) if n_folders > 1 else stored_df
        return latest_df.filter(~F.col("deleted")).select(*self.columns, "revision")

    def _sizes(self) -> list[int]:
        return [
            folders.size_in_bytes(self._spark, self._folder(span))
            for span in self._live
        ]

    def _spans(self) -> list[_RevisionRange]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in folders.list_child_names(self._spark, self._path)
        )
        return [
            _RevisionRange(int(match[1]), int(match[2])) for match in matches if match
        ]

    def _folder(self, span: _RevisionRange) -> str:
        return f"{self._path}/{span.first:08d}-{span.last:08d}"


class KeyedTable(AppendTable):
    """A table with one row per key that supports upserts and deletes."""

    def read(self) -> DataFrame:
        """Return all current rows. If few keys changed, a broadcast anti join avoids shuffling the base folder."""
        changed_df = self._scan(self._live[1:]).select(self.keys)
        if len(self._live) < 2:
            return super().read()
        if changed_df.count() > MAX_BROADCAST_KEYS:
            return (
                self._read_histories()
                if self._has_histories(self.keys)
                else super().read()
            )
        base_df = self._scan(self._live[:1])
        unchanged_df = base_df.join(
            F.broadcast(changed_df),
            [base_df[key].eqNullSafe(changed_df[key]) for key in self.keys],
            "left_anti",
        )
        return self._settle(unchanged_df, 1).union(
            self.changed_after(self._live[0].last)
        )

    def upsert(
        self, df: DataFrame, revision: int, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key, as ``revision``. Rows matching ``delete_if`` delete their key."""
        self._apply(
            df,
            revision,
            F.lit(False) if delete_if is None else delete_if.eqNullSafe(True),
        )

    def deleted_after(self, revision: int) -> DataFrame:
        """Return the keys deleted after ``revision``. Some may have been reinserted since."""
        changes_df = self._scan([span for span in self._live if span.last > revision])
        return changes_df.filter(
            F.col("deleted") & (F.col("revision") > revision)
        ).select(self.keys)

    def _read_histories(self) -> DataFrame:
        """Return all current rows, deduplicating only the months of each time series that span multiple folders."""
        time_col = self._ordered_by
        folder = F.col("folder")
        key_dfs = (
            self._scan([span]).select(*self.keys, F.lit(span.first).alias("folder"))
            for span in self._live
        )
        by_month = reduce(DataFrame.union, key_dfs).groupBy(
            *self._groups(self.keys), self._period(time_col)
        )
        months_df = by_month.agg(
            F.min(time_col).alias(time_col),
            (F.min(folder) < F.max(folder)).alias("is_spread"),
        )
        overlap_df, unique_df = self._sieve_months(
            self._scan(self._live), months_df.filter("is_spread"), self.keys
        )
        return self._settle(unique_df, 1).union(
            self._settle(overlap_df, len(self._live))
        )

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return get_latest_versions(stored_df, self.keys, "revision")

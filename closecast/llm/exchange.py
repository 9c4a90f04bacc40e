"""Shuffle and group hundreds of small records per document by hash, using a few bytes per record.

As Spark rows, the records would be several times the size of the corpus. Instead, each task sends one row of packed
columns to each bucket, and Spark groups those rows. The number of buckets scales with the number of records.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closecast.llm.arrays import is_run_start, find_run_offsets
from closecast.llm.tokens import Texts

Records = dict[str, np.ndarray]

# Sentinel ``holder`` of a marker record, which flags its hash as a hot key with many more records in other buckets.
HOT_KEY_MARKER = np.iinfo(np.int64).min

HOT_KEY_THRESHOLD = 128
RECORDS_PER_BUCKET = 2**20


def select(records: Records, rows: np.ndarray) -> Records:
    return {name: column[rows] for name, column in records.items()}


def _concat_records(batches: list[Records]) -> Records:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


class RecordCodec:
    """Packs records with the given NumPy dtypes into rows of a bucket id and one binary column per field."""

    def __init__(self, **fields: type) -> None:
        self.fields = fields
        self.schema = ", ".join(
            ["bucket long", *(f"`{name}` binary" for name in fields)]
        )

    def pack(self, buckets: np.ndarray, records: Records) -> pa.RecordBatch:
        buckets, order = _sort_with_indices(buckets)
        offsets = find_run_offsets(buckets)
        columns = {"bucket": buckets[offsets[:-1]].astype(np.int64)}
        for name, dtype in self.fields.items():
            values = records[name].astype(dtype, copy=False)[order]
            columns[name] = Texts(
                values.view(np.uint8), offsets * values.itemsize
            ).to_arrow()
        return pa.record_batch(columns)

    def unpack(self, packed: pa.Table) -> Records:
        return {
            name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
            for name, dtype in self.fields.items()
        }


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned 32-bit values and return them with their indices. Several times faster than ``argsort``."""
    keys = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    return keys >> 32, (keys & 0xFFFFFFFF).view(np.int64)


def _coalesce_batches(batches: Iterator[Records]) -> Iterator[Records]:
    """Concatenate small batches until they are large enough to shuffle efficiently."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch["hash"])
        if n_buffered >= RECORDS_PER_BUCKET:
            yield _concat_records(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concat_records(buffer)


def _find_hot_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.unique(
        sorted_hashes[HOT_KEY_THRESHOLD:][
            sorted_hashes[HOT_KEY_THRESHOLD:] == sorted_hashes[:-HOT_KEY_THRESHOLD]
        ]
    )


def _find_matching_indices(hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    return pc.indices_nonzero(pc.is_in(hashes, pa.array(target_hashes))).to_numpy()


def _assign_buckets(records: Records, n_buckets: int) -> tuple[np.ndarray, Records]:
    """Assign each record a bucket. To avoid skew, hashes with many holders in this batch go to a batch-specific bucket."""
    hashes = records["hash"]
    buckets = (hashes & 0xFFFFFFFF) * n_buckets >> 32
    candidate_rows = _find_matching_indices(hashes, _find_hot_hashes(hashes))
    candidates = pa.table(
        {"hash": hashes[candidate_rows], "holder": records["holder"][candidate_rows]}
    )
    hot_hashes = _find_hot_hashes(
        candidates.group_by(candidates.column_names, use_threads=False)
        .aggregate([])["hash"]
        .to_numpy()
    )
    if len(hot_hashes):
        salted_bucket = int(hashes.sum()) % n_buckets
        buckets[
            candidate_rows[_find_matching_indices(hashes[candidate_rows], hot_hashes)]
        ] = salted_bucket
        markers = {
            name: np.zeros(2 * len(hot_hashes), column.dtype)
            for name, column in records.items()
        }
        markers |= {
            "hash": np.tile(hot_hashes, 2),
            "holder": np.full(2 * len(hot_hashes), HOT_KEY_MARKER),
        }
        records = _concat_records([records, markers])
        buckets = np.concatenate(
            [
                buckets,
                (hot_hashes & 0xFFFFFFFF) * n_buckets >> 32,
                np.full_like(hot_hashes, salted_bucket),
            ]
        )
    return buckets, records | {"tag": records["hash"] >> 32}


def estimate_num_buckets(df: DataFrame, n_records: float) -> int:
    """Return a bucket count that keeps the expected size within ``RECORDS_PER_BUCKET``, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        int(n_records // RECORDS_PER_BUCKET) + 1,
    )


def group_by_bucket(packed_df: DataFrame, n_buckets: int) -> GroupedData:
    """Group packed rows by bucket, one partition each, so that task size does not grow with the number of records."""
    bucketed_df = packed_df.withColumn("bucket", F.col("bucket").cast("int"))
    return bucketed_df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def reduce_by_hash(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterator[Records]],
    fields: dict[str, type],
    n_buckets: int,
    reduce_fn: Callable[[Records, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Group records by hash and apply ``reduce_fn`` to the groups of two or more.

    ``df`` has a ``holder`` column whose value determines the row. ``extract_records`` yields records with ``hash``,
    ``holder`` and ``fields``. ``reduce_fn(records, offsets)`` receives all groups of a bucket at once, with ``tag``, the
    upper 32 bits of the hash, in place of ``hash``. Two hashes may therefore collide in a group, about once in 4,000.

    Only hot keys are split across several groups. Each such group contains a ``HOT_KEY_MARKER`` record.
    """
    codec = RecordCodec(tag=np.uint32, holder=np.int64, **fields)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated = (
            batch.filter(is_run_start(batch["holder"].to_numpy())) for batch in batches
        )
        for records in _coalesce_batches(
            chunk for batch in deduplicated for chunk in extract_records(batch)
        ):
            yield codec.pack(*_assign_buckets(records, n_buckets))

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        records = codec.unpack(bucket)
        tags, order = _sort_with_indices(records["tag"])
        is_group_start = is_run_start(tags)
        has_shared_tag = ~(is_group_start & np.roll(is_group_start, -1))
        return reduce_fn(
            select(records, order[has_shared_tag]),
            find_run_offsets(tags[has_shared_tag]),
        )

    # Sorting keeps task retries deterministic: a retry forms the same batches and so assigns the same buckets.
    packed_df = df.sortWithinPartitions("holder").mapInArrow(
        pack_partition, codec.schema
    )
    return group_by_bucket(packed_df, n_buckets).applyInArrow(reduce_bucket, schema)


def transform_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each group with ``ufunc`` and repeat the result for every record in the group."""
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))


def has_other_holder(records: Records, offsets: np.ndarray) -> np.ndarray:
    """Flag the records whose group contains another holder. Hot-key markers count as holders but are never flagged."""
    holders = records["holder"]
    return (holders != HOT_KEY_MARKER) & (
        transform_groups(np.minimum, holders, offsets)
        != transform_groups(np.maximum, holders, offsets)
    )

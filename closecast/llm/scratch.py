"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from closecast.sources.folders import resolve_output_folder

# Delete shuffle files when a query ends instead of waiting for garbage collection, and always split skewed join keys.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Each Arrow batch has several off-heap copies, in the executor and in its Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size inside the ``with`` block, for workloads that also fill the executor heap."""
    return _override_conf(spark, _SMALL_BATCH_CONF)


def _write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    spark = df.sparkSession
    with _override_conf(spark, _WRITE_CONF):
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def write_persistent_table(df: DataFrame, job_name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back. The folder is kept because a lazily evaluated result reads it."""
    return _write_and_read(df, resolve_output_folder(df.sparkSession, None, job_name))


class Scratch:
    """Context manager for a temporary folder of intermediate tables, which is deleted on exit.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, job_name: str, **options: str) -> None:
        self._spark, self._options = spark, options
        self._folder = resolve_output_folder(spark, None, job_name)
        self._tables: list[DataFrame] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        This also lets Spark split skewed keys in a later join, which it does not do against an unmaterialized aggregate.
        """
        self._tables.append(
            _write_and_read(df, f"{self._folder}/{len(self._tables)}", **self._options)
        )
        return self._tables[-1]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables early. They must not be read afterwards."""
        for index, scratch_table in enumerate(self._tables):
            if any(scratch_table is table for table in tables):
                self._remove(f"{self._folder}/{index}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

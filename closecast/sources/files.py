"""Parquet and CSV I/O. Each ``save_`` function overwrites the path and returns a DataFrame that reads from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from closecast.sources.folders import exists

# Standard CSV with ISO timestamps. Whitespace, embedded quotes and embedded line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000

# Numeric data has little repetition, so higher compression levels gain little.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Readers decode thousands of rows per batch, but never more than one row group. Rows with time series or weight
# arrays are large, so use small row groups to limit memory usage.
_WIDE_ROW_OPTIONS = {"parquet.block.size": 16 * 2**20}


def save_parquet(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table. ``compression`` defaults to the session's codec."""
    has_array_columns = any(
        isinstance(field.dataType, ArrayType) for field in df.schema
    )
    writer = df.write.options(**_WIDE_ROW_OPTIONS) if has_array_columns else df.write
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=compression,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(
    df: DataFrame, path: str, mode: str, *partition_by: str, gzip: bool = False
) -> None:
    """Write CSV files with headers. If ``gzip`` is set, they are compressed and use the ``.csv.gz`` extension."""
    writer = (
        df.write.mode(mode)
        .partitionBy(*partition_by)
        .options(**(_GZIP_OPTIONS if gzip else {}))
    )
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_csv``, failing on a missing path, a header mismatch or a malformed row.

    String columns hold names and labels, so empty values are read as empty strings rather than nulls.
    """
    if isinstance(path, str) and not exists(spark, path):
        raise FileNotFoundError(
            f"no CSV files at {path}: run the job that writes them first"
        )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        path,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        recursiveFileLookup=True,
    )
    return df.fillna(
        "",
        [field.name for field in df.schema if isinstance(field.dataType, StringType)],
    )


def save_csv(df: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Overwrite ``path`` with CSV files, preserving full numeric precision and string content."""
    write_csv(df, path, "overwrite", gzip=gzip)
    return read_csv(df.sparkSession, path, df.schema)

"""Corpus table readers and column expressions for document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.sources.tables import table_path

MAX_DOC_ID = 2**63 - 1

# Texts are near duplicates if their sets of five-word shingles have a Jaccard similarity of 75% or more.
SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def document_sort_key(id_col: str = "doc_id") -> Column:
    """Return the document ID as a numeric sort key, with nulls last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_DOC_ID))


def document_join_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Hash the ID and text into a non-null join key, disambiguating null or duplicate IDs and avoiding skew on them."""
    return F.xxhash64(document_sort_key(id_col), text_or_empty(text_col))


def text_digest(text_col: str = "text") -> Column:
    """Return the 128-bit MD5 digest of the text. Accidental collisions are negligible at any realistic corpus size."""
    return F.unhex(F.md5(text_or_empty(text_col)))


def pack_row_struct(docs_df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return docs_df.select(F.struct("*").alias("row"))


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a shard count."""
    return docs_df.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0

"""Jobs that run one operator with its default parameters over the whole corpus and report per-document results.

Texts and lists are summarized as counts and SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.corpus import read_benchmark, read_documents, read_embeddings
from closecast.llm.decontamination import find_benchmark_hits
from closecast.llm.graph_search import find_nearest_neighbours
from closecast.llm.jaccard_join import jaccard_components
from closecast.llm.language_id import fit_language_model, identify_languages
from closecast.llm.lexical_search import search_documents
from closecast.llm.licenses import scan_licenses
from closecast.llm.line_dedup import dedup_lines
from closecast.llm.mixing import build_mix_plan
from closecast.llm.pii import BASE_RECOGNIZERS, find_pii
from closecast.llm.substring_dedup import dedup_passages
from closecast.llm.suffix_dedup import dedup_bytes

_NUM_FOLDS = 5
_QUERY_ID_MODULUS = 100


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card numbers and phone numbers, and list all PII spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, number of matched items, and longest match position."""
    return find_benchmark_hits(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest.n_words", F.lit(0)).alias("longest_match"),
        *(
            F.col(f"longest.{name}").alias(f"match_{name}")
            for name in ("doc_word", "item_id", "item_word")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix with source weights 1, 2, 3, 1, ..."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = build_mix_plan(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. ``score`` is the highest containment of any block."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count("phrases").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        _join_distinct_labels(F.col("phrases.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("phrases.label", "licenses")).alias("labels"),
        F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)).alias("score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return jaccard_components(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words within a previously seen 20-word passage, and hash the remaining words."""
    retained_words = F.array_join(F.regexp_extract_all("text", F.lit(r"\S+"), 0), " ")
    deduplicated = dedup_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_words, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes within a 50-byte window seen in an earlier document, and hash the remaining bytes."""
    return dedup_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near-duplicates of earlier lines, and the removed line numbers."""
    removed_line_numbers = F.array_join(F.col("removed").cast("array<string>"), ",")
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        _count("removed").alias("n_removed"),
        removed_line_numbers.alias("removed_lines"),
        "text",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % _QUERY_ID_MODULUS == 0)
    )


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten best-matching documents for each benchmark item, to surface possible paraphrased copies."""
    return search_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )

"""Five-stage pipeline that turns raw documents into a training mix. Part of ``closecast.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, regardless of name. Every stage
processes untruncated texts, sorts a null ``doc_id`` last, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from closecast.llm.corpus import read_benchmark, read_documents
from closecast.llm.decontamination import drop_contaminated
from closecast.llm.jaccard_join import drop_near_duplicates
from closecast.llm.language_id import fit_language_model, filter_by_language
from closecast.llm.line_dedup import drop_repeated_lines
from closecast.llm.mixing import mix_sources
from closecast.sources.folders import (
    bind_run_parameters,
    get_file_signature,
    is_finished,
    mark_finished,
    resolve_output_folder,
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those that clearly match none of its languages.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` only excludes a row from training.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents that contain only such lines.

    Blank lines and null or empty texts are kept. Rows with the same id and text count as one document and keep the same
    lines. A near-duplicate document that would be reduced to its edited lines is dropped entirely, since the next stage
    could not detect the remainder as a duplicate.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of near duplicates.

    Duplicate rows are reduced to one, and ties on id are broken by text hash. Texts without words never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, and null and empty benchmark items never match. Duplicate rows are either all kept
    or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents until each source has its target share of the word count.

    The ``copy`` column numbers each document's copies and replaces any input column of that name. A null source is
    treated as its own source, duplicate rows count separately, and a text without words is kept exactly once.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes Parquet to a folder named after it under ``out_dir``, which the next stage reads. Pass the same
    ``out_dir`` again to resume after the last completed stage. Resuming fails if any file in either input table has
    changed since the original run.
    """
    run_dir = resolve_output_folder(spark, out_dir, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    input_files = [*docs.inputFiles(), *read_benchmark(spark, sf_dir).inputFiles()]
    bind_run_parameters(
        spark, run_dir, sorted(get_file_signature(spark, uri) for uri in input_files)
    )
    for name, stage in STAGES:
        path = f"{run_dir}/{name}"
        if not is_finished(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path, mode="overwrite")
            mark_finished(spark, path)
        docs = spark.read.parquet(path)
    return docs

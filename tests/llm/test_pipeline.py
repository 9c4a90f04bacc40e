"""End-to-end pipeline tests: each stage is applied, clean documents are retained, and an interrupted run resumes."""

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import to_multiset, make_documents_df, words


def write_tables(spark, data_dir, docs_df, benchmark_items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").coalesce(
        1
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_each_stage_and_resumes(spark, in_dir, out_dir):
    rng = random.Random(0)
    langs = ["aa", "bb"] * 30
    clean_tokens = [words(rng, 80, lang) for lang in langs]
    benchmark_text = " ".join(words(rng, 20))
    unique_line = " ".join(words(rng, 30))
    dirty_pairs = [
        (100, "12 34"),
        (101, None),
        (102, " ".join(clean_tokens[0])),
        (103, f"{' '.join(clean_tokens[2])}\n{unique_line}"),
        (104, f"{' '.join(clean_tokens[4][:40])}\n{' '.join(clean_tokens[4][40:])}"),
        (105, f"{' '.join(words(rng, 50))} {benchmark_text}"),
        (106, f"{' '.join(clean_tokens[8])}\nwith one more line"),
        (6, " ".join(clean_tokens[6])),
        (None, " ".join(words(rng, 20_000))),
    ]
    pairs = [*enumerate(map(" ".join, clean_tokens)), *dirty_pairs]
    docs_df = make_documents_df(
        spark,
        pairs,
        langs + [None] * len(dirty_pairs),
        ["x"] * len(langs) + [None] * len(dirty_pairs),
    )
    write_tables(spark, in_dir, docs_df, [(1, benchmark_text)])
    mixed_df = corpus_pipeline.run_pipeline(spark, in_dir, out_dir)

    expected_ids = {doc_id for doc_id, _ in pairs}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 106}, {104}, {105}]
    ):
        stage_df = spark.read.parquet(f"{out_dir}/{stage_name}")
        texts, expected_ids = (
            dict(stage_df.select("doc_id", "text").collect()),
            expected_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs_df.dtypes and texts.keys() == expected_ids
    assert texts[103] == unique_line and stage_df.count() == len(expected_ids)
    n_words = sum(len(text.split()) for text in texts.values())
    assert 80 * mixed_df.filter("source = 'x'").count() == pytest.approx(
        n_words / 3, abs=80
    )

    expected = to_multiset(mixed_df)
    upstream_files = sorted(Path(out_dir).glob("decontamination/part-*"))
    Path(out_dir, "source_mix", "_FINISHED").unlink()
    assert to_multiset(corpus_pipeline.run_pipeline(spark, in_dir, out_dir)) == expected
    assert all(path.exists() for path in upstream_files)

    input_file = next(Path(in_dir).glob("documents.parquet/part-*"))
    os.utime(input_file, (0, input_file.stat().st_mtime + 60))
    with pytest.raises(ValueError, match="choose a new folder"):
        corpus_pipeline.run_pipeline(spark, in_dir, out_dir)


def test_empty_tables(spark, in_dir):
    docs_df = make_documents_df(spark, [])
    write_tables(spark, in_dir, docs_df, [])
    mixed_df = corpus_pipeline.run_pipeline(spark, in_dir)
    assert mixed_df.columns == [*docs_df.columns, "copy"] and mixed_df.count() == 0

"""Test ranked lexical search against exhaustive scoring and a SQL reference."""

import random

import numpy as np
import pytest

from closecast.llm import lexical_search, reports, reports_sql
from closecast.llm.lexical_search import InvertedIndexShard, search_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_long_texts,
    make_edge_case_texts,
    words,
)
from tests.support import assert_same_rows, session_conf, query_duckdb


def make_queries_df(spark, items, id_type="long"):
    queries_df = spark.createDataFrame(
        items, f"item_id {id_type}, text string"
    ).coalesce(1)
    return queries_df.selectExpr("*", "1 AS rank", "2 AS n_bytes", "3 AS doc_id")


def test_edge_cases_across_multiple_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 300)
    rng = random.Random(3)
    pairs = make_edge_case_texts() + make_long_texts()
    items = [
        (i, " ".join(words(rng, 1 + i, rng.choice(["aa", "bb"])))) for i in range(30)
    ]
    items += [
        (50, None),
        (51, "?!"),
        (52, "absent"),
        (53, "ONE one, two"),
        (53, "la la"),
        (None, "É 😀"),
        items[0],
    ]
    items += [(54, pairs[-5][1]), (55, " ".join(words(rng, 1500)))]
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = search_documents(
            make_documents_df(spark, pairs),
            make_queries_df(spark, items),
            block_bytes=9000,
        )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert to_multiset(result_df) == to_multiset(
        brute_force.rank_top_documents(pairs, items)
    )


def test_ties_among_many_duplicates_are_broken_by_id(spark):
    pairs = [
        (1000 - i, "same old text" if i % 3 else f"other text {i}") for i in range(900)
    ]
    items = [("a", "old text"), ("b", "text 3")]
    result_df = search_documents(
        make_documents_df(spark, pairs),
        make_queries_df(spark, items, "string"),
        count=4,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.rank_top_documents(pairs, items, count=4)
    )


def test_common_terms_add_to_scores_without_creating_accumulators():
    all_docs = np.arange(1000)
    rare_term_docs = np.array([5, 70, 300, 999])
    terms = np.repeat([0, 1], [len(rare_term_docs), len(all_docs)])
    impacts = np.concatenate([[9, 9, 9, 1], all_docs % 7 + 1])
    shard = InvertedIndexShard(
        np.concatenate([rare_term_docs, all_docs]), terms, impacts, vocabulary_size=2
    )
    docs, scores = shard.contenders(
        np.array([0, 1]), np.array([100, 1]), count=2, bar=1
    )
    assert (docs.tolist(), scores.tolist(), shard.n_accumulators) == (
        [5, 300],
        [906, 907],
        4,
    )


def test_document_that_can_only_tie_is_not_pruned():
    shard = InvertedIndexShard(
        np.array([1, 0]), np.array([0, 1]), np.array([5, 5]), vocabulary_size=2
    )
    assert shard.contenders(np.array([0, 1]), np.array([1, 1]), count=1, bar=1)[
        0
    ].tolist() == [0, 1]


@pytest.mark.parametrize(
    ("pairs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_tables_without_rows_or_terms(spark, pairs, items):
    result_df = search_documents(
        make_documents_df(spark, pairs), make_queries_df(spark, items)
    )
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_report_matches_sql(spark, data_dir):
    expected = query_duckdb(data_dir, reports_sql.BEST_MATCHING_DOCUMENTS)
    assert_same_rows(
        reports.benchmark_sources(spark, data_dir), expected, ["item_id", "rank"]
    )

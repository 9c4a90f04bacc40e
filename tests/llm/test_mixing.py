"""Test source mixing: hand-computed targets, sampling rate invariants and how closely copy counts meet the targets."""

import random
from collections import Counter

import numpy as np
import pytest

from closecast.llm.mixing import allocate_capped_targets, build_mix_plan, mix_sources
from tests.llm.corpora import to_multiset, make_documents_df


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    targets = allocate_capped_targets(
        np.array([880, 110, 10, 0]), np.array([1.0, 2.0, 3.0, 1.0]), 1000, 3
    )
    np.testing.assert_allclose(targets, [640, 330, 30, 0])


def test_rates_are_exponential_in_size_and_copies_meet_targets(spark):
    rng = random.Random(0)
    counts = {"": 300, "Z": 200, "a": 20, "é": 100, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_documents_df(
        spark,
        [(i, "w\n" * int(rng.lognormvariate(3, 1))) for i in range(len(sources))],
        sources=sources,
    )
    plan_df = build_mix_plan(docs_df)
    plan_pdf = (
        plan_df.toPandas()
        .sort_values("doc_id")
        .assign(source=[list(counts).index(name) for name in sources])
    )
    sizes = plan_pdf.groupby("source")["size"].sum().to_numpy()
    targets = allocate_capped_targets(
        sizes, np.array([1.0, 2.0, 3.0, 1.0, 2.0]), sizes.sum(), 3
    )
    for source, group in plan_pdf.groupby("source"):
        assert set(group["source_size"]) == {sizes[source]} and set(
            group["target"]
        ) == {targets[source]}
        assert group["size"] @ group["rate"] == pytest.approx(targets[source], rel=1e-4)
        assert group["size"] @ group["copies"] == pytest.approx(
            targets[source], rel=0.01
        )
        uncapped = group[(group["size"] > 0) & (group["rate"] < 3)]
        assert len((np.log(uncapped["rate"]) / uncapped["size"]).round(9).unique()) <= 1
    assert (abs(plan_pdf["copies"] - plan_pdf["rate"]) < 1).all() and plan_pdf[
        "copies"
    ].max() == 3
    assert to_multiset(
        build_mix_plan(docs_df.repartition(5)).select("doc_id", "copies")
    ) == to_multiset(plan_df.select("doc_id", "copies"))


def test_edge_case_rows_are_replicated_as_planned(spark):
    pairs = [(1, "a b")] * 40 + [
        (None, "a b"),
        (2, None),
        (3, ""),
        (4, "left out"),
        (5, "w " * 99_916),
    ]
    docs_df = make_documents_df(
        spark, pairs, sources=[None] * 42 + ["void", "unweighted", "long"]
    )
    mixed_df = mix_sources(docs_df, {None: 124, "long": 99_876, "void": 5})
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts.pop(1) + copy_counts.pop(None) == 62 and copy_counts == {
        2: 1,
        3: 1,
        5: 1,
    }


def test_rows_are_replicated_as_planned_without_window_functions(spark):
    rng = random.Random(1)
    pairs = [(doc_id, "w " * rng.randint(1, 12)) for doc_id in range(900)]
    docs_df = make_documents_df(
        spark, pairs, sources=rng.choices(["a", "b", None], [6, 2, 1], k=len(pairs))
    )
    mixed_df = mix_sources(docs_df.withColumnRenamed("score", "copy"))
    assert "Window" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    expected = [
        (row.doc_id, copy_idx + 1)
        for row in build_mix_plan(docs_df).collect()
        for copy_idx in range(row.copies)
    ]
    assert to_multiset(mixed_df.select("doc_id", "copy")) == to_multiset(expected)


def test_empty_table(spark):
    assert build_mix_plan(make_documents_df(spark, [])).collect() == []

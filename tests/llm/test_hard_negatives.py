"""Test hard-negative mining and the underlying threshold join against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import threshold_join
from closecast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_invalid_vectors, make_vectors_df

ANCHOR_FILTER = "vec_id % 10 = 0"


@given(
    st.integers(0, 40),
    st.sampled_from([2, 50, 2**24]),
    st.floats(0.05, 1),
    st.integers(0, 10**6),
)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
def test_threshold_join_returns_exactly_the_pairs_in_range(
    n_dims, max_magnitude, density, seed
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_magnitude, max_magnitude, (80, n_dims)) * (
        rng.random((80, n_dims)) < density
    )
    scores = vectors[:20] @ vectors.T
    allowed = rng.random((20, 80)) < 0.9
    low, high = np.sort(
        [scores[np.arange(20), rng.integers(0, 80, 20)], scores.diagonal()], axis=0
    )
    low[:5] = high[:5]
    expected = np.nonzero(
        allowed & (low[:, None] <= scores) & (scores <= high[:, None])
    )
    actual = threshold_join.threshold_join(vectors[:20], vectors, low, high, allowed)
    np.testing.assert_array_equal(actual, [*expected, scores[expected]])


def test_higher_threshold_shrinks_index_and_norm_bounds_prune_most_rows():
    vectors = np.random.default_rng(0).normal(size=(500, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    indexes = {
        threshold: threshold_join.PrefixIndex(vectors[:50], np.full(50, threshold), 1.0)
        for threshold in (0, 0.5, 0.9)
    }
    full_size, medium_size, small_size = (
        sum(postings.values.size for postings in index.lists)
        for index in indexes.values()
    )
    assert full_size == 50 * 64 > medium_size > 2 * small_size
    assert indexes[0.5].may_score(vectors, np.full(50, 0.5), np.ones(50)).mean() < 0.02


def test_edge_cases_ties_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(threshold_join, "TILE_WINDOWS", 16)
    monkeypatch.setattr(threshold_join, "TILE_ROWS", 20)
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(300, 12)).tolist(),
        *(rng.integers(-1, 2, (100, 12)) / 256).tolist(),
    ]
    vectors += [vectors[0]] * 200
    rows = [(i - 100, vector, int(rng.integers(4))) for i, vector in enumerate(vectors)]
    rows += [
        (1000, [0.0] * 12, 1),
        (1010, [], 2),
        (1020, [1.0, -2.0], 3),
        (1030, [1e3] * 13, 0),
    ]
    rows += [
        (1050, [1.0], 88),
        (1051, [-1.0], 88),
        (1060, vectors[2], None),
        (0, vectors[3], 2),
        *rows[:15],
    ]
    rows += [(1040, vectors[1], 77), *make_invalid_vectors(2000, 10)]
    expected = list(brute_force.mine_triplets(rows, spacing=10))
    anchor_ids = {triplet[0] for triplet in expected}
    assert (
        len(expected) > 700
        and {1000, 1010, 1020, 1030} <= anchor_ids
        and max(anchor_ids) == 1030
    )
    assert to_multiset(
        mine_hard_negatives(
            make_vectors_df(spark, rows), ANCHOR_FILTER, block_bytes=30_000
        )
    ) == to_multiset(expected)


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], int(vec_id > 1)) for vec_id, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, rows),
        ANCHOR_FILTER,
        MiningConfig(n_positives=1, n_negatives=9),
    )
    assert to_multiset(triplets_df) == to_multiset(
        [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
    )


def test_empty_table(spark):
    assert (
        mine_hard_negatives(make_vectors_df(spark, []), ANCHOR_FILTER).collect() == []
    )


def test_rejects_score_overflow_and_invalid_score_range(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_vectors_df(spark, [(0, [1e30], 0)]), ANCHOR_FILTER)
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(min_pct=95, max_pct=50)

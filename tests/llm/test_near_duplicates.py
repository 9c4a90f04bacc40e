"""Tests for the Jaccard join, MinHash and connected components against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closecast.llm import near_duplicates
from closecast.llm.components import connected_components
from closecast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from closecast.llm.minhash import (
    MinHash,
    compute_fingerprints,
    estimate_jaccard,
    minhash_classes,
)
from closecast.llm.scratch import Scratch
from closecast.llm.tokens import Texts, mix64, shingle_hashes
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    make_long_texts,
    make_edge_case_texts,
    words,
)
from tests.support import session_conf


def test_jaccard_join_handles_edge_cases_and_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TOKENS", 2**15)
    rng = random.Random(4)
    original = words(rng, 70)
    cluster = [
        (3000 + i, " ".join(apply_random_edits(rng, original, 1 + i % 4)))
        for i in range(700)
    ]
    pairs = make_edge_case_texts() + make_long_texts() + cluster
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert to_multiset(
            jaccard_components(make_documents_df(spark, pairs))
        ) == to_multiset(brute_force.find_connected_components(pairs))


@pytest.mark.parametrize("min_pct", [50, 75])
def test_jaccard_join_finds_all_pairs_at_threshold(spark, min_pct):
    rng, pairs = random.Random(5), []
    for pair_id in range(260):
        n_common = 1 + pair_id // 2
        n_differing = n_common * (100 - min_pct) // min_pct + pair_id % 2
        tokens = [f"{pair_id}-{i}" for i in range(n_common + n_differing)]
        offset = rng.randint(0, n_differing)
        pairs += [
            (2 * pair_id, " ".join(tokens[offset:])),
            (2 * pair_id + 1, " ".join(tokens[: offset + n_common])),
        ]
    expected = brute_force.find_connected_components(pairs, 1, min_pct)
    assert sum(doc_id != component for doc_id, _, component in expected) == 130
    assert to_multiset(
        jaccard_components(make_documents_df(spark, pairs), 1, min_pct)
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    pairs = [
        (3, "a b c"),
        (1, "A B  C"),
        (1, "A B  C"),
        (None, "a b c"),
        (4, "other"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_documents_df(spark, pairs, sources=list("xzyxxxx"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "source")) == to_multiset(
        [(1, "y"), (4, "x"), (5, "x"), (6, "x")]
    )


def test_minhash_lsh_matches_exact_components(spark):
    pairs = make_edge_case_texts() + make_long_texts()
    actual_df = minhash_classes(make_documents_df(spark, pairs)).select(
        "doc_id", "n_shingles", "class_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force.find_connected_components(pairs)
    )


def test_fingerprints_depend_only_on_normalized_tokens(spark):
    fingerprints = dict(
        compute_fingerprints(
            make_documents_df(spark, enumerate([None, "", " ", "a b", "A\tb", "b a"]))
        ).collect()
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
        != fingerprints[5]
    )


def test_estimate_jaccard_approximates_exact_similarity(spark):
    tokens = [f"w{i}" for i in range(1000)]
    shifts = range(0, 501, 10)
    rows = [
        (shift, " ".join(tokens[:500]), " ".join(tokens[shift : shift + 500]))
        for shift in shifts
    ]
    fingerprints = (MinHash().fingerprint(F.col(name)) for name in ("one", "other"))
    estimates = dict(
        spark.createDataFrame(rows, ["shift", "one", "other"])
        .select("shift", estimate_jaccard(*fingerprints))
        .collect()
    )
    errors = np.array(
        [estimates[shift] - max(496 - shift, 0) / (496 + shift) for shift in shifts]
    )
    assert (estimates[0], estimates[500]) == (1, 0)
    assert np.abs(errors).max() < 0.15


def test_signature_stores_minimum_hash_per_permutation(spark):
    text = "one two three four five six seven eight"
    minhash = MinHash(bands=2, band_size=3, seed=9)
    hashes = [
        int(value) % 2**32
        for value in shingle_hashes(Texts.of([text]), minhash.width)[0]
    ]
    coefficients = mix64(
        mix64(np.arange(1, 7, dtype=np.uint64)) + np.uint64(minhash.seed)
    ).tolist()
    min_hashes = [
        min(((coeff | 1) * value + (coeff >> 32)) % 2**32 for value in hashes)
        for coeff in coefficients
    ]
    expected = b"".join(
        ((value ^ value >> 16) % 2**16).to_bytes(2, "little") for value in min_hashes
    )
    assert (
        len(hashes) == 4
        and compute_fingerprints(make_documents_df(spark, [(1, text)]), minhash)
        .first()
        .fingerprint
        == expected
    )


def test_estimate_jaccard_is_null_for_incomparable_fingerprints(spark):
    rows = [
        (None, b"ab"),
        (b"ab", None),
        (b"", b""),
        (b"abcd", b"ab"),
        (b"abcd", b"abxx"),
        (None, None),
    ]
    estimates_df = spark.createDataFrame(rows, "one binary, other binary").select(
        estimate_jaccard(F.col("one"), F.col("other"))
    )
    assert [row[0] for row in estimates_df.collect()] == [
        None,
        None,
        None,
        None,
        0.5,
        None,
    ]


def test_connected_components_merge_across_tasks(spark):
    path_nodes = random.Random(6).sample(range(120), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(201, 260)),
        (301, 300),
        (300, 301),
    ]
    with Scratch(spark, "test") as scratch:
        roots = connected_components(
            scratch.table(spark.createDataFrame(edges)), scratch, edges_per_task=70
        ).collect()
    assert to_multiset(roots) == to_multiset(
        [
            *((n, 0) for n in range(1, 120)),
            *((n, 200) for n in range(201, 260)),
            (301, 300),
        ]
    )


@pytest.mark.parametrize("operator", [jaccard_components, minhash_classes])
def test_empty_table(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []

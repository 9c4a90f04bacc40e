"""Test the language identification model's gradients and its accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from closecast.llm import byte_gru
from closecast.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from closecast.llm.tokens import Texts
from tests.llm.corpora import to_multiset, make_documents_df, words

FAST_TRAINING = LanguageTrainingConfig(max_rows=120, steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_gru.Weights(
        *(array.astype(float) for array in byte_gru.Weights.initial(3, 2, rng))
    )
    symbols, labels = byte_gru.segment_texts(Texts.of(["abca" * 20, "é b"]))

    def loss(deltas, epsilon):
        perturbed = byte_gru.Weights(
            *(array + epsilon * delta for array, delta in zip(weights, deltas))
        )
        probabilities = byte_gru.predict_byte_probabilities(perturbed, symbols)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(probabilities[symbols != byte_gru.PADDING]).mean()

    for i, gradient in enumerate(byte_gru.compute_gradients(weights, symbols, labels)):
        deltas = [
            rng.normal(size=array.shape) * (j == i) for j, array in enumerate(weights)
        ]
        assert (gradient * deltas[i]).sum() == pytest.approx(
            (loss(deltas, 1e-6) - loss(deltas, -1e-6)) / 2e-6, 1e-4
        )


def test_predictions_match_reference_bidirectional_gru():
    weights = byte_gru.Weights.initial(3, 2, np.random.default_rng(1))
    data = "a é b".encode()
    logits = np.zeros((len(data), 2))
    for w_input, w_recurrent, w_output, timesteps in zip(
        *weights[:3], (range(len(data)), reversed(range(len(data))))
    ):
        state = np.zeros(3)
        for t in timesteps:
            update, reset = 1 / (
                1 + np.exp(-w_input[:2, data[t]] - state @ w_recurrent[:2])
            )
            state = (1 - update) * state + update * np.tanh(
                w_input[2, data[t]] + reset * (state @ w_recurrent[2])
            )
            logits[t] += w_output @ state
    expected = (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)
    np.testing.assert_allclose(
        byte_gru.predict_text_probabilities(weights, Texts.of([data.decode()]))[0],
        expected,
        rtol=1e-5,
    )


@pytest.mark.parametrize("n_segments", [30, 50_000])
def test_training_batches_cover_all_segments_and_balance_labels(n_segments):
    targets = (np.arange(n_segments) % 10 == 0).astype(int)
    batches = byte_gru.make_balanced_batches(targets, 20, 16, np.random.default_rng(0))
    sampled_indices = np.concatenate(batches)
    assert (
        set(sampled_indices) == set(range(n_segments))
        and targets[sampled_indices].mean() == 0.5
    )
    assert len(batches) >= 20 and all(16 <= len(batch) < 2048 for batch in batches)


def test_tie_resolves_to_first_language(spark):
    zero_weights = byte_gru.Weights(
        *map(np.zeros_like, byte_gru.Weights.initial(3, 2, np.random.default_rng(0)))
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "text")]),
        LanguageModel(("aa", "bb"), zero_weights),
    )
    assert predictions_df.collect() == [(1, "aa", 0.5)]


def make_labelled_documents(spark, seed):
    rng = random.Random(seed)
    langs = rng.choices(["aa", "bb", None], [8, 2, 1], k=300)
    return (
        make_documents_df(
            spark,
            enumerate(" ".join(words(rng, 12, lang or "aa")) for lang in langs),
            langs,
        ),
        langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_documents(spark, 0)[0], FAST_TRAINING)


def test_held_out_accuracy(spark, model):
    docs_df, langs = make_labelled_documents(spark, 1)
    rows = identify_languages(docs_df.select("doc_id", "text"), model).collect()
    assert (
        np.mean([row.lang_pred == (langs[row.doc_id] or "aa") for row in rows]) > 0.99
    )


def test_training_does_not_depend_on_partitioning(spark, model):
    np.testing.assert_equal(
        fit_language_model(
            make_labelled_documents(spark, 0)[0].repartition(7), FAST_TRAINING
        ).weights,
        model.weights,
    )


def test_handles_edge_cases_and_classifies_full_text(spark, model):
    rng = random.Random(2)
    mixed_text = " ".join(words(rng, 10_000, "aa") + words(rng, 30_000, "bb"))
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! 😀"),
            (4, mixed_text),
            (None, "thing on"),
            (None, "thing on"),
        ],
    )
    rows = identify_languages(docs_df, model).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), *[(None, "aa")] * 2]
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset([(4,), (None,), (None,)])
    assert (
        filter_by_language(docs_df, model, min_score=0.9, languages=("bb",)).count()
        == 0
    )


def test_unlabelled_and_empty_tables(spark, model):
    docs_df = make_documents_df(spark, [(1, "text"), (2, "42")])
    empty_model = fit_language_model(docs_df)
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert filter_by_language(docs_df, empty_model).count() == 1
    assert identify_languages(make_documents_df(spark, []), model).collect() == []

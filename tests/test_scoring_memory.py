"""A task holds a bounded number of predictions in memory, regardless of how many series it scores."""

from unittest import mock

import numpy as np

from closecast.constants import N_FEATURES
from closecast.model import inference
from closecast.model.inference import Workload, predict
from closecast.model.lstm import LayerWidths, init_weights
from closecast.operators import scoring


def test_predict_in_batches_consumes_workloads_lazily(monkeypatch):
    monkeypatch.setattr(scoring, "PREDICTIONS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    widths = LayerWidths(3, 2)
    weights = init_weights(widths, rng)
    workloads = [
        Workload(widths, weights, rng.random((70, N_FEATURES)), np.arange(10), steps=5)
        for _ in range(7)
    ]
    workload_iter = iter(workloads)
    batches = scoring.predict_in_batches(workload_iter)
    first_batch = next(batches)
    assert (len(first_batch), workload_iter.__length_hint__()) == (2, 5)
    np.testing.assert_array_equal(sum(batches, first_batch), predict(workloads))


def test_wide_network_scores_many_windows_in_one_forward_pass():
    rng = np.random.default_rng(0)
    widths = LayerWidths(128, 64)
    workload = Workload(
        widths,
        init_weights(widths, rng),
        rng.random((260, N_FEATURES)),
        np.arange(256),
        window_rows=5,
    )
    with mock.patch.object(inference, "_unroll", wraps=inference._unroll) as unroll:
        (closes,) = predict([workload])
    assert unroll.call_count == 1
    chunked_closes = [
        predict([workload._replace(starts=starts)])[0]
        for starts in np.split(workload.starts, 4)
    ]
    np.testing.assert_allclose(
        closes, np.concatenate(chunked_closes), atol=1e-14, rtol=0
    )

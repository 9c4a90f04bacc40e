"""Training data is stored compactly without affecting the trained networks."""

import gzip
from pathlib import Path

import numpy as np
from closecast.plans import preparation
from tests.support import add_rows, make_wave_bars


def test_prepared_bars_and_features_are_compressed_csv(spark, in_dir, out_dir):
    add_rows(in_dir, "daily_bars", make_wave_bars("A", 500))
    preparation.collect_and_preprocess(spark, in_dir, out_dir)
    for name, n_rows in (("raw_bars", 500), ("features", 479)):
        compressed = b"".join(
            path.read_bytes() for path in Path(out_dir).glob(f"{name}/*.csv.gz")
        )
        text = gzip.decompress(compressed).decode()
        assert text.count("\nA,") == n_rows and len(compressed) < 0.6 * len(text)

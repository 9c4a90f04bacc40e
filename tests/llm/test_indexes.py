"""Test the per-task text indexes against naive sorting and searching."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import induced_sorting, spill, suffix_array, suffix_queue
from closecast.llm.fm_index import FmIndex, WaveletTree
from closecast.llm.suffix_array import WordSequence
from closecast.llm.tapes import Tape, histogram, external_sort_by_key, read_windows
from closecast.llm.tokens import (
    ALPHANUMERIC_LOWER_RULE,
    WHITESPACE_RULE,
    Texts,
    shingle_sets,
    split_words,
)
from tests.llm.brute_force import alphanumeric_words, ngrams, shingle_set, spaced_words
from tests.llm.corpora import words as invented_words

fast_settings = settings(max_examples=150, deadline=None, database=None)
texts_strategy = st.lists(
    st.lists(st.sampled_from("abc"), max_size=70).map(" ".join), min_size=1, max_size=5
)


@fast_settings
@given(st.lists(st.text("aAé9 \n\v.\x00", max_size=40), min_size=1, max_size=6))
def test_tokenization_and_shingling(texts):
    for rule, tokenize in (
        (WHITESPACE_RULE, spaced_words),
        (ALPHANUMERIC_LOWER_RULE, alphanumeric_words),
    ):
        words = split_words(Texts.of(texts), rule)
        expected = [word for text in texts for word in tokenize(text)]
        assert words.to_arrow().to_pylist() == expected
        assert np.diff(words.bounds).tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(words.hashes(), expected)))
            == len(set(words.hashes()))
            == len(set(expected))
        )
    hashes, bounds = shingle_sets(Texts.of(texts), 3)
    expected_sets = [
        shingle_set([word.lower() for word in spaced_words(text)], 3) for text in texts
    ]
    assert np.diff(bounds).tolist() == list(map(len, expected_sets))
    assert len(set(hashes)) == len(set().union(*expected_sets))


def assert_induced_sort_correct(text, max_lcp):
    suffixes, lcp = induced_sorting.build_suffix_array(
        np.frombuffer(text, np.uint8), max_lcp
    )
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + max_lcp] for start in suffixes)]
    expected_lcp = [
        max(n for n in range(len(a) + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert lcp.tolist() == expected_lcp


@fast_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 6),
)
def test_induced_sorting(text, repeats):
    assert_induced_sort_correct(text * repeats, 12)


@pytest.mark.parametrize(
    "text", [b"a" * 300, b"ab" * 200, b"mississippi river " * 40, bytes(range(256)) * 3]
)
def test_induced_sorting_with_full_spill_to_disk(monkeypatch, text):
    monkeypatch.setattr(spill, "MEMORY_BYTES", 0)
    monkeypatch.setattr(spill, "CHUNK", 7)
    monkeypatch.setattr(suffix_queue, "_LOOK_AHEAD", 3)
    assert_induced_sort_correct(text, 50)


@fast_settings
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0abc"), st.sampled_from([1, 1, 2, 12, 45])),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([5, 64, 2**16]),
    st.sampled_from([8, 70]),
)
def test_induced_sorting_with_constant_and_monotonic_runs_longer_than_tuple_context(
    runs, chunk_size, max_lcp
):
    text = b"".join(bytes([symbol]) * length for symbol, length in runs) + bytes(
        range(30, 0, -1)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spill, "CHUNK", chunk_size)
        assert_induced_sort_correct(2 * text, max_lcp)


def test_induced_sorting_batches_file_reads(monkeypatch):
    text = np.frombuffer(
        " ".join(invented_words(random.Random(0), 100_000)).encode(), np.uint8
    )
    n_reads, original_getitem = [0], Tape.__getitem__

    def counting_getitem(tape, key):
        n_reads[0] += 1
        return original_getitem(tape, key)

    monkeypatch.setattr(Tape, "__getitem__", counting_getitem)
    suffixes, lcp = induced_sorting.build_suffix_array(
        Tape.of([text], len(text), np.uint8), 50
    )
    assert n_reads[0] < len(text) / 100
    prefixes = read_windows(text, suffixes, 50)
    assert (
        np.diff(np.unique(prefixes.view("S50"), return_inverse=True)[1].ravel()) >= 0
    ).all()
    assert (
        np.logical_and.accumulate(prefixes[1:] == prefixes[:-1], axis=1).sum(axis=1)
        == lcp[1:]
    ).all()


def test_histogram_external_sort_and_window_reads_on_disk(monkeypatch):
    monkeypatch.setattr(spill, "MEMORY_BYTES", 0)
    monkeypatch.setattr(spill, "CHUNK", 16)
    rng = np.random.default_rng(0)
    keys = rng.permutation(500)[:300]
    values = rng.zipf(1.3, 300) % 100
    tape = Tape.of(np.array_split(values, 7), 1000, np.int32)
    assert (
        histogram(tape, 5, 100)[:].tolist()
        == np.bincount(values[5:], minlength=100).tolist()
    )
    sorted_chunks = external_sort_by_key(
        zip(np.array_split(keys, 9), np.array_split(values, 9)), 500, np.int32, np.int16
    )
    assert (
        np.concatenate([chunk for (chunk,) in sorted_chunks]).tolist()
        == values[keys.argsort()].tolist()
    )
    starts = [298, 7, 150, 8, 7, 300]
    padded = [*values, 0, 0, 0, 0]
    assert read_windows(tape, np.array(starts), 4).tolist() == [
        padded[start : start + 4] for start in starts
    ]


def test_induced_sorting_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(spill, "MEMORY_BYTES", 2**12)
    monkeypatch.setattr(spill, "CHUNK", 2**10)
    text = np.tile(np.random.default_rng(0).integers(97, 101, 2**18, np.uint8), 2)
    tracemalloc.start()
    suffixes, lcp = induced_sorting.build_suffix_array(text, 50)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert (np.sort(suffixes) == np.arange(len(text))).all()
    assert (lcp == 50).sum() == 2**18 - 49


@fast_settings
@given(texts_strategy)
def test_word_suffix_array(texts):
    sequence = WordSequence.of(split_words(Texts.of(texts), WHITESPACE_RULE))
    symbols = sequence.symbols.tolist()
    suffixes = suffix_array.sort_suffixes(sequence)
    suffix_symbols = [symbols[start : symbols.index(0, start)] for start in suffixes]
    assert suffix_symbols == sorted(suffix_symbols)
    assert sorted(suffixes) == list(range(len(symbols)))


def test_wavelet_tree_rank_queries_and_compression():
    symbols = np.unique(np.random.default_rng(0).zipf(1.5, 3000), return_inverse=True)[
        1
    ]
    tree = WaveletTree(symbols)
    query_symbols = symbols[::-1]
    ends = np.arange(len(symbols)) + 1
    expected = [
        (symbols < symbol).sum() + (symbols[:end] == symbol).sum()
        for symbol, end in zip(query_symbols, ends)
    ]
    assert tree.sorted_places(query_symbols, ends[None])[0].tolist() == expected
    frequencies = np.bincount(symbols) / len(symbols)
    assert (
        8 * tree.words.nbytes / len(symbols)
        < 1 - (frequencies * np.log2(frequencies)).sum()
    )


@fast_settings
@given(texts_strategy, st.integers(1, 6))
def test_matching_statistics_flag_exactly_the_repeated_windows(texts, window):
    sequence = WordSequence.of(split_words(Texts.of(texts), WHITESPACE_RULE))
    positions = np.arange(len(sequence.symbols))
    first_seen = {}
    match_lengths = FmIndex(sequence, positions).matching_statistics(
        sequence, positions, window
    )
    windows = enumerate(ngrams(sequence.symbols.tolist(), window))
    expected = [
        start
        for start, ngram in windows
        if 0 not in ngram and first_seen.setdefault(ngram, start) != start
    ]
    assert np.flatnonzero(match_lengths >= window).tolist() == expected

"""Compare per-document reports with pure-Python references on the sample corpus plus edge-case rows."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import pytest

from closecast.llm import reports
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_texts
from tests.support import index_by_key, read_table_rows


@pytest.fixture(scope="module")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(corpus_dir):
    sample = read_table_rows(corpus_dir, "documents")
    # The PII in the last text is synthetic.
    texts = [
        None,
        "",
        "42",
        "MIT License, or Apache-license",
        "a@b.c 1.2.3.4 1.2.3.256 4111 1111 1111 1111 +123456789",
    ]
    return sample + [
        {"doc_id": -i, "text": text, "lang": None, "source": None}
        for i, text in enumerate(texts, 1)
    ]


@pytest.fixture(scope="module")
def pairs(docs):
    return [(doc["doc_id"], doc["text"]) for doc in docs]


@pytest.fixture(scope="module")
def result(spark, corpus_dir, docs, pairs, tmp_path_factory):
    """Return a function that runs a report and maps each ``doc_id`` to its remaining column values."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = ([doc[name] for doc in docs] for name in ("lang", "source"))
    make_documents_df(spark, pairs, *labels).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.read.parquet(f"{corpus_dir}/benchmark.parquet").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return lambda job: {
        key: tuple(row.values())[1:]
        for key, row in index_by_key(job(spark, data_dir), "doc_id").items()
    }


def digest(data: bytes | str) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_personal_data(result, pairs):
    def extract_digits(span):
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def is_card(span):
        luhn_terms = (
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(span)[::-1])
        )
        return 13 <= len(extract_digits(span)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    actual = result(reports.personal_data)
    for doc_id, text in pairs:
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in rules.items()
        ]
        assert actual[doc_id][:5] == (
            *map(len, spans),
            digest(",".join(sum(spans, []))),
        )
        assert set(sum(spans, [])) <= set(actual[doc_id][5].split(","))


def test_near_duplicate_components(result, pairs):
    assert result(reports.near_duplicate_components) == {
        row[0]: row[1:] for row in brute_force.find_connected_components(pairs)
    }


def test_repeated_passages(result, pairs):
    expected = brute_force.deduplicate_units(
        pairs, brute_force.spaced_words, 20, within_document=True
    )
    assert result(reports.repeated_passages) == {
        doc_id: (len(words), len(removed), digest(b" ".join(retained)))
        for doc_id, words, retained, removed in expected
    }


def test_contamination(result, pairs, corpus_dir):
    benchmark_items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(corpus_dir, "benchmark")
    ]
    longest_matches = {
        doc_id: brute_force.find_longest_match(text, benchmark_items)
        or (0, None, None, None)
        for doc_id, text in pairs
    }
    assert result(reports.contamination) == {
        doc_id: (
            n_words,
            len(matches),
            len(item_ids),
            digest(",".join(item_ids)),
            contaminated,
            *longest_matches[doc_id],
        )
        for doc_id, n_words, matches, item_ids, contaminated in brute_force.find_benchmark_matches(
            pairs, benchmark_items
        )
    }


def test_source_mix(result, docs):
    actual = result(reports.source_mix)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(brute_force.spaced_words(doc["text"]))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([1, 2, 3]),
        )
    )
    low, high = 0, 3 * source_sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weight, 3 * source_sizes[source])
            for source, weight in weights.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < source_sizes.total()
            else (low, scale)
        )
    for doc in docs:
        size, source_size, target, sampled_size, _ = actual[doc["doc_id"]]
        assert (size, source_size) == (
            len(brute_force.spaced_words(doc["text"])),
            source_sizes[doc["source"]],
        )
        assert target == pytest.approx(targets[doc["source"]]) and sampled_size in (
            0,
            size,
            2 * size,
            3 * size,
        )
        sampled_sizes[doc["source"]] += sampled_size
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            actual[doc["doc_id"]][0] for doc in docs if doc["source"] == source
        )


def test_repeated_bytes(result, pairs):
    expected = brute_force.deduplicate_units(
        pairs, lambda text: (text or "").encode(), 50, within_document=False
    )
    assert result(reports.repeated_bytes) == {
        doc_id: (
            len(data),
            len(removed),
            sum(offset - 1 not in removed for offset in removed),
            digest(bytes(retained)),
        )
        for doc_id, data, retained, removed in expected
    }


def test_license_labels(result, pairs):
    actual = result(reports.license_labels)
    phrases = {"mit": b"mit", "apache": b"apache", "gpl": b"general public"}
    for doc_id, text in pairs:
        words = brute_force.alphanumeric_words(text)
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start, ngram in enumerate(
                brute_force.ngrams(words, len(phrase.split()) + 1)
            )
            if ngram == (*phrase.split(), b"license")
        }
        offset_bounds = (min(matches, default=None), max(matches, default=None))
        labels = sorted(set(matches.values()))
        assert actual[doc_id][:5] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(labels),
        )
        assert (
            set(labels) <= set(actual[doc_id][5].split(","))
            and 0 <= actual[doc_id][6] <= 1
        )


def test_languages(result, docs):
    actual = result(reports.languages)
    correct_flags = []
    for doc in docs:
        held_out, language, _ = actual[doc["doc_id"]]
        assert held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        assert (language == "und") == (not re.search(r"[^\W\d_]", doc["text"] or ""))
        correct_flags += (
            [language == doc["lang"]]
            if held_out and doc["lang"] and language != "und"
            else []
        )
    assert sum(correct_flags) > 0.98 * len(correct_flags)


def test_repeated_lines(spark, in_dir):
    make_documents_df(spark, make_edge_case_texts()).write.parquet(
        f"{in_dir}/documents.parquet"
    )
    expected = brute_force.deduplicate_lines(make_edge_case_texts())
    assert to_multiset(reports.repeated_lines(spark, in_dir)) == to_multiset(
        (doc_id, len(removed), ",".join(map(str, removed)), text)
        for doc_id, removed, text in expected
    )

"""Test license detection against a brute-force comparison of every block with every template."""

import random

import pytest

from closecast.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from closecast.llm.licenses import scan_licenses
from tests.llm.brute_force import alphanumeric_words, ngrams
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    make_long_texts,
    make_edge_case_texts,
    words,
)

TEMPLATE_SHINGLES = [
    (label, set(ngrams(alphanumeric_words(text), 3)))
    for label, text in LICENSE_TEMPLATES
]
MAX_TEMPLATE_WORDS = max(len(alphanumeric_words(text)) for _, text in LICENSE_TEMPLATES)


def reference_license_scan(text, min_pct):
    tokens = alphanumeric_words(text)
    phrases = []
    matches = []
    for label, phrase in LICENSE_PHRASES:
        phrase_tokens = tuple(alphanumeric_words(phrase))
        phrases += [
            (label, start)
            for start, ngram in enumerate(ngrams(tokens, len(phrase_tokens)))
            if ngram == phrase_tokens
        ]
    for start in range(0, len(tokens), MAX_TEMPLATE_WORDS):
        block = set(ngrams(tokens[start : start + 2 * MAX_TEMPLATE_WORDS + 2], 3))
        for label, shingles in TEMPLATE_SHINGLES:
            if 100 * len(overlap := shingles & block) >= min_pct * len(shingles):
                matches.append(
                    (
                        label,
                        start,
                        overlap,
                        (len(overlap), len(overlap) / len(shingles)),
                    )
                )
    blocks = [
        (label, start, containment) for label, start, _, (_, containment) in matches
    ]
    licenses = {
        label
        for label, _, overlap, score in matches
        if overlap.difference(
            *(
                other_overlap
                for _, _, other_overlap, other_score in matches
                if other_score > score
            )
        )
    }
    return len(tokens), sorted(phrases), sorted(blocks), sorted(licenses)


@pytest.mark.parametrize("min_pct", [80, 50])
def test_finds_all_blocks_meeting_threshold(spark, min_pct):
    rng = random.Random(0)
    notices = [
        apply_random_edits(rng, text.split(), n_edits)
        for _, text in LICENSE_TEMPLATES
        for n_edits in (0, 1, 1, 2, 3)
    ]
    texts = [
        "\n".join(
            words(rng, rng.randrange(200)) + notice + words(rng, rng.randrange(3))
        )
        for notice in notices
    ]
    pairs = make_edge_case_texts() + list(
        enumerate(
            [*texts, "the mit", "license", f"{make_long_texts()[0][1]} MIT-License"],
            1000,
        )
    )
    rows = scan_licenses(make_documents_df(spark, pairs), min_pct=min_pct).collect()
    actual = to_multiset(
        (row.doc_id, row.n_words, sorted(row.phrases), sorted(row.blocks), row.licenses)
        for row in rows
    )
    assert actual == to_multiset(
        (doc_id, *reference_license_scan(text, min_pct)) for doc_id, text in pairs
    )


def test_distinguishes_related_licenses(spark):
    rows = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in LICENSE_TEMPLATES))
    ).collect()
    assert {row.doc_id: row.licenses for row in rows} == {
        i: [label] for i, (label, _) in enumerate(LICENSE_TEMPLATES)
    }


def make_gnu_header(name, version):
    return f"""/* Quillmoor is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {name} Public License as published by
 * the Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 *
 * Quillmoor is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
 * warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for
 * more details. */"""


def test_detects_licenses_in_source_file_headers(spark):
    # The project and company names in these headers are fictional.
    two_clauses = """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:
//   * Redistributions of source code must retain the above copyright notice, this list of conditions and the
//     following disclaimer.
//   * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
//     following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    third_clause = """//   * Neither the name of Quillmoor Ltd. nor the names of its contributors may be used to
//     endorse or promote products derived from this software without specific prior written permission."""
    cases = {
        "// SPDX-License-Identifier: BSD-3-Clause\nint main;": ["bsd-3-clause"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        make_gnu_header("General", "3"): ["gpl-3.0"],
        make_gnu_header("General", "2"): ["gpl-2.0"],
        make_gnu_header("Lesser General", "2.1"): ["lgpl-2.1"],
        make_gnu_header("Affero General", "3"): ["agpl-3.0"],
        make_gnu_header("General", "2")
        + make_gnu_header("General", "3"): ["gpl-2.0", "gpl-3.0"],
        two_clauses: ["bsd-2-clause"],
        two_clauses + third_clause: ["bsd-3-clause"],
        "The foundation published version 3 of its free software, and the general public may license it.": [],
    }
    rows = sorted(scan_licenses(make_documents_df(spark, enumerate(cases))).collect())
    assert [row.licenses for row in rows] == list(cases.values())


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []

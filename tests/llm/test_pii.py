"""Tests for PII detection and masking. All addresses, numbers and tokens are synthetic."""

import random
import re

from closecast.llm.pii import BASE_RECOGNIZERS, find_pii, mask_pii
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_texts
from tests.support import get_query_plan


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(span)[::-1])
    )
    return 13 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_recognizers_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "0000000000001",
        "256",
    ]
    fragments += "@._+- 0x\né😀"
    pairs = make_edge_case_texts() + [
        (1000 + i, "".join(rng.choices(fragments, k=25))) for i in range(500)
    ]
    actual = find_pii(make_documents_df(spark, pairs), BASE_RECOGNIZERS).collect()
    assert to_multiset(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in actual
    ) == to_multiset((doc_id, find_reference_spans(text)) for doc_id, text in pairs)


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456789": [],
        'token = "abc123abc123abc123abc123abc"': [("secret", 0.6)],
        "commit abc123abc123abc123abc123abc": [],
        "4111111111111111 is my card": [("card", 1.0)],
        "invoice 4111111111111111": [("card", 0.6)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    spans_by_doc = dict(find_pii(make_documents_df(spark, enumerate(cases))).collect())
    assert {
        text: [(span.kind, span.score) for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(cases)
    } == cases


def test_long_repetitive_inputs_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 200_000 + ".1 @",
        "1 " * 100_000,
        "a" * 500_000 + " x@y.z",
        "a@b" + ".c" * 100_000,
        "x@y.z " * 3000,
    ]
    spans_by_doc = dict(find_pii(make_documents_df(spark, enumerate(texts))).collect())
    assert [len(spans_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        0,
        0,
        1,
        1,
        3000,
    ]


def test_masking_preserves_schema_and_avoids_python_udfs(spark):
    docs_df = make_documents_df(
        spark, [(1, "é a@b.org, 1.2.3.4@c.de or 1.2.3.4!"), (2, None), (3, "")]
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes and "Python" not in get_query_plan(
        masked_df
    )
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        1: "é <EMAIL>, <EMAIL> or <IP>!",
        2: None,
        3: "",
    }


def test_handles_100k_matches_in_one_document(spark):
    docs_df = make_documents_df(spark, [(1, "é x@y.z " * 100_000)])
    assert [span.start for span in find_pii(docs_df).first().spans] == list(
        range(2, 800_000, 8)
    )
    assert mask_pii(docs_df).first().text == "é <EMAIL> " * 100_000


def test_empty_table(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []

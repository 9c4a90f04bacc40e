"""Test that invalid input is quarantined with a rejection reason. All response bodies and files are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import date

from closecast.plans import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    serving,
    track_record,
)
from tests.odd_tables import make_response_body
from tests.support import (
    FETCHED_AT,
    add_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    query_duckdb,
    read_table_rows,
)


def first(member: str) -> str:
    return "{" + member + ", " + make_response_body()[1:]


def last(member: str) -> str:
    return make_response_body()[:-1] + ", " + member + "}"


VALID_BAND = '{"lower": [1], "upper": [2]}'
BODIES = {
    None: [
        f" \n{make_response_body()}\t",
        make_response_body(
            symbol="", current_price=10**45, predicted_prices=[1e-320, 1.7e308, -0.0]
        ),
        make_response_body(symbol='"\\' * 20_000),
        first('"symbol": {"a": 1, "a": 2}'),
        first('"predicted_prices": ["x", [1], {"b": null}]'),
        first('"confidence_interval": [1, {"lower": 2}]'),
        first('"confidence_interval": "wide"'),
        last(
            '"confidence_interval": {"lower": "x", "lower": [1], "upper": [2], "more": null}'
        ),
        last('"Symbol": 1, "_symbol": 1, "digest": [1]'),
    ],
    "malformed_json": [
        make_response_body() + make_response_body(),
        f"{make_response_body()},{make_response_body()}",
        make_response_body() + "]",
        make_response_body() + ',{"digest": ""}]',
        f"[{make_response_body()}]",
        make_response_body().replace('"', "'"),
        make_response_body()[:-1] + ",}",
        last('"more": NaN'),
        last('"more": 01'),
        last('"more": "raw\nbreak"'),
        last('"more": 1 /* note */'),
        "null",
        "7",
    ],
    "schema_mismatch": [
        "{}",
        make_response_body().replace('"symbol"', '"SYMBOL"'),
        make_response_body(symbol=None),
        make_response_body(symbol=["A"]),
        make_response_body(symbol=True),
        make_response_body(current_price=True),
        make_response_body(current_price="NaN"),
        make_response_body(current_price=""),
        make_response_body(predicted_prices=1),
        make_response_body(predicted_prices="[1]"),
        make_response_body(predicted_prices=[1, "2", 3]),
        make_response_body(predicted_prices=[1, 2, 3, [4]]),
        make_response_body(predicted_prices=[1, 2, 3, {"predicted_prices": [1]}]),
        make_response_body(prediction_dates=[20240102]),
        make_response_body(prediction_dates=["2024-1-2"]),
        make_response_body(prediction_dates=["2024-01-02T00:00:00"]),
        make_response_body(prediction_dates=["2024-01-02", None]),
        make_response_body(prediction_dates="2024-01-02"),
        make_response_body(confidence_interval=VALID_BAND),
        make_response_body(confidence_interval={"lower": [1], "upper": [2, False]}),
        last('"current_price": 1e999'),
        last('"current_price": null'),
        last('"symbol": 1e999'),
        last('"symbol": {"a": 1, "a": 2}'),
        last('"predicted_prices": ["x"]'),
        last('"confidence_interval": 3'),
        last(f'"confidence_interval": [{VALID_BAND}]'),
        last('"confidence_interval": "{}"'),
    ],
}


def test_responses_require_strict_schema_match(spark, in_dir, out_dir):
    expected = {body: reason for reason, bodies in BODIES.items() for body in bodies}
    metadata = {"served_at": FETCHED_AT, "status_code": 200}
    rows = [
        {"response_id": n, **metadata, "body": body} for n, body in enumerate(expected)
    ]
    add_rows(in_dir, "forecast_responses", rows)
    steps = index_by_key(
        track_record.unpack_responses(spark, in_dir, out_dir), "response_id", "step"
    )

    rejection_reasons = {
        row["body"]: row["reason"]
        for row in collect_rows(spark.read.parquet(f"{out_dir}/rejected"))
    }
    assert (
        rejection_reasons
        | {rows[response_id]["body"]: None for response_id, _ in steps}
        == expected
    )
    assert [steps[1, step]["predicted_price"] for step in (1, 2, 3)] == [
        1e-320,
        1.7e308,
        0,
    ]
    assert (steps[1, 1]["symbol"], steps[2, 1]["symbol"]) == ("", '"\\' * 20_000)


def make_corrupted_texts(
    seed_texts: list[str], tokens: list[str], count: int
) -> list[str]:
    """Generate fuzzed copies of the seed texts by randomly inserting, deleting or replacing short substrings."""
    rng, fuzzed_texts = random.Random(0), []
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        fuzzed_texts.append(text)
    return fuzzed_texts


def parse_with_stdlib(body: str) -> list[tuple]:
    """Parse a response into forecast steps with the stdlib JSON parser. Return an empty list if it is invalid."""
    try:
        payload = json.loads(body, parse_constant=int)
        interval = payload["confidence_interval"]
        date_strings = payload["prediction_dates"]
        prices = [payload["predicted_prices"], interval["lower"], interval["upper"]]
        numbers = sum(prices, [payload["current_price"]])
        days = [date.fromisoformat(text) for text in date_strings]
        is_valid = (
            isinstance(payload["symbol"], str)
            and [day.isoformat() for day in days] == date_strings
        )
    except (ValueError, KeyError, TypeError):
        return []
    is_valid &= all(
        type(number) in (int, float) and math.isfinite(number) for number in numbers
    )
    return [
        (payload["symbol"], payload["current_price"], *step)
        for step in zip(days, *prices)
        if is_valid
    ]


def test_fuzzed_response_parsing_matches_stdlib(spark, in_dir, out_dir):
    tokens = [*'"\\,:[]{}-.e01 \n\t\0é', "null", "true", "NaN", "\\u0041", '"x":1,']
    bodies = make_corrupted_texts(
        [
            make_response_body(),
            last('"more": [{"a": "b"}, 2]'),
            first('"predicted_prices": [1, 2]'),
        ],
        tokens,
        20_000,
    )
    metadata = {"served_at": FETCHED_AT, "status_code": 200}
    add_rows(
        in_dir,
        "forecast_responses",
        [{"response_id": n, **metadata, "body": x} for n, x in enumerate(bodies)],
    )
    steps = collect_rows(
        track_record.unpack_responses(spark, in_dir, out_dir).drop("change_pct")
    )
    expected = {
        (n, step, *row)
        for n, body in enumerate(bodies)
        for step, row in enumerate(parse_with_stdlib(body), 1)
    }
    assert [
        bodies[n] for n, *_ in expected ^ {tuple(step.values()) for step in steps}
    ] == []


def test_fuzzed_vendor_file_parsing_matches_reference_sql(spark, in_dir, out_dir):
    lines = "2024-02-28,1.5,2,30\r\n2024-02-29,-1,,7\n2024-02-29,4,5,6\n"
    headers = [
        "Date,Open,Close,Volume\n",
        "Price,Close,Close,Volume\nTicker,A,B,A\nDate,,,\n",
    ]
    bodies = make_corrupted_texts(
        [header + lines for header in headers], [*',\n\r-.09 "', "\r\n", "Close"], 3000
    )
    files = [
        {"file_id": n, "symbol": "S", "fetched_at": FETCHED_AT, "body": body}
        for n, body in enumerate(bodies)
    ]
    add_rows(in_dir, "vendor_files", files)
    result_df = ingest.import_vendor_files(spark, in_dir, out_dir)
    assert_same_rows(
        result_df,
        query_duckdb(in_dir, ingest_sql.IMPORTED_BARS),
        ["file_id", "symbol", "trade_date"],
    )


def test_fuzzed_log_line_parsing_matches_reference_sql(spark, in_dir, out_dir):
    texts = make_corrupted_texts(
        ["2024-02-29T23:59:50.123,up,4.1,error,0,,48,79.2"], [*",\n-.:T0369 "], 5000
    )
    lines = [
        {"log_id": 1, "line_no": n, "service": "s", "line_text": text}
        for n, text in enumerate(texts)
    ]
    add_rows(in_dir, "probe_log", lines)
    result_df = monitoring.read_probe_log(spark, in_dir, out_dir)
    assert_same_rows(
        result_df, query_duckdb(in_dir, monitoring_sql.CLASSIFIED_LINES), ["line_no"]
    )


def test_rejected_vendor_input_is_quarantined_with_reason(spark, odd_dir, out_dir):
    ingest.import_vendor_files(spark, odd_dir, out_dir)
    rejected = index_by_key(
        spark.read.parquet(f"{out_dir}/rejected"), "file_id", "line_no"
    )
    assert rejected[1, 5]["line_text"] == "2025-01-0"
    assert Counter(row["reason"] for row in rejected.values()) == {
        "wrong_width": 2,
        "bad_date": 3,
        "bad_ticker_line": 2,
        "no_symbol": 1,
        "unknown_header": 1,
        "empty_file": 2,
    }


def test_rejected_log_lines_preserve_raw_text(spark, odd_dir, out_dir):
    lines = index_by_key(
        monitoring.read_probe_log(spark, odd_dir, out_dir), "log_id", "line_no"
    )
    raw_lines = index_by_key(read_table_rows(odd_dir, "probe_log"), "log_id", "line_no")
    rejected = index_by_key(
        spark.read.parquet(f"{out_dir}/lines/line_kind=rejected"), "log_id", "line_no"
    )
    expected = {
        key: raw_lines[key]["line_text"]
        for key, line in lines.items()
        if line["line_kind"] == "rejected"
    }
    assert {key: line["line_text"] for key, line in rejected.items()} == expected != {}


def test_every_request_is_either_accepted_or_rejected(spark, odd_dir, out_dir):
    serving.validate_requests(spark, odd_dir, out_dir)
    accepted = index_by_key(spark.read.parquet(f"{out_dir}/accepted"), "request_id")
    rejected = index_by_key(spark.read.parquet(f"{out_dir}/rejected"), "request_id")
    assert accepted.keys() ^ rejected.keys() == {
        row["request_id"] for row in read_table_rows(odd_dir, "forecast_requests")
    }
    assert {row["status"] for row in rejected.values()} == {
        "bad_horizon",
        "unknown_symbol",
    }

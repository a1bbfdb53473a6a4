"""Tests for forecast request parsing and responses. The malformed payloads are synthetic."""

import json
import random

from footcast.columns import PREDICTION, SERIES_WEEK_KEY
from footcast.functions.long_json import select_string_fields
from footcast.operators.requests import REQUEST_FIELDS, build_responses, parse_payloads
from tests.support import assert_same_rows, monday, table

JSON_MEMBERS = '"city": "A\\u00e9\\"", "landmark_id": "", "week_start_date": " x"'
VALID_BODY = f"{{{JSON_MEMBERS}}}"
BODIES = [
    *(None, "", "null", "5", '"a"', "{}", f"[{VALID_BODY}]"),
    *(f"\n {VALID_BODY}\t", f"\ufeff{VALID_BODY}", f"\f{VALID_BODY}"),
    *(
        VALID_BODY + suffix
        for suffix in ("", "x", VALID_BODY, "]", ',{"_end": ""}]', ",{}", "\0", "//")
    ),
    *(
        f"{{{JSON_MEMBERS}, {member}}}"
        for member in (
            "",
            '"city": 7',
            '"city": null',
            '"city": "\\ud83c\\udff0"',
            '"c\\u0069ty": "escaped name"',
            '"CITY": 7',
            '"landmark_id": {"a": 1, "a": 2}',
            '"landmark_id": {"x": {"a": 1, "a": 2}, "city": 5}',
            '"week_start_date": ["2024-01-01"]',
            '"_end": {"city": [1, 1e999]}',
            '"n": NaN',
            '"n": 01',
            "'n': 1",
            '"n": "\t"',
            '"n": "\\x"',
            f'"n": "{"long" * 100_000}"',
        )
    ),
]


def _reject_json_constant(constant):
    raise ValueError(constant)


def expected_parse_result(body):
    try:
        request = json.loads(body or "", parse_constant=_reject_json_constant)
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return ("not_object", None, None, None, None)
    for name in REQUEST_FIELDS:
        if not isinstance(request.get(name), str):
            return ("bad_field", name, None, None, None)
    return ("ok", None, *[request[name] for name in REQUEST_FIELDS])


def generate_mutations(count):
    rng = random.Random(1)
    text = f'{{"n": [1.5e3, {{"a": null}}, true], {JSON_MEMBERS}}}'
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *'{}[]",:\\ 0-.e\n']) + text[
            pos + rng.randrange(3) :
        ]


def test_payload_validation_matches_stdlib_json(spark):
    bodies = [*BODIES, *generate_mutations(3000)]
    payloads = table(
        spark, "request_payloads", [(i, None, body) for i, body in enumerate(bodies)]
    )
    parsed = parse_payloads(payloads).select(
        "body", "status", "first_bad_field", *REQUEST_FIELDS
    )
    rows = parsed.collect()
    assert len(rows) == len(bodies)
    for body, *parse_result in rows:
        assert tuple(parse_result) == expected_parse_result(body), body


def test_handles_json_members_exceeding_spark_parser_limits(spark):
    nested_json = "[" * 50_000 + '{"city": "]"}' + "]" * 50_000
    large_members = [
        f'"n": {nested_json}',
        f'"n": {"7" * 5000}',
        f'"{"n" * 50_000}": 1',
        f'"{"n" * 50_001}": 1',
    ]
    expected = []
    for member in large_members:
        expected += [
            (f"{{{JSON_MEMBERS}, {member}}}", *expected_parse_result(VALID_BODY)),
            (
                f'{{{member}, {JSON_MEMBERS}, "city": {nested_json}}}',
                "bad_field",
                "city",
                None,
                None,
                None,
            ),
        ]
        invalid_bodies = [
            f"{{{member}",
            f"[{{{member}}}]",
            f'{{{member}, "m": [[NaN]]}}',
            f"{{{member}}}[]",
        ]
        expected += [(body, *expected_parse_result(None)) for body in invalid_bodies]
    payloads = table(spark, "request_payloads", [(0, None, row[0]) for row in expected])
    parsed = parse_payloads(payloads).select(
        "body", "status", "first_bad_field", *REQUEST_FIELDS
    )
    assert_same_rows(parsed, expected)


def test_fallback_parser_matches_stdlib_json():
    for body in [*BODIES, *generate_mutations(3000)]:
        assert expected_parse_result(
            select_string_fields(body, REQUEST_FIELDS)
        ) == expected_parse_result(body), body


def test_each_request_gets_one_prediction_or_error_status(spark):
    week = str(monday(0))
    expected = {
        ("Avon", "mill", week): ("ok", 1.235),
        ("Avon", "mill", "2023-01-03"): ("not_found", None),
        ("avon", "mill", week): ("not_found", None),
        ("Avon", "mill", "not-a-date"): ("invalid_date", None),
        (None, "mill", "not-a-date"): ("invalid_request", None),
    }
    requests = table(
        spark,
        "score_requests",
        [(i, None, *request) for i, request in enumerate(expected)],
    )
    predictions = spark.createDataFrame(
        [("Avon", "mill", monday(0), 1.23456)] * 2, [*SERIES_WEEK_KEY, PREDICTION]
    )
    assert_same_rows(
        build_responses(requests, predictions, "request_id"),
        [
            (i, *request, *response)
            for i, (request, response) in enumerate(expected.items())
        ],
    )

"""Test the response parser against hand-picked bodies and a brute-force reference validator.

All bodies are synthetic, and many are deliberately malformed.
"""

import copy
import json
import random

import pytest
from pyspark.sql.functions import col

from rollcall.ingest.replies import (
    flatten,
    parse_ok_responses,
    get_rejected_with_errors,
    recover_valid_users,
    validate_responses,
)
from rollcall.schemas import RESPONSE
from tests.support import INT_MAX, LONG_MAX, to_multiset, body, call, make_df

VALID_BODY = body([1])

FULL_PAYLOAD = {
    "response": {
        "users": [
            {
                "id": 1,
                "city": {"id": 2, "title": "Town"},
                "country": {"id": 3, "title": "Land"},
                "first_name": "Ann",
                "last_name": "Bell",
                "last_seen": {"time": 4, "platform": 5},
                "can_access_closed": True,
                "is_closed": False,
                "photos": [6],
                "deactivated": "banned",
            },
            {"id": 2},
        ],
        "photos_dates": [
            {"user_id": 1, "photos": [7, 8]},
            {"user_id": 1, "photos": [9]},
        ],
    },
    "execute_errors": [{"method": "get", "error_code": 30, "error_msg": "private"}],
}

REPLACEMENTS = [
    *(
        None,
        True,
        "",
        "7",
        "true",
        0,
        1.5,
        [],
        {},
        [None],
        [[1]],
        [{}],
        {"id": 1},
        '{"id": 1}',
    ),
    *(INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2, LONG_MAX, LONG_MAX + 1, 10**45),
]
ABSENT = object()

PLACE_SCHEMA = {"id?": 32, "title?": str}
USER_SCHEMA = {
    "id": 64,
    "city?": PLACE_SCHEMA,
    "country?": PLACE_SCHEMA,
    "first_name?": str,
    "last_name?": str,
    "last_seen?": {"time": 64, "platform?": 32},
    "can_access_closed?": bool,
    "is_closed?": bool,
    "photos?": [32],
    "deactivated?": str,
}
PHOTO_ENTRY_SCHEMA = {"user_id": 64, "photos": [32]}
BODY_SCHEMA = {
    "response": {"users": [USER_SCHEMA], "photos_dates": [PHOTO_ENTRY_SCHEMA]},
    "execute_errors": [{"method": str, "error_code": 32, "error_msg": str}],
}


def matches_schema(value, schema):
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            (key.endswith("?") and value.get(key[:-1]) is None)
            or matches_schema(value.get(key.rstrip("?")), field_schema)
            for key, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, int):
        return type(value) is int and -(2 ** (schema - 1)) <= value < 2 ** (schema - 1)
    return type(value) is schema


def faults(value, schema, path):
    if value is None:
        yield path, "wrong_type" if path == "$" else "missing"
    elif type(value) is not (schema if isinstance(schema, type) else type(schema)):
        yield path, "wrong_type"
    elif isinstance(schema, dict):
        for key, field_schema in schema.items():
            name = key.rstrip("?")
            if name == key or value.get(name) is not None:
                yield from faults(value.get(name), field_schema, f"{path}.{name}")
    elif isinstance(schema, list):
        for index, item in enumerate(value):
            yield from faults(item, schema[0], f"{path}[{index}]")
    elif not matches_schema(value, schema):
        yield path, "out_of_range"


def brute_force_verdict(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    return "valid" if matches_schema(value, BODY_SCHEMA) else "bad_shape"


def iter_json_paths(value, prefix=()):
    children = value.items() if isinstance(value, dict) else enumerate(value)
    for key, child in children:
        yield (*prefix, key)
        if isinstance(child, dict | list):
            yield from iter_json_paths(child, (*prefix, key))


def single_field_mutations():
    """Yield every copy of ``FULL_PAYLOAD`` with one value removed or set to a replacement."""
    for *parent_keys, key in iter_json_paths(FULL_PAYLOAD):
        for replacement in (ABSENT, *REPLACEMENTS):
            mutated = container = copy.deepcopy(FULL_PAYLOAD)
            for parent_key in parent_keys:
                container = container[parent_key]
            if replacement is ABSENT:
                del container[key]
            else:
                container[key] = replacement
            yield mutated


def judged(spark, texts):
    return parse_ok_responses(
        make_df(spark, (call(n, text) for n, text in enumerate(texts)), RESPONSE)
    )


def verdicts(spark, texts):
    verdict_by_id = dict(
        judged(spark, texts).select("response_id", "verdict").collect()
    )
    return {text: verdict_by_id[response_id] for response_id, text in enumerate(texts)}


def test_single_field_mutations_match_reference_validator(spark):
    texts = [json.dumps(mutated) for mutated in single_field_mutations()]
    assert verdicts(spark, texts) == {text: brute_force_verdict(text) for text in texts}


def test_truncated_and_corrupted_json_matches_reference_validator(spark):
    rng = random.Random(3)
    full_json = json.dumps(FULL_PAYLOAD)
    texts = [full_json[:end] for end in range(len(full_json))]
    for _ in range(3000):
        offset = rng.randrange(len(full_json) + 1)
        noise = rng.choice(
            [*"{}[],:\"'\\ \n\t\x00-+0x/", "null", "NaN", "\\u00", "﻿", ""]
        )
        texts.append(
            full_json[:offset] + noise + full_json[offset + rng.randrange(2) :]
        )
    assert verdicts(spark, texts) == {text: brute_force_verdict(text) for text in texts}


def test_body_must_be_a_single_standard_json_value(spark):
    suffixes = [
        " x",
        VALID_BODY,
        f",{VALID_BODY}",
        "]",
        "]}",
        '],"x":[1',
        ",1",
        "\x0b",
        "/* */",
        ",",
    ]
    not_json = [
        *(
            None,
            "",
            " ",
            "<html></html>",
            f"﻿{VALID_BODY}",
            VALID_BODY.replace('"', "'"),
        ),
        *(VALID_BODY + suffix for suffix in suffixes),
        f'{{}}],"items":[{{}},{VALID_BODY}',
        body([1], extra=float("nan")),
    ]
    bad_shape = [
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{VALID_BODY}]",
        VALID_BODY.replace("users", "Users"),
    ]
    valid = [
        f" \t\r\n{VALID_BODY}\n",
        body([]),
        VALID_BODY.replace("id", "\\u0069d"),
        body([1], fault=1, frame_mark={"a": []}, items=2),
        body([{"id": 1, "first_name": "x" * 300_000}]),
    ]
    expected = {
        **dict.fromkeys(not_json, "not_json"),
        **dict.fromkeys(bad_shape, "bad_shape"),
        **dict.fromkeys(valid, "valid"),
    }
    assert verdicts(spark, list(expected)) == expected


def test_recovers_exactly_the_valid_users_from_rejected_bodies(spark):
    payloads = list(single_field_mutations())
    expected = []
    for response_id, payload in enumerate(payloads):
        response = payload.get("response")
        if matches_schema(payload, BODY_SCHEMA) or not isinstance(response, dict):
            continue
        users, dates = (response.get(key) for key in ("users", "photos_dates"))
        valid_dates = (
            [d for d in dates if matches_schema(d, PHOTO_ENTRY_SCHEMA)]
            if isinstance(dates, list)
            else []
        )
        photos_by_user = {
            entry["user_id"]: ("list", *entry["photos"]) for entry in valid_dates
        }
        expected += [
            (response_id, entry_no, entry["id"], photos_by_user.get(entry["id"]))
            for entry_no, entry in enumerate(users if isinstance(users, list) else [])
            if matches_schema(entry, USER_SCHEMA)
        ]
    recovered_df = recover_valid_users(
        judged(spark, map(json.dumps, payloads)), "response_id"
    )
    assert sorted(
        to_multiset(recovered_df.select("response_id", "entry_no", "id", "photos"))
    ) == sorted(expected)


def test_overflowing_number_is_not_recovered_as_string(spark):
    users_json = '{"id": 1, "first_name": 1e400}, {"id": 2, "city": {"title": -1e400}}, {"id": 3}'
    recovered_df = recover_valid_users(
        judged(spark, [VALID_BODY.replace('{"id": 1}', users_json)])
    )
    assert recovered_df.select("id").collect() == [(3,)]


def test_reports_every_validation_error_with_its_json_path(spark):
    payloads = [
        *single_field_mutations(),
        None,
        7,
        [],
        {},
        {"response": {"users": [{}, {"id": "1"}]}},
    ]
    expected = {
        n: list(faults(payload, BODY_SCHEMA, "$")) for n, payload in enumerate(payloads)
    }
    expected[len(payloads)] = [("$", "not_json")]
    rejected_df = get_rejected_with_errors(
        judged(spark, [*map(json.dumps, payloads), "{"]), "response_id"
    )
    assert dict(rejected_df.select("response_id", "faults").collect()) == {
        response_id: errors for response_id, errors in expected.items() if errors
    }


def test_parser_limits_number_length_and_nesting_depth(spark):
    def make_bodies(size):
        values = "9" * size, "[" * size + "]" * size
        return [body([1], extra=None).replace("null", value) for value in values]

    actual = verdicts(spark, make_bodies(900) + make_bodies(1100))
    assert list(actual.values()) == ["valid", "valid", "not_json", "not_json"]


def test_profiles_are_cleaned(spark):
    users = [
        FULL_PAYLOAD["response"]["users"][0],
        {
            "id": 2,
            "city": {},
            "country": None,
            "first_name": "",
            "last_name": "DELETED",
        },
        {
            "id": 3,
            "first_name": " é\n🌱",
            "last_name": "deleted",
            "deactivated": "",
            "photos": [1],
        },
        {"id": 1},
    ]
    dates = [
        {"user_id": n, "photos": photos}
        for n, photos in [(1, [5]), (2, []), (1, [9, 7])]
    ]
    rows = flatten(judged(spark, [body(users, dates)])).orderBy("entry_no").collect()
    assert [tuple(row) for row in rows] == [
        (
            0,
            1,
            (2, None),
            (3, None),
            "Ann",
            "Bell",
            (4, 5),
            True,
            False,
            [9, 7],
            "banned",
        ),
        (1, 2, (None, None), None, None, None, None, None, None, [], None),
        (2, 3, None, None, " é\n🌱", "deleted", None, None, None, None, ""),
        (3, 1, None, None, None, None, None, None, None, [9, 7], None),
    ]


def test_rejected_bodies_are_deduplicated_and_quarantined_unchanged(spark, tmp_path):
    calls = [
        call(1, VALID_BODY),
        call(2, " {"),
        call(2, " {"),
        call(3, "{}"),
        call(4, "{", status=500),
    ]
    responses_df = make_df(spark, calls, RESPONSE)
    quarantine_path = str(tmp_path / "quarantine")
    result = validate_responses(responses_df, quarantine_path)
    expected = [(1, "valid", 1), (2, "not_json", None), (3, "bad_shape", None)]
    assert sorted(result.collect()) == expected
    quarantined_rows = (
        spark.read.parquet(quarantine_path).orderBy(col("response_id")).collect()
    )
    assert quarantined_rows == [(2, "not_json", " {"), (3, "bad_shape", "{}")]
    with pytest.raises(FileExistsError):
        validate_responses(responses_df, quarantine_path)

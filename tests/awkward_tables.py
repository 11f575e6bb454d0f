"""Small test tables in which nearly every row is an edge case. All data is synthetic,
including the malformed response bodies and id list lines."""

import random

from rollcall.sources.tables import CRAWL_END
from tests.support import (
    INT_MAX,
    LONG_MAX,
    LONG_MIN,
    body,
    call,
    make_id_lines,
    run,
    seen,
    user,
)

INACTIVITY_CUTOFF = CRAWL_END - 180 * 86400

IDS = [
    *range(-70, 200),
    *range(65530, 65545),
    *range(837015101, 837015105),
    *range(LONG_MAX - 7, LONG_MAX + 1),
    *range(LONG_MIN + 1000, LONG_MIN + 1003),
]
NAMES = [
    None,
    "",
    " ",
    "DELETED",
    "Velmira",
    "velmira ",
    "Tosvarek",
    "René",
    "René",
    "O'Ha\tra",
]
PLACES = [
    None,
    {},
    {"id": 1},
    {"id": 2, "title": "kept"},
    {"id": 49},
    {"id": 60},
    {"id": -7},
]
DEACTIVATIONS = [None] * 6 + ["deleted", "Deleted", "banned", "", " "]
TIMES = [
    None,
    0,
    -1,
    1617839999,
    1617840000,
    INACTIVITY_CUTOFF - 1,
    INACTIVITY_CUTOFF,
    LONG_MAX,
    LONG_MIN,
]
PHOTOS = [
    None,
    [],
    [None],
    [5, 5, 5],
    [5, None, 5, 5],
    [3601, 0, 1, 3601],
    [3600, 0, None, 1, 3600],
    [100, 101, 700, 102, 103, 104],
    [0] * 7 + [9000] * 3,
    [0] * 8 + [90000] * 2,
    [INT_MAX] * 4,
    [-INT_MAX - 1, -5, 1671408000, INT_MAX],
    [7200, 10800, 14401],
]


def _random_profile(rng):
    last_seen = rng.choice(
        [None, seen(rng.choice(TIMES), rng.choice([None, 0, 1, 4, 7, 8]))]
    )
    return {
        "city": rng.choice(PLACES),
        "country": rng.choice(PLACES[:4]),
        "first_name": rng.choice(NAMES),
        "last_name": rng.choice(NAMES),
        "last_seen": last_seen,
        "can_access_closed": rng.choice([None, True, False]),
        "is_closed": rng.choice([None, True, False]),
        "photos": rng.choice(PHOTOS),
        "deactivated": rng.choice(DEACTIVATIONS),
    }


def _make_users(rng):
    stored_ids = [user_id for user_id in IDS if rng.random() < 0.8]
    rows = [
        user(user_id, rng.choice([1, 2, 3, 99]), **_random_profile(rng))
        for user_id in stored_ids
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    banned_ids = [*range(-3, 3), *range(60, 130), *range(LONG_MAX - 4, LONG_MAX + 1)]
    rows += [
        user(i, 0, deactivated="banned", city=rng.choice(PLACES)) for i in banned_ids
    ]
    bot_ids = range(65400, 65700, 24)
    rows += [user(i, 100, photos=[i * 100] * 4) for i in bot_ids]
    return rows + rows[::7]


def _make_runs():
    stored = [
        run(1, -80, 150),
        run(2, 70, 0),
        run(3, 71, 400, batch_size=100),
        run(4, 65500, 100),
        run(5, LONG_MAX - 30, 30),
        run(6, LONG_MAX - 30, 31),
        run(7, LONG_MIN, 70),
        run(8, None, 5),
        run(9, 5, None),
        run(10, 5, -1),
        run(11, 71, 400, slots=0),
        run(12, 0, 9, kind="list"),
    ]
    pending = [
        run(20, -10, 130, batch_size=48, slots=3, max_retries=2),
        run(21, 150, 99, batch_size=25, max_retries=0),
        run(22, LONG_MAX - 25, 25, slots=8, backoff_s=0),
        run(23, 150, 99, started_ms=1021),
        run(24, 0, 50, batch_size=23),
        run(25, 0, 50, slots=None),
        run(26, 0, 50, backoff_s=-1),
        run(27, 9000, 1700),
        run(28, 0, 50, kind="Range", batch_size=0),
        *(
            run(run_id, run_id, 1, kind="list", batch_size=0)
            for run_id in range(30, 36)
        ),
    ]
    return [{**row, "state": "stored"} for row in stored] + pending


def _make_id_lines():
    lines = make_id_lines(
        30, ["+7", "007", "-3", LONG_MAX, LONG_MIN, *range(260, 200, -1), 7]
    )
    sparse_lines = [{**line, "line_no": 5 * line["line_no"]} for line in lines]
    return [
        *sparse_lines,
        *make_id_lines(31, ["﻿1", 2]),
        *make_id_lines(
            32, [1, "", " 2", "3\n", "4\r", "1.0", "1e3", "٣", "+", LONG_MAX + 1]
        ),
        *make_id_lines(33, range(24)),
        *make_id_lines(35, [1, "2\r"]),
        *make_id_lines(12, range(200, 230)),
        *make_id_lines(77, [1]),
    ]


def _random_response_body(rng, ids):
    def make_entry(user_id):
        profile = _random_profile(rng)
        if profile["last_seen"] and profile["last_seen"]["time"] is None:
            profile["last_seen"] = None
        return {
            "id": user_id,
            **profile,
            "photos": [1],
            rng.choice(["badge", "ID"]): None,
        }

    returned_ids = [user_id for user_id in ids if rng.random() < 0.7] + ids[:1]
    photo_dates = [
        {"user_id": rng.choice(ids), "photos": rng.choice([[], [3, 1, 2], [9] * 4])}
        for _ in range(8)
    ]
    errors = [
        {
            "method": rng.choice("ab"),
            "error_code": 6,
            "error_msg": rng.choice(["é", "z", ""]),
        }
        for _ in range(rng.randrange(3))
    ]
    users = [make_entry(user_id) for user_id in returned_ids]
    return rng.choice(
        [body(users, photo_dates, errors, trace=[1])] * 5
        + [
            body(
                [{"id": "7"}, *users],
                [*photo_dates, {"user_id": ids[0], "photos": [None]}],
            ),
            body(users, photo_dates) + " <!-- cached -->",
            '{"error": {"error_code": 6}}',
            None,
        ]
    )


def _make_responses(rng):
    requests = [
        *((20, n, range(-10 + 24 * n, 14 + 24 * n)) for n in range(-1, 7)),
        *(
            (run_id, n, range(150 + 24 * n, 174 + 24 * n))
            for run_id in (21, 23)
            for n in range(5)
        ),
        *((3, n, range(71 + 24 * n, 95 + 24 * n)) for n in range(5, 12)),
        (22, 1, [LONG_MAX - 1, LONG_MAX]),
        *((30, n, range(200, 261, 3)) for n in range(4)),
        *((run_id, 0, range(24)) for run_id in (24, 31, 33, 35, 98)),
    ]
    responses = []

    def add_response(text, run_id, request_no, status):
        sent_us = rng.choice(
            [-1, 0, 1, 2, 10**6, 10**6 + 1, 120 * 10**6, 241 * 10**6, 6 * 10**8]
        )
        credential = rng.choice(["key-a", "key-a", "Key-A"])
        responses.append(
            call(len(responses), text, run_id, request_no, status, sent_us, credential)
        )

    for run_id, request_no, ids in requests:
        for _ in range(rng.choice([0, 1, 2, 3, 5])):
            add_response(
                _random_response_body(rng, list(ids)),
                run_id,
                request_no,
                rng.choice([200, 200, 503, None]),
            )
    for request_no in range(66):
        add_response(body([]), 27, request_no, 200)
    for _ in range(13):
        add_response(None, 22, 0, 500)
    return responses + responses[::5]


def build_tables():
    rng = random.Random(11)
    searches = [(first, last) for first in NAMES for last in NAMES] + [
        ("Velmira", "Tosvarek")
    ] * 9
    return {
        "users": _make_users(rng),
        "crawl_runs": _make_runs(),
        "id_lines": _make_id_lines(),
        "responses": _make_responses(rng),
        "name_searches": [
            {"search_id": n, "first_name": first, "last_name": last}
            for n, (first, last) in enumerate(searches)
        ],
        "cities": [
            {"code": 1, "title": "Twin", "country_code": 1},
            {"code": 2, "title": "Twin", "country_code": None},
            {"code": 49, "title": "Other", "country_code": 2},
            {"code": 2**32 + 60, "title": "Wide", "country_code": 1},
        ],
        "countries": [{"code": 1, "title": "One"}],
    }

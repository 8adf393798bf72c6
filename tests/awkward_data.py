"""Small synthetic input tables covering the edge cases that the jobs must handle.

The data is skewed: one hot user id accounts for a third of the sessions and conversions, and many of its sessions
have the same timestamp.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    HOLDOUTS,
    REPLIES,
    SESSION_FEED,
    SESSIONS,
    WEIGHTS,
)

SHARED_USER_ID = "shared"
USER_IDS = [
    "",
    " ",
    "U1",
    "u1 ",
    "ü",
    "\U0001f338",
    "～",
    *(f"u{i}" for i in range(60)),
]
CHANNELS = ["Email", "Search", "Display", "Video", "Direct"]
EDGE_CASE_CHANNELS = [
    "",
    "email",
    " Email\t",
    "É",
    "é",
    'a "b", c',
    "two\r\nlines",
    "back\\slash",
    "Email > Search",
    "春",
]
MALFORMED_DATES = [
    "2025-02-30",
    "2025-2-03",
    "2025-02-03 ",
    "2025-02-03\n",
    "0000-00-00",
    "",
    "17/03/2025",
    "2025-02-03T",
]
OUTLIER_DATES = [
    "1500-03-01",
    "1969-12-31",
    "1970-01-01",
    "2001-01-01",
    "2021-09-20",
    "2024-02-29",
    "2099-06-15",
]
MALFORMED_TIMES = [
    "24:00:00",
    "10:00",
    "1:02:03",
    "10:00:60",
    "10:00:00.5",
    "10:00:00\n",
    " 10:00:00",
    "",
    "n/a",
]

# Deliberately malformed or unusual scoring API responses.
ITEM_WEIGHTS = [0.5, 0.5, -1, None]
FALSY_ERROR_VALUES = ["null", "false", "0", "0.0", "[ ]", "{ }", '""']
TRUTHY_ERROR_VALUES = ["true", "1", '"0"', '"[]"', "[null]", '{"a": 0}']
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "200",
    '"text"',
    "<html>busy</html>",
    '[{"statusCode": 200}]',
    '{"statusCode": 200, "value": [{"conversion_id": "c1"',
    '{"statusCode": 200} trailing',
    '{"statusCode": 200}]',
    '{"statusCode": 200}, {"statusCode": 200}',
    "{'statusCode': 200}",
    "{}",
    '{"statuscode": 200}',
    '{"statusCode": "200"}',
    '{"statusCode": true}',
    '{"statusCode": null}',
    '{"statusCode": 200.5}',
    ' {"statusCode": 2e2} \n',
    '{"statusCode": 206.0, "value": null}',
    '{"statusCode": 200, "value": {"conversion_id": "c1", "session_id": "s1", "ihc": 1}}',
    '{"statusCode": 200, "value": "[1]"}',
    '{"statusCode": 200, "value": [1, null, "a", [], {}, {"conversion_id": 7, "session_id": ["s"], "ihc": "1"}]}',
    '{"statusCode": 200, "value": [{"conversion_id": "c2", "session_id": "s2", "ihc": true}]}',
    '{"value": [{"ihc": 1e0, "session_id": "", "conversion_id": "\\u00fc"}], "statusCode": 200}',
    *(
        f'{{"statusCode": 200, "partialFailureErrors": {errors}}}'
        for errors in (*FALSY_ERROR_VALUES, *TRUTHY_ERROR_VALUES)
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sessions = [_generate_session(rng, f"s{i}") for i in range(600)]
    sessions += [
        (
            f"f{i}",
            SHARED_USER_ID,
            "2025-02-10",
            "12:00:00",
            CHANNELS[i % 3 // 2],
            0,
            1,
            0,
        )
        for i in range(90)
    ]
    conversions = [_generate_conversion(rng, f"c{i}") for i in range(150)]
    costs = [
        _generate_cost(rng, row[0])
        for row in sessions
        if row[4] != "Direct" and rng.random() < 0.9
    ]
    costs += [("unknown", 99.0), ("unknown too", None)]

    session_feed = [
        _generate_session(rng, f"s{i}")
        for i in [3] * 20 + rng.choices(range(500, 700), k=90)
    ]
    session_feed += [
        (*row[:4], "Video", *row[5:]) for row in sessions[10:30]
    ] + sessions[30:40]
    session_feed += [
        (*row[:2], *_random_date_and_time(rng), *row[4:]) for row in sessions[40:70]
    ]
    conversion_feed = [
        _generate_conversion(rng, f"c{rng.randrange(130, 180)}") for _ in range(60)
    ] + conversions[:10]
    conversion_feed += [
        (*conversions[11][:4], rng.choice([1.0, 2.0])) for _ in range(40)
    ]
    cost_feed = [
        _generate_cost(rng, f"s{rng.randrange(720)}") for _ in range(300)
    ] + costs[:20]
    return {
        SESSIONS.name: sessions,
        COSTS.name: costs,
        CONVERSIONS.name: conversions,
        WEIGHTS.name: _generate_weights(rng, sessions, conversions),
        REPLIES.name: _generate_responses(rng),
        SESSION_FEED.name: _generate_feed_records(rng, session_feed),
        CONVERSION_FEED.name: _generate_feed_records(rng, conversion_feed),
        COST_FEED.name: _generate_feed_records(rng, cost_feed),
        HOLDOUTS.name: _generate_holdout_assignments(rng),
    }


def _random_user_id(rng: random.Random) -> str:
    return SHARED_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)


def _random_date_and_time(rng: random.Random) -> tuple[str, str]:
    """Return a random date and time, clustered around midnight, noon and 12:30 so ties and boundary values are common."""
    day = datetime(2025, 1, 27) + timedelta(days=rng.randrange(56))
    date = rng.choices(
        [f"{day:%Y-%m-%d}", rng.choice(MALFORMED_DATES), rng.choice(OUTLIER_DATES)],
        [88, 5, 7],
    )[0]
    valid_time = rng.choice(
        ["00:00:00", "12:00:00", "12:00:00", "12:30:00", "13:00:01", "23:59:59"]
    )
    return date, rng.choice(MALFORMED_TIMES) if rng.random() < 0.05 else valid_time


def _generate_session(rng: random.Random, session_id: str) -> tuple:
    user_id = _random_user_id(rng)
    channel = rng.choice(
        EDGE_CASE_CHANNELS
        if user_id != SHARED_USER_ID and rng.random() < 0.2
        else CHANNELS
    )
    return (
        session_id,
        user_id,
        *_random_date_and_time(rng),
        channel,
        *rng.choices([0, 1, -1, 2], [8, 8, 1, 1], k=3),
    )


def _generate_conversion(rng: random.Random, conv_id: str) -> tuple:
    user_id = "stranger" if rng.random() < 0.04 else _random_user_id(rng)
    revenue = rng.choices(
        [round(rng.uniform(5, 200), 2), 0.0, -17.31, 99_999.99], [30, 1, 1, 1]
    )[0]
    return (conv_id, user_id, *_random_date_and_time(rng), revenue)


def _generate_cost(rng: random.Random, session_id: str) -> tuple:
    return (
        session_id,
        rng.choices([round(rng.uniform(0.1, 9), 3), None, 0.0, -0.0625], [20, 2, 1, 1])[
            0
        ],
    )


def _generate_weights(
    rng: random.Random, sessions: list[tuple], conversions: list[tuple]
) -> list[tuple]:
    weights = [("gone", "s1", 1.0), ("gone", "unknown", 0.0), ("c0", "unknown", -0.5)]
    for conv_id, user_id, date, time, _ in conversions[:110]:
        journey = [
            row[0] for row in sessions if row[1] == user_id and row[2:4] < (date, time)
        ]
        journey = journey[: rng.choice([3, 1000])]
        error = rng.choices([0, 0.0000005, 0.000002, -0.4], [12, 1, 1, 1])[0]
        weights += [
            (conv_id, session_id, (1 + error) / len(journey)) for session_id in journey
        ]
    return weights


def _generate_responses(rng: random.Random) -> list[tuple]:
    responses = [(["c1", None, "c1"], 200, body) for body in EDGE_CASE_RESPONSE_BODIES]
    for _ in range(120):
        requested_ids = [f"c{rng.randrange(90, 160)}" for _ in range(rng.randrange(4))]
        items = [
            {
                "conversion_id": conv_id,
                "session_id": f"s{rng.randrange(6)}",
                "ihc": rng.choice(ITEM_WEIGHTS),
            }
            for conv_id in [*requested_ids[1:], rng.choice(["c100", *requested_ids])]
            for _ in range(2)
        ]
        status = rng.choice(
            [200, 200, 206, 302, 401, 429, 429, 500, 501, 502, 503, 503, 504, None]
        )
        responses.append(
            (requested_ids, status, json.dumps({"statusCode": 200, "value": items}))
        )
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    interval = timedelta(seconds=450)
    response_log = [
        (
            response_id,
            rng.randrange(30),
            rng.randint(1, 5),
            start + interval * rng.randrange(60),
            *response,
        )
        for response_id, response in enumerate(responses)
    ]
    response_log += [
        (1000 + attempt, 99, attempt, start, [], 503, "busy") for attempt in range(1, 6)
    ]
    return response_log + rng.choices(response_log, k=20) + [response_log[-10]] * 40


def _generate_feed_records(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    start = datetime(2025, 2, 10, tzinfo=timezone.utc)
    records = [
        (
            delivery_id,
            start
            + timedelta(hours=12 * rng.randrange(60), microseconds=rng.randrange(2)),
            *(None if rng.random() < 0.02 else value for value in row),
        )
        for delivery_id, row in enumerate(rng.sample(rows, len(rows)), start=-3)
    ]
    records += rng.choices(records, k=15) + records[:1] * 30
    return rng.sample(records, len(records))


def _generate_holdout_assignments(rng: random.Random) -> list[tuple]:
    bounds = [
        datetime(2025, 2, 10, 12, tzinfo=timezone.utc) + timedelta(days=days)
        for days in (0, 14, 28, 40)
    ]
    experiments = [
        (channel, *bounds[i : i + 3 : 2])
        for channel in [*CHANNELS[:3], "Radio"]
        for i in (0, 1)
    ]
    assignments = [
        (user_id, *experiment, rng.random() < 0.4)
        for experiment in experiments
        for user_id in [SHARED_USER_ID, "stranger", *USER_IDS]
    ]
    assignments += [
        (*row[:4], rng.random() < 0.5) for row in rng.sample(assignments, 40)
    ]
    assignments += [
        (user_id, "Video", *bounds[:2], user_id == "u3")
        for user_id in ("u1", "u2", "u3")
    ]
    assignments += [("u1", "Direct", bounds[1], bounds[0], True)]
    rows = [
        (i, *(None if rng.random() < 0.01 else value for value in row))
        for i, row in enumerate(assignments)
    ]
    return rows + rng.choices(rows, k=20)

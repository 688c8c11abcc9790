"""Small, skewed tables of mostly edge-case rows, with one hot key covering a third of the rows.

All people, addresses, log lines and malformed strings are synthetic test data.
"""

from __future__ import annotations

import datetime
import json
import random
from decimal import Decimal

from tests.support.tables import degrees

NUM_RIDES = 900
MAX_INT = 2**31 - 1

FLAGS = [0, 0, 0, 1, 1, 2, -1, None]
SEXES = ["male", "female"] * 4 + ["MALE", " male ", "\tmale", "MISSING", "", None]
SERVICES = [None] * 5 + ["Car", "Noir", "Grand", "Elite", "noir", "Grand ", ""]
NAMES = [
    *(
        "Brian",
        "Bryan",
        "brian",
        " Brian ",
        "Ríán",
        "Br😀an",
        "ｂ",
        "𝐁",
        "Zoë",
        "NULL",
        "#7",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("long" * 3000, " ", "", None),
]
REVIEWS = [
    *(
        "Clean car, friendly driver.",
        "THE DRIVER WASN'T  FRIENDLY!",
        "dirty car -- worn-out seat",
    ),
    *(
        "café naïve it’s 4x4",
        "the a of",
        "!!! 123",
        "привет 😀 ok",
        '"quoted"\tand\\escaped\\',
    ),
    *(
        "line\nbreak\r\nand\rreturn",
        "  outer blanks  ",
        "slow trip " * 3000,
        "one",
        " ",
        "",
        None,
    ),
]
INVALID_TIMESTAMPS = [
    *("2017-02-30 10:00", "2017-03-01 24:00", "2017-03-01 10:60", "0000-00-00 00:00"),
    *("2017/03/01 10:00", "2017-03-01 10:00:30", "2017-3-1 9:05", "2017-03-01T10:00"),
    *(" 2017-03-01 10:00", "2017-03-01 10:00\n", "2017-03-01", "", None),
]
EDGE_CASE_TIMESTAMPS = [
    "2016-12-31 23:59",
    "2017-01-01 00:01",
    "2017-03-12 02:30",
    "2020-02-29 12:00",
]
RAINFALL = [
    *(
        "T",
        "t",
        " T",
        "M",
        "n/a",
        "0,12",
        "1e1",
        "0.125",
        "-0.125",
        " 1.5 ",
        "+2",
        ".5",
        "3.",
    ),
    *("99.994", "99.995", "100", "0", "", None),
]
CENSUS_BLOCKS = [
    "039010027001051",
    "039010027002999",
    "39010027001051",
    "0390100",
    "0390100270x1051",
    "",
]
REQUEST_BODIES = [
    *(
        '{"distance": 8200}',
        '{"distance":150.5}',
        '{"distance": -3}',
        '{"distance": 1.5e12}',
    ),
    *(
        '{"distance": null}',
        ' {"a": {"distance": 1}, "distance": 700} ',
        '{"dist\\u0061nce": 9}',
    ),
    *(
        '{"distance": 123456789012345678901234567890123456789012}',
        '{"distance": "8200"}',
    ),
    *(
        '{"distance": true}',
        '{"distance": [1]}',
        '{"Distance": 1}',
        '{"a": {"distance": 1}}',
        "{}",
    ),
    *(
        '{"distance": ',
        '{"distance": 5',
        '{"distance": 5} x',
        '{"distance": 5}{"distance": 6}',
    ),
    *('{"distance": 5},{"distance": 6}', '{"distance": 5}]}', '[{"distance": 5}]'),
    *('{"distance": 5, "_end": "x"}', '{"distance": 5},{"_end":true}]} junk'),
    *('{"distance": 5, "_seal": [{}]}', '{"distance": 5},{"_seal":""}]} junk'),
    *(
        '{"distance": 5}],"more":[1',
        '{}],"items":[{},{"distance": 5}',
        '{"distance":\n5}',
    ),
    *("{'distance': 5}", '{"distance": NaN}', "null", "5", "", None),
]
POSTS = [
    {"id": 880000000000000001, "entities": {"urls": []}, "user": {"follower_count": 3}},
    {
        "user": {"follower_count": 2**40},
        "entities": {"urls": [{"url": "é😀"}, {"url": "b"}]},
    },
    {
        "id": 3,
        "entities": {"urls": [{"position": 0}, {"url": "later"}]},
        "extra": [1, {"x": None}],
    },
    {"id": 4, "entities": {"urls": [None]}, "user": None},
    {"id": 5, "entities": {"urls": None}, "user": {"follower_count": None}},
    {"id": 6, "entities": None, "text": "long " * 5000},
    {"ID": 7, "Entities": {"urls": [{"url": "other case"}]}},
    {"id": 11, "_end": "x", "_seal": {"own": [1]}},
    {},
]
MALFORMED_POSTS = [
    *(
        '{"id": 8, "entities": {"urls": [{"url": "cut"}]}',
        '{"id": 9} trailing',
        '{"id": 9}]}',
    ),
    *('{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '[{"id": 1}]', "{'id': 1}"),
    *(
        '{"id": 1},{"_end":true}]} junk',
        '{"id": 1}],"more":[1',
        '{"id": 1, "text": "a\nb"}',
    ),
    *("null", "17", "", " "),
]
EDGE_CASE_LOG_LINES = [
    *(
        "",
        " ",
        '"GET /cut',
        '"POST /login HTTP/1.1" 200 "USER=1"',
        '"get /lower HTTP/1.1"',
    ),
    '"GET /first HTTP/1.1" 200 "GET /second" "GET /open',
    '"GET /a"GET /b"',
    '"GET /listen?artist=1&playcount=2 HTTP/1.1" 200 "USER=3',
    '"GET /listen?artist=1&playcount=2 HTTP/1.1" 200 "USER=3" "USER=4"',
    '"GET /listen?artist=1&playcount=2 HTTP/1.1" "USER=3" "agent"',
    '"GET /listen?artist=1&playcount=2 HTTP/1.1" "x?artist=8&playcount=9 HTTP" "USER=3"',
    '"GET /listen?artist=1&playcount=2 HTTP/1.1" "é😀?artist=8" "USER=3" USER=5',
    '"GET /listen?playcount=2&artist=1 HTTP/1.1" 200 "USER=3"',
    '"GET /listen?' + "artist=1&playcount=2 HTTP " * 400,
]


def make_log_line(user: object, artist: object, playcount: object) -> str:
    """Build an access log line for a listen request."""
    request = f"GET /listen?artist={artist}&playcount={playcount} HTTP/1.1"
    return f'192.0.2.1 - - [01/Jul/2016:07:54:15 +0000] "{request}" 200 9 "-" "App" "USER={user}"'


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    drivers = [_make_driver(rng, f"{i:012}") for i in range(40)]
    riders = [_make_rider(rng, f"73{i:010}") for i in range(70)]
    ride_ids = [
        "x1",
        "9" * 18,
        "9" * 19,
        "12 ",
        *(f"{i:010}" for i in range(NUM_RIDES - 4)),
    ]
    rides = [
        _make_ride(rng, ride_id, drivers[:-3], riders[:-3]) for ride_id in ride_ids
    ]
    return {
        "drivers": drivers,
        "riders": riders,
        "rides": rides,
        "ride_routes": _with_duplicates(
            rng, [_make_route_point(rng, rides[:30]) for _ in range(500)]
        ),
        "ride_reviews": _with_duplicates(
            rng,
            [
                {
                    "ride_id": _make_foreign_key(rng, rides),
                    "review": rng.choice(REVIEWS),
                }
                for _ in range(300)
            ],
        ),
        "weather": [_make_weather(rng, day) for day in range(60) if day % 7],
        "demographics": [
            {
                "block_group": "039010027001",
                "median_income": 41000,
                "median_age": Decimal("30.5"),
            },
            {"block_group": "039010027002"},
            {"block_group": "0390100", "median_income": 7},
        ],
        "data_scientists": [
            {
                "employee_id": i,
                "first_name": name,
                "office_id": rng.choice([1, 1, 2, 9, None]),
            }
            for i, name in enumerate(NAMES)
        ],
        "offices": [
            {"office_id": 1, "city": " Åby ", "postal_code": "00120"},
            {"office_id": 2, "city": ""},
            {"office_id": 3, "city": "Unstaffed"},
        ],
        "access_logs": [{"line": line} for line in _make_log_lines(rng)],
        "posts": _with_duplicates(rng, [{"line": line} for line in _make_post_lines()]),
        "score_requests": _with_duplicates(
            rng,
            [{"request_id": i, "body": body} for i, body in enumerate(REQUEST_BODIES)],
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _make_foreign_key(rng: random.Random, parent_rows: list[dict]) -> str | None:
    """Sample a foreign key: the first id a third of the time, sometimes null, unknown or empty."""
    candidates = [
        parent_rows[0]["id"],
        rng.choice(parent_rows)["id"],
        None,
        "unknown",
        "",
    ]
    return rng.choices(candidates, [33, 55, 7, 3, 2])[0]


def _place(rng: random.Random, prefix: str) -> dict:
    coords = {
        "lat": degrees(rng.gauss(43.4, 0.05)),
        "lon": degrees(rng.gauss(-101.3, 0.05)),
    }
    return {
        f"{prefix}_{axis}": value
        for axis, value in coords.items()
        if rng.random() > 0.05
    }


def _make_person(rng: random.Random, person_id: str) -> dict:
    birth_dates = [
        "0001-01-01",
        "1990-07-01",
        "1990-07-02",
        "2000-02-29",
        "9999-12-31",
        None,
    ]
    birth_date = rng.choice(birth_dates)
    return _place(rng, "home") | {
        "id": person_id,
        "birth_date": birth_date and datetime.date.fromisoformat(birth_date),
        "start_date": datetime.date(2016, 1, 1)
        + datetime.timedelta(rng.randrange(500)),
        "first_name": rng.choice(NAMES),
        "last_name": rng.choice(NAMES + [None] * 5),
        "sex": rng.choice(SEXES),
        "ethnicity": rng.choice(
            ["White", "white", "Asian", "OTHER/UNKNOWN", "", None, None]
        ),
        "student": rng.choice(FLAGS),
        "home_block": rng.choice([*CENSUS_BLOCKS, None]),
    }


def _make_rider(rng: random.Random, rider_id: str) -> dict:
    return _make_person(rng, rider_id) | _place(rng, "work")


def _make_driver(rng: random.Random, driver_id: str) -> dict:
    ride_and_star_counts = [
        (200, 201),
        (8, 37),
        (16, 74),
        (3, 10),
        (0, 5),
        (-8, 1),
        (None, 4),
        (4, None),
    ]
    num_rides, num_stars = rng.choice(ride_and_star_counts)
    return _make_person(rng, driver_id) | {
        "vehicle_make": rng.choice(["Norvik", "norvik", "Éclavie", "", None]),
        "vehicle_model": rng.choice(["Arlo", "Norvik", "zeta ", None]),
        "vehicle_year": rng.choice([2002, 2010, 2010, 2013, 2016, None]),
        "vehicle_color": rng.choice(
            ["white", "white", "White", "red ", "it's.`", "", None]
        ),
        **{
            f"vehicle_{service}": rng.choice(FLAGS)
            for service in ("grand", "noir", "elite")
        },
        "rides": num_rides,
        "stars": num_stars,
    }


def _make_ride(
    rng: random.Random, ride_id: str, drivers: list[dict], riders: list[dict]
) -> dict:
    ride_time = datetime.datetime(2017, 1, 1) + datetime.timedelta(
        minutes=rng.randrange(130_000)
    )
    timestamps = [
        f"{ride_time:%Y-%m-%d %H:%M}",
        rng.choice(EDGE_CASE_TIMESTAMPS),
        rng.choice(INVALID_TIMESTAMPS),
    ]
    distances = [
        5000,
        rng.randrange(30_000),
        rng.choice([0, -7, 201_168, MAX_INT]),
        None,
    ]
    return {
        "id": ride_id,
        "driver_id": _make_foreign_key(rng, drivers),
        "rider_id": _make_foreign_key(rng, riders),
        "date_time": rng.choices(timestamps, [6, 3, 1])[0],
        "utc_offset": rng.choice([-5, -6, None]),
        "service": rng.choice(SERVICES),
        **_place(rng, "origin"),
        **_place(rng, "dest"),
        "distance": rng.choices(distances, [33, 52, 5, 10])[0],
        "duration": rng.choice([rng.randrange(3000)] * 5 + [3, -9, 0, MAX_INT, None]),
        "cancelled": rng.choice([0] * 8 + FLAGS),
        "star_rating": rng.choice([1, 2, 3, 4, 4, 5, 5, 5, 5, 0, 7, None]),
    }


def _make_route_point(rng: random.Random, rides: list[dict]) -> dict:
    edge_case_step = rng.choice(["02", "+2", "-1", "2.0", "x", "2147483648", "", None])
    return {
        "ride_id": _make_foreign_key(rng, rides),
        "step_id": rng.choices(
            ["2", str(rng.randrange(30)), edge_case_step], [3, 6, 1]
        )[0],
        "lat": degrees(rng.choice([0, rng.gauss(43.4, 0.05)])),
        "lon": rng.choice([degrees(-101.3), None]),
        "distance": rng.choice([rng.randrange(900), MAX_INT, -9, -8, None]),
        "duration": rng.choice([rng.randrange(90), -9, None]),
    }


def _make_weather(rng: random.Random, day: int) -> dict:
    return {
        "station_id": "007",
        "obs_date": datetime.date(2017, 1, 1) + datetime.timedelta(day),
        "mean_temperaturef": rng.choice([-4, 55, None]),
        "max_sea_level_pressurein": Decimal("30.10"),
        "precipitationin": RAINFALL[day % len(RAINFALL)],
        "cloudcover": rng.choice([0, 3, 8, 8, None]),
        "events": rng.choice(["Rain", "Fog, Rain", "", None]),
    }


def _make_log_lines(rng: random.Random) -> list[str]:
    users = [1] * 6 + [*range(2, 10), -4, MAX_INT, "-"]
    artists = [100] * 6 + [*range(101, 110), "007", "", 2**31]
    playcounts = [
        1,
        2,
        3,
        8,
        0,
        -1,
        -101,
        -1111111111,
        -12,
        -(2**31),
        2**31,
        "NaN",
        "1.0",
        "",
    ]
    lines = [
        make_log_line(*map(rng.choice, (users, artists, playcounts)))
        for _ in range(500)
    ]
    return lines + lines[:1] * 200 + EDGE_CASE_LOG_LINES


def _make_post_lines() -> list[str]:
    json_lines = [
        json.dumps(post, ensure_ascii=ascii_only)
        for post in POSTS
        for ascii_only in (True, False)
    ]
    return [*json_lines, ' {"id": 10} ', '{"id":\n12}', *MALFORMED_POSTS]

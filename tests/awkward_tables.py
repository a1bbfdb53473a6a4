"""A small edge-case dataset: nulls, duplicates, ties, extreme values and hot keys (a third of rows).

All data is synthetic, including the malformed CSV lines and JSON bodies.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from footcast.functions.weather import WEATHER_FLAGS
from footcast.schemas import RAW_TABLES
from tests.support import monday

CITIES = ["Avon", "AVON", "Avon ", "Žel", "", "\U0001f3f0", "￦"]
CITY_FACTORS = {"Avon": 1.12, "Žel": 0.9, "": 1.0, "Unvisited": 1.0, "AVON": 0.0}
LANDMARKS = ["mill", "Mill", "gate", 'a,"b"', ""]
TEXTS = [
    "web",
    "Web",
    " web ",
    "",
    None,
    "口コミ",
    'x,"y"\\',
    "one\ntwo\r\nthree\r",
    "l" * 5000,
]
FIRST_DAY = date(2022, 12, 20)
DAYS = 755
INT_MAX = 2**31 - 1
DURATIONS = [299, 300, 3600, 18000, 90000, 0, -INT_MAX, None, INT_MAX]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2000, 1, 1),
    datetime(2023, 1, 1, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 1, 59),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
]


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, then repeat one row until it makes up a third of the table."""
    result = rows + rng.sample(rows, len(rows) // 10)
    result += [rng.choice(rows)] * (len(result) // 2)
    rng.shuffle(result)
    return result


def _random_date(rng):
    return FIRST_DAY + timedelta(days=rng.randrange(DAYS))


def _place(rng):
    if rng.random() < 1 / 3:
        return {"city": "Avon", "landmark_id": "mill"}
    return {
        "city": rng.choice([*CITIES, None]),
        "landmark_id": rng.choice([*LANDMARKS, None]),
    }


def _make_visit(rng, index):
    timestamp = datetime.combine(_random_date(rng), datetime.min.time()) + timedelta(
        hours=rng.randrange(24)
    )
    return {
        "visit_id": f"v{index}",
        "user_id": rng.choice(
            [2**63 - 1, rng.randrange(-5, 400), rng.choice([None, 7, index])]
        ),
        **_place(rng),
        "visit_timestamp": (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.06 else timestamp
        ),
        "party_size": rng.choice([1, 2, 3, 6, 7, 0, -1, None, INT_MAX]),
        "device": rng.choice(TEXTS[:5]),
        "referral_source": rng.choice(TEXTS) if rng.random() < 0.1 else "organic",
        "session_duration_sec": rng.choice(DURATIONS),
        "is_returning_user": rng.choice([True, False, None]),
        "user_segment": rng.choice(["budget", "luxury", None]),
    }


def _make_landmark(rng, city, landmark_id):
    return {
        "landmark_id": landmark_id,
        "landmark_name": rng.choice(TEXTS),
        "city": city,
        "category": rng.choice(["museum", "viewpoint", "rare", None]),
        "ticket_price": rng.choice([0.0, -0.0, 12.5, 30.0, 2000.0, None]),
        "indoor_outdoor": rng.choice(["indoor", "outdoor", "outdoor", "Outdoor", None]),
        "avg_visit_time_min": rng.choice([45, 90, 0, -5, None, INT_MAX]),
        "popularity_base_score": rng.choice([0.0, 0.5, 0.9, 0.9, None]),
    }


def _make_weather_measurements(rng):
    return {
        "temp_c": rng.choice([-3.5, 5.9, 6.0, 8.0, 17.25, 28.0, 31.0, 35.0, None]),
        "precipitation_mm": rng.choice([0.0, 3.0, 3.01, 20.0, None]),
    }


def _weather(rng, city, day):
    flags = {name: rng.choice([True, False, None]) for name in WEATHER_FLAGS}
    return {"city": city, "date": day, **_make_weather_measurements(rng), **flags}


def _make_event(rng):
    return {
        "city": rng.choice([*CITIES[:4], "Nowhere", None]),
        "date": rng.choice(
            [_random_date(rng), _random_date(rng), monday(rng.randrange(8)), None]
        ),
        "event_type": rng.choice(["sport", "Sport", "none", "", None]),
        "event_intensity": rng.choice([1, 2, 3, 0, -2, None]),
    }


def _random_received_at(rng):
    return datetime(2025, 1, 1) + timedelta(days=rng.randrange(20))


def _make_change_record(rng, index):
    op = rng.choice(["upsert", "upsert", "delete", "DELETE", "ping", None])
    row = _make_visit(rng, rng.choice([rng.randrange(60), rng.randrange(9000, 9020)]))
    payload = {"visit_id": row["visit_id"]} if op == "delete" else row
    return {
        "change_id": index - 50,
        "received_at": _random_received_at(rng),
        "op": op,
        **payload,
    }


def _make_weather_reading(rng, reading_id):
    day = date(2024, 12, 20) + timedelta(days=rng.randrange(40))
    delay = timedelta(days=rng.choice([1, 1, 7, 8, 20]), seconds=rng.choice([0, 86399]))
    return {
        "reading_id": reading_id,
        "received_at": datetime.combine(day, datetime.min.time()) + delay,
        "city": rng.choice([*CITIES, None]),
        "date": day if rng.random() < 0.95 else None,
        **_make_weather_measurements(rng),
    }


def _make_request(rng):
    week = str(monday(rng.randrange(-3, 110)))
    edge_case_dates = [
        None,
        "",
        "2023-02-30",
        f" {week}",
        f"{week}\n",
        "2023-1-2",
        str(_random_date(rng)),
    ]
    return {
        **_place(rng),
        "week_start_date": rng.choice(
            [week, "2024-06-03", rng.choice(edge_case_dates)]
        ),
    }


def _make_request_body(rng):
    request = _make_request(rng)
    body = json.dumps(
        request, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    wrong_type_body = json.dumps(request | {"city": 5})
    malformed_bodies = [
        None,
        "",
        "null",
        body[:-1],
        f"[{body}]",
        body + body,
        wrong_type_body,
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.3 else body


def _make_csv_line(rng, row):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(row.values())
    line = " ".join(buffer.getvalue().splitlines())
    corrupt_lines = [
        "",
        " ",
        f"{line},",
        line[:-9],
        f'"{line}',
        line.replace("1", "one"),
        line.lower(),
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.1 else line


def _make_csv_lines(rng, tables):
    lines = [("other", "other.csv", 1, "a,b"), ("other", "other.csv", 2, "1,2")]
    for name, schema in RAW_TABLES.items():
        header = ",".join(schema.names)
        data = [_make_csv_line(rng, row) for row in tables[name]]
        files = {
            "main.csv": [header, *data[10:], header],
            "old.csv": [header[:-1], *data[:5]],
            "blank.csv": [""],
        }
        for file_name, content in files.items():
            lines += [
                (name, file_name, line_number, line)
                for line_number, line in enumerate(content, 1)
            ]
        lines += [
            (name, "headless.csv", line_number, line)
            for line_number, line in enumerate(data[5:10], 2)
        ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines, -100)]


def build_tables(seed=7):
    """Build all input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    landmark_keys = [
        (city, name) for city in [*CITIES[:-1], "Unvisited"] for name in LANDMARKS[:-1]
    ]
    days = [
        FIRST_DAY + timedelta(days=offset)
        for offset in range(DAYS)
        if offset % 100 < 80
    ]
    tables = {
        "visits": _with_duplicates(rng, [_make_visit(rng, i) for i in range(4000)]),
        "landmark_meta": _with_duplicates(
            rng, [_make_landmark(rng, *key) for key in landmark_keys]
        ),
        "weather_daily": [
            _weather(rng, city, day) for city in CITIES[:4] for day in days
        ],
        "city_events": _with_duplicates(rng, [_make_event(rng) for _ in range(500)]),
    }
    conflicting_landmarks = [_make_landmark(rng, *key) for key in landmark_keys * 2]
    return {
        **tables,
        "holiday_dates": [(_random_date(rng), None) for _ in range(6)]
        + [(date(2023, 1, 1), "Twice")] * 2,
        "city_factors": list(CITY_FACTORS.items()),
        "raw_csv_lines": _make_csv_lines(
            rng, tables | {"landmark_meta": conflicting_landmarks}
        ),
        "visit_changes": _with_duplicates(
            rng, [_make_change_record(rng, i) for i in range(200)]
        ),
        "weather_feed": _with_duplicates(
            rng, [_make_weather_reading(rng, i) for i in range(400)]
        ),
        "score_requests": [
            {
                "request_id": i,
                "received_at": _random_received_at(rng),
                **_make_request(rng),
            }
            for i in range(600)
        ],
        "request_payloads": [
            (i, _random_received_at(rng), _make_request_body(rng)) for i in range(400)
        ],
    }

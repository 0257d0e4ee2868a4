"""A small synthetic dataset with many ties, missing values, duplicates and malformed values.

The data is skewed: one object has a third of the rows. Timestamps cluster around a month boundary
and around New York's daylight saving gap on 2025-03-09.
"""

import json
import random
from datetime import date, datetime, timedelta

from perigee.schemas import DATE, DOUBLE, INT, STORED_TABLES, TEXT, TIME
from tests.builders import (
    DAY,
    make_approach,
    make_delivery,
    make_entry,
    make_feed_body,
    make_feed_response,
    make_risk_response,
)

HOT_ID = 7

_DAYS = [
    date(2022, 12, 31),
    DAY,
    date(2025, 1, 18),
    date(2025, 2, 28),
    date(2025, 3, 9),
]
_EMPTIED_DAY = date(2025, 3, 10)
_FAILED_DAY = date(2025, 3, 12)
_TIMESTAMPS = [datetime(2025, 2, 28, 23), datetime(2025, 3, 9, 1, 30)]
_NAMES = [
    "(2009 HA)",
    "O'Rock (1)",
    ' say "hi", \\ok\r\n',
    "",
    "Žužu 🪨",
    "ｚ",
    "(" + "x" * 50 + ")",
]
_INVALID_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1,5",
    "3 km",
    "1d",
    "0x1p3",
    "1e999",
    "\t1.0",
    "1.0 2.0",
]
_EDGE_CASE_NUMBERS = [None, " 1.5 ", "+.5", "5.", "-0.0", "0", "1E2", "007"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "2025-Feb-30 07:05",
    "2025-mAR-9 2:5",
    "2025-03-09 02:05",
    "2025-Mar-09",
]
_SIZES = [
    None,
    0.0,
    -0.0,
    0.004,
    1.005,
    -1.005,
    12.0,
    9999.995,
    38713.945,
    999999.5,
    1234565.0,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "feed_raw": _random_feed_responses(rng),
        "feed_entries": _random_deliveries(rng),
        "risk_raw": [_random_risk_response(rng, fetch_id) for fetch_id in range(400)],
        **_random_stored_tables(rng),
    }


def _random_object_id(rng: random.Random) -> int:
    return HOT_ID if rng.random() < 1 / 3 else rng.choice([-3, 2**40, *range(40)])


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_TIMESTAMPS) + timedelta(minutes=5 * rng.randrange(30))


def _random_overrides(rng: random.Random, **choices: list) -> dict:
    return {
        name: rng.choice(candidates)
        for name, candidates in choices.items()
        if rng.random() < 0.08
    }


def _random_approach(rng: random.Random) -> dict | None:
    if rng.random() < 0.02:
        return None
    overrides = _random_overrides(
        rng,
        close_approach_date=[None, "2025-3-9", "2025-03-01"],
        close_approach_date_full=_EDGE_CASE_TIMES,
        epoch_date_close_approach=[
            None,
            "soon",
            "-9223372036854775808",
            "1741485659999",
        ],
        relative_velocity=[None, {"miles_per_hour": rng.choice(_INVALID_NUMBERS)}],
        miss_distance=[
            None,
            {"kilometers": rng.choice(_EDGE_CASE_NUMBERS), "lunar": "10"},
        ],
        orbiting_body=[None, "", "Earth ", "Moon", "🌍" * 30, "y" * 31],
    )
    km = 384400.0 * rng.choice([1, 10, 50, rng.randrange(1, 200) / 2])
    return make_approach(
        _random_timestamp(rng), km, float(rng.randrange(1, 90)), **overrides
    )


def _random_entry(rng: random.Random) -> dict:
    overrides = _random_overrides(
        rng,
        id=[None, "", "a1", " +007 ", "7.0", "9" * 19, "٧"],
        neo_reference_id=[None, "none", *map(str, range(30, 45))],
        name=[None, "x" * 51, *_NAMES],
        nasa_jpl_url=[None, "", "🪨" * 60],
        links=[None, {"self": None}, {"self": "short"}],
        absolute_magnitude_h=_INVALID_NUMBERS + _EDGE_CASE_NUMBERS,
        estimated_diameter=[None, {"kilometers": None}],
        close_approach_data=[None, []],
    )
    return make_entry(
        _random_object_id(rng),
        *[_random_approach(rng) for _ in range(rng.choice([1, 1, 1, 3]))],
        size_km=rng.choice([0.025, 0.14, 1.0, rng.randrange(1, 99) / 50]),
        is_potentially_hazardous_asteroid=rng.choice([None, True, *[False] * 6]),
        is_sentry_object=rng.choice([None, False, *[True] * 6]),
        **overrides,
    )


def _random_deliveries(rng: random.Random) -> list[dict]:
    rows = [
        make_delivery(n, _random_entry(rng), _random_timestamp(rng), rng.choice(_DAYS))
        for n in range(500)
    ]
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def _maybe_corrupt_response(rng: random.Random, body: str) -> dict:
    """Return response fields, occasionally with a corrupt or reformatted body or a bad status."""
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "<html>",
        body[:-1],
        f"{body} x",
        f"[{body}]",
    ]
    invalid_bodies += [body + body, f"{body},{body}", f"{body}]}}"]
    variants = [
        body.replace('"', "'"),
        f"\n {json.dumps(json.loads(body), indent=1)}\n",
    ]
    body = rng.choice(
        [rng.choice(invalid_bodies), rng.choice(variants), body, body, body]
    )
    return {"body": body, "fetched_at": _random_timestamp(rng)} | _random_overrides(
        rng, status=[None, 429, 504]
    )


def _random_feed_responses(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in range(120):
        day = rng.choice([DAY, rng.choice(_DAYS)])
        extra_fields = {
            "orbit": [{"a.b": [1, {"deep": True}], "none": None}, []],
            "": ["x"],
        }
        entries = [
            _random_entry(rng) | _random_overrides(rng, **extra_fields)
            for _ in range(rng.randrange(6))
        ]
        body = make_feed_body(
            [*entries, *entries[:1]], rng.choice([day] * 9 + [_FAILED_DAY])
        )
        page_id = rng.choice([0, 0, rng.randrange(12)])
        rows.append(
            make_feed_response(
                fetch_id, day=day, page_id=page_id, **_maybe_corrupt_response(rng, body)
            )
        )
    rows.append(make_feed_response(200, None, make_entry(1), page_id=99))
    rows.append(
        make_feed_response(201, day=_EMPTIED_DAY, body='{"near_earth_objects": {}}')
    )
    rows.append(
        make_feed_response(202, day=_FAILED_DAY, body='{"near_earth_objects": []}')
    )
    return rows


def _random_risk_response(rng: random.Random, fetch_id: int) -> dict:
    summary = {
        "method": "MC",
        "ip": rng.choice([0, "0.0", "1e-3", 0.001]),
        "energy": "57.285",
    }
    summary |= _random_overrides(
        rng,
        id=[1],
        method=[None, "", "far too long"],
        pdate=["2025-03-09 02:30:00", "2025-03-09", "2025-02-30 00:00:00"],
        first_obs=["2019-07-4.51200", "2019-7-04", ".5", "2019"],
        energy=[None, -1, 1e6, "12 days"],
        n_imp=[4, " 4 ", "4.5", 2**31],
        Energy=["other"],
    )
    payload = rng.choice(
        [{"summary": summary}] * 12
        + [
            {"summary": {}, "removed": 1},
            {"removed": "today"},
            {"summary": [], "removed": False},
        ]
        + [{"summary": None, "removed": None}]
    )
    return make_risk_response(
        fetch_id,
        _random_object_id(rng),
        **_maybe_corrupt_response(rng, json.dumps(payload)),
    )


def _random_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [name.replace("(", "").replace(")", "") for name in _NAMES]

    def random_value(field):
        choices = {
            DOUBLE: _SIZES,
            INT: [None, 0, 3],
            TEXT: (
                [None, *names]
                if field.name == "name"
                else [None, "", "Earth", "EARTH "]
            ),
            DATE: [None, DAY],
            TIME: [
                None,
                _random_timestamp(rng) - timedelta(microseconds=1),
                *[_random_timestamp(rng)] * 6,
            ],
        }
        return rng.choice(choices.get(field.dataType, [None, True, False]))

    tables = {name: [] for name in STORED_TABLES}
    for _ in range(150):
        day = rng.choice([*_DAYS[:4], _EMPTIED_DAY, _FAILED_DAY])
        key = {"id": _random_object_id(rng), "feed_date": day} | _random_overrides(
            rng, id=[None]
        )
        for name, schema in STORED_TABLES.items():
            row = {field.name: random_value(field) for field in schema} | key
            tables[name] += [row] * (
                1 if day == DAY else rng.choice([0, 1, 1, 1, 1, 2])
            )
    return tables

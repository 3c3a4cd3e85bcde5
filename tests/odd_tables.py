"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed JSON. Keys are skewed: one order, customer, city and
topic partition each hold about a third of the rows. Values have low cardinality so that ties are common.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

HOT_ORDER = 7
HOT_CUSTOMER = 7001
HOT_CITY = "Riverton"

CITIES = [
    *(
        "riverton",
        " Riverton ",
        "Rivertan",
        "Rivetan",
        "Riv",
        "Rix",
        "Łódź Bay",
        "Łódź\N{NO-BREAK SPACE} Bay",
    ),
    *(
        "Сосновка",
        "Cafe\N{COMBINING ACUTE ACCENT}ville",
        "Caféville",
        "\U0001f3d9 Town",
        "ﬁ Town",
        "\\N",
        "null",
    ),
    'a note, with "quotes",\\ a\ttab\r\nand\nbreaks\r' + "x" * 300,
    " ",
]
AMOUNTS = [
    0.004,
    0.005,
    0.125,
    0.545,
    1.015,
    10.0,
    10.01,
    49.99,
    49.99,
    120.5,
    7.123456,
    999_999_999.999999,
]
BAD_AMOUNTS = [None, math.nan, 0.0, -0.0, -0.001, -50.0]
STATUSES = ["completed"] * 12 + [
    "cancelled",
    "cancelled",
    "pending",
    "pending",
    "Completed",
    "completed ",
    "",
    None,
]
DAYS = [
    date(2025, 12, 30) + timedelta(days=days)
    for days in (0, 1, 2, 3, 32, 33, 34, 91, 92, 93, 125)
]
ORDER_IDS = [*range(1, 60), *range(70, 100, 3), -5, 2**31, 2**53 + 1, 2**53 + 2]
BAD_DATE_STRINGS = [
    "2026-02-30",
    "2026-6-01",
    " 2026-06-01",
    "2026-06-01\n",
    "2026-06-01T00:00",
    "0000-00-00",
    "",
]

BAD_RECORDS = [
    *(
        "null",
        "7",
        "[]",
        '[{"order_id": 1}]',
        '"{\\"order_id\\": 1}"',
        "{}",
        '{"order_id": null}',
    ),
    *(
        '{"order_id": "1"}',
        '{"order_id": 1.0}',
        '{"order_id": 1e3}',
        '{"order_id": 9223372036854775808}',
    ),
    *(
        '{"order_id": true}',
        '{"Order_ID": 1}',
        '{"order_id": 1, "amount": "5"}',
        '{"order_id": 1, "amount": [5]}',
    ),
    *(
        '{"order_id": 1, "city": 5}',
        '{"order_id": 1, "status": {"a": 1}}',
        '{"order_id": 1, "city": false}',
    ),
    *(
        '{"order_id": 1, "order_date": 20260601}',
        '{"order_id": 1, "order_date": ["2026-06-01"]}',
    ),
    *[json.dumps({"order_id": 1, "order_date": text}) for text in BAD_DATE_STRINGS],
]
MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "heartbeat",
        '{"order_id": 1',
        "{'order_id': 1}",
        '{"order_id": 1} x',
        "[1] 2",
        "[1]]",
    ),
    *(
        '{"order_id": 1},{"order_id": 2}',
        '{"order_id": 1}]',
        '{"order_id": 1},0]',
        '{"order_id": 01}',
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    factories = (
        order_feed,
        load_runs,
        silver_history,
        shop_exports,
        shop_api_pages,
        order_messages,
    )
    tables = {
        factory.__name__: factory(random.Random(f"{seed} {factory.__name__}"))
        for factory in factories
    }
    for rows in tables.values():
        random.Random(seed).shuffle(rows)
    return tables


def order_feed(rng):
    """Generate runs 1 to 14, interleaved in arrival order. Run 9 is mostly invalid; run 5 is absent from load_runs."""
    rows = []
    for ingest_seq in sorted(rng.sample(range(-1000, 2**62), 900)):
        run_id = _sample_with_skew(rng, 3, range(1, 15))
        values = (
            _sample_with_skew(rng, HOT_ORDER, [*ORDER_IDS, None, None]),
            _sample_with_skew(rng, HOT_CUSTOMER, [*range(100, 130), None]),
            rng.choice([*DAYS, *DAYS, None, date(1970, 1, 1), date(2099, 12, 31)]),
            _sample_with_skew(rng, HOT_CITY, [*CITIES, None, ""]),
            rng.choice(
                BAD_AMOUNTS if rng.random() < (0.7 if run_id == 9 else 0.1) else AMOUNTS
            ),
            rng.choice(STATUSES),
        )
        if rows and rng.random() < 0.2:
            values = rng.choice(rows[-3:])[2:]
        rows.append((ingest_seq, run_id, *values))
    return rows


def load_runs(rng):
    """Generate runs with tied and out-of-order timestamps at month boundaries. Runs 0 and 15 have no feed rows."""
    timestamps = [
        datetime(2026, month, 1, tzinfo=UTC) + timedelta(seconds=s)
        for month in (1, 2, 4)
        for s in (-1, 0)
    ]
    sources = ["crm", "crm", "crm", "crm", None, "python_generator"]
    return [
        (run_id, rng.choice(timestamps), rng.choice(sources))
        for run_id in range(16)
        if run_id != 5
    ]


def silver_history(rng):
    """Generate silver history whose order ids, months and load times overlap with the order feed."""
    rows = []
    for row_seq in rng.sample(range(10**12), 500):
        day = rng.choice(DAYS)
        amount = rng.choice(AMOUNTS)
        customer_id = rng.randrange(100, 160)
        city = rng.choice(CITIES)
        if rng.random() < 1 / 3:
            customer_id = HOT_CUSTOMER
            city = HOT_CITY
            amount = 49.99
        order_id = _sample_with_skew(
            rng, HOT_ORDER, [*ORDER_IDS[20:], *range(200, 400)]
        )
        loaded_at = datetime(2026, rng.choice([1, 2]), 1, tzinfo=UTC)
        amount_with_tax = round(amount * 1.2, 2)
        rows.append(
            (
                row_seq,
                order_id,
                customer_id,
                day,
                city,
                amount,
                "completed",
                amount_with_tax,
                f"{day:%Y-%m}",
                loaded_at,
            )
        )
    return rows


def shop_exports(rng):
    """Generate four daily exports with a one-day gap. Orders are updated, deleted and reinserted between exports."""
    rows, values_by_order = [], {}
    for ingest_seq in rng.sample(range(10**9), 500):
        export_date = date(2026, 7, rng.choice([1, 2, 4, 5]))
        order_id = _sample_with_skew(
            rng, HOT_ORDER, [*ORDER_IDS, None, 2**31 - 1, -(2**31), -(2**31) - 1]
        )
        order_dates = ["2026-06-30", "2026-07-01"] * 8 + ["2026-05-31"] * 8 * (
            export_date.day == 1
        )
        values = (
            _sample_with_skew(rng, HOT_CITY, [*CITIES, None, ""]),
            rng.choice([*AMOUNTS, *AMOUNTS, *BAD_AMOUNTS]),
            rng.choice(STATUSES),
            rng.choice([*order_dates, None, *BAD_DATE_STRINGS]),
        )
        reuse_values = rng.random() < 0.6 and values[-1] != "2026-05-31"
        rows.append(
            (
                ingest_seq,
                export_date,
                order_id,
                *(
                    values_by_order.setdefault(order_id, values)
                    if reuse_values
                    else values
                ),
            )
        )
    return rows


def shop_api_pages(rng):
    bodies = [
        *MALFORMED_JSON,
        "[]",
        " [ ] ",
        "null",
        '{"error": "busy"}',
        '"[]"',
        f"[{', '.join(BAD_RECORDS)}]",
    ]
    bodies += [
        "["
        + ",\n".join(_generate_json_order(rng) for _ in range(rng.randrange(1, 30)))
        + "]"
        for _ in range(12)
    ]
    rng.shuffle(bodies)
    pages = [
        (10**10 + 7 * i, datetime(2026, 7, 3, tzinfo=UTC), body)
        for i, body in enumerate(bodies)
    ]
    return pages + pages[::4]


def order_messages(rng):
    """Generate messages timed within a microsecond of a half hour to test session, window and deadline boundaries."""
    payloads = [
        *MALFORMED_JSON,
        *BAD_RECORDS,
        *(_generate_json_order(rng) for _ in range(450)),
    ]
    payloads += rng.choices(payloads, k=80)
    rng.shuffle(payloads)
    offsets, rows = {0: 5, 1: 2**40, 2: 0, 9: 100}, []
    for payload in payloads:
        partition_id = rng.choices([0, 1, 2, 9], [50, 30, 20, 1])[0]
        offsets[partition_id] += rng.choice([1, 1, 1, 2, 10**6])
        delay = timedelta(
            minutes=30 * rng.randrange(170), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        rows.append(
            (
                partition_id,
                offsets[partition_id],
                datetime(2026, 6, 30, tzinfo=UTC) + delay,
                payload,
            )
        )
    return rows


def _generate_json_order(rng):
    """Generate a correctly typed JSON order with missing, null, extra and shuffled fields."""
    fields = [
        ("city", _sample_with_skew(rng, HOT_CITY, [*CITIES, None, ""])),
        ("amount", rng.choice([*AMOUNTS, 10, 1e-05, 0, -0.001, None])),
        ("status", rng.choice([*STATUSES, *["pending"] * 6])),
        (
            "order_date",
            rng.choice(["2026-06-30"] * 6 + ["2026-07-01"] * 3 + ["2024-02-29", None]),
        ),
        ("delivery", {"city": 5, "order_id": "x"}),
    ]
    fields = [field for field in fields if rng.random() < 0.95]
    fields.append(
        ("order_id", _sample_with_skew(rng, HOT_ORDER, [*ORDER_IDS, 2**63 - 1]))
    )
    rng.shuffle(fields)
    return json.dumps(
        dict(fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )


def _sample_with_skew(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

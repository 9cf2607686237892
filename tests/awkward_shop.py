"""A small shop dataset that concentrates rows on every query's boundary conditions.

All data, including the malformed fields and files, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartwheel.schema import EVENTS, ORDERS, PAGES, FUNNEL_STEPS, Dataset

TIME = pa.timestamp("us")
ID = pa.int64()
TEXT = pa.string()
DATE = pa.date32()

# New Year on both sides of a Monday, a leap day, both DST transitions in the test time zone, and
# a week that spans two months.
BASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 2, 29),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 7, 31, 12),
    datetime(2024, 10, 27, 2),
]
BOUNDARY_INTERVALS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 1, 1, 60, 60, 900, 1800, 1800, 86400, 604800)
]
TIME_JITTERS = [timedelta(microseconds=m) for m in (0, 0, 0, 0, 1, -1)]
USER_IDS = [1] * 16 + [*range(2, 34), 0, -1, 10001, 2**62]
EVENT_NAMES = [
    *FUNNEL_STEPS * 5,
    *["view"] * 10,
    "View",
    " click",
    "add ",
    "scroll",
    "",
    "NA",
]
INVALID_PAGES = ["", " ", "Cart", " pdp ", "pdp>cart"]
INVALID_PAGES += ['a,"b"', "c\\", "d\r\ne", "\n", "ｃart", "🍐", "null"]
PRODUCT_IDS = [None, None, 1, 1, 1, 2, 2, 3, 4, 5, 0, 501]
AMOUNTS = [
    "10.00",
    "10.00",
    "10.00",
    "9.99",
    "25.50",
    "0.00",
    "-49.90",
    "1000.00",
    "123456789.01",
]
ID_FORMATS = ["{}"] * 6 + ["{}.0", " {} ", "{}e0", "{}0E-1", "{}."]
BAD_NUMBERS = [None, "", "NaN", "#N/A N/A", " "]
BAD_NUMBERS += ["abc", "12.5", "17d", "１２", "1e19", "7\n", ".", "1,5"]
BAD_TIMES = [
    None,
    "None",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "0000-01-01 00:00:00",
    "2024-03-01 10",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00.1234567",
    "2024-03-31T02:30:00.5",
    " 2024-3-1 7:5 ",
    "2024-03-01",
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, with_rows: bool = True
) -> str:
    """Write every table that the queries read and return the directory path."""
    rng = random.Random(seed)
    events, orders = _generate_history(rng, first_order=2**53)
    exported_events, exported_orders = _generate_history(rng, first_order=100)
    loadable_events = [
        e for e in exported_events if {e[2], e[3]}.isdisjoint(("", "NA", "null"))
    ]
    resent_orders = [
        (*o[:4], Decimal(rng.choice(AMOUNTS))) for o in rng.choices(orders, k=60)
    ]
    raw_events = _to_raw_records(
        rng, events[:200] + exported_events[:300], EVENTS, faults=0.06
    )
    raw_orders = _to_raw_records(
        rng, resent_orders + exported_orders[:60] + orders[:30], ORDERS, faults=0.06
    )
    event_type_map = {"add": "signup", "": None}
    generic_events = [
        (
            e[0] if n % 9 else None,
            e[1] if n % 7 else None,
            event_type_map.get(e[2], e[2]),
        )
        for n, e in enumerate(events)
    ]
    tables = {
        "shop_events": (
            events,
            [*EVENTS.fields, "delivered_on"],
            [TIME, ID, TEXT, TEXT, ID, ID, DATE],
        ),
        "shop_orders": (
            orders,
            [*ORDERS.fields, "delivered_on"],
            [TIME, ID, ID, ID, pa.decimal128(18, 2), DATE],
        ),
        "event_export": _build_raw_table(
            _to_raw_records(rng, loadable_events, EVENTS), EVENTS
        ),
        "order_export": _build_raw_table(
            _to_raw_records(rng, exported_orders, ORDERS), ORDERS
        ),
        "event_intake": _build_raw_table(raw_events, EVENTS),
        "order_intake": _build_raw_table(raw_orders, ORDERS),
        "inbox_lines": (
            _build_inbox_lines(),
            ["file_name", "line_no", "line_text"],
            [TEXT, ID, TEXT],
        ),
        "events": (generic_events, ["ts", "user_id", "event_type"], [TIME, ID, TEXT]),
    }
    for name, (records, columns, types) in tables.items():
        shuffled = rng.sample(records, len(records) if with_rows else 0)
        table = pa.Table.from_pylist(
            [dict(zip(columns, record)) for record in shuffled],
            pa.schema(zip(columns, types)),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_history(
    rng: random.Random, first_order: int
) -> tuple[list[tuple], list[tuple]]:
    def sample_delivery_date(timestamp: datetime):
        return timestamp.date() + timedelta(
            rng.choice([0, 0, 0, 0, 1, 3, 4, 45, -2, -200])
        )

    events, orders = [], []
    for _ in range(120):
        user_id = rng.choice(USER_IDS)
        event_time = rng.choice(BASE_TIMESTAMPS)
        for _ in range(rng.randint(1, 16)):
            event_time += rng.choice(BOUNDARY_INTERVALS) + rng.choice(TIME_JITTERS)
            name = rng.choice(EVENT_NAMES)
            product_id = rng.choice(PRODUCT_IDS)
            order_id = None
            if name == "purchase" or rng.random() < 0.05:
                order_time = event_time + rng.choice(BOUNDARY_INTERVALS) * rng.choice(
                    [1, -1]
                )
                buyer_id = user_id if rng.random() < 0.85 else rng.randrange(45)
                new_id = first_order + len(orders)
                amount = Decimal(rng.choice(AMOUNTS))
                orders.append(
                    (
                        order_time,
                        buyer_id,
                        product_id or 6,
                        new_id,
                        amount,
                        sample_delivery_date(order_time),
                    )
                )
                order_id = rng.choice(
                    [new_id] * 7 + [None, -new_id, rng.choice(orders)[3]]
                )
            page = rng.choice([*PAGES * 5, *INVALID_PAGES])
            for _ in range(rng.choice([1] * 30 + [2, 2, 3, 15, 29])):
                events.append(
                    (
                        event_time,
                        user_id,
                        name,
                        page,
                        product_id,
                        order_id,
                        sample_delivery_date(event_time),
                    )
                )
    return events, orders


def _to_raw_records(
    rng: random.Random, records, dataset: Dataset, faults: float = 0.0
) -> list[tuple]:
    def format_value(value):
        inject_fault = rng.random() < faults
        if isinstance(value, datetime):
            return (
                rng.choice(BAD_TIMES) if inject_fault else f"{value:%Y-%m-%d %H:%M:%S}"
            )
        if inject_fault or value is None:
            return rng.choice(BAD_NUMBERS)
        if isinstance(value, Decimal):
            return f"{value}{rng.choice(['', '', '5', '49'])}"
        return rng.choice(ID_FORMATS).format(value) if isinstance(value, int) else value

    num_fields = len(dataset.fields)
    return [
        (3 * index, *map(format_value, record[:num_fields]))
        for index, record in enumerate(records)
    ]


def _build_raw_table(records, dataset: Dataset) -> tuple:
    return records, ["line_no", *dataset.fields], [ID, *[TEXT] * len(dataset.fields)]


def _build_inbox_lines() -> list[tuple]:
    event_header = ",".join(EVENTS.fields)
    order_header = ",".join(ORDERS.fields)
    data = [
        "a,b,c,d,e,f",
        "a,b,c,d,e",
        "",
        "  ",
        "\t",
        ",,,,,,",
        '"x,1","say ""hi""",NA,"NA",\\',
    ]
    misspelt_header = event_header.replace("user_id", "User_ID").replace(
        ",page", ", page"
    )
    files = {
        "events_plain.csv": [
            event_header,
            *data,
            event_header,
            '"datetime"' + event_header[8:],
            "\ufeff" + event_header,
        ],
        "events_late header+%.csv": ["", " ", "\ufeff" + event_header, *data],
        "events_repeats.csv": [f",page,{event_header},revenue,", *data],
        "events_misspelt.csv": [misspelt_header, *data],
        "events_blank.csv": ["", "   "],
        "orders_reordered.csv": [
            '\ufeff"revenue","order_id",product_id,user_id,"datetime"',
            *data,
        ],
        "orders_semicolons.csv": [order_header.replace(",", ";"), "1;2;3;4;5"],
        "orders_header_only.csv": [order_header],
        "orders.csv": [order_header, *data],
    }
    return [
        (name, 2 * n - 3, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]

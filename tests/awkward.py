"""A small retail dataset covering the edge cases that each table's constraints allow.

All people, addresses and malformed export lines are synthetic. Values are sampled from small pools to produce
frequent ties, duplicates and collisions. Keys are skewed: one customer and one product account for a third of
the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LARGE_ID = 9_000_000_000_000

FIRST_NAMES = [
    "Ana",
    "ana",
    " ANA",
    "Anna",
    "Ann",
    "Zoé",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "𠮷な",
    "ﾐな",
    "Kai",
    "",
]
LAST_NAMES = ["Berg", f"Berg{NO_BREAK_SPACE}", "van  Dijk", "van Dijk", ""]
ADDRESSES = [
    "1 Elm St",
    "1  ELM st ",
    '"2 Oak Rd',
    "3 Fir Ln",
    "4 Bay Av",
    "",
    IDEOGRAPHIC_SPACE,
]
CITIES = ["Lyon", "LYON ", "Delft", ""]
PRODUCT_NAMES = ["Tea", "tea", "Jam", "Rice", "Éclair", "𠮷 Bun", "ﾐ Bun", ""]
CUSTOMER_IDS = [-3, 0, *range(1, 90), LARGE_ID]
PRODUCT_IDS = [-1, *range(1, 20), LARGE_ID]

# Daylight saving time starts in New York on this date, skipping an hour.
FEED_START = datetime(2025, 3, 9)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = Random(seed)
    prices = ["0.00", "0.50", "1.15", "2.50", "2.50", "10.25", "-3.50"]
    return {
        "dim_region": [(1, "West"), (2, "South"), (3, "West"), (4, ""), (5, "Unused")],
        "dim_country": [
            (1, "France", 1),
            (2, "Peru", 2),
            (3, "France", 2),
            (4, "", 3),
            (5, "Mali", 4),
            (6, "Lost", 9),
        ],
        "dim_category": [
            (1, "Drinks", "Hot"),
            (2, "Grains", ""),
            (3, "Drinks", "Cold"),
            (4, "", "?"),
            (5, "Idle", ""),
        ],
        "dim_customer": [
            (key, *_random_person(rng), rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]))
            for key in CUSTOMER_IDS
        ],
        "dim_product": [
            *(
                (
                    key,
                    rng.choice(PRODUCT_NAMES),
                    Decimal(rng.choice(prices)),
                    rng.choice([1, 2, 3, 4, 8]),
                )
                for key in PRODUCT_IDS
            ),
            (50, "Unsold", Decimal("9999999999999999.99"), 1),
        ],
        "order_detail": _random_order_lines(rng),
        "order_feed": _inject_duplicates(
            rng,
            [_random_feed_message(rng, key) for key in rng.sample(range(5000), 500)],
        ),
        "customer_feed": _inject_duplicates(
            rng,
            [_random_customer_change(rng, key) for key in rng.sample(range(5000), 250)],
        ),
        "dim_store": [
            (1, "Hall", "", 1, 100),
            (2, "Hall", None, None, 0),
            (3, None, "", 9, None),
            (4, "", "", 1, 5),
        ],
        "door_counts": _inject_duplicates(
            rng,
            [
                (
                    key,
                    *_inject_nulls(
                        rng,
                        rng.choice([1, 2, 9]),
                        _random_timestamp(rng),
                        rng.choice([-1, 0, 1, 7]),
                    ),
                )
                for key in range(150)
            ],
        ),
        "customer_profile": [
            (
                key,
                rng.choice([None, 1919, 1920, 1985, 2020, 2021, -5]),
                rng.choice([None, 0, 1, 4]),
                rng.choice([None, "", "low", f"{IDEOGRAPHIC_SPACE}TOP\t", "rich"]),
            )
            for key in [*CUSTOMER_IDS[::2], 777]
        ],
        "export_lines": _random_export_lines(rng),
    }


def _random_person(rng: Random) -> list[str]:
    return [rng.choice(pool) for pool in (FIRST_NAMES, LAST_NAMES, ADDRESSES, CITIES)]


def _random_customer_id(rng: Random) -> int:
    return 2 if rng.random() < 1 / 3 else rng.choice([*CUSTOMER_IDS, 777])


def _random_product_id(rng: Random) -> int:
    return 3 if rng.random() < 1 / 3 else rng.choice([*PRODUCT_IDS, 888])


def _random_quantity(rng: Random) -> int:
    return rng.choice([1, 1, 1, 2, 2, 3, 0, -1, -4, 50])


def _random_timestamp(rng: Random) -> datetime:
    day = FEED_START + timedelta(days=rng.choice([0, 0, 0, 1, 23, 24]))
    return day + timedelta(
        minutes=30 * rng.randrange(10), microseconds=rng.choice([0, 0, 1])
    )


def _inject_nulls(rng: Random, *values: object) -> list[object]:
    return [None if rng.random() < 0.04 else value for value in values]


def _inject_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_order_lines(rng: Random) -> list[tuple]:
    lines = [
        (500, 1, date(2022, 5, 5), 1),
        (501, 1, date(2022, 5, 5), 1),
        (501, 1, date(2022, 5, 5), 1),
    ]
    for _ in range(450):
        customer_id, order_date = _random_customer_id(rng), date(
            2021, 12, 20
        ) + timedelta(days=rng.randrange(1080))
        lines += [
            (customer_id, _random_product_id(rng), order_date, _random_quantity(rng))
            for _ in range(rng.choice([1, 1, 2, 3, 9]))
        ]
    lines += [
        (1, 999, date(2025, 1, 1), 2_000_000_000),
        (1, 999, date(2025, 1, 1), 2_000_000_000),
    ]
    return [
        (3 * key - 10, *line) for key, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _random_feed_message(rng: Random, feed_id: int) -> tuple:
    kind = rng.choice(["new"] * 6 + ["fix", "fix", "void", "NEW", ""])
    sold_at = _random_timestamp(rng) - timedelta(
        days=rng.choice([0, 200]) if kind == "fix" else 0
    )
    delay = timedelta(
        hours=rng.choice([0, 0, 1, 24, 24, 100, -5, -900]),
        microseconds=rng.choice([0, 0, 1]),
    )
    order_id = 5 if rng.random() < 0.2 else rng.randrange(600)
    line = (
        kind,
        order_id,
        _random_customer_id(rng),
        _random_product_id(rng),
        rng.choice([1, 1, 2, 9]),
        sold_at,
        _random_quantity(rng),
    )
    return (feed_id, *_inject_nulls(rng, *line), sold_at + delay)


def _random_customer_change(rng: Random, change_id: int) -> tuple:
    first_name, last_name, *_ = _random_person(rng)
    location = rng.choice(ADDRESSES[:2]), "Lyon", rng.choice([1, 1, 1, 2, 7])
    return (
        change_id,
        *_inject_nulls(
            rng,
            _random_customer_id(rng),
            first_name,
            last_name,
            *location,
            _random_timestamp(rng),
        ),
    )


def _random_export_lines(rng: Random) -> list[tuple]:
    def oversample_valid(valid: list[str], invalid: list[str]) -> list[str]:
        return valid * (4 * len(invalid) // len(valid)) + invalid

    pools = [
        [*PRODUCT_NAMES, "New Tea", "New Jam"],
        ["Drinks", "Grains", "Spreads", ""],
        ["Hot", 'Say "dry"', "a\\b", ""],
        oversample_valid(
            ["2.5", "2.50", "+3", "-1.005", "1.004999", "0.995", "007", "-0.001"],
            ["", "1.", ".5", "1e3", "4,50", "１２", "1234567890123", "NaN"],
        ),
        oversample_valid(
            ["1", "+2", "-3", "0", "007"], ["", "2.5", "1234567890", "two", "٣"]
        ),
        oversample_valid(
            ["20250101", "20240229", "20250309", "15821010", "00010101", "99991231"],
            ["", "20250230", "202511", "00000101", "2025-01-01", "20251301"],
        ),
    ]

    def random_padded_value(pool: list[str]) -> str:
        prefix, suffix = rng.choices(
            ["", "", "", " ", NO_BREAK_SPACE, IDEOGRAPHIC_SPACE], k=2
        )
        return prefix + rng.choice(pool) + suffix

    def random_record() -> str:
        first_name, last_name, address, city = _random_person(rng)
        name = rng.choice(
            [
                f"{first_name} {last_name}",
                f"{first_name} {last_name}",
                first_name,
                f"{IDEOGRAPHIC_SPACE}Omar Diaz",
            ]
        )
        num_items = rng.choice([1, 2, 3, 8])
        item_fields = [
            ";".join(
                random_padded_value(pool)
                for _ in range(num_items + rng.choice([0] * 20 + [1, -1]))
            )
            for pool in pools
        ]
        location = rng.choice(["France", "Peru", "peru", "Chad", ""]), rng.choice(
            ["West", "South", "East ", ""]
        )
        return "\t".join(
            [name, address, city, *location, *item_fields, "surplus"][
                : rng.choice([11] * 12 + [12, 10, 3, 1])
            ]
        )

    def random_line() -> str:
        return (
            random_record()
            if rng.random() < 0.9
            else rng.choice(["", " \t ", IDEOGRAPHIC_SPACE, BYTE_ORDER_MARK])
        )

    lines = [
        (file_id, line_no, random_line())
        for file_id in (-1, 2, 10, LARGE_ID)
        for line_no in range(1, 40)
        if rng.random() < 0.9
    ]
    large_amount_record = "Big Spender\t\t\tChad\tWest\tYacht\tGrains\t\t999999999999.994\t999999999\t20250101"
    unpriced_record = "Kai\t\t\tChad\tWest\tUnsold;Unheard of\tGrains;Grains\t;\tn/a\t1;1\t20250101;20250101"
    return [
        *lines,
        (3, 1, "a header alone"),
        (4, 2, large_amount_record),
        (5, 450_000, unpriced_record),
    ]

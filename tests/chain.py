"""Synthetic retail chain data with known patterns, for testing estimates and models.

Each shop has one of five location types, each with its own peak weekday and preferred aisles.
An order draws from one aisle and has at most one brand per product, so brands are substitutes.
Certain items and bulk purchases are more likely to be discounted.
"""

import random
from datetime import date, timedelta

from tests.awkward import INF, NAN
from tests.support import make_calendar_row, make_calendar_rows

KINDS = 5
SHOPS = 35
AISLES = 25
PRODUCTS = 6
BRANDS = 3
FIRST_DAY, DAYS = date(2022, 10, 1), 740
EXTREME_QUANTITY = 2**31 - 1

EDGE_CASE_HEADERS = [
    (None, "shop0", "2024-01-05"),
    ("nowhere", None, "2024-01-05"),
    ("blank", "", "2024-8-20"),
    ("undated", "shop1", "2024-02-30"),
    ("stray", "shop1", "2099-01-01"),
    ("twice", "shop2", "2023-12-31"),
    ("twice", "shop3", "2024-01-01"),
    ("new", "opened late", "2024-09-20"),
]
EDGE_CASE_LINES = [
    (order, line_num, *fields)
    for order, _, _ in EDGE_CASE_HEADERS
    for line_num, fields in enumerate(
        [
            (None, 1, 2.0, 1.0),
            ("", 1, 2.0, 2.0),
            ("😀", EXTREME_QUANTITY, 0.0, 0.0),
            ("0/0/0", EXTREME_QUANTITY, 0.0, 0.0),
            ("returned", -1, 2.0, -2.0),
            ("voided", 0, 2.0, 0.0),
            (f"only on {order}", 1, NAN, INF),
        ]
    )
]


def get_location_type(location_id: str) -> int:
    return int(location_id.removeprefix("shop")) % KINDS


def get_aisle(item_id: str) -> str:
    return item_id.partition("/")[0]


def get_product(item_id: str) -> str:
    return item_id.rpartition("/")[0]


def _generate_basket(rng: random.Random, order: str, location_type: int) -> list[tuple]:
    aisle_weights = [
        12 if aisle % KINDS == location_type else 0.3 for aisle in range(AISLES)
    ]
    (aisle,) = rng.choices(range(AISLES), aisle_weights)
    lines = []
    for line_num, product in enumerate(
        rng.sample(range(PRODUCTS), rng.choice([1, 2, 3])), 1
    ):
        (brand,) = rng.choices(range(BRANDS), [5, 3, 1])
        quantity = rng.choice([1] * 9 + [2, 2, 6])
        price = rng.randrange(300, 2000) / 100
        discount_prob = 0.02 + 0.4 * (product == 0) + 0.4 * (quantity == 6)
        amount = round(
            price * quantity * (0.8 if rng.random() < discount_prob else 1), 2
        )
        lines.append(
            (order, line_num, f"{aisle}/{product}/{brand}", quantity, price, amount)
        )
    return lines


def generate_chain_tables(reseed_from: date | None = None) -> dict[str, list[tuple]]:
    """Generate two years of sales, using different random seeds from ``reseed_from`` onward."""
    headers = list(EDGE_CASE_HEADERS)
    lines = list(EDGE_CASE_LINES)
    for day_offset in range(DAYS):
        day = FIRST_DAY + timedelta(day_offset)
        rng = random.Random(f"{day} {reseed_from is not None and day >= reseed_from}")
        for shop in range(SHOPS):
            location_type = shop % KINDS
            for visit in range(4):
                if rng.random() < (0.6 if day.weekday() == location_type else 0.07):
                    order = f"{day_offset}-{shop}-{visit}"
                    headers.append(
                        (order, f"shop{shop}", f"{day.year}-{day.month}-{day.day:02}")
                    )
                    lines += _generate_basket(rng, order, location_type)
    calendar = make_calendar_rows(2022, 2023, 2024) + [
        make_calendar_row(date(2024, 1, 5), "2024-1-5")
    ]
    return {"order_headers": headers, "order_lines": lines, "calendar_days": calendar}

"""Small synthetic examples with hand-computed results, each covering an edge case of its job."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

import pytest

from tests.support import (
    assert_rows_equal,
    make_calendar_rows,
    line,
    write_input_tables,
)
from tillroll import catalog

DAYS = make_calendar_rows(2021, 2022, 2023, 2024)
NOON = datetime(2025, 1, 2, 12)
NAN = float("nan")


class Example(NamedTuple):
    tables: dict[str, Sequence]
    expected: Sequence[tuple]
    options: dict = {}


def make_sale(
    day: str, item: str | None, amount: float, units=1, at="north", price=None
) -> tuple:
    return (
        day,
        at,
        item,
        units,
        float(amount / units if price is None else price),
        float(amount),
    )


def make_sales_tables(*sales: tuple) -> dict[str, list]:
    """Build input tables with one order per sale and order IDs starting at o0."""
    return {
        "order_headers": [
            (f"o{n}", location, day) for n, (day, location, *_) in enumerate(sales)
        ],
        "order_lines": [(f"o{n}", 1, *rest) for n, (_, _, *rest) in enumerate(sales)],
        "calendar_days": DAYS,
    }


def baskets(*orders: str) -> dict[str, list]:
    """Build order lines with one order per string and one item per character."""
    entries = (
        (n, *entry) for n, items in enumerate(orders) for entry in enumerate(items)
    )
    return {
        "order_lines": [line(f"o{n}", line_no, item, 1) for n, line_no, item in entries]
    }


def files(**contents: Sequence[str]) -> list[tuple]:
    return [
        (name, n, text)
        for name, lines in contents.items()
        for n, text in enumerate(lines, 1)
    ]


# Sales on a quarter-end Friday and the next day, plus a Monday return with a null location.
QUARTERLY_SALES_TABLES = make_sales_tables(
    make_sale("2023-3-31", "tea", 1.005),
    make_sale("2023-04-01", "jam", 2),
    make_sale("2024-1-1", "tea", -4, units=-1, at=None),
)
MONTHS = [f"{year}-{month}-15" for year in (2021, 2022) for month in range(1, 13)]


def test_profile_treats_signed_zeros_as_equal_and_uses_lower_median(spark, tmp_path):
    values = zip(["", "漢字", "漢字", "", None], [0.0, -0.0, 3.0, 3.0, NAN])
    lines = [("a", 1, item, 1, 1.0, amount) for item, amount in values]
    data_dir = write_input_tables(tmp_path, order_lines=lines)
    profile_df = catalog.get_jobs()["profile_columns"](spark, data_dir)
    assert profile_df.count() == 19
    assert_rows_equal(
        profile_df.where("column_name IN ('item_id', 'amount', 'the_day')"),
        [
            ("order_lines", "item_id", 5, 1, 2, 2, "", None, 0.0, 0.0, 2.0),
            ("order_lines", "amount", 5, 1, 2, 2, None, 0.0, 0.0, 0.0, 3.0),
            ("calendar_days", "the_day", 0, 0, 0, 0, None, None, None, None, None),
        ],
    )

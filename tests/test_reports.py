"""Test reports on a small dataset against hand-calculated results."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    make_calendar_rows,
    line,
    settings,
    write_input_tables,
)
from tillroll import catalog
from tillroll.plans import reports

JOBS = catalog.get_jobs()
HEADERS = [
    ("a", "north", "2023-1-5"),
    ("b", "south", "2023-01-05"),
    ("c", "north", "2023-03-01"),
    ("d", None, "2023-04-03"),
    ("e", "north", "2024-01-04"),
    ("refund", "south", "2024-01-05"),
    ("no lines", "north", "2023-01-06"),
    ("undated", "north", "2023-02-30"),
]
LINES = [
    line("a", 1, "tea", 0.1),
    line("a", 2, "milk", 0.2),
    line("b", 1, "jam", 0.3, quantity=3),
    line("c", 1, "tea", 0, quantity=0),
    line("d", 3, None, 0.25),
    line("e", 1, "tea", 0.6),
    line("refund", 1, "tea", -0.6, quantity=-1),
    line("undated", 1, "tea", 100),
    line(None, 1, "tea", 1000),
]
EXPECTED_REPORT_ROWS = {
    "sales_by_year": [(2023, 4, 6, 0.85), (2024, 2, 0, 0.0)],
    "largest_order_per_year": [(2023, "a", 0.3), (2023, "b", 0.3), (2024, "e", 0.6)],
    "best_item_per_year": [(2023, "jam", 0.3), (2024, "tea", 0.0)],
    "month_growth": [
        (202301, 0.6, None),
        (202303, 0.0, -1.0),
        (202304, 0.25, None),
        (202401, 0.0, -1.0),
    ],
    "year_to_date": [
        (2023, 202301, 0.6, 0.6),
        (2023, 202303, 0.0, 0.6),
        (2023, 202304, 0.25, 0.85),
        (2024, 202401, 0.0, 0.0),
    ],
    "location_share": [
        (2023, "north", 0.3, 30 / 85),
        (2023, "south", 0.3, 30 / 85),
        (2023, None, 0.25, 25 / 85),
        (2024, "north", 0.6, None),
        (2024, "south", -0.6, None),
    ],
    "like_for_like_growth": [(202401, 2, 0.0, 0.6, -1.0)],
    "distinct_items": [(2023, 3), (2024, 1)],
    "items_dropped": [("jam",), ("milk",)],
    "match_returns_to_sales": [
        ("refund", 1, "tea", "south", -1, "2024-01-05", None, None, None)
    ],
}
EXPECTED_CHECK_ROWS = {
    "orders_without_lines": [("no lines", "north", "2023-01-06")],
    "orders_off_calendar": [("undated", "north", "2023-02-30", "bad_date")],
    "line_number_gaps": [("d", 1, 2)],
    "revenue_reconciliation": [
        ("once", 7, 0.85, 7, 0.85),
        ("not_dated", 1, 100.0, 0, 0.0),
        ("no_header", 1, 1000.0, 0, 0.0),
    ],
}


def star(directory, headers, lines) -> str:
    calendar_rows = make_calendar_rows(2023, 2024)
    return write_input_tables(
        directory, order_headers=headers, order_lines=lines, calendar_days=calendar_rows
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return star(tmp_path_factory.mktemp("by-hand"), HEADERS, LINES)


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS | EXPECTED_CHECK_ROWS)
def test_job_returns_expected_rows_from_source_tables(spark, data_dir, name):
    assert_rows_equal(
        JOBS[name](spark, data_dir), (EXPECTED_REPORT_ROWS | EXPECTED_CHECK_ROWS)[name]
    )


def test_top_orders_breaks_ties_by_order_number(spark, data_dir):
    assert_rows_equal(
        reports.top_orders(spark, data_dir, count=2), [(1, "e", 0.6), (2, "a", 0.3)]
    )


def test_moving_average_per_location_skips_days_without_sales(spark, data_dir):
    moving_avg_df = reports.moving_average(spark, data_dir, days=2, per=["location_id"])
    assert_rows_equal(
        moving_avg_df.where("location_id = 'north'").select("date_id", "amount_ma"),
        [("2023-01-05", 0.3), ("2023-03-01", 0.15), ("2024-01-04", 0.3)],
    )


def test_moving_average_rejects_zero_day_window(spark, data_dir):
    with pytest.raises(ValueError, match="days must be at least 1"):
        reports.moving_average(spark, data_dir, days=0)


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_DATA_CONF], ids=["small", "large"]
)
def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(
    spark, tmp_path, session_settings
):
    num_copies = 100_000
    input_dir = star(
        tmp_path, HEADERS[:1] * num_copies, [line("a", 1, "tea", 1)] * num_copies
    )
    total = num_copies**2
    with settings(spark, session_settings):
        assert_rows_equal(
            reports.sales_by_year(spark, input_dir), [(2023, 1, total, float(total))]
        )
        assert_rows_equal(
            reports.item_totals(spark, input_dir), [(2023, "tea", total, float(total))]
        )
        assert_rows_equal(
            reports.month_growth(spark, input_dir), [(202301, float(total), None)]
        )

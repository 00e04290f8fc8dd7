"""Tests that reports do not fail on extreme amounts. The order lines are intentionally corrupted."""

from concurrent.futures import Future

import pytest

from tests.support import (
    assert_rows_equal,
    make_calendar_rows,
    run_checks_concurrently,
    line,
    write_input_tables,
)
from tillroll import catalog
from tillroll.plans import audits, loading, reports

HEADERS = [
    ("small", "x", "2023-1-2"),
    ("huge", "x", "2024-1-2"),
    ("back", "y", "2024-1-3"),
]
LINES = [line("small", 1, "tea", 2.5), line("huge", 1, "tea", 0.01)]
MONEY_JOBS = [
    "sales_by_year",
    "item_totals",
    "sales_rollup",
    "largest_order_per_year",
    "location_share",
    "discounts_and_returns",
    "order_value_percentiles",
    "month_growth",
    "item_abc_classes",
    "item_price_elasticity",
    "price_volume_bridge",
    "promotion_uplift",
]


def write_data_with_lines(folder, *extra_lines: tuple) -> str:
    lines = [*LINES, *extra_lines]
    days = make_calendar_rows(2023, 2024)
    return write_input_tables(
        folder, order_headers=HEADERS, order_lines=lines, calendar_days=days
    )


class TestMoneyJobs:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory) -> dict[str, Future]:
        baseline_dir, orphan_dir, matched_dir = (
            write_data_with_lines(
                tmp_path_factory.mktemp("absurd"),
                *(line(order_id, 2, "jam", amount) for amount in amounts)
            )
            for order_id, amounts in [
                ("", []),
                ("nobody", [1e18, 1e300]),
                ("huge", [1e18, 1e300]),
            ]
        )

        def check_job(name: str) -> None:
            job = catalog.get_jobs()[name]
            assert_rows_equal(
                job(spark, orphan_dir), job(spark, baseline_dir).collect()
            )
            job(spark, matched_dir).collect()

        return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", MONEY_JOBS)
    def test_ignores_orphan_lines_and_tolerates_extreme_matched_lines(
        self, checks, name
    ):
        checks[name].result()


@pytest.mark.parametrize("amount", [1e18, 1e300])
def test_sums_matched_line_and_reconciles_orphan_line(spark, tmp_path, amount):
    data_dir = write_data_with_lines(
        tmp_path, line("huge", 2, "jam", amount), line("nobody", 1, "jam", -amount)
    )
    assert_rows_equal(
        reports.sales_by_year(spark, data_dir),
        [(2023, 1, 1, 2.5), (2024, 1, 2, amount)],
    )
    assert_rows_equal(
        audits.revenue_reconciliation(spark, data_dir),
        [("once", 3, amount, 3, amount), ("no_header", 1, -amount, 0, 0.0)],
    )


def test_total_is_exact_when_return_offsets_extreme_amount(spark, tmp_path):
    data_dir = write_data_with_lines(
        tmp_path, line("huge", 2, "jam", 1e18), line("back", 1, "jam", -1e18, -1)
    )
    assert_rows_equal(
        reports.sales_by_year(spark, data_dir), [(2023, 1, 1, 2.5), (2024, 2, 1, 0.01)]
    )


def test_annual_report_handles_extreme_amounts_in_csv(spark, tmp_path):
    def make_csv_rows(*texts: str) -> list[tuple]:
        return [
            ("a.csv", line_number, text) for line_number, text in enumerate(texts, 1)
        ]

    data_dir = write_input_tables(
        tmp_path,
        header_csv=make_csv_rows("small,north,2023-1-1", "huge,north,2024-1-1"),
        line_csv=make_csv_rows(
            "small,1,tea,1,2.5,2.5", "none,1,tea,1,1,1e18", "huge,1,jam,1,1,1e300"
        ),
        calendar_csv=make_csv_rows(
            *(",".join(map(str, day)) for day in make_calendar_rows(2023, 2024))
        ),
    )
    assert_rows_equal(
        loading.annual_report_from_files(spark, data_dir),
        [
            (2023, 1, 1, 2.5, "small", 2.5, "tea", 2.5),
            (2024, 1, 1, 1e300, "huge", 1e300, "jam", 1e300),
        ],
    )

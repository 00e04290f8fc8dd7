"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    make_calendar_rows,
    line,
    get_query_plan,
    settings,
    write_input_tables,
)
from tillroll.plans import audits, reports


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_sales_by_year_prunes_unused_columns(spark, tiny_dir):
    assert get_scanned_columns(
        get_query_plan(reports.sales_by_year(spark, tiny_dir))
    ) == [
        {"order_number", "quantity", "amount"},
        {"order_number", "date_id"},
        {"date_id", "the_year"},
    ]


def test_sales_by_year_shuffles_each_large_table_once_without_sorting(spark, tiny_dir):
    plan = get_query_plan(reports.sales_by_year(spark, tiny_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert shuffle_keys == ["order_number", "order_number", "the_year"]
    assert "BroadcastHashJoin" in plan and "Sort" not in plan and "Expand" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_by_year,
        reports.largest_order_per_year,
        reports.sales_cube,
        audits.orders_without_lines,
    ],
)
def test_null_order_numbers_add_no_extra_shuffle_at_scale(spark, tmp_path, job):
    order_numbers = [None] * 1000 + [f"o{i}" for i in range(2000)]
    input_dir = write_input_tables(
        tmp_path,
        order_headers=[
            (order_number, "north", "2024-1-1") for order_number in order_numbers
        ],
        order_lines=[line(order_number, 1, "tea", 1) for order_number in order_numbers],
        calendar_days=make_calendar_rows(2024),
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 2000}):
        plan = get_query_plan(job(spark, input_dir))
    assert plan.count("hashpartitioning(order_number") == 2 and "_salt" not in plan


def test_line_filter_is_pushed_down_to_file_scan(spark, tiny_dir):
    assert "IsNotNull(item_id)" in get_query_plan(
        reports.best_item_per_year(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "job", [reports.largest_order_per_year, reports.top_items_per_location_quarter]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(spark, tiny_dir, job):
    assert re.search(
        r"(rank|row_number)\(.*\), \d+, Partial", get_query_plan(job(spark, tiny_dir))
    )


@pytest.mark.parametrize("job", [reports.item_totals, audits.lines_without_order])
def test_tables_above_size_thresholds_use_sort_merge_join(spark, tiny_dir, job):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(job(spark, tiny_dir))
    assert (
        "SortMergeJoin" in plan
        and "Broadcast" not in plan
        and "ShuffledHashJoin" not in plan
    )

"""Test shuffle volume when the smaller side of a join is too large to broadcast."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_calendar_rows,
    create_df,
    line,
    settings,
    measure_shuffles,
    write_input_tables,
)
from tillroll import catalog
from tillroll.sizing import BROADCAST_BYTES
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize

ORDERS, ROWS = 8000, 5


@pytest.fixture(scope="module")
def shops(tmp_path_factory) -> str:
    """Write synthetic orders: most lines sell one of 20 items, with a few returns and corrections."""
    order_numbers = [f"{i * 0x9E3779B97F4A7C15 % 2**64:x}" for i in range(ORDERS)]

    def make_order_line(order_idx: int, row_num: int) -> tuple:
        item_id = (
            order_numbers[order_idx]
            if row_num == 0 and order_idx % 5 == 0
            else f"item{(order_idx + row_num) % 20}"
        )
        return line(
            order_numbers[order_idx],
            row_num,
            item_id,
            2,
            -1 if row_num == 1 and order_idx % 9 == 0 else 1,
        )

    return write_input_tables(
        tmp_path_factory.mktemp("shops"),
        order_headers=[
            (order_number, f"shop{i % 43}", f"{2022 + i % 3}-{i % 11 + 1}-{i % 28 + 1}")
            for i, order_number in enumerate(order_numbers)
        ],
        order_lines=[
            make_order_line(i, row_num)
            for i in range(ORDERS)
            for row_num in range(ROWS)
        ]
        + [line(None, 1, "tea", 1), line(order_numbers[1], 9, None, 1)],
        calendar_days=make_calendar_rows(2022, 2023, 2024),
        line_batches=[
            (*line(order_number, 2, "tea", 3 + batch), batch)
            for batch in (1, 2)
            for order_number in [*order_numbers[:: 10 * batch], None]
        ],
        header_changes=[
            (
                change_id,
                1,
                datetime(2025, 1, 2),
                change_id % 4 == 0,
                order_number,
                "shop0",
                "2023-5-1",
            )
            for change_id, order_number in enumerate(order_numbers[::25])
        ],
    )


def count_large_shuffles(spark, job_name: str, data_dir: str) -> int:
    """Validate a job's result and count shuffles with more rows than half the order line count."""

    def check_job() -> None:
        assert_matches_sql(
            catalog.get_jobs()[job_name](spark, data_dir), job_name, data_dir
        )

    with settings(spark, {BROADCAST_BYTES: "4k"}):
        return sum(
            row_count > ORDERS * ROWS / 2
            for row_count in measure_shuffles(spark, check_job).rows
        )


def materialize_vectors(spark, vectors):
    rows = [(f"item{i:04d}", vector.tolist()) for i, vector in enumerate(vectors)]
    return materialize(create_df(spark, rows, "item_id string, vector array<double>"))


def generate_unit_vectors(count):
    vectors = np.random.default_rng(0).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_rewrite_partitions_updates_adds_and_drops_partitions(spark, out_dir):
    schema = "year int, note string"
    table = Table(spark, out_dir, "year", keep_versions=1)
    table.replace(
        create_df(spark, [(2021, "kept"), (2022, "old"), (2023, "gone")], schema),
        batch=1,
    )
    updates_df = create_df(
        spark, [(2021, "ignored"), (2022, "changed"), (2024, "new")], schema
    )
    table.rewrite_partitions([2022, 2023, 2024], updates_df)
    assert_rows_equal(table.read(), [(2021, "kept"), (2022, "changed"), (2024, "new")])
    assert table.partition_values == {"2021", "2022", "2024"} and table.progress == {
        "batch": 1
    }


def test_sales_without_returns_are_shuffled_only_for_header_join(spark, shops):
    assert count_large_shuffles(spark, "match_returns_to_sales", shops) == 1

"""Test block-partitioned window functions against plain Python equivalents."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, assert_rows_equal, create_df, settings
from tillroll.operators import ordered

GROUP_SIZES = {"hot": 400, None: 90, "": 2, "lone": 1}


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int]]:
    rng = random.Random(3)
    return {
        key: [rng.randrange(-20, 60) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    random.Random(4).shuffle(records)
    with settings(spark, LARGE_DATA_CONF):
        yield create_df(spark, records, "key string, at int, value int")


def test_large_group_is_split_into_balanced_blocks(rows):
    blocked_df = ordered.OrderedGroups.of(rows, ["key"], ["at"]).blocked
    block_sizes = [size for _, size in blocked_df.groupBy("_block").count().collect()]
    assert max(block_sizes) < 0.4 * GROUP_SIZES["hot"]


def test_scans_propagate_state_across_block_boundaries(rows, groups):
    value_col, order_col = F.col("value"), F.col("at")
    scanned = ordered.OrderedGroups.of(rows, ["key"], ["at"]).scan(
        total=ordered.running_sum(value_col),
        peak=ordered.preceding_max(value_col),
        before=ordered.previous(value_col, order_col),
        after=ordered.next_value(value_col, order_col),
    )
    expected = []
    for key, values in groups.items():
        preceding_maxima = [None, *accumulate(values, max)]
        columns = (
            values,
            accumulate(values),
            preceding_maxima,
            [None, *values],
            [*values[1:], None],
        )
        expected += [
            (key, position, *row) for position, row in enumerate(zip(*columns))
        ]
    assert_rows_equal(scanned.rows(), expected)


def test_exact_percentiles_use_nearest_rank(rows, groups):
    percentiles = {"least": 1, "median": 50, "high": 99, "most": 100}
    expected = []
    for key, values in groups.items():
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected.append(
            (key, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    assert_rows_equal(
        ordered.exact_percentiles(rows, ["key"], "value", percentiles), expected
    )


def test_percentile_above_100_is_rejected(rows):
    with pytest.raises(ValueError, match="p150 must be from 1 to 100"):
        ordered.exact_percentiles(rows, ["key"], "value", {"p150": 150})


def test_missing_runs_across_bitmap_word_boundaries(spark):
    rng = random.Random(5)
    numbers_by_key = {
        str(size): rng.choices(range(-2, 300), k=size) for size in (1, 5, 60, 900)
    }
    numbers_by_key |= {"edges": [64, 65, 128, 193], "complete": list(range(1, 130))}
    expected = [("far", 1, 2**31 - 2)]
    for key, present in numbers_by_key.items():
        for is_present, run in groupby(range(1, max(present)), present.__contains__):
            run_values = list(run)
            expected += [] if is_present else [(key, run_values[0], run_values[-1])]
    records = [
        (key, number) for key in numbers_by_key for number in numbers_by_key[key]
    ] + [("far", 2**31 - 1)]
    df = create_df(spark, records, "key string, number int")
    assert_rows_equal(ordered.missing_runs(df, "key", "number"), expected)

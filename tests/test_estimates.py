"""Test sketches, approximate quantiles and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import query_rows, assert_rows_equal, write_shuffled_copies
from tillroll.plans import audits, items, reports
from tillroll.sources.table import Table


@pytest.fixture(params=["chain_dir", "awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the counts in the last column match within four standard errors of 2% each."""
    exact_counts = {tuple(row[:-1]): row[-1] for row in exact}
    assert Counter(tuple(row[:-1]) for row in estimated) == Counter(list(exact_counts))
    for *key, estimate in estimated:
        assert abs(estimate - exact_counts[tuple(key)]) <= max(
            2, 0.08 * exact_counts[tuple(key)]
        )


def test_approx_distinct_items_per_year(spark, data_dir):
    exact = query_rows(
        data_dir, "SELECT the_year, count(DISTINCT item_id) FROM sales GROUP BY ALL"
    )
    assert_close_counts(items.approx_distinct_items(spark, data_dir).collect(), exact)


def test_stored_sketches_are_compact_and_roll_up_accurately(spark, data_dir, out_dir):
    exact = query_rows(
        data_dir,
        """SELECT location_id, yearmonth, grouping(location_id, yearmonth), count(DISTINCT item_id)
           FROM sales WHERE location_id IS NOT NULL AND item_id IS NOT NULL
           GROUP BY GROUPING SETS (location_id, yearmonth, ())""",
    )
    assert_close_counts(
        items.assortment_summary_rollup(spark, data_dir, out_dir).collect(), exact
    )
    sketches_df = Table(spark, f"{out_dir}/assortment_sketches").read()
    assert sketches_df.where(F.length("sketch") > 4200).isEmpty()


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    totals_sql = "SELECT the_year, sum(money)::DOUBLE AS v FROM sales GROUP BY the_year, order_number"
    totals_by_year = dict(
        query_rows(
            data_dir,
            f"SELECT the_year, list(v ORDER BY v) FROM ({totals_sql}) GROUP BY ALL",
        )
    )
    estimates = reports.approx_order_value_quantiles(spark, data_dir).collect()
    assert len({(year, percentile) for year, percentile, _, _ in estimates}) == 6 * len(
        totals_by_year
    )
    for year, percentile, order_count, value in estimates:
        assert order_count == len(totals_by_year[year])
        assert (
            bisect_left(totals_by_year[year], value)
            <= order_count * (percentile + 0.2) / 100 + 1
        )
        assert (
            bisect_right(totals_by_year[year], value)
            >= order_count * (percentile - 0.2) / 100 - 1
        )


def test_audit_sample_fills_stratum_quotas_without_month_bias(spark, data_dir):
    orders = query_rows(
        data_dir, "SELECT order_number, location_id, day::VARCHAR FROM dated_orders"
    )
    stratum_sizes = Counter((location, day[:4]) for _, location, day in orders)
    quotas = {stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()}
    sample = audits.audit_sample_orders(spark, data_dir).collect()

    assert len({row[:3] for row in sample} & set(orders)) == len(sample)
    assert Counter((row.location_id, row.date_id[:4]) for row in sample) == quotas
    assert all(
        row.stratum_orders == stratum_sizes[row.location_id, row.date_id[:4]]
        for row in sample
    )
    observed = Counter(row.date_id[5:7] for row in sample)
    expected = Counter()
    for _, location, day in orders:
        expected[day[5:7]] += (
            quotas[location, day[:4]] / stratum_sizes[location, day[:4]]
        )
    assert all(
        abs(observed[month] - mean) <= 3 + 4 * mean**0.5
        for month, mean in expected.items()
    )


@pytest.mark.parametrize(
    "job",
    [
        items.approx_distinct_items,
        items.assortment_summary_rollup,
        audits.audit_sample_orders,
    ],
)
def test_results_are_invariant_to_row_order_and_duplicates(
    spark, sample_dir, tmp_path, job
):
    assert_rows_equal(
        job(spark, write_shuffled_copies(sample_dir, tmp_path, 2)),
        job(spark, sample_dir).collect(),
    )


def test_different_seeds_produce_different_samples(spark, chain_dir):
    first_df, second_df = (
        audits.audit_sample_orders(spark, chain_dir, seed=seed) for seed in (0, 1)
    )
    assert set(first_df.collect()) != set(second_df.collect())

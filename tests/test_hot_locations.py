"""Test skew handling for a location with a third of all orders, and pruning correctness."""

import random

from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, assert_rows_equal, create_df, settings
from tillroll.operators import peers
from tillroll.operators.activity import audit_sample
from tillroll.operators.joins import join_stored
from tillroll.operators.sales import fact_sales
from tillroll.sources.workspace import materialize

ORDERS = 60_000
MULTI_PARTITION_CONF = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 16}


def orders(spark):
    location_expr = "if(id % 3 = 0, 'web', string(id % 40)) AS location_id"
    columns = "string(id) AS order_number", location_expr, "date'2024-01-02' AS day"
    return materialize(spark.range(ORDERS).selectExpr(*columns))


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]
    return child_counts + ([metric.get().value()] if metric.isDefined() else [])


def test_audit_sample_prunes_rows_before_shuffle(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        sample_df = audit_sample(orders(spark), 2, 0)
        assert (
            sum(row.location_id == "web" for row in sample_df.collect())
            == ORDERS / 3 * 0.02
        )
    assert (
        max(get_shuffle_row_counts(sample_df._jdf.queryExecution().executedPlan()))
        < ORDERS / 10
    )


def test_join_spreads_hot_location_across_partitions(spark):
    orders_df = orders(spark)
    with settings(spark, MULTI_PARTITION_CONF):
        joined_df = join_stored(
            orders_df,
            materialize(orders_df.groupBy("location_id").count()),
            ["location_id"],
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == ORDERS and max(partition_sizes) < ORDERS / 6


def test_peer_locations_are_exact_with_size_based_tile_pruning(spark, monkeypatch):
    rng = random.Random(0)
    sizes = [round(1.15**exponent) for exponent in range(40)]
    assortments = {
        f"s{n:02d}": set(rng.sample(range(size + 3), size))
        for n, size in enumerate(sizes)
    }
    expected = []
    for location, items in assortments.items():
        candidates = (
            (peer, peer_items)
            for peer, peer_items in assortments.items()
            if peer != location and items & peer_items
        )
        ranked = sorted(
            (-len(items & peer_items) / len(items | peer_items), peer)
            for peer, peer_items in candidates
        )
        for rank, (neg_jaccard, peer) in enumerate(ranked[:3], 1):
            expected.append(
                (location, rank, peer, len(items & assortments[peer]), -neg_jaccard)
            )

    original_compare = peers._compare
    compared_pairs = []
    monkeypatch.setattr(
        peers,
        "_compare",
        lambda *args: compared_pairs.append(args[1]) or original_compare(*args),
    )
    rows = [
        (location, str(item), 1, 1.0, None)
        for location, items in assortments.items()
        for item in items
    ]
    schema = "location_id string, item_id string, quantity int, amount double, date_id string"
    sales = fact_sales(create_df(spark, rows, schema))
    assert_rows_equal(peers.peer_locations(sales, 3, tile_size=2), expected)
    assert 0 < compared_pairs[1].count() < 19 * 18 / 2 / 2

"""Test that salting changes how rows are partitioned without changing join results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_df,
    get_query_plan,
    settings,
)
from tillroll.operators import joins, key_filter
from tillroll.operators.joins import (
    HotKeys,
    KeySet,
    join_stored,
    join_aggregated,
    salted_join,
)
from tillroll.sizing import (
    TASK_BYTES,
    fits_broadcast,
    fits_broadcast_with_repeats,
    tasks_needed,
)
from tillroll.sources.workspace import materialize

JOIN_KEYS = ["order_number"]
MULTI_PARTITION_CONF = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 8}


@pytest.fixture(scope="module")
def left(spark):
    keys = ["hot"] * 1200 + [None] * 400 + [f"o{i % 500}" for i in range(1400)]
    return materialize(
        create_df(spark, enumerate(keys), "position int, order_number string")
    )


@pytest.fixture(scope="module")
def right(spark):
    keys = ["hot", "hot", None] + ["o7"] * 300 + [f"o{i}" for i in range(250, 750)]
    return materialize(
        create_df(spark, enumerate(keys), "other int, order_number string")
    )


def test_sampling_detects_exactly_the_hot_keys(spark, left):
    hot_hashes_df = left.where("order_number = 'hot' OR order_number IS NULL").select(
        F.xxhash64(*JOIN_KEYS)
    )
    with settings(spark, MULTI_PARTITION_CONF):
        assert HotKeys(left).hashes == {
            key_hash for (key_hash,) in hot_hashes_df.distinct().collect()
        }


def test_key_that_fits_one_task_is_not_hot_regardless_of_partition_count(spark, left):
    with settings(spark, {TASK_BYTES: 1}):
        half_table_bytes = int(tasks_needed(left) / 2)
    with settings(
        spark, {TASK_BYTES: half_table_bytes, "spark.sql.shuffle.partitions": 20_000}
    ):
        assert HotKeys(left).hashes == frozenset()


def test_table_is_sampled_once_from_subset_of_files(spark, left, monkeypatch):
    monkeypatch.setattr(joins, "_SAMPLED_FILES", 20)
    df = materialize(left.repartition(40))
    assert 0 < joins._sample_files(df)[0].count() < df.count()
    with settings(spark, MULTI_PARTITION_CONF):
        first_hashes = HotKeys(df).hashes
        monkeypatch.delattr(joins, "_draw")
        assert len(first_hashes) == 2 and HotKeys(df).hashes == first_hashes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_join_strategies_match_plain_join(spark, left, right, how):
    key_counts_df = right.groupBy(*JOIN_KEYS).count()
    with settings(spark, MULTI_PARTITION_CONF):
        salted_df = join_stored(left, key_counts_df, JOIN_KEYS, how)
    expected = (
        left.join(key_counts_df, JOIN_KEYS, how).select(*salted_df.columns).collect()
    )
    assert "_salt" in get_query_plan(salted_df)
    assert_rows_equal(salted_df, expected)
    assert_rows_equal(join_stored(left, key_counts_df, JOIN_KEYS, how), expected)
    assert_rows_equal(join_aggregated(left, key_counts_df, JOIN_KEYS, how), expected)


def test_salted_join_spreads_hot_keys_from_either_side_across_partitions(
    spark, left, right
):
    with settings(spark, MULTI_PARTITION_CONF):
        joined_df = salted_join(
            left, right, JOIN_KEYS, "inner", HotKeys(left), HotKeys(right)
        )
        key_partitions = (
            joined_df.select("order_number", F.spark_partition_id())
            .distinct()
            .collect()
        )
        assert_rows_equal(
            joined_df, left.join(right, JOIN_KEYS).select(*joined_df.columns).collect()
        )
    for hot_key in ("hot", "o7"):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            >= 6
        )


def test_salted_join_rejects_join_type_that_would_duplicate_rows(left, right):
    with pytest.raises(ValueError, match="would repeat"):
        salted_join(left, right, JOIN_KEYS, "full", HotKeys(left))


def test_join_broadcasts_only_within_threshold(spark, left, right):
    keys_df = right.select(*JOIN_KEYS).distinct()
    assert "BroadcastHashJoin" in get_query_plan(join_stored(left, keys_df, JOIN_KEYS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "Broadcast" not in get_query_plan(join_stored(left, keys_df, JOIN_KEYS))


def test_broadcast_size_check_accounts_for_highly_compressed_duplicates(spark):
    duplicates_df = materialize(
        spark.range(1_000_000).select(F.lit("hot").alias("order_number"))
    )
    assert fits_broadcast(duplicates_df) and not fits_broadcast_with_repeats(
        duplicates_df
    )


@pytest.mark.parametrize("limit", ["4k", "1k", "1b", "-1"])
def test_key_set_matches_plain_semi_and_anti_joins(spark, monkeypatch, limit):
    # Saturate the filter so that it produces many false positives.
    monkeypatch.setattr(key_filter, "_KEYS_PER_BLOCK", 128)
    join_keys = [*JOIN_KEYS, "row_num"]
    order_number_expr = "IF(id % 7 = 0, NULL, md5(string(id))) AS order_number"
    base_df = spark.range(4000).selectExpr(
        "id", order_number_expr, "int(id % 100) AS row_num"
    )
    df = materialize(base_df.union(base_df))
    keys_df = materialize(
        spark.range(0, 6000, 5)
        .selectExpr(order_number_expr, "id % 100 AS row_num")
        .distinct()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        key_set = KeySet.of(keys_df)
        matched_df = key_set.keep(df)
        unmatched_df = key_set.drop(df)
        prefiltered_df = key_set.thin_out(df)
    assert_rows_equal(
        matched_df,
        df.join(keys_df, join_keys, "left_semi").select(*df.columns).collect(),
    )
    assert_rows_equal(
        unmatched_df,
        df.join(keys_df, join_keys, "left_anti").select(*df.columns).collect(),
    )
    assert set(matched_df.collect()) < set(prefiltered_df.collect())
    assert (prefiltered_df.count() < df.count()) == limit.endswith("k")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("room", [1, 20_000, 1_000_000])
def test_join_dimension_matches_plain_join_for_any_broadcast_budget(
    spark, left, right, monkeypatch, how, room
):
    monkeypatch.setattr(joins, "broadcast_memory", lambda _: room)
    key_counts_df = materialize(right.groupBy(*JOIN_KEYS).count())
    with settings(spark, MULTI_PARTITION_CONF):
        joined_df = joins.join_dimension(left, key_counts_df, JOIN_KEYS, how)
    assert joined_df.columns == [*left.columns, "count"]
    assert_rows_equal(
        joined_df,
        left.join(key_counts_df, JOIN_KEYS, how).select(*joined_df.columns).collect(),
    )

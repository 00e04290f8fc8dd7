"""Order activity per location. All inputs come from ``operators.calendar.dated_orders``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.functions.dates import format_iso_date
from tillroll.functions.money import to_wide_decimal
from tillroll.sources.workspace import materialize

_SAMPLING_BUCKET_BITS = 14
_LARGEST_STRATA = 50_000


def daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders``, returning at most one row per location and calendar day."""
    return orders.groupBy("location_id", "day").agg(F.count("*").alias("orders"))


def trading_gaps(orders: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a location's consecutive trading days."""
    previous_day = F.lag("day").over(Window.partitionBy("location_id").orderBy("day"))
    return (
        orders.select("location_id", "day")
        .distinct()
        .select(
            "location_id",
            format_iso_date(F.date_add(previous_day, 1)).alias("first_date"),
            format_iso_date(F.date_sub("day", 1)).alias("last_date"),
            (F.datediff("day", previous_day) - 1).alias("gap_days"),
        )
        .where(F.col("gap_days") >= min_days)
    )


def order_spikes(
    orders: DataFrame, days: int, z_threshold: int, min_orders: int
) -> DataFrame:
    """Find days whose order count has a z-score above ``z_threshold`` against the prior ``days``.

    Days without orders count as 0. Both sides of the comparison are squared to use exact integers.
    """
    check_between(1, days=days)
    location_window = Window.partitionBy("location_id").orderBy(F.unix_date("day"))
    baseline_window = location_window.rangeBetween(-days, -1)
    rolling_stats = daily_orders(orders).withColumns(
        {
            "age": F.datediff("day", F.min("day").over(location_window)),
            "total": F.zeroifnull(F.sum("orders").over(baseline_window)),
            "squares": F.zeroifnull(
                F.sum(to_wide_decimal("orders") * to_wide_decimal("orders")).over(
                    baseline_window
                )
            ),
        }
    )
    scaled_excess = to_wide_decimal(F.col("orders") * days - F.col("total"))
    scaled_variance = F.col("squares") * days - to_wide_decimal(
        "total"
    ) * to_wide_decimal("total")
    return (
        rolling_stats.where((F.col("age") >= days) & (F.col("orders") >= min_orders))
        .where(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        )
        .select(
            "location_id",
            format_iso_date(F.col("day")).alias("date_id"),
            "orders",
            (F.col("total") / days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / days).alias("baseline_stddev"),
        )
    )


def audit_sample(orders: DataFrame, percent: int, seed: int) -> DataFrame:
    """Draw a stratified sample of exactly ``percent`` of orders per location and year, rounded up.

    Each order is hashed with the seed, and the lowest hashes are selected. Hashes are bucketed by
    their leading bits. Cumulative counts identify the buckets needed to fill the quota, and only
    those are ranked, each in its own window partition.
    """
    check_between(1, 100, percent=percent)
    stratum_key = ["location_id", "year"]
    order_hash = F.xxhash64(F.lit(seed), "order_number", "location_id", "day")
    # Only small strata need hashes beyond twice the sampling fraction, so those share one bucket.
    last_bucket = 2 * percent * 2**_SAMPLING_BUCKET_BITS // 100
    bucket = F.least(
        F.shiftrightunsigned(order_hash, 64 - _SAMPLING_BUCKET_BITS), F.lit(last_bucket)
    )
    hashed_orders = orders.withColumns(
        {"year": F.year("day"), "ticket": order_hash, "lot": bucket}
    )
    stratum_window = Window.partitionBy(*stratum_key)
    selected_buckets = materialize(
        hashed_orders.groupBy(*stratum_key, "lot")
        .count()
        .withColumn("stratum_orders", F.sum("count").over(stratum_window))
        .withColumn(
            "earlier",
            F.sum("count").over(stratum_window.orderBy("lot")) - F.col("count"),
        )
        .withColumn(
            "places", F.expr(f"(stratum_orders * {percent:d} + 99) DIV 100 - earlier")
        )
        .where("places > 0")
    )
    # The last bucket holds nearly all of a stratum's orders and is not needed in large strata.
    # For the largest of these, drop it before the shuffle with a broadcast anti join.
    pruned_buckets = (
        selected_buckets.groupBy(*stratum_key, "stratum_orders")
        .agg(F.max("lot").alias("lot"))
        .where(F.col("lot") < last_bucket)
        .orderBy(F.desc("stratum_orders"))
        .limit(_LARGEST_STRATA)
        .select(*stratum_key, F.lit(last_bucket).alias("lot"))
    )
    bucket_window = Window.partitionBy(*stratum_key, "lot").orderBy(
        "ticket", "order_number", "day"
    )
    return (
        hashed_orders.join(
            F.broadcast(pruned_buckets), pruned_buckets.columns, "left_anti"
        )
        .join(selected_buckets, [*stratum_key, "lot"])
        .withColumn("place", F.row_number().over(bucket_window))
        .where("place <= places")
        .select(
            "order_number",
            "location_id",
            format_iso_date(F.col("day")).alias("date_id"),
            "stratum_orders",
        )
    )

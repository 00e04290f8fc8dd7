"""Matching of returns to prior sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.operators.joins import join_aggregated, thin_out
from tillroll.operators.sales import Sales
from tillroll.sources.workspace import materialize

_RETURN_COLUMNS = (
    "order_number",
    "row_num",
    "item_id",
    "location_id",
    "quantity",
    "date_id",
)
_ITEM_LOCATION_KEY = ("item_id", "location_id")
_ITEM_LOCATION_DAY_KEY = (*_ITEM_LOCATION_KEY, "day")


def _filter_candidate_sales(
    sales: Sales, returns: DataFrame, max_days: int
) -> DataFrame:
    """Prune sales with no return soon after for the same item and location, when cheap to do so."""

    def hash_bucket_key(day: Column) -> Column:
        return F.xxhash64(
            *_ITEM_LOCATION_KEY, F.floor(F.unix_date(day) / max_days)
        ).alias("span")

    lookback_buckets = F.array(
        hash_bucket_key(F.date_sub("day", 1)),
        hash_bucket_key(F.date_sub("day", max_days)),
    )
    candidate_buckets = materialize(
        returns.select(F.explode(lookback_buckets).alias("span")).distinct()
    )
    sold_lines = (
        sales.sold()
        .at_known_locations()
        .weighted_rows(*_ITEM_LOCATION_DAY_KEY, "order_number", "row_num")
    )
    sale = F.struct("day", "order_number", "row_num").alias("sale")
    return thin_out(
        sold_lines.select(*_ITEM_LOCATION_DAY_KEY, sale, hash_bucket_key(F.col("day"))),
        candidate_buckets,
    ).drop("span")


def match_returns(sales: Sales, max_days: int) -> DataFrame:
    """Match each return to its item's latest sale at that location, 1 to ``max_days`` days earlier.

    This is an as-of join. Sales and returns are first aggregated to one row per item, location and
    day, which bounds window partitions by the number of calendar days and avoids a range join.
    """
    check_between(1, max_days=max_days)
    returns = materialize(
        sales.where_lines("quantity < 0").rows(*_RETURN_COLUMNS, "day")
    )
    return_days = returns.select(
        *_ITEM_LOCATION_DAY_KEY, F.lit(True).alias("has_return")
    )
    prior_days_window = (
        Window.partitionBy(*_ITEM_LOCATION_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = (
        _filter_candidate_sales(sales, returns, max_days)
        .unionByName(return_days, allowMissingColumns=True)
        .groupBy(*_ITEM_LOCATION_DAY_KEY)
        .agg(F.max("sale").alias("sale"), F.max("has_return").alias("has_return"))
        .withColumn("match", F.last("sale", ignorenulls=True).over(prior_days_window))
        .where("has_return")
        .select(
            *_ITEM_LOCATION_DAY_KEY,
            F.col("match.order_number").alias("sale_order_number"),
            F.col("match.row_num").alias("sale_row_num"),
            F.datediff("day", "match.day").alias("days_since_sale"),
        )
        .where(F.col("days_since_sale") <= max_days)
    )
    return join_aggregated(returns, matches, _ITEM_LOCATION_DAY_KEY, "left").drop("day")

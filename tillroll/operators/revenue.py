"""Revenue totals, subtotals and rankings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.functions.money import (
    combine_cents,
    from_cents,
    to_cents,
    to_excess,
    total_amount,
)
from tillroll.operators.joins import join_aggregated
from tillroll.operators.ordered import exact_percentiles, top_per_group
from tillroll.operators.sales import Sales, sum_columns


def totals(sales: Sales, *keys: str) -> DataFrame:
    """Return ``Sales.totals`` with an ``amount`` column derived from ``cents``."""
    return sales.totals(*keys).withColumn("amount", from_cents("cents"))


def sales_by(sales: Sales, levels: Sequence[str]) -> DataFrame:
    """Aggregate lines, distinct orders, units and revenue by calendar, location or item levels."""
    return (
        sales.subtotals("order_number", *levels)
        .groupBy(*levels)
        .agg(
            F.count("*").alias("orders"),
            *sum_columns("lines", "units"),
            total_amount().alias("amount"),
        )
        .select(*levels, "lines", "orders", "units", "amount")
    )


def _subtotals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        total_amount().alias("amount"), F.grouping_id().cast("int").alias("gid")
    )


def rollup(sales: Sales, levels: Sequence[str]) -> DataFrame:
    """Aggregate revenue for every prefix of ``levels``.

    The grouping ID ``gid`` has one bit set per rolled-up level, which distinguishes subtotals from
    null keys. Sales are pre-aggregated, so only the finest-grain totals expand to coarser levels.
    """
    return _subtotals(sales.subtotals(*levels).rollup(*levels))


def cube(sales: Sales, levels: Sequence[str]) -> DataFrame:
    """Aggregate revenue for every subset of ``levels``, with ``gid`` as in ``rollup``."""
    return _subtotals(sales.subtotals(*levels).cube(*levels))


def grouping_sets(sales: Sales, sets: Sequence[Sequence[str]]) -> DataFrame:
    """Aggregate revenue for the given grouping sets, with ``gid`` as in ``rollup``."""
    levels = list(
        dict.fromkeys(level for grouping_set in sets for level in grouping_set)
    )
    return _subtotals(sales.subtotals(*levels).groupingSets(sets, *levels))


def revenue_shares(sales: Sales, period_col: str, member_col: str) -> DataFrame:
    """Return each member's revenue and its share of the total at calendar level ``period_col``."""
    member_totals = totals(sales, period_col, member_col)
    period_totals = member_totals.groupBy(period_col).agg(F.sum("cents").alias("whole"))
    share = F.try_divide("cents", "whole").alias("share")
    return join_aggregated(member_totals, period_totals, [period_col]).select(
        period_col, member_col, "amount", share
    )


def top_members_by_revenue(sales: Sales, group_col: str, member_col: str) -> DataFrame:
    """Return the highest-revenue member for each value of ``group_col``, including ties."""
    rank = F.rank().over(Window.partitionBy(group_col).orderBy(F.desc("cents")))
    ranked = totals(sales, group_col, member_col).withColumn("rank", rank)
    return ranked.where("rank = 1").select(group_col, member_col, "amount")


def top_orders(sales: Sales, count: int) -> DataFrame:
    """Return the ``count`` largest orders with their rank, breaking ties by order number."""
    sort_order = [F.desc("cents"), F.asc("order_number")]
    top = totals(sales, "order_number").orderBy(*sort_order).limit(count)
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top.select(rank, "order_number", "amount")


def top_items(sales: Sales, levels: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` items by revenue for each combination of ``levels``."""
    item_totals = totals(sales.of_known_items(), *levels, "item_id")
    top = top_per_group(item_totals, levels, [F.desc("cents"), "item_id"], count)
    return top.select(*levels, "place", "item_id", "units", "amount")


def annual_report(sales: Sales) -> DataFrame:
    """Summarize each year's orders, units and revenue, with its single top order and top item."""

    def top_by_revenue(member_col: str) -> Column:
        amount = from_cents("cents") + F.col("excess")
        entry = F.struct(-amount, F.col(member_col).alias("id"), amount.alias("amount"))
        return F.min(F.when(F.isnotnull(member_col), entry))

    def group_by_year(member_col: str) -> GroupedData:
        return sales.subtotals("the_year", member_col).groupBy("the_year")

    order_stats = group_by_year("order_number").agg(
        F.count("*").alias("orders"),
        *sum_columns("units"),
        total_amount().alias("amount"),
        top_by_revenue("order_number").alias("o"),
    )
    return order_stats.join(
        group_by_year("item_id").agg(top_by_revenue("item_id").alias("i")), "the_year"
    ).select(
        "the_year",
        "orders",
        "units",
        "amount",
        F.col("o.id").alias("top_order"),
        F.col("o.amount").alias("top_order_amount"),
        F.col("i.id").alias("top_item"),
        F.col("i.amount").alias("top_item_amount"),
    )


def gross_to_net(sales: Sales, levels: Sequence[str]) -> DataFrame:
    """Compute gross revenue at list prices, discounts, refunds, net revenue and the return rate."""
    quantity = F.col("quantity").cast("long")
    amount_cents, price_cents = (
        combine_cents(to_cents(x), to_excess(x))
        for x in map(F.col, ("amount", "price"))
    )
    units_sold = F.greatest(quantity, F.lit(0))
    units_returned = F.greatest(-quantity, F.lit(0))
    revenue_components = sales.totals(
        *levels,
        gross=price_cents * units_sold,
        charged=F.when(quantity > 0, amount_cents).otherwise(0),
        refunds=F.when(quantity < 0, -amount_cents).otherwise(0),
        net=amount_cents,
        units_sold=units_sold,
        units_returned=units_returned,
    )
    return revenue_components.select(
        *levels,
        from_cents("gross").alias("gross"),
        from_cents(F.col("gross") - F.col("charged")).alias("discount"),
        from_cents("refunds").alias("refunds"),
        from_cents("net").alias("net"),
        F.try_divide("units_returned", "units_sold").alias("return_rate"),
    )


def order_value_percentiles(
    sales: Sales, levels: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the order count and exact order value percentiles, as columns such as ``p50``."""
    percentile_cols = {f"p{percent}": percent for percent in percents}
    percentiles = exact_percentiles(
        sales.totals("order_number", *levels), levels, "cents", percentile_cols
    )
    amounts = (from_cents(name).alias(name) for name in percentile_cols)
    return percentiles.select(*levels, F.col("n").alias("orders"), *amounts)


def approx_order_value_quantiles(
    sales: Sales, levels: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate order value percentiles with a mergeable sketch, to within ``rank_error`` in rank."""
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx("cents", fractions, math.ceil(1 / rank_error))
    return (
        sales.totals("order_number", *levels)
        .groupBy(*levels)
        .agg(F.count("*").alias("orders"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("at", "cents"))
        .select(
            *levels,
            F.get(F.lit(list(percents)), "at").alias("pct"),
            "orders",
            from_cents("cents").alias("order_value"),
        )
    )

"""Price trends and their effect on revenue.

Windows partitioned by item run over daily or monthly aggregates, so even a best-selling item's
partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, month_index, yearmonth
from tillroll.functions.money import (
    from_cents,
    is_finite,
    product_is_less,
    to_cents,
    to_wide_decimal,
)
from tillroll.operators.joins import join_stored
from tillroll.operators.ordered import exact_percentiles, top_per_group
from tillroll.operators.sales import Sales, sum_columns
from tillroll.sources.workspace import materialize


def _has_price() -> Column:
    return (F.col("price") > 0) & is_finite(F.col("price"))


def _monthly_item_sales(sales: Sales) -> DataFrame:
    """Aggregate units and cents by item and month, keeping rows with positive revenue."""
    return sales.sold().totals("item_id", "yearmonth").where("cents > 0")


def price_outliers(lines: DataFrame, factor: float, min_lines: int) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their item's median price."""
    priced_lines = lines.where(F.isnotnull("item_id") & _has_price())
    medians = exact_percentiles(
        priced_lines, ["item_id"], "price", {"median_price": 50}
    )
    medians = materialize(medians.where(F.col("n") >= min_lines).drop("n"))
    price = F.col("price")
    median = F.col("median_price")
    is_outlier = (
        (price > median * factor) | (price < median / factor) | ~is_finite(price)
    )
    return join_stored(lines, medians, ["item_id"]).where(is_outlier)


def price_history(sales: Sales) -> DataFrame:
    """Group each item's consecutive sale days into periods with the same daily modal price."""
    price_totals = (
        sales.sold().where_lines(_has_price()).totals("item_id", "day", "price")
    )
    daily_prices = top_per_group(
        price_totals, ["item_id", "day"], [F.desc("lines"), "price"], 1
    )
    item_window = Window.partitionBy("item_id").orderBy("day")
    return (
        daily_prices.withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(item_window))
        )
        .withColumn("run", F.count_if("changed").over(item_window))
        .groupBy("item_id", "run")
        .agg(
            format_iso_date(F.min("day")).alias("first_date"),
            format_iso_date(F.max("day")).alias("last_date"),
            F.min("price").alias("price"),
            F.count("*").cast("int").alias("sale_days"),
        )
        .drop("run")
    )


def price_index(sales: Sales) -> DataFrame:
    """Compute a chained Jevons index, linking months by the geometric mean of item price ratios."""
    item_window = Window.partitionBy("item_id").orderBy("yearmonth")
    log_price = F.log(F.col("cents") / F.col("units"))
    price_changes = (
        _monthly_item_sales(sales)
        .select(
            "yearmonth",
            F.lag("yearmonth").over(item_window).alias("since"),
            (log_price - F.lag(log_price).over(item_window)).alias("log_change"),
        )
        .groupBy("yearmonth", "since")
        .agg(F.count("*").alias("items"), *sum_columns("log_change"))
    )
    month_window = Window.orderBy(F.col("yearmonth").cast("long"))
    previous_month = F.max("yearmonth").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matched_items = F.sum(F.when(F.col("matched"), F.col("items")))
    log_link = F.sum(F.when(F.col("matched"), F.col("log_change"))) / matched_items
    links = (
        price_changes.withColumn("matched", F.col("since") == previous_month)
        .groupBy("yearmonth")
        .agg(
            F.zeroifnull(matched_items).alias("matched_items"),
            F.zeroifnull(log_link).alias("log_link"),
        )
    )
    return links.select(
        "yearmonth",
        "matched_items",
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(month_window))).alias("price_index"),
    )


def price_volume_bridge(sales: Sales) -> DataFrame:
    """Decompose year-over-year revenue change into volume, price, new items and lost items."""
    year = F.col("the_year").cast("long")
    prior_year_window = Window.partitionBy("item_id").orderBy(year).rangeBetween(-1, -1)
    yearly_effects = (
        sales.sold()
        .totals("item_id", "the_year")
        .withColumn("units_before", F.sum("units").over(prior_year_window))
        .withColumn("cents_before", F.sum("cents").over(prior_year_window))
        .groupBy("the_year")
        .agg(
            F.expr(
                "sum(double(units - units_before) * cents_before / units_before) AS volume"
            ),
            F.expr("sum(cents - double(units) * cents_before / units_before) AS price"),
            F.expr("sum(cents) FILTER (WHERE cents_before IS NULL) AS new"),
            F.sum("cents_before").alias("continued"),
            *sum_columns("cents"),
        )
        .fillna(0, ["volume", "price", "new", "continued"])
        .withColumn(
            "before", F.sum("cents").over(Window.orderBy(year).rangeBetween(-1, -1))
        )
    )
    return yearly_effects.where("before IS NOT NULL").select(
        "the_year",
        from_cents("volume").alias("volume_effect"),
        from_cents("price").alias("price_effect"),
        from_cents("new").alias("new_amount"),
        from_cents(F.col("before") - F.col("continued")).alias("lost_amount"),
        from_cents(F.col("cents") - F.col("before")).alias("amount_change"),
    )


def price_elasticity(
    sales: Sales, min_months: int, min_spread_percent: int
) -> DataFrame:
    """Estimate each item's elasticity as the slope of log monthly units on log monthly price.

    Items need at least ``min_months`` months of sales and a maximum price more than
    ``min_spread_percent`` above their minimum. The spread check cross-multiplies integers to
    avoid rounding errors at the threshold.
    """
    monthly_totals = F.struct("cents", "units")
    price = F.col("cents") / F.col("units")
    exact_price = F.struct(
        price, F.col("cents").try_cast("decimal(19,0)") / to_wide_decimal("units")
    )
    slope = F.regr_slope(F.log("units"), F.log(price))
    item_stats = (
        _monthly_item_sales(sales)
        .groupBy("item_id")
        .agg(
            F.count("*").cast("int").alias("sale_months"),
            F.when(F.min("units") == F.max("units"), 0.0)
            .otherwise(slope)
            .alias("elasticity"),
            F.max_by(monthly_totals, exact_price).alias("dearest"),
            F.min_by(monthly_totals, exact_price).alias("cheapest"),
        )
    )
    exceeds_min_spread = product_is_less(
        [
            F.col("cheapest.cents"),
            F.col("dearest.units"),
            F.lit(100 + min_spread_percent),
        ],
        [F.col("dearest.cents"), F.col("cheapest.units"), F.lit(100)],
    )
    eligible_items = item_stats.where(
        (F.col("sale_months") >= min_months) & exceeds_min_spread
    )
    return eligible_items.select("item_id", "sale_months", "elasticity")


def promotion_uplift(sales: Sales, min_cut_percent: int, min_lines: int) -> DataFrame:
    """Compare each item's promotion months with the mean of the two adjacent months.

    There is no promotions table, so promotions are inferred from prices. A month's shelf price is
    its modal unit price (the highest on ties) and must appear on at least ``min_lines`` lines.
    A promotion is a shelf price at least ``min_cut_percent`` below those of both adjacent months.
    Point-of-sale discounts reduce only the amount, so they do not count as promotions.
    """
    monthly_sales = sales.sold().with_order_columns(month=F.trunc("day", "month"))
    price_cents = to_cents(F.col("price"))
    modal_price = F.max(
        F.when(price_cents > 0, F.struct("lines", price_cents.alias("price")))
    )
    item_window = Window.partitionBy("item_id").orderBy(month_index(F.col("month")))
    monthly_metrics = F.max(F.struct("shelf.price", "cents", "units"))

    def is_discounted_from(period: str) -> Column:
        return F.col("shelf.price") * 100 <= F.col(f"{period}.price") * (
            100 - min_cut_percent
        )

    promotions = (
        monthly_sales.totals("item_id", "month", "price")
        .groupBy("item_id", "month")
        .agg(modal_price.alias("shelf"), *sum_columns("units", "cents"))
        .where(F.col("shelf.lines") >= min_lines)
        .withColumn("before", monthly_metrics.over(item_window.rangeBetween(-1, -1)))
        .withColumn("after", monthly_metrics.over(item_window.rangeBetween(1, 1)))
        .where(is_discounted_from("before") & is_discounted_from("after"))
    )

    def compute_baseline(metric: str) -> Column:
        return (F.col(f"before.{metric}") + F.col(f"after.{metric}")) / 2

    return promotions.select(
        "item_id",
        yearmonth(F.col("month")).alias("yearmonth"),
        from_cents("shelf.price").alias("offer_price"),
        from_cents(compute_baseline("price")).alias("usual_price"),
        "units",
        (F.col("units") / compute_baseline("units") - 1).alias("uplift"),
        from_cents(F.col("cents") - compute_baseline("cents")).alias("extra_amount"),
    )

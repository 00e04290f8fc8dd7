"""Assortment, pricing and demand analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment, demand, peers, pricing, swaps
from tillroll.plans._inputs import read_sales
from tillroll.sources.stored import read_stored
from tillroll.sources.table import Table
from tillroll.sources.workspace import output_folder


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct items in each year's sales.

    An item counts even if it was only returned or voided.
    """
    return assortment.distinct_items(read_sales(spark, data_dir), ["the_year"])


def approx_distinct_items(
    spark: SparkSession, data_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct items in each year's sales using a cardinality sketch.

    ``relative_error`` is the target standard error.
    """
    sketches = assortment.item_sketches(
        read_sales(spark, data_dir), ["the_year"], relative_error
    )
    return assortment.estimate_items(sketches)


def assortment_summary_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    relative_error: float = 0.02,
) -> DataFrame:
    """Write an item sketch per location and month, and roll them up into distinct item counts.

    The counts per location (``gid`` 1), per month (2) and overall (3) need only the
    ``assortment_sketches`` table, as does any other grouping of locations and months.
    """
    sales = read_sales(spark, data_dir).of_known_items().at_known_locations()
    sketches = assortment.item_sketches(
        sales, ["location_id", "yearmonth"], relative_error
    )
    table = Table(
        spark, f"{output_folder(spark, out_dir)}/assortment_sketches"
    ).replace(sketches)
    merged = assortment.merge_item_sketches(
        table.read(), [["location_id"], ["yearmonth"], []]
    )
    return assortment.estimate_items(merged)


def heavy_hitter_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find items that account for a large share of a year's order lines."""
    return assortment.heavy_hitters(read_sales(spark, data_dir), min_share)


def items_kept(
    spark: SparkSession, data_dir: str, first_year: int = 2023, second_year: int = 2024
) -> DataFrame:
    """Return the items that were in the assortment in both years."""
    return assortment.items_kept(read_sales(spark, data_dir), first_year, second_year)


def items_dropped(
    spark: SparkSession, data_dir: str, first_year: int = 2023, second_year: int = 2024
) -> DataFrame:
    """Return the items that were in the assortment in ``first_year`` but not ``second_year``.

    Any line in the second year, even a return, keeps an item in the assortment.
    """
    return assortment.items_dropped(
        read_sales(spark, data_dir), first_year, second_year
    )


def item_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each year's items to ABC classes by cumulative revenue share.

    In descending revenue order, items are A until ``a_percent`` of revenue is covered, B until
    ``b_percent`` is, and C after that. Items with no revenue are excluded.
    """
    return assortment.abc_classes(read_sales(spark, data_dir), a_percent, b_percent)


def rolling_active_items(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute daily and rolling counts of the distinct items sold at each location.

    Each trading day has exact counts for that day and for the ``days``-day window ending on it.
    """
    return assortment.rolling_active_items(read_sales(spark, data_dir), days)


def item_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track item survival and revenue over time by quarterly launch cohort.

    An item's launch is its first recorded sale, so the earliest cohort includes all older items.
    """
    return assortment.launch_cohorts(read_sales(spark, data_dir))


def peer_locations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each location's most similar peers by assortment, for benchmarking.

    Similarity is the Jaccard index of the items sold. Ties are broken by location code.
    """
    return peers.peer_locations(read_sales(spark, data_dir), count)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history from the prices charged.

    The daily price is the mode across lines, with ties going to the lowest. Each row covers a run
    of sale days with the same price.
    """
    return pricing.price_history(read_sales(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retailer's monthly price index from items matched to the previous month.

    The index starts at 100. Items are equally weighted, so a mix shift towards more expensive items
    does not affect it.
    """
    return pricing.price_index(read_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue change into volume, price, new item and lost item effects.

    Volume changes are valued at prior-year prices, and price changes at current-year units. Only
    sold lines are included, and each year requires data for the prior year.
    """
    return pricing.price_volume_bridge(read_sales(spark, data_dir))


def item_price_elasticity(
    spark: SparkSession,
    data_dir: str,
    min_months: int = 12,
    min_spread_percent: int = 5,
) -> DataFrame:
    """Estimate each item's price elasticity: percent change in monthly units per 1% price change.

    Items with too few months or a near-constant price are excluded, as the fit would be unreliable.
    """
    return pricing.price_elasticity(
        read_sales(spark, data_dir), min_months, min_spread_percent
    )


def promotion_uplift(
    spark: SparkSession, data_dir: str, min_cut_percent: int = 15, min_lines: int = 3
) -> DataFrame:
    """Measure the unit and revenue uplift of each one-month price cut.

    Promotions are inferred from each month's modal unit price, which must appear on at least
    ``min_lines`` lines, and are compared with the previous and next months.
    """
    return pricing.promotion_uplift(
        read_sales(spark, data_dir), min_cut_percent, min_lines
    )


def suspected_stockouts(
    spark: SparkSession, data_dir: str, min_expected_lines: int = 10
) -> DataFrame:
    """Detect likely stockouts: gaps in a steady seller's sales while its location kept trading.

    A gap is reported if the item's usual share of the location's sales predicts at least
    ``min_expected_lines`` lines in that period.
    """
    return demand.suspected_stockouts(read_sales(spark, data_dir), min_expected_lines)


def proven_substitutes(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Rank the substitutes to offer for an unavailable item by past customer acceptance.

    Substitutes are ordered by ``assured_rate``, the Wilson lower bound of their acceptance rate.
    For items with no substitution history, use ``learn_item_substitutes``.
    """
    return swaps.proven_substitutes(read_stored(spark, data_dir, "item_swaps"), count)


def item_demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variability of each item's weekly units, for sizing safety stock.

    Weeks with no sales between an item's first and last sale count as 0.
    """
    return demand.demand_variability(read_sales(spark, data_dir))


def smoothed_item_demand(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Estimate each item's weekly demand rate using Croston's method for intermittent demand.

    The rate is the smoothed demand in weeks with sales divided by the smoothed interval between
    those weeks. ``alpha`` is the weight of the latest observation.
    """
    return demand.croston_demand_rate(read_sales(spark, data_dir), alpha)

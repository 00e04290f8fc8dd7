"""Customer acceptance of the substitutes offered for unavailable items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.functions.dates import format_iso_date, parse_day
from tillroll.operators.ordered import top_per_group

# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which ranks 9/10 above 1/1."""
    margin = _Z_SCORE * F.sqrt(
        successes / trials * (trials - successes) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def proven_substitutes(swaps: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` substitutes by Wilson score, excluding any never accepted.

    Rows that differ only in ID or date format are deduplicated into one offer. Offers with no
    outcome, a missing item ID, or the same item on both sides are ignored.
    """
    check_between(1, count=count)
    is_valid = "accepted IS NOT NULL AND '' NOT IN (item_id, offered_id) AND item_id != offered_id"
    normalized_date = F.coalesce(
        format_iso_date(parse_day(F.col("date_id"))), "date_id"
    )
    scored = (
        swaps.where(is_valid)
        .select("item_id", "offered_id", "accepted", "location_id", normalized_date)
        .distinct()
        .groupBy("item_id", "offered_id")
        .agg(F.count("*").alias("offers"), F.count_if("accepted").alias("taken"))
        .where("taken > 0")
        .withColumn(
            "assured_rate", _wilson_lower_bound(F.col("taken"), F.col("offers"))
        )
    )
    ranked = top_per_group(
        scored, ["item_id"], [F.desc("assured_rate"), "offered_id"], count
    )
    return ranked.select(
        "item_id", "place", "offered_id", "offers", "taken", "assured_rate"
    )

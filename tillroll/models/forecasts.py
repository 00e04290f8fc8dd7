"""Forecasts of orders per location and units per item, evaluated on a holdout period.

Both models multiply a recent level, a seasonal factor and the probability that the series is still
active. They are fitted for all series at once by aggregation. ``age`` counts days or months back
from the cutoff: ``age >= 1`` is training data, and ``age <= 0`` is never used for fitting.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    date_literal,
    format_iso_date,
    month_index,
    yearmonth,
)
from tillroll.operators.activity import daily_orders
from tillroll.operators.sales import Sales
from tillroll.sources.workspace import materialize

_DAILY_DECAY = 0.5 ** (1 / 42)
_MONTHLY_DECAY = 0.5 ** (1 / 6)
# Prior odds that a location has closed or an item is discontinued, before observing inactivity.
_STOP_ODDS = 0.03
# Smoothing strength: the order or line count at which a pattern weighs as much as the chain's.
_PATTERN_PRIOR = 30
_DAYS_IN_52_WEEKS = 364


def _survival_probability(expected_events: Column) -> Column:
    """Return the probability that a Poisson series is still active after observing no events."""
    no_event_probability = F.exp(-expected_events)
    return no_event_probability * (1 + _STOP_ODDS) / (no_event_probability + _STOP_ODDS)


def _seasonal_factor(orders_by_age: Mapping[int, int], horizon: int) -> float:
    """Estimate chain-wide seasonality for the next ``horizon`` days from previous years."""
    actual = expected = float(_PATTERN_PRIOR)
    for anchor_age in range(
        _DAYS_IN_52_WEEKS,
        max(orders_by_age, default=0) - _DAYS_IN_52_WEEKS // 2,
        _DAYS_IN_52_WEEKS,
    ):
        weights = {
            age: _DAILY_DECAY ** (age - anchor_age)
            for age in range(anchor_age + 1, anchor_age + 183)
        }
        weighted_orders = sum(
            weight * orders_by_age.get(age, 0) for age, weight in weights.items()
        )
        expected += horizon * weighted_orders / sum(weights.values())
        actual += sum(
            orders_by_age.get(anchor_age - step, 0) for step in range(horizon)
        )
    return actual / expected


def _location_levels(history: DataFrame, active_days: int) -> DataFrame:
    """Estimate recent orders ``per_week`` for active locations, excluding likely closure weeks."""
    weekly_decay = _DAILY_DECAY**7
    weight = F.pow(F.lit(weekly_decay), "week")
    locations = (
        history.groupBy("location_id", F.expr("(age - 1) DIV 7 AS week"))
        .agg(F.sum("orders").alias("orders"), F.min("age").alias("age"))
        .groupBy("location_id")
        .agg(
            (F.min("age") - 1).alias("silent_days"),
            F.sum(weight * F.col("orders")).alias("orders"),
            F.sum(weight).alias("busy"),
            ((1 - F.min(weight) * weekly_decay) / (1 - weekly_decay)).alias("all"),
        )
        .where(F.col("silent_days") < active_days)
    )
    zero_week_weight = (F.col("all") - F.col("busy")) * _survival_probability(
        F.col("orders") / F.col("busy")
    )
    per_week = F.col("orders") / (F.col("busy") + zero_week_weight)
    return locations.select("location_id", "silent_days", per_week.alias("per_week"))


def _weekday_patterns(
    history: DataFrame, orders_by_age: Mapping[int, int]
) -> DataFrame:
    """Compute weekday ``shares`` and ``last_week`` orders per location, most recent day first."""
    weekday_totals = [1] * 7
    for age, orders in orders_by_age.items():
        weekday_totals[(age - 1) % 7] += orders

    def sum_orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    def estimate_share(offset: int) -> Column:
        prior = _PATTERN_PRIOR * weekday_totals[offset] / sum(weekday_totals)
        weekday_orders = sum_orders_where((F.col("age") - 1) % 7 == offset)
        return (weekday_orders + prior) / (F.sum("orders") + _PATTERN_PRIOR)

    return history.groupBy("location_id").agg(
        F.array(*map(estimate_share, range(7))).alias("shares"),
        F.array(
            *(sum_orders_where(F.col("age") == offset + 1) for offset in range(7))
        ).alias("last_week"),
    )


def forecast_location_orders(
    orders: DataFrame, cutoff: date, horizon: int, active_days: int
) -> DataFrame:
    """Forecast ``horizon`` days from ``cutoff`` for locations active in the prior ``active_days``.

    The output includes a seasonal naive baseline that repeats the last week before the cutoff.
    """
    start = date_literal(cutoff)
    daily = materialize(
        daily_orders(orders).withColumn("age", F.datediff(start, "day"))
    )
    history = daily.where("age > 0")
    orders_by_age = dict(history.groupBy("age").agg(F.sum("orders")).collect())

    inactive_weeks = F.expr(
        "silent_days DIV 7 + aggregate(slice(shares, 1, silent_days % 7), 0D, (a, b) -> a + b)"
    )
    per_week = F.col("per_week") * _survival_probability(
        F.col("per_week") * inactive_weeks
    )
    weekday = F.pmod(F.col("age") - 1, F.lit(7))
    predicted = (
        per_week * F.get("shares", weekday) * _seasonal_factor(orders_by_age, horizon)
    )
    return (
        _location_levels(history, active_days)
        .join(_weekday_patterns(history, orders_by_age), "location_id")
        .withColumn("age", F.explode(F.sequence(F.lit(1 - horizon), F.lit(0))))
        .join(
            daily.where(F.col("age").between(1 - horizon, 0)),
            ["location_id", "age"],
            "left",
        )
        .select(
            "location_id",
            format_iso_date(F.date_sub(start, F.col("age"))).alias("date_id"),
            F.zeroifnull("orders").alias("actual_orders"),
            F.get("last_week", weekday).alias("baseline_orders"),
            predicted.alias("predicted_orders"),
        )
    )


def _chain_traffic(lines_by_age: Mapping[int, int], horizon: int) -> Column:
    """Return chain-wide lines for month ``age``, projected year over year if history allows."""

    def sum_lines(first_age: int, months: int) -> int:
        return sum(
            lines_by_age.get(age, 0) for age in range(first_age, first_age + months)
        )

    traffic = {age: float(count) for age, count in lines_by_age.items()}
    has_yoy_history = all(age in lines_by_age for age in range(1, 20))
    for age in range(0, -horizon, -1):
        if has_yoy_history:
            traffic[age] = traffic[age + 12] * sum_lines(1, 6) / sum_lines(13, 6)
        else:
            traffic[age] = (
                float(lines_by_age[min(lines_by_age)]) if lines_by_age else 0.0
            )
    traffic_map = F.map_from_arrays(F.lit(list(traffic)), F.lit(list(traffic.values())))
    return F.zeroifnull(F.try_element_at(traffic_map, F.col("age")))


def _with_expected_lines(item_months: DataFrame) -> DataFrame:
    """Add ``expected`` lines per item and month, based on its share of chain-wide ``traffic``."""
    item_window = Window.partitionBy("item_id")
    month_window = Window.partitionBy("item_id", "month_of_year")
    age = F.col("age")
    lines = F.col("lines")
    traffic = F.col("traffic")

    def sum_history(value: Column, window=item_window) -> Column:
        return F.zeroifnull(F.sum(F.when(age > 0, value)).over(window))

    nonseasonal_lines = (
        sum_history(traffic, month_window) * sum_history(lines) / sum_history(traffic)
    )
    seasonal_index = (sum_history(lines, month_window) + _PATTERN_PRIOR) / (
        nonseasonal_lines + _PATTERN_PRIOR
    )
    weight = F.pow(F.lit(_MONTHLY_DECAY), age)
    exposure = F.col("exposure")
    share = sum_history(weight * lines) / sum_history(weight * exposure)
    inactive_exposure = sum_history(F.when(age < F.col("last_sold"), exposure))
    return (
        item_months.withColumn("month_of_year", F.pmod(age, F.lit(12)))
        .withColumn("exposure", traffic * seasonal_index)
        .withColumn(
            "expected",
            exposure * share * _survival_probability(share * inactive_exposure),
        )
    )


def forecast_item_demand(
    sales: Sales, cutoff: date, horizon: int, active_months: int
) -> DataFrame:
    """Forecast units per item for ``horizon`` months, starting with the month of ``cutoff``.

    Only items sold in the prior ``active_months`` are included. The median minimises absolute
    error, so the forecast is the median line count times the median monthly units per line, which
    is robust to bulk orders and mistyped quantities. The naive baseline repeats the last month.
    """
    start = date_literal(cutoff)
    age = F.col("age")
    quantity = F.col("quantity")
    sales_with_age = sales.sold().with_order_columns(
        age=month_index(start) - month_index(F.col("day"))
    )
    monthly = materialize(
        sales_with_age.where_orders(age > -horizon).totals(
            "item_id", "age", lines=F.lit(1), units=quantity
        )
    )
    history = monthly.where(age > 0)
    lines_by_age = dict(history.groupBy("age").agg(F.sum("lines")).collect())
    item_stats = history.groupBy("item_id").agg(
        F.min(age).alias("last_sold"),
        F.max(age).alias("first_sold"),
        F.sum(F.when(age == 1, F.col("units")).otherwise(0)).alias("baseline_units"),
        F.median(F.col("units") / F.col("lines")).alias("line_size"),
    )
    item_months = (
        item_stats.where(F.col("last_sold") <= active_months)
        .withColumn("age", F.explode(F.sequence(F.lit(1 - horizon), "first_sold")))
        .join(monthly, ["item_id", "age"], "left")
        .withColumn("traffic", _chain_traffic(lines_by_age, horizon))
    )
    median_lines = F.floor(F.col("expected") + 0.3)
    return (
        _with_expected_lines(item_months)
        .where(age <= 0)
        .select(
            "item_id",
            yearmonth(F.add_months(start, -age)).alias("yearmonth"),
            F.zeroifnull("units").alias("actual_units"),
            "baseline_units",
            F.round(median_lines * F.col("line_size")).alias("predicted_units"),
        )
    )

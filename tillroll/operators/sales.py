"""Sales rows: order lines joined to their headers, then to the calendar by date.

All joins are inner joins on the raw source data. Null keys and invalid dates never match, and
duplicate headers or calendar rows cause fan-out; ``operators.quality`` measures both effects.

Reports request aggregates from ``Sales`` instead of rows, so that join inputs can be minimized,
or the joins skipped when a published fact table exists.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.money import combine_cents, to_cents, to_excess
from tillroll.operators.calendar import join_calendar
from tillroll.operators.joins import HotKeys, as_build_side, salted_join
from tillroll.sizing import fits_broadcast_with_repeats
from tillroll.sources.schemas import (
    CALENDAR_NUMBERS,
    FACT_COLUMNS,
    HEADER_SCHEMA,
    ORDER_KEY,
    SALES_COLUMNS,
)
from tillroll.sources.workspace import materialize

# Matches lines where a known item was sold, excluding returns and voided lines.
ITEM_SOLD = "quantity > 0 AND item_id IS NOT NULL"
_HAS_ORDER_NUMBER = "order_number IS NOT NULL"


def standard_measures() -> dict[str, Column]:
    """Return per-line expressions for ``lines``, ``units`` and both parts of the stored amount."""
    return {
        "lines": F.lit(1),
        "units": F.col("quantity"),
        "cents": to_cents(F.col("amount")),
        "excess": to_excess(F.col("amount")),
    }


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


class Sales(ABC):
    """A source-independent interface to sales rows.

    Rows contain the line, header and calendar columns, plus the parsed date as ``day``.
    """

    @abstractmethod
    def rows(self, *columns: str) -> DataFrame:
        """Select the given columns from every sales row."""

    @abstractmethod
    def where_lines(self, condition: Column | str) -> "Sales":
        """Filter rows by a condition on line columns."""

    @abstractmethod
    def where_orders(self, condition: Column | str) -> "Sales":
        """Filter rows by a condition on header and calendar columns."""

    @abstractmethod
    def with_order_columns(self, **columns: Column) -> "Sales":
        """Add key columns derived from header and calendar columns."""

    def weighted_rows(self, *columns: str) -> DataFrame:
        """Like ``rows``, but each row represents ``copies`` identical sales rows."""
        return self.rows(*columns).withColumn("copies", F.lit(1))

    def totals(self, *keys: str, **measures: Column) -> DataFrame:
        """Sum expressions over the line columns, grouped by ``keys``.

        ``measures`` defaults to ``lines``, ``units`` and ``cents`` (see ``combine_cents``).
        """
        if measures:
            return self._totals(keys, measures)
        cents = combine_cents(F.col("cents"), F.col("excess"))
        return self.subtotals(*keys).withColumn("cents", cents).drop("excess")

    def subtotals(self, *keys: str) -> DataFrame:
        """Sum the ``standard_measures`` into totals that can be re-aggregated without rounding."""
        return self._totals(keys, standard_measures())

    @abstractmethod
    def _totals(
        self, keys: Sequence[str], measures: dict[str, Column]
    ) -> DataFrame: ...

    def extract(self) -> DataFrame:
        """Return lines with their location and date. Intended for highly selective order filters."""
        return self.rows(*SALES_COLUMNS)

    def fact(self) -> DataFrame:
        """Return the sales rows in the schema of the published fact table."""
        return self.rows(*FACT_COLUMNS)

    def sold(self) -> "Sales":
        """Filter to rows with a non-null item and a positive quantity."""
        return self.where_lines(ITEM_SOLD)

    def of_known_items(self) -> "Sales":
        """Filter to rows with a non-null item."""
        return self.where_lines("item_id IS NOT NULL")

    def at_known_locations(self) -> "Sales":
        """Filter to rows with a non-null location."""
        return self.where_orders("location_id IS NOT NULL")

    def at_locations(self, *location_ids: str) -> "Sales":
        """Filter to rows at the given locations."""
        return self.where_orders(F.col("location_id").isin(list(location_ids)))

    def in_slice(self, **calendar_filters: int | None) -> "Sales":
        """Filter by the stored values of numeric calendar columns, ignoring ``None`` filters."""
        sales = self
        for name, value in calendar_filters.items():
            if name not in CALENDAR_NUMBERS:
                raise ValueError(f"{name} is not one of {', '.join(CALENDAR_NUMBERS)}")
            if value is not None:
                sales = sales.where_orders(F.col(name) == value)
        return sales


def _select_available_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the order number and any of ``columns`` present on this side of the join."""
    return df.select(*(name for name in df.columns if name in (*ORDER_KEY, *columns)))


@dataclass(frozen=True)
class _JoinedSales(Sales):
    orders: DataFrame
    lines: DataFrame
    hot_headers: HotKeys
    hot_lines: HotKeys

    def rows(self, *columns: str) -> DataFrame:
        return self._join_lines(
            _select_available_columns(self.lines, columns), columns
        ).select(*columns)

    def weighted_rows(self, *columns: str) -> DataFrame:
        joined = self._join_lines(
            _select_available_columns(self.lines, columns), columns, collapse=True
        )
        return joined.select(*columns, "copies")

    def _totals(self, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
        line_keys = _select_available_columns(self.lines, keys).columns
        lines = self.lines.withColumns(measures).select(*line_keys, *measures)
        weighted_exprs = [*keys, *(f"{name} * copies AS {name}" for name in measures)]
        if line_keys != list(ORDER_KEY):
            joined = self._join_lines(lines, keys, collapse=True)
            return (
                joined.selectExpr(*weighted_exprs)
                .groupBy(*keys)
                .agg(*sum_columns(*measures))
            )

        # All keys are order-level, so pre-aggregate to shuffle one row per order and remove skew.
        per_order = lines.groupBy(*ORDER_KEY).agg(*sum_columns(*measures))
        if "order_number" in keys:
            return self._join(per_order, self._counted_orders(keys)).selectExpr(
                *weighted_exprs
            )
        return (
            self._join(per_order, _select_available_columns(self.orders, keys))
            .groupBy(*keys)
            .agg(*sum_columns(*measures))
        )

    def extract(self) -> DataFrame:
        orders = materialize(self.orders.select(*HEADER_SCHEMA.names))
        if fits_broadcast_with_repeats(orders):
            return self.lines.join(F.broadcast(orders), "order_number").select(
                *SALES_COLUMNS
            )
        return replace(self, orders=orders).rows(*SALES_COLUMNS)

    def where_lines(self, condition: Column | str) -> Sales:
        return replace(self, lines=self.lines.where(condition))

    def where_orders(self, condition: Column | str) -> Sales:
        return replace(self, orders=self.orders.where(condition))

    def with_order_columns(self, **columns: Column) -> Sales:
        return replace(self, orders=self.orders.withColumns(columns))

    def _counted_orders(self, columns: Sequence[str]) -> DataFrame:
        """Collapse duplicate headers into one row with a ``copies`` count to avoid join fan-out."""
        orders = self.hot_headers.gather(
            _select_available_columns(self.orders, columns)
        )
        return orders.groupBy(*orders.columns).agg(F.count("*").alias("copies"))

    def _join_lines(
        self, lines: DataFrame, columns: Sequence[str], collapse: bool = False
    ) -> DataFrame:
        """Join unaggregated lines to orders. ``copies`` can exceed 1 only if ``collapse`` is set."""
        _, has_few_duplicates = run_concurrently(
            lines.sparkSession,
            lambda: self.hot_lines.hashes,
            lambda: self.hot_headers.all_rare,
        )
        if collapse and not has_few_duplicates:
            orders = self._counted_orders(columns)
        else:
            orders = _select_available_columns(self.orders, columns).withColumn(
                "copies", F.lit(1)
            )
        return self._join(lines, orders, self.hot_lines)

    def _join(
        self, lines: DataFrame, orders: DataFrame, hot_lines: HotKeys | None = None
    ) -> DataFrame:
        orders = as_build_side(orders, sized_like=self.hot_headers.rows)
        return salted_join(
            lines, orders, ORDER_KEY, "inner", hot_lines, self.hot_headers
        )


@dataclass(frozen=True)
class _FactSales(Sales):
    joined: DataFrame

    def rows(self, *columns: str) -> DataFrame:
        return self.joined.select(*columns)

    def _totals(self, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
        return (
            self.joined.withColumns(measures)
            .groupBy(*keys)
            .agg(*sum_columns(*measures))
        )

    def where_lines(self, condition: Column | str) -> Sales:
        return _FactSales(self.joined.where(condition))

    def where_orders(self, condition: Column | str) -> Sales:
        return _FactSales(self.joined.where(condition))

    def with_order_columns(self, **columns: Column) -> Sales:
        return _FactSales(self.joined.withColumns(columns))


@dataclass(frozen=True)
class _CombinedSales(Sales):
    parts: Sequence[Sales]

    def rows(self, *columns: str) -> DataFrame:
        return reduce(DataFrame.union, (part.rows(*columns) for part in self.parts))

    def weighted_rows(self, *columns: str) -> DataFrame:
        return reduce(
            DataFrame.union, (part.weighted_rows(*columns) for part in self.parts)
        )

    def _totals(self, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
        partial_totals = reduce(
            DataFrame.unionByName, (part._totals(keys, measures) for part in self.parts)
        )
        return (
            partial_totals
            if "order_number" in keys
            else partial_totals.groupBy(*keys).agg(*sum_columns(*measures))
        )

    def where_lines(self, condition: Column | str) -> Sales:
        return _CombinedSales([part.where_lines(condition) for part in self.parts])

    def where_orders(self, condition: Column | str) -> Sales:
        return _CombinedSales([part.where_orders(condition) for part in self.parts])

    def with_order_columns(self, **columns: Column) -> Sales:
        return _CombinedSales(
            [part.with_order_columns(**columns) for part in self.parts]
        )


def combined_sales(parts: Sequence[Sales]) -> Sales:
    """Union several ``Sales`` whose order numbers are disjoint."""
    return parts[0] if len(parts) == 1 else _CombinedSales(parts)


def join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to all of its headers, regardless of their dates."""
    headers = headers.where(_HAS_ORDER_NUMBER)
    lines = lines.where(_HAS_ORDER_NUMBER)
    sales = _JoinedSales(headers, lines, HotKeys(headers), HotKeys(lines))
    return sales.rows(*SALES_COLUMNS)


def join_sales(
    headers: DataFrame,
    lines: DataFrame,
    calendar: DataFrame,
    drop_repeats: bool = False,
    bucketed: bool = False,
) -> Sales:
    """Build ``Sales`` from the three source tables. ``drop_repeats`` removes exact duplicate rows.

    Headers and lines stored ``bucketed`` by order number are joined without repartitioning.
    """
    headers, lines = headers.where(_HAS_ORDER_NUMBER), lines.where(_HAS_ORDER_NUMBER)
    hot_headers, hot_lines = (HotKeys(df, bucketed=bucketed) for df in (headers, lines))
    if drop_repeats:
        headers = hot_headers.gather(headers).distinct()
        lines = hot_lines.gather(lines).distinct()
        calendar = calendar.distinct()
    return _JoinedSales(join_calendar(headers, calendar), lines, hot_headers, hot_lines)


def fact_sales(fact: DataFrame) -> Sales:
    """Build ``Sales`` from the pre-joined rows produced by ``Sales.fact``."""
    return _FactSales(fact.withColumn("day", F.col("date_id").cast("date")))

"""A star schema for warehouse tools: a fact table and dimensions with stable surrogate keys.

Dimensions are committed before the fact rows that reference them, and keys are never reused or
deleted. A load can therefore be safely interrupted and rerun at any point.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import yearmonth
from tillroll.functions.money import to_wide_decimal
from tillroll.operators.joins import join_dimension
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.sources.table import Table

_MEASURES = ("quantity", "price", "amount")
_FACT_COLUMNS = (
    "order_number",
    "row_num",
    "date_key",
    "location_key",
    "item_key",
    *_MEASURES,
)
_FACT_FIELDS = (
    "order_number string, row_num int, date_key int, location_key bigint, item_key bigint, "
    "quantity int, price double, amount double, year int"
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table of (``key``, ``code``, first_day). Key 0 is reserved for the null code."""

    table: Table
    key: str
    code: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str, entity: str) -> "Dimension":
        """Open the ``<entity>_id`` dimension in a folder, creating it with only key 0 if absent."""
        table = Table(spark, f"{folder}/{entity}_dimension")
        key, code = f"{entity}_key", f"{entity}_id"
        if not table.exists:
            unknown_member = (
                f"id AS {key}",
                f"string(NULL) AS {code}",
                "date(NULL) AS first_day",
            )
            table.replace(spark.range(1, numPartitions=1).selectExpr(*unknown_member))
        return cls(table, key, code)

    def extend(self, df: DataFrame) -> None:
        """Append new codes from ``df`` with sequential keys, ordered by first ``day`` then code."""
        existing = self.table.read()
        (max_key,) = existing.agg(F.max(self.key)).first()
        non_null_df = df.where(F.isnotnull(self.code))
        first_seen = non_null_df.groupBy(self.code).agg(F.min("day").alias("first_day"))
        new_codes = first_seen.join(existing, self.code, "left_anti")
        ordered = OrderedGroups.of(new_codes, [], ["first_day", self.code])
        numbered = ordered.scan(place=running_sum(F.lit(1))).rows()
        self.table.append(
            numbered.withColumn(self.key, F.col("place") + max_key).drop("place")
        )

    def validate(self, fact: DataFrame) -> None:
        """Raise ``ValueError`` unless every key in ``fact`` matches exactly one dimension row."""
        unique = self.table.read().groupBy(self.key).count().where("count = 1")
        if (
            n_invalid := fact.select(self.key)
            .distinct()
            .join(unique, self.key, "left_anti")
            .count()
        ):
            raise ValueError(
                f"{n_invalid} keys have no single entry in {self.table.path}"
            )


class StarSchema:
    """The tables ``item_dimension``, ``location_dimension`` and ``keyed_sales`` in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.fact = Table(spark, f"{folder}/keyed_sales", "year").create(_FACT_FIELDS)
        self.dimensions = [
            Dimension.at(spark, folder, entity) for entity in ("location", "item")
        ]

    def load(self, sales: DataFrame) -> None:
        """Sync the fact table with the stored ``sales``: lines with ``location_id`` and ``day``.

        Per-year checksums detect new or changed years, and only those partitions are rewritten.
        """
        null_flags = map(F.isnull, ("item_id", "location_id"))
        checksum = F.sum(to_wide_decimal(F.xxhash64(*sales.columns, *null_flags))).cast(
            "string"
        )
        checksums = dict(
            sales.groupBy(F.year("day").cast("string")).agg(checksum).collect()
        )
        stored_checksums = self.fact.progress.get("checksums", {})
        years = sorted(
            {int(year) for year, _ in checksums.items() ^ stored_checksums.items()}
        )
        if years:
            date_key = yearmonth(F.col("day")) * 100 + F.day("day")
            dated_df = sales.withColumns({"year": F.year("day"), "date_key": date_key})
            keyed_df = changed_df = dated_df.where(F.col("year").isin(years))
            run_concurrently(
                self._spark,
                *(partial(dim.extend, changed_df) for dim in self.dimensions),
            )
            for dim in self.dimensions:
                key_lookup = dim.table.read().select(dim.code, dim.key)
                keyed_df = join_dimension(
                    keyed_df, key_lookup, [dim.code], "left", changed_df
                )
                keyed_df = keyed_df.fillna(0, dim.key)
            self.fact.rewrite_partitions(
                years, keyed_df.select(*_FACT_COLUMNS, "year"), checksums=checksums
            )

    def validate(self) -> None:
        """Check referential integrity between the stored fact and dimension tables."""
        fact = self.fact.read()
        run_concurrently(
            self._spark, *(partial(dim.validate, fact) for dim in self.dimensions)
        )

    def read(self) -> DataFrame:
        """Read the fact table joined with the natural keys from its dimensions."""
        joined_df = fact = self.fact.read().select(*_FACT_COLUMNS)
        for dim in self.dimensions:
            code_lookup = dim.table.read().drop("first_day")
            joined_df = join_dimension(joined_df, code_lookup, [dim.key], "inner", fact)
        return joined_df

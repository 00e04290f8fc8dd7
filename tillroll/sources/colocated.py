"""Colocated storage for headers and lines, so per-order operations avoid a shuffle.

Both tables are always bucketed by order number. Each bucket is read by a single task, so rows with
null or hot keys go to a pair of side tables to avoid skew. No order has rows in both pairs.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.joins import HotKeys
from tillroll.sources.folder import Folder
from tillroll.sources.schemas import SCHEMAS, schema_to_ddl
from tillroll.sources.table import Table

_ORDER_TABLES = ("order_headers", "order_lines")


class OrderTables(NamedTuple):
    """All headers and lines for a set of orders."""

    order_headers: DataFrame
    order_lines: DataFrame
    bucketed: bool = False


def _catalog_name(version_dir: str, table: str) -> str:
    """Build a catalog name from the version's unique ID. Bucketing requires a catalog table."""
    return f"{table}_{version_dir.rpartition('-')[2]}"


def _register_bucketed_table(
    spark: SparkSession, version_dir: str, table: str, buckets: int
) -> DataFrame:
    name = _catalog_name(version_dir, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{name}}) ({schema_to_ddl(SCHEMAS[table])}) "
        "USING parquet CLUSTERED BY (order_number) SORTED BY (order_number) "
        f"INTO {buckets:d} BUCKETS LOCATION {{path}}",
        name=name,
        path=f"{version_dir}/{table}",
    )
    return spark.table(name)


class ColocatedOrders:
    """Colocated order tables under ``data_dir``, which any session can register in its catalog."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._versions = Table(
            spark, f"{Folder(spark, data_dir).absolute_uri}/colocated_orders"
        )

    @property
    def exists(self) -> bool:
        """Whether the data directory contains colocated tables."""
        return self._versions.exists

    def replace(
        self, headers: DataFrame, lines: DataFrame, calendar: DataFrame, buckets: int
    ) -> None:
        """Atomically overwrite the header, line and calendar tables."""
        hot_key_hashes = HotKeys(headers).matchable | HotKeys(lines).matchable
        is_null_or_hot = F.isnull("order_number") | F.xxhash64("order_number").isin(
            sorted(hot_key_hashes)
        )

        def write_order_table(version_dir: str, table: str, df: DataFrame) -> None:
            df.where(is_null_or_hot).write.parquet(f"{version_dir}/side_{table}")
            writer = (
                df.where(~is_null_or_hot).repartition(buckets, "order_number").write
            )
            writer = writer.bucketBy(buckets, "order_number").sortBy("order_number")
            writer.saveAsTable(
                _catalog_name(version_dir, table),
                "parquet",
                path=f"{version_dir}/{table}",
            )

        def write_version(version_dir: str) -> None:
            run_concurrently(
                self._spark,
                partial(write_order_table, version_dir, "order_headers", headers),
                partial(write_order_table, version_dir, "order_lines", lines),
                lambda: calendar.write.parquet(f"{version_dir}/calendar_days"),
            )

        self._versions.replace_files(write_version, buckets=buckets)

    def parts(self) -> list[OrderTables]:
        """Return the bucketed tables and the side tables."""
        (version_dir,), buckets = (
            self._versions.paths,
            self._versions.progress["buckets"],
        )
        bucketed_dfs = (
            _register_bucketed_table(self._spark, version_dir, table, buckets)
            for table in _ORDER_TABLES
        )
        side_dfs = (self._plain(f"side_{table}", table) for table in _ORDER_TABLES)
        return [OrderTables(*bucketed_dfs, bucketed=True), OrderTables(*side_dfs)]

    def read(self, table: str) -> DataFrame:
        """Read the full header, line or calendar table, including any side table rows."""
        if table not in _ORDER_TABLES:
            return self._plain(table, table)
        bucketed_df, side_df = (getattr(part, table) for part in self.parts())
        return bucketed_df.union(side_df)

    def _plain(self, subdir: str, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(
            f"{self._versions.paths[0]}/{subdir}"
        )

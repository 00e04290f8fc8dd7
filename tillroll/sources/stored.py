"""Read input tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.colocated import ColocatedOrders, OrderTables
from tillroll.sources.delivered import LAYOUTS, Layout, read_text_lines
from tillroll.sources.folder import Folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.table import Table

FORMATS = ("parquet", "orc", "json", "csv")
# Pass ``schema:NAME`` instead of a data directory to read from a schema in the session's catalog.
SCHEMA_PREFIX = "schema:"


def read_records(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read the file or directory at ``path`` using the schema of ``table``.

    Intended for trusted files: a malformed record fails the job. For raw files from senders, use
    ``read_delivered``, which flags malformed records instead.
    """
    reader = spark.read.schema(SCHEMAS[table]).format(fmt).option("mode", "FAILFAST")
    return reader.load(path).select(*SCHEMAS[table].names)


def in_catalog(data_dir: str) -> bool:
    """Return whether ``data_dir`` refers to a catalog schema rather than a directory."""
    return str(data_dir).startswith(SCHEMA_PREFIX)


def read_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.<format>``, using the first of ``FORMATS`` that exists.

    Falls back to ``<data_dir>/<table>/``, which may contain a table written by a load job or raw
    input files. The output directory of ``colocate_order_tables`` is also a valid ``data_dir``.
    """
    if in_catalog(data_dir):
        return spark.table(f"{data_dir.removeprefix(SCHEMA_PREFIX)}.{table}").to(
            SCHEMAS[table]
        )
    folder = Folder(spark, data_dir)
    for fmt in FORMATS:
        if folder.has(f"{table}.{fmt}"):
            return read_records(spark, f"{folder.uri}/{table}.{fmt}", table, fmt)
    if (colocated := ColocatedOrders(spark, data_dir)).exists and not folder.has(table):
        return colocated.read(table)
    if not folder.has(table):
        raise FileNotFoundError(f"{folder.uri} holds no table {table}")
    if any(layout.source == table for layout in LAYOUTS):
        return read_text_lines(spark, f"{folder.uri}/{table}")
    return Table(spark, f"{folder.uri}/{table}").read().select(*SCHEMAS[table].names)


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order headers from a data directory."""
    return read_stored(spark, data_dir, "order_headers")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines from a data directory."""
    return read_stored(spark, data_dir, "order_lines")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar dimension from a data directory."""
    return read_stored(spark, data_dir, "calendar_days")


def read_star_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the header, line and calendar tables from a data directory."""
    return (
        read_headers(spark, data_dir),
        read_lines(spark, data_dir),
        read_calendar(spark, data_dir),
    )


def read_order_parts(spark: SparkSession, data_dir: str) -> list[OrderTables]:
    """Read headers and lines as disjoint sets of orders. Only colocated tables have several."""
    if (
        not in_catalog(data_dir)
        and (colocated := ColocatedOrders(spark, data_dir)).exists
    ):
        return colocated.parts()
    return [OrderTables(read_headers(spark, data_dir), read_lines(spark, data_dir))]


def read_delivered(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a layout's raw text lines, then parse and validate them with ``Layout.parse``."""
    return layout.parse(read_stored(spark, data_dir, layout.source))

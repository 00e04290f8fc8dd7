"""Yearly statements per location as CSV records: a header, sales rows and control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_finite
from tillroll.operators.sales import Sales
from tillroll.sources.workspace import materialize

STATEMENT_KEY = ("location_id", "the_year")
RECORD_ORDER = ("section", "day", "order_number", "row_num", "raw_text")

_FIELDS = ("date_id", "order_number", "row_num", "item_id", "quantity", "amount")
# Amounts below this magnitude are written and summed as exact decimals, and the rest as doubles.
_MAX_EXACT_AMOUNT = 1e22


def _file_name() -> Column:
    """Build a file name from the sanitized location ID, hashed for uniqueness on any filesystem."""
    sanitized_id = F.left(
        F.regexp_replace("location_id", "[^A-Za-z0-9]", ""), F.lit(32)
    )
    id_hash = F.left(F.sha2("location_id", 256), F.lit(24))
    return F.format_string("sales_%d_%s_%s.csv", "the_year", sanitized_id, id_hash)


def _quote_field(column: str) -> Column:
    escaped = F.replace(column, F.lit('"'), F.lit('""'))
    return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit(""))


def _format_amount(exact: Column, approx: Column) -> Column:
    return F.when(approx != 0, F.format_string("%.2f", approx + exact)).otherwise(
        exact.cast("string")
    )


def statement_records(sales: Sales) -> DataFrame:
    """Build ``raw_text`` records with their ``file_name``, ``STATEMENT_KEY`` and ``RECORD_ORDER``.

    Amounts are rounded to cents, and non-finite amounts become 0. Control totals are computed from
    the written values so that the recipient can reconcile them.
    """
    amount = F.col("amount")
    fits_decimal = F.abs(amount) < _MAX_EXACT_AMOUNT
    exact = F.when(fits_decimal, amount).otherwise(0).cast("decimal(25,2)")
    approx = F.when(~fits_decimal & is_finite(amount), amount)
    sales_df = materialize(
        sales.at_known_locations().rows(*STATEMENT_KEY, "day", *_FIELDS)
    )
    fields = (
        "date_id",
        _quote_field("order_number"),
        "row_num",
        _quote_field("item_id"),
        "quantity",
    )
    body = sales_df.withColumns(
        {
            "section": F.lit(1),
            "raw_text": F.concat_ws(",", *fields, _format_amount(exact, approx)),
        }
    )
    control_totals = (
        F.count("*"),
        F.sum("quantity"),
        _format_amount(F.sum(exact), F.sum(approx)),
    )
    header_trailer = (
        sales_df.groupBy(*STATEMENT_KEY)
        .agg(F.format_string("TOTAL,,%d,,%d,%s", *control_totals).alias("total"))
        .withColumn("title", F.lit(",".join(_FIELDS)))
        .selectExpr(
            *STATEMENT_KEY, "stack(2, 0, title, 2, total) AS (section, raw_text)"
        )
    )
    records = body.select(*STATEMENT_KEY, *RECORD_ORDER).unionByName(
        header_trailer, allowMissingColumns=True
    )
    return records.withColumn("file_name", _file_name())

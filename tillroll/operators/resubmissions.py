"""Detection of duplicate orders entered under different order numbers.

An order's content is its set of (item, quantity, amount) tuples. Building that set for every order
would shuffle all lines, so orders are pre-filtered by their min and max line hash. These match for
identical content, are unaffected by duplicate lines, and support map-side aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, parse_day
from tillroll.functions.hashing import set_fingerprint
from tillroll.operators.joins import (
    HotKeys,
    as_build_side,
    join_stored,
    join_aggregated,
    salted_join,
)
from tillroll.sources.schemas import HEADER_SCHEMA, ORDER_KEY
from tillroll.sources.workspace import materialize

_LINE_CONTENT_COLUMNS = ("item_id", "quantity", "amount")
_LOCATION_DATE_KEY = ("location_id", "date_id")


def _find_duplicate_candidates(
    headers: DataFrame, lines: DataFrame, min_size: int
) -> DataFrame:
    """Return distinct headers that match another header on location, date and min/max line hash."""
    min_hash = F.min(F.xxhash64(*_LINE_CONTENT_COLUMNS))
    max_hash = F.max(F.xxhash64(*_LINE_CONTENT_COLUMNS))
    signatures = (
        lines.groupBy(*ORDER_KEY)
        .agg(
            F.xxhash64(min_hash, max_hash).alias("outline"),
            (min_hash < max_hash).alias("several"),
        )
        .where(F.col("several") | F.lit(min_size < 2))
    )
    valid_headers = headers.withColumn(
        "date_id", format_iso_date(parse_day(F.col("date_id")))
    ).dropna()
    joined = salted_join(
        valid_headers,
        as_build_side(signatures, signatures),
        ORDER_KEY,
        hot_left=HotKeys(headers),
    )
    hashed_headers = materialize(
        joined.select(
            *HEADER_SCHEMA.names,
            F.xxhash64(*_LOCATION_DATE_KEY, "outline").alias("mark")
        )
    )
    duplicate_hashes = materialize(
        hashed_headers.groupBy("mark").count().where("count > 1").select("mark")
    )
    return (
        join_stored(hashed_headers, duplicate_hashes, ["mark"], "left_semi")
        .drop("mark")
        .distinct()
    )


def resubmitted_orders(
    headers: DataFrame, lines: DataFrame, min_size: int
) -> DataFrame:
    """Return orders that duplicate the location, date and content of a lower-numbered order."""
    candidates = materialize(_find_duplicate_candidates(headers, lines, min_size))
    fingerprints = materialize(
        join_stored(
            lines, candidates.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
        )
        .select(*ORDER_KEY, *_LINE_CONTENT_COLUMNS)
        .distinct()
        .groupBy(*ORDER_KEY)
        .agg(
            set_fingerprint(*_LINE_CONTENT_COLUMNS).alias("content"),
            F.count("*").cast("int").alias("size"),
        )
        .where(F.col("size") >= min_size)
    )
    orders = join_stored(candidates, fingerprints, ORDER_KEY)
    dedup_key = [*_LOCATION_DATE_KEY, "content", "size"]
    first_orders = orders.groupBy(*dedup_key).agg(
        F.min("order_number").alias("first_order_number")
    )
    return (
        join_aggregated(orders, first_orders, dedup_key)
        .where("order_number > first_order_number")
        .select(
            *HEADER_SCHEMA.names,
            "first_order_number",
            F.col("size").alias("content_size")
        )
    )

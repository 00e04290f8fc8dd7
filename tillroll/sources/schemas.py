"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: type[DataType]) -> list[StructField]:
    return [StructField(name, data_type()) for name, data_type in types.items()]


CALENDAR_NUMBERS = (
    "yearmonth",
    "the_year",
    "the_month",
    "the_day",
    "the_weekday",
    "the_week",
    "the_quarter",
    "the_period",
    "half_month",
)

HEADER_SCHEMA = StructType(
    _fields(order_number=StringType, location_id=StringType, date_id=StringType)
)
LINE_SCHEMA = StructType(
    _fields(
        order_number=StringType,
        row_num=IntegerType,
        item_id=StringType,
        quantity=IntegerType,
        price=DoubleType,
        amount=DoubleType,
    )
)
CALENDAR_SCHEMA = StructType(
    _fields(date_id=StringType, **dict.fromkeys(CALENDAR_NUMBERS, IntegerType))
)
TEXT_LINE_SCHEMA = StructType(
    _fields(file_name=StringType, line_no=LongType, raw_text=StringType)
)

ORDER_KEY = ("order_number",)
LINE_KEY = ("order_number", "row_num")
SALES_COLUMNS = (*LINE_SCHEMA.names, "location_id", "date_id")
FACT_COLUMNS = (*SALES_COLUMNS, *CALENDAR_NUMBERS)

_CHANGE_FIELDS = _fields(
    change_id=LongType,
    batch_no=IntegerType,
    changed_at=TimestampNTZType,
    cancelled=BooleanType,
)
_MESSAGE_FIELDS = _fields(
    message_id=LongType, sent_at=TimestampNTZType, received_at=TimestampNTZType
)

SCHEMAS = {
    "order_headers": HEADER_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "calendar_days": CALENDAR_SCHEMA,
    "line_batches": StructType(LINE_SCHEMA.fields + _fields(batch_no=IntegerType)),
    "header_changes": StructType(_CHANGE_FIELDS + HEADER_SCHEMA.fields),
    "header_csv": TEXT_LINE_SCHEMA,
    "line_csv": TEXT_LINE_SCHEMA,
    "calendar_csv": TEXT_LINE_SCHEMA,
    "header_feed": StructType(_MESSAGE_FIELDS + HEADER_SCHEMA.fields),
    "line_feed": StructType(_MESSAGE_FIELDS + LINE_SCHEMA.fields),
    "item_swaps": StructType(
        _fields(swap_id=LongType, location_id=StringType, date_id=StringType)
        + _fields(item_id=StringType, offered_id=StringType, accepted=BooleanType)
    ),
}


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string. Unlike ``toDDL``, this does not require a session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)

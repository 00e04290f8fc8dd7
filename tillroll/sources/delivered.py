"""Parsing and validation of raw CSV files, which are unquoted and may be malformed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.dates import format_iso_date, parse_day
from tillroll.functions.fields import parse_decimal, parse_integer, parse_text
from tillroll.sources.schemas import (
    CALENDAR_SCHEMA,
    HEADER_SCHEMA,
    LINE_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize

ACCEPTED = "accepted"
SKIPPED = "skipped"

_PARSERS = {
    StringType(): parse_text,
    IntegerType(): parse_integer,
    DoubleType(): parse_decimal,
}


def _parse_field(field: StructField, raw_value: Column) -> Column:
    if field.name == "date_id":
        return format_iso_date(parse_day(raw_value))
    return _PARSERS[field.dataType](raw_value)


@dataclass(frozen=True)
class Layout:
    """A raw file layout: its source name, record schema and target table."""

    source: str
    record: StructType
    table: str

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Add typed columns and a validation ``verdict`` to (file_name, line_no, raw_text) rows.

        The first matching verdict applies, in this order: skipped (a blank line), field_count,
        bad_date, bad_number, accepted.
        """
        num_fields = len(self.record)
        split_df = raw_df.withColumn("parts", F.split("raw_text", ",", num_fields + 1))
        typed_df = split_df.withColumns(
            {
                field.name: _parse_field(field, F.trim(F.get("parts", index)))
                for index, field in enumerate(self.record)
            }
        )
        verdict = F.when(F.trim("raw_text") == "", SKIPPED)
        verdict = verdict.when(F.size("parts") != num_fields, "field_count")
        if "date_id" in self.record.names:
            verdict = verdict.when(F.isnull("date_id"), "bad_date")
        for field in self.record:
            if field.dataType != StringType():
                verdict = verdict.when(F.isnull(field.name), "bad_number")
        # The explode blocks predicate pushdown. Without it, a filter on the verdict would
        # re-evaluate the split for every field it checks.
        exploded_verdict = F.explode(F.array(verdict.otherwise(ACCEPTED)))
        return typed_df.withColumn("verdict", exploded_verdict).drop("parts")

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the records that passed validation."""
        return parsed_df.where(F.col("verdict") == ACCEPTED).select(*self.record.names)

    def accepted_by_file(self, parsed_df: DataFrame) -> DataFrame:
        """Return each valid row's source file and a canonical JSON ``record`` for comparison."""
        # Adding 0 normalises -0.0 to 0.0.
        fields = (
            F.col(f.name) + 0 if f.dataType == DoubleType() else f.name
            for f in self.record
        )
        record_json = F.to_json(F.struct(*fields)).alias("record")
        valid_df = parsed_df.where(F.col("verdict") == ACCEPTED)
        return valid_df.select(
            F.lit(self.source).alias("source_table"), "file_name", record_json
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return invalid rows with their file name, line number, raw text and rejection reason."""
        return parsed_df.where(~F.col("verdict").isin(ACCEPTED, SKIPPED)).select(
            F.lit(self.source).alias("source_table"),
            *TEXT_LINE_SCHEMA.names,
            F.col("verdict").alias("reason"),
        )

    def load(self, parsed_df: DataFrame, out_dir: str) -> DataFrame:
        """Overwrite the target and quarantine tables under ``out_dir``, parsing each line once."""
        is_rejected = F.col("verdict") != ACCEPTED
        quarantine_cols = (
            F.when(is_rejected, F.col(name)).alias(name)
            for name in TEXT_LINE_SCHEMA.names
        )
        output_df = parsed_df.where(F.col("verdict") != SKIPPED).select(
            *self.record.names,
            *quarantine_cols,
            F.when(is_rejected, F.col("verdict")).alias("reason"),
        )
        target_table = Table(
            parsed_df.sparkSession, f"{out_dir}/{self.table}"
        ).replace_and_quarantine(
            output_df,
            columns=self.record.names,
            quarantine=Table(
                parsed_df.sparkSession, f"{out_dir}/{self.table}_quarantine"
            ),
            quarantine_columns=TEXT_LINE_SCHEMA.names,
        )
        return target_table.read()


HEADER_FILES = Layout("header_csv", HEADER_SCHEMA, "order_headers")
LINE_FILES = Layout("line_csv", LINE_SCHEMA, "order_lines")
CALENDAR_FILES = Layout("calendar_csv", CALENDAR_SCHEMA, "calendar_days")
LAYOUTS = (HEADER_FILES, LINE_FILES, CALENDAR_FILES)


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to a batch or streaming text DataFrame."""
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.url_decode(encoded_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_text"),
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Replace the path and split columns from ``with_source_metadata`` with a per-file ``line_no``.

    Large files stay distributed across their splits: only per-split line counts are aggregated.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = materialize(df.withColumn("position", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        indexed_df.groupBy(*split_keys)
        .agg(F.max("position").alias("last"), F.count("*").alias("lines"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("offset"),
        )
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    other_cols = df.drop(*split_keys, "file_name").columns
    return indexed_df.join(offsets_df, split_keys).select(
        "file_name", line_no, *other_cols
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as (file_name, line_no, raw_text) rows."""
    return with_line_numbers(
        with_source_metadata(spark.read.text(path, recursiveFileLookup=True))
    )

"""Streaming ingestion of delivered files, feed messages and header changes into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import format_iso_date
from tillroll.functions.hashing import BUCKET
from tillroll.functions.money import sum_of_any_size
from tillroll.operators.corrections import current_headers, with_default_change_columns
from tillroll.operators.joins import join_stored
from tillroll.operators.maintenance import merge_header_changes, merge_header_history
from tillroll.sources.delivered import ACCEPTED, LINE_FILES, SKIPPED, with_line_numbers
from tillroll.sources.schemas import (
    HEADER_SCHEMA,
    LINE_SCHEMA,
    SCHEMAS,
    schema_to_ddl,
    empty_dataframe,
)
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize
from tillroll.streaming.feeds import (
    LINES,
    has_valid_event_time,
    read_inbox,
    read_text_inbox,
)
from tillroll.streaming.intake import MessageBatch, consume_feeds
from tillroll.streaming.sinks import append_idempotently, process_micro_batches

CURRENT_HEADERS = "current_headers"

_LEDGER_SCHEMA = (
    "file_name string, skipped bigint, accepted bigint, rejected bigint, amount double"
)
_HISTORY_SCHEMA = (
    "change_id bigint, order_number string, location_id string, date_id string, cancelled boolean, "
    "version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _compute_control_totals(parsed_df: DataFrame) -> DataFrame:
    is_skipped = F.col("verdict") == SKIPPED
    is_accepted = F.col("verdict") == ACCEPTED
    return parsed_df.groupBy("file_name").agg(
        F.count_if(is_skipped).alias("skipped"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_skipped & ~is_accepted).alias("rejected"),
        sum_of_any_size(F.when(is_accepted, F.col("amount"))).alias("amount"),
    )


def ingest_line_files(
    spark: SparkSession, inbox: str, out_dir: str, plain_text: bool = False
) -> DataFrame:
    """Ingest each line file in ``<inbox>/line_csv`` exactly once and return the file ledger.

    Files must arrive complete, either as Parquet rows of (file_name, line_no, raw_text) or, with
    ``plain_text``, as raw text. File names already in the ledger are skipped.
    """
    lines_table = Table(spark, f"{out_dir}/ingested_lines")
    quarantine_table = Table(spark, f"{out_dir}/ingested_lines_quarantine")
    ledger_table = Table(spark, f"{out_dir}/file_ledger").create(_LEDGER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_line_numbers(batch_df) if plain_text else batch_df
        entries_df = materialize(
            _compute_control_totals(parsed_df).join(
                ledger_table.read(), "file_name", "left_anti"
            )
        )
        new_df = join_stored(parsed_df, entries_df, ["file_name"], "left_semi")
        run_concurrently(
            spark,
            lambda: append_idempotently(
                lines_table, LINE_FILES.accepted(new_df), batch_id
            ),
            lambda: append_idempotently(
                quarantine_table, LINE_FILES.rejected(new_df), batch_id
            ),
        )
        # Update the ledger last so that a retry still treats these files as new.
        append_idempotently(ledger_table, entries_df, batch_id)

    raw_stream = (read_text_inbox if plain_text else read_inbox)(
        spark, inbox, "line_csv"
    )
    process_micro_batches(
        LINE_FILES.parse(raw_stream), out_dir, "file_ledger", process_batch
    )
    return ledger_table.read()


def land_line_feed(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Ingest each line message exactly once, quarantining those with an invalid event time."""
    schema_ddl = schema_to_ddl(SCHEMAS[LINES])
    lines_table = Table(spark, f"{out_dir}/landed_lines", "received_date")
    lines_table.create(f"{schema_ddl}, received_date string")
    quarantine_table = Table(spark, f"{out_dir}/untimely_lines").create(schema_ddl)

    def process_batch(batch: MessageBatch) -> None:
        lines = batch.of(LINES)
        dated_df = lines.withColumn(
            "received_date", format_iso_date(F.col("received_at"))
        )
        run_concurrently(
            spark,
            lambda: append_idempotently(
                lines_table, dated_df.where(has_valid_event_time()), batch.batch_id
            ),
            lambda: append_idempotently(
                quarantine_table, lines.where(~has_valid_event_time()), batch.batch_id
            ),
        )

    consume_feeds(spark, inbox, [LINES], out_dir, "landed_lines", process_batch)
    return lines_table.read().select(
        "message_id", "sent_at", *LINE_SCHEMA.names, "received_date"
    )


def follow_header_changes(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Merge change records from ``<inbox>/header_changes`` into the current headers table."""
    headers_table = Table(spark, f"{out_dir}/{CURRENT_HEADERS}")
    headers_table.create(
        with_default_change_columns(empty_dataframe(spark, HEADER_SCHEMA)).schema
    )
    quarantine_table = Table(spark, f"{out_dir}/header_changes_quarantine")

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        append_idempotently(
            quarantine_table, changes_df.where("order_number IS NULL"), batch_id
        )
        merge_header_changes(headers_table, changes_df)

    process_micro_batches(
        read_inbox(spark, inbox, "header_changes"),
        out_dir,
        CURRENT_HEADERS,
        process_batch,
    )
    return current_headers(headers_table.read())


def keep_header_history(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Merge change records from ``<inbox>/header_changes`` into an SCD Type 2 history table."""
    history_table = Table(spark, f"{out_dir}/header_history").create(_HISTORY_SCHEMA)
    change_log_table = Table(spark, f"{out_dir}/header_change_log", BUCKET)

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        merge_header_history(history_table, change_log_table, changes_df)

    process_micro_batches(
        read_inbox(spark, inbox, "header_changes"),
        out_dir,
        "header_history",
        process_batch,
    )
    return history_table.read()

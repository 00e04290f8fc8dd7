"""Stream readers for the till feeds and other landing directories, plus event-time validation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.dates import interval
from tillroll.sizing import shuffle_partitions, split_bytes
from tillroll.sources.delivered import with_source_metadata
from tillroll.sources.folder import Folder
from tillroll.sources.schemas import SCHEMAS

HEADERS, LINES = "header_feed", "line_feed"
# A larger gap between sent_at and received_at means the message is too late or its clock is wrong.
MAX_CLOCK_SKEW = timedelta(hours=24)
# A line matches a header of the same order if their send times differ by at most this much.
MAX_SEND_TIME_GAP = timedelta(hours=1)


def _create_stream_reader(
    spark: SparkSession, inbox: str, table: str, bounded: bool
) -> DataStreamReader:
    folder = Folder(spark, inbox)
    folder.make(table)
    # Raise maxFileAge: by default Spark skips new files with a modification time over a week old.
    reader = spark.readStream.options(
        path=f"{folder.uri}/{table}", recursiveFileLookup=True, maxFileAge="36500d"
    )
    max_bytes = shuffle_partitions(spark) * split_bytes(spark)
    return reader.option("maxBytesPerTrigger", max_bytes) if bounded else reader


def read_inbox(
    spark: SparkSession, inbox: str, table: str, bounded: bool = True
) -> DataFrame:
    """Stream Parquet files from ``<inbox>/<table>/`` and its subdirectories.

    If ``bounded``, micro-batches are limited to the size of one file split per shuffle partition.
    """
    return _create_stream_reader(spark, inbox, table, bounded).load(
        format="parquet", schema=SCHEMAS[table]
    )


def read_text_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the lines of text files from ``<inbox>/<table>/`` and its subdirectories."""
    return with_source_metadata(
        _create_stream_reader(spark, inbox, table, bounded=True).load(format="text")
    )


def arrival_delay() -> Column:
    """Return the delay between sending and receipt; negative if the sender's clock runs ahead."""
    return F.col("received_at") - F.col("sent_at")


def has_valid_event_time() -> Column:
    """Check whether ``sent_at`` is within ``MAX_CLOCK_SKEW`` of ``received_at``."""
    return F.abs(arrival_delay()) <= interval(MAX_CLOCK_SKEW)

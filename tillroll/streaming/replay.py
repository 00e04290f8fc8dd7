"""Replay archived tables through the streaming jobs for backfills and rebuilds.

An archive is split into deliveries that are moved to the job's inbox one at a time, and the job
resumes from its checkpoint for each. This preserves the original stream order and bounds the size
of each micro-batch and its resulting state. The inbox also records what has been delivered, so
subsequent calls deliver only the rows added to the archive since.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.joins import join_stored
from tillroll.session import is_local
from tillroll.sizing import shuffle_partitions
from tillroll.sources.folder import Folder
from tillroll.sources.workspace import materialize

# Takes (spark, inbox, out_dir), processes the available files and returns the current result.
StreamJob = Callable[[SparkSession, str, str], DataFrame]

_ROWS_PER_TASK = 500_000
_SAMPLED_ROWS_PER_DELIVERY = 1000
# Join key used to match each archive's rows against the inbox.
_ID_COLUMN_BY_TABLE = {
    "header_feed": "message_id",
    "line_feed": "message_id",
    "header_changes": "change_id",
    "line_csv": "file_name",
}


def _find_undelivered_rows(folder: Folder, table: str, archive: DataFrame) -> DataFrame:
    """Return the archive rows that are not yet in the inbox."""
    if not folder.names_in(f"inbox/{table}"):
        return archive
    reader = archive.sparkSession.read.schema(archive.schema).option(
        "recursiveFileLookup", True
    )
    delivered_ids = (
        reader.parquet(f"{folder.uri}/inbox/{table}")
        .select(_ID_COLUMN_BY_TABLE[table])
        .distinct()
    )
    return materialize(
        join_stored(archive, delivered_ids, delivered_ids.columns, "left_anti")
    )


def _estimate_rows_per_delivery(spark: SparkSession) -> int:
    """Estimate the target row count per delivery from the available parallelism.

    On a cluster, use the shuffle partition count because executors may not have started yet.
    """
    cores = spark.sparkContext.defaultParallelism
    return _ROWS_PER_TASK * (cores if is_local(spark) else shuffle_partitions(spark))


def _compute_delivery_boundaries(
    archives: Sequence[DataFrame], sort_key: Column, num_deliveries: int | None
) -> list[float]:
    """Return the ``sort_key`` quantiles that split the archives into similarly sized deliveries."""
    sort_values = reduce(
        DataFrame.union, (df.select(sort_key.alias("at")) for df in archives)
    )
    row_count = max(sort_values.count(), 1)
    if num_deliveries is None:
        num_deliveries = max(
            2,
            math.ceil(
                row_count / _estimate_rows_per_delivery(sort_values.sparkSession)
            ),
        )
    if num_deliveries < 2:
        return []
    sample = sort_values.sample(
        min(1.0, _SAMPLED_ROWS_PER_DELIVERY * num_deliveries / row_count), seed=0
    )
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    return sorted(
        set(sample.approxQuantile("at", probabilities, 0.01 / num_deliveries))
    )


def _with_delivery_number(
    df: DataFrame, sort_key: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add a ``delivery`` number column, zero-padded so that partition folders sort in order."""
    if not boundaries:
        return df.withColumn("delivery", F.lit("0"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="at", outputCol="range"
    )
    delivery = F.lpad(F.col("range").cast("int").cast("string"), 6, "0").alias(
        "delivery"
    )
    return bucketizer.transform(df.withColumn("at", sort_key)).select(
        *df.columns, delivery
    )


def _stage_deliveries(
    folder: Folder,
    archives: Mapping[str, DataFrame],
    sort_key: Column,
    num_deliveries: int | None,
) -> None:
    """Split new rows into deliveries and stage them in the next folder under ``undelivered``."""
    archives = {
        table: _find_undelivered_rows(folder, table, df)
        for table, df in archives.items()
    }
    if all(df.isEmpty() for df in archives.values()):
        return
    boundaries = _compute_delivery_boundaries(
        list(archives.values()), sort_key, num_deliveries
    )
    temp_dir = f"_staging-{uuid.uuid4().hex}"

    def write_deliveries(table: str) -> None:
        numbered_df = _with_delivery_number(archives[table], sort_key, boundaries)
        numbered_df.write.parquet(
            f"{folder.uri}/{temp_dir}/{table}", partitionBy="delivery"
        )

    spark = next(iter(archives.values())).sparkSession
    run_concurrently(spark, *(partial(write_deliveries, table) for table in archives))
    folder.make("undelivered")
    folder.rename(temp_dir, f"undelivered/{len(folder.names_in('undelivered')):06d}")


def _move_deliveries_to_inbox(folder: Folder, tables: Sequence[str]) -> Iterator[None]:
    """Move the staged deliveries into the inbox, yielding after each."""
    for run_id in folder.names_in("undelivered")[-1:]:
        staging_dir = f"undelivered/{run_id}"
        pending_deliveries = {
            name
            for table in tables
            for name in folder.names_in(f"{staging_dir}/{table}")
        }
        for delivery in sorted(pending_deliveries):
            for table in tables:
                if folder.has(source := f"{staging_dir}/{table}/{delivery}"):
                    folder.make(f"inbox/{table}")
                    folder.rename(source, f"inbox/{table}/{run_id}-{delivery}")
            yield


def replay(
    job: StreamJob,
    archives: Mapping[str, DataFrame],
    sort_key: Column,
    out_dir: str,
    num_deliveries: int | None = None,
) -> DataFrame:
    """Run ``job`` over the archives in ascending numeric ``sort_key`` order and return its result.

    Rows with the same ``sort_key`` are delivered together. By default, ``num_deliveries`` is
    derived from the archive and cluster sizes. An interrupted replay resumes where it stopped,
    then delivers any messages, changes or files that have been added to the archives.
    """
    spark = next(iter(archives.values())).sparkSession
    folder = Folder(spark, out_dir)
    inbox = f"{folder.uri}/inbox"
    for _ in _move_deliveries_to_inbox(folder, list(archives)):
        job(spark, inbox, folder.uri)
    _stage_deliveries(folder, archives, sort_key, num_deliveries)
    results = [
        job(spark, inbox, folder.uri)
        for _ in _move_deliveries_to_inbox(folder, list(archives))
    ]
    return results[-1] if results else job(spark, inbox, folder.uri)

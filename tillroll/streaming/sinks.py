"""Write streams to tables with exactly-once semantics across restarts.

Each query processes the available files and then stops. Its checkpoint is stored alongside its
tables, so rerunning the job with the same output folder resumes the query.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import empty_dataframe
from tillroll.sources.table import Table
from tillroll.sources.workspace import scratch_space


def process_micro_batches(
    stream: DataFrame,
    out_dir: str,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID.

    The callback must tolerate a retry of the last batch. Each batch is computed once and cached,
    so the callback may read it many times or not at all. Any data the callback materializes is
    deleted when it returns.
    """
    # A union inherits its left side's session, so ``process_batch`` plans with the caller's config.
    empty_df = empty_dataframe(stream.sparkSession, stream.schema)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.format("noop").mode("append").save()
            with scratch_space():
                process_batch(empty_df.union(batch), batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle_batch).trigger(availableNow=True)
    query = writer.option(
        "checkpointLocation", f"{out_dir}/checkpoints/{checkpoint_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_uncommitted_batch(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has yet to be committed to the table."""
    return batch_id > table.progress.get("micro_batch", -1)


def append_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless an earlier attempt already committed it."""
    if is_uncommitted_batch(table, batch_id):
        table.append(df, micro_batch=batch_id)


def merge_idempotently(
    table: Table,
    df: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> list:
    """Rewrite the partitions affected by ``df``, applying ``merge`` to their existing and new rows.

    Return the affected partition values, even if an earlier attempt already committed the batch.
    """
    (partition_values,) = df.agg(F.collect_set(table.partition_by)).first()
    if is_uncommitted_batch(table, batch_id):
        affected_partitions = table.partitions(partition_values)
        table.rewrite(
            affected_partitions,
            merge(affected_partitions.rows.unionByName(df)),
            micro_batch=batch_id,
        )
    return partition_values

"""Export sorted records to named text files for systems outside Spark.

A single file may hold a large share of the records, so they are range-partitioned, sorted and
written as chunks across the cluster. One task per file then only has to concatenate the bytes.
Chunk offsets are saved so that each file can also be read back in parallel.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import add_library_to_worker_path
from tillroll.sizing import shuffle_partitions
from tillroll.sources.folder import Folder, resolve_task_filesystem
from tillroll.sources.workspace import materialize, scratch_folder, scratch_space

_CHUNK_SCHEMA = (
    "file_name string, part long, source string, start long, size long, records long"
)


def _write_chunks(
    scratch: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_task_filesystem(scratch)
    scratch_name = uuid.uuid4().hex
    with fs.open_output_stream(f"{path}/{scratch_name}") as stream:
        for batch in batches:
            run_ends, chunks = (
                pc.run_end_encode(batch["file_name"]).run_ends.to_pylist(),
                [],
            )
            for start, end in zip([0, *run_ends], run_ends):
                data = "\n".join(
                    [*batch["raw_text"][start:end].to_pylist(), ""]
                ).encode()
                chunk_key = {
                    name: batch[name][start].as_py() for name in ("file_name", "part")
                }
                byte_range = {
                    "source": scratch_name,
                    "start": stream.tell(),
                    "size": len(data),
                }
                chunks.append(chunk_key | byte_range | {"records": end - start})
                stream.write(data)
            yield pa.RecordBatch.from_pylist(chunks)


def _concatenate_chunks(scratch: str, folder: str, chunks: pa.Table) -> pa.Table:
    """Concatenate chunks into a temporary file and rename it on completion. Safe to retry."""
    (scratch_fs, scratch_path), (target_fs, target_path) = resolve_task_filesystem(
        scratch
    ), resolve_task_filesystem(folder)
    temp_path = f"{target_path}/.{uuid.uuid4().hex}"
    with target_fs.open_output_stream(temp_path) as stream:
        for chunk in chunks.sort_by("offset").to_pylist():
            with scratch_fs.open_input_file(
                f"{scratch_path}/{chunk['source']}"
            ) as source:
                stream.write(source.read_at(chunk["size"], chunk["start"]))
    target_fs.move(temp_path, f"{target_path}/{chunk['file_name']}")
    return pa.table(
        {"file_name": [chunk["file_name"]], "records": [pc.sum(chunks["records"])]}
    )


def _read_chunks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_task_filesystem(folder)
    for batch in batches:
        labels = batch.drop_columns(["file_name", "offset", "size", "before"])
        for index, chunk in enumerate(batch.to_pylist()):
            with fs.open_input_file(f"{path}/{chunk['file_name']}") as file:
                data = file.read_at(chunk["size"], chunk["offset"])
            byte_values = np.frombuffer(data, np.uint8)
            in_quotes = np.logical_xor.accumulate(byte_values == ord('"'))
            record_ends = np.flatnonzero(
                (byte_values == ord("\n")) & ~in_quotes
            ).tolist()
            raw_records = [
                data[start + 1 : end].decode()
                for start, end in zip([-1, *record_ends], record_ends)
            ]
            record_numbers = np.arange(1, len(raw_records) + 1) + chunk["before"]
            records = labels.take(np.full(len(raw_records), index)).append_column(
                "record_no", record_numbers
            )
            yield records.append_column("raw_text", pa.array(raw_records, pa.string()))


def write_files(
    df: DataFrame, folder: str, label_cols: Sequence[str], sort_cols: Sequence[str]
) -> None:
    """Write each ``raw_text`` as a UTF-8 line to its ``file_name`` in a new ``folder``.

    ``label_cols`` hold file-level metadata. Once all files are complete, a ``manifest`` Parquet
    table is written with each file's labels and ``records`` count.
    """
    spark = df.sparkSession
    add_library_to_worker_path(spark)
    target = Folder(spark, folder)
    target.make("")
    with scratch_space():
        scratch_uri = Folder(spark, scratch_folder(spark)).absolute_uri
        target_uri = target.absolute_uri
        sorted_df = (
            df.repartitionByRange("file_name", *sort_cols)
            .sortWithinPartitions("file_name", *sort_cols)
            .select("file_name", "raw_text", F.spark_partition_id().alias("part"))
        )
        cumulative_window = Window.partitionBy("file_name").orderBy("part", "start")
        chunks_df = materialize(
            sorted_df.mapInArrow(partial(_write_chunks, scratch_uri), _CHUNK_SCHEMA)
            .withColumn("offset", F.sum("size").over(cumulative_window) - F.col("size"))
            .withColumn(
                "before", F.sum("records").over(cumulative_window) - F.col("records")
            )
        )

        def assemble_file(file_chunks: pa.Table) -> pa.Table:
            return _concatenate_chunks(scratch_uri, target_uri, file_chunks)

        file_labels_df = materialize(df.select("file_name", *label_cols).distinct())
        offsets_df = chunks_df.select("file_name", "offset", "size", "before")
        file_labels_df.join(offsets_df, "file_name").write.parquet(
            f"{target_uri}/pieces"
        )
        chunks_by_file = chunks_df.repartition(
            shuffle_partitions(spark), "file_name"
        ).groupBy("file_name")
        written_files_df = chunks_by_file.applyInArrow(
            assemble_file, "file_name string, records long"
        )
        file_labels_df.join(materialize(written_files_df), "file_name").write.parquet(
            f"{target_uri}/manifest"
        )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, ``record_no`` and ``raw_text`` of each record written by ``write_files``.

    Newlines inside double quotes are treated as part of the record.
    """
    add_library_to_worker_path(spark)
    uri = Folder(spark, folder).absolute_uri
    chunks_df = spark.read.parquet(f"{uri}/pieces").repartition(
        shuffle_partitions(spark)
    )
    labels_df = chunks_df.drop("file_name", "offset", "size", "before")
    schema = labels_df.selectExpr(
        "*", "bigint(NULL) AS record_no", "string(NULL) AS raw_text"
    ).schema
    return chunks_df.mapInArrow(partial(_read_chunks, uri), schema)

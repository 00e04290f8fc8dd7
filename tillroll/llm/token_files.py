"""Read and write a tokenised corpus as Simple-8b binary files, sorted by document id.

Each task writes one id range to a file as a sequence of frames. All values are little-endian:

    "S8BF", document count (u32), body size in bytes (u64), CRC-32 of the body (u32)
    body: id (i64), null-id flag (u8) and token count (u32) for each document,
          followed by the tokens of all documents in the frame (``simple8b.PackedIds``)

Each task attempt writes to a unique file name. The ``manifest`` table is committed last and lists
the valid files, so orphan files from failed or duplicate task attempts are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_list_array, lengths_to_offsets
from tillroll.llm.blocks import split_into_blocks, map_partitions, text_of
from tillroll.llm.bpe import token_ids_column, token_ids_field
from tillroll.llm.simple8b import PackedIds
from tillroll.sizing import shuffle_partitions
from tillroll.sources.folder import Folder, resolve_task_filesystem

Encoder = Callable[[pa.Array], pa.ListArray]

_MAGIC = b"S8BF"
_FRAME_HEADER = struct.Struct("<4sIQI")
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_FRAME_TEXT_BYTES = 4 * 2**20
_FILE_FIELDS = "part int, file string, first_doc_id long, n_docs long, n_tokens long"


def _encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
) -> bytes:
    index = np.zeros(len(lengths), _INDEX_ENTRY)
    index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    index["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    index["n_tokens"] = lengths
    body = index.tobytes() + PackedIds.pack(token_ids).to_bytes()
    return _FRAME_HEADER.pack(_MAGIC, len(index), len(body), zlib.crc32(body)) + body


def read_frames(stream) -> Iterator[tuple[np.ndarray, PackedIds]]:
    """Yield the document index and tokens of each frame in an open file. Does not require Spark."""
    while header := stream.read(_FRAME_HEADER.size):
        magic, n_docs, size, checksum = _FRAME_HEADER.unpack(
            header.ljust(_FRAME_HEADER.size)
        )
        if magic != _MAGIC or zlib.crc32(body := stream.read(size)) != checksum:
            raise ValueError("the token file is damaged")
        index = np.frombuffer(body, _INDEX_ENTRY, n_docs)
        yield index, PackedIds.from_bytes(body[index.nbytes :])


def _write_file(
    folder: str, encode: Encoder, end_id: int, batches: Iterator
) -> Iterator[list]:
    blocks = (
        block
        for batch in batches
        for block in split_into_blocks(batch.columns, _FRAME_TEXT_BYTES)
    )
    if (first_block := next(blocks, None)) is None:
        return
    first_doc_id = first_block[1][0].as_py()
    partition_id = first_block[2][0].as_py()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    filesystem, path = resolve_task_filesystem(folder)
    n_docs = n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
        for texts, doc_ids, _ in chain([first_block], blocks):
            token_ids, offsets = from_list_array(encode(texts))
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            stream.write(_encode_frame(doc_ids, token_ids, np.diff(offsets) + 1))
            n_docs, n_tokens = n_docs + len(texts), n_tokens + len(token_ids)
    yield [[partition_id], [file_name], [first_doc_id], [n_docs], [n_tokens]]


def _read_files(folder: str, packed: bool, batches: Iterator) -> Iterator[list]:
    filesystem, path = resolve_task_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with filesystem.open_input_stream(f"{path}/{entry['file']}") as stream:
            for index, tokens in read_frames(stream):
                offsets = lengths_to_offsets(index["n_tokens"])
                doc_ids = pa.array(index["doc_id"].copy(), mask=index["no_id"].copy())
                token_ids = token_ids_column(tokens.unpack(), offsets, packed)
                yield [doc_ids, start + offsets[:-1], np.diff(offsets), token_ids]
                start += tokens.count
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(f"the token file {entry['file']} is incomplete")


def write_tokens(docs: DataFrame, folder: str, encode: Encoder, end_id: int) -> None:
    """Write each document's tokens followed by ``end_id``, one file per shuffle partition.

    ``folder`` must be on storage shared by all executors and writable by pyarrow, and must not
    contain a committed corpus. Null or empty text is written as ``end_id`` alone. Null document ids
    sort first, and rows with the same id are ordered by the hash of their text.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names_in("manifest"):
        raise FileExistsError(f"{target.uri} already holds token files")
    target.make("data")
    df = docs.select(text_of().alias("text"), F.col("doc_id").cast("long"))
    # The input partition id is only a salt, to reduce skew from heavily duplicated rows.
    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sorted_df = (
        df.repartitionByRange(shuffle_partitions(spark), "doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("text", "doc_id", F.spark_partition_id().alias("part"))
    )
    write_partition = partial(
        _write_file, f"{target.absolute_uri}/data", encode, end_id
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest = map_partitions(sorted_df, write_partition, _FILE_FIELDS).withColumn(
        "start", start
    )
    manifest.write.mode("append").parquet(f"{target.uri}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read a tokenised corpus as (doc_id, start, n_tokens, token_ids), verifying checksums.

    ``start`` is the document's global token offset. For ``packed``, see ``bpe.token_ids_field``.
    """
    uri = Folder(spark, folder).absolute_uri
    manifest = spark.read.schema(f"{_FILE_FIELDS}, start long").parquet(
        f"{uri}/manifest"
    )
    files = manifest.repartition(max(manifest.count(), 1))
    schema = f"doc_id long, start long, n_tokens long, {token_ids_field(packed)}"
    return map_partitions(files, partial(_read_files, f"{uri}/data", packed), schema)

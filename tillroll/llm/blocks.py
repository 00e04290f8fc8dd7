"""Apply vectorized Python functions to a DataFrame in blocks of text to bound task memory."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, find_run_offsets
from tillroll.session import add_library_to_worker_path

BLOCK_BYTES = 2 * 2**20
_MEMO_BYTES = 48 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A multiple of every operator's block size. Each task holds several off-heap copies of a batch.
_BATCH_BYTES = 6 * BLOCK_BYTES

# Takes the columns of a block as Arrow arrays, and returns columns as Arrow or NumPy arrays.
BlockFunction = Callable[..., Sequence]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]


def text_of(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def broadcast_function(spark: SparkSession, function: Callable) -> Broadcast:
    """Broadcast a function and the fixed-size model it captures, once per Python worker.

    Also caps the session's Arrow batch size, unless the user has already configured it.
    """
    add_library_to_worker_path(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    return spark.sparkContext.broadcast(function)


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain an operator's peak allocation."""
    pa.default_memory_pool().release_unused()


def split_into_blocks(
    columns: Sequence[pa.Array], size: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield blocks of whole rows with about ``size`` bytes or list elements in the first column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    lengths = length_fn(columns[0]).fill_null(0).to_numpy()
    block_offsets = find_run_offsets(lengths_to_offsets(lengths)[:-1] // size)
    for start, end in zip(block_offsets, block_offsets[1:]):
        yield [column[start:end] for column in columns]


def parse_arrow_schema(fields: str) -> pa.Schema:
    """Parse a Spark DDL string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(fields))


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    typed_columns = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def make_temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def add_computed_columns(
    rows: DataFrame,
    compute: BlockFunction,
    fields: str,
    inputs: Sequence[Column] = (),
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``fields`` by applying ``compute`` to ``inputs`` (default: ``text``).

    Only the input columns are sent to Python, and no shuffle is required.
    """
    broadcast_fn = broadcast_function(rows.sparkSession, compute)
    schema = parse_arrow_schema(fields)

    @F.arrow_udf(fields)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split_into_blocks(batch.flatten(), block_size):
                yield to_batch(broadcast_fn.value(*block), schema).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not rerun it in a filter on its result.
    result = compute_udf.asNondeterministic()(F.struct(*(inputs or [text_of()])))
    temp_name = make_temp_column_name()
    output_columns = {field: F.col(temp_name)[field] for field in schema.names}
    return (
        rows.withColumn(temp_name, result).withColumns(output_columns).drop(temp_name)
    )


def map_partitions(rows: DataFrame, work: PartitionFunction, fields: str) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition and return the resulting rows."""
    broadcast_fn = broadcast_function(rows.sparkSession, work)
    schema = parse_arrow_schema(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in broadcast_fn.value(batches):
            yield to_batch(columns, schema)
        _release_memory()

    return rows.mapInArrow(process_partition, fields)


def _apply_to_blocks(
    compute: BlockFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    return (
        compute(*block)
        for batch in batches
        for block in split_into_blocks(batch.columns)
    )


def map_blocks(rows: DataFrame, compute: BlockFunction, fields: str) -> DataFrame:
    """Map each block to any number of rows with ``compute``. The text column must come first."""
    return map_partitions(rows, partial(_apply_to_blocks, compute), fields)


class WordCache:
    """A size-limited cache that memoizes a function over arrays of distinct words.

    Frequent words tend to appear early, so the first entries are kept and never evicted.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = self._answers = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words is None:
            self._words, self._answers = words[:0], self._compute(words[:0])
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        result_indices = np.full(len(words), -1)
        result_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        results = pa.concat_arrays([self._answers, self._compute(new_words)])
        if results.nbytes + self._words.nbytes + new_words.nbytes <= _MEMO_BYTES:
            self._words, self._answers = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices)

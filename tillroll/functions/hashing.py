"""Hash bucketing, set fingerprints and bottom-k sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = "bucket"
# The partitioning of stored tables depends on this value, so it must not change.
_NUM_BUCKETS = 32


def hash_bucket(key: str) -> Column:
    """Return the hash bucket of a key, used to partition state tables."""
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("int").alias(BUCKET)


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit fingerprint."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [*columns, *(F.isnull(name) for name in columns)]
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), *hash_inputs)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), *hash_inputs)).alias("low"),
    )


def array_smallest(values: Column, count: int) -> Column:
    """Return the ``count`` smallest elements of an array."""
    return F.slice(F.sort_array(values), 1, count)


def bottom_k_sketch(elements: Column, seed: Column, k: int) -> Column:
    """Return the ``k`` smallest hashes of an array's elements, hashed with ``seed``.

    Two sets have the same sketch if the first ``k`` elements of their union, in hash order,
    belong to both. Partial sketches of a set can be merged with ``array_smallest``.
    """
    return array_smallest(
        F.transform(elements, lambda element: F.xxhash64(seed, element)), k
    )

"""A split block Bloom filter stored as a small table, for key sets too large to broadcast.

Each key sets one bit in every word of a single block (one table row). A membership test is
therefore one broadcast join, and the probed rows are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.sizing import broadcast_memory
from tillroll.sources.workspace import materialize

_WORDS = [f"_word_{index}" for index in range(8)]
# Size of a block's words plus its entry in a broadcast hash table.
_BLOCK_BYTES = 96
# The false positive rate is about 0.1% at the target load and about a third at the maximum load.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 32, 128


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its block."""
    rehashed = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(rehashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", one, shift)
        for word, shift in zip(_WORDS, shifts)
    }


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on ``key``, with false positives but no false negatives. Nulls never match."""

    key: Sequence[StructField]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter | None":
        """Build a filter from stored ``keys``.

        Return None if an effective filter would be too large to broadcast.
        """
        max_blocks = broadcast_memory(keys.sparkSession) // _BLOCK_BYTES
        if (
            not max_blocks
            or (key_count := keys.count()) > max_blocks * _MAX_KEYS_PER_BLOCK
        ):
            return None
        num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, max_blocks)
        # Each task sees few keys per block, so hashes are cheaper to shuffle than partial blocks.
        blocks = (
            keys.select(F.xxhash64(*keys.columns).alias("hash"))
            .withColumn("_filter_block", F.pmod("hash", F.lit(num_blocks)))
            .repartition("_filter_block")
            .groupBy("_filter_block")
            .agg(
                *(
                    F.bit_or(mask).alias(word)
                    for word, mask in _bit_masks(F.col("hash")).items()
                )
            )
        )
        return cls(keys.schema.fields, materialize(blocks), num_blocks)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._test(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter."""
        return self._test(df, "left_anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        # Cast to the filter's key types, since equal numbers of different types hash differently.
        key_columns = [F.col(field.name).try_cast(field.dataType) for field in self.key]
        key_hash = F.xxhash64(*key_columns)
        conditions = [
            F.col("_filter_block") == F.pmod(key_hash, F.lit(self.size)),
            *(
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key_hash).items()
            ),
            *map(F.isnotnull, key_columns),
        ]
        return df.join(F.broadcast(self.blocks), reduce(and_, conditions), how)

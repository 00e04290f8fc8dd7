"""Shuffling very many small integer records as compressed parcels, one per sender and bucket.

As rows, such records would take several times the bytes of the text that they describe. A parcel
is sorted by its first column, which is stored as differences, and is compressed byte plane by byte
plane, where the zeros of small numbers lie together.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import find_run_offsets
from tillroll.llm.blocks import map_partitions

PARCEL_FIELDS = "bucket long, records long, planes long, parcel binary"


def pack_parcels(columns: np.ndarray, buckets: np.ndarray) -> list:
    """The ``PARCEL_FIELDS`` for up to seven 64-bit columns, given each record's bucket."""
    order = np.lexsort(
        [columns[0], buckets.astype(np.min_scalar_type(buckets.max(initial=0)))]
    )
    columns = columns.take(order, axis=1)
    cuts = find_run_offsets(buckets[order])
    firsts = columns[0, cuts[:-1]]
    columns[0, 1:] = np.diff(columns[0])
    columns[0, cuts[:-1]] = firsts
    used = np.flatnonzero(np.bitwise_or.reduce(columns, axis=1).view(np.uint8)).tolist()
    planes = np.empty((len(used), len(order)), np.uint8)
    for plane, number in zip(planes, used):
        plane[:] = columns[number // 8].view(np.uint8)[number % 8 :: 8]
    parcels = [
        pa.compress(planes[:, start:end].tobytes(), "zstd", asbytes=True)
        for start, end in zip(cuts, cuts[1:])
    ]
    flags = np.full(len(parcels), sum(1 << number for number in used))
    return [buckets[order[cuts[:-1]]], np.diff(cuts), flags, parcels]


def _unpack_parcel(width: int, records: int, planes: int, parcel: bytes) -> np.ndarray:
    used = np.flatnonzero(planes >> np.arange(8 * width) & 1)
    data = np.frombuffer(pa.decompress(parcel, len(used) * records, "zstd"), np.uint8)
    columns = np.zeros((width, records, 8), np.uint8)
    columns[used // 8, :, used % 8] = data.reshape(len(used), records)
    columns = columns.view(np.int64)[:, :, 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def _process_parcel_batches(
    width: int, work: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    parcels = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buckets = groupby(parcels, itemgetter(0))
    return work(
        np.hstack([_unpack_parcel(width, *row[1:]) for row in own])
        for _, own in buckets
    )


def map_buckets(
    parcels: DataFrame, width: int, work: Callable, fields: str
) -> DataFrame:
    """Deliver parcels. In each task, ``work`` gets the ``width`` columns bucket by bucket."""
    delivered = parcels.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(
        delivered, partial(_process_parcel_batches, width, work), fields
    )

"""Pack many small records into one row to reduce shuffle overhead.

A Spark row costs several times as much space and time as a twenty-byte record, so a chunk's records for the same
bucket are shuffled as a single row. Their bytes are transposed (grouped by position within the record), which lets
shuffle compression remove the redundant high bytes of ids and positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import binary_column, flat_bytes, concat_ranges, run_offsets
from spokehouse.llm.tasks import Columns

PACKED_SCHEMA = "bucket int, records binary"


def pack(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> Columns:
    """Hash-partition the records and pack each non-empty bucket into one row."""
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    record_size = records.itemsize
    offsets = run_offsets(buckets)
    planes = records.view(np.uint8).reshape(-1, record_size).T
    data = np.empty(records.nbytes, np.uint8)
    for plane, positions in zip(planes, _iter_byte_positions(offsets, record_size)):
        data[positions] = plane.take(order)
    return {
        "bucket": buckets[offsets[:-1]].astype(np.int32),
        "records": binary_column(data, offsets * record_size),
    }


def unpack(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode packed rows into an array of `dtype` records."""
    data, offsets = flat_bytes(rows["records"])
    record_size = dtype.itemsize
    records = np.empty_like(data)
    for plane, positions in zip(
        records.reshape(-1, record_size).T,
        _iter_byte_positions(offsets // record_size, record_size),
    ):
        plane[:] = data.take(positions)
    return records.view(dtype)


def _iter_byte_positions(offsets: np.ndarray, record_size: int) -> Iterator[np.ndarray]:
    """Yield the positions in the packed buffer of every record's first byte, then second byte, and so on.

    The same array is yielded each time and updated in place.
    """
    sizes = np.diff(offsets)
    positions = concat_ranges(offsets[:-1] * record_size, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(record_size):
        yield positions
        positions += strides

"""Pack many small fixed-size records into a few binary values for efficient shuffling.

Operators that emit one record per word would be dominated by Spark's per-row overhead. Instead, each task
buffers its records, pre-aggregates them by key, and emits one row per bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from clicktally.llm.arrays import to_binary_array, mix64, find_runs

PACKED_SCHEMA = "bucket long, records binary"

_RECORDS_PER_BUCKET = 150_000
_RECORDS_PER_BATCH = 800_000


def bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count large enough for each bucket to fit in task memory and to keep all cores busy."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(num_records / _RECORDS_PER_BUCKET),
    )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into bounded batches that are large enough to aggregate and pack efficiently."""
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += len(array)
        if num_buffered >= _RECORDS_PER_BATCH:
            batch = np.concatenate(buffer)
            buffer = []
            num_buffered = 0
            yield batch
    if num_buffered:
        yield np.concatenate(buffer)


def pack(records: np.ndarray, keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition records by their 64-bit ``keys`` into ``PACKED_SCHEMA`` rows, so equal keys share a bucket."""
    return address(records, (mix64(keys.view(np.uint64)) % num_buckets).view(np.int64))


def address(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Group records by their assigned ``bucket_ids`` into one ``PACKED_SCHEMA`` row per bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    starts, counts = find_runs(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "records": to_binary_array(records[order], counts),
        }
    )

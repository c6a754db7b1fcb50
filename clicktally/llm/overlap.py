"""Count a document's shingle overlap with other components, which bounds its similarity to any of their members.

Documents are hashed into partitions of bounded size. Each partition sends one request per distinct shingle and
receives the shingles that occur in multiple components, so the cost is linear in the size of the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import (
    from_binary_array,
    to_numpy,
    counts_to_offsets,
    find_runs,
)
from clicktally.llm.buckets import PACKED_SCHEMA, address, bucket_count, pack

# Shingle hash, min and max ids of the components containing it within a partition, and that partition's id.
_SHINGLE_REQUEST_DTYPE = np.dtype(
    [("shingle", "<u8"), ("least", "<i8"), ("greatest", "<i8"), ("part", "<i4")]
)
_SHINGLE_BYTES = 8


def count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the ``shingles`` of each ``doc_id`` that are ``shared`` with any other ``component``.

    Shingle sets must not be empty. If an id has multiple sets, the maximum count is returned.
    """
    total_bytes = shingle_sets.agg(F.sum(F.length("shingles"))).first()[0] or 0
    n_buckets = bucket_count(shingle_sets.sparkSession, total_bytes / _SHINGLE_BYTES)
    partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).alias("part")
    partitions = shingle_sets.select(
        partition_id, "doc_id", "component", "shingles"
    ).groupBy("part")
    requests = partitions.applyInArrow(
        lambda documents: _build_shingle_requests(documents, n_buckets), PACKED_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _resolve_shingle_requests, PACKED_SCHEMA
    )
    shared_counts = partitions.cogroup(responses.groupBy("bucket")).applyInArrow(
        _count, "doc_id long, shared long"
    )
    return shared_counts.groupBy("doc_id").agg(F.max("shared").alias("shared"))


def _shingles_and_sizes(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary_array(part["shingles"], np.uint64),
        to_numpy(pc.binary_length(part["shingles"])) // _SHINGLE_BYTES,
    )


def _build_shingle_requests(part: pa.Table, n_buckets: int) -> pa.Table:
    shingles, sizes = _shingles_and_sizes(part)
    order = np.argsort(shingles)
    component_ids = np.repeat(to_numpy(part["component"]), sizes)[order]
    starts, _ = find_runs(shingles[order])
    requests = np.empty(len(starts), _SHINGLE_REQUEST_DTYPE)
    requests["shingle"], requests["part"] = (
        shingles[order[starts]],
        part["part"][0].as_py(),
    )
    requests["least"] = np.minimum.reduceat(component_ids, starts)
    requests["greatest"] = np.maximum.reduceat(component_ids, starts)
    return pa.table(pack(requests, requests["shingle"], n_buckets))


def _resolve_shingle_requests(bucket: pa.Table) -> pa.Table:
    requests = from_binary_array(bucket["records"], _SHINGLE_REQUEST_DTYPE)
    requests = requests[np.argsort(requests["shingle"])]
    starts, counts = find_runs(requests["shingle"])
    is_shared = np.minimum.reduceat(requests["least"], starts) < np.maximum.reduceat(
        requests["greatest"], starts
    )
    shared = requests[np.repeat(is_shared, counts)]
    return pa.table(address(shared["shingle"], shared["part"].astype(np.int64)))


def _count(part: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, sizes = _shingles_and_sizes(part)
    is_shared = np.isin(
        shingles, from_binary_array(answers["records"], np.uint64)
    ).astype(np.int64)
    return pa.table(
        {
            "doc_id": part["doc_id"],
            "shared": np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1]),
        }
    )

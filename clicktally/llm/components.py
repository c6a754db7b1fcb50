"""Connected components of a document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktally.llm.arrays import Batches, to_numpy
from clicktally.llm.corpus import stored
from clicktally.operators.competitors import connected_components

EDGE_SCHEMA = "high long, low long"


def components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node (``high``) to the minimum node of its component (``low``). The minimum node itself has no row.

    Each task first contracts a random partition of the edges into star graphs. This shortens long paths before the
    stars are merged by the distributed iterations, which cost several shuffles each.
    """
    edges = stored(edges)
    num_partitions = edges.count() // links_per_task + 1
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )


def _contract_edges(batches: Batches) -> Batches:
    edges = [
        np.stack([to_numpy(batch["high"]), to_numpy(batch["low"])]) for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    yield pa.record_batch({"high": nodes[non_roots], "low": nodes[parent[non_roots]]})

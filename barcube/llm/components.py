"""Connected components over the edges produced by similarity joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.operators.families import find_connected_components
from barcube.sources.scratch import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 500_000


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on a batch of edges. `roots` maps each index to the minimum index in its set."""
    roots = roots.copy()
    endpoints = np.stack([src, dst])
    while endpoints.size:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest: one edge from each non-root `node` to its component's minimum id, `other`."""
    ids, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = union_find(np.arange(len(ids)), *inverse.reshape(2, -1))
    has_parent = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[has_parent], "other": ids[roots[has_parent]]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to the minimum id in its component, returned as `other`.

    Each task first contracts its own partition of the edges. If there are multiple partitions,
    distributed star contraction then merges the components that span them.
    """
    edges, metrics = materialize_with_metrics(edges, links="count(*)")
    n_partitions = metrics["links"] // edges_per_task + 1
    if n_partitions == 1:
        return materialize(edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA))
    return find_connected_components(
        edges.repartitionByRange(n_partitions, "other", "node").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        yield spanning_edges(edges["node"].to_numpy(), edges["other"].to_numpy())

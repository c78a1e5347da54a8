"""Vectorized union-find over the edges in a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges (`a`, `b`) into `roots` and return each node's lowest connected index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def roots_of_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each `node` in two-column edge batches with its component's lowest node as `root`."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})

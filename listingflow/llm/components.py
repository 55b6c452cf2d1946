"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from listingflow.operators.joins import Lookup
from listingflow.runtime import materialize

_LINKS_IN_MEMORY = 1 << 19


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.column_stack((nodes, nodes[roots]))[nodes != nodes[roots]]


def spanning_forest(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sparsify a stream of edges within a task, using bounded memory and preserving connectivity."""
    buffer, size = [np.empty((0, 2), np.int64)], 0
    for edges in edge_batches:
        buffer.append(edges)
        size += len(edges)
        if size > _LINKS_IN_MEMORY:
            forest = _to_star_edges(np.concatenate(buffer))
            size = min(len(forest), _LINKS_IN_MEMORY // 2)
            buffer = [forest[:size]]
            yield pa.record_batch(list(forest[size:].T), ["node", "other"])
    yield pa.record_batch(
        list(_to_star_edges(np.concatenate(buffer)).T), ["node", "other"]
    )


def _resolve_pointers(rows: DataFrame, column: str, pointers: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its target in ``pointers``, leaving unmatched nodes unchanged."""
    joined = pointers.renamed(column, "pointee").attach(rows, [column])
    return joined.withColumn(column, coalesce("pointee", column)).select(*rows.columns)


def _compress_paths(parents: DataFrame) -> Lookup:
    """Map every node of a forest to its root by pointer jumping, which halves the depth in each iteration."""
    forest = Lookup.of(parents)
    while (
        not forest.renamed("root", "pointee")
        .attach(forest.rows, ["root"], "left_semi")
        .isEmpty()
    ):
        forest = Lookup.of(_resolve_pointers(forest.rows, "root", forest))
    return forest


def component_roots(edges: DataFrame) -> Lookup:
    """Given edges (``node``, ``other``), map each non-root ``node`` to ``root``, the smallest node in its component.

    Each iteration attaches every node to its smallest neighbor and contracts the resulting trees. The number of
    remaining nodes at least halves every two iterations. All steps are partial aggregations or joins with salted hot
    keys, so a giant component is never shuffled to a single task.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        oriented = pairs.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        return materialize(oriented.filter(col("node") != col("other")).distinct())

    edges = canonicalize_edges(edges)
    roots = None
    while roots is None or not edges.isEmpty():
        forest = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        roots = (
            forest
            if roots is None
            else Lookup.of(
                _resolve_pointers(roots.rows, "root", forest).union(forest.rows)
            )
        )
        edges = canonicalize_edges(
            _resolve_pointers(_resolve_pointers(edges, "node", forest), "other", forest)
        )
    return roots

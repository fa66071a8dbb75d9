"""Connected components for the near-duplicate detection operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from gloomcast.operators.graph import connected_components
from gloomcast.operators.relational import lookup_join
from gloomcast.runtime import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``roots[i]`` is the lowest index connected to ``i``."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def spanning_forest_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, preserving the graph's connectivity."""
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add each node's component ``root`` and ``component_id`` (the component's lowest ``first_id``).

    ``nodes`` must have a unique long ``node`` column, and ``edges`` two columns of node IDs. Each
    task contracts a bounded partition of the edges in memory. Components that span partitions are
    then merged with shuffles.
    """
    with_roots = lookup_join(
        nodes, _find_roots(edges, links_per_task), ["node"], "left"
    )
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(with_roots, component_ids, ["root"])


def _find_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    edges = materialize(edges)
    num_tasks = math.ceil(edges.count() / links_per_task)
    if num_tasks <= 1:
        return edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA)
    partitioned = edges.repartitionByRange(num_tasks, *reversed(edges.columns))
    return connected_components(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield spanning_forest_edges(
            nodes, union_edges(np.arange(len(nodes)), *indices.reshape(2, -1))
        )

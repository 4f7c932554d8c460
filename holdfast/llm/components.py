"""Distributed connected components, using union-find within partitions and pointer jumping across them.

This is a variant of the alternating algorithm from Kiveris et al., "Connected components in MapReduce and beyond"
(2014), where each task merges all the edges available to it at once rather than one node's neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import Columns, map_batches
from holdfast.llm.scratch import ScratchDir

LINKS_PER_TASK = 500_000
_BATCHES_PER_MERGE = 64


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root node ids and their roots, where a root is the minimum id in its component."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_child = parent != np.arange(len(ids))
    return ids[is_child], ids[parent[is_child]]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batched(batches, _BATCHES_PER_MERGE):
            yield union_find(
                *(
                    column.to_numpy()
                    for column in pa.concat_batches(batch_group).columns
                )
            )

    return map_batches(edges, contract_partition, "node long, root long")


def _has_converged(forest: DataFrame) -> bool:
    """Return True if no node has multiple parent edges or appears as both a root and a child."""
    node_roles = forest.selectExpr("stack(2, node, 1, root, 0) AS (id, is_below)")
    return (
        not node_roles.groupBy("id")
        .agg(F.expr("sum(is_below) > min(is_below) AS torn"))
        .filter("torn")
        .count()
    )


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    ``edges`` must be a materialized DataFrame with two id columns. Each task emits one edge per node it sees, so
    a high-degree node's edges never collect in one partition. Tasks are sized at ``LINKS_PER_TASK`` edges because
    larger partitions converge in fewer iterations.
    """
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    forest = scratch.table(_contract_to_stars(edges.coalesce(n_partitions)))
    while not _has_converged(forest):
        parents = scratch.table(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        reparented = forest.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        forest = scratch.table(
            _contract_to_stars(
                reparented.repartition(n_partitions, "node").sortWithinPartitions(
                    "node"
                )
            )
        )
    return forest

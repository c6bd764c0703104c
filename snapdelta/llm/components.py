"""Connected components of a graph with 64-bit node ids, computed by local contraction.

Each task contracts a bounded partition of the edges into stars rooted at the nodes with the lowest random
priority. Each node is then merged into its lowest-priority root across all tasks, and the algorithm recurses on
the contracted graph. Edges are repartitioned evenly, so neither high-degree nodes nor large components cause skew.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import checkpoint, materialize_and_count

NODE = "node"
OTHER = "other"
COMPONENT = "component"

EDGES_PER_TASK = 500_000


class Components(NamedTuple):
    """A mapping from `node` to `component` (a node id) with at most `max_rows` rows. Isolated nodes are omitted."""

    table: DataFrame
    max_rows: int

    def relabel(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in `columns` with their component ids."""
        for column in columns:
            mapping = self.table.select(
                F.col(NODE).alias(column), F.col(COMPONENT).alias("_target")
            )
            joined = lookup_join(
                rows, mapping, [column], spread_by=rows.columns, num_facts=self.max_rows
            )
            rows = joined.withColumn(column, F.coalesce("_target", column)).drop(
                "_target"
            )
        return rows

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `component` of each row's `node`."""
        return self.relabel(rows.withColumn(COMPONENT, F.col(NODE)), COMPONENT)

    def merged(self, coarser: "Components") -> "Components":
        """Merge these components according to `coarser`, which may also add previously isolated nodes."""
        if not coarser.max_rows:
            return self
        new_nodes = coarser.table.join(self.table.select(NODE), NODE, "left_anti")
        return Components(
            *materialize_and_count(
                coarser.relabel(self.table, COMPONENT).unionByName(new_nodes)
            )
        )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `num_nodes - 1` with the smallest node id in its component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, given with both endpoint priorities, into (node, root, root priority) rows."""
    if batches := list(batches):
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, first_indices, endpoints = np.unique(
            np.concatenate(columns[:2]), return_index=True, return_inverse=True
        )
        priorities = np.concatenate(columns[2:])[first_indices]
        order = np.argsort(priorities, kind="stable")
        roots = order[
            label_components(len(nodes), *np.split(np.argsort(order)[endpoints], 2))
        ]
        yield pa.record_batch(
            [nodes[order], nodes[roots], priorities[roots]],
            [NODE, COMPONENT, "priority"],
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> Components:
    """Compute the connected components of the undirected graph with edges between `node` and `other`."""
    edges, num_edges = materialize_and_count(
        edges.filter(F.col(NODE) != F.col(OTHER)).select(NODE, OTHER)
    )
    if not num_edges:
        return Components(edges.toDF(NODE, COMPONENT), 0)

    ranked = edges.select(
        NODE,
        OTHER,
        *[
            F.xxhash64(F.lit(seed), name).alias(f"{name}_rank")
            for name in (NODE, OTHER)
        ],
    )
    partitioned = ranked.repartition(math.ceil(num_edges / edges_per_task))
    stars = checkpoint(
        partitioned.mapInArrow(
            _contract_to_stars, f"{NODE} bigint, {COMPONENT} bigint, priority bigint"
        )
    )
    if num_edges <= edges_per_task:
        return Components(stars.drop("priority"), stars.count())

    best_root = F.min(F.struct("priority", COMPONENT))[COMPONENT].alias(COMPONENT)
    merges = Components(*materialize_and_count(stars.groupBy(NODE).agg(best_root)))
    contracted = merges.relabel(
        stars.select(NODE, F.col(COMPONENT).alias(OTHER)), NODE, OTHER
    )
    remaining = contracted.select(
        F.least(NODE, OTHER).alias(NODE), F.greatest(NODE, OTHER).alias(OTHER)
    ).distinct()
    coarser = connected_components(remaining, edges_per_task, seed + 1)
    return Components(
        checkpoint(coarser.relabel(merges.table, COMPONENT)), merges.max_rows
    )

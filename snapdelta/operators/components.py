"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours. This shrinks
the graph by a constant factor regardless of topology, so even a long chain needs only O(log n) iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.operators.skew import Measure, lookup_join, with_group_aggregates
from snapdelta.scratch import checkpoint, materialize_and_count

COMPONENT_COL = "component"
COMPONENT_SIZE_COL = "component_size"


def _relabel_nodes(
    df: DataFrame, node_col: str, merges_df: DataFrame, num_merges: int
) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    targets_df = merges_df.select(
        F.col("node").alias(node_col), F.col("other").alias("_target")
    )
    joined_df = lookup_join(
        df, targets_df, [node_col], spread_by=df.columns, num_facts=num_merges
    )
    return joined_df.withColumn(node_col, F.coalesce("_target", node_col)).drop(
        "_target"
    )


def _find_representatives(edges_df: DataFrame, depth: int = 0) -> tuple[DataFrame, int]:
    """Map each `node` that has an edge to its component's representative, in column `other`.

    Also returns the number of edges counted in both directions, an upper bound on the size of the mapping.
    """
    both_directions = F.expr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    edges_df, num_edges = materialize_and_count(
        edges_df.filter("node <> other").select(both_directions).distinct()
    )
    if num_edges == 0:
        return edges_df, 0

    candidates_df = edges_df.select(
        "node", F.explode(F.array("node", "other")).alias("other")
    )
    priority = F.struct(F.xxhash64(F.lit(depth), "other"), "other")
    merges_df = checkpoint(
        candidates_df.groupBy("node").agg(F.min(priority)["other"].alias("other"))
    )

    contracted_df = _relabel_nodes(
        _relabel_nodes(edges_df, "node", merges_df, num_edges),
        "other",
        merges_df,
        num_edges,
    )
    representatives_df, num_remaining_edges = _find_representatives(
        contracted_df, depth + 1
    )
    return (
        _relabel_nodes(merges_df, "other", representatives_df, num_remaining_edges)
        if num_remaining_edges
        else merges_df
    ), num_edges


def with_components(
    nodes_df: DataFrame, key_cols: Sequence[str], edges_df: DataFrame
) -> DataFrame:
    """Add each node's `component` (a struct of the smallest key in its component) and `component_size`.

    `nodes_df` is unique on `key_cols`. `edges_df` has the columns `node` and `other`, each a struct of `key_cols`.
    """
    representatives_df, num_edges = _find_representatives(edges_df)
    keyed_df = nodes_df.withColumn("node", F.struct(*key_cols))
    relabelled_df = _relabel_nodes(keyed_df, "node", representatives_df, num_edges)
    return with_group_aggregates(
        relabelled_df,
        ["node"],
        spread_by=key_cols,
        component=Measure(F.min, F.struct(*key_cols)),
        component_size=Measure(F.sum, F.lit(1)),
    ).drop("node")
